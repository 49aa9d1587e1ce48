"""Documents that hold items of a benchmark, found with a BM25 index of the items.

The index holds the items; every passage of every document is a query.  An item's weights are scaled to add
up to 1, so a score is the share of the item, by weight, that a passage holds.  Retrieval is block-max WAND:
items lie in blocks, each word has its largest weight in each block, and a passage opens only the blocks where
these maxima add up to the threshold.  All items that reach it are retrieved, and nothing else is scored.

A hit is confirmed on its words in order: five-word shingles of the item must stand in the passage, both
in its first half (the question) and in its second (the answer).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresignal.llm.texts import LOWER, UPPER, identified, map_batches, plain_words

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
THRESHOLD = 0.6
SHINGLE = 5
OVERLAP, PART_OVERLAP = 0.8, 0.5
# Items in one index at most; more are searched index after index, each small enough to broadcast.
INDEX_ITEMS = 20_000
# Sums that a search holds at once, one for each passage and block.
SUMS = 1 << 20


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class BenchmarkIndex:
    """Weights of words in items, and their maxima in each block of items.

    ``found`` tells how many of the benchmark's ``n_items`` items hold each word; ``mean`` and ``longest`` are their
    lengths.  With these, several indexes find the same as one of all items.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], found: dict[bytes, int], n_items: int, mean: float, longest: int):
        self.ids = [i for i, _ in items]
        self.words = [words for _, words in items]
        self.longest = longest
        self.terms = {word: i for i, word in enumerate(found)}
        postings = []
        for item, words in enumerate(self.words):
            weights = {self.terms[word]: np.log(1 + (n_items - found[word] + 0.5) / (found[word] + 0.5))
                       * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean)) for word, n in Counter(words).items()}
            whole = sum(weights.values())
            postings += [(term, item, weight / whole) for term, weight in weights.items()]
        postings.sort()
        term, item, self.weight = (np.array(x) for x in zip(*postings))
        self.item = item
        self.first = np.searchsorted(term, np.arange(len(found) + 1))
        self.n_blocks = -(-len(items) // BLOCK_ITEMS)
        keys = term * self.n_blocks + item // BLOCK_ITEMS
        blocks, starts = np.unique(keys, return_index=True)
        self.block_max = np.maximum.reduceat(self.weight, starts)
        self.block = blocks % self.n_blocks
        self.first_block = np.searchsorted(blocks // self.n_blocks, np.arange(len(found) + 1))

    def search(self, passage: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passage, item and score of all that reach the threshold; each pair of passage and term is given once, in order."""
        start, at_once = 0, max(1, SUMS // self.n_blocks)
        while start < len(passage):
            end = int(np.searchsorted(passage, passage[start] + at_once))
            yield from ((int(passage[start]) + p, item, score) for p, item, score in self.search_some(
                passage[start:end] - passage[start], term[start:end]))
            start = end

    def search_some(self, passage: np.ndarray, term: np.ndarray) -> list[tuple[int, int, float]]:
        counts = np.diff(self.first_block)[term]
        at = ragged(self.first_block[term], counts)
        bounds = np.bincount(np.repeat(passage, counts) * self.n_blocks + self.block[at], self.block_max[at])
        opened = bounds >= THRESHOLD - 1e-9
        some = np.isin(passage, np.flatnonzero(opened) // self.n_blocks)
        passage, term = passage[some], term[some]
        counts = np.diff(self.first)[term]
        at = ragged(self.first[term], counts)
        passage, item = np.repeat(passage, counts), self.item[at]
        inside = opened[passage * self.n_blocks + item // BLOCK_ITEMS]
        pairs, where = np.unique(passage[inside] * len(self.ids) + item[inside], return_inverse=True)
        scores = np.bincount(where, self.weight[at][inside], len(pairs))
        return [(int(p) // len(self.ids), int(p) % len(self.ids), float(score))
                for p, score in zip(pairs, scores) if score >= THRESHOLD - 1e-9]

    def overlaps(self, item: int, words: list[bytes]) -> tuple[float, float, float]:
        """Shares of the item's shingles in ``words``: of all, of those that start in its first half, and of the others."""
        own = self.words[item]
        size = min(SHINGLE, len(own))
        there = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        hits = np.array([tuple(own[i:i + size]) in there for i in range(len(own) - size + 1)])
        half = (len(hits) + 1) // 2
        return hits.mean(), hits[:half].mean(), hits[half:].mean() if len(hits) > 1 else hits.mean()


    def find(self, texts: list[bytes]) -> Iterator[tuple[int, object, float, float, float]]:
        """Place of the text, item id, score and overlaps for each confirmed hit."""
        worded = [plain_words(text) for text in texts]
        # Passages are twice as long as the longest item and start one such length apart: each item lies in one.
        step, get = self.longest, self.terms.get
        lengths = np.array([len(words) for words in worded], np.int64)
        terms = np.fromiter((get(word, -1) for words in worded for word in words), np.int64, lengths.sum())
        firsts = np.cumsum([0, *(lengths // step + 1)])
        passage = np.repeat(firsts[:-1], lengths) + ragged(np.zeros(len(worded), np.int64), lengths) // step
        known = terms >= 0
        terms, passage = terms[known], passage[known]
        # A word also belongs to the passage that began one step before, if there is one.
        earlier = ~np.isin(passage, firsts)
        keys = np.unique(np.concatenate([passage, passage[earlier] - 1]) * len(self.terms) + np.concatenate([terms, terms[earlier]]))
        for passage, item, score in self.search(keys // len(self.terms), keys % len(self.terms)):
            doc = int(np.searchsorted(firsts, passage, "right")) - 1
            start = (passage - int(firsts[doc])) * step
            overlap, question, answer = self.overlaps(item, worded[doc][start:start + 2 * step])
            if overlap >= OVERLAP and min(question, answer) >= PART_OVERLAP:
                yield doc, self.ids[item], score, float(question), float(answer)


def benchmark_indexes(benchmark: DataFrame) -> list[Broadcast[BenchmarkIndex]]:
    """The items in as many indexes as they need; word counts and lengths are those of all items together."""
    items = benchmark.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.filter(F.split(F.translate("text", UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")
    worded = items.select("*", words.alias("words")).where(F.size("words") > 0)
    sizes = worded.agg(F.count(F.lit(1)), F.avg(F.size("words")), F.max(F.size("words"))).first()
    parts = -(-sizes[0] // INDEX_ITEMS)
    worded = worded.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))))
    held = worded.select("part", F.explode(F.array_distinct("words")).alias("word"))
    found = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    indexes = []
    for part in range(parts):
        own = sorted((row["item_id"], plain_words(row["text"].encode())) for row in worded.where(F.col("part") == part).collect())
        counts = found.join(held.where(F.col("part") == part).select("word").distinct(), "word").collect()
        if own:
            index = BenchmarkIndex(own, {row["word"].encode(): row["n"] for row in counts}, *sizes)
            indexes.append(benchmark.sparkSession.sparkContext.broadcast(index))
    return indexes


HITS = "doc_id long, text_id long, item_id long, score double, question double, answer double"


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, text_id, item_id, score, question_overlap and answer_overlap for each item in each document that holds it.

    Items with a null id or without a word are left out; so are documents that hold none.  Items that share an id are
    searched one by one, and the best hit is reported.  Documents that repeat both id and text have one row together.
    """
    hits = docs.sparkSession.createDataFrame([], HITS)
    for shared in benchmark_indexes(benchmark):
        def search(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch | None:
            rows = [(batch["doc_id"][doc].as_py(), batch["text_id"][doc].as_py(), *hit)
                    for doc, *hit in shared.value.find(batch["text"].to_pylist())]
            if not rows:
                return None
            names = ["doc_id", "text_id", "item_id", "score", "question", "answer"]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.float64()] * 3)], names)

        hits = hits.union(map_batches(identified(docs), search, HITS, rows=500))
    return hits.groupBy("doc_id", "text_id", "item_id").agg(
        F.max("score").alias("score"), F.max("question").alias("question_overlap"), F.max("answer").alias("answer_overlap"))


def holds_benchmark_item(text: Column, benchmark: DataFrame) -> Column:
    """Whether a text holds an item, by the same search; false for a null text."""
    def in_index(shared: Broadcast[BenchmarkIndex]) -> Column:
        @F.arrow_udf("boolean")
        def search(texts: pa.Array) -> pa.Array:
            holds = np.zeros(len(texts), bool)
            for start in range(0, len(texts), 500):
                for doc, *_ in shared.value.find(texts.slice(start, 500).to_pylist()):
                    holds[start + doc] = True
            return pa.array(holds)

        return search(F.coalesce(text, F.lit("")).cast("binary"))

    held = F.lit(False)
    for shared in benchmark_indexes(benchmark):
        held = held | in_index(shared)
    return held
