"""Scores of texts under a language model learned from the corpus itself.

The model is a weighted backoff automaton.  Each n-gram seen in training, but the longest, is a state, and a failure
arc leads from it to the state without its first word.  An arc's weight is smoothed with the weight that the failure
arc would have led to, so every continuation has a probability.  The state before each word holds the last words of the
text, as many as were seen together.  If no arc for the word leaves it, failure arcs are followed until one does.

The automaton grows with the corpus and is never in one place.  Each chunk of documents fetches the counts of the
n-grams that its texts pass through and walks that piece of the automaton, which gives what the whole would.

Words are told apart by hashes of 64 bits, longer n-grams by 56, which take an eighth less to send.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresignal.llm.chunks import Words, chunked, n_parts, packed, part_bounds, unpacked

# Longest n-gram.
ORDER = 3
# Weight of the shorter n-gram, in occurrences.
BACKOFF = 20.0
END = b" end"  # no word holds a space
SENT_BITS = np.uint64((1 << 64) - (1 << 8))


def n_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams of a size start, and their hashes."""
    starts, hashes = words.windows(size)
    return starts, hashes if size == 1 else hashes & SENT_BITS


class BackoffAutomaton:
    """The states that some texts pass through: counts of their distinct n-grams of each length, in order of the hashes."""

    def __init__(self, counts: list[np.ndarray], tokens: int, types: int):
        self.counts, self.tokens, self.types = counts, tokens, types

    def walk(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Count and log10 probability of each word; all texts are read at once, each from its own start."""
        n, order = len(words.hashes), len(self.counts)
        seen = np.zeros((order + 1, n), np.int64)  # how often the n-gram of each size that ends at each word was seen
        for size in range(1, order + 1):
            starts, grams = n_grams(words, size)
            seen[size, starts + size - 1] = self.counts[size - 1][np.unique(grams, return_inverse=True)[1]]
        before = np.zeros_like(seen)  # the same for the n-grams that end just before each word of the same text
        before[:, 1:] = np.where(words.place[1:] > 0, seen[:, :-1], 0)

        # Every part of a seen n-gram was seen too, so the arcs taken up to a word lead to the longest one that ends there.
        state = (before[1:order] > 0).sum(axis=0)
        failure = np.ones(n)
        for size in range(order - 1, 0, -1):
            fails = (state == size) & (seen[size + 1] == 0)
            failure[fails] *= BACKOFF / (before[size, fails] + BACKOFF)
            state[fails] -= 1
        arc = (seen[1] + 1) / (self.tokens + self.types + 1)
        for size in range(1, order):
            longer = state >= size
            arc[longer] = (seen[size + 1, longer] + BACKOFF * arc[longer]) / (before[size, longer] + BACKOFF)
        return seen[1], np.log10(failure * arc)


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers in little space: byte by byte of all of them, which suits small numbers and small steps."""
    return len(values).to_bytes(8) + pa.compress(packed(values), "zstd", asbytes=True)


def restored(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each value that ``squeezed`` made."""
    return unpacked(pa.chunked_array([[pa.decompress(value[8:], 8 * int.from_bytes(value[:8]), "zstd", asbytes=True)
                                       for value in column.to_pylist()]], pa.binary()))


def steps(sorted_keys: np.ndarray) -> np.ndarray:
    """The first key and the differences to each next one; their running sums are the keys."""
    return np.diff(sorted_keys, prepend=np.uint64(0))


def tokens(table: pa.Table) -> Words:
    return Words([[*text.lower().split(), END] for text in table["text"].to_pylist()])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, text_id, n_tokens, n_known, train_tokens, base_score and score for every document.

    The model learns from the documents where ``training``, a condition on doc_id, holds.  Words are lower-cased
    runs without white space; each text ends with one more token.  ``base_score`` adds up log10 of single words'
    shares, one added to each count, and ``score`` is the automaton's.  A null text holds the end alone.
    """
    parts = n_parts(docs)
    texts = chunked(docs).withColumn("training", F.coalesce(training, F.lit(False)))

    def ask(table: pa.Table) -> pa.Table:
        words, learned = tokens(table), table["training"].to_numpy()
        rows = [(table["chunk"][0].as_py(), part, [], []) for part in range(parts)]
        for size in range(1, ORDER + 1):
            starts, grams = n_grams(words, size)
            keys, which = np.unique(grams, return_inverse=True)
            counts = np.bincount(which, learned[words.row[starts]], len(keys)).astype(np.uint64)
            bounds = part_bounds(keys, parts)
            for (_, _, asked, counted), a, b in zip(rows, bounds, bounds[1:]):
                asked.append(squeezed(steps(keys[a:b])))
                counted.append(squeezed(counts[a:b]))
        return pa.table(dict(zip(("chunk", "part", "keys", "counts"), zip(*rows))))

    def add_up(table: pa.Table) -> pa.Table:
        """What all chunks counted, for each chunk's own n-grams, and the part's training tokens and distinct ones."""
        n, answers = table.num_rows, []
        for size in range(ORDER):
            asked = [np.cumsum(keys, dtype=np.uint64) for keys in restored(pc.list_element(table["keys"], size))]
            keys, which = np.unique(np.concatenate(asked), return_inverse=True)
            counted = np.concatenate(restored(pc.list_element(table["counts"], size)))
            sums = np.bincount(which, counted, len(keys)).astype(np.int64)
            if size == 0:
                seen, types = int(sums.sum()), int((sums > 0).sum())
            answers.append([squeezed(a) for a in np.split(sums[which], np.cumsum([len(a) for a in asked])[:-1])])
        return pa.table({"chunk": table["chunk"], "part": table["part"], "counts": [list(row) for row in zip(*answers)],
                         "tokens": [seen] * n, "types": [types] * n})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return SCORES.empty_table()
        answers = answers.sort_by("part")
        words, n, v = tokens(table), pc.sum(answers["tokens"]).as_py(), pc.sum(answers["types"]).as_py()
        states = [np.concatenate(restored(pc.list_element(answers["counts"], size))).astype(np.int64) for size in range(ORDER)]
        counts, weights = BackoffAutomaton(states, n, v).walk(words)
        first = np.cumsum(words.lengths) - words.lengths
        return pa.table({
            "doc_id": table["doc_id"], "text_id": table["text_id"], "n_tokens": words.lengths,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
            "train_tokens": np.full(table.num_rows, n),
            "base_score": np.add.reduceat(np.log10((counts + 1) / (n + v + 1)), first),
            "score": np.add.reduceat(weights, first)})

    asked = texts.groupBy("chunk").applyInArrow(ask, "chunk long, part long, keys array<binary>, counts array<binary>")
    answered = asked.groupBy("part").applyInArrow(
        add_up, "chunk long, part long, counts array<binary>, tokens long, types long")
    return texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        score, "doc_id long, text_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


SCORES = pa.schema([(name, pa.int64()) for name in ("doc_id", "text_id", "n_tokens", "n_known", "train_tokens")]
                   + [("base_score", pa.float64()), ("score", pa.float64())])
