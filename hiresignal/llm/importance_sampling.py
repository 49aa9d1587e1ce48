"""A sample of documents that resembles a target: importance resampling on hashed words.

Words, or runs of a few words, fall into buckets.  A bucket's gain is the log ratio of its share in the target texts
to its share in the documents.  A document's weight, the sum of its gains, is looked up in one array.  Noise with a
Gumbel distribution is added, so taking the highest scores draws documents without replacement by their weights.

The lowest score drawn is found without a sort of all: every partition gives the median of its remaining scores, and
the median of these, weighted by how many remain, has a guaranteed share of all scores on either side.  The side
without the wanted rank is discarded, again and again.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresignal.llm.texts import identified, map_batches, plain_words
from hiresignal.operators.paging import with_position
from hiresignal.operators.staging import stage

# Once no more scores than this remain, they are sorted in one place.
LAST_SCORES = 10_000
NO_ID = (1 << 63) - 1


def bucketed(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of some texts, and how many features and how many words each text has."""
    words = [plain_words(text) for text in texts]
    features = words if longest == 1 else [
        [b" ".join(text[i:i + size]) for size in range(1, longest + 1) for i in range(len(text) - size + 1)] for text in words]
    lengths = np.array([len(text) for text in features], np.int64)
    hashes = np.fromiter((h for text in features for h in map(crc32, text)), np.uint32, lengths.sum())
    return hashes % np.uint32(buckets), lengths, np.array([len(text) for text in words], np.int64)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket; a task sends one row for each bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = bucketed(batch["text"].slice(start, 200).to_pylist(), longest, buckets)[0]
                counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": held, "n": counts[held]})

    sums = identified(texts).select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = dict(sums.collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """1000 times the log ratio of each bucket's shares, one added to each count, rounded down."""
    whole, wanted = (float(sum(counts) + len(counts)) for counts in (documents, target))
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in zip(documents, target)], np.int64)


def gumbel_noise(seed: str) -> Column:
    """1000 times a Gumbel-distributed number, the same for an id at each run; a missing id counts as empty."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def importance_scores(docs: DataFrame, target: DataFrame, seed: str, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """doc_id, text_id, n_words, n_features, weight and score of every document.

    Features are runs of 1 to ``longest`` words.  A text without words, or a null one, weighs 0.  Repeated rows count
    and are scored each.  Only the columns doc_id and text are read of ``docs``, and text of ``target``.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(docs, longest, buckets), bucket_counts(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, lengths, n_words = bucketed(batch["text"].to_pylist(), longest, buckets)
        sums = np.concatenate([[0], np.cumsum(gains.value[found])])
        ends = np.cumsum(lengths)
        return pa.record_batch({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "n_words": n_words,
                                "n_features": lengths, "weight": sums[ends] - sums[ends - lengths]})

    weighed = map_batches(identified(docs), weigh, "doc_id long, text_id long, n_words long, n_features long, weight long", rows=500)
    return weighed.withColumn("score", F.col("weight") + gumbel_noise(seed))


def in_order(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Highest scores first, smaller ids first among equals."""
    return np.lexsort((ids, -scores))


def halves(batches: Iterator[pa.RecordBatch], pivot: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """How many of a partition's rows lie before, at and after the pivot in order, and the median on either side."""
    columns = [(batch["score"].to_numpy(), batch["doc_id"].to_numpy()) for batch in batches]
    if not columns:
        return
    scores, ids = map(np.concatenate, zip(*columns))
    before = at = np.zeros(len(scores), bool)
    if pivot:
        same = scores == pivot[0]
        before, at = (scores > pivot[0]) | same & (ids < pivot[1]), same & (ids == pivot[1])
    row = {"same": [int(at.sum())]}
    for name, side in (("before", before), ("after", ~(before | at))):
        n = int(side.sum())
        middle = np.flatnonzero(side)[in_order(scores[side], ids[side])[n // 2]] if n else 0
        row |= {name: [n], f"{name}_score": [int(scores[middle])], f"{name}_id": [int(ids[middle])]}
    yield pa.record_batch(row)


HALVES = ", ".join(f"{name} long" for name in (
    "same", "before", "before_score", "before_id", "after", "after_score", "after_id"))


def cutoff(scored: DataFrame, rank: int) -> tuple[int, int]:
    """Score and doc_id of the row at ``rank`` (from 1), with the highest scores first and smaller ids first among equals.

    ``scored`` should be stored, as each round reads what remains of it.  A missing id counts as the largest.
    """
    score, doc_id = F.col("score"), F.col("doc_id")
    remaining = scored.select("score", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"))
    side, pivot = "after", None
    while True:
        found = remaining.mapInArrow(lambda batches, pivot=pivot: halves(batches, pivot), HALVES).collect()
        if pivot:
            before, same = (sum(row[name] for row in found) for name in ("before", "same"))
            if before < rank <= before + same:
                return pivot
            side = "before" if rank <= before else "after"
            if side == "before":
                remaining = remaining.where((score >= pivot[0]) & ((score > pivot[0]) | (doc_id < pivot[1])))
            else:
                remaining = remaining.where((score <= pivot[0]) & ((score < pivot[0]) | (doc_id > pivot[1])))
                rank -= before + same
        medians = sorted((-row[f"{side}_score"], row[f"{side}_id"], row[side]) for row in found if row[side])
        weights = np.cumsum([n for *_, n in medians])
        if weights[-1] <= LAST_SCORES:
            return sorted(map(tuple, remaining.collect()), key=lambda key: (-key[0], key[1]))[rank - 1]
        middle = medians[int(np.searchsorted(weights, weights[-1] / 2))]
        pivot = -middle[0], middle[1]


def draw(scored: DataFrame, percent: int, eligible: Column) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the documents drawn, null for the others.

    Of the rows where ``eligible`` holds, ``percent`` in a hundred are drawn, rounded down: those with the highest
    scores, smaller ids first among equals.  Rows that repeat an id and a score are drawn one by one.
    """
    scored = stage(scored.withColumn("eligible", F.coalesce(eligible, F.lit(False))), "importance-scores")
    n = percent * scored.where("eligible").count() // 100
    if not n:
        return scored.drop("eligible").withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = cutoff(scored.where("eligible"), n)
    order = F.coalesce("doc_id", F.lit(NO_ID))
    reaches = F.col("eligible") & ((F.col("score") > score) | ((F.col("score") == score) & (order <= doc_id)))
    names = [name for name in scored.columns if name != "eligible"]
    drawn = with_position(scored.where(reaches).select(*names), [F.desc("score"), order])
    drawn = drawn.select(*names, F.when(F.col("position") <= n, F.col("position")).alias("rank"))
    return drawn.union(scored.where(~reaches).select(*names, F.lit(None).cast("long")))
