"""A quality classifier: logistic regression over hashed word n-grams.

Features are the words, the pairs of neighbouring words and the shapes of both, hashed into one weight
vector.  A word's shape keeps the kinds of its characters (small, capital, digit) and its other characters,
so words never seen before still count.  Training follows the regularised leader, one coordinate at a time
(FTRL-proximal), which keeps weights of uninformative features at exactly zero.  A score is one sparse dot
product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.llm.texts import LOWER, UPPER, identified

BITS = 18
# Labelled documents that a model learns from, at most; a sample by hash of the text is taken of more.
TRAINING_DOCS = 24_000
SHARDS = 8
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.0
# Length of each text's feature vector; short ones would leave scores too close to the middle.
LENGTH = 8.0
MEMO_WORDS = 400_000

SHAPES = bytes.maketrans((LOWER + UPPER + "0123456789").encode(), b"a" * 26 + b"A" * 26 + b"0" * 10)
RUNS = regex.compile(rb"([aA0])\1+|[\x80-\xff]+")


class Hashes(dict):
    """Remembers the packed hashes of a word and of its shape."""

    def __missing__(self, word: bytes) -> bytes:
        shape = RUNS.sub(lambda run: run[1] or b"a", word.translate(SHAPES))
        packed = np.array([xxhash.xxh3_64_intdigest(word), xxhash.xxh3_64_intdigest(shape, 1)], np.uint64).tobytes()
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = packed
        return packed


HASHES = Hashes()


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: the logarithm of their counts, scaled to one length, and a constant."""
    words = text.split()
    hashes = np.frombuffer(b"".join(map(HASHES.__getitem__, words)), np.uint64).reshape(-1, 2)
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    same = np.full(int((hashes[:-1, 0] == hashes[1:, 0]).sum()), 1, np.uint64)  # a word right after itself
    mixed = np.concatenate([hashes.ravel(), pairs.ravel(), same]) * np.uint64(0xD6E8FEB86659FD93)
    index, counts = np.unique(mixed >> np.uint64(64 - BITS), return_counts=True)
    values = np.log1p(counts)
    values *= LENGTH / max(np.sqrt((values ** 2).sum()), 1e-9)
    return np.append(index.astype(np.int64), 1 << BITS), np.append(values, 1.0)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-proximal updates."""
    z, n, w = (np.zeros((1 << BITS) + 1) for _ in range(3))
    for _ in range(epochs):
        for index, values, label in examples:
            g = (1 / (1 + np.exp(-w[index] @ values)) - label) * values
            before = n[index]
            after = before + g * g
            z[index] += g - (np.sqrt(after) - np.sqrt(before)) / ALPHA * w[index]
            n[index] = after
            shrunk = z[index] - np.sign(z[index]) * L1
            w[index] = np.where(np.abs(z[index]) <= L1, 0, -shrunk / ((BETA + np.sqrt(after)) / ALPHA + L2))
    return w


def train_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from ``docs`` and ``labels`` (doc_id, quality of 0 or 1); rows with nulls are left out.

    At most about TRAINING_DOCS documents are used.  They are dealt into shards that train apart on the
    executors; their mean is the model, 2 MB whatever the corpus holds.
    """
    labelled = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, TRAINING_DOCS / max(1, labelled.count()))
    sampled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = (identified(docs).join(sampled, "doc_id").select("text", "text_id", "quality")
                .withColumn("shard", F.pmod("text_id", F.lit(SHARDS))))

    def train(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["text_id"].to_pylist(), table["quality"].to_pylist(), table["text"].to_pylist()))
        weights = follow_the_leader([(*features(text), int(quality)) for _, quality, text in rows])
        return pa.table({"rows": [len(rows)], "weights": [weights.astype(np.float32).tobytes()]})

    shards = examples.groupBy("shard").applyInArrow(train, "rows long, weights binary").collect()
    if not shards:
        return np.zeros((1 << BITS) + 1)
    return np.average([np.frombuffer(s["weights"], np.float32) for s in shards], axis=0, weights=[s["rows"] for s in shards])


def quality_score(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """The probability that a text has label 1; a null text is empty."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        sums = np.array([w[index] @ values for index, values in (features(text.as_py()) for text in texts)], float)
        return pa.array(1 / (1 + np.exp(-sums)))

    return score(F.coalesce(text, F.lit("")).cast("binary"))
