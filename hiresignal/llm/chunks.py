"""Lookups between all texts of a corpus, where no side is small enough to broadcast.

Documents are dealt into chunks by a hash of their identity.  A chunk asks about each of its keys (hashes of
words or passages) once, however many of its documents share one.  Keys are dealt into parts by their highest
bits; each part hears from all chunks and answers each about its own keys.  The chunk then meets the answers.
So a key that half of all documents hold costs a part no more than one entry for each chunk.

The number of chunks and parts follows ``spark.sql.shuffle.partitions``, which is set for the size of the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresignal.llm.texts import hash_words, identified, rolling_hashes

CHUNKS_PER_PARTITION = 2


def n_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunked(docs: DataFrame) -> DataFrame:
    """Documents with the chunk that each belongs to."""
    chunks = CHUNKS_PER_PARTITION * n_parts(docs)
    return identified(docs).withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(chunks)))


def part_bounds(sorted_keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's keys begin and end: parts are equal ranges of all 64-bit numbers."""
    firsts = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)
    return np.array([0, *np.searchsorted(sorted_keys, firsts), len(sorted_keys)])


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def numbers(column: pa.ChunkedArray, kind=np.uint64) -> list[np.ndarray]:
    """The arrays of numbers that a binary column holds."""
    return [np.frombuffer(value, kind) for value in column.to_pylist()]


def packed(sorted_keys: np.ndarray) -> bytes:
    """Keys with their highest bytes first, then the next ones, and so on; those of sorted keys compress well."""
    return sorted_keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)
            for value in column.to_pylist()]


class Words:
    """The words of a chunk's texts, hashed and laid end to end."""

    def __init__(self, texts: list[list[bytes]]):
        self.lengths = np.array([len(words) for words in texts], np.int64)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *map(hash_words, texts)])
        self.row = np.repeat(np.arange(len(texts)), self.lengths)
        self.place = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words within one text start, and their hashes."""
        hashes = rolling_hashes(self.hashes, size)
        starts = np.flatnonzero(self.row[:len(hashes)] == self.row[size - 1:])
        return starts, hashes[starts]
