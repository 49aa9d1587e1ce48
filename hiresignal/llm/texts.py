"""What the text operators share: reading tables, row identity, and lookups too large to broadcast.

Rows are told apart by ``doc_id`` together with ``text_id``, a hash of the text, so that tables in
which an id is missing or repeated still give each row its own result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.sources.tables import table_path

# ASCII white space; bytes.split() and bytes.strip() use the same six characters.
SPACE = r"[\x20\x09-\x0D]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, text as UTF-8 bytes (null: empty) and text_id; every other column is dropped."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("text_id"))


def with_others(docs: DataFrame) -> DataFrame:
    """As ``identified``, with all columns of a row but its text in ``others``, where no name can clash."""
    text = F.coalesce("text", F.lit(""))
    others = F.struct(*(F.col(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("text_id"), others.alias("others"))


def same_text(left: DataFrame, right: DataFrame):
    """Join condition on row identity that also matches missing ids."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_id"] == right["text_id"])


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
                rows: int = 1000) -> DataFrame:
    """Apply ``function`` to slices of at most ``rows`` rows, so that long texts keep to little memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = function(batch.slice(start, rows))
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def lists(values: np.ndarray, lengths) -> pa.ListArray:
    """One Arrow list for each length, cut from ``values`` in order."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


# Everything that is no ASCII letter or digit becomes a space; bytes of other letters stay.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A to Z in lower case."""
    return text.lower().translate(PLAIN).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words, from the words' own hashes."""
    n = max(0, len(words) - size + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX + words[i:i + n]
    return hashes
