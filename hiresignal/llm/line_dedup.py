"""Removal of lines that many documents share, such as navigation, notices and signatures.

Lines are hashed and range-partitioned by hash.  Within a partition they are sorted by document, the
largest id first, and then by position, so one pass meets the occurrence to keep before all others.
What comes out is not text but one compressed bitmap for each document that loses lines: bit *i* says
whether its line *i* stays.

A null text is one empty line.  Rows without an id count as one document, which is smaller than all
others.  Rows that repeat both id and text get the same result each.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresignal.llm.texts import identified, map_batches, same_text, with_others

SPACES = b" \t\n\r\x0b\x0c"
LINES = "doc_id long, text_id long, n_lines int, key binary, settled boolean, positions array<int>"


def line_keys(texts: list[bytes], min_chars: int) -> list[dict[bytes, list[int]]]:
    """For each text, the positions of its lines of at least ``min_chars`` letters, by hash of the trimmed lower-case line."""
    found = []
    for text in texts:
        lines: dict[bytes, list[int]] = {}
        for at, line in enumerate(text.split(b"\n")):
            key = line.strip(SPACES).lower()  # of bytes: A to Z only
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                lines.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
        found.append(lines)
    return found


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """doc_id, text_id, n_lines and ``keep`` (zlib-compressed bits, first line in the highest bit).

    A line of at least ``min_chars`` characters, trimmed and in lower case, that stands in at least
    ``min_docs`` documents stays only in the one with the largest id.  Documents that lose nothing have no
    row.
    """
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, text_ids, texts = (batch[name].to_pylist() for name in ("doc_id", "text_id", "text"))
        found = line_keys(texts, min_chars)
        holders: dict[bytes, set] = {}
        for doc, lines in zip(ids, found):
            for key in lines:
                holders.setdefault(key, set()).add(-1 << 63 if doc is None else doc)
        # Where enough documents of this batch share a line, only as many need to meet the other batches';
        # the rest lose it whatever those hold.  So no line floods the task that its hash belongs to.
        last = {key: sorted(held)[-min_docs] for key, held in holders.items() if len(held) > min_docs}
        rows = []
        for doc, text_id, text, lines in zip(ids, text_ids, texts, found):
            for key, at in lines.items():
                settled = key in last and (-1 << 63 if doc is None else doc) < last[key]
                if settled:
                    key = xxhash.xxh3_128_digest(key + str(doc).encode())  # spread over all tasks
                rows.append((doc, text_id, text.count(b"\n") + 1, key, settled, at))
        columns = list(zip(*rows)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.list_(pa.int32()))
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                               ["doc_id", "text_id", "n_lines", "key", "settled", "positions"])

    lines = map_batches(identified(docs), hashed, LINES, rows=10_000).repartitionByRange("key")
    latest_first = Window.partitionBy("key").orderBy(F.desc("doc_id"))
    dropped = (lines.withColumn("place", F.dense_rank().over(latest_first))
               .withColumn("holders", F.max("place").over(Window.partitionBy("key")))
               .where(F.col("settled") | ((F.col("place") > 1) & (F.col("holders") >= min_docs))))
    return map_batches(
        dropped.groupBy("doc_id", "text_id", "n_lines")
        .agg(F.flatten(F.collect_list("positions")).alias("positions")),
        to_bitmaps, "doc_id long, text_id long, n_lines int, keep binary")


def to_bitmaps(batch: pa.RecordBatch) -> pa.RecordBatch:
    bitmaps = []
    for n_lines, positions in zip(batch["n_lines"].to_pylist(), batch["positions"]):
        keep = np.ones(n_lines, bool)
        keep[positions.values.to_numpy()] = False
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.record_batch({"doc_id": batch["doc_id"], "text_id": batch["text_id"], "n_lines": batch["n_lines"],
                            "keep": pa.array(bitmaps, pa.binary())})


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, text_id, n_lines, n_dropped, ``kept`` (the text of the lines that stay) and ``others``, for every document.

    ``others`` holds the row's remaining columns, unchanged.
    """
    @F.arrow_udf("n_lines long, n_dropped long, kept string")
    def cut(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, packed in zip(texts, bitmaps):  # one at a time, as texts may be long
            text, packed = text.as_py(), packed.as_py()
            n_lines = n_kept = text.count(b"\n") + 1
            if packed is not None:
                keep = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=n_lines))
                lines = text.split(b"\n")
                text, n_kept = b"\n".join([lines[i] for i in keep]), len(keep)
            kept.append(text)
            counts.append((n_lines, n_lines - n_kept))
        n_lines, n_dropped = np.array(counts, np.int64).reshape(-1, 2).T
        return pa.StructArray.from_arrays(
            [pa.array(n_lines), pa.array(n_dropped), pa.array(kept, pa.binary()).cast(pa.string())], ["n_lines", "n_dropped", "kept"])

    texts = with_others(docs)
    marked = texts.join(bitmaps, same_text(texts, bitmaps), "left").select(texts["*"], bitmaps["keep"])
    return marked.withColumn("cut", cut("text", "keep")).select("doc_id", "text_id", "cut.*", "others")
