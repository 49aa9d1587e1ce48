"""Near-duplicate documents by SimHash fingerprints, found without missing a pair.

Each document gets a 64-bit fingerprint.  Documents are linked if theirs differ in at most ``radius`` bits.
Covering locality-sensitive hashing finds the links: every bit position is given a non-zero vector of
``radius + 1`` bits, and for every such vector *v* one table hashes the positions whose vector has an odd
product with *v*.  The vectors of ``radius`` differing positions never span the whole space, so some *v* is
orthogonal to all of them, and in its table the two fingerprints agree on every hashed bit.

Within a bucket, fingerprints can differ only in the bits its table leaves out.  Two of them are within
two bits exactly if some value lies within one bit of both.  So each fingerprint is listed under itself and
under each value one free bit away.  A list holds 65 fingerprints at most, however many near copies a
bucket has, and all those in it are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresignal.llm.components import connected_components
from hiresignal.llm.texts import identified, map_batches
from hiresignal.operators.staging import stage

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the hashes of all word shingles, repeats included; 0 without words.

    A bit is set if it is set in over half of the hashes.  A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    line = b" ".join(words)
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[last:])], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):  # a byte for each bit of each hash
        bits = np.unpackbits(hashes[part:part + 4096].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_id and fingerprint (as a signed number) of every document; a null text has no words."""
    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(text, shingle_words) for text in batch["text"].to_pylist()], np.uint64)
        return pa.record_batch({"doc_id": batch["doc_id"], "text_id": batch["text_id"],
                                "fingerprint": values.view(np.int64)})

    return map_batches(identified(docs), compute, "doc_id long, text_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """The hashed bits of each table, as signed 64-bit numbers."""
    vectors = range(1, 2 ** (radius + 1))
    given = [vectors[i % len(vectors)] for i in range(BITS)]
    masks = [sum(1 << i for i in range(BITS) if (given[i] & v).bit_count() % 2) for v in vectors]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def fingerprint_links(nodes: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between the ``node`` of distinct fingerprints that connect all within ``radius`` bits (1 or 2)."""
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = F.array(*map(F.lit, covering_masks(radius)))
    tables = (nodes.select("node", "fingerprint", F.explode(masks).alias("mask"))
              .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    shared = tables.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    flips = F.array(F.lit(0), *(F.lit(1 << i if i < BITS - 1 else -1 << i) for i in range(BITS)))
    near = (tables.join(shared, ["mask", "bucket"], "left_semi")
            .select("node", "fingerprint", F.explode(F.filter(
                flips, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)).alias("flip"))
            .withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("flip"))))
    # With a radius of one bit, only the fingerprint that a list is named for is near all others in it.
    centre = F.lit(True) if radius == 2 else F.col("flip") == 0
    lists = near.groupBy("value").agg(
        F.collect_set("node").alias("nodes"), F.min(F.when(centre, F.col("node"))).alias("a"))
    return (lists.where(F.col("a").isNotNull() & (F.size("nodes") > 1))
            .select("a", F.explode("nodes").alias("b")).where("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, text_id, fingerprint and component_id, the smallest doc_id reachable over links, for every document.

    Rows without an id are never a group's representative; their component_id is that of the documents with
    the same fingerprint, and null if there are none.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    groups = connected_components(fingerprint_links(nodes, radius))
    # Written out, so that Spark can split the next join where many documents share a fingerprint.
    named = stage(nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return marked.join(named, "fingerprint", "left").select("doc_id", "text_id", "fingerprint", "component_id")
