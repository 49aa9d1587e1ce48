"""Prepares a text corpus for training: filters it, removes copies and benchmark items, and encodes it.

``run`` reads the table ``documents`` and applies ``STAGES`` in order.  Each stage is written out before the
next one reads it.  All but the last return the columns that they were given.  Rows that repeat both id and text
are one document; a null text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.llm.bm25_decontamination import holds_benchmark_item
from hiresignal.llm.covering_simhash import near_duplicate_groups
from hiresignal.llm.line_dedup import keep_lines, repeated_line_bitmaps
from hiresignal.llm.quality_ftrl import quality_score
from hiresignal.llm.queries import QUALITY_THRESHOLD, quality_weights, tokenized
from hiresignal.llm.texts import read_corpus, same_text, with_others
from hiresignal.operators.staging import stage


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows of ``others`` and text."""
    return rows.select(*(F.col("text").cast("string") if name == "text" else F.col("others")[name].alias(name)
                         for name in docs.columns))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_score(F.col("text"), quality_weights(spark, docs, sf_dir), spark) >= QUALITY_THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; n_chars is counted anew."""
    kept = keep_lines(docs, repeated_line_bitmaps(docs)).withColumnRenamed("kept", "text")
    kept = restored(kept, docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = near_duplicate_groups(docs)
    # Groups in which no document has an id are told apart by fingerprint.
    group = ["component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    first = groups.groupBy(*group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("first"))
    first = first.select("first.doc_id", "first.text_id")
    texts = with_others(docs)
    # Of rows that repeat both id and text, the one whose other columns come first.
    left = texts.join(first, same_text(texts, first), "left_semi").groupBy("doc_id", "text_id").agg(
        F.min_by(F.struct("text", "others"), F.to_json("others")).alias("row"))
    return restored(left.select("row.*"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return docs.where(~holds_benchmark_item(F.col("text"), read_corpus(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests that a reader can check them by."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
