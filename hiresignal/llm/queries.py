"""The corpus operators applied to the stored tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.llm.backoff_lm import score_texts
from hiresignal.llm.block_repeats import remove_repeats
from hiresignal.llm.bm25_decontamination import contaminated_documents
from hiresignal.llm.bpe_lexicon import encode_and_decode
from hiresignal.llm.byte_bpe import decode_bytes, encode_bytes
from hiresignal.llm.covering_simhash import near_duplicate_groups
from hiresignal.llm.html_mincut import extract_main_text
from hiresignal.llm.importance_sampling import draw, importance_scores
from hiresignal.llm.license_diagonals import license_labels
from hiresignal.llm.line_dedup import keep_lines, repeated_line_bitmaps
from hiresignal.llm.periodic_runs import collapse_runs
from hiresignal.llm.quality_ftrl import quality_score, train_quality
from hiresignal.llm.quality_ledger import passes, quality_ledger
from hiresignal.llm.texts import read_corpus

VOCABULARY, BYTE_RANKS = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
# Documents with a lower score are of poor quality.
QUALITY_THRESHOLD = 0.3


def id_share(divisor: int):
    """A stable number from 0 to ``divisor`` - 1 for each document, to hold some of them out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def tokenizer_file(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    return tokenized(read_corpus(spark, data_dir, "documents")).drop("ids")


def tokenized(docs: DataFrame) -> DataFrame:
    """Ids of every document, their number, and digests of them and of what they decode to."""
    return encode_and_decode(docs, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"), "ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six in seven of them."""
    held_out = id_share(7) == 2
    return (score_texts(read_corpus(spark, data_dir, "documents"), ~held_out)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, the rules it breaks and whether the strict policy keeps it."""
    return quality_ledger(read_corpus(spark, data_dir, "documents")).withColumns(
        {"base_failed": ~passes("base-1"), "kept": passes("strict-1")})


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_labels(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def quality_weights(spark: SparkSession, docs: DataFrame, data_dir: str):
    """The classifier's weights, learned from four in five of the labelled documents."""
    return train_quality(docs, read_corpus(spark, data_dir, "labels").where(id_share(5) != 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a classifier that never saw the labels of a fifth of them."""
    docs = read_corpus(spark, data_dir, "documents")
    score = quality_score(F.col("text"), quality_weights(spark, docs, data_dir), spark)
    return docs.select("doc_id", F.coalesce(id_share(5) == 0, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, and which."""
    return contaminated_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark")).drop("text_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every document keeps once lines shared by many are left in one document each."""
    docs = read_corpus(spark, data_dir, "documents")
    return keep_lines(docs, repeated_line_bitmaps(docs)).select("doc_id", "n_lines", "n_dropped", sha256("kept").alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document keeps once passages of earlier documents are cut."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha256("kept").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the order in which a tenth of the longer ones were drawn by it."""
    scored = importance_scores(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"), seed="2024")
    return draw(scored, 10, F.col("n_words") >= 20).select("doc_id", "n_features", "weight", "score", "rank")


def repetition_digests(docs: DataFrame) -> DataFrame:
    """How often every document repeats itself with a fixed period, the longest such run, and digests of all runs and of the rest."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        sha256("kept").alias("collapsed_sha256"))


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token count of every document, and digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_file(BYTE_RANKS)
    return decode_bytes(encode_bytes(read_corpus(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
