"""Streaming versions of the screening, trends and remote-job loads.

Each job reads a raw table folder as an append-only file stream and merges
every micro-batch into versioned tables with keyed, order-aware upserts.
Keyed merges make a replayed batch harmless, and the stream checkpoint
(under the warehouse folder) makes a restart resume where it stopped.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.operators.dedup import keep_latest
from hiresignal.plans import remote as remote_plan
from hiresignal.plans import trends as trends_plan
from hiresignal.schemas import raw_schema
from hiresignal.session import AS_OF
from hiresignal.sources import responses as R
from hiresignal.plans.screening import store_responses
from hiresignal.sources.keyed import KeyedTable, read_stored
from hiresignal.sources.tables import table_path

REMOTE_COLUMNS = [
    "job_id", "job_title", "company_name", "country_code", "job_level_standardized",
    "job_type_standardized", "salary_min", "salary_max", "salary_avg", "has_salary_info", "tags_count",
]


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as an append-only stream of Parquet files.

    A table kept as one ``<name>.parquet`` file is watched through its folder
    with a file-name filter; a ``<name>/`` folder of parts is watched directly.
    """
    reader = spark.readStream.schema(raw_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .queryName(f"{name}-{uuid.uuid4().hex[:8]}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- screening -------------------------------------------------------------

def run_responses_stream_screen(spark: SparkSession, data_dir: str, store: str,
                                files_per_batch: int | None = None) -> DataFrame:
    def handler(batch: DataFrame, batch_id: int) -> None:
        store_responses(spark, batch, store)

    _run(stream_table(spark, data_dir, "api_responses", files_per_batch), handler,
         f"{store}/_checkpoints/screen", "screen")
    return R.screening_result(read_stored(spark, f"{store}/bronze/responses"))


def responses_stream_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen api_responses as a stream; returns the final screening table."""
    from hiresignal.plans.pipeline import job_store

    store = job_store(spark, "stream-screen", data_dir)
    return run_responses_stream_screen(spark, data_dir, store)


# --- trends ----------------------------------------------------------------

def trends_batch(spark: SparkSession, batch: DataFrame, store: str, as_of: dt.datetime = AS_OF) -> None:
    """Upsert one batch of points: the higher arrival wins across batches."""
    latest = keep_latest(trends_plan.prepare_points(batch), trends_plan.KEY, ["arrival"])
    incoming = trends_plan.finish(latest, as_of, keep=["arrival"])
    KeyedTable(spark, f"{store}/silver/trends", trends_plan.KEY).upsert(incoming, ["arrival"])


def run_trends_stream_upsert(spark: SparkSession, data_dir: str, store: str,
                             files_per_batch: int | None = None) -> DataFrame:
    def handler(batch: DataFrame, batch_id: int) -> None:
        trends_batch(spark, batch, store)

    _run(stream_table(spark, data_dir, "search_interest", files_per_batch), handler,
         f"{store}/_checkpoints/trends", "trends")
    return read_stored(spark, f"{store}/silver/trends").select(*trends_plan.COLUMNS)


def trends_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain silver trends from search_interest read as a stream; returns the table."""
    from hiresignal.plans.pipeline import job_store

    store = job_store(spark, "stream-trends", data_dir)
    return run_trends_stream_upsert(spark, data_dir, store)


# --- remote jobs -----------------------------------------------------------

def remote_batch(spark: SparkSession, batch: DataFrame, store: str, as_of: dt.datetime = AS_OF) -> None:
    """Quarantine rejects and upsert each job's newest version from one batch."""
    KeyedTable(spark, f"{store}/quarantine/responses", ["response_id"]).insert_new(R.rejected(batch))
    listings = R.decode_remote_feed(batch).where(F.col("id").isNotNull())
    latest = keep_latest(listings, ["id"], remote_plan.VERSION_ORDER)
    incoming = remote_plan.standardize(latest, as_of, keep_order=True)
    KeyedTable(spark, f"{store}/silver/remote", ["job_id"]).upsert(incoming, ["_version"])


def run_remote_jobs_stream_upsert(spark: SparkSession, data_dir: str, store: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    def handler(batch: DataFrame, batch_id: int) -> None:
        remote_batch(spark, batch, store)

    _run(stream_table(spark, data_dir, "api_responses", files_per_batch), handler,
         f"{store}/_checkpoints/remote", "remote")
    return read_stored(spark, f"{store}/silver/remote").select(*REMOTE_COLUMNS)


def remote_jobs_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain silver remote jobs from api_responses read as a stream; returns the table."""
    from hiresignal.plans.pipeline import job_store

    store = job_store(spark, "stream-remote", data_dir)
    return run_remote_jobs_stream_upsert(spark, data_dir, store)
