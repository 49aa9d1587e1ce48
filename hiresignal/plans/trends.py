"""Search-interest silver load: one current value per keyword, country and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions.common import ntz_literal, stable_id
from hiresignal.operators.dedup import keep_latest
from hiresignal.operators.filters import drop_sparse_rows
from hiresignal.session import AS_OF
from hiresignal.sources.keyed import KeyedTable
from hiresignal.sources.tables import read_table
from hiresignal.sources.wide_frames import decode_search_frames

KEY = ["keyword", "country_code", "date"]
QUALITY = 90
COLUMNS = ["id", "date", "keyword", "country_code", "search_frequency", "processed_at",
           "data_quality_score"]


def prepare_points(points: DataFrame) -> DataFrame:
    """Filter landed points and shape them as silver rows plus their arrival.

    Rows without a frequency are dropped, as are rows where 70% or more of
    keyword, country, date and frequency are NULL.
    """
    usable = points.where(F.col("search_frequency").isNotNull())
    usable = drop_sparse_rows(usable, ["keyword", "country", "date", "search_frequency"], 0.7)
    return usable.select(
        "date", "keyword", F.col("country").alias("country_code"),
        F.col("search_frequency").cast("int").alias("search_frequency"), "arrival")


def finish(rows: DataFrame, as_of: dt.datetime = AS_OF, keep: list[str] | None = None) -> DataFrame:
    return rows.select(
        stable_id(*KEY).alias("id"), "date", "keyword", "country_code", "search_frequency",
        ntz_literal(as_of).alias("processed_at"),
        F.lit(QUALITY).alias("data_quality_score"), *(keep or []))


def build_trends(points: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver trends: the highest-arrival point wins per (keyword, country, day).

    Revisions of a day and re-landed copies collapse to the latest; partial
    points are kept.  NULL keyword or country is its own key value.
    """
    latest = keep_latest(prepare_points(points), KEY, ["arrival"])
    return finish(latest, as_of)


def trends_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trends table built from the landed search-interest points."""
    return build_trends(read_table(spark, data_dir, "search_interest"))


def with_arrival(latest: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver rows that still carry ``arrival`` for order-aware upserts."""
    return finish(latest, as_of, keep=["arrival"])


def run_trends_load(spark: SparkSession, data_dir: str, warehouse_dir: str,
                    as_of: dt.datetime = AS_OF) -> str:
    """Upsert the silver trends table; the stored table keeps each row's arrival.

    With arrival stored, the newest point wins whichever run or streaming
    batch brings it, and a rerun over the same input changes nothing.
    """
    latest = keep_latest(prepare_points(read_table(spark, data_dir, "search_interest")), KEY, ["arrival"])
    incoming = with_arrival(latest, as_of)
    return KeyedTable(spark, f"{warehouse_dir}/silver/trends", KEY).upsert(incoming, ["arrival"])


def search_interest_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily search interest per keyword and country from the frames as they were fetched."""
    return decode_search_frames(read_table(spark, data_dir, "search_frames"))
