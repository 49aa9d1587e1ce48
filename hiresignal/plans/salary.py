"""Salary silver loads: monthly average salaries and salary-bucket histograms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import map_lookup, ntz_literal, stable_id
from hiresignal.operators.dedup import keep_latest
from hiresignal.session import AS_OF
from hiresignal.sources import responses as R
from hiresignal.sources.keyed import KeyedTable
from hiresignal.sources.tables import read_table

JOB_TITLE = "it-jobs"
HISTORY_KEY = ["job_title", "country_code", "date"]
HISTOGRAM_KEY = ["job_title", "country_code", "salary_range", "date"]
HISTORY_COLUMNS = ["id", "date", "job_title", "country_code", "average_salary", "processed_at", "data_quality_score"]


def month_start(key) -> F.Column:
    """First day of the month named by 'yyyy-MM' or 'yyyy-MM-dd'; else NULL."""
    return F.coalesce(
        F.try_to_date(key, "yyyy-MM"),
        F.trunc(F.try_to_date(key, "yyyy-MM-dd"), "month"))


def build_salary_history(responses: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver monthly salaries per (job title, country, month).

    Country labels map exactly to codes (other labels are dropped); the
    entry of the latest response by (fetched_at, response_id) wins, even
    when its salary is NULL.
    """
    entries = R.decode_salary_history(responses).select(
        F.lit(JOB_TITLE).alias("job_title"),
        map_lookup(rules.SALARY_COUNTRY_LABELS, F.col("country_label")).alias("country_code"),
        month_start(F.col("month_key")).alias("date"),
        "average_salary", "fetched_at", "response_id")
    entries = entries.where(F.col("country_code").isNotNull() & F.col("date").isNotNull())
    latest = keep_latest(entries, HISTORY_KEY, ["fetched_at", "response_id"])
    return latest.select(
        stable_id(*HISTORY_KEY).alias("id"), "date", "job_title", "country_code",
        F.col("average_salary").cast("decimal(15,2)").alias("average_salary"),
        ntz_literal(as_of).alias("processed_at"),
        F.lit(85).alias("data_quality_score"))


def build_salary_histogram(responses: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver job counts per salary bucket, country and snapshot date."""
    entries = R.decode_salary_histogram(responses).select(
        F.lit(JOB_TITLE).alias("job_title"),
        map_lookup(rules.SALARY_COUNTRY_LABELS, F.col("country_label")).alias("country_code"),
        "salary_range", "job_count",
        F.to_date("fetched_at").alias("date"), "fetched_at", "response_id")
    entries = entries.where(
        F.col("country_code").isNotNull() & F.col("salary_range").isNotNull()
        & F.col("job_count").isNotNull())
    latest = keep_latest(entries, HISTOGRAM_KEY, ["fetched_at", "response_id"])
    return latest.select(
        stable_id(*HISTOGRAM_KEY).alias("id"), "date", "job_title", "country_code",
        "salary_range", F.col("job_count").cast("bigint").alias("job_count"),
        ntz_literal(as_of).alias("processed_at"),
        F.lit(80).alias("data_quality_score"))


def salary_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver monthly salary table from the landed salary-history responses."""
    return build_salary_history(read_table(spark, data_dir, "api_responses"))


def salary_histogram_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver salary-histogram table from the landed histogram responses."""
    return build_salary_histogram(read_table(spark, data_dir, "api_responses"))


def run_salary_history_load(spark: SparkSession, responses: DataFrame, warehouse_dir: str, as_of: dt.datetime = AS_OF) -> str:
    """Upsert the salary table from the stored responses; as all are decoded, incoming rows hold the latest values."""
    return KeyedTable(spark, f"{warehouse_dir}/silver/salary", HISTORY_KEY).upsert(build_salary_history(responses, as_of))


def run_salary_histogram_load(spark: SparkSession, responses: DataFrame, warehouse_dir: str, as_of: dt.datetime = AS_OF) -> str:
    """Upsert the histogram table from the stored responses, likewise."""
    return KeyedTable(spark, f"{warehouse_dir}/silver/salary_histogram", HISTOGRAM_KEY).upsert(
        build_salary_histogram(responses, as_of))
