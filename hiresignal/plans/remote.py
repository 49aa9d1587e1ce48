"""Remote-job silver load: each job's latest version, standardized."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions import remote as fm
from hiresignal.functions.common import ntz_literal
from hiresignal.operators.dedup import keep_latest
from hiresignal.session import AS_OF
from hiresignal.sources import responses as R
from hiresignal.sources.keyed import KeyedTable
from hiresignal.sources.sinks import read_snapshot, write_snapshot
from hiresignal.sources.tables import read_table

VERSION_ORDER = ["fetched_at", "response_id", "position"]

SILVER_COLUMNS = [
    "job_id", "job_title", "company_name", "company_logo", "job_location", "country_code",
    "job_level", "job_level_standardized", "job_type", "job_type_standardized",
    "publication_date", "job_description", "job_url", "job_industry", "salary_currency",
    "salary_min", "salary_max", "salary_avg", "job_tags", "tags_count", "has_salary_info",
    "processed_date", "data_quality_score",
]


def remote_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze remote-job rows: one per listing of each accepted feed response."""
    return R.decode_remote_feed(read_table(spark, data_dir, "api_responses"))


def standardize(listings: DataFrame, as_of: dt.datetime = AS_OF, keep_order: bool = False) -> DataFrame:
    """Silver columns of remote listings (one row in, one row out)."""
    lo = F.col("annualSalaryMin").cast("decimal(15,2)")
    hi = F.col("annualSalaryMax").cast("decimal(15,2)")
    out = listings.select(
        F.col("id").cast("string").alias("job_id"),
        fm.space_trim("jobTitle").alias("job_title"),
        fm.space_trim("companyName").alias("company_name"),
        F.col("companyLogo").alias("company_logo"),
        fm.space_trim("jobGeo").alias("job_location"),
        fm.country_from_geo(F.col("jobGeo")).alias("country_code"),
        F.col("jobLevel").alias("job_level"),
        fm.standard_level(F.col("jobLevel")).alias("job_level_standardized"),
        F.col("jobType").alias("job_type"),
        fm.standard_type(F.col("jobType")).alias("job_type_standardized"),
        F.col("pubDate").alias("publication_date"),
        fm.space_trim("jobExcerpt").alias("job_description"),
        F.col("url").alias("job_url"),
        F.col("jobIndustry").alias("job_industry"),
        F.col("salaryCurrency").alias("salary_currency"),
        lo.alias("salary_min"), hi.alias("salary_max"),
        fm.salary_midpoint(lo, hi).alias("salary_avg"),
        F.col("tags").alias("job_tags"),
        F.coalesce(F.size("tags"), F.lit(0)).cast("int").alias("tags_count"),
        (lo.isNotNull() | hi.isNotNull()).alias("has_salary_info"),
        ntz_literal(as_of).alias("processed_date"),
        F.lit(100).alias("data_quality_score"),
        *([F.struct(*VERSION_ORDER).alias("_version")] if keep_order else []))
    return out


def build_remote(listings: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver remote jobs: per id, the latest version by (fetched_at, response, position)."""
    latest = keep_latest(listings.where(F.col("id").isNotNull()), ["id"], VERSION_ORDER)
    return standardize(latest, as_of)


def remote_jobs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver remote-job table from the landed remote feeds."""
    return build_remote(remote_feed_decode(spark, data_dir))


def run_remote_jobs_load(spark: SparkSession, responses: DataFrame, warehouse_dir: str,
                         as_of: dt.datetime = AS_OF) -> dict[str, str]:
    """Snapshot the bronze rows of the stored responses and upsert silver remote on job_id from the snapshot.

    The stored table keeps each row's version so that an older version
    arriving later (for example through the streaming job) never wins.  The
    current silver rows are also written as plain Parquet, without versions.
    """
    listings, bronze = R.decode_remote_feed(responses), f"{warehouse_dir}/bronze/remote_jobs"
    written = {"bronze_snapshot": write_snapshot(listings, bronze)}
    decoded = read_snapshot(spark, bronze, written["bronze_snapshot"], listings.schema)
    latest = keep_latest(decoded.where(F.col("id").isNotNull()), ["id"], VERSION_ORDER)
    table = KeyedTable(spark, f"{warehouse_dir}/silver/remote", ["job_id"])
    written["silver"] = table.upsert(standardize(latest, as_of, keep_order=True), ["_version"])
    written["export"] = f"{warehouse_dir}/export/remote_jobs"
    table.read().select(*SILVER_COLUMNS).write.mode("overwrite").parquet(written["export"])
    return written


def _feed_decode_sql() -> str:
    from hiresignal.plans.screening import SCREENED_RESPONSES_SQL

    def text_or_joined(path: str) -> str:
        return (f"CASE WHEN json_type(json_extract(job, '{path}')) = 'ARRAY' "
                f"THEN array_to_string(from_json(json_extract(job, '{path}'), '[\"VARCHAR\"]'), ', ') "
                f"ELSE json_extract_string(job, '{path}') END")

    texts = ", ".join(f"json_extract_string(job, '$.{t}') AS {t}"
                      for t in ["jobTitle", "companyName", "companyLogo", "jobGeo", "jobLevel"])
    return f"""
WITH screened AS ({SCREENED_RESPONSES_SQL}),
jobs AS (
  SELECT r.response_id, CAST(e.key AS INTEGER) AS position, r.request['geo'] AS geo, r.fetched_at,
         e.value AS job
  FROM (SELECT * FROM screened WHERE source = 'remote_jobs' AND reject_reason IS NULL) r,
       json_each(r.body, '$.jobs') e
)
SELECT response_id, position, geo, fetched_at, TRY_CAST(json_extract_string(job, '$.id') AS BIGINT) AS id,
       {texts}, {text_or_joined('$.jobType')} AS jobType,
       json_extract_string(job, '$.pubDate') AS pubDate, json_extract_string(job, '$.jobExcerpt') AS jobExcerpt,
       json_extract_string(job, '$.url') AS url, {text_or_joined('$.jobIndustry')} AS jobIndustry,
       from_json(json_extract(job, '$.tags'), '["VARCHAR"]') AS tags,
       TRY_CAST(json_extract_string(job, '$.annualSalaryMin') AS DOUBLE) AS annualSalaryMin,
       TRY_CAST(json_extract_string(job, '$.annualSalaryMax') AS DOUBLE) AS annualSalaryMax,
       json_extract_string(job, '$.salaryCurrency') AS salaryCurrency
FROM jobs
"""


# Bronze remote-job rows in DuckDB SQL.
REMOTE_FEED_DECODE_SQL = _feed_decode_sql()
