"""Job listings of all sources in one table, and silver postings fed by crawled pages."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.plans.pipeline import job_store, warehouse_root
from hiresignal.plans.postings import build_postings, postings_load
from hiresignal.plans.postings_reports import SILVER_POSTINGS_SQL
from hiresignal.plans.remote import remote_jobs_load
from hiresignal.plans.remote_reports import SILVER_REMOTE_SQL
from hiresignal.session import AS_OF
from hiresignal.sources.pages import job_page_rows
from hiresignal.sources.keyed import KeyedTable, read_stored
from hiresignal.sources.sinks import VersionedTable, write_snapshot
from hiresignal.sources.tables import read_table

LISTING_COLUMNS = ["source", "listing_id", "url", "job_title", "company", "location", "country_code", "technologies",
                   "primary_technology", "tags", "salary_min", "salary_max", "salary_currency", "data_quality_score"]


def listings_of(postings: DataFrame, remote: DataFrame) -> DataFrame:
    """Every posting and every remote job; columns that only one side has are null on the other."""
    remote = remote.withColumnsRenamed(
        {"company_name": "company", "job_location": "location", "job_url": "url", "job_tags": "tags"})
    both = (postings.withColumns({"source": F.lit("postings"), "listing_id": F.col("url")})
            .unionByName(remote.withColumns({"source": F.lit("remote"), "listing_id": F.col("job_id")}),
                         allowMissingColumns=True))
    code = F.upper("country_code")
    return both.withColumn("country_code", F.when(code != "UNKNOWN", code)).select(*LISTING_COLUMNS)


def run_job_listings(spark: SparkSession, data_dir: str, warehouse_dir: str) -> str:
    """Write the combined table as its next version and return its path."""
    rows = listings_of(postings_load(spark, data_dir), remote_jobs_load(spark, data_dir))
    return VersionedTable(spark, f"{warehouse_dir}/silver/job_listings").commit(rows)


def job_listings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and remote jobs in one stored table, for analyses over the whole job market."""
    return spark.read.parquet(run_job_listings(spark, data_dir, f"{warehouse_root(spark)}/listings-{uuid.uuid4().hex[:12]}"))


def run_postings_from_pages(spark: SparkSession, data_dir: str, warehouse_dir: str, as_of: dt.datetime = AS_OF) -> str:
    """Extract job pages, store them as a bronze snapshot and insert urls that silver postings lack.

    Of several pages with one url the earliest counts.  A second run adds no posting and changes none.
    """
    bronze = f"{warehouse_dir}/bronze/job_postings"
    snapshot = write_snapshot(job_page_rows(read_table(spark, data_dir, "job_pages")), bronze)
    extracted = spark.read.parquet(f"{bronze}/snapshot_id={snapshot}")
    incoming = build_postings(extracted, read_table(spark, data_dir, "country_lookup"), as_of, ["scraped_at", "page_id"])
    return KeyedTable(spark, f"{warehouse_dir}/silver/postings", ["url"]).insert_new(incoming)


def postings_from_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver postings built from the crawled job pages alone."""
    return read_stored(spark, run_postings_from_pages(spark, data_dir, job_store(spark, "postings-from-pages", data_dir)))


# The combined listing table in DuckDB SQL.
JOB_LISTINGS_UNION_SQL = f"""
SELECT * FROM ({SILVER_POSTINGS_SQL}
  SELECT 'postings' AS source, url AS listing_id, url, job_title, company, location,
         nullif(upper(country_code), 'UNKNOWN') AS country_code, technologies, primary_technology, NULL AS tags,
         NULL AS salary_min, NULL AS salary_max, NULL AS salary_currency, data_quality_score FROM postings)
UNION ALL
SELECT * FROM ({SILVER_REMOTE_SQL}
  SELECT 'remote', job_id, job_url, job_title, company_name, job_location, nullif(upper(country_code), 'UNKNOWN'),
         NULL, NULL, job_tags, salary_min, salary_max, salary_currency, data_quality_score FROM remote)
"""
