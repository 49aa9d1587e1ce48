"""Queries over crawled job-board pages: postings, job links and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiresignal.sources import pages as P
from hiresignal.sources.sinks import write_snapshot
from hiresignal.sources.tables import read_table


def job_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze posting rows (title, company, location, terms, seniority) from job pages."""
    return P.job_page_rows(read_table(spark, data_dir, "job_pages"))


def job_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct absolute job links found on each listing page."""
    return P.job_links(read_table(spark, data_dir, "job_pages"))


def category_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category checkbox (value, label) pairs of the board's search page."""
    return P.categories(read_table(spark, data_dir, "job_pages"))


def run_job_page_extract(spark: SparkSession, data_dir: str, warehouse_dir: str) -> str:
    """Write the extracted rows as a new bronze postings snapshot."""
    return write_snapshot(job_page_extract(spark, data_dir), f"{warehouse_dir}/bronze/job_postings")
