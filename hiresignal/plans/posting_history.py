"""Every version of each job posting, with the time it was valid.

A posting is scraped again and again, and some postings far more often than others.  So no task orders all scrapes of
one url: scrapes are first compared within each day, and the days of a url, few whatever the number of scrapes, are then
joined where one ends as the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal.functions import postings as fp
from hiresignal.functions.common import nan_text_to_null, strip_or_unknown
from hiresignal.functions.country import location_country_codes
from hiresignal.operators.staging import stage
from hiresignal.plans.pipeline import job_store
from hiresignal.plans.postings import distinct_locations
from hiresignal.sources.sinks import VersionedTable
from hiresignal.sources.tables import read_table

VALUES = ["job_title", "company", "place", "technologies"]


def daily_runs(postings: DataFrame) -> DataFrame:
    """Scrapes of a url and day that follow each other without a change, as one row.

    ``run`` numbers them from 1; ``values`` are those of the first scrape, and ``state`` is what a change is judged by.
    """
    scrapes = postings.select(
        "url", F.to_date("scraped_at").alias("day"), "scraped_at", F.struct("scraped_at", "arrival").alias("order"), F.struct(
            nan_text_to_null(strip_or_unknown("job_title")).alias("job_title"),
            nan_text_to_null(fp.clean_company(F.col("company"))).alias("company"),
            strip_or_unknown("location").alias("place"),
            fp.normalize_tech_list(F.col("technologies")).alias("technologies")).alias("values"))
    scrapes = scrapes.withColumn("state", F.struct(
        "values.job_title", "values.company", nan_text_to_null(F.col("values.place")).alias("location"),
        F.array_sort("values.technologies").alias("technologies")))
    in_day = Window.partitionBy("url", "day").orderBy("order")
    changed = ~F.lag("state").over(in_day).eqNullSafe(F.col("state"))
    numbered = scrapes.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_day))
    return numbered.groupBy("url", "day", "run").agg(
        F.min_by("values", "order").alias("values"), F.min_by("state", "order").alias("state"),
        F.min("scraped_at").alias("valid_from"), F.max("scraped_at").alias("last_seen"), F.count(F.lit(1)).alias("scrapes"))


def posting_versions(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row for each version of each url: its cleaned values, when it was valid and how often it was seen.

    A version ends when title, company, location or the set of technologies changes, also back to earlier values.
    """
    runs = stage(daily_runs(postings), "posting-runs")
    days = runs.groupBy("url", "day").agg(
        F.min_by("state", "run").alias("first"), F.max_by("state", "run").alias("last"), F.max("run").alias("runs"))
    by_day = Window.partitionBy("url").orderBy("day")
    days = days.withColumn("goes_on", F.lag("last").over(by_day).eqNullSafe(F.col("first")).cast("int"))
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("url", "day", (F.coalesce(earlier, F.lit(0)) - F.col("goes_on")).alias("before"))
    versions = (runs.join(days, ["url", "day"])
                .groupBy("url", (F.col("before") + F.col("run")).cast("int").alias("version")).agg(
                    F.min_by("values", "valid_from").alias("values"), F.min("valid_from").alias("valid_from"),
                    F.max("last_seen").alias("last_seen"), F.sum("scrapes").alias("scrapes")))
    versions = stage(versions, "posting-versions")
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    codes = location_country_codes(distinct_locations(postings), lookup).withColumnRenamed("location", "place")
    return (versions.select("*", *(F.col(f"values.{name}") for name in VALUES))
            .join(following, ["url", "version"], "left").join(codes, "place", "left")
            .select("url", "version", "job_title", "company", nan_text_to_null(F.col("place")).alias("location"),
                    nan_text_to_null(F.col("country_code")).alias("country_code"), "technologies", "valid_from", "valid_to",
                    "last_seen", "scrapes"))


def run_posting_history(spark: SparkSession, data_dir: str, warehouse_dir: str) -> str:
    """Write the history as its next version and return its path."""
    rows = posting_versions(read_table(spark, data_dir, "job_postings"), read_table(spark, data_dir, "country_lookup"))
    return VersionedTable(spark, f"{warehouse_dir}/silver/posting_history").commit(rows)


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each job posting, since postings that are scraped again change their location or technologies."""
    return spark.read.parquet(run_posting_history(spark, data_dir, job_store(spark, "posting-history", data_dir)))
