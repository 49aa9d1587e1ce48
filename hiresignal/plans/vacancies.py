"""Listings that advertise the same vacancy, on either job board or under a new url.

An employer may list one job title thousands of times.  Listings of a day always belong together if employer, title and
country agree, so vacancies are told apart on one row for each day, and no task orders all listings of an employer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal.functions.common import strip
from hiresignal.functions.postings import without_legal_forms
from hiresignal.operators.staging import stage
from hiresignal.plans.listings import listings_of
from hiresignal.plans.postings import postings_load
from hiresignal.plans.remote import remote_feed_decode, remote_jobs_load
from hiresignal.sources.tables import read_table

# A listing first seen later than this after the one before it advertises a new vacancy.
LONGEST_GAP = "INTERVAL 720 HOURS"
SAME = ["employer", "title", "country"]


def comparable(text: Column) -> Column:
    """Text as it is compared: without outer white space, in lower case, each run of white space as one space."""
    return F.lower(F.regexp_replace(strip(text), r"(?U)\s+", " "))


def first_sightings(postings: DataFrame, remote: DataFrame) -> DataFrame:
    """When each listing was first scraped or fetched."""
    scraped = postings.groupBy(F.col("url").alias("listing_id")).agg(F.min("scraped_at").alias("first_seen"))
    fetched = remote.where("id is not null").groupBy(F.col("id").cast("string").alias("listing_id")).agg(F.min("fetched_at").alias("first_seen"))
    return scraped.withColumn("source", F.lit("postings")).unionByName(fetched.withColumn("source", F.lit("remote")))


def matched(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """Every listing with the vacancy that it belongs to, named by its first listing, and that vacancy's number of listings.

    A listing whose employer, title or country is missing or unknown is a vacancy of its own.
    """
    listing = F.struct("first_seen", "source", "listing_id")
    rows = listings.join(seen, ["source", "listing_id"], "left").select(
        "source", "listing_id", "first_seen", F.to_date("first_seen").alias("day"), listing.alias("listing"),
        comparable(without_legal_forms(F.col("company"))).alias("employer"), comparable(F.col("job_title")).alias("title"),
        comparable(F.col("country_code")).alias("country"))
    rows = stage(rows, "comparable-listings")
    known = F.lit(True)
    for name in (*SAME, "day"):
        known &= F.coalesce(~F.col(name).cast("string").isin("", "unknown"), F.lit(False))
    days = rows.where(known).groupBy(*SAME, "day").agg(
        F.min("listing").alias("first"), F.max("first_seen").alias("latest"), F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy(*SAME).orderBy("day")
    near = F.col("first.first_seen") <= F.lag("latest").over(by_day) + F.expr(LONGEST_GAP)
    days = days.withColumn("starts", F.when(near, 0).otherwise(1)).withColumn("vacancy", F.sum("starts").over(by_day))
    whole = Window.partitionBy(*SAME, "vacancy")
    days = days.select(*SAME, "day", F.min("first").over(whole).alias("first"), F.sum("n").over(whole).alias("vacancy_listings"))
    grouped = rows.where(known).join(days, [*SAME, "day"])
    alone = rows.where(~known).withColumns({"first": F.col("listing"), "vacancy_listings": F.lit(1).cast("long")})
    return grouped.unionByName(alone).select(
        "source", "listing_id", "first_seen", F.col("first.source").alias("vacancy_source"),
        F.col("first.listing_id").alias("vacancy_listing_id"), "vacancy_listings")


def vacancy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vacancy of every listing, so that an opening is counted once however often it is advertised."""
    seen = first_sightings(read_table(spark, data_dir, "job_postings"), remote_feed_decode(spark, data_dir))
    return matched(listings_of(postings_load(spark, data_dir), remote_jobs_load(spark, data_dir)), seen)
