"""Job-posting silver load: first scrape per URL, cleaned, classified and scored."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions import postings as fp
from hiresignal.functions.common import nan_text_to_null, ntz_literal, stable_id, strip_or_unknown
from hiresignal.functions.country import location_country_codes as resolve_locations
from hiresignal.operators.dedup import keep_earliest
from hiresignal.session import AS_OF
from hiresignal.sources.keyed import KeyedTable
from hiresignal.sources.tables import read_table

SILVER_COLUMNS = [
    "id", "job_title", "job_title_category", "company", "location", "country_code",
    "technologies", "tech_count", "primary_technology", "job_type", "category", "url",
    "processed_at", "data_quality_score",
]
_TEXT_COLUMNS = ["job_title", "job_title_category", "company", "location", "country_code",
                 "primary_technology", "job_type", "category"]


def distinct_locations(postings: DataFrame) -> DataFrame:
    # Equal texts are brought together first, so that few are stripped.
    return postings.select("location").distinct().select(strip_or_unknown("location").alias("location")).distinct()


def build_postings(postings: DataFrame, lookup: DataFrame, as_of: dt.datetime = AS_OF,
                   order: Sequence[str] = ("arrival",)) -> DataFrame:
    """Silver postings: the first scrape per URL in ``order``, cleaned and scored."""
    first = keep_earliest(postings, ["url"], order)
    # The code is a function of the location text alone, so the mapping can be
    # built from all scraped rows without waiting for the de-duplication.
    codes = resolve_locations(distinct_locations(postings), lookup)
    title = strip_or_unknown("job_title")
    techs = fp.normalize_tech_list(F.col("technologies"))
    base = first.select(
        "url",
        title.alias("job_title"),
        fp.categorize_title(title).alias("job_title_category"),
        fp.clean_company(F.col("company")).alias("company"),
        strip_or_unknown("location").alias("location"),
        techs.alias("technologies"),
        F.size(techs).cast("int").alias("tech_count"),
        fp.normalize_seniority(F.col("job_type")).alias("job_type"),
        fp.slug_category(F.col("category")).alias("category"))
    joined = base.join(codes, "location", "left")
    scored = joined.select(
        "*",
        fp.primary_technology(F.col("technologies")).alias("primary_technology"),
        fp.posting_quality(F.col("job_title"), F.col("company"), F.col("country_code"),
                           F.col("tech_count")).alias("data_quality_score"),
        stable_id("url").alias("id"),
        ntz_literal(as_of).alias("processed_at"))
    finished = scored.withColumns({c: nan_text_to_null(F.col(c)) for c in _TEXT_COLUMNS})
    return finished.select(*SILVER_COLUMNS)


def postings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver postings table from the scraped job postings."""
    return build_postings(read_table(spark, data_dir, "job_postings"),
                          read_table(spark, data_dir, "country_lookup"))


def location_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country code of every distinct (stripped) posting location."""
    postings = read_table(spark, data_dir, "job_postings")
    return resolve_locations(distinct_locations(postings), read_table(spark, data_dir, "country_lookup"))


def run_postings_load(spark: SparkSession, data_dir: str, warehouse_dir: str,
                      as_of: dt.datetime = AS_OF) -> str:
    """Insert postings whose URL is not yet in the silver table; others stay as they are."""
    incoming = build_postings(read_table(spark, data_dir, "job_postings"),
                              read_table(spark, data_dir, "country_lookup"), as_of)
    return KeyedTable(spark, f"{warehouse_dir}/silver/postings", ["url"]).insert_new(incoming)
