"""Repository silver load: each repository's latest sighting, cleaned and scored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal.functions import repos as fr
from hiresignal.functions.common import ntz_literal
from hiresignal.operators.dedup import keep_earliest, keep_latest
from hiresignal.session import AS_OF
from hiresignal.sources import responses as R
from hiresignal.sources.keyed import KeyedTable
from hiresignal.sources.sinks import read_snapshot, write_snapshot
from hiresignal.sources.tables import read_table

REPO_CAP = 500

SILVER_COLUMNS = [
    "id", "name", "name_cleaned", "technology_normalized", "search_type", "stars_count",
    "forks_count", "watchers_count", "open_issues_count", "created_at_cleaned",
    "collected_at_cleaned", "days_since_creation", "popularity_score", "activity_score",
    "activity_level", "processed_at", "data_quality_score",
]


def repo_search_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze sightings: one row per repository listed on an accepted search page."""
    return R.decode_repo_search(read_table(spark, data_dir, "api_responses"))


def repo_details_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records combining repository details, commits and contributors."""
    return R.decode_repo_details(read_table(spark, data_dir, "api_responses"))


def _search_type_rank() -> F.Column:
    return F.when(F.col("search_type") == "language", 0).when(F.col("search_type") == "topic", 1).otherwise(2)


def cap_per_technology(sightings: DataFrame, cap: int = REPO_CAP) -> DataFrame:
    """Per technology, the first ``cap`` repositories: language hits, then topic hits.

    Each repository counts once per technology (its first sighting in that
    order).  The first pick is a hash aggregate; only the per-technology
    ranking of distinct repositories uses a window, and Spark limits each
    window group before its shuffle.
    """
    order = F.struct(_search_type_rank().alias("st_rank"), F.col("search_type"),
                     F.col("collected_at"), F.col("response_id"), F.col("position"))
    firsts = keep_earliest(sightings.withColumn("_order", order), ["technology", "id"], ["_order"])
    w = Window.partitionBy("technology").orderBy("_order")
    ranked = firsts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)
    return ranked.select("technology", "id", F.col("rank").cast("int").alias("rank"),
                         "search_type", "name", "stars_count")


def build_repos(sightings: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver repositories: the latest sighting per id, cleaned and scored."""
    latest = keep_latest(sightings, ["id"], ["collected_at", "response_id", "position"])
    created = fr.parse_created(F.col("created_at"))
    stars, forks, watchers = (fr.coerce_count(c) for c in
                              ("stars_count", "forks_count", "watchers_count"))
    base = latest.select(
        "id",
        F.coalesce(F.col("name"), F.lit("unknown")).alias("name"),
        fr.clean_repo_name(F.col("name")).alias("name_cleaned"),
        fr.clean_technology(F.col("technology")).alias("technology_normalized"),
        F.coalesce(F.col("search_type"), F.lit("unknown")).alias("search_type"),
        stars.alias("stars_count"), forks.alias("forks_count"),
        watchers.alias("watchers_count"), fr.coerce_count("open_issues_count").alias("open_issues_count"),
        created.alias("created_at_cleaned"),
        F.col("collected_at").alias("collected_at_cleaned"))
    scored = base.withColumn("days_since_creation", fr.days_since(F.col("created_at_cleaned"), as_of)) \
        .withColumn("popularity_score", fr.popularity(F.col("stars_count"), F.col("forks_count"),
                                                      F.col("watchers_count")))
    scored = scored.withColumn("activity_score", fr.activity(F.col("popularity_score"), F.col("days_since_creation")))
    return scored.select(
        *[c for c in scored.columns],
        fr.activity_level(F.col("activity_score")).alias("activity_level"),
        ntz_literal(as_of).alias("processed_at"),
        fr.repo_quality(F.col("days_since_creation"), F.col("popularity_score"),
                        F.col("name_cleaned")).alias("data_quality_score"),
    ).select(*SILVER_COLUMNS)


def repo_search_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver repository table from the landed repository-search pages."""
    return build_repos(repo_search_decode(spark, data_dir))


def repo_cap_per_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500 repositories per technology, language hits before topic hits."""
    return cap_per_technology(repo_search_decode(spark, data_dir))


def run_repo_search_load(spark: SparkSession, responses: DataFrame, warehouse_dir: str,
                         as_of: dt.datetime = AS_OF) -> dict[str, str]:
    """Write a bronze snapshot of the stored responses' sightings, then upsert silver repos on id from it."""
    sightings, bronze = R.decode_repo_search(responses), f"{warehouse_dir}/bronze/repo_sightings"
    snapshot = write_snapshot(sightings, bronze)
    decoded = read_snapshot(spark, bronze, snapshot, sightings.schema)
    return {"bronze_snapshot": snapshot,
            "silver": KeyedTable(spark, f"{warehouse_dir}/silver/repos", ["id"]).upsert(build_repos(decoded, as_of))}


def _decode_sql() -> str:
    from hiresignal.plans.screening import SCREENED_RESPONSES_SQL

    counts = ",\n".join(
        f"    CASE WHEN json_extract(item, '$.{src}') IS NULL THEN 0\n"
        f"         ELSE TRY_CAST(json_extract_string(item, '$.{src}') AS BIGINT) END AS {out}"
        for out, src in [("stars_count", "stargazers_count"), ("forks_count", "forks_count"),
                         ("watchers_count", "watchers_count"), ("open_issues_count", "open_issues_count")])
    return f"""
WITH screened AS ({SCREENED_RESPONSES_SQL}),
items AS (
  SELECT r.response_id, r.fetched_at, r.request['technology'] AS technology,
         r.request['search_type'] AS search_type, CAST(e.key AS INTEGER) AS position, e.value AS item
  FROM (SELECT * FROM screened WHERE source = 'repo_search' AND reject_reason IS NULL) r,
       json_each(r.body, '$.items') e
), sightings AS (
  SELECT response_id, position, TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
    json_extract_string(item, '$.name') AS name, technology, search_type,
{counts},
    json_extract_string(item, '$.created_at') AS created_at, fetched_at AS collected_at
  FROM items
)
"""


# Repository sightings and their per-technology cap in DuckDB SQL.
REPO_SEARCH_DECODE_SQL = _decode_sql() + "SELECT * FROM sightings WHERE id IS NOT NULL"

REPO_CAP_PER_TECHNOLOGY_SQL = _decode_sql() + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY technology, id ORDER BY
      CASE search_type WHEN 'language' THEN 0 WHEN 'topic' THEN 1 ELSE 2 END, search_type,
      collected_at, response_id, position) AS first_rank
  FROM sightings WHERE id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY technology ORDER BY
      CASE search_type WHEN 'language' THEN 0 WHEN 'topic' THEN 1 ELSE 2 END, search_type,
      collected_at, response_id, position) AS rank
  FROM ordered WHERE first_rank = 1
)
SELECT technology, id, CAST(rank AS INTEGER) AS rank, search_type, name, stars_count
FROM ranked WHERE rank <= 500
"""

REPO_DETAILS_DECODE_SQL = """
WITH screened AS (""" + """{screened}""" + """),
accepted AS (
  SELECT request['owner'] AS owner, request['repo'] AS repo, source, fetched_at, response_id, body
  FROM screened WHERE reject_reason IS NULL
    AND source IN ('repo_details', 'repo_commits', 'repo_contributors')
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, owner, repo
                                              ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM accepted) WHERE rn = 1
), details AS (SELECT * FROM latest WHERE source = 'repo_details'),
commits AS (
  SELECT owner, repo,
    CASE WHEN json_type(body) = 'ARRAY' THEN coalesce((SELECT sum(coalesce(TRY_CAST(json_extract_string(w, '$.total')
         AS BIGINT), 0)) FROM unnest(from_json(body, '["JSON"]')) AS u(w)), 0) ELSE 0 END AS total
  FROM latest WHERE source = 'repo_commits'
), contributors AS (
  SELECT owner, repo, CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS n
  FROM latest WHERE source = 'repo_contributors'
)
SELECT d.owner, d.repo,
  coalesce(TRY_CAST(json_extract_string(d.body, '$.has_wiki') AS BOOLEAN), false) AS has_wiki,
  coalesce(TRY_CAST(json_extract_string(d.body, '$.has_pages') AS BOOLEAN), false) AS has_pages,
  coalesce(TRY_CAST(json_extract_string(d.body, '$.archived') AS BOOLEAN), false) AS archived,
  coalesce(TRY_CAST(json_extract_string(d.body, '$.disabled') AS BOOLEAN), false) AS disabled,
  CAST(coalesce(c.total, 0) AS BIGINT) AS commit_activity_last_year,
  CAST(coalesce(k.n, 0) AS INTEGER) AS contributors_count
FROM details d LEFT JOIN commits c ON d.owner = c.owner AND d.repo = c.repo
LEFT JOIN contributors k ON d.owner = k.owner AND d.repo = k.repo
"""


def _fill_screened(sql: str) -> str:
    from hiresignal.plans.screening import SCREENED_RESPONSES_SQL

    return sql.replace("{screened}", SCREENED_RESPONSES_SQL)


REPO_DETAILS_DECODE_SQL = _fill_screened(REPO_DETAILS_DECODE_SQL)
