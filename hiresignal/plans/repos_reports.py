"""Reports over the silver repository table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal.functions.common import empty_counts, half_even_mean
from hiresignal.operators.filters import filter_by_params
from hiresignal.operators.paging import with_position
from hiresignal.operators.staging import stage
from hiresignal.operators.ranking import distribution, join_on_group, value_counts
from hiresignal.operators.dedup import keep_latest
from hiresignal.plans.repos import REPO_DETAILS_DECODE_SQL, repo_search_decode, repo_search_load
from hiresignal.plans.screening import SCREENED_RESPONSES_SQL
from hiresignal.sources.responses import decode_repo_activity
from hiresignal.sources.tables import read_table

LEVEL_ORDER = ["low", "medium", "high"]


def summary_of(silver: DataFrame) -> DataFrame:
    stats = silver.agg(
        F.count(F.lit(1)).alias("total_repos"),
        F.avg("stars_count").alias("avg_stars"),
        F.max("stars_count").alias("max_stars"),
        F.min("stars_count").alias("min_stars"),
        F.avg("forks_count").alias("avg_forks"),
        F.avg("popularity_score").cast("double").alias("avg_popularity"),
        F.avg("data_quality_score").alias("avg_quality"),
        F.count_distinct(F.struct("technology_normalized")).alias("unique_technologies"))
    levels = distribution(value_counts(silver, [], "activity_level"), [], "activity_distribution")
    out = join_on_group(stats, levels, [])
    return out.select(
        *stats.columns,
        F.coalesce(F.col("activity_distribution"), empty_counts())
        .alias("activity_distribution"))


def repos_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository count, star/fork/popularity means and activity-level counts."""
    return summary_of(stage(repo_search_load(spark, data_dir), "silver_repos"))


def technology_stats_of(silver: DataFrame, limit: int = 20) -> DataFrame:
    stats = silver.groupBy("technology_normalized").agg(
        F.count(F.lit(1)).alias("repo_count"),
        half_even_mean(F.col("stars_count")).alias("avg_stars"),
        half_even_mean(F.col("forks_count")).alias("avg_forks"),
        half_even_mean(F.col("popularity_score")).alias("avg_popularity"),
        F.sum("stars_count").cast("bigint").alias("total_stars"),
        F.max("stars_count").alias("max_stars"))
    top = stats.orderBy(F.col("repo_count").desc(), F.col("technology_normalized").asc_nulls_last()).limit(limit)
    dist = distribution(value_counts(silver, ["technology_normalized"], "activity_level"),
                        ["technology_normalized"], "activity_distribution")
    return join_on_group(top, dist, ["technology_normalized"]).select(
        *top.columns, "activity_distribution")


def repos_technology_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 technologies by repository count with star statistics and levels."""
    return technology_stats_of(stage(repo_search_load(spark, data_dir), "silver_repos"))


def activity_analysis_of(silver: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(x) for x in LEVEL_ORDER]), F.col("activity_level")).cast("int")
    return (silver.groupBy("activity_level").agg(
        F.count(F.lit(1)).alias("repo_count"),
        half_even_mean(F.col("stars_count")).alias("avg_stars"),
        half_even_mean(F.col("forks_count")).alias("avg_forks"),
        half_even_mean(F.col("popularity_score")).alias("avg_popularity"),
        half_even_mean(F.col("days_since_creation")).alias("avg_age_days"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"))
        .withColumn("level_order", order)
        .select("activity_level", "level_order", "repo_count", "avg_stars", "avg_forks",
                "avg_popularity", "avg_age_days", "avg_quality")
        .orderBy("level_order"))


def repos_activity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and means per activity level, in low/medium/high order."""
    return activity_analysis_of(repo_search_load(spark, data_dir))


def time_series_of(silver: DataFrame, group_by: str = "month", technology: str | None = None) -> DataFrame:
    rows = filter_by_params(silver, {"technology_normalized": ("icontains", technology)})
    fmt = "yyyy-MM" if group_by == "month" else "yyyy"
    return (rows.groupBy(F.date_format("created_at_cleaned", fmt).alias("period")).agg(
        F.count(F.lit(1)).alias("repo_count"),
        half_even_mean(F.col("stars_count")).alias("avg_stars"),
        half_even_mean(F.col("popularity_score")).alias("avg_popularity"))
        .select("period", F.lit(technology or "all").alias("technology"), "repo_count", "avg_stars",
                "avg_popularity")
        .orderBy("period"))


def repos_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository counts and mean stars and popularity per creation month."""
    return time_series_of(repo_search_load(spark, data_dir))


_SORTS = {"popularity": "popularity_score", "stars": "stars_count", "forks": "forks_count"}


def popular_of(silver: DataFrame, limit: int = 20, sort_by: str = "popularity") -> DataFrame:
    measure = _SORTS[sort_by]
    order = [F.col(measure).desc_nulls_last(), F.col("id").asc()]
    top = silver.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "name", "technology_normalized", "stars_count", "forks_count",
                         "popularity_score", "activity_level", "created_at_cleaned")


def repos_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most popular repositories."""
    return popular_of(repo_search_load(spark, data_dir))


LOOKUP_COLUMNS = [
    "id", "name", "name_cleaned", "technology_normalized", "search_type", "stars_count",
    "forks_count", "watchers_count", "open_issues_count", "created_at_cleaned",
    "days_since_creation", "popularity_score", "activity_score", "activity_level",
    "data_quality_score",
]


def lookup_by_id(silver: DataFrame, repo_id: int) -> DataFrame:
    """The single repository with this id (no row when absent)."""
    return silver.where(F.col("id") == F.lit(repo_id).cast("bigint")).select(*LOOKUP_COLUMNS)


def lookup_all_ids(silver: DataFrame) -> DataFrame:
    """The lookup applied to every id of the table: one row per repository."""
    ids = silver.select("id").distinct()
    return silver.join(ids, "id", "left_semi").select(*LOOKUP_COLUMNS)


def repo_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository lookup by id, applied to every id in the silver table."""
    return lookup_all_ids(repo_search_load(spark, data_dir))


def list_repos_of(silver: DataFrame, technology: str | None = "py", activity_level: str | None = "high",
                  min_stars: int | None = 100, search_type: str | None = None, max_stars: int | None = None,
                  forks: tuple | None = None, popularity: tuple | None = None, created: tuple | None = None,
                  min_quality: int | None = None) -> DataFrame:
    filtered = filter_by_params(silver, {
        "technology_normalized": ("icontains", technology),
        "search_type": ("iexact", search_type),
        "activity_level": ("iexact", activity_level),
        "stars_count": ("range", (min_stars, max_stars)),
        "forks_count": ("range", forks),
        "popularity_score": ("range", popularity),
        "created_at_cleaned": ("range", created),
        "data_quality_score": ("gte", min_quality),
    })
    order = [F.col("popularity_score").desc_nulls_last(), F.col("id").asc()]
    return with_position(filtered, order).select(
        "position", "page", "total_count", "id", "name", "technology_normalized", "search_type",
        "stars_count", "forks_count", "popularity_score", "activity_level", "created_at_cleaned",
        "data_quality_score")


def list_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged list of highly active repositories of 'py' technologies with 100+ stars."""
    return list_repos_of(repo_search_load(spark, data_dir))


def _silver_repos_sql() -> str:
    from hiresignal.plans.screening import SCREENED_RESPONSES_SQL

    counts = ",\n".join(
        f"    CASE WHEN json_extract(item, '$.{src}') IS NULL THEN 0\n"
        f"         ELSE TRY_CAST(json_extract_string(item, '$.{src}') AS BIGINT) END AS {out}"
        for out, src in [("stars_count", "stargazers_count"), ("forks_count", "forks_count"),
                         ("watchers_count", "watchers_count"), ("open_issues_count", "open_issues_count")])
    return f"""
WITH accepted AS (
  SELECT * FROM ({SCREENED_RESPONSES_SQL}) s WHERE source = 'repo_search' AND reject_reason IS NULL
), items AS (
  SELECT r.response_id, r.fetched_at AS collected_at, r.request['technology'] AS technology,
         r.request['search_type'] AS search_type, CAST(e.key AS INTEGER) AS position, e.value AS item
  FROM accepted r, json_each(r.body, '$.items') e
), sightings AS (
  SELECT response_id, position, collected_at, technology, search_type,
    TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
    json_extract_string(item, '$.name') AS name,
{counts},
    json_extract_string(item, '$.created_at') AS created_at
  FROM items
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, response_id DESC,
                                 position DESC) AS rn
    FROM sightings WHERE id IS NOT NULL) WHERE rn = 1
), base AS (
  SELECT id, coalesce(name, 'unknown') AS name,
    coalesce(regexp_replace(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')),
                            '[^\\p{{L}}\\p{{Nd}}_.-]', '', 'g'), 'unknown') AS name_cleaned,
    coalesce(lower(regexp_replace(technology, '^\\s+|\\s+$', '', 'g')), 'unknown') AS technology_normalized,
    coalesce(search_type, 'unknown') AS search_type,
    CAST(greatest(coalesce(stars_count, 0), 0) AS INTEGER) AS stars_count,
    CAST(greatest(coalesce(forks_count, 0), 0) AS INTEGER) AS forks_count,
    CAST(greatest(coalesce(watchers_count, 0), 0) AS INTEGER) AS watchers_count,
    CAST(greatest(coalesce(open_issues_count, 0), 0) AS INTEGER) AS open_issues_count,
    coalesce(CAST(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP),
             TIMESTAMP '2008-01-01 00:00:00') AS created_at_cleaned,
    collected_at AS collected_at_cleaned
  FROM latest
), scored AS (
  SELECT *,
    CAST(greatest(floor((epoch(TIMESTAMP '2025-07-01 00:00:00') - epoch(created_at_cleaned)) / 86400), 0)
         AS INTEGER) AS days_since_creation,
    CAST(stars_count + 2 * forks_count + 0.5 * watchers_count AS DECIMAL(15,2)) AS popularity_score
  FROM base
), silver AS (
  SELECT *,
    CAST(greatest(popularity_score - 0.05 * greatest(days_since_creation - 365, 0), 0) AS DECIMAL(15,2))
      AS activity_score
  FROM scored
), repos AS (
  SELECT *,
    CASE WHEN activity_score <= 100 THEN 'low' WHEN activity_score <= 1000 THEN 'medium' ELSE 'high' END
      AS activity_level,
    CAST(100 - 10 * (days_since_creation > 3650)::INT - 20 * (popularity_score = 0)::INT
         - 15 * regexp_matches(name_cleaned, 'test|tmp|temp')::INT AS INTEGER) AS data_quality_score
  FROM silver
)
"""


# Silver repositories in DuckDB SQL (screening and JSON decoding included) and
# the reports over them.
SILVER_REPOS_SQL = _silver_repos_sql()

REPO_LOOKUP_BY_ID_SQL = SILVER_REPOS_SQL + """
SELECT id, name, name_cleaned, technology_normalized, search_type, stars_count, forks_count,
       watchers_count, open_issues_count, created_at_cleaned, days_since_creation, popularity_score,
       activity_score, activity_level, data_quality_score
FROM repos
"""

REPOS_ACTIVITY_ANALYSIS_SQL = SILVER_REPOS_SQL + """
SELECT activity_level,
       CAST(CASE activity_level WHEN 'low' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END AS INTEGER) AS level_order,
       count(*) AS repo_count, round_even(avg(stars_count), 2) AS avg_stars,
       round_even(avg(forks_count), 2) AS avg_forks, round_even(avg(popularity_score), 2) AS avg_popularity,
       round_even(avg(days_since_creation), 2) AS avg_age_days,
       round_even(avg(data_quality_score), 2) AS avg_quality
FROM repos GROUP BY activity_level ORDER BY level_order
"""

REPOS_TIME_SERIES_SQL = SILVER_REPOS_SQL + """
SELECT strftime(created_at_cleaned, '%Y-%m') AS period, 'all' AS technology, count(*) AS repo_count,
       round_even(avg(stars_count), 2) AS avg_stars, round_even(avg(popularity_score), 2) AS avg_popularity
FROM repos GROUP BY 1 ORDER BY 1
"""

REPOS_POPULAR_SQL = SILVER_REPOS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC, id) AS INTEGER) AS rank, id, name,
       technology_normalized, stars_count, forks_count, popularity_score, activity_level, created_at_cleaned
FROM repos ORDER BY popularity_score DESC, id LIMIT 20
"""

LIST_REPOS_SQL = SILVER_REPOS_SQL + """
, matched AS (
  SELECT * FROM repos
  WHERE contains(lower(technology_normalized), 'py') AND lower(activity_level) = 'high' AND stars_count >= 100
)
SELECT row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 100) AS INTEGER) AS page,
       count(*) OVER () AS total_count, id, name, technology_normalized, search_type, stars_count,
       forks_count, popularity_score, activity_level, created_at_cleaned, data_quality_score
FROM matched
WINDOW w AS (ORDER BY popularity_score DESC, id)
"""

REPOS_SUMMARY_SQL = SILVER_REPOS_SQL + """
SELECT count(*) AS total_repos, avg(stars_count) AS avg_stars, max(stars_count) AS max_stars,
       min(stars_count) AS min_stars, avg(forks_count) AS avg_forks,
       CAST(avg(popularity_score) AS DOUBLE) AS avg_popularity, avg(data_quality_score) AS avg_quality,
       count(DISTINCT technology_normalized) + coalesce(max((technology_normalized IS NULL)::INT), 0)
         AS unique_technologies,
       (SELECT map(list(activity_level), list(n)) FROM (SELECT activity_level, count(*) AS n FROM repos GROUP BY 1))
         AS activity_distribution
FROM repos
"""

REPOS_TECHNOLOGY_STATS_SQL = SILVER_REPOS_SQL + """
, top AS (
  SELECT technology_normalized, count(*) AS repo_count, round_even(avg(stars_count), 2) AS avg_stars,
         round_even(avg(forks_count), 2) AS avg_forks, round_even(avg(popularity_score), 2) AS avg_popularity,
         CAST(sum(stars_count) AS BIGINT) AS total_stars, max(stars_count) AS max_stars
  FROM repos GROUP BY 1 ORDER BY repo_count DESC, technology_normalized NULLS LAST LIMIT 20
)
SELECT t.*, (SELECT map(list(activity_level), list(n)) FROM (
          SELECT activity_level, count(*) AS n FROM repos x
          WHERE x.technology_normalized IS NOT DISTINCT FROM t.technology_normalized GROUP BY 1))
       AS activity_distribution
FROM top t
"""


def star_growth_of(sightings: DataFrame) -> DataFrame:
    """Stars gained between each repository's first and last sighting, for those seen at more than one time."""
    seen = F.struct("collected_at", "response_id", "position", "stars_count", "name", "technology")
    ends = sightings.where("stars_count >= 0").groupBy("id").agg(F.min(seen).alias("first"), F.max(seen).alias("last"))
    days = F.timestamp_diff("MICROSECOND", F.col("first.collected_at"), F.col("last.collected_at")) / F.lit(86_400_000_000)
    gained = (F.col("last.stars_count") - F.col("first.stars_count")).cast("bigint")
    return ends.where("first.collected_at <> last.collected_at").select(
        "id", "last.name", "last.technology", F.col("first.collected_at").alias("first_seen"),
        F.col("last.collected_at").alias("last_seen"), F.col("first.stars_count").cast("bigint").alias("first_stars"),
        F.col("last.stars_count").cast("bigint").alias("last_stars"), gained.alias("stars_gained"),
        (gained / days).alias("stars_per_day"))


def repo_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast repositories gain stars, to find technologies on the rise."""
    return star_growth_of(repo_search_decode(spark, data_dir))


ACTIVITY_FIELDS = ["commit_activity_last_year", "contributors_count", "has_wiki", "has_pages", "archived", "disabled"]


def activity_enrichment_of(silver: DataFrame, activity: DataFrame) -> DataFrame:
    """Every silver repository with its latest activity record, matched by id as names change; null without one."""
    latest = keep_latest(activity.where("id is not null").select("id", "version", *ACTIVITY_FIELDS), ["id"], ["version"])
    return silver.join(latest.withColumn("found", F.lit(True)), "id", "left").select(
        "id", "name", "technology_normalized", "stars_count", "popularity_score", "activity_level",
        F.coalesce("found", F.lit(False)).alias("has_details"), *ACTIVITY_FIELDS)


def repo_activity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit totals, contributors and flags of every silver repository, to tell active projects from abandoned ones."""
    return activity_enrichment_of(repo_search_load(spark, data_dir),
                                  decode_repo_activity(read_table(spark, data_dir, "api_responses")))


# Silver repositories with their activity in DuckDB SQL.
REPO_ACTIVITY_ENRICHMENT_SQL = SILVER_REPOS_SQL + f"""
, versions AS (
  SELECT request['owner'] AS owner, request['repo'] AS repo, fetched_at, response_id,
         TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS details_id
  FROM ({SCREENED_RESPONSES_SQL}) WHERE source = 'repo_details' AND reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY owner, repo ORDER BY fetched_at DESC, response_id DESC) = 1
), records AS (
  SELECT * FROM ({REPO_DETAILS_DECODE_SQL}) JOIN versions USING (owner, repo) WHERE details_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT r.id, r.name, technology_normalized, stars_count, popularity_score, activity_level, details_id IS NOT NULL,
       commit_activity_last_year, contributors_count, has_wiki, has_pages, archived, disabled
FROM repos r LEFT JOIN records ON r.id = details_id
"""
