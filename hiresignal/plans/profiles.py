"""Load profiles: facet/value/count summaries of silver loads.

A load is read once: each row gives one (facet, value) pair per facet, and the
counts of all pairs are stored.  They are few, and every part of a profile is
taken from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions.common import half_even_mean
from hiresignal.operators.staging import stage
from hiresignal.sources.tables import read_table


def facet_counts(rows: DataFrame, quality: str | None = None, **facets: Column | str) -> DataFrame:
    """facet, value, n and mean_quality for every value of every facet; facet 'all' has one null value."""
    named = {"all": F.lit(None)} | {name: F.col(value) if isinstance(value, str) else value for name, value in facets.items()}
    pairs = F.array(*(F.struct(F.lit(name).alias("facet"), value.cast("string").alias("value")) for name, value in named.items()))
    score = F.col(quality) if quality else F.lit(None).cast("double")
    counts = (rows.select(F.inline(pairs), score.alias("score")).groupBy("facet", "value")
              .agg(F.count(F.lit(1)).alias("n"), half_even_mean(F.when(F.col("facet") == "all", F.col("score"))).alias("mean_quality")))
    return stage(counts, "facet-counts")


def _whole(counts: DataFrame) -> DataFrame:
    """The row of all rows; also there if there are none."""
    rows = counts.where("facet = 'all'")
    return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.max("mean_quality").alias("mean_quality")).select(
        F.lit("all").alias("facet"), F.lit(None).cast("string").alias("value"), "n", "mean_quality")


def _values(counts: DataFrame, facet: str, top: int | None = None, nulls: bool = False) -> DataFrame:
    rows = counts.where((F.col("facet") == facet) & (F.lit(nulls) | F.col("value").isNotNull()))
    return rows.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()).limit(top) if top else rows


def _number(counts: DataFrame, facet: str, name: str, where: str = "value is not null") -> DataFrame:
    """How many different values a facet has."""
    return counts.where(F.col("facet") == facet).agg(F.count_if(F.expr(where)).alias("n")).select(
        F.lit(name).alias("facet"), F.lit(None).cast("string").alias("value"), "n", F.lit(None).cast("double").alias("mean_quality"))


def _union(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_postings_of(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    score = F.col("data_quality_score")
    band = F.when(score >= 80, "high").when(score >= 60, "medium").when(score.isNotNull(), "low")
    loaded = facet_counts(silver, "data_quality_score", country="country_code", technology="primary_technology",
                          seniority="job_type", quality_band=band)
    landed = facet_counts(bronze, company="company", location="location", category="category")
    return _union(
        _whole(loaded), _values(loaded, "country", 10), _values(loaded, "technology", 10), _values(loaded, "seniority", nulls=True),
        _values(loaded, "quality_band"), _number(landed, "company", "bronze_companies", "value <> ''"),
        _number(landed, "location", "bronze_locations", "value <> ''"), _number(landed, "category", "bronze_categories", "value <> ''"))


def profile_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the postings load and its bronze input."""
    from hiresignal.plans.postings import postings_load

    return profile_postings_of(postings_load(spark, data_dir), read_table(spark, data_dir, "job_postings"))


def profile_repos_of(silver: DataFrame, sightings: DataFrame) -> DataFrame:
    loaded = facet_counts(silver, "data_quality_score", technology="technology_normalized", activity_level="activity_level")
    seen = facet_counts(sightings, bronze_technology="technology")
    return _union(_whole(loaded), _number(loaded, "technology", "distinct_technologies"), _values(loaded, "technology", 10),
                  _values(loaded, "activity_level"), _values(seen, "bronze_technology", nulls=True))


def profile_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the repository load and its bronze sightings."""
    from hiresignal.plans.repos import build_repos, repo_search_decode

    sightings = stage(repo_search_decode(spark, data_dir), "repo-sightings")
    return profile_repos_of(build_repos(sightings), sightings)


def profile_remote_of(silver: DataFrame) -> DataFrame:
    counts = facet_counts(silver, country="country_code", with_salary="has_salary_info")
    paid = counts.where("facet = 'with_salary' and value = 'true'").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return _union(_whole(counts).drop("mean_quality"),
                  paid.select(F.lit("with_salary").alias("facet"), F.lit(None).cast("string").alias("value"), "n"),
                  _values(counts, "country", 20).drop("mean_quality"))


def profile_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the remote-job load: size, salary coverage, top 20 countries."""
    from hiresignal.plans.remote import remote_jobs_load

    return profile_remote_of(remote_jobs_load(spark, data_dir))


def _profile_sqls() -> dict[str, str]:
    from hiresignal.plans.postings_reports import SILVER_POSTINGS_SQL
    from hiresignal.plans.remote_reports import SILVER_REMOTE_SQL
    from hiresignal.plans.repos_reports import SILVER_REPOS_SQL

    def top(facet: str, table: str, col: str, n: int | None, skip_null: bool = True) -> str:
        where = f"WHERE {col} IS NOT NULL" if skip_null else ""
        limit = f"ORDER BY n DESC, value NULLS LAST LIMIT {n}" if n else ""
        return (f"SELECT * FROM (SELECT '{facet}' AS facet, CAST({col} AS VARCHAR) AS value, count(*) AS n, "
                f"NULL::DOUBLE AS mean_quality FROM {table} {where} GROUP BY 2 {limit})")

    def distinct(facet: str, col: str) -> str:
        return (f"SELECT '{facet}', NULL, count(DISTINCT {col}) FILTER (WHERE {col} <> ''), NULL::DOUBLE "
                f"FROM job_postings")

    band = ("CASE WHEN data_quality_score >= 80 THEN 'high' WHEN data_quality_score >= 60 THEN 'medium' "
            "ELSE 'low' END")
    postings = SILVER_POSTINGS_SQL + f"""
SELECT 'all' AS facet, NULL::VARCHAR AS value, count(*) AS n, round_even(avg(data_quality_score), 2) AS mean_quality
FROM postings
UNION ALL {top('country', 'postings', 'country_code', 10)}
UNION ALL {top('technology', 'postings', 'primary_technology', 10)}
UNION ALL {top('seniority', 'postings', 'job_type', None, skip_null=False)}
UNION ALL {top('quality_band', 'postings', band, None)}
UNION ALL {distinct('bronze_companies', 'company')}
UNION ALL {distinct('bronze_locations', 'location')}
UNION ALL {distinct('bronze_categories', 'category')}
"""
    repos = SILVER_REPOS_SQL + f"""
SELECT 'all' AS facet, NULL::VARCHAR AS value, count(*) AS n, round_even(avg(data_quality_score), 2) AS mean_quality
FROM repos
UNION ALL SELECT 'distinct_technologies', NULL, count(DISTINCT technology_normalized), NULL FROM repos
UNION ALL {top('technology', 'repos', 'technology_normalized', 10)}
UNION ALL {top('activity_level', 'repos', 'activity_level', None)}
UNION ALL {top('bronze_technology', '(SELECT * FROM sightings WHERE id IS NOT NULL)', 'technology', None, skip_null=False)}
"""
    remote = SILVER_REMOTE_SQL + f"""
SELECT 'all' AS facet, NULL::VARCHAR AS value, count(*) AS n FROM remote
UNION ALL SELECT 'with_salary', NULL, count(*) FILTER (WHERE has_salary_info) FROM remote
UNION ALL SELECT facet, value, n FROM ({top('country', 'remote', 'country_code', 20)})
"""
    return {"postings": postings, "repos": repos, "remote": remote}


# The load profiles in DuckDB SQL.
_PROFILES = _profile_sqls()
PROFILE_POSTINGS_SQL = _PROFILES["postings"]
PROFILE_REPOS_SQL = _PROFILES["repos"]
PROFILE_REMOTE_SQL = _PROFILES["remote"]
