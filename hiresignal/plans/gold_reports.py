"""Warehouse queries: dimension and fact views, load reports and market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal.functions.common import half_even_mean
from hiresignal.operators.filters import filter_by_params
from hiresignal.operators.paging import with_position
from hiresignal.operators.ranking import top_values, value_counts
from hiresignal.plans.warehouse import (
    Warehouse, dim_data_source as build_dim_data_source, silver_from_raw, warehouse_counts_of,
    warehouse_from_raw)
from hiresignal.plans import warehouse as W


# --- dimensions and facts -------------------------------------------------

def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows for every date observed in the silver tables."""
    return W.dim_calendar(silver_from_raw(spark, data_dir).prepare())


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country members of silver trends, salary and postings."""
    return W.dim_country(silver_from_raw(spark, data_dir).prepare(("trends", "salary", "postings")))


def dim_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology members with category and type."""
    return W.dim_technology(silver_from_raw(spark, data_dir).prepare(("trends", "repos", "postings", "survey")))


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company members of silver postings."""
    return W.dim_company(silver_from_raw(spark, data_dir))


def dim_job_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-role members of survey roles and posting title categories."""
    return W.dim_job_role(silver_from_raw(spark, data_dir).prepare(("survey", "postings")))


def dim_data_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant data-source dimension (the same rows whatever the inputs hold)."""
    return build_dim_data_source(spark)


def fact_search_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of silver trends resolved to country and technology members."""
    wh = warehouse_from_raw(spark, data_dir).prepare_dimensions("dim_country", "dim_technology")
    return wh.search_activity.select(
        "keyword", "country_code", "date_key", "technology_name", "member_country_code",
        "search_volume", "data_quality_score", "job_count", "github_stars", "github_forks",
        "popularity_score", "avg_salary_usd", "created_at")


def fact_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of silver repositories resolved to technology members."""
    wh = warehouse_from_raw(spark, data_dir).prepare_dimensions("dim_technology")
    return wh.repo_activity.select(
        "repo_id", "date_key", "id_country", "id_technology", "github_stars", "github_forks",
        "popularity_score", "data_quality_score", "job_count", "search_volume")


def fact_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One job fact per silver posting with its dimension keys."""
    wh = warehouse_from_raw(spark, data_dir).prepare_dimensions("dim_country", "dim_company", "dim_job_role")
    return wh.job_details.select("url", *W.JOB_COLUMNS)


def bridge_job_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job to primary-technology links, identified by posting URL and technology name."""
    wh = warehouse_from_raw(spark, data_dir)
    return wh.bridge.select("url", "technology_name", "is_primary")


def job_count_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job counts per date, country and technology appended to the activity fact."""
    wh = warehouse_from_raw(spark, data_dir)
    return wh.job_count_activity.select("date_key", "country_code", "technology_name", "job_count",
                                        "search_volume", "github_stars")


def warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the nine warehouse tables."""
    return warehouse_counts_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


# --- load reports ---------------------------------------------------------

def _activity_with_tech(wh: Warehouse, how: str = "inner") -> DataFrame:
    techs = wh.dim_technology.select("id_technology", "technology_name", "technology_type")
    return wh.activity().join(techs, "id_technology", how)


def top_technologies_of(wh: Warehouse, limit: int = 5) -> DataFrame:
    per = _activity_with_tech(wh).groupBy("technology_name").agg(
        (F.coalesce(F.sum("search_volume"), F.lit(0)) + F.coalesce(F.sum("github_stars"), F.lit(0)))
        .cast("bigint").alias("total_activity"))
    return per.where(F.col("total_activity") > 0).orderBy(
        F.col("total_activity").desc(), F.col("technology_name").asc()).limit(limit)


def top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five technologies with the most search volume plus repository stars."""
    return top_technologies_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


def top_job_countries_of(wh: Warehouse, limit: int = 5) -> DataFrame:
    jobs = wh.job_details.where(F.col("id_country").isNotNull())
    per = jobs.groupBy("id_country").agg(F.count(F.lit(1)).alias("job_count"))
    named = per.join(wh.dim_country.select("id_country", "country_code", "country_name"),
                     "id_country")
    return named.orderBy(F.col("job_count").desc(), F.col("country_name").asc(), F.col("country_code").asc()) \
        .limit(limit).select("country_code", "country_name", "job_count")


def top_job_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five countries with the most job facts."""
    return top_job_countries_of(warehouse_from_raw(spark, data_dir))


# --- market reports -------------------------------------------------------

def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def technology_stats_of(wh: Warehouse, limit: int = 20) -> DataFrame:
    per = _activity_with_tech(wh).groupBy("technology_name", "technology_type").agg(
        _sum0("job_count").alias("total_jobs"), _sum0("github_stars").alias("total_stars"),
        _sum0("search_volume").alias("total_search_volume"),
        half_even_mean(F.col("popularity_score")).alias("avg_popularity"),
        F.count_distinct("id_country").alias("country_count"))
    return per.where(F.col("total_jobs") > 0).orderBy(
        F.col("total_jobs").desc(), F.col("technology_name").asc()).limit(limit)


def gold_technology_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 technologies by warehouse jobs with stars, search volume and spread."""
    return technology_stats_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


def tech_trends_of(wh: Warehouse, limit: int = 10) -> DataFrame:
    per = _activity_with_tech(wh, "left").groupBy("date_key", "technology_name").agg(
        _sum0("job_count").alias("total_jobs"), _sum0("github_stars").alias("total_stars"),
        _sum0("search_volume").alias("total_search_volume"))
    return per.orderBy(F.col("date_key").desc_nulls_last(), F.col("technology_name").asc_nulls_last()) \
        .limit(limit * 50)


def gold_tech_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily jobs, stars and search volume per technology: the newest 500 pairs."""
    return tech_trends_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


def popularity_ranking_of(wh: Warehouse, limit: int = 20) -> DataFrame:
    per = _activity_with_tech(wh).groupBy("technology_name").agg(
        _sum0("github_stars").alias("total_stars"), _sum0("search_volume").alias("total_search_volume"),
        _sum0("job_count").alias("total_jobs"))
    order = [F.col("total_jobs").desc(), F.col("technology_name").asc()]
    top = per.where(F.col("total_jobs") > 0).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "technology_name", "total_stars", "total_search_volume", "total_jobs")


def gold_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty technologies with the most jobs, ranked, with stars and search volume."""
    return popularity_ranking_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


def _distribution_map(df: DataFrame, col: str, out: str) -> DataFrame:
    counts = value_counts(df, [], F.coalesce(F.col(col), F.lit("unknown")), skip_null=False)
    return counts.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("value", "n")))).alias(out))


def market_summary_of(wh: Warehouse) -> DataFrame:
    jobs = wh.job_details
    stats = jobs.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct(F.struct("id_company")).alias("total_companies"),
        F.count_distinct(F.struct("id_country")).alias("total_countries"),
        F.count_distinct(F.struct("id_source")).alias("total_sources"),
        F.coalesce(half_even_mean(F.col("salary_usd")), F.lit(0.0)).alias("avg_salary"))
    techs = wh.activity().agg(F.count_distinct(F.struct("id_technology")).alias("total_technologies"))
    from hiresignal.operators.ranking import join_on_group

    out = join_on_group(stats, techs, [])
    out = join_on_group(out, _distribution_map(jobs, "job_type", "job_type_distribution"), [])
    out = join_on_group(out, _distribution_map(jobs, "seniority", "seniority_distribution"), [])
    empty = F.create_map().cast("map<string,bigint>")
    return out.select("total_jobs", "total_companies", "total_countries", "total_sources",
                      "total_technologies", "avg_salary",
                      F.coalesce("job_type_distribution", empty).alias("job_type_distribution"),
                      F.coalesce("seniority_distribution", empty).alias("seniority_distribution"))


def gold_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row job-market summary from the job and activity facts."""
    return market_summary_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


def country_stats_of(wh: Warehouse, limit: int = 10) -> DataFrame:
    jobs = wh.job_details.where(F.col("id_country").isNotNull())
    per = jobs.groupBy("id_country").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("id_company").alias("company_count"),
        F.coalesce(half_even_mean(F.col("salary_usd")), F.lit(0.0)).alias("avg_salary"))
    names = wh.dim_country.select("id_country", "country_name")
    top = per.join(names, "id_country").orderBy(F.col("job_count").desc(), F.col("country_name").asc()) \
        .limit(limit)
    activity = _activity_with_tech(wh).where(F.col("id_country").isNotNull())
    tech_counts = value_counts(activity.join(top.select("id_country"), "id_country", "left_semi"),
                               ["id_country"], "technology_name")
    techs = top_values(tech_counts, ["id_country"], 5, "technologies")
    out = top.join(techs, "id_country", "left")
    return out.select("country_name", "job_count", "company_count", "avg_salary",
                      F.coalesce("technologies", F.array().cast("array<string>")).alias("technologies"))


def gold_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries with most jobs: companies, mean salary and five active technologies."""
    return country_stats_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


def company_stats_of(wh: Warehouse, min_jobs: int = 2, limit: int = 20) -> DataFrame:
    jobs = wh.job_details.where(F.col("id_company").isNotNull())
    named = (jobs.join(wh.dim_company.select("id_company", "company_name"), "id_company", "left")
             .join(wh.dim_country.select("id_country", "country_name"), "id_country", "left"))
    per = named.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.coalesce(half_even_mean(F.col("salary_usd")), F.lit(0.0)).alias("avg_salary"),
        F.array_sort(F.collect_set("country_name")).alias("_names"),
        F.max(F.col("country_name").isNull().cast("int")).alias("_has_null"))
    countries = F.when(F.col("_has_null") == 1,
                       F.concat("_names", F.array(F.lit(None).cast("string")))).otherwise(F.col("_names"))
    return (per.where(F.col("job_count") >= min_jobs)
            .orderBy(F.col("job_count").desc(), F.col("company_name").asc()).limit(limit)
            .select("company_name", "job_count", "avg_salary", countries.alias("countries")))


def gold_company_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty companies with at least two jobs, their mean salary and countries."""
    return company_stats_of(warehouse_from_raw(spark, data_dir))


# --- filtered lists -------------------------------------------------------

def list_tech_activity_of(wh: Warehouse, technology_type: str | None = "language", year: int | None = 2024,
                          country: str | None = None, technology: str | None = None, dates: tuple | None = None,
                          source: str | None = None, min_popularity: float | None = None,
                          min_stars: int | None = None, min_search_volume: int | None = None) -> DataFrame:
    rows = (wh.activity()
            .join(wh.dim_country.select("id_country", "country_name", "country_code"),
                  "id_country", "left")
            .join(wh.dim_technology.select("id_technology", "technology_name",
                                                              "technology_type"), "id_technology", "left")
            .join(wh.dim_data_source.select("id_source", "source_name"), "id_source", "left"))
    filtered = filter_by_params(filter_by_params(rows, {"date_key": ("range", dates)}), {
        "source_name": ("icontains", source),
        "popularity_score": ("gte", min_popularity),
        "github_stars": ("gte", min_stars),
        "search_volume": ("gte", min_search_volume),
        "technology_type": ("exact", technology_type),
        "date_key": ("year", year),
        "country_code": ("iexact", country),
        "technology_name": ("icontains", technology),
    })
    order = [F.col("date_key").desc_nulls_last(), F.col("popularity_score").desc_nulls_last(),
             F.col("id_activity").asc()]
    return with_position(filtered, order).select(
        "position", "page", "total_count", "date_key", "country_name", "technology_name",
        "technology_type", "source_name", "job_count", "github_stars", "search_volume", "popularity_score")


def list_tech_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged list of 2024 activity rows of programming languages, newest first."""
    return list_tech_activity_of(warehouse_from_raw(spark, data_dir).prepare_dimensions())


def list_job_details_of(wh: Warehouse, job_title: str | None = "engineer", seniority: str | None = "senior",
                        job_type: str | None = None, company: str | None = None, dates: tuple | None = None,
                        country: str | None = None, role_type: str | None = None,
                        salary: tuple | None = None) -> DataFrame:
    rows = (wh.job_details
            .join(wh.dim_country.select("id_country", "country_name", "country_code"), "id_country", "left")
            .join(wh.dim_company.select("id_company", "company_name"), "id_company", "left")
            .join(wh.dim_job_role.select("id_job_role", "role_title", "role_type"),
                  "id_job_role", "left"))
    filtered = filter_by_params(rows, {
        "job_title": ("icontains", job_title),
        "company_name": ("icontains", company),
        "date_key": ("range", dates),
        "country_code": ("iexact", country),
        "role_type": ("iexact", role_type),
        "salary_usd": ("range", salary),
        "seniority": ("exact", seniority),
        "job_type": ("exact", job_type),
    })
    order = [F.col("date_key").desc_nulls_last(), F.col("salary_usd").desc_nulls_last(), F.col("url").asc()]
    return with_position(filtered, order).select(
        "position", "page", "total_count", "url", "date_key", "country_name", "company_name", "role_title",
        "role_type", "job_title", "job_type", "seniority", "salary_usd", "data_quality_score")


def list_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged list of senior engineering job facts, newest and best paid first."""
    return list_job_details_of(warehouse_from_raw(spark, data_dir))


def _warehouse_sql() -> str:
    """The warehouse in DuckDB SQL, members keyed by lower-cased, accent-free text."""
    from hiresignal import rules
    from hiresignal.plans.postings_reports import SILVER_POSTINGS_SQL
    from hiresignal.plans.repos_reports import SILVER_REPOS_SQL
    from hiresignal.plans.salary_reports import SILVER_SALARY_SQL
    from hiresignal.plans.survey_reports import SILVER_SURVEY_SQL
    from hiresignal.plans.trends_reports import _SILVER_TRENDS_SQL

    names = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.GOLD_COUNTRY_NAMES.items())
    kinds = " ".join(f"WHEN lower(technology_name) IN ({', '.join(repr(n) for n in members)}) THEN '{kind}'"
                     for _, kind, members in rules.GOLD_TECH_CLASSES)

    def members(sources: list[tuple[str, str]], out: str) -> str:
        union = " UNION ALL ".join(f"SELECT {col} AS name FROM {src}" for src, col in sources)
        return (f"SELECT min(name) AS {out}, lower(strip_accents(min(name))) AS k FROM ({union}) "
                f"WHERE name IS NOT NULL AND name <> '' GROUP BY lower(strip_accents(name))")

    return f"""
WITH t AS ({_SILVER_TRENDS_SQL} SELECT * FROM silver),
s AS ({SILVER_SALARY_SQL} SELECT * FROM silver),
r AS ({SILVER_REPOS_SQL} SELECT * FROM repos),
v AS ({SILVER_SURVEY_SQL} SELECT * FROM survey),
p AS ({SILVER_POSTINGS_SQL} SELECT * FROM postings),
countries AS (
  SELECT *, coalesce(CASE country_code {names} END, country_code) AS country_name
  FROM ({members([("t", "country_code"), ("s", "country_code"), ("p", "country_code")], "country_code")})
),
techs AS (
  SELECT *, CASE {kinds} ELSE 'other' END AS technology_type
  FROM ({members([("t", "keyword"), ("r", "technology_normalized"), ("p", "primary_technology"),
                  ("v", "primary_language")], "technology_name")})
),
companies AS ({members([("p", "company")], "company_name")}),
roles AS (
  SELECT *, CASE WHEN contains(lower(role_title), 'developer') OR contains(lower(role_title), 'engineer')
                 THEN 'developer' WHEN contains(lower(role_title), 'data') THEN 'data'
                 WHEN contains(lower(role_title), 'manager') THEN 'management' ELSE 'other' END AS role_type
  FROM ({members([("v", "primary_role"), ("p", "job_title_category")], "role_title")})
),
search_rows AS (
  SELECT t.keyword, t.country_code, t.date AS date_key, x.technology_name, c.country_code AS member_country_code,
         t.search_frequency AS search_volume, t.data_quality_score, 0 AS job_count, 0 AS github_stars,
         0 AS github_forks, CAST(0 AS DECIMAL(15,2)) AS popularity_score
  FROM t JOIN countries c ON lower(strip_accents(t.country_code)) = c.k
         JOIN techs x ON lower(strip_accents(t.keyword)) = x.k
),
repo_rows AS (
  SELECT r.id AS repo_id, CAST(r.processed_at AS DATE) AS date_key, x.technology_name,
         r.stars_count AS github_stars, r.forks_count AS github_forks, r.popularity_score
  FROM (SELECT *, TIMESTAMP '2025-07-01 00:00:00' AS processed_at FROM r) r
  JOIN techs x ON lower(strip_accents(r.technology_normalized)) = x.k
),
jobs AS (
  SELECT p.url, CAST(p.processed_at AS DATE) AS date_key, c.country_code AS member_country_code,
         c.country_name, k.company_name, o.role_title, o.role_type, p.job_title,
         CASE WHEN p.job_type IN ('full_time', 'part_time') THEN p.job_type ELSE 'unknown' END AS job_type,
         CASE p.job_type WHEN 'senior' THEN 'senior' WHEN 'junior' THEN 'junior' WHEN 'mid_level' THEN 'mid'
              ELSE 'unknown' END AS seniority,
         CAST(NULL AS DECIMAL(15,2)) AS salary_usd, p.data_quality_score, p.primary_technology
  FROM p LEFT JOIN countries c ON lower(strip_accents(p.country_code)) = c.k
         LEFT JOIN companies k ON lower(strip_accents(p.company)) = k.k
         LEFT JOIN roles o ON lower(strip_accents(p.job_title_category)) = o.k
),
links AS (
  SELECT DISTINCT j.url, x.technology_name, true AS is_primary
  FROM jobs j JOIN techs x ON lower(strip_accents(j.primary_technology)) = x.k
),
job_rows AS (
  SELECT j.date_key, j.member_country_code AS country_code, l.technology_name,
         CAST(count(*) AS INTEGER) AS job_count
  FROM jobs j JOIN links l USING (url) GROUP BY ALL
),
activity AS (
  SELECT date_key, member_country_code AS country_code, technology_name, job_count, github_stars,
         search_volume, popularity_score FROM search_rows
  UNION ALL
  SELECT date_key, NULL, technology_name, 0, github_stars, 0, popularity_score FROM repo_rows
  UNION ALL
  SELECT date_key, country_code, technology_name, job_count, 0, 0, CAST(0 AS DECIMAL(15,2)) FROM job_rows
)
"""


# The warehouse in DuckDB SQL and the warehouse queries without surrogate ids.
WAREHOUSE_SQL = _warehouse_sql()

FACT_SEARCH_ACTIVITY_SQL = WAREHOUSE_SQL + """
SELECT keyword, country_code, date_key, technology_name, member_country_code, search_volume,
       data_quality_score, job_count, github_stars, github_forks, popularity_score,
       CAST(NULL AS DECIMAL(15,2)) AS avg_salary_usd, TIMESTAMP '2025-07-01 00:00:00' AS created_at
FROM search_rows
"""

BRIDGE_JOB_TECHNOLOGY_SQL = WAREHOUSE_SQL + "SELECT url, technology_name, is_primary FROM links"

JOB_COUNT_ACTIVITY_SQL = WAREHOUSE_SQL + """
SELECT date_key, country_code, technology_name, job_count, 0 AS search_volume, 0 AS github_stars FROM job_rows
"""

TOP_TECHNOLOGIES_SQL = WAREHOUSE_SQL + """
SELECT technology_name, CAST(sum(search_volume) + sum(github_stars) AS BIGINT) AS total_activity
FROM activity GROUP BY technology_name HAVING sum(search_volume) + sum(github_stars) > 0
ORDER BY total_activity DESC, technology_name LIMIT 5
"""

TOP_JOB_COUNTRIES_SQL = WAREHOUSE_SQL + """
SELECT member_country_code AS country_code, country_name, count(*) AS job_count
FROM jobs WHERE member_country_code IS NOT NULL GROUP BY 1, 2
ORDER BY job_count DESC, country_name, country_code LIMIT 5
"""

GOLD_TECHNOLOGY_STATS_SQL = WAREHOUSE_SQL + """
SELECT a.technology_name, x.technology_type, CAST(sum(job_count) AS BIGINT) AS total_jobs,
       CAST(sum(github_stars) AS BIGINT) AS total_stars, CAST(sum(search_volume) AS BIGINT) AS total_search_volume,
       round_even(avg(popularity_score), 2) AS avg_popularity, count(DISTINCT country_code) AS country_count
FROM activity a JOIN techs x USING (technology_name)
GROUP BY 1, 2 HAVING sum(job_count) > 0
ORDER BY total_jobs DESC, a.technology_name LIMIT 20
"""

GOLD_POPULARITY_RANKING_SQL = WAREHOUSE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sum(job_count) DESC, technology_name) AS INTEGER) AS rank,
       technology_name, CAST(sum(github_stars) AS BIGINT) AS total_stars,
       CAST(sum(search_volume) AS BIGINT) AS total_search_volume, CAST(sum(job_count) AS BIGINT) AS total_jobs
FROM activity GROUP BY technology_name HAVING sum(job_count) > 0
ORDER BY total_jobs DESC, technology_name LIMIT 20
"""

GOLD_TECH_TRENDS_SQL = WAREHOUSE_SQL + """
SELECT date_key, technology_name, CAST(sum(job_count) AS BIGINT) AS total_jobs,
       CAST(sum(github_stars) AS BIGINT) AS total_stars, CAST(sum(search_volume) AS BIGINT) AS total_search_volume
FROM activity GROUP BY 1, 2 ORDER BY date_key DESC NULLS LAST, technology_name NULLS LAST LIMIT 500
"""

GOLD_COUNTRY_STATS_SQL = WAREHOUSE_SQL + """
, top AS (
  SELECT member_country_code, country_name, count(*) AS job_count, count(DISTINCT company_name) AS company_count,
         coalesce(round_even(avg(salary_usd), 2), 0.0) AS avg_salary
  FROM jobs WHERE member_country_code IS NOT NULL GROUP BY 1, 2
  ORDER BY job_count DESC, country_name LIMIT 10
), tech_counts AS (
  SELECT country_code, technology_name, count(*) AS n FROM activity
  WHERE country_code IS NOT NULL GROUP BY 1, 2
)
SELECT country_name, job_count, company_count, avg_salary,
       coalesce((SELECT list(technology_name ORDER BY n DESC, technology_name)[1:5] FROM tech_counts c
                 WHERE c.country_code = t.member_country_code), []) AS technologies
FROM top t
"""

GOLD_COMPANY_STATS_SQL = WAREHOUSE_SQL + """
SELECT company_name, count(*) AS job_count, coalesce(round_even(avg(salary_usd), 2), 0.0) AS avg_salary,
       list_sort(list(DISTINCT country_name) FILTER (WHERE country_name IS NOT NULL))
         || CASE WHEN bool_or(country_name IS NULL) THEN [NULL::VARCHAR] ELSE [] END AS countries
FROM jobs WHERE company_name IS NOT NULL GROUP BY company_name HAVING count(*) >= 2
ORDER BY job_count DESC, company_name LIMIT 20
"""

LIST_JOB_DETAILS_SQL = WAREHOUSE_SQL + """
, matched AS (SELECT * FROM jobs WHERE contains(lower(job_title), 'engineer') AND seniority = 'senior')
SELECT row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 100) AS INTEGER) AS page,
       count(*) OVER () AS total_count, url, date_key, country_name, company_name, role_title, role_type,
       job_title, job_type, seniority, salary_usd, data_quality_score
FROM matched
WINDOW w AS (ORDER BY date_key DESC, salary_usd DESC NULLS LAST, url)
"""

_CALENDAR_DATES_SQL = """
, dates AS (
  SELECT date AS d FROM t UNION SELECT date FROM s
  UNION SELECT DATE '2025-07-01' FROM r UNION SELECT DATE '2025-07-01' FROM v
  UNION SELECT DATE '2025-07-01' FROM p
)
"""

DIM_CALENDAR_SQL = WAREHOUSE_SQL + _CALENDAR_DATES_SQL + """
SELECT d AS date_key, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(strftime(d, '%U') AS INTEGER) AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM dates WHERE d IS NOT NULL
"""

WAREHOUSE_COUNTS_SQL = WAREHOUSE_SQL + _CALENDAR_DATES_SQL + """
SELECT 'dim_calendar' AS table_name, (SELECT count(*) FROM dates WHERE d IS NOT NULL) AS row_count
UNION ALL SELECT 'dim_country', (SELECT count(*) FROM countries)
UNION ALL SELECT 'dim_company', (SELECT count(*) FROM companies)
UNION ALL SELECT 'dim_technology', (SELECT count(*) FROM techs)
UNION ALL SELECT 'dim_data_source', CAST(5 AS BIGINT)
UNION ALL SELECT 'dim_job_role', (SELECT count(*) FROM roles)
UNION ALL SELECT 'analysis_tech_activity', (SELECT count(*) FROM activity)
UNION ALL SELECT 'analysis_job_details', (SELECT count(*) FROM jobs)
UNION ALL SELECT 'bridge_job_technologies', (SELECT count(*) FROM links)
"""

GOLD_MARKET_SUMMARY_SQL = WAREHOUSE_SQL + """
SELECT count(*) AS total_jobs,
       count(DISTINCT company_name) + max((company_name IS NULL)::INT) AS total_companies,
       count(DISTINCT member_country_code) + max((member_country_code IS NULL)::INT) AS total_countries,
       CAST(1 AS BIGINT) AS total_sources,
       (SELECT count(DISTINCT technology_name) FROM activity) AS total_technologies,
       coalesce(round_even(avg(salary_usd), 2), 0.0) AS avg_salary,
       (SELECT map(list(v), list(c)) FROM (SELECT coalesce(job_type, 'unknown') AS v, count(*) AS c FROM jobs
                                          GROUP BY 1)) AS job_type_distribution,
       (SELECT map(list(v), list(c)) FROM (SELECT coalesce(seniority, 'unknown') AS v, count(*) AS c FROM jobs
                                          GROUP BY 1)) AS seniority_distribution
FROM jobs
"""
