"""Reports over the silver remote-job table.

Salaries are averaged across currencies without conversion, as listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions import remote as fm
from hiresignal.functions.common import empty_counts, empty_pairs, empty_strings, half_even_mean, null_if_zero, quality_label
from hiresignal.operators.filters import filter_by_params
from hiresignal.operators.paging import with_position
from hiresignal.operators.staging import stage
from hiresignal.operators.ranking import (
    distribution, join_on_group, mode_value, top_values, value_counts)
from hiresignal.plans.remote import remote_jobs_load



def _avg_salary() -> F.Column:
    return null_if_zero(half_even_mean(F.col("salary_avg")))


def _with_salary() -> F.Column:
    return F.count_if(F.col("has_salary_info")).alias("jobs_with_salary")


def summary_of(silver: DataFrame) -> DataFrame:
    stats = silver.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct("job_title").alias("unique_titles"),
        F.count_distinct("company_name").alias("unique_companies"),
        F.count_distinct("country_code").alias("unique_countries"),
        _with_salary(),
        _avg_salary().alias("avg_salary"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"))
    levels = distribution(value_counts(silver, [], "job_level_standardized"), [], "level_distribution")
    types = distribution(value_counts(silver, [], "job_type_standardized"), [], "type_distribution")
    countries = top_values(value_counts(silver, [], "country_code"), [], 5, "top_countries", as_pairs=True)
    companies = top_values(value_counts(silver, [], "company_name"), [], 5, "top_companies", as_pairs=True)
    out = stats
    for piece in (levels, types, countries, companies):
        out = join_on_group(out, piece, [])
    return out.select(
        *stats.columns,
        F.coalesce("level_distribution", empty_counts()).alias("level_distribution"),
        F.coalesce("type_distribution", empty_counts()).alias("type_distribution"),
        F.coalesce("top_countries", empty_pairs()).alias("top_countries"),
        F.coalesce("top_companies", empty_pairs()).alias("top_companies"))


def remote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote-job counts, spread, salary coverage and level/type distributions."""
    return summary_of(stage(remote_jobs_load(spark, data_dir), "silver_remote"))


def by_country_of(silver: DataFrame, limit: int = 10) -> DataFrame:
    g = ["country_code"]
    stats = silver.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("job_title").alias("unique_titles"),
        F.count_distinct("company_name").alias("unique_companies"),
        _avg_salary().alias("avg_salary"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        _with_salary())
    top = stats.orderBy(F.col("job_count").desc(), F.col("country_code").asc_nulls_last()).limit(limit)
    out = join_on_group(top, mode_value(value_counts(silver, g, "job_title"), g, "most_common_title"), g)
    out = join_on_group(out, mode_value(value_counts(silver, g, "company_name"), g, "most_common_company"), g)
    out = join_on_group(out, distribution(value_counts(silver, g, "job_level_standardized"), g,
                                          "level_distribution"), g)
    return out.select("country_code", "job_count", "unique_titles", "unique_companies", "avg_salary",
                      "avg_quality", "jobs_with_salary", "most_common_title", "most_common_company",
                      F.coalesce("level_distribution", empty_counts()).alias("level_distribution"))


def remote_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 remote-job countries with spread, salary and most common title/company."""
    return by_country_of(stage(remote_jobs_load(spark, data_dir), "silver_remote"))


def job_analysis_of(silver: DataFrame, limit: int = 10) -> DataFrame:
    g = ["job_title"]
    stats = silver.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.count_distinct("company_name").alias("unique_companies"),
        _avg_salary().alias("avg_salary"),
        F.min("salary_min").alias("_min"), F.max("salary_max").alias("_max"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        _with_salary())
    top = stats.orderBy(F.col("job_count").desc(), F.col("job_title").asc_nulls_last()).limit(limit)
    countries = top_values(value_counts(silver, g, "country_code"), g, 3, "top_countries")
    companies = top_values(value_counts(silver, g, "company_name"), g, 3, "top_companies")
    out = join_on_group(join_on_group(top, countries, g), companies, g)
    return out.select(
        "job_title", "job_count", "unique_countries", "unique_companies", "avg_salary",
        F.struct(F.col("_min").alias("min"), F.col("_max").alias("max"), F.col("avg_salary").alias("avg"))
        .alias("salary_range"),
        F.coalesce("top_countries", empty_strings()).alias("top_countries"),
        F.coalesce("top_companies", empty_strings()).alias("top_companies"),
        "avg_quality", "jobs_with_salary")


def remote_job_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 remote job titles with spread, salary range and top countries/companies."""
    return job_analysis_of(stage(remote_jobs_load(spark, data_dir), "silver_remote"))


def company_analysis_of(silver: DataFrame, limit: int = 10) -> DataFrame:
    g = ["company_name"]
    stats = silver.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("job_title").alias("unique_titles"),
        F.count_distinct("country_code").alias("unique_countries"),
        _avg_salary().alias("avg_salary"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        _with_salary())
    top = stats.orderBy(F.col("job_count").desc(), F.col("company_name").asc_nulls_last()).limit(limit)
    title = mode_value(value_counts(silver, g, "job_title", skip_null=False), g, "most_common_title")
    levels = distribution(value_counts(silver, g, "job_level_standardized"), g, "level_distribution")
    countries = top_values(value_counts(silver, g, "country_code"), g, 3, "top_countries")
    out = join_on_group(join_on_group(join_on_group(top, title, g), levels, g), countries, g)
    return out.select("company_name", "job_count", "unique_titles", "unique_countries", "avg_salary",
                      "most_common_title",
                      F.coalesce("level_distribution", empty_counts()).alias("level_distribution"),
                      F.coalesce("top_countries", empty_strings()).alias("top_countries"),
                      "avg_quality", "jobs_with_salary")


def remote_company_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 remote-hiring companies with spread, salary, common title and levels."""
    return company_analysis_of(stage(remote_jobs_load(spark, data_dir), "silver_remote"))


SALARY_BANDS = [(0, 30000, "0-30000"), (30000, 50000, "30000-50000"), (50000, 70000, "50000-70000"),
                (70000, 100000, "70000-100000"), (100000, None, "100000+")]


def _band(avg: F.Column) -> F.Column:
    expr = None
    for lo, hi, label in SALARY_BANDS:
        cond = avg >= lo if hi is None else (avg >= lo) & (avg < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def salary_analysis_of(silver: DataFrame, limit: int = 10) -> DataFrame:
    paid = silver.where(F.col("has_salary_info"))
    cols = ["section", "value", "job_count", "avg_salary", "min_salary", "max_salary", "countries",
            "top_titles", "top_companies", "level_distribution"]
    none_arr, none_map = F.lit(None).cast("array<string>"), F.lit(None).cast("map<string,bigint>")
    none_money = F.lit(None).cast("decimal(15,2)")

    overall = paid.agg(
        F.count(F.lit(1)).alias("job_count"), half_even_mean(F.col("salary_avg")).alias("avg_salary"),
        F.min("salary_min").alias("min_salary"), F.max("salary_max").alias("max_salary")).select(
        F.lit("overall").alias("section"), F.lit(None).cast("string").alias("value"),
        "job_count", "avg_salary", "min_salary", "max_salary",
        none_arr.alias("countries"), none_arr.alias("top_titles"), none_arr.alias("top_companies"),
        none_map.alias("level_distribution"))

    banded = paid.withColumn("band", _band(F.col("salary_avg"))).where(F.col("band").isNotNull())
    g = ["band"]
    band_stats = banded.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"), half_even_mean(F.col("salary_avg")).alias("avg_salary"),
        F.array_sort(F.collect_set("country_code")).alias("countries"))
    titles = top_values(value_counts(banded, g, "job_title"), g, 5, "top_titles")
    companies = top_values(value_counts(banded, g, "company_name"), g, 5, "top_companies")
    levels = distribution(value_counts(banded, g, "job_level_standardized"), g, "level_distribution")
    bands = band_stats
    for piece in (titles, companies, levels):
        bands = join_on_group(bands, piece, g)
    bands = bands.select(
        F.lit("band").alias("section"), F.col("band").alias("value"), "job_count", "avg_salary",
        none_money.alias("min_salary"), none_money.alias("max_salary"), "countries",
        F.coalesce("top_titles", empty_strings()).alias("top_titles"),
        F.coalesce("top_companies", empty_strings()).alias("top_companies"),
        F.coalesce("level_distribution", empty_counts()).alias("level_distribution"))

    def best_paid(section: str, col: str) -> DataFrame:
        g2 = paid.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("job_count"), F.avg("salary_avg").alias("_avg"),
            half_even_mean(F.col("salary_avg")).alias("avg_salary"))
        top = g2.orderBy(F.col("_avg").desc_nulls_last(), F.col("value").asc_nulls_last()).limit(limit)
        return top.select(
            F.lit(section).alias("section"), "value", "job_count", "avg_salary",
            none_money.alias("min_salary"), none_money.alias("max_salary"), none_arr.alias("countries"),
            none_arr.alias("top_titles"), none_arr.alias("top_companies"), none_map.alias("level_distribution"))

    return (overall.select(*cols).unionByName(bands.select(*cols))
            .unionByName(best_paid("title", "job_title")).unionByName(best_paid("country", "country_code")))


def remote_salary_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary figures of remote jobs: overall, per midpoint band, best-paid titles/countries."""
    return salary_analysis_of(stage(remote_jobs_load(spark, data_dir), "silver_remote"))


def time_series_of(silver: DataFrame, group_by: str = "day") -> DataFrame:
    period = F.to_date("processed_date") if group_by == "day" else F.date_format("processed_date", "yyyy-MM")
    return (silver.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("job_title").alias("unique_titles"),
        F.count_distinct("company_name").alias("unique_companies"),
        F.count_distinct("country_code").alias("unique_countries"),
        half_even_mean(F.col("salary_avg")).alias("avg_salary"),
        _with_salary(),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality")).orderBy("period"))


def remote_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote-job counts, spread, salary coverage and quality per processing day."""
    return time_series_of(remote_jobs_load(spark, data_dir))


def list_remote_of(silver: DataFrame, has_salary: bool | None = True, salary_min: float | None = 40000,
                   salary_max: float | None = None, country_code: str | None = None,
                   job_level: str | None = None, job_title: str | None = None, company: str | None = None,
                   job_type: str | None = None, min_quality: int | None = None,
                   processed: tuple | None = None) -> DataFrame:
    filtered = filter_by_params(silver, {
        "job_title": ("icontains", job_title),
        "country_code": ("iexact", country_code),
        "company_name": ("icontains", company),
        "job_level_standardized": ("iexact", job_level),
        "job_type_standardized": ("iexact", job_type),
        "data_quality_score": ("gte", min_quality),
        "processed_date": ("range", processed),
        "has_salary_info": ("exact", has_salary),
        "salary_min": ("gte", salary_min),
        "salary_max": ("lte", salary_max),
    })
    order = [F.col("processed_date").desc_nulls_last(), F.col("job_id").asc()]
    return with_position(filtered, order).select(
        "position", "page", "total_count", "job_id", "job_title", "company_name", "job_location",
        "country_code",
        fm.salary_text(F.col("salary_min"), F.col("salary_max"), F.col("salary_avg"),
                       F.col("salary_currency")).alias("salary_range_text"),
        F.col("has_salary_info").alias("has_salary_data"),
        quality_label(F.col("data_quality_score")).alias("quality_level"),
        fm.not_specified_if_blank(F.col("job_level_standardized")).alias("experience_level"),
        fm.not_specified_if_blank(F.col("job_type_standardized")).alias("employment_type"),
        "processed_date")


def list_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged list of remote jobs with salary information and a minimum of 40,000."""
    return list_remote_of(remote_jobs_load(spark, data_dir))


def _silver_remote_sql() -> str:
    from hiresignal import rules
    from hiresignal.plans.screening import SCREENED_RESPONSES_SQL

    exact = " ".join(f"WHEN loc = '{name}' THEN '{code}'" for name, code in rules.REMOTE_COUNTRY_NAMES)
    contained = " ".join(f"WHEN contains(loc, '{name}') THEN '{code}'" for name, code in rules.REMOTE_COUNTRY_NAMES)

    def first_hit(col: str, pairs: list[tuple[str, str]]) -> str:
        arms = " ".join(f"WHEN contains(lower({col}), '{k}') THEN '{v}'" for k, v in pairs)
        return f"CASE {arms} ELSE 'Not specified' END"

    def text_or_joined(path: str) -> str:
        return (f"CASE WHEN json_type(json_extract(job, '{path}')) = 'ARRAY' "
                f"THEN array_to_string(from_json(json_extract(job, '{path}'), '[\"VARCHAR\"]'), ', ') "
                f"ELSE json_extract_string(job, '{path}') END")

    return f"""
WITH accepted AS (
  SELECT * FROM ({SCREENED_RESPONSES_SQL}) s WHERE source = 'remote_jobs' AND reject_reason IS NULL
), jobs AS (
  SELECT r.response_id, r.fetched_at, CAST(e.key AS INTEGER) AS position, e.value AS job
  FROM accepted r, json_each(r.body, '$.jobs') e
), listings AS (
  SELECT response_id, fetched_at, position,
    TRY_CAST(json_extract_string(job, '$.id') AS BIGINT) AS id,
    json_extract_string(job, '$.jobTitle') AS job_title_raw,
    json_extract_string(job, '$.companyName') AS company_raw,
    json_extract_string(job, '$.url') AS job_url,
    json_extract_string(job, '$.jobGeo') AS geo,
    json_extract_string(job, '$.jobLevel') AS job_level,
    {text_or_joined('$.jobType')} AS job_type,
    json_extract_string(job, '$.salaryCurrency') AS salary_currency,
    from_json(json_extract(job, '$.tags'), '["VARCHAR"]') AS tags,
    CAST(TRY_CAST(json_extract_string(job, '$.annualSalaryMin') AS DOUBLE) AS DECIMAL(15,2)) AS salary_min,
    CAST(TRY_CAST(json_extract_string(job, '$.annualSalaryMax') AS DOUBLE) AS DECIMAL(15,2)) AS salary_max
  FROM jobs
), latest AS (
  SELECT *, lower(regexp_replace(geo, '^\\s+|\\s+$', '', 'g')) AS loc FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC,
                                 position DESC) AS rn
    FROM listings WHERE id IS NOT NULL) WHERE rn = 1
), remote AS (
  SELECT CAST(id AS VARCHAR) AS job_id, trim(job_title_raw, ' ') AS job_title,
    trim(company_raw, ' ') AS company_name, trim(geo, ' ') AS job_location,
    CASE WHEN loc IS NULL OR loc = '' OR loc = 'unknown' THEN 'unknown' {exact} {contained}
         ELSE 'unknown' END AS country_code,
    {first_hit('job_level', [('senior', 'Senior'), ('junior', 'Junior'), ('mid', 'Mid-level'), ('entry', 'Entry-level')])}
      AS job_level_standardized,
    {first_hit('job_type', [('full', 'Full-time'), ('part', 'Part-time'), ('contract', 'Contract'), ('freelance', 'Freelance')])}
      AS job_type_standardized,
    job_url, tags AS job_tags, salary_currency, salary_min, salary_max,
    CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL
         THEN CAST((salary_min + salary_max) / 2 AS DECIMAL(15,2)) END AS salary_avg,
    CAST(coalesce(len(tags), 0) AS INTEGER) AS tags_count,
    salary_min IS NOT NULL OR salary_max IS NOT NULL AS has_salary_info,
    TIMESTAMP '2025-07-01 00:00:00' AS processed_date, 100 AS data_quality_score
  FROM latest
)
"""


# Silver remote jobs in DuckDB SQL (screening and JSON decoding included) and
# reports over them.
SILVER_REMOTE_SQL = _silver_remote_sql()

REMOTE_TIME_SERIES_SQL = SILVER_REMOTE_SQL + """
SELECT CAST(processed_date AS DATE) AS period, count(*) AS job_count,
       count(DISTINCT job_title) AS unique_titles, count(DISTINCT company_name) AS unique_companies,
       count(DISTINCT country_code) AS unique_countries, round_even(avg(salary_avg), 2) AS avg_salary,
       count(*) FILTER (WHERE has_salary_info) AS jobs_with_salary,
       round_even(avg(data_quality_score), 2) AS avg_quality
FROM remote GROUP BY 1
"""

LIST_REMOTE_SQL = SILVER_REMOTE_SQL + """
, matched AS (SELECT * FROM remote WHERE has_salary_info AND salary_min >= 40000)
SELECT row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 100) AS INTEGER) AS page,
       count(*) OVER () AS total_count, job_id, job_title, company_name, job_location, country_code,
       CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min <> 0 AND salary_max <> 0
              THEN coalesce(nullif(salary_currency, ''), 'USD') || ' '
                   || format('{:,}', CAST(round_even(salary_min, 0) AS BIGINT)) || ' - '
                   || format('{:,}', CAST(round_even(salary_max, 0) AS BIGINT))
            WHEN salary_avg IS NOT NULL AND salary_avg <> 0
              THEN coalesce(nullif(salary_currency, ''), 'USD') || ' '
                   || format('{:,}', CAST(round_even(salary_avg, 0) AS BIGINT)) || ' (avg)'
            ELSE 'Not specified' END AS salary_range_text,
       has_salary_info AS has_salary_data,
       CASE WHEN data_quality_score >= 80 THEN 'high' WHEN data_quality_score >= 60 THEN 'medium'
            ELSE 'low' END AS quality_level,
       CASE WHEN coalesce(job_level_standardized, '') = '' THEN 'Not specified'
            ELSE job_level_standardized END AS experience_level,
       CASE WHEN coalesce(job_type_standardized, '') = '' THEN 'Not specified'
            ELSE job_type_standardized END AS employment_type,
       processed_date
FROM matched
WINDOW w AS (ORDER BY processed_date DESC, job_id)
"""


def _remote_report_sqls() -> dict[str, str]:
    from hiresignal.plans.postings_reports import _dist, _top

    avg_salary = "nullif(round_even(avg(salary_avg), 2), 0)"
    pairs = ("(SELECT list({{'value': v, 'n': c}} ORDER BY c DESC, v)[1:5] FROM (SELECT {col} AS v, count(*) AS c "
             "FROM remote WHERE {col} IS NOT NULL GROUP BY 1))")
    summary = SILVER_REMOTE_SQL + f"""
SELECT count(*) AS total_jobs, count(DISTINCT job_title) AS unique_titles,
       count(DISTINCT company_name) AS unique_companies, count(DISTINCT country_code) AS unique_countries,
       count(*) FILTER (WHERE has_salary_info) AS jobs_with_salary, {avg_salary} AS avg_salary,
       round_even(avg(data_quality_score), 2) AS avg_quality,
       (SELECT map(list(v), list(c)) FROM (SELECT job_level_standardized AS v, count(*) AS c FROM remote
                                          GROUP BY 1)) AS level_distribution,
       (SELECT map(list(v), list(c)) FROM (SELECT job_type_standardized AS v, count(*) AS c FROM remote
                                          GROUP BY 1)) AS type_distribution,
       {pairs.format(col='country_code')} AS top_countries,
       {pairs.format(col='company_name')} AS top_companies
FROM remote
"""
    by_country = SILVER_REMOTE_SQL + f"""
, top AS (
  SELECT country_code, count(*) AS job_count, count(DISTINCT job_title) AS unique_titles,
         count(DISTINCT company_name) AS unique_companies, {avg_salary} AS avg_salary,
         round_even(avg(data_quality_score), 2) AS avg_quality,
         count(*) FILTER (WHERE has_salary_info) AS jobs_with_salary
  FROM remote GROUP BY 1 ORDER BY job_count DESC, country_code NULLS LAST LIMIT 10
)
SELECT t.*, {_top('remote', 'country_code', 'job_title', 1)}[1] AS most_common_title,
       {_top('remote', 'country_code', 'company_name', 1)}[1] AS most_common_company,
       {_dist('remote', 'country_code', 'job_level_standardized')} AS level_distribution
FROM top t
"""
    job_analysis = SILVER_REMOTE_SQL + f"""
, top AS (
  SELECT job_title, count(*) AS job_count, count(DISTINCT country_code) AS unique_countries,
         count(DISTINCT company_name) AS unique_companies, {avg_salary} AS avg_salary,
         min(salary_min) AS lo, max(salary_max) AS hi, round_even(avg(data_quality_score), 2) AS avg_quality,
         count(*) FILTER (WHERE has_salary_info) AS jobs_with_salary
  FROM remote GROUP BY 1 ORDER BY job_count DESC, job_title NULLS LAST LIMIT 10
)
SELECT job_title, job_count, unique_countries, unique_companies, avg_salary,
       {{'min': lo, 'max': hi, 'avg': avg_salary}} AS salary_range,
       {_top('remote', 'job_title', 'country_code', 3)} AS top_countries,
       {_top('remote', 'job_title', 'company_name', 3)} AS top_companies,
       avg_quality, jobs_with_salary
FROM top t
"""
    company = SILVER_REMOTE_SQL + f"""
, top AS (
  SELECT company_name, count(*) AS job_count, count(DISTINCT job_title) AS unique_titles,
         count(DISTINCT country_code) AS unique_countries, {avg_salary} AS avg_salary,
         round_even(avg(data_quality_score), 2) AS avg_quality,
         count(*) FILTER (WHERE has_salary_info) AS jobs_with_salary
  FROM remote GROUP BY 1 ORDER BY job_count DESC, company_name NULLS LAST LIMIT 10
)
SELECT company_name, job_count, unique_titles, unique_countries, avg_salary,
       (SELECT list(v ORDER BY c DESC, v NULLS LAST)[1] FROM (
          SELECT job_title AS v, count(*) AS c FROM remote x
          WHERE x.company_name IS NOT DISTINCT FROM t.company_name GROUP BY 1)) AS most_common_title,
       {_dist('remote', 'company_name', 'job_level_standardized')} AS level_distribution,
       {_top('remote', 'company_name', 'country_code', 3)} AS top_countries,
       avg_quality, jobs_with_salary
FROM top t
"""
    return {"summary": summary, "by_country": by_country, "job_analysis": job_analysis, "company": company}


_REMOTE_REPORTS = _remote_report_sqls()
REMOTE_SUMMARY_SQL = _REMOTE_REPORTS["summary"]
REMOTE_BY_COUNTRY_SQL = _REMOTE_REPORTS["by_country"]
REMOTE_JOB_ANALYSIS_SQL = _REMOTE_REPORTS["job_analysis"]
REMOTE_COMPANY_ANALYSIS_SQL = _REMOTE_REPORTS["company"]


def _salary_analysis_sql() -> str:
    arms = " ".join(
        f"WHEN salary_avg >= {lo}" + (f" AND salary_avg < {hi}" if hi is not None else "") + f" THEN '{label}'"
        for lo, hi, label in SALARY_BANDS)
    none = "NULL::VARCHAR[] AS countries, NULL::VARCHAR[] AS top_titles, NULL::VARCHAR[] AS top_companies, " \
           "NULL::MAP(VARCHAR, BIGINT) AS level_distribution"

    def best(section: str, col: str) -> str:
        return (f"SELECT * FROM (SELECT '{section}', {col}, count(*), round_even(avg(salary_avg), 2), "
                f"NULL::DECIMAL(15,2), NULL::DECIMAL(15,2), NULL::VARCHAR[], NULL::VARCHAR[], NULL::VARCHAR[], "
                f"NULL::MAP(VARCHAR, BIGINT) FROM paid GROUP BY {col} "
                f"ORDER BY avg(salary_avg) DESC NULLS LAST, {col} NULLS LAST LIMIT 10)")

    def top(col: str) -> str:
        return (f"coalesce((SELECT list(v ORDER BY c DESC, v)[1:5] FROM (SELECT {col} AS v, count(*) AS c "
                f"FROM banded x WHERE x.band = s.band AND {col} IS NOT NULL GROUP BY 1)), [])")

    return SILVER_REMOTE_SQL + f"""
, paid AS (SELECT * FROM remote WHERE has_salary_info)
, banded AS (SELECT *, CASE {arms} END AS band FROM paid)
, band_stats AS (
  SELECT band, count(*) AS job_count, round_even(avg(salary_avg), 2) AS avg_salary,
         coalesce(list_sort(list(DISTINCT country_code) FILTER (WHERE country_code IS NOT NULL)), [])
           AS countries
  FROM banded WHERE band IS NOT NULL GROUP BY band
)
SELECT 'overall' AS section, NULL::VARCHAR AS value, count(*) AS job_count,
       round_even(avg(salary_avg), 2) AS avg_salary, min(salary_min) AS min_salary, max(salary_max) AS max_salary,
       {none}
FROM paid
UNION ALL
SELECT 'band', s.band, s.job_count, s.avg_salary, NULL, NULL, s.countries, {top('job_title')},
       {top('company_name')},
       coalesce((SELECT map(list(v), list(c)) FROM (SELECT job_level_standardized AS v, count(*) AS c
                 FROM banded x WHERE x.band = s.band GROUP BY 1)), MAP {{}})
FROM band_stats s
UNION ALL {best('title', 'job_title')}
UNION ALL {best('country', 'country_code')}
"""


REMOTE_SALARY_ANALYSIS_SQL = _salary_analysis_sql()

# The streaming remote load ends equal to the batch load: its columns in SQL.
REMOTE_JOBS_STREAM_SQL = SILVER_REMOTE_SQL + """
SELECT job_id, job_title, company_name, country_code, job_level_standardized, job_type_standardized,
       salary_min, salary_max, salary_avg, has_salary_info, tags_count
FROM remote
"""
