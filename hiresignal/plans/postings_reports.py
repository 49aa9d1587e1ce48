"""Reports over the silver postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions.common import empty_counts, empty_pairs, empty_strings, half_even_mean
from hiresignal.operators.filters import filter_by_params
from hiresignal.operators.paging import with_position
from hiresignal.operators.staging import stage
from hiresignal.operators.ranking import (
    distribution, join_on_group, mode_value, top_values, value_counts)
from hiresignal.plans.postings import postings_load



def _job_type_or_unknown() -> F.Column:
    return F.coalesce(F.col("job_type"), F.lit("unknown"))


def summary_of(silver: DataFrame) -> DataFrame:
    stats = silver.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.avg("data_quality_score").alias("avg_quality"),
        F.max("data_quality_score").alias("max_quality"),
        F.min("data_quality_score").alias("min_quality"),
        F.avg("tech_count").alias("avg_tech_count"),
        F.max("tech_count").alias("max_tech_count"),
        *[F.count_distinct(F.struct(c)).alias(name) for c, name in [
            ("country_code", "unique_countries"), ("company", "unique_companies"),
            ("primary_technology", "unique_technologies"), ("category", "unique_categories")]])
    types = distribution(value_counts(silver, [], _job_type_or_unknown(), skip_null=False), [],
                         "job_type_distribution")
    countries = top_values(value_counts(silver, [], "country_code"), [], 10, "top_countries", as_pairs=True)
    out = join_on_group(join_on_group(stats, types, []), countries, [])
    return out.select(
        *stats.columns,
        F.coalesce("job_type_distribution", empty_counts()).alias("job_type_distribution"),
        F.coalesce("top_countries", empty_pairs()).alias("top_countries"))


def postings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting count, quality and stack statistics, spread, job types and top countries."""
    return summary_of(stage(postings_load(spark, data_dir), "silver_postings"))


def country_stats_of(silver: DataFrame, limit: int = 20) -> DataFrame:
    g = ["country_code"]
    stats = silver.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        F.count_distinct("company").alias("unique_companies"),
        half_even_mean(F.col("tech_count")).alias("avg_tech_count"))
    top = stats.orderBy(F.col("job_count").desc(), F.col("country_code").asc_nulls_last()).limit(limit)
    tech_counts = value_counts(silver, g, "primary_technology")
    out = join_on_group(top, mode_value(tech_counts, g, "top_technology"), g)
    out = join_on_group(out, mode_value(value_counts(silver, g, "job_type"), g, "top_job_type"), g)
    out = join_on_group(out, distribution(tech_counts, g, "technology_distribution", top=5), g)
    return out.select(
        "country_code", "job_count", "avg_quality", "unique_companies", "avg_tech_count",
        "top_technology", "top_job_type",
        F.coalesce("technology_distribution", empty_counts()).alias("technology_distribution"))


def postings_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 posting countries with quality, spread, top technology and job type."""
    return country_stats_of(stage(postings_load(spark, data_dir), "silver_postings"))


def technology_stats_of(silver: DataFrame, limit: int = 20) -> DataFrame:
    g = ["primary_technology"]
    stats = silver.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        F.count_distinct("country_code").alias("unique_countries"),
        half_even_mean(F.col("tech_count")).alias("avg_tech_count"))
    top = stats.orderBy(F.col("job_count").desc(), F.col("primary_technology").asc_nulls_last()).limit(limit)
    types = distribution(value_counts(silver, g, _job_type_or_unknown(), skip_null=False), g,
                         "job_type_distribution")
    countries = top_values(value_counts(silver, g, "country_code"), g, 3, "top_countries")
    out = join_on_group(join_on_group(top, types, g), countries, g)
    return out.select("primary_technology", "job_count", "avg_quality", "unique_countries",
                      "avg_tech_count", "job_type_distribution",
                      F.coalesce("top_countries", empty_strings()).alias("top_countries"))


def postings_technology_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 primary technologies by postings with job types and top countries."""
    return technology_stats_of(stage(postings_load(spark, data_dir), "silver_postings"))


def job_type_analysis_of(silver: DataFrame) -> DataFrame:
    g = ["job_type"]
    stats = silver.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        half_even_mean(F.col("tech_count")).alias("avg_tech_count"),
        F.count_distinct("country_code").alias("unique_countries"))
    techs = top_values(value_counts(silver, g, "primary_technology"), g, 5, "top_technologies")
    countries = distribution(value_counts(silver, g, "country_code"), g, "country_distribution", top=5)
    out = join_on_group(join_on_group(stats, techs, g), countries, g)
    return out.select(
        "job_type", "job_count", "avg_quality", "avg_tech_count", "unique_countries",
        F.coalesce("top_technologies", empty_strings()).alias("top_technologies"),
        F.coalesce("country_distribution", empty_counts()).alias("country_distribution"),
    ).orderBy(F.col("job_count").desc(), F.col("job_type").asc_nulls_last())


def postings_job_type_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings compared by job type: counts, quality, spread and top technologies."""
    return job_type_analysis_of(stage(postings_load(spark, data_dir), "silver_postings"))


def time_series_of(silver: DataFrame, group_by: str = "month") -> DataFrame:
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[group_by]
    return (silver.groupBy(F.date_format("processed_at", fmt).alias("period")).agg(
        F.count(F.lit(1)).alias("job_count"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        F.count_distinct("primary_technology").alias("unique_technologies"),
        F.count_distinct("country_code").alias("unique_countries")).orderBy("period"))


def postings_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting counts, quality and spread per processing month."""
    return time_series_of(postings_load(spark, data_dir))


_COMPANY_SORTS = {"job_count": "job_count", "quality": "_avg_quality", "tech_diversity": "unique_technologies"}


def company_analysis_of(silver: DataFrame, limit: int = 20, sort_by: str = "job_count") -> DataFrame:
    g = ["company"]
    items = silver.select("company", F.explode("technologies").alias("item"))
    stats = silver.groupBy(*g).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("data_quality_score").alias("_avg_quality"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.array_sort(F.collect_set("country_code")).alias("countries"))
    tech_counts = value_counts(items, g, "item")
    tech_stats = tech_counts.groupBy(*g).agg(F.count(F.lit(1)).alias("unique_technologies"))
    stats = join_on_group(stats, tech_stats, g).withColumn(
        "unique_technologies", F.coalesce("unique_technologies", F.lit(0).cast("bigint")))
    measure = _COMPANY_SORTS[sort_by]
    top = stats.orderBy(F.col(measure).desc(), F.col("company").asc_nulls_last()).limit(limit)
    # Full frequency-ordered lists, but only for the selected companies.
    keep = top.select("company")
    techs = top_values(tech_counts.join(keep, "company", "left_semi"), g, 1 << 30, "technologies")
    types = top_values(value_counts(silver.join(keep, "company", "left_semi"), g, "job_type"), g, 1 << 30,
                       "job_types")
    out = join_on_group(join_on_group(top, techs, g), types, g)
    return out.select("company", "job_count", "avg_quality", "unique_technologies", "unique_countries",
                      F.coalesce("technologies", empty_strings()).alias("technologies"),
                      F.coalesce("job_types", empty_strings()).alias("job_types"), "countries")


def postings_company_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 hiring companies with their technologies and job types by frequency."""
    return company_analysis_of(stage(postings_load(spark, data_dir), "silver_postings"))


def list_postings_of(silver: DataFrame, country_code: str | None = "DE", technology: str | None = "python",
                     tech_count: tuple | None = (2, 5), min_quality: int | None = 60,
                     job_title: str | None = None, company: str | None = None, title_category: str | None = None,
                     location: str | None = None, primary_technology: str | None = None, job_type: str | None = None,
                     category: str | None = None, processed: tuple | None = None) -> DataFrame:
    rows = silver.withColumn("_tech_text", F.array_join("technologies", ", "))
    filtered = filter_by_params(rows, {
        "job_title": ("icontains", job_title),
        "job_title_category": ("icontains", title_category),
        "company": ("icontains", company),
        "location": ("icontains", location),
        "primary_technology": ("exact", primary_technology),
        "job_type": ("exact", job_type),
        "category": ("icontains", category),
        "processed_at": ("range", processed),
        "country_code": ("iexact", country_code),
        "_tech_text": ("icontains", technology),
        "tech_count": ("range", tech_count),
        "data_quality_score": ("gte", min_quality),
    })
    order = [F.col("data_quality_score").desc_nulls_last(), F.col("processed_at").desc_nulls_last(),
             F.col("url").asc()]
    return with_position(filtered, order).select(
        "position", "page", "total_count", "url", "job_title", "job_title_category", "company",
        "location", "country_code", "technologies", "tech_count", "primary_technology", "job_type",
        "category", "data_quality_score")


def list_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged list of German postings mentioning Python with 2-5 technologies."""
    return list_postings_of(postings_load(spark, data_dir))


def _silver_postings_sql() -> str:
    from hiresignal import rules

    def strip(x: str) -> str:
        return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

    by_name = " ".join(f"WHEN contains(lower(location), '{n}') THEN '{c}'" for n, c in rules.POSTING_COUNTRY_NAMES)
    categories = " ".join(f"WHEN regexp_matches(job_title, '{p}', 'i') THEN '{label}'"
                          for p, label in reversed(rules.TITLE_CATEGORIES))
    suffixes = "|".join(s.rstrip(".").replace(".", "\\.") for s in rules.COMPANY_SUFFIXES)
    aliases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.TECH_ALIASES.items())
    priority = " ".join(f"WHEN list_contains(technologies, '{t}') THEN '{t}'" for t in rules.PRIMARY_TECH_PRIORITY)
    seniority = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.SENIORITY_ALIASES.items())
    lookup_parts = " UNION ALL ".join(
        f"SELECT alpha_2, {i} AS priority, lower({c}) AS name_lc FROM country_lookup"
        for i, c in enumerate(["alpha_2", "alpha_3", "name", "official_name", "common_name"]))
    nan = "CASE WHEN lower({0}) = 'nan' THEN NULL ELSE {0} END"
    text_cols = ["job_title", "job_title_category", "company", "location", "country_code",
                 "primary_technology", "job_type", "category"]
    finished = ", ".join(nan.format(c) + f" AS {c}" for c in text_cols)
    return f"""
WITH lookup_names AS (
  SELECT * FROM ({lookup_parts}) WHERE name_lc IS NOT NULL AND name_lc <> ''
), locs AS (
  SELECT DISTINCT coalesce({strip('location')}, 'unknown') AS location FROM job_postings
), staged AS (
  SELECT location,
    CASE WHEN lower(location) = 'unknown' THEN 'unknown' {by_name} END AS by_name,
    lower({strip("string_split(location, ',')[-1]")}) AS tail
  FROM locs
), exact AS (
  SELECT s.location, arg_min(n.alpha_2, n.priority * 1000 + 0) AS code
  FROM staged s JOIN lookup_names n ON s.tail = n.name_lc
  WHERE s.by_name IS NULL GROUP BY s.location
), near AS (
  SELECT location, arg_min(alpha_2, d * 100000 + rank_code) AS code FROM (
    SELECT s.location, n.alpha_2, levenshtein(s.tail, n.name_lc) AS d,
           dense_rank() OVER (ORDER BY n.alpha_2) AS rank_code
    FROM staged s JOIN lookup_names n ON n.priority >= 2
    WHERE s.by_name IS NULL)
  WHERE d <= 2 GROUP BY location
), codes AS (
  SELECT s.location, coalesce(s.by_name, upper(e.code), upper(f.code), 'unknown') AS country_code
  FROM staged s LEFT JOIN exact e USING (location) LEFT JOIN near f USING (location)
), first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY arrival) AS rn FROM job_postings)
  WHERE rn = 1
), cleaned AS (
  SELECT url,
    coalesce({strip('job_title')}, 'unknown') AS job_title,
    regexp_replace(coalesce({strip('company')}, 'unknown'), '\\s+(?:{suffixes})\\.?$', '', 'i') AS company,
    coalesce({strip('location')}, 'unknown') AS location,
    list_transform(
      list_filter(list_transform(string_split(coalesce(technologies, ''), ','), lambda x: lower({strip('x')})),
                  lambda x: x <> ''),
      lambda x: coalesce(CASE x {aliases} END, x)) AS raw_techs,
    coalesce(CASE coalesce(lower({strip('job_type')}), 'mid_level') {seniority} END,
             coalesce(lower({strip('job_type')}), 'mid_level')) AS job_type,
    lower(replace(coalesce({strip('category')}, 'unknown'), ' ', '_')) AS category
  FROM first
), shaped AS (
  SELECT c.*, k.country_code,
    CASE {categories} ELSE c.job_title END AS job_title_category,
    list_filter(raw_techs, lambda x, i: list_position(raw_techs, x) = i) AS technologies
  FROM cleaned c LEFT JOIN codes k USING (location)
), scored AS (
  SELECT *, CAST(len(technologies) AS INTEGER) AS tech_count,
    CASE {priority} ELSE coalesce(technologies[1], 'unknown') END AS primary_technology,
    CAST(least(greatest(100 - 20 * (job_title = 'unknown')::INT - 15 * (company = 'unknown')::INT
         - 10 * (country_code = 'unknown')::INT - 25 * (len(technologies) = 0)::INT
         + 10 * (job_title <> 'unknown' AND company <> 'unknown' AND country_code <> 'unknown'
                 AND len(technologies) > 0)::INT, 0), 100) AS INTEGER) AS data_quality_score,
    TIMESTAMP '2025-07-01 00:00:00' AS processed_at
  FROM shaped
), postings AS (
  SELECT url, technologies, tech_count, data_quality_score, processed_at, {finished} FROM scored
)
"""


# Silver postings in DuckDB SQL and reports over it.
SILVER_POSTINGS_SQL = _silver_postings_sql()

LOCATION_COUNTRY_CODES_SQL = SILVER_POSTINGS_SQL + """
SELECT location, country_code FROM codes
"""

POSTINGS_TIME_SERIES_SQL = SILVER_POSTINGS_SQL + """
SELECT strftime(processed_at, '%Y-%m') AS period, count(*) AS job_count,
       round_even(avg(data_quality_score), 2) AS avg_quality,
       count(DISTINCT primary_technology) AS unique_technologies, count(DISTINCT country_code) AS unique_countries
FROM postings GROUP BY 1
"""

LIST_POSTINGS_SQL = SILVER_POSTINGS_SQL + """
, matched AS (
  SELECT * FROM postings
  WHERE lower(country_code) = 'de' AND contains(lower(array_to_string(technologies, ', ')), 'python')
    AND tech_count BETWEEN 2 AND 5 AND data_quality_score >= 60
)
SELECT row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 100) AS INTEGER) AS page,
       count(*) OVER () AS total_count, url, job_title, job_title_category, company, location, country_code,
       technologies, tech_count, primary_technology, job_type, category, data_quality_score
FROM matched
WINDOW w AS (ORDER BY data_quality_score DESC, processed_at DESC, url)
"""

POSTINGS_COMPANY_ANALYSIS_SQL = SILVER_POSTINGS_SQL + """
, top AS (
  SELECT company, count(*) AS job_count, avg(data_quality_score) AS raw_quality,
         count(DISTINCT country_code) AS unique_countries,
         list_sort(list(DISTINCT country_code) FILTER (WHERE country_code IS NOT NULL)) AS countries
  FROM postings GROUP BY company ORDER BY job_count DESC, company NULLS LAST LIMIT 20
), techs AS (
  SELECT company, value, count(*) AS n
  FROM (SELECT company, unnest(technologies) AS value FROM postings) GROUP BY ALL
), types AS (
  SELECT company, job_type AS value, count(*) AS n FROM postings WHERE job_type IS NOT NULL GROUP BY ALL
)
SELECT t.company, t.job_count, round_even(t.raw_quality, 2) AS avg_quality,
  (SELECT count(*) FROM techs x WHERE x.company IS NOT DISTINCT FROM t.company) AS unique_technologies,
  t.unique_countries,
  coalesce((SELECT list(value ORDER BY n DESC, value) FROM techs x
            WHERE x.company IS NOT DISTINCT FROM t.company), []) AS technologies,
  coalesce((SELECT list(value ORDER BY n DESC, value) FROM types x
            WHERE x.company IS NOT DISTINCT FROM t.company), []) AS job_types,
  coalesce(t.countries, []) AS countries
FROM top t
"""


def _top(table: str, group: str, value: str, n: int | None, where: str = "") -> str:
    """Correlated list of the most frequent values of one group, ties by value."""
    limit = f"[1:{n}]" if n else ""
    cond = f"{value} IS NOT NULL" + (f" AND {where}" if where else "")
    return (f"coalesce((SELECT list(v ORDER BY c DESC, v){limit} FROM (SELECT {value} AS v, count(*) AS c "
            f"FROM {table} x WHERE x.{group} IS NOT DISTINCT FROM t.{group} AND {cond} GROUP BY 1)), [])")


def _dist(table: str, group: str, value: str, n: int | None = None) -> str:
    """Correlated map value -> count of one group (optionally the n most frequent)."""
    limit = f"[1:{n}]" if n else ""
    return (f"coalesce((SELECT map(list(v ORDER BY c DESC, v){limit}, list(c ORDER BY c DESC, v){limit}) FROM "
            f"(SELECT {value} AS v, count(*) AS c FROM {table} x "
            f"WHERE x.{group} IS NOT DISTINCT FROM t.{group} AND {value} IS NOT NULL GROUP BY 1)), MAP {{}})")


POSTINGS_SUMMARY_SQL = SILVER_POSTINGS_SQL + """
SELECT count(*) AS total_jobs, avg(data_quality_score) AS avg_quality, max(data_quality_score) AS max_quality,
       min(data_quality_score) AS min_quality, avg(tech_count) AS avg_tech_count, max(tech_count) AS max_tech_count,
       count(DISTINCT country_code) + max((country_code IS NULL)::INT) AS unique_countries,
       count(DISTINCT company) + max((company IS NULL)::INT) AS unique_companies,
       count(DISTINCT primary_technology) + max((primary_technology IS NULL)::INT) AS unique_technologies,
       count(DISTINCT category) + max((category IS NULL)::INT) AS unique_categories,
       (SELECT map(list(v), list(c)) FROM (SELECT coalesce(job_type, 'unknown') AS v, count(*) AS c
                                          FROM postings GROUP BY 1)) AS job_type_distribution,
       (SELECT list({'value': v, 'n': c} ORDER BY c DESC, v)[1:10] FROM (
          SELECT country_code AS v, count(*) AS c FROM postings WHERE country_code IS NOT NULL GROUP BY 1))
         AS top_countries
FROM postings
"""

POSTINGS_COUNTRY_STATS_SQL = SILVER_POSTINGS_SQL + f"""
, top AS (
  SELECT country_code, count(*) AS job_count, round_even(avg(data_quality_score), 2) AS avg_quality,
         count(DISTINCT company) AS unique_companies, round_even(avg(tech_count), 2) AS avg_tech_count
  FROM postings GROUP BY 1 ORDER BY job_count DESC, country_code NULLS LAST LIMIT 20
)
SELECT t.*, {_top('postings', 'country_code', 'primary_technology', 1)}[1] AS top_technology,
       {_top('postings', 'country_code', 'job_type', 1)}[1] AS top_job_type,
       {_dist('postings', 'country_code', 'primary_technology', 5)} AS technology_distribution
FROM top t
"""

POSTINGS_TECHNOLOGY_STATS_SQL = SILVER_POSTINGS_SQL + f"""
, top AS (
  SELECT primary_technology, count(*) AS job_count, round_even(avg(data_quality_score), 2) AS avg_quality,
         count(DISTINCT country_code) AS unique_countries, round_even(avg(tech_count), 2) AS avg_tech_count
  FROM postings GROUP BY 1 ORDER BY job_count DESC, primary_technology NULLS LAST LIMIT 20
)
SELECT t.*, {_dist('postings', 'primary_technology', "coalesce(job_type, 'unknown')")} AS job_type_distribution,
       {_top('postings', 'primary_technology', 'country_code', 3)} AS top_countries
FROM top t
"""

POSTINGS_JOB_TYPE_ANALYSIS_SQL = SILVER_POSTINGS_SQL + f"""
, top AS (
  SELECT job_type, count(*) AS job_count, round_even(avg(data_quality_score), 2) AS avg_quality,
         round_even(avg(tech_count), 2) AS avg_tech_count, count(DISTINCT country_code) AS unique_countries
  FROM postings GROUP BY 1
)
SELECT t.*, {_top('postings', 'job_type', 'primary_technology', 5)} AS top_technologies,
       {_dist('postings', 'job_type', 'country_code', 5)} AS country_distribution
FROM top t
"""


def technology_pairs_of(silver: DataFrame) -> DataFrame:
    """Jobs that list two technologies together, and how far they exceed what chance would give (lift)."""
    listed = silver.select(F.array_sort(F.array_distinct(F.array_compact("technologies"))).alias("listed"))
    jobs = listed.select(F.explode("listed").alias("technology")).groupBy("technology").agg(F.count("*").alias("jobs"))
    pairs = (listed.select("listed", F.posexplode("listed").alias("at", "technology_a"))
             .select("technology_a", F.explode(F.expr("slice(listed, at + 2, size(listed))")).alias("technology_b"))
             .groupBy("technology_a", "technology_b").agg(F.count("*").alias("jobs_both")))
    return (pairs.join(jobs.select(F.col("technology").alias("technology_a"), F.col("jobs").alias("jobs_a")), "technology_a")
            .join(jobs.select(F.col("technology").alias("technology_b"), F.col("jobs").alias("jobs_b")), "technology_b")
            .crossJoin(silver.agg(F.count("*").alias("n")))  # one row
            .select("technology_a", "technology_b", "jobs_both", "jobs_a", "jobs_b",
                    (F.col("jobs_both").cast("double") * F.col("n") / (F.col("jobs_a").cast("double") * F.col("jobs_b"))).alias("lift")))


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which technologies employers ask for together."""
    return technology_pairs_of(stage(postings_load(spark, data_dir), "silver_postings"))
