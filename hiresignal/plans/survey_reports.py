"""Reports over the silver survey table.

Technology statistics explode each response's stack once; every top-n list
is ranked over (group, item, count) rows produced by partial aggregation,
and all responses are used (no sampling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions.common import empty_strings, half_even_mean
from hiresignal.operators.filters import filter_by_params
from hiresignal.operators.median import upper_medians
from hiresignal.operators.paging import with_position
from hiresignal.operators.staging import stage
from hiresignal.operators.ranking import join_on_group, top_values, value_counts
from hiresignal.plans.survey import survey_load


def _items(silver: DataFrame, group: list[str]) -> DataFrame:
    """(group..., item) rows: one per occurrence of a technology in a stack."""
    return silver.select(*group, F.explode("technologies_used").alias("item"))


def summary_of(silver: DataFrame) -> DataFrame:
    stats = silver.agg(
        F.count(F.lit(1)).alias("total_responses"),
        F.array_sort(F.collect_set("survey_year")).alias("survey_years"),
        half_even_mean(F.col("salary_usd_cleaned")).alias("avg_salary"),
        F.count_distinct(F.struct("country_normalized")).alias("unique_countries"),
        F.count_distinct(F.struct("primary_role")).alias("unique_roles"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"))
    techs = _items(silver, []).agg(F.count_distinct("item").alias("unique_technologies"))
    out = join_on_group(join_on_group(stats, techs, []), upper_medians(silver, [], "salary_usd_cleaned"), [])
    return out.select("total_responses", "survey_years", "avg_salary", F.col("median").cast("decimal(15,2)").alias("median_salary"),
                      "unique_countries", "unique_roles", "unique_technologies", "avg_quality")


def survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, years, mean and median salary, spread and quality."""
    return summary_of(stage(survey_load(spark, data_dir), "silver_survey"))


def role_stats_of(silver: DataFrame, limit: int = 20) -> DataFrame:
    rows = silver.where(F.col("primary_role").isNotNull())
    stats = rows.groupBy("primary_role").agg(
        F.count(F.lit(1)).alias("response_count"),
        half_even_mean(F.col("salary_usd_cleaned")).alias("avg_salary"))
    top = stats.orderBy(F.col("response_count").desc(), F.col("primary_role").asc()).limit(limit)
    tech_counts = value_counts(_items(rows, ["primary_role"]), ["primary_role"], "item")
    techs = top_values(tech_counts, ["primary_role"], 5, "top_technologies")
    countries = top_values(value_counts(rows, ["primary_role"], "country_normalized"),
                           ["primary_role"], 5, "top_countries")
    out = join_on_group(join_on_group(top, techs, ["primary_role"]), countries, ["primary_role"])
    out = join_on_group(out, upper_medians(rows, ["primary_role"], "salary_usd_cleaned"), ["primary_role"])
    return out.select("primary_role", "response_count", "avg_salary", F.col("median").cast("decimal(15,2)").alias("median_salary"),
                      F.coalesce("top_technologies", empty_strings()).alias("top_technologies"),
                      F.coalesce("top_countries", empty_strings()).alias("top_countries"))


def survey_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 roles by responses with salary, technologies and countries."""
    return role_stats_of(stage(survey_load(spark, data_dir), "silver_survey"))


def technology_stats_of(silver: DataFrame, limit: int = 30) -> DataFrame:
    with_stack = silver.where(F.size("technologies_used") > 0)
    occurrences = _items(with_stack, [])
    usage = occurrences.groupBy("item").agg(F.count(F.lit(1)).alias("usage_count"))
    responses_total = with_stack.agg(F.count(F.lit(1)).alias("total_responses"))
    tech_total = usage.agg(F.count(F.lit(1)).alias("total_technologies"))
    top = usage.orderBy(F.col("usage_count").desc(), F.col("item").asc()).limit(limit)
    # Responses containing the item, each counted once.
    per_response = _items(with_stack.withColumn("technologies_used", F.array_distinct("technologies_used")),
                          ["primary_role", "country_normalized", "salary_usd_cleaned"])
    per_response = per_response.join(top.select("item"), "item", "left_semi")
    salary = per_response.groupBy("item").agg(
        half_even_mean(F.when(F.col("salary_usd_cleaned") > 0, F.col("salary_usd_cleaned"))).alias("avg_salary"))
    roles = top_values(value_counts(per_response, ["item"], "primary_role"), ["item"], 3, "top_roles")
    countries = top_values(value_counts(per_response, ["item"], "country_normalized"), ["item"], 3,
                           "top_countries")
    out = top.join(salary, "item", "left").join(roles, "item", "left").join(countries, "item", "left")
    out = join_on_group(join_on_group(out, responses_total, []), tech_total, [])
    return out.select(
        F.col("item").alias("technology"), "usage_count",
        F.bround(F.col("usage_count") * F.lit(100).cast("decimal(38,6)") / F.col("total_responses"), 2)
        .cast("double").alias("percentage"),
        "avg_salary",
        F.coalesce("top_roles", empty_strings()).alias("top_roles"),
        F.coalesce("top_countries", empty_strings()).alias("top_countries"),
        "total_technologies", "total_responses")


def survey_technology_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 technologies by usage with share, salary, roles and countries."""
    return technology_stats_of(stage(survey_load(spark, data_dir), "silver_survey"))


def salary_analysis_of(silver: DataFrame) -> DataFrame:
    total = silver.agg(F.count(F.lit(1)).alias("_total"))
    stats = silver.groupBy("salary_range").agg(
        F.count(F.lit(1)).alias("response_count"),
        half_even_mean(F.when(F.size("technologies_used") > 0, F.size("technologies_used")))
        .alias("avg_stack_size"))
    techs = top_values(value_counts(_items(silver, ["salary_range"]), ["salary_range"], "item"),
                       ["salary_range"], 5, "top_technologies")
    roles = top_values(value_counts(silver, ["salary_range"], "primary_role"), ["salary_range"], 5,
                       "top_roles")
    out = join_on_group(join_on_group(stats, techs, ["salary_range"]), roles, ["salary_range"])
    out = join_on_group(out, total, [])
    return out.select(
        "salary_range", "response_count",
        F.bround(F.col("response_count") * F.lit(100).cast("decimal(38,6)") / F.col("_total"), 2)
        .cast("double").alias("percentage"),
        "avg_stack_size",
        F.coalesce("top_technologies", empty_strings()).alias("top_technologies"),
        F.coalesce("top_roles", empty_strings()).alias("top_roles")).orderBy(F.col("salary_range").asc_nulls_last())


def survey_salary_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per salary band with share, stack size, technologies and roles."""
    return salary_analysis_of(stage(survey_load(spark, data_dir), "silver_survey"))


def country_stats_of(silver: DataFrame, limit: int = 20) -> DataFrame:
    rows = silver.where(F.col("country_normalized").isNotNull())
    g = ["country_normalized"]
    stats = rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("response_count"),
        half_even_mean(F.col("salary_usd_cleaned")).alias("avg_salary"))
    top = stats.orderBy(F.col("response_count").desc(), F.col("country_normalized").asc()).limit(limit)
    roles = top_values(value_counts(rows, g, "primary_role"), g, 5, "top_roles")
    techs = top_values(value_counts(_items(rows, g), g, "item"), g, 5, "top_technologies")
    langs = top_values(value_counts(rows, g, "primary_language"), g, 5, "top_languages")
    out = join_on_group(join_on_group(join_on_group(top, roles, g), techs, g), langs, g)
    return out.select("country_normalized", "response_count", "avg_salary",
                      F.coalesce("top_roles", empty_strings()).alias("top_roles"),
                      F.coalesce("top_technologies", empty_strings()).alias("top_technologies"),
                      F.coalesce("top_languages", empty_strings()).alias("top_languages"))


def survey_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 countries by responses with salary, roles, technologies and languages."""
    return country_stats_of(stage(survey_load(spark, data_dir), "silver_survey"))


def list_survey_of(silver: DataFrame, years: tuple | None = (2022, 2024), language: str | None = "python",
                   salary: tuple | None = (50000, 150000), country: str | None = None,
                   role: str | None = None, min_quality: int | None = None, education: str | None = None,
                   salary_range: str | None = None, technology: str | None = None) -> DataFrame:
    rows = silver.withColumn("_tech_text", F.array_join("technologies_used", ", "))
    filtered = filter_by_params(rows, {
        "education_normalized": ("icontains", education),
        "salary_range": ("exact", salary_range),
        "_tech_text": ("icontains", technology),
        "survey_year": ("range", years),
        "country_normalized": ("icontains", country),
        "primary_role": ("icontains", role),
        "primary_language": ("icontains", language),
        "salary_usd_cleaned": ("range", salary),
        "data_quality_score": ("gte", min_quality),
    })
    order = [F.col("survey_year").desc_nulls_last(), F.col("data_quality_score").desc_nulls_last(),
             F.col("id").asc()]
    techs = F.coalesce(F.col("technologies_used"), F.array().cast("array<string>"))
    return with_position(filtered, order).select(
        "position", "page", "total_count", "survey_year", "country_normalized", "primary_role",
        "education_normalized", "salary_usd_cleaned", "salary_range", "primary_language",
        techs.alias("technologies_list"), F.size(techs).cast("int").alias("technologies_count"),
        "data_quality_score")


def list_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged list of 2022-2024 Python responses earning 50,000-150,000."""
    return list_survey_of(survey_load(spark, data_dir))


def _silver_survey_sql() -> str:
    from hiresignal import rules

    roles = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.SURVEY_ROLE_ALIASES.items())
    countries = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in rules.SURVEY_COUNTRY_ALIASES.items())
    education = " ".join(f"WHEN regexp_matches(coalesce(education_level, ''), '{p}', 'i') THEN '{label}'"
                         for p, label in reversed(rules.EDUCATION_PATTERNS))

    def strip(x: str) -> str:
        return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

    def items(field: str) -> str:
        return (f"CASE WHEN {field} IS NULL OR lower({field}) = 'nan' THEN []::VARCHAR[] ELSE "
                f"list_filter(list_transform(string_split({field}, ';'), lambda x: {strip('x')}), lambda x: x <> '') END")

    stack = " || ".join(items(f) for f in ["languages_worked", "databases_worked", "platforms_worked",
                                           "webframes_worked", "tools_tech_worked"])
    nan = "CASE WHEN lower({0}) = 'nan' THEN NULL ELSE {0} END"
    return f"""
WITH newest AS (
  SELECT s.* FROM survey_responses s
  JOIN (SELECT survey_year, max(collected_at) AS m FROM survey_responses GROUP BY survey_year) n
    ON s.survey_year = n.survey_year AND s.collected_at = n.m
), kept AS (
  SELECT DISTINCT * FROM newest
), valued AS (
  SELECT *, CASE WHEN salary_usd IS NOT NULL AND NOT isnan(salary_usd)
                  AND salary_usd BETWEEN 1000 AND 1000000 THEN salary_usd END AS valid_salary
  FROM kept
), base AS (
  SELECT survey_year,
    coalesce({strip('country')}, 'unknown') AS country0,
    coalesce({strip("split_part(developer_type, ';', 1)")}, 'unknown') AS role0,
    CASE {education} ELSE 'other' END AS education_normalized,
    CAST(coalesce(valid_salary, avg(valid_salary) OVER ()) AS DECIMAL(15,2)) AS salary_usd_cleaned,
    {stack} AS stack,
    coalesce({strip("split_part(languages_worked, ';', 1)")}, 'unknown') AS primary_language0,
    valid_salary IS NULL AS salary_imputed
  FROM valued
), named AS (
  SELECT *,
    coalesce(CASE country0 {countries} END, country0) AS country_normalized,
    coalesce(CASE role0 {roles} END, role0) AS primary_role,
    CASE WHEN len(stack) > 0 THEN stack END AS technologies_used0,
    CASE WHEN salary_usd_cleaned IS NULL THEN 'unknown' WHEN salary_usd_cleaned < 50000 THEN 'under_50k'
         WHEN salary_usd_cleaned < 80000 THEN '50k_80k' WHEN salary_usd_cleaned < 120000 THEN '80k_120k'
         WHEN salary_usd_cleaned < 180000 THEN '120k_180k' ELSE 'over_180k' END AS salary_range0
  FROM base
), survey AS (
  SELECT survey_year,
    {nan.format('country_normalized')} AS country_normalized,
    {nan.format('primary_role')} AS primary_role,
    {nan.format('education_normalized')} AS education_normalized,
    salary_usd_cleaned,
    {nan.format('salary_range0')} AS salary_range,
    CASE WHEN len(technologies_used0) = 1 AND lower(technologies_used0[1]) = 'nan' THEN NULL
         ELSE technologies_used0 END AS technologies_used,
    {nan.format('primary_language0')} AS primary_language,
    salary_imputed,
    CAST(least(greatest(100 - 10 * (salary_usd_cleaned IS NULL)::INT - 20 * (technologies_used0 IS NULL)::INT
         - 10 * (country_normalized = 'unknown')::INT - 15 * (primary_role = 'unknown')::INT
         + 10 * (technologies_used0 IS NOT NULL)::INT, 0), 100) AS INTEGER) AS data_quality_score
  FROM named
)
"""


# Silver survey in DuckDB SQL and reports over it.
SILVER_SURVEY_SQL = _silver_survey_sql()

SURVEY_SUMMARY_SQL = SILVER_SURVEY_SQL + """
SELECT count(*) AS total_responses,
       list_sort(list(DISTINCT survey_year)) AS survey_years,
       round_even(avg(salary_usd_cleaned), 2) AS avg_salary,
       list_sort(list(salary_usd_cleaned) FILTER (WHERE salary_usd_cleaned IS NOT NULL))
         [count(salary_usd_cleaned) // 2 + 1] AS median_salary,
       count(DISTINCT country_normalized) + max((country_normalized IS NULL)::INT) AS unique_countries,
       count(DISTINCT primary_role) + max((primary_role IS NULL)::INT) AS unique_roles,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(technologies_used) AS t FROM survey)) AS unique_technologies,
       round_even(avg(data_quality_score), 2) AS avg_quality
FROM survey
"""

SURVEY_SALARY_ANALYSIS_SQL = SILVER_SURVEY_SQL + """
, bands AS (
  SELECT salary_range, count(*) AS response_count,
         round_even(avg(CASE WHEN len(technologies_used) > 0 THEN len(technologies_used) END), 2) AS avg_stack_size
  FROM survey GROUP BY salary_range
), techs AS (
  SELECT salary_range, value, count(*) AS n
  FROM (SELECT salary_range, unnest(technologies_used) AS value FROM survey) GROUP BY ALL
), roles AS (
  SELECT salary_range, primary_role AS value, count(*) AS n
  FROM survey WHERE primary_role IS NOT NULL GROUP BY ALL
)
SELECT b.salary_range, b.response_count,
       round_even(b.response_count * 100.0 / (SELECT count(*) FROM survey), 2) AS percentage,
       b.avg_stack_size,
       coalesce((SELECT list(value ORDER BY n DESC, value)[1:5] FROM techs t
                 WHERE t.salary_range IS NOT DISTINCT FROM b.salary_range), []) AS top_technologies,
       coalesce((SELECT list(value ORDER BY n DESC, value)[1:5] FROM roles r
                 WHERE r.salary_range IS NOT DISTINCT FROM b.salary_range), []) AS top_roles
FROM bands b ORDER BY b.salary_range
"""

SURVEY_COUNTRY_STATS_SQL = SILVER_SURVEY_SQL + """
, rows_ AS (SELECT * FROM survey WHERE country_normalized IS NOT NULL)
, top AS (
  SELECT country_normalized, count(*) AS response_count,
         round_even(avg(salary_usd_cleaned), 2) AS avg_salary
  FROM rows_ GROUP BY 1 ORDER BY response_count DESC, country_normalized LIMIT 20
), roles AS (
  SELECT country_normalized, primary_role AS value, count(*) AS n FROM rows_
  WHERE primary_role IS NOT NULL GROUP BY ALL
), techs AS (
  SELECT country_normalized, value, count(*) AS n
  FROM (SELECT country_normalized, unnest(technologies_used) AS value FROM rows_) GROUP BY ALL
), langs AS (
  SELECT country_normalized, primary_language AS value, count(*) AS n FROM rows_
  WHERE primary_language IS NOT NULL GROUP BY ALL
)
SELECT t.country_normalized, t.response_count, t.avg_salary,
  coalesce((SELECT list(value ORDER BY n DESC, value)[1:5] FROM roles x
            WHERE x.country_normalized = t.country_normalized), []) AS top_roles,
  coalesce((SELECT list(value ORDER BY n DESC, value)[1:5] FROM techs x
            WHERE x.country_normalized = t.country_normalized), []) AS top_technologies,
  coalesce((SELECT list(value ORDER BY n DESC, value)[1:5] FROM langs x
            WHERE x.country_normalized = t.country_normalized), []) AS top_languages
FROM top t
"""

SURVEY_ROLE_STATS_SQL = SILVER_SURVEY_SQL + """
, rows_ AS (SELECT * FROM survey WHERE primary_role IS NOT NULL)
, top AS (
  SELECT primary_role, count(*) AS response_count, round_even(avg(salary_usd_cleaned), 2) AS avg_salary,
         list_sort(list(salary_usd_cleaned) FILTER (WHERE salary_usd_cleaned IS NOT NULL))
           [count(salary_usd_cleaned) // 2 + 1] AS median_salary
  FROM rows_ GROUP BY 1 ORDER BY response_count DESC, primary_role LIMIT 20
), techs AS (
  SELECT primary_role, value, count(*) AS n
  FROM (SELECT primary_role, unnest(technologies_used) AS value FROM rows_) GROUP BY ALL
), countries AS (
  SELECT primary_role, country_normalized AS value, count(*) AS n FROM rows_
  WHERE country_normalized IS NOT NULL GROUP BY ALL
)
SELECT t.*,
  coalesce((SELECT list(value ORDER BY n DESC, value)[1:5] FROM techs x
            WHERE x.primary_role = t.primary_role), []) AS top_technologies,
  coalesce((SELECT list(value ORDER BY n DESC, value)[1:5] FROM countries x
            WHERE x.primary_role = t.primary_role), []) AS top_countries
FROM top t
"""

SURVEY_TECHNOLOGY_STATS_SQL = SILVER_SURVEY_SQL + """
, with_stack AS (SELECT row_number() OVER () AS rid, * FROM survey WHERE len(technologies_used) > 0)
, occurrences AS (
  SELECT rid, primary_role, country_normalized, salary_usd_cleaned, unnest(technologies_used) AS item
  FROM with_stack
), usage AS (SELECT item, count(*) AS usage_count FROM occurrences GROUP BY item)
, top AS (SELECT * FROM usage ORDER BY usage_count DESC, item LIMIT 30)
, per AS (
  SELECT DISTINCT item, rid, primary_role, country_normalized, salary_usd_cleaned FROM occurrences
  WHERE item IN (SELECT item FROM top)
)
SELECT t.item AS technology, t.usage_count,
  round_even(t.usage_count * 100.0 / (SELECT count(*) FROM with_stack), 2) AS percentage,
  (SELECT round_even(avg(salary_usd_cleaned) FILTER (WHERE salary_usd_cleaned > 0), 2) FROM per
   WHERE per.item = t.item) AS avg_salary,
  coalesce((SELECT list(v ORDER BY c DESC, v)[1:3] FROM (SELECT primary_role AS v, count(*) AS c FROM per
            WHERE per.item = t.item AND primary_role IS NOT NULL GROUP BY 1)), []) AS top_roles,
  coalesce((SELECT list(v ORDER BY c DESC, v)[1:3] FROM (SELECT country_normalized AS v, count(*) AS c FROM per
            WHERE per.item = t.item AND country_normalized IS NOT NULL GROUP BY 1)), []) AS top_countries,
  (SELECT count(*) FROM usage) AS total_technologies,
  (SELECT count(*) FROM with_stack) AS total_responses
FROM top t
"""
