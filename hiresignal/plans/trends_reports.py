"""Reports over the silver trends table.

Per-keyword statistics are computed from a (keyword, date) daily roll-up,
so the peak-date and before/after-peak means never need all of a keyword's
rows in one task: a keyword with a tenth of all points is first collapsed
by partial aggregation to at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import half_even_mean, popularity_label, quality_label, round_half_even
from hiresignal.operators.filters import filter_by_params
from hiresignal.operators.paging import with_position
from hiresignal.operators.ranking import join_on_group, top_values
from hiresignal.plans.trends import trends_load

PIVOT_DATE = dt.date(2023, 1, 1)


def trends_summary_of(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("keyword").alias("unique_keywords"),
        F.count_distinct("country_code").alias("unique_countries"),
        half_even_mean(F.col("search_frequency")).alias("avg_frequency"),
        F.max("search_frequency").alias("max_frequency"),
        F.min("search_frequency").alias("min_frequency"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"),
        F.min("date").alias("date_from"),
        F.max("date").alias("date_to"))


def trends_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, keyword and country spread, frequency statistics and date range."""
    return trends_summary_of(trends_load(spark, data_dir))


def _daily(silver: DataFrame, group: list[str]) -> DataFrame:
    return silver.groupBy(*group, "date").agg(
        F.sum("search_frequency").alias("s"),
        F.count("search_frequency").alias("c"),
        F.max("search_frequency").alias("m"))


def _direction(s_after, c_after, s_before, c_before) -> F.Column:
    """growing / declining / stable / unknown from exact integer comparisons."""
    unknown = (c_after == 0) | (c_before == 0) | (s_after == 0) | (s_before == 0) \
        | c_after.isNull() | c_before.isNull()
    lhs = s_after.cast("decimal(38,0)") * c_before * 10
    return (F.when(unknown, "unknown")
            .when(lhs > s_before.cast("decimal(38,0)") * c_after * 11, "growing")
            .when(lhs < s_before.cast("decimal(38,0)") * c_after * 9, "declining")
            .otherwise("stable"))


def keyword_analysis_of(silver: DataFrame, limit: int = 20) -> DataFrame:
    stats = silver.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("data_points"),
        F.count_distinct("country_code").alias("countries"),
        F.avg("search_frequency").alias("_avg"),
        half_even_mean(F.col("search_frequency")).alias("avg_frequency"),
        F.max("search_frequency").alias("peak_frequency"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"))
    daily = _daily(silver, ["keyword"])
    w = Window.partitionBy("keyword")
    daily = daily.withColumn("_kmax", F.max("m").over(w))
    daily = daily.withColumn("peak_date", F.min(F.when(F.col("m") == F.col("_kmax"), F.col("date"))).over(w))
    after = F.col("date") >= F.col("peak_date")
    split = daily.groupBy("keyword").agg(
        F.min("peak_date").alias("peak_date"),
        F.sum(F.when(after, F.col("s"))).alias("s_a"), F.sum(F.when(after, F.col("c"))).alias("c_a"),
        F.sum(F.when(~after, F.col("s"))).alias("s_b"), F.sum(F.when(~after, F.col("c"))).alias("c_b"))
    top = stats.orderBy(F.col("_avg").desc(), F.col("keyword").asc_nulls_last()).limit(limit)
    out = join_on_group(top, split, ["keyword"])
    return out.select(
        "keyword", "data_points", "countries", "avg_frequency", "peak_frequency", "peak_date",
        "avg_quality",
        _direction(F.col("s_a"), F.col("c_a"), F.col("s_b"), F.col("c_b")).alias("trend_direction"))


def trends_keyword_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 keywords by mean interest, with peak and direction after the peak."""
    return keyword_analysis_of(trends_load(spark, data_dir))


def country_analysis_of(silver: DataFrame, limit: int = 10) -> DataFrame:
    stats = silver.groupBy("country_code").agg(
        F.avg("search_frequency").alias("_avg"),
        half_even_mean(F.col("search_frequency")).alias("avg_frequency"),
        F.count_distinct("keyword").alias("unique_keywords"),
        half_even_mean(F.col("data_quality_score")).alias("avg_quality"))
    top = stats.orderBy(F.col("_avg").desc(), F.col("country_code").asc_nulls_last()).limit(limit)
    per_kw = (silver.where(F.col("keyword").isNotNull())
              .groupBy("country_code", F.col("keyword").alias("value"))
              .agg(F.avg("search_frequency").alias("n")))
    kws = top_values(per_kw, ["country_code"], 5, "top_keywords")
    out = join_on_group(top, kws, ["country_code"])
    top_kw = F.coalesce(F.col("top_keywords"), F.array().cast("array<string>"))
    return out.select("country_code", "avg_frequency", "unique_keywords", "avg_quality",
                      F.get(top_kw, 0).alias("top_keyword"), top_kw.alias("top_keywords"))


def trends_country_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 countries by mean interest with their five most searched keywords."""
    return country_analysis_of(trends_load(spark, data_dir))


def time_series_of(silver: DataFrame, keyword: str = "python", group_by: str = "day") -> DataFrame:
    """Mean interest of one keyword (matched ignoring case and accents) over time."""
    matched = silver.where(F.collate(F.col("keyword"), "UNICODE_CI_AI") == F.lit(keyword))
    if group_by == "day":
        return (matched.groupBy("date", "country_code")
                .agg(half_even_mean(F.col("search_frequency")).alias("avg_frequency"),
                     F.count(F.lit(1)).alias("data_points"))
                .orderBy("date", F.col("country_code").asc_nulls_last()))
    period = F.date_format("date", "yyyy-MM" if group_by == "month" else "yyyy")
    return (matched.groupBy(period.alias("period"))
            .agg(half_even_mean(F.col("search_frequency")).alias("avg_frequency"),
                 F.count_distinct("country_code").alias("countries"),
                 half_even_mean(F.col("data_quality_score")).alias("avg_quality"))
            .orderBy("period"))


def trends_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean interest in 'python' per country."""
    return time_series_of(trends_load(spark, data_dir), "python", "day")


def _category_map() -> F.Column:
    entries = []
    for category, names in rules.TRENDS_TECH_CATEGORIES.items():
        for name in names:
            entries += [F.lit(name), F.lit(category)]
    return F.create_map(*entries)


def tech_analysis_of(silver: DataFrame, limit: int = 15, pivot_date: dt.date = PIVOT_DATE) -> DataFrame:
    listed = [n for names in rules.TRENDS_TECH_CATEGORIES.values() for n in names]
    rows = silver.where(F.lower(F.col("keyword")).isin(listed))
    pivot = F.lit(pivot_date)
    stats = rows.groupBy("keyword").agg(
        F.avg("search_frequency").alias("_avg"),
        F.sum("search_frequency").alias("_s"), F.count("search_frequency").alias("_c"),
        half_even_mean(F.col("search_frequency")).alias("avg_popularity"),
        F.array_sort(F.collect_set("country_code")).alias("countries_interested"),
        F.avg(F.when(F.col("date") >= pivot, F.col("search_frequency"))).alias("_recent"),
        F.avg(F.when(F.col("date") < pivot, F.col("search_frequency"))).alias("_older"))
    top = stats.orderBy(F.col("_avg").desc(), F.col("keyword").asc_nulls_last()).limit(limit)
    recent = F.coalesce(F.col("_recent"), F.lit(0.0))
    older = F.when(F.col("_older").isNull() | (F.col("_older") == 0), F.lit(1.0)).otherwise(F.col("_older"))
    daily = _daily(rows, ["keyword"]).join(top.select("keyword", "_s", "_c"), "keyword")
    peaks = daily.where(F.col("m").cast("decimal(38,0)") * F.col("_c") * 2 >= F.col("_s").cast("decimal(38,0)") * 3)
    w = Window.partitionBy("keyword").orderBy("date")
    first3 = (peaks.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= 3)
              .groupBy("keyword").agg(F.array_sort(F.collect_list("date")).alias("peak_periods")))
    out = top.join(first3, "keyword", "left")
    return out.select(
        "keyword",
        F.coalesce(F.try_element_at(_category_map(), F.col("keyword")), F.lit("other")).alias("category"),
        "avg_popularity",
        round_half_even((recent - older) / older * 100).alias("growth_rate"),
        "countries_interested",
        F.coalesce(F.col("peak_periods"), F.array().cast("array<date>")).alias("peak_periods"))


def trends_tech_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed technology keywords by mean interest, with growth around 2023-01-01."""
    return tech_analysis_of(trends_load(spark, data_dir))


def list_trends_of(silver: DataFrame, keyword: str | None = "java", country_code: str | None = "de",
                   date_from: dt.date | None = dt.date(2024, 1, 1),
                   date_to: dt.date | None = dt.date(2024, 12, 31),
                   frequency: tuple | None = None, min_quality: int | None = None) -> DataFrame:
    filtered = filter_by_params(silver, {
        "keyword": ("icontains", keyword),
        "country_code": ("iexact", country_code),
        "date": ("range", (date_from, date_to) if (date_from or date_to) else None),
        "search_frequency": ("range", frequency),
        "data_quality_score": ("gte", min_quality),
    })
    order = [F.col("date").desc_nulls_last(), F.col("keyword").asc_nulls_last(),
             F.col("country_code").asc_nulls_last()]
    paged = with_position(filtered, order)
    return paged.select(
        "position", "page", "total_count", "date", "keyword", "country_code", "search_frequency",
        "data_quality_score", quality_label(F.col("data_quality_score")).alias("quality_level"),
        popularity_label(F.col("search_frequency")).alias("popularity_level"))


def list_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged list of 'java' rows for Germany in 2024, newest first."""
    return list_trends_of(trends_load(spark, data_dir))


# Silver trends in DuckDB SQL: the highest-arrival point per key.
_SILVER_TRENDS_SQL = """
WITH silver AS (
  SELECT keyword, country AS country_code, date,
         CAST(arg_max(search_frequency, arrival) AS INTEGER) AS search_frequency,
         90 AS data_quality_score
  FROM search_interest
  WHERE search_frequency IS NOT NULL
  GROUP BY keyword, country, date
)
"""

TRENDS_SUMMARY_SQL = _SILVER_TRENDS_SQL + """
SELECT count(*) AS total_records,
       count(DISTINCT keyword) AS unique_keywords,
       count(DISTINCT country_code) AS unique_countries,
       round_even(avg(search_frequency), 2) AS avg_frequency,
       max(search_frequency) AS max_frequency,
       min(search_frequency) AS min_frequency,
       round_even(avg(data_quality_score), 2) AS avg_quality,
       min(date) AS date_from, max(date) AS date_to
FROM silver
"""

TRENDS_TIME_SERIES_SQL = _SILVER_TRENDS_SQL + """
SELECT date, country_code, round_even(avg(search_frequency), 2) AS avg_frequency,
       count(*) AS data_points
FROM silver
WHERE lower(strip_accents(keyword)) = 'python'
GROUP BY date, country_code
ORDER BY date, country_code
"""

TRENDS_KEYWORD_ANALYSIS_SQL = _SILVER_TRENDS_SQL + """
, stats AS (
  SELECT keyword, count(*) AS data_points, count(DISTINCT country_code) AS countries,
         avg(search_frequency) AS raw_avg, max(search_frequency) AS peak_frequency,
         avg(data_quality_score) AS raw_quality
  FROM silver GROUP BY keyword
), peaks AS (
  SELECT s.keyword, min(s.date) AS peak_date
  FROM silver s JOIN stats t ON s.keyword IS NOT DISTINCT FROM t.keyword
   AND s.search_frequency = t.peak_frequency
  GROUP BY s.keyword
), split AS (
  SELECT s.keyword,
         avg(CASE WHEN s.date >= p.peak_date THEN s.search_frequency END) AS r,
         avg(CASE WHEN s.date < p.peak_date THEN s.search_frequency END) AS o
  FROM silver s JOIN peaks p ON s.keyword IS NOT DISTINCT FROM p.keyword
  GROUP BY s.keyword
)
SELECT t.keyword, t.data_points, t.countries, round_even(t.raw_avg, 2) AS avg_frequency,
       t.peak_frequency, p.peak_date, round_even(t.raw_quality, 2) AS avg_quality,
       CASE WHEN x.r IS NULL OR x.o IS NULL OR x.r = 0 OR x.o = 0 THEN 'unknown'
            WHEN x.r > 1.1 * x.o THEN 'growing'
            WHEN x.r < 0.9 * x.o THEN 'declining'
            ELSE 'stable' END AS trend_direction
FROM stats t
JOIN peaks p ON t.keyword IS NOT DISTINCT FROM p.keyword
JOIN split x ON t.keyword IS NOT DISTINCT FROM x.keyword
ORDER BY t.raw_avg DESC, t.keyword ASC NULLS LAST
LIMIT 20
"""

TRENDS_COUNTRY_ANALYSIS_SQL = _SILVER_TRENDS_SQL + """
, stats AS (
  SELECT country_code, avg(search_frequency) AS raw_avg, count(DISTINCT keyword) AS unique_keywords,
         avg(data_quality_score) AS raw_quality
  FROM silver GROUP BY country_code ORDER BY raw_avg DESC, country_code NULLS LAST LIMIT 10
), per_keyword AS (
  SELECT country_code, keyword, avg(search_frequency) AS a
  FROM silver WHERE keyword IS NOT NULL GROUP BY country_code, keyword
), tops AS (
  SELECT s.*, coalesce((SELECT list(keyword ORDER BY a DESC, keyword)[1:5] FROM per_keyword k
                        WHERE k.country_code IS NOT DISTINCT FROM s.country_code), []) AS top_keywords
  FROM stats s
)
SELECT country_code, round_even(raw_avg, 2) AS avg_frequency, unique_keywords,
       round_even(raw_quality, 2) AS avg_quality, top_keywords[1] AS top_keyword, top_keywords
FROM tops
"""


def _tech_analysis_sql() -> str:
    listed = ", ".join(f"'{k}'" for names in rules.TRENDS_TECH_CATEGORIES.values() for k in names)
    category = " ".join(f"WHEN '{k}' THEN '{c}'" for c, names in rules.TRENDS_TECH_CATEGORIES.items()
                        for k in names)
    return _SILVER_TRENDS_SQL + f"""
, listed AS (SELECT * FROM silver WHERE lower(keyword) IN ({listed}))
, stats AS (
  SELECT keyword, avg(search_frequency) AS raw_avg, sum(search_frequency) AS s, count(search_frequency) AS c,
         list_sort(list(DISTINCT country_code) FILTER (WHERE country_code IS NOT NULL)) AS countries,
         avg(CASE WHEN date >= DATE '2023-01-01' THEN search_frequency END) AS recent,
         avg(CASE WHEN date < DATE '2023-01-01' THEN search_frequency END) AS older
  FROM listed GROUP BY keyword ORDER BY raw_avg DESC, keyword NULLS LAST LIMIT 15
), shaped AS (
  SELECT *, coalesce(recent, 0) AS r, CASE WHEN older IS NULL OR older = 0 THEN 1 ELSE older END AS o
  FROM stats
)
SELECT x.keyword, CASE x.keyword {category} ELSE 'other' END AS category,
       round_even(x.raw_avg, 2) AS avg_popularity, round_even((x.r - x.o) / x.o * 100, 2) AS growth_rate,
       coalesce(x.countries, []) AS countries_interested,
       coalesce((SELECT list_sort(list(DISTINCT l.date))[1:3] FROM listed l
                 WHERE l.keyword = x.keyword AND 2 * l.search_frequency * x.c >= 3 * x.s), []) AS peak_periods
FROM shaped x
"""


TRENDS_TECH_ANALYSIS_SQL = _tech_analysis_sql()

LIST_TRENDS_SQL = _SILVER_TRENDS_SQL + """
, matched AS (
  SELECT * FROM silver
  WHERE contains(lower(keyword), 'java') AND lower(country_code) = 'de'
    AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT row_number() OVER w AS position, CAST(ceil(row_number() OVER w / 100) AS INTEGER) AS page,
       count(*) OVER () AS total_count, date, keyword, country_code, search_frequency, data_quality_score,
       CASE WHEN data_quality_score >= 80 THEN 'high' WHEN data_quality_score >= 60 THEN 'medium'
            ELSE 'low' END AS quality_level,
       CASE WHEN search_frequency >= 80 THEN 'viral' WHEN search_frequency >= 50 THEN 'high'
            WHEN search_frequency >= 20 THEN 'medium' WHEN search_frequency > 0 THEN 'low'
            ELSE 'minimal' END AS popularity_level
FROM matched
WINDOW w AS (ORDER BY date DESC, keyword, country_code)
"""
