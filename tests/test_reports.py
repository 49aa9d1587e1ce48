"""Reports checked against their DuckDB twins and against hand-worked cases."""

from __future__ import annotations

import random
import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hiresignal.operators.paging import with_position
from hiresignal.plans.postings_reports import technology_pairs_of
from hiresignal.plans.repos_reports import star_growth_of
from hiresignal.plans import (
    gold_reports, listings, postings, postings_reports, profiles, remote, remote_reports, repos, repos_reports, run_log,
    screening, survey_reports, trends_reports)
from hiresignal.plans import warehouse as W
from hiresignal.operators import median

TABLES = ["search_interest", "api_responses", "run_log", "survey_responses", "job_postings",
          "country_lookup"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def norm(value):
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted(((k, norm(x)) for k, x in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(norm(x) for x in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    return value


def same_rows(spark_rows, duck_rows):
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=repr)
    assert a == b


@pytest.mark.parametrize("query, sql", [
    (screening.response_screening, screening.RESPONSE_SCREENING_SQL),
    (trends_reports.trends_summary, trends_reports.TRENDS_SUMMARY_SQL),
    (trends_reports.trends_time_series, trends_reports.TRENDS_TIME_SERIES_SQL),
    (trends_reports.trends_keyword_analysis, trends_reports.TRENDS_KEYWORD_ANALYSIS_SQL),
    (trends_reports.trends_country_analysis, trends_reports.TRENDS_COUNTRY_ANALYSIS_SQL),
    (trends_reports.trends_tech_analysis, trends_reports.TRENDS_TECH_ANALYSIS_SQL),
    (run_log.run_log_stats, run_log.RUN_LOG_STATS_SQL),
    (run_log.run_log_recent, run_log.RUN_LOG_RECENT_SQL),
    (repos_reports.repo_lookup_by_id, repos_reports.REPO_LOOKUP_BY_ID_SQL),
    (repos_reports.repos_activity_analysis, repos_reports.REPOS_ACTIVITY_ANALYSIS_SQL),
    (repos_reports.repos_time_series, repos_reports.REPOS_TIME_SERIES_SQL),
    (repos_reports.repos_popular, repos_reports.REPOS_POPULAR_SQL),
    (repos_reports.list_repos, repos_reports.LIST_REPOS_SQL),
    (remote_reports.remote_time_series, remote_reports.REMOTE_TIME_SERIES_SQL),
    (remote_reports.list_remote, remote_reports.LIST_REMOTE_SQL),
    (survey_reports.survey_summary, survey_reports.SURVEY_SUMMARY_SQL),
    (survey_reports.survey_salary_analysis, survey_reports.SURVEY_SALARY_ANALYSIS_SQL),
    (survey_reports.survey_country_stats, survey_reports.SURVEY_COUNTRY_STATS_SQL),
    (postings.location_country_codes, postings_reports.LOCATION_COUNTRY_CODES_SQL),
    (postings_reports.postings_time_series, postings_reports.POSTINGS_TIME_SERIES_SQL),
    (postings_reports.list_postings, postings_reports.LIST_POSTINGS_SQL),
    (postings_reports.postings_company_analysis, postings_reports.POSTINGS_COMPANY_ANALYSIS_SQL),
    (gold_reports.fact_search_activity, gold_reports.FACT_SEARCH_ACTIVITY_SQL),
    (gold_reports.bridge_job_technology, gold_reports.BRIDGE_JOB_TECHNOLOGY_SQL),
    (gold_reports.job_count_activity, gold_reports.JOB_COUNT_ACTIVITY_SQL),
    (gold_reports.top_technologies, gold_reports.TOP_TECHNOLOGIES_SQL),
    (gold_reports.top_job_countries, gold_reports.TOP_JOB_COUNTRIES_SQL),
    (gold_reports.gold_technology_stats, gold_reports.GOLD_TECHNOLOGY_STATS_SQL),
    (gold_reports.gold_popularity_ranking, gold_reports.GOLD_POPULARITY_RANKING_SQL),
    (gold_reports.gold_tech_trends, gold_reports.GOLD_TECH_TRENDS_SQL),
    (gold_reports.gold_country_stats, gold_reports.GOLD_COUNTRY_STATS_SQL),
    (gold_reports.gold_company_stats, gold_reports.GOLD_COMPANY_STATS_SQL),
    (gold_reports.list_job_details, gold_reports.LIST_JOB_DETAILS_SQL),
    (gold_reports.dim_calendar, gold_reports.DIM_CALENDAR_SQL),
    (gold_reports.warehouse_counts, gold_reports.WAREHOUSE_COUNTS_SQL),
    (repos.repo_search_decode, repos.REPO_SEARCH_DECODE_SQL),
    (repos.repo_cap_per_technology, repos.REPO_CAP_PER_TECHNOLOGY_SQL),
    (repos.repo_details_decode, repos.REPO_DETAILS_DECODE_SQL),
    (remote.remote_feed_decode, remote.REMOTE_FEED_DECODE_SQL),
    (repos_reports.repos_summary, repos_reports.REPOS_SUMMARY_SQL),
    (repos_reports.repos_technology_stats, repos_reports.REPOS_TECHNOLOGY_STATS_SQL),
    (postings_reports.postings_summary, postings_reports.POSTINGS_SUMMARY_SQL),
    (postings_reports.postings_country_stats, postings_reports.POSTINGS_COUNTRY_STATS_SQL),
    (postings_reports.postings_technology_stats, postings_reports.POSTINGS_TECHNOLOGY_STATS_SQL),
    (postings_reports.postings_job_type_analysis, postings_reports.POSTINGS_JOB_TYPE_ANALYSIS_SQL),
    (remote_reports.remote_summary, remote_reports.REMOTE_SUMMARY_SQL),
    (remote_reports.remote_by_country, remote_reports.REMOTE_BY_COUNTRY_SQL),
    (remote_reports.remote_job_analysis, remote_reports.REMOTE_JOB_ANALYSIS_SQL),
    (remote_reports.remote_company_analysis, remote_reports.REMOTE_COMPANY_ANALYSIS_SQL),
    (survey_reports.survey_role_stats, survey_reports.SURVEY_ROLE_STATS_SQL),
    (survey_reports.survey_technology_stats, survey_reports.SURVEY_TECHNOLOGY_STATS_SQL),
    (profiles.profile_postings, profiles.PROFILE_POSTINGS_SQL),
    (profiles.profile_repos, profiles.PROFILE_REPOS_SQL),
    (profiles.profile_remote, profiles.PROFILE_REMOTE_SQL),
    (gold_reports.gold_market_summary, gold_reports.GOLD_MARKET_SUMMARY_SQL),
    (remote_reports.remote_salary_analysis, remote_reports.REMOTE_SALARY_ANALYSIS_SQL),
    (trends_reports.list_trends, trends_reports.LIST_TRENDS_SQL),
    (repos_reports.repo_activity_enrichment, repos_reports.REPO_ACTIVITY_ENRICHMENT_SQL),
    (listings.job_listings_union, listings.JOB_LISTINGS_UNION_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, which, query, sql):
    folder = small_dir if which == "small" else odd_dir
    same_rows(query(spark, folder).collect(), duck(folder, sql))


def silver_trends(spark, values_by_keyword):
    rows = []
    start = dt.date(2024, 1, 1)
    for kw, values in values_by_keyword.items():
        for i, v in enumerate(values):
            rows.append((i, start + dt.timedelta(days=i), kw, "DE", v, dt.datetime(2025, 7, 1), 90))
    return spark.createDataFrame(rows, "id long, date date, keyword string, country_code string, "
                                       "search_frequency int, processed_at timestamp_ntz, data_quality_score int")


def test_trend_direction_examples(spark):
    silver = silver_trends(spark, {"a": [10, 10, 50, 40], "b": [40, 40, 50, 10, 10], "c": [50, 10]})
    out = {r.keyword: r.trend_direction for r in trends_reports.keyword_analysis_of(silver).collect()}
    assert out == {"a": "growing", "b": "declining", "c": "unknown"}


def test_upper_median_equals_that_of_a_sorted_list(spark, monkeypatch):
    assert median.upper_medians(spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int"), [], "x").first()[0] == 3
    pick = random.Random(1)
    groups = {"one": [5], "pair": [2, 1], "ties": [4] * 500 + [9] * 499, None: [pick.randint(0, 10**9) for _ in range(5000)],
              "skewed": [int(pick.paretovariate(0.5)) % 10**12 for _ in range(20_001)]}
    rows = [(name, value) for name, values in groups.items() for value in values] + [("none", None)]
    df = spark.createDataFrame(rows, "name string, x long").repartition(5).cache()
    wanted = {name: sorted(values)[len(values) // 2] for name, values in groups.items()}
    # The last two leave out the middle from most ranges, so that whole groups are searched.
    for margin, accuracy in ((5, 10_000), (5, 100), (0, 20), (-1, 10)):
        monkeypatch.setattr(median, "MARGIN", margin)
        assert {r.name: r.median for r in median.upper_medians(df, ["name"], "x", accuracy).collect()} == wanted


def test_with_position_matches_row_number(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 97).alias("k"),
                                     F.create_map(F.lit("a"), F.col("id")).alias("m"))
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {r.id: (r.position, r.page, r.total_count)
           for r in with_position(df, order, num_partitions=7).collect()}
    brute = df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()
    assert got == {r.id: (r.rn, math.ceil(r.rn / 100), 5000) for r in brute}


def test_dimensions_fold_case_and_classify(spark):
    empty = spark.createDataFrame([], "x string")
    trends = spark.createDataFrame([("Python", "FR", dt.date(2022, 1, 1)), ("python", "fr", dt.date(2023, 1, 1))],
                                   "keyword string, country_code string, date date")
    repos = spark.createDataFrame([("cpp", dt.datetime(2025, 7, 1))], "technology_normalized string, processed_at timestamp_ntz")
    survey = spark.createDataFrame([("data_engineer", "Python", dt.datetime(2025, 7, 1))],
                                   "primary_role string, primary_language string, processed_at timestamp_ntz")
    postings = spark.createDataFrame([("engineering_manager", "unknown", "GB", "Acme", dt.datetime(2025, 7, 1))],
                                     "job_title_category string, primary_technology string, country_code string, "
                                     "company string, processed_at timestamp_ntz")
    salary = spark.createDataFrame([], "country_code string, date date")
    silver = W.SilverTables(trends=trends, salary=salary, repos=repos, survey=survey, postings=postings)
    tech = {r.technology_name: r.technology_type for r in W.dim_technology(silver).collect()}
    assert tech == {"Python": "language", "cpp": "other", "unknown": "other"}
    roles = {r.role_title: r.role_category for r in W.dim_job_role(silver).collect()}
    assert roles == {"data_engineer": "Development", "engineering_manager": "Development"}
    countries = {r.country_code: r.country_name for r in W.dim_country(silver).collect()}
    assert countries == {"FR": "France", "GB": "United Kingdom"}
    cal = {r.date_key: (r.day_of_week, r.week_of_year, r.is_weekend) for r in W.dim_calendar(silver).collect()}
    assert cal[dt.date(2022, 1, 1)] == (7, 0, True)
    assert cal[dt.date(2023, 1, 1)] == (1, 1, True)
    del empty


def test_bridge_links_by_url_not_title(spark):
    postings = spark.createDataFrame(
        [(1, "u1", "Dev", "python"), (2, "u2", "Dev", "java")],
        "id long, url string, job_title string, primary_technology string")
    jobs = postings.select("url", F.xxhash64(F.col("id")).alias("id_job"), "primary_technology")
    techs = spark.createDataFrame([(10, "Python"), (11, "java")], "id_technology long, technology_name string")
    rows = sorted((r.url, r.technology_name) for r in W.bridge(jobs, techs).collect())
    assert rows == [("u1", "Python"), ("u2", "java")]


def test_technology_pairs_lift(spark):
    silver = spark.createDataFrame([(["b", "a", "a"],), (["a", "b", None],), (["a", "c"],), (None,), ([],)], "technologies array<string>")
    found = {(r.technology_a, r.technology_b): (r.jobs_both, r.jobs_a, r.jobs_b, round(r.lift, 6))
             for r in technology_pairs_of(silver).collect()}
    assert found == {("a", "b"): (2, 3, 2, round(2 * 5 / 6, 6)), ("a", "c"): (1, 3, 1, round(5 / 3, 6))}


def test_star_growth_between_first_and_last_sighting(spark):
    day = lambda n, hour=0: dt.datetime(2024, 1, n, hour)
    rows = [(1, day(1), 5, 0, 10, "old", "go"), (1, day(3, 12), 6, 0, 35, "new", "go"), (1, day(2), 9, 0, 900, "x", "go"),
            (1, day(9), 9, 0, None, "x", "go"), (2, day(1), 1, 0, 5, "once", "go"), (2, day(1), 1, 1, 6, "once", "go")]
    sightings = spark.createDataFrame(rows, "id long, collected_at timestamp_ntz, response_id long, position int, stars_count long, "
                                            "name string, technology string")
    (row,) = star_growth_of(sightings).collect()
    assert (row.id, row.name, row.first_stars, row.last_stars, row.stars_gained, row.stars_per_day) == (1, "new", 10, 35, 25, 10.0)
