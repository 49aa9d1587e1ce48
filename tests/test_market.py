"""Rescaled search interest, developer activity and postings from pages, against plain Python over small rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiresignal.plans import listings
from hiresignal.plans.crawl import job_page_extract
from hiresignal.plans.developer_activity import developer_activity
from hiresignal.plans.interest_scale import distinct_spans, rescaled, search_interest_rescale
from hiresignal.sources.keyed import read_stored
from hiresignal.sources.tables import read_table

POINTS = "keyword string, country string, date date, search_frequency long, fetched_at timestamp_ntz, arrival long"
START = dt.date(2024, 1, 1)


def fetch(number, first_day, values, keyword="python"):
    return [(keyword, "DE", START + dt.timedelta(first_day + i), v, dt.datetime(2025, 1, number), 1000 * number + i)
            for i, v in enumerate(values)]


def least_squares(rows):
    """Level by date from one dense system over fetches and dates; all dates must be connected."""
    latest = {}
    for _, _, date, value, fetched_at, arrival in sorted(rows, key=lambda r: r[5]):
        if value is not None and value >= 0:
            latest[fetched_at, date] = math.log(value or 0.5)
    fetches, dates = (sorted({key[i] for key in latest}) for i in (0, 1))
    system = np.zeros((len(latest), len(fetches) + len(dates)))
    for i, (fetched_at, date) in enumerate(latest):
        system[i, fetches.index(fetched_at)] = system[i, len(fetches) + dates.index(date)] = 1
    levels = np.linalg.lstsq(system, np.array(list(latest.values())), rcond=None)[0][len(fetches):]
    return dict(zip(dates, 100 * np.exp(levels - levels.max())))


def test_overlapping_fetches_share_one_scale(spark):
    rows = [*fetch(1, 0, [10, 50, 100, 0]), *fetch(2, 2, [40, 7, 100, None, 80]), *fetch(3, 2, [100, 9, 61, -1, 33]),
            *fetch(4, 0, [20, 60, 100, 3]), ("python", "DE", START, 35, dt.datetime(2025, 1, 1), 9999)]
    apart = fetch(5, 30, [50, 100])
    lost = [(None, "DE", START, 5, dt.datetime(2025, 1, 1), 1), ("python", None, START, 5, dt.datetime(2025, 1, 1), 2),
            ("python", "DE", None, 5, dt.datetime(2025, 1, 1), 3)]
    found = {r.date: r for r in rescaled(spark.createDataFrame(rows + apart + lost, POINTS)).collect()}
    expected = least_squares(rows)
    assert {d: r.level for d, r in found.items() if r.segment_start == START} == pytest.approx(expected)
    later = START + dt.timedelta(30)
    assert [found[later + dt.timedelta(i)].level for i in (0, 1)] == pytest.approx([50, 100])
    assert found[later].segment_start == later
    assert [found[START + dt.timedelta(i)].fetches for i in (0, 2, 4)] == [2, 4, 2]


def test_rescaling_of_a_fetch_changes_no_level(spark):
    rows = fetch(1, 0, [10, 50, 100]) + fetch(2, 1, [20, 30, 100])
    tripled = [(*r[:3], r[3] * 3, *r[4:]) if r[4].day == 2 else r for r in rows]
    levels = [sorted((r.date, round(r.level, 9)) for r in rescaled(spark.createDataFrame(x, POINTS)).collect())
              for x in (rows, tripled)]
    assert levels[0] == levels[1]


def test_rescale_covers_every_usable_date(spark, small_dir):
    usable = read_table(spark, small_dir, "search_interest").where(
        "keyword is not null and country is not null and search_frequency >= 0")
    found = search_interest_rescale(spark, small_dir)
    assert found.count() == usable.select("keyword", "country", "date").distinct().count()
    tops = found.groupBy("keyword", "country", "segment_start").agg(F.max("level").alias("top"))
    assert tops.where("abs(top - 100) > 1e-6").isEmpty()


def test_developers_count_once_for_each_technology(spark):
    survey = spark.createDataFrame(
        [(2023, "Germany", Decimal(100), ["Python", "python", "SQL"]), (2023, "germany", Decimal(50), ["PYTHÓN"]),
         (2023, None, None, ["python"]), (2023, "Nowhere", Decimal(10), ["python"]), (2022, "France", Decimal(70), ["cobol"]), (2022, "France", Decimal(70), None)],
        "survey_year int, country_normalized string, salary_usd_cleaned decimal(15,2), technologies_used array<string>")
    lookup = spark.createDataFrame([("DE", "Germany", None, None), ("FR", "France", None, None)],
                                   "alpha_2 string, name string, official_name string, common_name string")
    countries = spark.createDataFrame([(1, "de")], "id_country long, country_code string")
    techs = spark.createDataFrame([(1, "Python"), (2, "sql")], "id_technology long, technology_name string")
    found = {(str(r.date_key), r.country_code, r.technology_name): (r.developer_count, r.avg_developer_salary)
             for r in developer_activity(survey, lookup, countries, techs).collect()}
    assert found == {("2023-01-01", "de", "Python"): (2, 75.0), ("2023-01-01", "de", "sql"): (1, 100.0),
                     ("2023-01-01", None, "Python"): (2, 10.0)}


def test_postings_from_pages_keep_the_first_page_of_each_url(spark, small_dir, scratch_dir):
    pages = defaultdict(list)
    for r in job_page_extract(spark, small_dir).collect():
        pages[r.url].append((r.scraped_at, r.page_id, r.location.strip()))
    path = listings.run_postings_from_pages(spark, small_dir, scratch_dir)
    first = read_stored(spark, path).collect()
    assert len(first) == len(pages)
    assert {r.url: r.location for r in first} == {
        url: None if min(rows)[2].lower() == "nan" else min(rows)[2] for url, rows in pages.items()}
    again = read_stored(spark, listings.run_postings_from_pages(spark, small_dir, scratch_dir)).collect()
    assert sorted(again, key=lambda r: r.url) == sorted(first, key=lambda r: r.url)


def test_points_are_not_aggregated_before_they_are_dealt_out(spark):
    """An aggregate of single points, as many as there are rows, would take memory for each of them."""
    plan = distinct_spans(spark.createDataFrame(fetch(1, 0, [10, 50]), POINTS))._jdf.queryExecution().sparkPlan().toString()
    scan_side = plan[plan.rindex("REPARTITION_BY_COL"):]
    assert "Aggregate" not in scan_side
