"""Silver loads checked against brute-force Python over the same input tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from hiresignal.plans import postings, remote, salary, survey, trends
from hiresignal.sources import responses as R
from hiresignal.sources.keyed import read_stored
from hiresignal.sources.sinks import upsert
from hiresignal.sources.tables import read_table

SALARY_LABELS = {"Autriche": "AT", "Belgique": "BE", "Suisse": "CH", "Allemagne": "DE", "Espagne": "ES",
                 "France": "FR", "Royaume-Uni": "GB", "Italie": "IT", "Pays-Bas": "NL", "Pologne": "PL"}


def raw(path: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pandas()


def python_reason(row) -> str | None:
    if row.status != 200:
        return "status"
    if "html" in (row.content_type or "").lower():
        return "html"
    if row.body is None:
        return "bad_json"
    try:
        payload = json.loads(row.body)
    except ValueError:
        return "bad_json"
    if not isinstance(payload, (dict, list)):
        return "bad_json"
    if isinstance(payload, dict) and "exception" in payload:
        return "exception"
    marker = {"salary_history": "HistoricalSalary", "salary_histogram": "SalaryHistogram"}.get(row.source)
    if marker:
        klass = payload.get("__CLASS__") if isinstance(payload, dict) else None
        if klass is None or marker not in str(klass):
            return "wrong_class"
    return None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_screening_matches_python_json(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    expected = {r.response_id: python_reason(r) for r in raw(folder, "api_responses").itertuples()}
    got = {r.response_id: r.reject_reason
           for r in R.screening_result(read_table(spark, folder, "api_responses")).collect()}
    assert got == expected


def test_trends_load_matches_bruteforce(spark, odd_dir):
    pdf = raw(odd_dir, "search_interest")
    pdf = pdf[pdf.search_frequency.notna()].sort_values("arrival", kind="stable")
    last = pdf.groupby(["keyword", "country", "date"], dropna=False).tail(1)
    expected = {(r.keyword, r.country, r.date, int(r.search_frequency)) for r in last.itertuples()}
    expected = {tuple(None if isinstance(v, float) and pd.isna(v) else v for v in t) for t in expected}
    rows = trends.trends_load(spark, odd_dir).collect()
    got = {(r.keyword, r.country_code, r.date, r.search_frequency) for r in rows}
    assert len(rows) == len(got) == len(expected)
    assert got == expected
    assert len({r.id for r in rows}) == len(rows)
    assert {r.data_quality_score for r in rows} == {90}


def test_salary_history_matches_bruteforce(spark, odd_dir):
    best: dict = {}
    for r in raw(odd_dir, "api_responses").itertuples():
        if r.source != "salary_history" or python_reason(r) is not None:
            continue
        code = SALARY_LABELS.get(dict(r.request).get("country_label"))
        if code is None:
            continue
        for key, value in (json.loads(r.body).get("month") or {}).items():
            try:
                day = dt.datetime.strptime(key, "%Y-%m").date()
            except ValueError:
                try:
                    day = dt.datetime.strptime(key, "%Y-%m-%d").date().replace(day=1)
                except ValueError:
                    continue
            amount = None if value is None else Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            order = (r.fetched_at, r.response_id)
            k = (code, day)
            if k not in best or best[k][0] < order:
                best[k] = (order, amount)
    expected = {(k[0], k[1], v[1]) for k, v in best.items()}
    got = {(r.country_code, r.date, r.average_salary)
           for r in salary.salary_history_load(spark, odd_dir).collect()}
    assert got == expected


def test_postings_load_keeps_first_scrape_per_url(spark, odd_dir):
    pdf = raw(odd_dir, "job_postings").sort_values("arrival")
    first = pdf.groupby("url").head(1).set_index("url")
    rows = postings.postings_load(spark, odd_dir).collect()
    assert len(rows) == len(first)
    for r in rows[:200]:
        source = first.loc[r.url]
        title = (source.job_title or "").strip() if source.job_title is not None else "unknown"
        if title.lower() != "nan":
            assert r.job_title == title
        assert 0 <= r.data_quality_score <= 100
        assert r.tech_count == len(r.technologies)


def test_remote_load_latest_version_wins(spark, odd_dir):
    listings = R.decode_remote_feed(read_table(spark, odd_dir, "api_responses")).toPandas()
    listings = listings[listings.id.notna()].sort_values(["fetched_at", "response_id", "position"])
    latest = listings.groupby("id").tail(1).set_index("id")
    rows = remote.remote_jobs_load(spark, odd_dir).collect()
    assert len(rows) == len(latest)
    for r in rows:
        src = latest.loc[int(r.job_id)]
        lo, hi = src.annualSalaryMin, src.annualSalaryMax
        assert r.has_salary_info == (pd.notna(lo) or pd.notna(hi))
        if pd.notna(lo) and pd.notna(hi):
            assert float(r.salary_avg) == pytest.approx((lo + hi) / 2, abs=0.01)
        else:
            assert r.salary_avg is None


def test_survey_imputation_and_bands(spark):
    base = dict(country="X", age=None, developer_type="Backend developer", education_level=None,
                languages_worked="Python", languages_want=None, databases_worked=None,
                platforms_worked=None, webframes_worked=None, tools_tech_worked=None, main_branch=None)
    when = dt.datetime(2024, 5, 1)
    salaries = [40000.0, 100000.0, None, 500.0, 2000000.0]
    rows = [dict(base, survey_year=2024, salary_usd=s, collected_at=when, main_branch=str(i))
            for i, s in enumerate(salaries)]
    # An older load of the same year must be ignored.
    rows.append(dict(base, survey_year=2024, salary_usd=1.0, collected_at=dt.datetime(2023, 1, 1)))
    df = spark.createDataFrame(pd.DataFrame(rows)[list(read_schema_fields())], schema=survey_schema())
    out = survey.build_survey(df).orderBy("salary_usd_cleaned").collect()
    assert len(out) == 5
    bands = sorted((float(r.salary_usd_cleaned), r.salary_range, r.salary_imputed) for r in out)
    assert bands == [(40000.0, "under_50k", False), (70000.0, "50k_80k", True), (70000.0, "50k_80k", True),
                     (70000.0, "50k_80k", True), (100000.0, "80k_120k", False)]


def read_schema_fields():
    return [f.name for f in survey_schema().fields]


def survey_schema():
    from hiresignal.schemas import raw_schema

    return raw_schema("survey_responses")


def test_upsert_newer_row_wins_even_with_null(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    merged = upsert(old, new, ["k"])
    assert sorted(merged.collect()) == sorted([(1, "a"), (2, None), (3, "c")])
    again = upsert(merged, new, ["k"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_reruns_leave_tables_unchanged(spark, small_dir, scratch_dir):
    def snapshot(name):
        df = read_stored(spark, f"{scratch_dir}/silver/{name}")
        return sorted(map(tuple, df.collect()), key=repr)

    trends.run_trends_load(spark, small_dir, scratch_dir)
    postings.run_postings_load(spark, small_dir, scratch_dir)
    survey.run_survey_load(spark, small_dir, scratch_dir)
    first = {n: snapshot(n) for n in ("trends", "postings", "survey")}
    trends.run_trends_load(spark, small_dir, scratch_dir)
    postings.run_postings_load(spark, small_dir, scratch_dir)
    survey.run_survey_load(spark, small_dir, scratch_dir)
    assert {n: snapshot(n) for n in ("trends", "postings", "survey")} == first


def test_location_codes_examples(spark, small_dir):
    from hiresignal.functions.country import location_country_codes

    locations = spark.createDataFrame(
        [("Germany, France",), ("Kyiv, Ukraine",), ("Belfast, Northern Ireland",), ("Dublin, Irland",),
         ("Hamburg",), ("UNKNOWN",), ("Paris, fra",)], "location string")
    got = {r.location: r.country_code for r in
           location_country_codes(locations, read_table(spark, small_dir, "country_lookup")).collect()}
    assert got == {"Germany, France": "DE", "Kyiv, Ukraine": "GB", "Belfast, Northern Ireland": "IE",
                   "Dublin, Irland": "IE", "Hamburg": "unknown", "UNKNOWN": "unknown", "Paris, fra": "FR"}
