"""Survey changes, posting versions, skill gaps, vacancies and record lookups, against plain Python over small rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hiresignal.plans import posting_history, record_lookup, vacancies
from hiresignal.plans.postings import postings_load
from hiresignal.plans.skill_gaps import supply_and_demand
from hiresignal.plans.survey_changes import answer_changes_of
from hiresignal.schemas import RAW_TABLES
from hiresignal.sources.tables import read_table

LOOKUP = "alpha_2 string, alpha_3 string, name string, official_name string, common_name string"
COUNTRIES = [("DE", "DEU", "Germany", None, None), ("FR", "FRA", "France", None, None)]


def test_shares_change_from_one_survey_to_the_next(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    answers = spark.createDataFrame(
        [(2021, 1, "Go; Python;Go", "Rust", old), (2021, 2, "Python", None, old), (2021, 2, "Python", None, old), (2021, 3, " nan ;NA", "", old),
         (2023, 1, "Cobol", "Cobol", old), (2023, 1, "Go", None, new), (2024, 1, None, "Go", old)],
        "survey_year int, age int, languages_worked string, languages_want string, collected_at timestamp_ntz")
    found = {(r.survey_year, r.language): tuple(r)[2:] for r in answer_changes_of(answers).collect()}
    assert found == {
        (2021, "Go"): (1, 0.5, None, 0, 0.0, None), (2023, "Go"): (1, 1.0, 0.5, 0, None, None), (2024, "Go"): (0, None, None, 1, 1.0, None),
        (2021, "Python"): (2, 1.0, None, 0, 0.0, None), (2023, "Python"): (0, 0.0, -1.0, 0, None, None), (2024, "Python"): (0, None, None, 0, 0.0, None),
        (2021, "Rust"): (0, 0.0, None, 1, 1.0, None), (2023, "Rust"): (0, 0.0, 0.0, 0, None, None), (2024, "Rust"): (0, None, None, 0, 0.0, None)}


def test_versions_equal_those_of_one_ordered_pass(spark):
    pick = random.Random(4)
    rows, wanted, seen = [], {}, defaultdict(list)
    for arrival in range(600):
        scraped = dt.datetime(2024, 1, 1) + dt.timedelta(hours=pick.randint(0, 200))
        values = pick.choice(["Dev", " Dev ", "Lead", None]), pick.choice(["Acme", "Acme GmbH", None]), pick.choice(["Paris, France", "nan", None]), \
            pick.choice(["js, go", "go,javascript", "go", None])
        url = pick.choice("aaaaaabcd")
        rows.append((arrival, *values, f"type {arrival}", url, None, scraped))
        seen[url].append((scraped, arrival, values))
    for url, scrapes in seen.items():
        before, version = None, 0
        for scraped, _, (title, company, location, techs) in sorted(scrapes, key=lambda s: s[:2]):
            state = ((title or "unknown").strip(), "Acme" if company else "unknown", None if location == "nan" else location or "unknown",
                     frozenset((techs or "").replace("js", "javascript").replace(" ", "").split(",")) - {""})
            if state != before:
                before, version = state, version + 1
                if version > 1:
                    wanted[url, version - 1][1] = scraped
                wanted[url, version] = [scraped, None, scraped, 0, *state]
            wanted[url, version][2] = scraped
            wanted[url, version][3] += 1
    postings, lookup = spark.createDataFrame(rows, RAW_TABLES["job_postings"]), spark.createDataFrame(COUNTRIES, LOOKUP)
    found = posting_history.posting_versions(postings, lookup).collect()
    assert {(r.url, r.version): [r.valid_from, r.valid_to, r.last_seen, r.scrapes, r.job_title, r.company, r.location, frozenset(r.technologies)]
            for r in found} == wanted
    assert len(found) == len(wanted) and {r.country_code for r in found if r.location == "Paris, France"} == {"FR"}


def test_every_url_has_one_history(spark, small_dir):
    history = posting_history.posting_history(spark, small_dir)
    assert history.groupBy("url", "version").count().where("count > 1").isEmpty()
    assert history.select("url").distinct().count() == postings_load(spark, small_dir).count()
    assert history.where("valid_to < last_seen or last_seen < valid_from or scrapes < 1").isEmpty()
    assert history.agg(F.sum("scrapes")).first()[0] == read_table(spark, small_dir, "job_postings").count()


def test_shares_of_jobs_and_developers(spark):
    postings = spark.createDataFrame(
        [("DE", ["python", "go"]), ("DE", ["python", "nan"]), ("DE", []), ("DE", ["fortran"]), ("FR", ["go"]), ("unknown", ["go"]), (None, ["go"])],
        "country_code string, technologies array<string>")
    survey = spark.createDataFrame([("germany", [" Python", "python", "C#"]), ("Germany", ["Go"]), ("GERMANY", None), ("Nowhere", ["fortran"])],
                                   "country_normalized string, technologies_used array<string>")
    found = supply_and_demand(postings, survey, spark.createDataFrame(COUNTRIES, LOOKUP)).collect()
    assert {tuple(r)[:4]: (r.job_share, r.developer_share, r.gap) for r in found} == {
        ("DE", "python", 2, 1): pytest.approx((2 / 3, 1 / 2, 1 / 6)), ("DE", "go", 1, 1): pytest.approx((1 / 3, 1 / 2, -1 / 6))}


def test_vacancies_equal_those_of_one_ordered_pass(spark):
    pick = random.Random(6)
    listings, seen, groups, wanted = [], [], defaultdict(list), {}
    for i in range(400):
        source, listing = pick.choice(["postings", "remote"]), str(i)
        company, title, country = pick.choice(["Acme", " acme  GmbH", "ACME Ltd. Inc", "Unknown", None]), pick.choice(["Dev  Ops", "dev ops ", ""]), pick.choice(["DE", None])
        first = dt.datetime(2024, 1, 1) + dt.timedelta(days=pick.choice([0, 30, 45, 80, 200, 230]), hours=pick.choice([0, 0, 5]))
        listings.append((source, listing, company, title, country))
        seen.append((source, listing, first))
        known = company not in ("Unknown", None) and title and country
        groups["all" if known else listing].append((first, source, listing))
    for members in groups.values():
        vacancy = []
        for member in sorted(members):
            if vacancy and member[0] - vacancy[-1][0] > dt.timedelta(days=30):
                vacancy = []
            vacancy.append(member)
            wanted[member[1:]] = vacancy
    found = vacancies.matched(spark.createDataFrame(listings, "source string, listing_id string, company string, job_title string, country_code string"),
                              spark.createDataFrame(seen, "source string, listing_id string, first_seen timestamp_ntz")).collect()
    assert len(found) == 400
    assert {(r.source, r.listing_id): (r.vacancy_source, r.vacancy_listing_id, r.vacancy_listings) for r in found} == {
        member: (*vacancy[0][1:], len(vacancy)) for member, vacancy in wanted.items()}


def test_lookup_returns_the_whole_record_from_one_file(spark, scratch_dir):
    rows = spark.range(5000).select((F.col("id") * 7919 % 100_003).alias("id"), F.col("id").cast("string").alias("name")).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or this little data would be one file
    path = record_lookup.store_records(rows, "repos", scratch_dir)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = sorted(tuple(r) for r in spark.read.parquet(path).groupBy("_metadata.file_name").agg(
        F.min("id").alias("low"), F.max("id").alias("high")).select("low", "high").collect())
    assert len(ranges) > 1 and all(high < low for (_, high), (low, _) in zip(ranges, ranges[1:]))
    for row in rows.limit(5).collect():
        assert record_lookup.lookup_record(spark, scratch_dir, "repos", row.id).collect() == [row]
    assert record_lookup.lookup_record(spark, scratch_dir, "repos", -1).isEmpty()
    with pytest.raises(ValueError):
        record_lookup.lookup_record(spark, scratch_dir, "survey", 1)


def test_every_served_table_is_found(spark, small_dir):
    records = record_lookup.record_lookup_by_id(spark, small_dir)
    first = {r.table_name: json.loads(r.record) for r in records.groupBy("table_name").agg(F.min("record").alias("record")).collect()}
    assert set(first) == set(record_lookup.IDS) and all(record_lookup.IDS[name] in record for name, record in first.items())
