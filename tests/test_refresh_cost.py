"""Steps of the refresh that would cost far more than their input: what Spark plans for them."""

from __future__ import annotations

import datetime as dt

from hiresignal.functions.country import location_country_codes
from hiresignal.plans.postings import distinct_locations
from hiresignal.plans.warehouse import SilverTables, search_activity


def test_country_names_are_sought_once_for_each_location(spark, scratch_dir):
    rows = [(" Berlin, Germany",), ("Berlin, Germany ",), ("Oslo, Norwey",), (None,)]
    spark.createDataFrame(rows, "location string").write.parquet(f"{scratch_dir}/postings")
    lookup = spark.createDataFrame([("NO", "NOR", "Norway", None, None)],
                                   "alpha_2 string, alpha_3 string, name string, official_name string, common_name string")
    codes = location_country_codes(distinct_locations(spark.read.parquet(f"{scratch_dir}/postings")), lookup)
    plan = codes._jdf.queryExecution().optimizedPlan().toString()
    assert "germany" in plan
    assert not [line for line in plan.splitlines() if "Filter (" in line and "germany" in line]
    assert {r.location: r.country_code for r in codes.collect()} == {
        "Berlin, Germany": "DE", "Oslo, Norwey": "NO", "unknown": "unknown"}


def test_facts_meet_small_dimensions_without_a_shuffle(spark, scratch_dir):
    def stored(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{name}")

    day = dt.date(2024, 1, 1)
    trends = stored("trends", [(1, day, "PYTHÓN", "de", 1, 90), (2, day, "python", "DE", 1, 90), (3, day, "cobol", "de", 1, 90),
                               (4, day, "python", "FR", 1, 90), (5, day, None, "de", 1, 90)],
                    "id long, date date, keyword string, country_code string, search_frequency int, data_quality_score int")
    countries = stored("countries", [(7, "DE"), (9, "IT")], "id_country long, country_code string")
    techs = stored("techs", [(8, "Python"), (6, "Go")], "id_technology long, technology_name string")
    rows = search_activity(SilverTables(trends=trends, salary=None, repos=None, survey=None, postings=None), countries, techs)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
    found = rows.select("keyword", "id_country", "id_technology", "technology_name").collect()
    assert sorted(map(tuple, found)) == [("PYTHÓN", 7, 8, "Python"), ("python", 7, 8, "Python")]
