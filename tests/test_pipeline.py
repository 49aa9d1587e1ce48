"""The scheduled refresh: written tables match the in-query build; reruns change nothing."""

from __future__ import annotations

from hiresignal.plans import pipeline
from hiresignal.plans.developer_activity import SURVEY_SOURCE, developer_activity
from hiresignal.plans.warehouse import build_warehouse, source_id, warehouse_counts_of
from hiresignal.sources.keyed import read_stored
from hiresignal.sources.tables import read_table

SILVER = ["trends", "salary", "salary_histogram", "repos", "remote", "survey", "postings"]


def silver_state(spark, root):
    out = {}
    for name in SILVER:
        df = read_stored(spark, f"{root}/silver/{name}")
        out[name] = sorted(map(tuple, df.collect()), key=repr)
    return out


def counts_of(spark, tables):
    return {name: spark.read.parquet(path).count() for name, path in tables.items()}


def test_full_refresh_matches_and_is_idempotent(spark, odd_dir, scratch_dir):
    gold, log = pipeline.run_full_refresh(spark, odd_dir, scratch_dir)
    assert len(gold) == 9
    counts = counts_of(spark, gold)
    wh = build_warehouse(spark, pipeline.read_silver(spark, scratch_dir))
    expected = {r.table_name: r.row_count for r in warehouse_counts_of(wh).collect()}
    # The written warehouse holds the survey's developer counts and their dates beside what reports build for themselves.
    n = developer_activity(wh.silver.survey, read_table(spark, odd_dir, "country_lookup"), wh.dim_country, wh.dim_technology).count()
    fact, days = (spark.read.parquet(gold[name]) for name in ("analysis_tech_activity", "dim_calendar"))
    assert fact.where(fact.id_source == source_id(SURVEY_SOURCE)).count() == n > 0
    assert days.count() == days.select("date_key").distinct().count() >= expected.pop("dim_calendar")
    assert fact.join(days, "date_key", "left_anti").where("date_key is not null").isEmpty()
    expected["analysis_tech_activity"] += n
    assert counts == expected | {"dim_calendar": days.count()}

    runs = {r.script_name: r for r in log.collect()}
    assert len(runs) == 14 and all(r.status == "SUCCESS" for r in runs.values())
    stored = silver_state(spark, scratch_dir)
    assert runs["trends_load"].output_lines == len(stored["trends"])
    assert runs["trends_load"].input_lines == read_table(spark, odd_dir, "search_interest").count()
    assert runs["postings_load"].output_lines + runs["postings_from_pages_load"].output_lines == len(stored["postings"])
    assert runs["postings_from_pages_load"].output_lines > 0
    assert runs["fact_developer_activity"].output_lines == n

    again, log = pipeline.run_full_refresh(spark, odd_dir, scratch_dir)
    assert silver_state(spark, scratch_dir) == stored
    assert counts_of(spark, again) == counts == counts_of(spark, gold)
    assert pipeline.current_warehouse(spark, scratch_dir).endswith("v=000002") and "v=000002" in again["dim_country"]
    assert all(r.output_lines == 0 for r in log.collect() if r.script_name.endswith("_load"))
    assert spark.read.parquet(f"{scratch_dir}/run_log").count() == 28


def test_a_failed_fact_leaves_the_old_warehouse(spark, odd_dir, scratch_dir, monkeypatch):
    silver = pipeline.silver_from_raw(spark, odd_dir).prepare()
    lookup = read_table(spark, odd_dir, "country_lookup")
    pipeline.write_warehouse(build_warehouse(spark, silver), lookup, scratch_dir)
    current = pipeline.current_warehouse(spark, scratch_dir)
    monkeypatch.setattr(pipeline, "developer_facts", lambda wh, lookup: 1 / 0)
    log = pipeline.RunLog(spark)
    pipeline.write_warehouse(build_warehouse(spark, silver), lookup, scratch_dir, log)
    assert {r.script_name for r in log.rows().collect() if r.status == "ERROR"} == {"fact_developer_activity"}
    assert pipeline.current_warehouse(spark, scratch_dir) == current
