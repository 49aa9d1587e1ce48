"""Stored tables change only where a batch touches them, and lose nothing when a job stops halfway."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hiresignal.sources.keyed import BUCKET, KeyedTable, read_stored
from hiresignal.sources.sinks import upsert

ROWS = "k long, at int, v string"


def files(folder):
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("bucket=*/*.parquet")}


@pytest.fixture()
def table(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/table", ["k"])
    table.upsert(spark.range(200).selectExpr("id as k", "1 as at", "string(id) as v"))
    return table


def test_upsert_of_one_key_leaves_other_buckets_alone(spark, table):
    before = files(table.path)
    table.upsert(spark.createDataFrame([(7, 2, None)], ROWS))
    after = files(table.path)
    assert len({Path(path).parent for path, _ in before.items() ^ after.items()}) == 1
    assert {r.k: r.v for r in table.read().collect()} == {i: None if i == 7 else str(i) for i in range(200)}


def test_upserts_equal_those_of_a_whole_table(spark, table):
    wanted = spark.createDataFrame(table.read().collect(), ROWS)
    for seed in range(3):
        batch = spark.range(60).selectExpr(f"id * 7 + {seed} as k", f"int(pmod(hash(id, {seed}), 3)) as at", f"'new {seed}' as v")
        wanted = upsert(wanted, batch, ["k"], ["at"])
        table.upsert(batch, ["at"])
    assert sorted(table.read().collect()) == sorted(wanted.collect())


def test_insert_only_adds_files_and_a_repeated_batch_nothing(spark, table):
    before = files(table.path)
    batch = spark.createDataFrame([(7, 9, "x"), (500, 9, "x"), (None, 9, "x")], ROWS)
    table.insert_new(batch)
    once = files(table.path)
    assert before.items() < once.items()
    table.insert_new(batch)
    assert files(table.path) == once
    assert table.read().count() == 202 and table.read().where("k = 7").first().v == "7"


def test_merge_left_by_a_stopped_job_is_put_in_place(spark, table, monkeypatch):
    write, calls = KeyedTable._write, []

    def stops(self, rows, mode):
        """Stands for a stop after the old files of a bucket are gone: made up for the test."""
        calls.append(mode)
        raise KeyboardInterrupt

    monkeypatch.setattr(KeyedTable, "_write", stops)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(spark.createDataFrame([(7, 2, "new")], ROWS))
    assert calls == ["overwrite"]
    monkeypatch.setattr(KeyedTable, "_write", write)
    table.insert_new(spark.createDataFrame([(300, 1, "x")], ROWS))
    rows = {r.k: r.v for r in read_stored(spark, table.path).collect()}
    assert rows == {i: "new" if i == 7 else str(i) for i in range(200)} | {300: "x"}
    assert spark.read.parquet(table.path).groupBy("k").agg(F.countDistinct(BUCKET).alias("n")).where("n > 1").isEmpty()
