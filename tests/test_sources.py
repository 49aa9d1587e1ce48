"""Scans and writers: partition discovery, latest snapshot, schema conforming, date parts."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresignal.functions.common import date_parts, parse_period
from hiresignal.schemas import raw_schema
from hiresignal.sources.responses import screening_result
from hiresignal.sources.sinks import conform_to_schema, read_snapshot, write_partitioned, write_snapshot
from hiresignal.sources.survey_csv import harmonize_records, land_survey_years
from hiresignal.sources.tables import latest_snapshot, read_partitioned
from hiresignal.sources.wide_frames import decode_search_frames


def test_partitioned_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("FR", "python", 1), ("DE", "java", 2), ("FR", "java", 3)],
                               "country string, keyword string, v int")
    root = os.path.join(scratch_dir, "trends")
    write_partitioned(df, root, ["country", "keyword", "not_a_column"])
    back = read_partitioned(spark, root, T.StructType.fromDDL("v int, country string, keyword string"))
    assert sorted(back.where(F.col("country") == "FR").select("keyword", "v").collect()) == [("java", 3), ("python", 1)]


def test_latest_snapshot_keeps_newest_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "snaps")
    spark.createDataFrame([(1,)], "v int").coalesce(1).write.mode("append").parquet(root)
    time.sleep(1.1)
    spark.createDataFrame([(2,), (3,)], "v int").coalesce(1).write.mode("append").parquet(root)
    got = latest_snapshot(spark.read.parquet(root)).collect()
    assert sorted(r.v for r in got) == [2, 3]


def test_conform_to_schema(spark):
    df = spark.createDataFrame([("7", "x", "extra")], "id string, name string, junk string")
    target = T.StructType.fromDDL("name string, id bigint, score int")
    out = conform_to_schema(df, target, {"score": 0})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in target]
    assert out.collect()[0] == ("x", 7, 0)


def test_date_parts(spark):
    df = spark.createDataFrame([("2024-03",), ("2024-03-15",), ("junk",)], "t string")
    parts = date_parts(parse_period(F.col("t")))
    rows = df.select(parse_period(F.col("t")).alias("d"), *[v.alias(k) for k, v in parts.items()]).collect()
    assert rows[0].d == dt.date(2024, 3, 1) and rows[0].period_month == "2024-03"
    assert rows[1].day == 15 and rows[1].period_day == "2024-03-15"
    assert rows[2].d is None


def test_survey_records_match_a_csv_reader(spark):
    """Made-up survey files with quotes, line breaks, a byte order mark and a record cut short."""
    files = {
        "a.csv": (2019, "Respondent,Country,DevType,ConvertedComp,LanguageWorkedWith\n"
                        '1,"Korea, South","Designer ""UX""\nand more",52000.0,Go;C#\n2,NA,,NA,\n3,France'),
        "b.csv": (2031, '﻿"AGE","country","Salary","CompTotal"\n"25","Italy","x","100"\n"","","","abc"')}
    rows, wanted = [], set()
    for name, (year, text) in files.items():
        table = list(csv.reader(io.StringIO(text.lstrip("﻿"))))
        records = re.findall(r'(?:"(?:[^"]|"")*"|[^"\n])+', text)
        rows += [(i, year, name, i, record, None) for i, record in enumerate(records)]
        header = [h.lower() for h in table[0]]
        for values in table[1:]:
            answer = {h: v if v not in ("", "NA") else None for h, v in zip(header, values)}
            wanted.add((year, answer.get("country"), answer.get("age"), answer.get("devtype"), answer.get("languageworkedwith")))
    records = spark.createDataFrame(rows, raw_schema("survey_records"))
    found = harmonize_records(records)
    assert {tuple(r) for r in found.select("survey_year", "country", "age", "developer_type", "languages_worked").collect()} == wanted
    assert sorted(r.salary_usd or 0 for r in found.collect()) == [0, 0, 0, 100, 52000]


def test_yearly_csv_files(spark, scratch_dir):
    for year, header in ((2024, "Country,DevType"), (2025, "DeveloperType,country")):
        with open(f"{scratch_dir}/{year}.csv", "w", encoding="utf-8") as file:
            file.write(f'{header}\n"a\nb",c\n')
    landed = land_survey_years(spark, {year: f"{scratch_dir}/{year}.csv" for year in (2024, 2025)}, dt.datetime(2025, 7, 1))
    assert sorted(landed.select("survey_year", "country", "developer_type").collect()) == [(2024, "a\nb", "c"), (2025, "c", "a\nb")]


def test_every_cell_of_a_frame_is_decoded(spark):
    day = dt.date(2024, 1, 1)
    frames = spark.createDataFrame([(1, None, None, ["go", "java"], [(day, [5, None], None)]), (2, "FR", None, ["go"], [])],
                                   raw_schema("search_frames"))
    assert sorted(map(tuple, decode_search_frames(frames).collect())) == [("go", None, day, 5, None), ("java", None, day, None, None)]


def test_body_must_be_one_json_value(spark):
    bodies = {'{"a":1}': None, ' [1] ': None, "{}": None, '{"a":1} trailing': "bad_json", '{"a":1}{"b":2}': "bad_json", "": "bad_json",
              '{"a":1},"x":2': "bad_json", "1": "bad_json", '"{}"': "bad_json", "null": "bad_json", '{"a":': "bad_json",
              '{"exception":null}': "exception"}
    rows = [(i, "repo_search", {}, 200, "json", body, None) for i, body in enumerate(bodies)]
    result = screening_result(spark.createDataFrame(rows, raw_schema("api_responses"))).collect()
    assert {list(bodies)[r.response_id]: r.reject_reason for r in result} == bodies


def test_one_partition_value_is_written_by_several_tasks(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_partitioned(spark.range(200_000).selectExpr("id", "xxhash64(id) as v", "2024 as year"), f"{scratch_dir}/t", ["year"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(os.listdir(f"{scratch_dir}/t/year=2024")) > 4


def test_a_snapshot_is_read_alone_even_if_it_has_no_rows(spark, scratch_dir):
    rows = spark.range(3).selectExpr("id", "string(id) as text")
    first, empty = (write_snapshot(part, f"{scratch_dir}/bronze") for part in (rows, rows.where("id > 9")))
    assert read_snapshot(spark, f"{scratch_dir}/bronze", first, rows.schema).count() == 3
    assert read_snapshot(spark, f"{scratch_dir}/bronze", empty, rows.schema).collect() == []
