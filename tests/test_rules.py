"""Column rules checked on small hand-built rows, odd values included (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hiresignal.functions import postings as fp
from hiresignal.functions import remote as fm
from hiresignal.functions import repos as fr
from hiresignal.functions import survey as fs
from hiresignal.functions.common import strip


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_tag_technologies_uses_substrings_in_vocabulary_order(spark):
    out = one(spark, fp.tag_technologies(F.col("t")), "t string", [("Good JavaScript",), (None,)])
    assert out[0] == ["go", "java", "javascript"]
    assert out[1] is None or out[1] == []


def test_seniority_from_title_first_hit(spark):
    out = one(spark, fp.seniority_from_title(F.col("t")), "t string",
              [("International Sales",), ("Lead Intern",), ("Graduate dev",), ("Engineer",)])
    assert out == ["Internship", "Senior", "Junior", "Mid-level"]


def test_categorize_title_last_match_wins(spark):
    rows = [("Software Engineer, Machine Learning",), ("HTML Engineer",), ("Backend Data Engineer",),
            ("Product Owner",), ("Full-Stack   dev",)]
    out = one(spark, fp.categorize_title(F.col("t")), "t string", rows)
    assert out == ["ML Engineer", "ML Engineer", "Data Engineer", "Product Owner", "Full Stack Developer"]


def test_clean_company_removes_one_suffix(spark):
    rows = [("Acme GmbH",), ("Acme inc.",), ("Acme Corp Ltd",), ("  Beta S.A. ",), (None,), ("Ltd",)]
    out = one(spark, fp.clean_company(F.col("c")), "c string", rows)
    assert out == ["Acme", "Acme", "Acme Corp", "Beta", "unknown", "Ltd"]


def test_tech_list_and_primary(spark):
    df = spark.createDataFrame([("JS, k8s,js,,Python",), ("Rust, go",), (None,), ("",)], "t string")
    techs = fp.normalize_tech_list(F.col("t"))
    rows = df.select(techs.alias("x")).select("x", F.size("x").alias("n"),
                                                fp.primary_technology(F.col("x")).alias("p")).collect()
    assert rows[0]["x"] == ["javascript", "kubernetes", "python"] and rows[0]["n"] == 3
    assert rows[0]["p"] == "python"
    assert rows[1]["p"] == "go"
    assert rows[2]["x"] == [] and rows[2]["p"] == "unknown"
    assert rows[3]["n"] == 0


def test_posting_quality(spark):
    df = spark.createDataFrame(
        [("t", "c", "DE", 2), ("t", "c", "unknown", 2), ("unknown", "unknown", "unknown", 0)],
        "t string, c string, k string, n int")
    out = [r[0] for r in df.select(fp.posting_quality(F.col("t"), F.col("c"), F.col("k"), F.col("n"))).collect()]
    assert out == [100, 90, 30]


def test_normalize_seniority_and_category(spark):
    out = one(spark, fp.normalize_seniority(F.col("j")), "j string",
              [(" Lead ",), (None,), ("Mid-Level",), ("contract",)])
    assert out == ["senior", "mid_level", "mid_level", "contract"]
    out = one(spark, fp.slug_category(F.col("c")), "c string", [(" Data Science ",), (None,)])
    assert out == ["data_science", "unknown"]


def test_repo_scores(spark):
    as_of = dt.datetime(2025, 7, 1)
    created = as_of - dt.timedelta(days=1365)
    df = spark.createDataFrame([(100, 10, 100, created, " My Template! ")],
                               "s int, f int, w int, c timestamp_ntz, n string")
    pop = fr.popularity(F.col("s"), F.col("f"), F.col("w"))
    days = fr.days_since(F.col("c"), as_of)
    row = df.select(pop.alias("p"), days.alias("d"),
                    fr.activity(pop, days).alias("a"),
                    fr.activity_level(fr.activity(pop, days)).alias("l"),
                    fr.clean_repo_name(F.col("n")).alias("name")).collect()[0]
    assert row["p"] == Decimal("170.00") and row["d"] == 1365
    assert row["a"] == Decimal("120.00") and row["l"] == "medium"
    assert row["name"] == "mytemplate"
    levels = one(spark, fr.activity_level(F.col("x")), "x decimal(15,2)",
                 [(Decimal("100"),), (Decimal("1000"),), (Decimal("1000.01"),)])
    assert levels == ["low", "medium", "high"]
    q = one(spark, fr.repo_quality(F.col("d"), F.col("p"), F.col("n")), "d int, p decimal(15,2), n string",
            [(4000, Decimal("0"), "mytemplate")])
    assert q == [55]


def test_parse_created_falls_back(spark):
    out = one(spark, fr.parse_created(F.col("c")), "c string",
              [("2021-07-16T07:56:54Z",), ("2020-01-02",), ("2021-02-30",), ("yesterday",), (None,)])
    assert out[:2] == [dt.datetime(2021, 7, 16, 7, 56, 54), dt.datetime(2020, 1, 2)]
    assert out[2:] == [dt.datetime(2008, 1, 1)] * 3


def test_survey_rules(spark):
    assert one(spark, fs.education_level(F.col("e")), "e string", [("Bachelor and Master",), (None,)]) == \
        ["master", "other"]
    assert one(spark, fs.primary_role(F.col("d")), "d string",
               [("Backend developer; Frontend developer",), (None,), (" Founder ;x",)]) == \
        ["backend", "unknown", "Founder"]
    df = spark.createDataFrame([("Python; SQL", "SQL", None, "", "nan")],
                               "a string, b string, c string, d string, e string")
    row = df.select(fs.merge_tech_stack("a", "b", "c", "d", "e").alias("s"),
                    fs.primary_language(F.col("a")).alias("p")).collect()[0]
    assert row["s"] == ["Python", "SQL", "SQL"] and row["p"] == "Python"
    df = spark.createDataFrame([(Decimal("1"), ["x"], "unknown", "unknown"), (Decimal("1"), None, "A", "b")],
                               "s decimal(15,2), t array<string>, c string, r string")
    q = [r[0] for r in df.select(fs.survey_quality(F.col("s"), F.col("t"), F.col("c"), F.col("r"))).collect()]
    assert q == [85, 80]


def test_remote_rules(spark):
    out = one(spark, fm.country_from_geo(F.col("g")), "g string",
              [("Germany, France",), ("Northern Ireland",), ("Kyiv, Ukraine",), ("  ",), (None,), ("Mars",)])
    assert out == ["fr", "gb", "gb", "unknown", "unknown", "unknown"]
    df = spark.createDataFrame([(Decimal("50000"), None, "EUR"), (Decimal("50000"), Decimal("70000"), None),
                                (Decimal("0"), Decimal("0"), "USD")],
                               "lo decimal(15,2), hi decimal(15,2), cur string")
    mid = fm.salary_midpoint(F.col("lo"), F.col("hi"))
    rows = df.select(mid.alias("m"), fm.salary_text(F.col("lo"), F.col("hi"), mid, F.col("cur")).alias("t")).collect()
    assert rows[0]["m"] is None and rows[0]["t"] == "Not specified"
    assert rows[1]["m"] == Decimal("60000.00") and rows[1]["t"] == "USD 50,000 - 70,000"
    assert rows[2]["t"] == "Not specified"
    assert one(spark, fm.standard_level(F.col("l")), "l string", [("Mid-Senior",), (None,)]) == \
        ["Senior", "Not specified"]


def test_strip_is_unicode_aware(spark):
    assert one(spark, strip(F.col("s")), "s string", [("\t a b \n ",)]) == ["a b"]
