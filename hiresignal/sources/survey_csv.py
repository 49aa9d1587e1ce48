"""Yearly developer-survey CSV files: header harmonization and landing.

Each year names its columns differently.  Headers are resolved against the
alias table once per file on the driver (a list of column names, not data),
then the file is read with one projection, so all row work stays in Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import ntz_literal

SURVEY_FIELDS = [field for field, _ in rules.SURVEY_HEADER_ALIASES]


def resolve_headers(headers: list[str]) -> dict[str, str | None]:
    """Map each common field to a header: for each alias in turn, exact,
    then case-insensitive, then substring match (in
    the alias's own case: no "Age" in "Language").  Unmatched fields map to None.
    """
    resolved: dict[str, str | None] = {}
    lowered = {h.lower(): h for h in headers}
    for field, aliases in rules.SURVEY_HEADER_ALIASES:
        match = None
        for alias in aliases:
            if alias in headers:
                match = alias
            elif alias.lower() in lowered:
                match = lowered[alias.lower()]
            else:
                match = next((h for h in headers if alias in h), None)
            if match is not None:
                break
        resolved[field] = match
    return resolved


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """One year's raw CSV: header row, quoted multi-line fields, 'NA' as missing."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "NA").option("inferSchema", False).csv(path))


def harmonize(raw: DataFrame, survey_year: int, collected_at: dt.datetime) -> DataFrame:
    """Project one year's raw answers onto the common answer schema."""
    mapping = resolve_headers(raw.columns)
    cols = []
    for field in SURVEY_FIELDS:
        source = mapping[field]
        value = F.col(f"`{source}`") if source else F.lit(None).cast("string")
        if field == "salary_usd":
            value = value.cast("string").try_cast("double") if source else F.lit(None).cast("double")
        cols.append(value.alias(field))
    return raw.select(F.lit(survey_year).cast("int").alias("survey_year"), *cols,
                      ntz_literal(collected_at).alias("collected_at"))


def coverage(raw: DataFrame) -> dict[str, object]:
    """Which common fields a file covers and which required ones are missing."""
    mapping = resolve_headers(raw.columns)
    found = [f for f, h in mapping.items() if h]
    missing = [f for f in rules.SURVEY_REQUIRED_FIELDS if not mapping[f]]
    return {"mapping": mapping, "coverage": len(found) / len(mapping), "missing_required": missing}


def land_survey_years(spark: SparkSession, files_by_year: dict[int, str],
                      collected_at: dt.datetime) -> DataFrame:
    """Harmonize every year's file and union them by column name."""
    frames = [harmonize(read_survey_csv(spark, path), year, collected_at)
              for year, path in sorted(files_by_year.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def csv_fields(record: F.Column) -> F.Column:
    """The fields of one CSV record; quoted ones may hold commas, line breaks and doubled quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(r',(?:"(?:[^"]++|"")*+"|[^,]*+)'), F.lit(0))
    return F.transform(raw, lambda field: F.when(
        field.startswith(',"'), F.replace(field.substr(F.lit(3), F.length(field) - 3), F.lit('""'), F.lit('"')))
        .otherwise(field.substr(F.lit(2), F.length(field))))


def field_positions(headers: list[str]) -> list[int | None]:
    """Where each common field stands in a file, from its header."""
    found = resolve_headers(headers)
    return [None if found[field] is None else headers.index(found[field]) for field in SURVEY_FIELDS]


def harmonize_records(records: DataFrame) -> DataFrame:
    """Answers on the common schema from the records of any number of files, each read by its own header.

    Only headers, one for each file, pass through Python.  A missing answer ('NA' or empty), a field that the file
    lacks and what is cut off a record are null.
    """
    headers = records.where("record_no = 0").select(
        "file", F.udf(field_positions, "array<int>")(csv_fields(F.regexp_replace("record", "^\ufeff", ""))).alias("positions"))
    answers = records.where("record_no > 0").withColumn("fields", csv_fields(F.col("record"))).join(headers, "file")
    value = lambda i: F.get("fields", F.get("positions", F.lit(i)))
    columns = {field: F.when(~value(i).isin("", "NA"), value(i)) for i, field in enumerate(SURVEY_FIELDS)}
    columns["salary_usd"] = columns["salary_usd"].try_cast("double")
    return answers.select("survey_year", *(column.alias(field) for field, column in columns.items()),
                          F.col("landed_at").alias("collected_at"))
