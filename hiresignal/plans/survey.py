"""Developer-survey silver load: newest load per year, cleaned and scored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.functions import survey as fs
from hiresignal.functions.common import computed_once, nan_text_to_null, ntz_literal, stable_id
from hiresignal.session import AS_OF
from hiresignal.sources.keyed import replace_values
from hiresignal.sources.survey_csv import harmonize_records
from hiresignal.sources.tables import read_table

SILVER_COLUMNS = [
    "id", "survey_year", "country_normalized", "primary_role", "education_normalized",
    "salary_usd_cleaned", "salary_range", "technologies_used", "primary_language",
    "salary_imputed", "processed_at", "data_quality_score",
]
_TEXT_COLUMNS = ["country_normalized", "primary_role", "education_normalized", "salary_range",
                 "primary_language"]


def newest_loads(answers: DataFrame) -> DataFrame:
    """Rows of each survey year's newest load, identical rows collapsed.

    A reload repeats earlier answers with a later ``collected_at``; only the
    newest load of a year is kept.  The per-year maxima are one row per
    year, so the semi join is cheap.
    """
    newest = answers.groupBy("survey_year").agg(F.max("collected_at").alias("collected_at"))
    return answers.join(newest, ["survey_year", "collected_at"], "left_semi").distinct()


def build_survey(answers: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver survey rows with roles, education, imputed salary bands and stacks.

    Invalid or missing salaries take the mean of the valid salaries of all
    kept rows (flagged by ``salary_imputed``); the mean is a one-row
    aggregate joined back by a constant key.
    """
    kept = newest_loads(answers)
    answer_cols = kept.columns
    valid = fs.valid_salary(F.col("salary_usd"))
    mean = kept.agg(F.avg(valid).alias("_mean")).withColumn("_k", F.lit(1))
    with_mean = kept.withColumn("_k", F.lit(1)).join(F.broadcast(mean), "_k").drop("_k")
    salary = F.coalesce(valid, F.col("_mean")).cast("decimal(15,2)")
    base = computed_once(with_mean, "_stack", fs.merge_tech_stack(*fs.STACK_FIELDS)).select(
        stable_id(*answer_cols).alias("id"),
        "survey_year",
        fs.canonical_country(F.col("country")).alias("country_normalized"),
        fs.primary_role(F.col("developer_type")).alias("primary_role"),
        fs.education_level(F.col("education_level")).alias("education_normalized"),
        salary.alias("salary_usd_cleaned"),
        F.col("_stack").alias("technologies_used"),
        fs.primary_language(F.col("languages_worked")).alias("primary_language"),
        valid.isNull().alias("salary_imputed"))
    scored = base.select(
        "*",
        fs.salary_band(F.col("salary_usd_cleaned")).alias("salary_range"),
        ntz_literal(as_of).alias("processed_at"),
        fs.survey_quality(F.col("salary_usd_cleaned"), F.col("technologies_used"),
                          F.col("country_normalized"), F.col("primary_role")).alias("data_quality_score"))
    single_nan = (F.size("technologies_used") == 1) & (F.lower(F.get("technologies_used", 0)) == "nan")
    finished = scored.withColumns({c: nan_text_to_null(F.col(c)) for c in _TEXT_COLUMNS}) \
        .withColumn("technologies_used", F.when(~F.coalesce(single_nan, F.lit(False)), F.col("technologies_used")))
    return finished.select(*SILVER_COLUMNS)


def survey_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver survey table from the survey answer loads."""
    return build_survey(read_table(spark, data_dir, "survey_responses"))


def run_survey_load(spark: SparkSession, data_dir: str, warehouse_dir: str,
                    as_of: dt.datetime = AS_OF) -> str:
    """Replace each loaded survey year's rows in the silver survey table."""
    incoming = build_survey(read_table(spark, data_dir, "survey_responses"), as_of)
    return replace_values(incoming, f"{warehouse_dir}/silver/survey", "survey_year")


def survey_csv_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of every landed survey file, whatever its year, on one schema."""
    return harmonize_records(read_table(spark, data_dir, "survey_records"))
