"""Developers and their salaries per survey year, country and technology, as rows of the activity fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.plans.warehouse import (
    ACTIVITY_COLUMNS, Warehouse, activity_defaults, member_key, source_id, warehouse_from_raw)
from hiresignal.sources.tables import read_table

SURVEY_SOURCE = "stackoverflow_survey_silver"


def country_names(lookup: DataFrame) -> DataFrame:
    """Code of every country name in lower case; the smallest if several countries share one."""
    names = lookup.select("alpha_2", F.explode(F.array("name", "official_name", "common_name")).alias("name"))
    return names.where("name is not null").groupBy(F.lower("name").alias("country_name")).agg(F.min("alpha_2").alias("alpha_2"))


def developer_activity(survey: DataFrame, lookup: DataFrame, countries: DataFrame, techs: DataFrame) -> DataFrame:
    """One row per survey year, country and technology that the dimensions hold.

    A response counts once for a technology, however often and in whatever spelling it names it.  Countries
    that the dimension lacks form one group without a code.
    """
    # Answers shrink to one row per year, country and technology before they meet the dimensions.
    # They are grouped by plain text, which Spark hashes; collated texts it would sort.
    items = F.transform(F.array_distinct(F.transform("technologies_used", member_key)), lambda x: F.collate(x, "UTF8_BINARY"))
    answers = (survey.select("survey_year", F.lower("country_normalized").alias("country_name"),
                             F.col("salary_usd_cleaned").alias("salary"), F.explode(items).alias("text"))
               .groupBy("survey_year", "country_name", "text")
               .agg(F.count("*").alias("n"), F.sum("salary").alias("salaries"), F.count("salary").alias("n_salaries"))
               .withColumn("item", member_key("text")))
    members = countries.select("id_country", "country_code", F.upper("country_code").alias("alpha_2"))
    codes = country_names(lookup).withColumn("alpha_2", F.upper("alpha_2")).join(members, "alpha_2")
    techs = techs.select("id_technology", "technology_name", member_key("technology_name").alias("item"))
    return (answers.join(techs, "item").join(codes, "country_name", "left")
            .groupBy(F.make_date("survey_year", F.lit(1), F.lit(1)).alias("date_key"), "id_country", "country_code",
                     "id_technology", "technology_name")
            .agg(F.sum("n").alias("developer_count"),
                 F.try_divide(F.sum("salaries").cast("double"), F.sum("n_salaries")).alias("avg_developer_salary")))


def fact_developer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developers and their mean salary per survey year, country and technology."""
    wh = warehouse_from_raw(spark, data_dir)
    rows = developer_activity(wh.silver.survey, read_table(spark, data_dir, "country_lookup"), wh.dim_country, wh.dim_technology)
    return rows.select("date_key", "country_code", "technology_name", "developer_count", "avg_developer_salary")


def developer_facts(wh: Warehouse, lookup: DataFrame) -> DataFrame:
    """The survey's rows of the activity fact; all are dated 1 January."""
    values = activity_defaults(wh.as_of) | {
        "id_activity": F.xxhash64(F.lit("survey"), "date_key", F.coalesce("id_country", F.lit(0)), F.col("id_country").isNull(),
                                  "id_technology"),
        "id_source": source_id(SURVEY_SOURCE), "developer_count": F.col("developer_count").cast("int"),
        "avg_developer_salary": F.col("avg_developer_salary").cast("decimal(15,2)")}
    rows = developer_activity(wh.silver.survey, lookup, wh.dim_country, wh.dim_technology)
    return rows.select(*(values.get(name, F.col(name)).alias(name) for name in ACTIVITY_COLUMNS))
