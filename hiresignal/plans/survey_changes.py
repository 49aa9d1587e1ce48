"""How the languages that developers use and want move from one survey year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal.functions.common import strip
from hiresignal.operators.ranking import join_on_group
from hiresignal.operators.staging import stage
from hiresignal.plans.survey import newest_loads
from hiresignal.sources.tables import read_table


def languages(answer: str) -> Column:
    """The different languages that an answer names; blanks, 'nan' and 'na' are none."""
    items = F.transform(F.split(F.coalesce(answer, F.lit("")), ";"), lambda item: strip(item))
    return F.array_distinct(F.filter(items, lambda item: ~F.lower(item).isin("", "nan", "na")))


def answer_counts(answers: DataFrame) -> DataFrame:
    """Responses that use and that want each language per survey year; those of language null name any at all."""
    named = newest_loads(answers).select(
        "survey_year", languages("languages_worked").alias("used"), languages("languages_want").alias("wanted"))
    each = F.concat(F.array_union("used", "wanted"), F.array(F.lit(None).cast("string")))
    names = lambda column: F.when(F.col("language").isNull(), F.size(column) > 0).otherwise(
        F.array_contains(column, F.col("language")))
    return (named.select("*", F.explode(each).alias("language")).groupBy("survey_year", "language")
            .agg(F.count_if(names("used")).alias("used"), F.count_if(names("wanted")).alias("wanted")))


def answer_changes_of(answers: DataFrame) -> DataFrame:
    """One row for each survey year and each language named in any year, with its shares and their changes.

    A share is that of the responses which name any language in that column, and null in a year without one.
    """
    counts = stage(answer_counts(answers), "survey-answer-counts")
    years = counts.where("language is null").agg(F.collect_list(F.struct(
        "survey_year", F.col("used").alias("users"), F.col("wanted").alias("wanters"))).alias("years"))
    by_language = counts.where("language is not null").groupBy("language").agg(F.map_from_entries(F.collect_list(
        F.struct("survey_year", F.struct("used", "wanted")))).alias("counts"))
    rows = join_on_group(by_language, years, []).select("language", "counts", F.inline("years"))
    found = F.try_element_at("counts", F.col("survey_year"))
    rows = rows.select("survey_year", "language", "users", "wanters", *(
        F.coalesce(found[name], F.lit(0)).alias(f"{name}_count") for name in ("used", "wanted")))
    rows = rows.withColumns({"used_share": F.try_divide("used_count", "users"), "wanted_share": F.try_divide("wanted_count", "wanters")})
    in_order = Window.partitionBy("language").orderBy("survey_year")
    change = lambda share: F.col(share) - F.lag(share).over(in_order)
    return rows.select("survey_year", "language", "used_count", "used_share", change("used_share").alias("used_change"),
                       "wanted_count", "wanted_share", change("wanted_share").alias("wanted_change"))


def survey_answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of developers who use and who want each language, and how they changed since the survey before."""
    return answer_changes_of(read_table(spark, data_dir, "survey_responses"))
