"""Which technologies employers ask for more than developers use them, per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import map_lookup, strip
from hiresignal.plans.developer_activity import country_names
from hiresignal.plans.postings import postings_load
from hiresignal.plans.survey import survey_load
from hiresignal.sources.tables import read_table


def technology_names(items: str) -> Column:
    """The different technologies of a list, spelled as in job postings; blanks, 'nan' and 'na' are none."""
    lowered = F.transform(items, lambda item: F.lower(strip(item)))
    named = F.transform(lowered, lambda item: F.coalesce(map_lookup(rules.TECH_ALIASES, item), item))
    return F.array_distinct(F.filter(named, lambda item: ~item.isin("", "nan", "na")))


def times_named(rows: DataFrame, country: Column, items: str, out: str) -> DataFrame:
    """Rows of each country that name each technology; those of technology null name any at all."""
    named = rows.select(country.alias("country"), technology_names(items).alias("names")).where(F.size("names") > 0)
    each = F.concat("names", F.array(F.lit(None).cast("string")))
    return named.select("country", F.explode(each).alias("technology")).groupBy("country", "technology").agg(F.count(F.lit(1)).alias(out))


def supply_and_demand(postings: DataFrame, survey: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row for each country and technology that postings or developers there name, with both shares and their gap.

    Technologies that only one side names anywhere are left out, as are countries where a side names none.
    """
    jobs = times_named(postings, F.col("country_code"), "technologies", "jobs").where(F.lower("country") != "unknown")
    developers = times_named(survey, F.lower("country_normalized"), "technologies_used", "developers")
    developers = (developers.join(country_names(lookup), F.col("country") == F.col("country_name"))
                  .select(F.col("alpha_2").alias("country"), "technology", "developers"))
    both = (jobs.unionByName(developers, allowMissingColumns=True).groupBy(F.col("country").alias("country_code"), "technology")
            .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("jobs", "developers"))))
    # Both windows run over counts: a country's are as many as there are technologies, and the other way round.
    of_country = lambda name: F.max(F.when(F.col("technology").isNull(), F.col(name))).over(Window.partitionBy("country_code"))
    anywhere = lambda name: F.sum(name).over(Window.partitionBy("technology"))
    rows = both.withColumns({"all_jobs": of_country("jobs"), "all_developers": of_country("developers")}).withColumns(
        {"jobs_anywhere": anywhere("jobs"), "developers_anywhere": anywhere("developers")})
    rows = rows.where("technology is not null and all_jobs > 0 and all_developers > 0 and jobs_anywhere > 0 and developers_anywhere > 0")
    rows = rows.withColumns({"job_share": F.col("jobs") / F.col("all_jobs"), "developer_share": F.col("developers") / F.col("all_developers")})
    return rows.select("country_code", "technology", "jobs", "developers", "job_share", "developer_share",
                       (F.col("job_share") - F.col("developer_share")).alias("gap"))


def technology_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of jobs that ask for a technology beside the share of developers who use it, to show where skills are scarce."""
    return supply_and_demand(postings_load(spark, data_dir), survey_load(spark, data_dir), read_table(spark, data_dir, "country_lookup"))
