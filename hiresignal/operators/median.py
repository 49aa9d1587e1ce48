"""Exact medians of groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresignal.operators.ranking import join_on_group

# The middle is looked for among values whose approximate rank is off by this many times the summary's error at most.
MARGIN = 5


def upper_medians(rows: DataFrame, group: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """``group`` and ``median``: the upper middle of each group's non-null values (3 of 1, 2, 3, 4).

    A summary of each group, put together from those of all tasks, gives a narrow range around the middle.  Values
    below it are counted and those inside, about one in a thousand, are sorted.  Should a summary be further off than
    it promises, all values of that group are searched, so the result is exact in any case.  Groups without a value
    have no row.  ``rows`` is read three times.
    """
    group = list(group)
    values = rows.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_value"))
    near = min(0.5, MARGIN / accuracy)
    ranges = values.groupBy(*group).agg(
        F.percentile_approx("_value", [0.5 - near, 0.5 + near], accuracy).alias("_ends"))
    ranges = ranges.select(*group, F.col("_ends")[0].alias("_low"), F.col("_ends")[1].alias("_high"))
    inside = F.col("_value").between(F.col("_low"), F.col("_high"))
    placed = join_on_group(values, ranges, group).groupBy(*group, "_low", "_high").agg(
        F.expr("count(*) div 2").alias("_middle"), F.count_if(F.col("_value") < F.col("_low")).alias("_below"),
        F.count_if(inside).alias("_inside"))
    held = (F.col("_middle") >= F.col("_below")) & (F.col("_middle") < F.col("_below") + F.col("_inside"))
    placed = placed.select(*group, "_middle", held.alias("_held"), F.when(held, F.col("_below")).otherwise(0).alias("_below"),
                           "_low", "_high")
    counts = (join_on_group(values, placed, group).where(~F.col("_held") | inside)
              .groupBy(*group, "_middle", "_below", "_value").agg(F.count(F.lit(1)).alias("_n")))
    up_to = F.sum("_n").over(Window.partitionBy(*group).orderBy("_value"))
    return (counts.withColumn("_up_to", F.col("_below") + up_to).where(F.col("_up_to") > F.col("_middle"))
            .groupBy(*group).agg(F.min("_value").alias("median")))
