"""Per-group top-n lists, frequency maps, modes and paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group: Sequence[str], value: str | Column,
                 skip_null: bool = True, weight: str | None = None) -> DataFrame:
    """(group..., value, n) rows: the occurrences of each value per group."""
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*group, v.alias("value"), *([weight] if weight else []))
    if skip_null:
        base = base.where(F.col("value").isNotNull())
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return base.groupBy(*group, "value").agg(n.cast("bigint").alias("n"))


def top_values(counts: DataFrame, group: Sequence[str], n: int, out: str,
               as_pairs: bool = False, nulls_last: bool = True) -> DataFrame:
    """The ``n`` most frequent values per group as an array column ``out``.

    Input comes from :func:`value_counts`.  Ties are broken by value
    ascending.  The ranking window runs over pre-aggregated counts and
    Spark inserts a partial group limit before its shuffle.
    """
    value_order = F.col("value").asc_nulls_last() if nulls_last else F.col("value").asc_nulls_first()
    if group:
        w = Window.partitionBy(*group).orderBy(F.col("n").desc(), value_order)
        ranked = counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n)
    else:
        ranked = counts.orderBy(F.col("n").desc(), value_order).limit(n)
        ranked = ranked.withColumn(
            "_rk", F.row_number().over(Window.orderBy(F.col("n").desc(), value_order)))
    item = F.struct("_rk", "value", "n")
    collected = ranked.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    if as_pairs:
        proj = F.transform("_items", lambda x: F.struct(x["value"].alias("value"), x["n"].alias("n")))
    else:
        proj = F.transform("_items", lambda x: x["value"])
    return collected.select(*group, proj.alias(out))


def distribution(counts: DataFrame, group: Sequence[str], out: str, top: int | None = None) -> DataFrame:
    """Per-group map value -> count (optionally only the ``top`` most frequent)."""
    if top is not None:
        w = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col("value").asc())
        counts = counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= top)
    return counts.groupBy(*group).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("value", "n")))).alias(out))


def mode_value(counts: DataFrame, group: Sequence[str], out: str, nulls_last: bool = True) -> DataFrame:
    """The most frequent value per group; ties by value ascending.

    ``nulls_last`` decides where a NULL value sorts among tied values when
    the counts include NULL values.
    """
    null_rank = F.col("value").isNull() if nulls_last else F.col("value").isNotNull()
    order = F.struct((-F.col("n")).alias("neg_n"), null_rank.alias("nr"), F.col("value").alias("v"))
    return counts.groupBy(*group).agg(F.min_by(F.col("value"), order).alias(out))


def join_on_group(left: DataFrame, right: DataFrame, group: Sequence[str], how: str = "left") -> DataFrame:
    """Join report pieces on the group key, treating NULL keys as equal."""
    if not group:
        # Both sides are one-row aggregates: join them on a constant key.
        return (left.withColumn("_one", F.lit(1))
                .join(right.withColumn("_one", F.lit(1)), "_one", how).drop("_one"))
    cond = None
    renamed = right
    for g in group:
        renamed = renamed.withColumnRenamed(g, f"_r_{g}")
    for g in group:
        c = left[g].eqNullSafe(renamed[f"_r_{g}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{g}" for g in group])
