"""Global ordering with positions and pages, computed without one big task.

A window ordered over the whole table would pull every row into one task.
Instead rows are range-partitioned and sorted on the declared order; each
partition numbers its own rows, and a tiny table of per-partition counts
(one row per partition) gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresignal.operators.staging import stage


PAGE_SIZE = 100
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], page_size: int = PAGE_SIZE,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1..n in ``order``), ``page`` and ``total_count``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # An explicit partition count keeps AQE from coalescing this exchange.
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    # Both uses below read the same staged files, so partition ids and row
    # numbers agree by construction (a recomputed range exchange could sample
    # different bounds).
    tagged = stage(tagged, "positions")
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("total_count"))
    # One row per partition: small by construction, so broadcasting is safe.
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    position = (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")
    return (positioned
            .withColumn("position", position)
            .withColumn("page", F.ceil(F.col("position") / F.lit(page_size)).cast("int"))
            .withColumn("total_count", F.col("total_count").cast("bigint"))
            .drop("_pid", "_mid", "_off"))

