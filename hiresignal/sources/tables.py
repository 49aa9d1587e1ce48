"""Scans of the raw input tables.

Each input lives as Parquet under one folder, either as a single
``<name>.parquet`` file/directory or as a ``<name>/`` directory of parts.
Scans use the declared schema so pruning and pushdown reach the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hiresignal.schemas import raw_schema


def table_path(data_dir: str, name: str) -> str:
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read every Parquet snapshot under a folder by column name.

    Unreadable files are skipped and ``_metadata`` gives each row a stable
    arrival order (file name, row index) for keep-first/keep-last rules.
    """
    from pyspark.sql import functions as F

    df = (spark.read.schema(schema).option("ignoreCorruptFiles", "true")
          .option("recursiveFileLookup", "true").parquet(path))
    return df.withColumns({
        "_file_name": F.col("_metadata.file_name"),
        "_row_index": F.col("_metadata.row_index"),
    })


def read_partitioned(spark: SparkSession, root: str, schema) -> DataFrame:
    """One scan of a ``key=value/...`` partitioned folder tree.

    Partition columns (for example ``country=FR/keyword=python``) become
    columns through partition discovery, so a filter on them prunes
    directories instead of listing and reading every one.
    """
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the newest snapshot file (modification time, then file name).

    ``snapshots`` must come from a file scan; the choice is a semi join to
    the single newest file, so only that file's rows pass.
    """
    from pyspark.sql import functions as F

    tagged = snapshots.withColumns({
        "_mtime": F.col("_metadata.file_modification_time"), "_fname": F.col("_metadata.file_name")})
    newest = tagged.groupBy().agg(F.max(F.struct("_mtime", "_fname")).alias("_newest")).select(
        F.col("_newest._mtime").alias("_mtime"), F.col("_newest._fname").alias("_fname"))
    return tagged.join(newest, ["_mtime", "_fname"], "left_semi").drop("_mtime", "_fname")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table or query, split into ranges of a numeric column when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
