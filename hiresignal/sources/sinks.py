"""Writers: partitioned and snapshot Parquet, versioned keyed tables, upserts.

Parquet has no MERGE, so a keyed table is a folder of immutable versions
(``v=000001``, ``v=000002``, ...).  A write builds the next version from the
current one plus the new rows and marks it complete with Spark's
``_SUCCESS`` file; readers take the newest complete version.  A job stopped
mid-write leaves an incomplete version that readers ignore, so a rerun
resumes from the last complete state and never reads the path it writes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write Parquet partitioned by the given columns present in ``df``.

    Rows are gathered by the partition columns first, so that each value gets
    few files; Spark splits a value with many rows over several tasks.
    """
    cols = [c for c in partition_by if c in df.columns]
    writer_df = df.hint("rebalance", *map(F.col, cols)) if cols else df
    writer = writer_df.write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def with_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns({
        "year": F.year(date_col), "month": F.month(date_col), "day": F.dayofmonth(date_col)})


def write_snapshot(df: DataFrame, path: str, snapshot_id: str | None = None) -> str:
    """Append ``df`` as a new snapshot partition; returns the snapshot id."""
    snap = snapshot_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    df.withColumn("snapshot_id", F.lit(snap)).write.mode("append").partitionBy("snapshot_id").parquet(path)
    return snap


def read_snapshot(spark: SparkSession, path: str, snapshot_id: str, schema: T.StructType) -> DataFrame:
    """Rows of one snapshot, with the columns that were written; none if it was written without rows."""
    stored = T.StructType([*schema.fields, T.StructField("snapshot_id", T.StringType())])
    return spark.read.schema(stored).parquet(path).where(F.col("snapshot_id") == snapshot_id).drop("snapshot_id")


class VersionedTable:
    """A Parquet table kept as immutable, numbered versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[tuple[int, str]]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(_VERSION_PREFIX)):
                continue
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                found.append((int(name[len(_VERSION_PREFIX):]), status.getPath().toString()))
        return sorted(found)

    def current_path(self) -> str | None:
        versions = self._versions()
        return versions[-1][1] if versions else None

    def read(self, schema=None) -> DataFrame | None:
        current = self.current_path()
        if current is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(current)

    def next_path(self) -> str:
        """Where the next version goes; numbers used by a stopped run are skipped."""
        versions = self._versions()
        number = (versions[-1][0] + 1) if versions else 1
        fs, root = _fs(self.spark, self.path)
        while fs.exists(root.suffix(f"/{_VERSION_PREFIX}{number:06d}")):
            number += 1
        return f"{self.path}/{_VERSION_PREFIX}{number:06d}"

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path."""
        target = self.next_path()
        df.write.mode("errorifexists").parquet(target)
        return target

    def publish(self, path: str) -> None:
        """Let readers see a version that was written as several tables, all at once."""
        fs, done = _fs(self.spark, f"{path}/_SUCCESS")
        fs.create(done).close()


def upsert(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
           order: Sequence[str | Column] | None = None, gather: str | None = None) -> DataFrame:
    """Merge ``incoming`` into ``existing`` by key.

    Without ``order`` the incoming row replaces every non-key column of its
    key, NULLs included.  With ``order`` the row with the greater order wins
    whichever side it is on (ties go to the incoming row).  Implemented as a
    union and a hash aggregate, so it needs no join and tolerates hot keys.
    ``gather`` may name one of the keys to shuffle by alone, for writers that
    want equal values of it together.
    """
    incoming = incoming.withColumn("_side", F.lit(1))
    if existing is None:
        merged = incoming
    else:
        merged = existing.select(*incoming.columns[:-1]).withColumn("_side", F.lit(0)).unionByName(incoming)
    if gather:
        merged = merged.repartition(gather)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in (order or [])]
    rank = F.struct(*order_cols, F.col("_side")) if order_cols else F.col("_side")
    payload = F.struct(*[F.col(c) for c in merged.columns if c != "_side"])
    return merged.groupBy(*keys).agg(F.max_by(payload, rank).alias("_row")).select("_row.*")


def conform_to_schema(df: DataFrame, target, defaults: dict | None = None) -> DataFrame:
    """Select the target's columns in its order, cast to its types.

    Columns missing from ``df`` take the given default literal (or NULL);
    extra columns are dropped.
    """
    defaults = defaults or {}
    cols = []
    for field in target.fields:
        if field.name in df.columns:
            value = F.col(f"`{field.name}`")
        else:
            value = F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               batch_size: int = 1000) -> None:
    """Write a table to a database in batches of ``batch_size`` rows per insert."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
