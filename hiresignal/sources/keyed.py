"""Stored tables with one row for each key, changed only where a batch touches them.

Rows are dealt into buckets by a hash of their key, one Parquet partition each.  An upsert merges and rewrites the
buckets that its batch has keys in, with Spark's dynamic partition overwrite; an insert adds files and rewrites none.
The number of buckets is the session's number of shuffle partitions when the table is first written, and stands in the
folder names from then on.

Spark replaces a partition by deleting the old files and moving the new ones in.  So that a job stopped between the two
loses nothing, merged rows are first written beside the table; the next write puts them in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.operators.staging import staged
from hiresignal.sources.sinks import _fs, path_exists, upsert

BUCKETS, BUCKET = "buckets", "bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def _n_buckets(self) -> int | None:
        """The number of buckets that the stored table has."""
        fs, root = _fs(self.spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return next((int(name.split("=")[1]) for name in names if name.startswith(f"{BUCKETS}=")), None)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the bucket that each belongs to; keys count as text, so that 5 is 5 in any integer type."""
        n = self._n_buckets() or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        key = F.xxhash64(*(F.col(name).cast("string") for name in self.keys))
        return rows.withColumns({BUCKETS: F.lit(n), BUCKET: F.pmod(key, F.lit(n)).cast("int")})

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKETS, BUCKET).parquet(self.path))

    def _stored(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if self._n_buckets() else None

    def read(self) -> DataFrame | None:
        """The table's rows, or None if nothing was ever written."""
        stored = self._stored()
        return None if stored is None else stored.drop(BUCKETS, BUCKET)

    def upsert(self, incoming: DataFrame, order: Sequence[str | Column] | None = None) -> str:
        """Merge rows by key, as ``sinks.upsert`` does; buckets without a key of ``incoming`` are neither read nor written."""
        self.finish_stopped()
        stored = self._stored()
        if stored is None:
            self._write(self._gathered(self._dealt(incoming)), "append")
            return self.path
        with staged(self._dealt(incoming), "upsert") as batch:
            touched = [row[0] for row in batch.select(BUCKET).distinct().collect()]
            if touched:
                merged = upsert(stored.where(F.col(BUCKET).isin(touched)), batch, [BUCKET, *self.keys], order, gather=BUCKET)
                with staged(merged, uuid.uuid4().hex, f"{self.path}/_merges") as complete:
                    self._write(self._gathered(complete), "overwrite")
        return self.path

    def unseen(self, incoming: DataFrame) -> DataFrame:
        """The rows of ``incoming`` whose key the table lacks; of stored rows only the keys are read."""
        stored = self._stored()
        if stored is None:
            return incoming
        seen = stored.select(*(F.col(name).alias(f"_seen_{name}") for name in self.keys))
        same = [F.col(name).eqNullSafe(F.col(f"_seen_{name}")) for name in self.keys]
        return incoming.join(seen, same, "left_anti")

    def insert_new(self, incoming: DataFrame) -> str:
        """Add the rows whose key is unseen; stored rows and their files stay as they are.

        A repeated or resumed batch adds what is still missing, so at last nothing.
        """
        self.finish_stopped()
        self._write(self._gathered(self._dealt(self.unseen(incoming))), "append")
        return self.path

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rows of a bucket in one task, or in a few if they are many."""
        return rows.hint("rebalance", F.col(BUCKET))

    def finish_stopped(self) -> None:
        """Put merged rows in place that a stopped job left beside the table."""
        fs, merges = _fs(self.spark, f"{self.path}/_merges")
        for status in fs.listStatus(merges) if fs.exists(merges) else []:
            folder = status.getPath()
            done = folder.suffix("/_PLACED")
            if fs.exists(folder.suffix("/_SUCCESS")) and not fs.exists(done):
                self._write(self._gathered(self.spark.read.parquet(folder.toString())), "overwrite")
                fs.create(done).close()


def replace_values(rows: DataFrame, path: str, column: str) -> str:
    """Write ``rows`` in place of all stored rows that share a value of ``column`` with one of them."""
    (rows.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    return path


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of a table that this module wrote, or None if there is none."""
    return spark.read.parquet(path).drop(BUCKETS, BUCKET) if path_exists(spark, path) else None
