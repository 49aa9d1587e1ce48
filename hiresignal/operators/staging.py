"""Staging of intermediate tables that several branches of a plan reuse.

A silver table feeding six dimensions and three facts would otherwise be
recomputed (scans, de-duplication, joins) in every branch.  ``stage`` writes
it once as Parquet into the shared staging folder and reads it back, which
also cuts its lineage: a lost executor recomputes from the staged files, not
from the raw inputs.

The folder is ``spark.hiresignal.staging.dir`` when set, else a folder under
the cluster's ``spark.checkpoint.dir``.  A local-mode session with neither
uses one temporary folder per process; a cluster must name one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hiresignal.session import checkpoint_dir

STAGING_SETTING = "spark.hiresignal.staging.dir"
_local_fallback: dict[str, str] = {}


def staging_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(STAGING_SETTING, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return f"{shared.rstrip('/')}/hiresignal-staging"
    if spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _local_fallback:
            _local_fallback[app] = tempfile.mkdtemp(prefix="hiresignal-staging-")
        return _local_fallback[app]
    raise ValueError(f"set spark.checkpoint.dir or {STAGING_SETTING} to a folder that all executors share")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a scan of the written files."""
    spark = df.sparkSession
    path = f"{staging_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str, folder: str | None = None) -> Iterator[DataFrame]:
    """As ``stage``, for as long as the block runs: the files are removed after it, but kept if it fails."""
    spark = df.sparkSession
    path = f"{folder or staging_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
