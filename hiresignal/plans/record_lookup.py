"""Whole records by id, from copies of the served tables that are laid out for it.

Each copy is dealt into files by ranges of the id and sorted by it, and its files hold a Bloom filter of their ids.  So
a lookup opens one file, and reads only the pages that can hold the id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.plans.pipeline import job_store
from hiresignal.plans.remote import remote_jobs_load
from hiresignal.plans.warehouse import JOB_COLUMNS, warehouse_from_raw
from hiresignal.sources.sinks import VersionedTable

# The served tables and the column that holds their ids.
IDS = {"trends": "id", "salary": "id", "repos": "id", "survey": "id", "postings": "id", "remote": "job_id",
       "tech_activity": "id_activity", "job_details": "id_job"}


def store_records(rows: DataFrame, name: str, folder: str) -> str:
    """Write a table's copy for lookups as its next version and return its path."""
    key = IDS[name]
    versions = VersionedTable(rows.sparkSession, f"{folder}/{name}")
    path = versions.next_path()
    (rows.repartitionByRange(key).sortWithinPartitions(key).write.option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))
    return path


def lookup_record(spark: SparkSession, folder: str, name: str, record_id: int | str) -> DataFrame:
    """The record of a served table with this id, with all its columns; no row if there is none."""
    stored = VersionedTable(spark, f"{folder}/{name}").read()
    if stored is None:
        raise ValueError(f"no copy of {name} for lookups in {folder}")
    return stored.where(F.col(IDS[name]) == F.lit(record_id).cast(stored.schema[IDS[name]].dataType))


def store_all_records(spark: SparkSession, data_dir: str, folder: str) -> dict[str, str]:
    """Build every served table from the raw inputs and store its copy; returns their paths."""
    warehouse = warehouse_from_raw(spark, data_dir).prepare_dimensions()
    silver = warehouse.silver
    tables = {"trends": silver.trends, "salary": silver.salary, "repos": silver.repos, "survey": silver.survey,
              "postings": silver.postings, "remote": remote_jobs_load(spark, data_dir), "tech_activity": warehouse.activity(),
              "job_details": warehouse.job_details.select(*JOB_COLUMNS)}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(zip(tables, pool.map(lambda name: store_records(tables[name], name, folder), tables)))


def record_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a lookup returns for every id of every served table: the table, the id and the whole record as JSON."""
    stored = store_all_records(spark, data_dir, job_store(spark, "record-lookup", data_dir))
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(path).select(
            F.lit(name).alias("table_name"), F.col(IDS[name]).cast("string").alias("id"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")) for name, path in stored.items()))
