"""End-to-end jobs: the warehouse build and the scheduled full refresh.

Both write into a warehouse folder.  The folder comes from the session
setting ``spark.hiresignal.warehouse.dir``; otherwise a ``hiresignal``
folder under the cluster's checkpoint folder (``spark.checkpoint.dir``) is
used.  Only a local-mode session without either setting falls back to a
temporary folder, one for each application.

Every load of a refresh leaves a row in the run log with the rows that it read
and added.  A load that fails does not stop the others, but the new warehouse
is only published if all its tables are complete; until then readers see the
one before.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import traceback
import uuid
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.plans import postings, remote, repos, salary, survey, trends
from hiresignal.plans.developer_activity import developer_facts
from hiresignal.plans.screening import stored_responses
from hiresignal.plans.warehouse import (
    ACTIVITY_COLUMNS, JOB_COLUMNS, SilverTables, Warehouse, build_warehouse, calendar_days, silver_from_raw)
from hiresignal.schemas import raw_schema
from hiresignal.session import AS_OF, checkpoint_dir
from hiresignal.sources.keyed import read_stored
from hiresignal.sources.sinks import VersionedTable
from hiresignal.sources.tables import read_table

WAREHOUSE_SETTING = "spark.hiresignal.warehouse.dir"
_local_roots: dict[str, str] = {}


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return f"{shared.rstrip('/')}/hiresignal"
    if spark.sparkContext.master.startswith("local"):
        return _local_roots.setdefault(spark.sparkContext.applicationId, tempfile.mkdtemp(prefix="hiresignal-"))
    raise RuntimeError(f"set {WAREHOUSE_SETTING} or spark.checkpoint.dir to a shared folder")


def job_store(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which a job on one input folder keeps its tables and progress, the same in every run."""
    return f"{warehouse_root(spark)}/{job}-{zlib.crc32(data_dir.encode()):08x}"


def _counts_of_written(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(path).groupBy().count()
             .selectExpr(f"'{name}' AS table_name", "count AS row_count")
             for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RunLog:
    """Runs loads and records what each read and added."""

    def __init__(self, spark: SparkSession):
        self.spark, self.runs = spark, []

    def run(self, name: str, source: Callable[[], DataFrame], table: str, load: Callable[[], object]) -> bool:
        """Run ``load``, which reads ``source`` and adds rows to the stored ``table``; tells whether it succeeded.

        Rows are counted from the files' footers where that is possible, so a count reads little.
        """
        started, error, before, after, read = dt.datetime.now(dt.timezone.utc), None, 0, 0, None
        size = lambda: 0 if (rows := read_stored(self.spark, table)) is None else rows.count()
        try:
            read, before = source().count(), size()
            load()
            after = size()
        except Exception:
            error, after = traceback.format_exc(), before
        ended = dt.datetime.now(dt.timezone.utc)
        self.runs.append({
            "id": uuid.uuid4().int >> 65, "script_name": name, "input_lines": read, "output_lines": after - before,
            "start_datetime": started, "end_datetime": ended, "execution_time_seconds": (ended - started).total_seconds(),
            "status": "ERROR" if error else "SUCCESS", "error_message": error, "output_destination": table, "created_at": ended})
        return error is None

    def rows(self) -> DataFrame:
        schema = raw_schema("run_log")
        naive = lambda value: value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value
        return self.spark.createDataFrame([tuple(naive(run.get(name)) for name in schema.names) for run in self.runs], schema)


def write_warehouse(wh: Warehouse, lookup: DataFrame, warehouse_dir: str, log: RunLog | None = None) -> dict[str, str]:
    """Write all warehouse tables as the next version of the warehouse and publish them together; returns their paths.

    Facts are partitioned by year and month.  The survey's developer counts are part of the activity fact, and their
    dates of the calendar.
    """
    log = log or RunLog(wh.spark)
    versions = VersionedTable(wh.spark, f"{warehouse_dir}/gold")
    target = versions.next_path()
    path = lambda name: f"{target}/{name}"
    wh.prepare_dimensions()
    dimensions = {name: getattr(wh, name) for name in ("dim_country", "dim_company", "dim_technology", "dim_data_source", "dim_job_role")}
    survey_dates = wh.silver.survey.select(F.make_date("survey_year", F.lit(1), F.lit(1)).alias("date_key")).distinct()
    missing = survey_dates.join(wh.dim_calendar, "date_key", "left_anti").where("date_key is not null")
    dimensions["dim_calendar"] = wh.dim_calendar.unionByName(calendar_days(missing))
    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        list(pool.map(lambda name: dimensions[name].write.parquet(path(name)), dimensions))

    def append(name: str, rows: Callable[[], DataFrame]) -> None:
        dated = rows().withColumns({"year": F.year("date_key"), "month": F.month("date_key")})
        dated.hint("rebalance", F.col("year"), F.col("month")).write.mode("append").partitionBy("year", "month").parquet(path(name))

    activity, jobs, links = "analysis_tech_activity", "analysis_job_details", "bridge_job_technologies"
    done = [
        log.run("fact_search_activity", lambda: wh.silver.trends, path(activity),
                lambda: append(activity, lambda: wh.search_activity.select(*ACTIVITY_COLUMNS))),
        log.run("fact_repo_activity", lambda: wh.silver.repos, path(activity),
                lambda: append(activity, lambda: wh.repo_activity.select(*ACTIVITY_COLUMNS))),
        log.run("fact_developer_activity", lambda: wh.silver.survey, path(activity),
                lambda: append(activity, lambda: developer_facts(wh, lookup))),
        log.run("fact_job_details", lambda: wh.silver.postings, path(jobs),
                lambda: append(jobs, lambda: wh.job_details.select(*JOB_COLUMNS))),
        log.run("bridge_job_technology", lambda: wh.job_details, path(links),
                lambda: wh.bridge.select("id_job", "id_technology", "is_primary").write.parquet(path(links))),
        log.run("job_count_activity", lambda: wh.job_details, path(activity),
                lambda: append(activity, lambda: wh.job_count_activity.select(*ACTIVITY_COLUMNS))),
    ]
    if all(done):
        versions.publish(target)
    return {name: path(name) for name in (*sorted(dimensions), activity, jobs, links)}


def current_warehouse(spark: SparkSession, warehouse_dir: str) -> str | None:
    """The folder of the newest complete warehouse, one table in each folder below it."""
    return VersionedTable(spark, f"{warehouse_dir}/gold").current_path()


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the warehouse from the silver tables; returns table row counts."""
    root = f"{warehouse_root(spark)}/build-{uuid.uuid4().hex[:12]}"
    warehouse = build_warehouse(spark, silver_from_raw(spark, data_dir))
    return _counts_of_written(spark, write_warehouse(warehouse, read_table(spark, data_dir, "country_lookup"), root))


SILVER_TABLES = {"trends": trends.COLUMNS, "salary": salary.HISTORY_COLUMNS, "repos": repos.SILVER_COLUMNS,
                 "survey": survey.SILVER_COLUMNS, "postings": postings.SILVER_COLUMNS}


def read_silver(spark: SparkSession, warehouse_dir: str) -> SilverTables:
    """The stored silver tables."""
    def stored(name: str, columns: list[str]) -> DataFrame:
        rows = read_stored(spark, f"{warehouse_dir}/silver/{name}")
        if rows is None:
            raise RuntimeError(f"silver table {name} has not been loaded")
        return rows.select(*columns)

    return SilverTables(**{name: stored(name, columns) for name, columns in SILVER_TABLES.items()})


def run_full_refresh(spark: SparkSession, data_dir: str, warehouse_dir: str,
                     as_of: dt.datetime = AS_OF) -> tuple[dict[str, str], DataFrame]:
    """Land every source, run every silver load, then rebuild the warehouse.

    Returns the paths of the warehouse tables and this run's rows of the run log.  Loads that write different tables
    run at the same time.  A second run over the same input changes nothing but the run log.
    """
    from hiresignal.plans.listings import run_postings_from_pages

    log = RunLog(spark)
    raw = lambda name: lambda: read_table(spark, data_dir, name)
    sent = lambda source: lambda: raw("api_responses")().where(F.col("source") == source)
    silver = lambda name: f"{warehouse_dir}/silver/{name}"
    responses = stored_responses(spark, data_dir, warehouse_dir)

    def load_postings() -> None:
        log.run("postings_load", raw("job_postings"), silver("postings"),
                lambda: postings.run_postings_load(spark, data_dir, warehouse_dir, as_of))
        log.run("postings_from_pages_load", raw("job_pages"), silver("postings"),
                lambda: run_postings_from_pages(spark, data_dir, warehouse_dir, as_of))

    tasks = [load_postings] + [lambda arguments=arguments: log.run(*arguments) for arguments in (
        ("trends_load", raw("search_interest"), silver("trends"),
         lambda: trends.run_trends_load(spark, data_dir, warehouse_dir, as_of)),
        ("survey_load", raw("survey_responses"), silver("survey"),
         lambda: survey.run_survey_load(spark, data_dir, warehouse_dir, as_of)),
        ("salary_history_load", sent("salary_history"), silver("salary"),
         lambda: salary.run_salary_history_load(spark, responses, warehouse_dir, as_of)),
        ("salary_histogram_load", sent("salary_histogram"), silver("salary_histogram"),
         lambda: salary.run_salary_histogram_load(spark, responses, warehouse_dir, as_of)),
        ("repo_search_load", sent("repo_search"), silver("repos"),
         lambda: repos.run_repo_search_load(spark, responses, warehouse_dir, as_of)),
        ("remote_jobs_load", sent("remote_jobs"), silver("remote"),
         lambda: remote.run_remote_jobs_load(spark, responses, warehouse_dir, as_of)))]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        list(pool.map(lambda task: task(), tasks))
    written = {}
    try:
        written = write_warehouse(build_warehouse(spark, read_silver(spark, warehouse_dir), as_of),
                                  read_table(spark, data_dir, "country_lookup"), warehouse_dir, log)
    finally:
        log.rows().write.mode("append").parquet(f"{warehouse_dir}/run_log")
    return written, log.rows()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh into a new folder; returns the row counts of the warehouse tables."""
    written, _ = run_full_refresh(spark, data_dir, f"{warehouse_root(spark)}/refresh-{uuid.uuid4().hex[:12]}")
    return _counts_of_written(spark, written)


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every load of a refresh into a new folder read and added."""
    _, log = run_full_refresh(spark, data_dir, f"{warehouse_root(spark)}/refresh-{uuid.uuid4().hex[:12]}")
    return log.select("script_name", "status", "input_lines", "output_lines",
                      *(F.col(name).cast("timestamp_ntz").alias(name) for name in ("start_datetime", "end_datetime")))
