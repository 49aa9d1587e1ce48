"""Reports over the job run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresignal.sources.tables import read_table

RECENT_RUNS = 100


def run_log_stats_of(runs: DataFrame) -> DataFrame:
    """Per script and overall (script_name NULL): finished runs and their figures."""
    finished = runs.where(F.col("status") != "RUNNING")
    aggs = [
        F.count(F.lit(1)).alias("total_executions"),
        F.count_if(F.col("status") == "SUCCESS").alias("successful_executions"),
        F.count_if(F.col("status") == "ERROR").alias("failed_executions"),
        F.avg("execution_time_seconds").alias("avg_execution_time"),
        F.sum("input_lines").alias("total_input_lines"),
        F.sum("output_lines").alias("total_output_lines"),
        F.avg("input_lines").alias("avg_input_lines"),
        F.avg("output_lines").alias("avg_output_lines"),
    ]
    # One rollup pass gives both the per-script rows and the overall row.
    rolled = finished.rollup("script_name").agg(*aggs, F.grouping("script_name").alias("_g"))
    return rolled.where((F.col("_g") == 1) | F.col("script_name").isNotNull()).drop("_g")


def run_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished-run statistics per script and for all scripts together."""
    return run_log_stats_of(read_table(spark, data_dir, "run_log"))


def run_log_recent_of(runs: DataFrame, n: int = RECENT_RUNS) -> DataFrame:
    """The newest ``n`` runs of each script, and overall under scope 'all'."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    cols = ["id", "status", "start_datetime", "end_datetime", "execution_time_seconds", "error_message"]
    per_script = runs.select(F.col("script_name").alias("scope"), "created_at", *cols)
    ranked = per_script.withColumn("rank", F.row_number().over(Window.partitionBy("scope").orderBy(*order)))
    scripts = ranked.where(F.col("rank") <= n)
    overall = runs.orderBy(*order).limit(n).select(F.lit("all").alias("scope"), "created_at", *cols)
    overall = overall.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    out = scripts.unionByName(overall)
    return out.select("scope", "id", F.col("rank").cast("int").alias("rank"), *cols[1:])


def run_log_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 100 runs per script and overall, with the logged fields."""
    return run_log_recent_of(read_table(spark, data_dir, "run_log"))


# The same reports in DuckDB SQL over the raw run_log table.
RUN_LOG_STATS_SQL = """
SELECT script_name,
       count(*) AS total_executions,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful_executions,
       count(*) FILTER (WHERE status = 'ERROR') AS failed_executions,
       avg(execution_time_seconds) AS avg_execution_time,
       sum(input_lines) AS total_input_lines,
       sum(output_lines) AS total_output_lines,
       avg(input_lines) AS avg_input_lines,
       avg(output_lines) AS avg_output_lines
FROM run_log
WHERE status <> 'RUNNING'
GROUP BY GROUPING SETS ((script_name), ())
"""

RUN_LOG_RECENT_SQL = """
WITH ranked AS (
  SELECT script_name AS scope, id, status, start_datetime, end_datetime, execution_time_seconds,
         error_message,
         row_number() OVER (PARTITION BY script_name ORDER BY created_at DESC, id DESC) AS rank
  FROM run_log
  UNION ALL
  SELECT 'all' AS scope, id, status, start_datetime, end_datetime, execution_time_seconds,
         error_message,
         row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank
  FROM run_log
)
SELECT scope, id, CAST(rank AS INTEGER) AS rank, status, start_datetime, end_datetime,
       execution_time_seconds, error_message
FROM ranked WHERE rank <= 100
"""
