"""Screening of landed API responses: as a query, and as the job that stores them for all decoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.operators.staging import staged
from hiresignal.sources import responses as R
from hiresignal.sources.keyed import KeyedTable
from hiresignal.sources.tables import read_table


def response_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every landed response with the first applicable reason."""
    return R.screening_result(read_table(spark, data_dir, "api_responses"))


def store_responses(spark: SparkSession, landed: DataFrame, warehouse_dir: str) -> DataFrame:
    """Screen responses that are new, store them with their parsed body, and return all that are stored.

    Rejected ones also go to the quarantine table.  Both tables are keyed on response_id, so a response is parsed
    once, whatever is run again.  Only rejected responses keep their text; of the others the parsed body remains.
    """
    table = KeyedTable(spark, f"{warehouse_dir}/bronze/responses", ["response_id"])
    screened = R.screen(table.unseen(landed)).withColumn("body", F.when(F.col("reject_reason").isNotNull(), F.col("body")))
    with staged(screened, "screened-responses") as rows:
        # In this order, a job stopped between the two quarantines the rest when it is run again.
        KeyedTable(spark, f"{warehouse_dir}/quarantine/responses", ["response_id"]).insert_new(R.rejected(rows))
        table.insert_new(rows)
    return table.read()


def stored_responses(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """All landed responses, screened and parsed, from the warehouse; those that it lacks are added first."""
    return store_responses(spark, read_table(spark, data_dir, "api_responses"), warehouse_dir)


# Screening in DuckDB SQL: every api_responses row with its reject_reason.
SCREENED_RESPONSES_SQL = """
SELECT *,
  CASE WHEN status <> 200 THEN 'status'
       WHEN contains(lower(content_type), 'html') THEN 'html'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
       WHEN json_type(CASE WHEN json_valid(body) THEN body END) NOT IN ('OBJECT', 'ARRAY') THEN 'bad_json'
       WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
            AND json_exists(CASE WHEN json_valid(body) THEN body END, '$.exception') THEN 'exception'
       WHEN source = 'salary_history' AND NOT contains(coalesce(json_extract_string(
            CASE WHEN json_valid(body) THEN body END, '$.__CLASS__'), ''), 'HistoricalSalary') THEN 'wrong_class'
       WHEN source = 'salary_histogram' AND NOT contains(coalesce(json_extract_string(
            CASE WHEN json_valid(body) THEN body END, '$.__CLASS__'), ''), 'SalaryHistogram') THEN 'wrong_class'
  END AS reject_reason
FROM api_responses
"""

# The screening query in DuckDB SQL over the raw api_responses table.
RESPONSE_SCREENING_SQL = f"""
SELECT response_id, source, reject_reason FROM ({SCREENED_RESPONSES_SQL}) screened
"""
