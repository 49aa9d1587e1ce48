"""Declared schemas of the raw inputs and of the silver tables.

Inputs are read with these schemas rather than inferred ones, so a drifting
file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

RAW_TABLES: dict[str, str] = {
    "search_interest": (
        "keyword string, country string, date date, search_frequency bigint, "
        "isPartial boolean, fetched_at timestamp_ntz, arrival bigint"),
    "api_responses": (
        "response_id bigint, source string, request map<string,string>, status int, "
        "content_type string, body string, fetched_at timestamp_ntz"),
    "job_pages": (
        "page_id bigint, url string, category string, status int, "
        "fetched_at timestamp_ntz, html string"),
    "job_postings": (
        "arrival bigint, job_title string, company string, location string, "
        "technologies string, job_type string, url string, category string, "
        "scraped_at timestamp_ntz"),
    "survey_responses": (
        "survey_year int, country string, age string, developer_type string, "
        "education_level string, languages_worked string, languages_want string, "
        "databases_worked string, platforms_worked string, webframes_worked string, "
        "tools_tech_worked string, main_branch string, salary_usd double, "
        "collected_at timestamp_ntz"),
    "survey_records": (
        "record_id bigint, survey_year int, file string, record_no int, record string, "
        "landed_at timestamp_ntz"),
    "search_frames": (
        "frame_id bigint, country string, fetched_at timestamp_ntz, keywords array<string>, "
        "points array<struct<date: date, frequencies: array<bigint>, isPartial: boolean>>"),
    "run_log": (
        "id bigint, script_name string, input_lines bigint, output_lines bigint, "
        "start_datetime timestamp_ntz, end_datetime timestamp_ntz, "
        "execution_time_seconds double, status string, error_message string, "
        "input_source string, output_destination string, additional_info string, "
        "created_at timestamp_ntz"),
    "country_lookup": (
        "alpha_2 string, alpha_3 string, name string, official_name string, "
        "common_name string"),
}


def raw_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(RAW_TABLES[name])


SILVER_TRENDS = (
    "id bigint, date date, keyword string, country_code string, search_frequency int, "
    "processed_at timestamp_ntz, data_quality_score int")
SILVER_SALARY = (
    "id bigint, date date, job_title string, country_code string, "
    "average_salary decimal(15,2), processed_at timestamp_ntz, data_quality_score int")
SILVER_HISTOGRAM = (
    "id bigint, date date, job_title string, country_code string, salary_range string, "
    "job_count bigint, processed_at timestamp_ntz, data_quality_score int")
