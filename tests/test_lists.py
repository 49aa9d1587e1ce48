"""Filters of the paged lists, each against the same condition over the stored rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hiresignal.plans import gold_reports, postings, remote, repos, survey
from hiresignal.plans import salary
from hiresignal.plans.warehouse import warehouse_from_raw

NO_DEFAULTS = {
    "salary": {"country_code": None, "salary": None},
    "repos": {"technology": None, "activity_level": None, "min_stars": None},
    "survey": {"years": None, "language": None, "salary": None},
    "postings": {"country_code": None, "technology": None, "tech_count": None, "min_quality": None},
    "remote": {"has_salary": None, "salary_min": None},
}
NOON = dt.datetime(2020, 1, 1, 12)


def test_warehouse_list_filters(spark, small_dir):
    wh = warehouse_from_raw(spark, small_dir)
    rows = gold_reports.list_tech_activity_of(wh, technology_type=None, year=2024, dates=(dt.date(2024, 3, 1), dt.date(2024, 3, 31)),
                                              source="TRENDS", min_search_volume=50).collect()
    assert rows and all(r.date_key.month == 3 and r.source_name == "trends_silver" and r.search_volume >= 50 for r in rows)
    jobs = gold_reports.list_job_details_of(wh, job_title=None, seniority=None, country="de", role_type="Developer").collect()
    assert jobs and all(r.role_type == "developer" for r in jobs) and len({r.country_name for r in jobs}) == 1
