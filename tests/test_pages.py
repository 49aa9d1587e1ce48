"""Crawled-page extraction on small pages written for these tests (made up)."""

from __future__ import annotations

import datetime as dt

from hiresignal.sources import pages as P

JOB_PAGE = """<html><head><script>var x = "<div class='jobDisplay'>fake</div>";</script></head>
<body><div class="header">Menu</div>
<div class="jobDisplay wide">
  <h1>Senior Go Engineer</h1>
  <p>Acme &amp; Co</p>
  <p>Berlin, Germany</p>
  <div class="desc">We use Python and good tools.<br>Remote friendly.</div>
</div>
<div class="jobDisplay">Second container</div></body></html>"""

LISTING = """<html><body>
<a href="/job_display/1/a">A</a><a href="board/job_display/2/b">B</a><a href="job_display/3/c">no slash</a>
<a href="https://www.board.example.org/job_display/1/a">A again</a>
<a href="/job_display/1/a">dup</a><a href="/about">About</a>
<script>document.write('<a href="/job_display/9/z">');</script>
</body></html>"""

SEARCH = """<html><body><form>
<label><input type="checkbox" name="category[]" value="12"> Software Development (42)</label>
<label><input type="checkbox" name="category[]" value=""> Empty value (3)</label>
<label><input type="checkbox" name="category[]" value="7"><span> Data </span> Science (5)</label>
<label><input type="checkbox" name="other" value="3"> Other (1)</label>
<label><input type="checkbox" name="category[]" value="99">""" + "x" * 120 + """</label>
</form></body></html>"""


def pages_df(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [
        (1, "https://www.board.example.org/job_display/5/senior-go", "7", 200, when, JOB_PAGE),
        (2, "https://www.board.example.org/jobs/search?category[]=7", "7", 200, when, LISTING),
        (3, "https://www.board.example.org/jobs/search", None, 200, when, SEARCH),
        (4, "https://www.board.example.org/job_display/6/none", "7", 200, when, "<p>no container</p>"),
        (5, "https://www.board.example.org/job_display/7/gone", "7", 404, when, JOB_PAGE),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, category string, status int, "
                                       "fetched_at timestamp_ntz, html string")


def test_job_page_rows(spark):
    rows = P.job_page_rows(pages_df(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.job_title, r.company, r.location) == ("Senior Go Engineer", "Acme & Co", "Berlin, Germany")
    assert r.technologies == "go,python"
    assert r.job_type == "Senior"


def test_job_links(spark):
    rows = sorted((r.page_id, r.job_url) for r in P.job_links(pages_df(spark)).collect())
    assert rows == [(2, "https://www.board.example.org/board/job_display/2/b"),
                    (2, "https://www.board.example.org/job_display/1/a")]


def test_categories(spark):
    rows = sorted((r.value, r.label) for r in P.categories(pages_df(spark)).collect())
    assert rows == [("12", "Software Development"), ("7", "DataScience")]
