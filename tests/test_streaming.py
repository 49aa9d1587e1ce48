"""Streaming loads equal the batch loads, whatever the batch boundaries and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hiresignal.plans import remote, trends
from hiresignal.sources import responses as R
from hiresignal.sources.tables import read_table
from hiresignal.streaming import jobs


def split_into_files(spark, folder, name, out_root, parts, order_col):
    """Land one table as several files, newest rows first, to force cross-batch merges."""
    df = read_table(spark, folder, name)
    hashable = [c for c, t in df.dtypes if not t.startswith("map")]
    bucket = F.pmod(F.xxhash64(*hashable), F.lit(parts))
    target = os.path.join(out_root, name)
    for i in range(parts):
        (df.where(bucket == i).orderBy(F.col(order_col).desc()).coalesce(1)
         .write.mode("append").parquet(target))
    return out_root


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_trends_stream_equals_batch(spark, odd_dir, scratch_dir):
    landed = split_into_files(spark, odd_dir, "search_interest", f"{scratch_dir}/landed", 3, "arrival")
    store = f"{scratch_dir}/store"
    streamed = jobs.run_trends_stream_upsert(spark, landed, store, files_per_batch=1)
    cols = ["keyword", "country_code", "date", "search_frequency", "id"]
    expected = rows(trends.trends_load(spark, odd_dir), cols)
    assert rows(streamed, cols) == expected
    # A restart with nothing new changes nothing.
    again = jobs.run_trends_stream_upsert(spark, landed, store, files_per_batch=1)
    assert rows(again, cols) == expected


def test_remote_stream_equals_batch(spark, odd_dir, scratch_dir):
    landed = split_into_files(spark, odd_dir, "api_responses", f"{scratch_dir}/landed", 3, "fetched_at")
    streamed = jobs.run_remote_jobs_stream_upsert(spark, landed, f"{scratch_dir}/store", files_per_batch=1)
    cols = jobs.REMOTE_COLUMNS
    assert rows(streamed, cols) == rows(remote.remote_jobs_load(spark, odd_dir), cols)


def test_screen_stream_equals_batch(spark, odd_dir, scratch_dir):
    landed = split_into_files(spark, odd_dir, "api_responses", f"{scratch_dir}/landed", 2, "fetched_at")
    store = f"{scratch_dir}/store"
    streamed = jobs.run_responses_stream_screen(spark, landed, store, files_per_batch=1)
    cols = ["response_id", "source", "reject_reason"]
    expected = rows(R.screening_result(read_table(spark, odd_dir, "api_responses")), cols)
    assert rows(streamed, cols) == expected
    again = jobs.run_responses_stream_screen(spark, landed, store, files_per_batch=1)
    assert rows(again, cols) == expected
