"""Cleaning and scoring rules for code repositories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiresignal.functions.common import col_, ntz_literal, strip

DEFAULT_CREATED = dt.datetime(2008, 1, 1)


def clean_repo_name(name: str | Column) -> Column:
    """Stripped, lower-cased, only Unicode letters, digits, '_', '-' and '.'."""
    return F.coalesce(
        F.regexp_replace(F.lower(strip(name)), r"[^\p{L}\p{Nd}_.-]", ""), F.lit("unknown"))


def clean_technology(tech: str | Column) -> Column:
    return F.coalesce(F.lower(strip(tech)), F.lit("unknown"))


def coerce_count(c: str | Column) -> Column:
    """NULL or negative -> 0, as int."""
    return F.greatest(F.coalesce(col_(c).cast("bigint"), F.lit(0)), F.lit(0)).cast("int")


def parse_created(created_at: str | Column) -> Column:
    """ISO-8601 UTC text to a naive UTC timestamp; 2008-01-01 when unparseable."""
    c = col_(created_at)
    # A 'Z' suffix is parsed as a wall-clock time (already UTC); parsing and
    # the cast back use the same session zone, so the wall clock is kept.
    wall_clock = F.coalesce(*[
        F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
        for fmt in ("yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
                    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd")])
    # Other offsets name an instant: its session-zone wall clock moved to UTC.
    with_offset = F.convert_timezone(
        None, F.lit("UTC"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).cast("timestamp_ntz"))
    return F.coalesce(wall_clock, with_offset, ntz_literal(DEFAULT_CREATED))


def days_since(created: Column, as_of: dt.datetime) -> Column:
    """Whole days elapsed from ``created`` to ``as_of``, at least 0."""
    days = F.timestamp_diff("DAY", created, ntz_literal(as_of))
    return F.greatest(days, F.lit(0)).cast("int")


def popularity(stars: Column, forks: Column, watchers: Column) -> Column:
    """stars + 2 * forks + 0.5 * watchers, exact to cents."""
    return (stars.cast("decimal(15,2)") + forks.cast("decimal(15,2)") * 2
            + watchers.cast("decimal(15,2)") * F.lit(0.5).cast("decimal(3,2)")).cast("decimal(15,2)")


def activity(popularity_score: Column, days: Column) -> Column:
    """max(0, popularity - 0.05 * max(0, days - 365))."""
    decay = F.greatest(days - 365, F.lit(0)).cast("decimal(15,2)") * F.lit(0.05).cast("decimal(3,2)")
    return F.greatest(popularity_score - decay, F.lit(0).cast("decimal(15,2)")).cast("decimal(15,2)")


def activity_level(activity_score: Column) -> Column:
    return F.when(activity_score <= 100, "low").when(activity_score <= 1000, "medium").otherwise("high")


def repo_quality(days: Column, popularity_score: Column, name_cleaned: Column) -> Column:
    """100 - 10*[older than 3650 days] - 20*[no popularity] - 15*[test/tmp/temp name]."""
    score = (F.lit(100)
             - (days > 3650).cast("int") * 10
             - (popularity_score == 0).cast("int") * 20
             - name_cleaned.rlike("test|tmp|temp").cast("int") * 15)
    return score.cast("int")
