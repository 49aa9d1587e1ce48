"""Search interest on one scale: fetches that overlap are brought together, though each has its own peak of 100."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresignal.sources.tables import read_table

# Stands for a reported 0, which is anything below half a point and has no logarithm.
BELOW_ONE = 0.5
LEVELS = "keyword string, country string, date date, level double, segment_start date, fetches long"


def distinct_spans(points: DataFrame) -> DataFrame:
    """Per keyword, country and set of dates that fetches cover: the dates, the mean log level of each, and how many fetches.

    Fetches over the same dates weigh on the common scale as their mean does, so a much fetched series
    shrinks to its different sets of dates, however often it was fetched.
    """
    usable = points.where("keyword is not null and country is not null and date is not null and search_frequency >= 0")
    fetch = ["keyword", "country", "fetched_at"]
    # A fetch has few points of a date, so nothing is gained by aggregating before the shuffle; it would take memory for every row.
    landed = usable.select(*fetch, F.struct(F.unix_date("date").alias("day"), "arrival", "search_frequency").alias("point"))
    series = landed.repartition(*fetch).groupBy(*fetch).agg(F.array_sort(F.collect_list("point")).alias("points"))
    # Points are in order of day and arrival: the last of each day counts.
    latest = F.filter("points", lambda point, i: ~F.get("points", i + 1)["day"].eqNullSafe(point["day"]))
    value = lambda point: F.when(point["search_frequency"] == 0, F.lit(BELOW_ONE)).otherwise(point["search_frequency"])
    series = series.select(*fetch, F.transform(latest, lambda point: F.struct(
        point["day"].alias("day"), F.log(value(point)).alias("log"))).alias("series"))
    days = F.col("series.day")
    span = F.struct(F.array_min(days), F.array_max(days), F.size(days), F.xxhash64(days))
    means = (series.select("keyword", "country", span.alias("span"), F.inline("series"))
             .groupBy("keyword", "country", "span", "day").agg(F.avg("log").alias("log"), F.count("*").alias("fetches")))
    whole = means.groupBy("keyword", "country", "span").agg(
        F.array_sort(F.collect_list(F.struct("day", "log"))).alias("series"), F.max("fetches").alias("fetches"))
    return whole.select("keyword", "country", F.col("series.day").alias("days"), F.col("series.log").alias("logs"), "fetches")


def common_levels(spans: pd.DataFrame) -> pd.DataFrame:
    """Least-squares level of every date of one keyword and country, with the scale of each fetch left free."""
    days = np.unique(np.concatenate(spans["days"].to_list()))
    normal, right = np.zeros((len(days), len(days))), np.zeros(len(days))
    fetches = np.zeros(len(days), np.int64)
    covered = []
    for span, logs, n in zip(spans["days"], spans["logs"], spans["fetches"]):
        at = np.searchsorted(days, span)
        normal[np.ix_(at, at)] -= n / len(at)
        normal[at, at] += n
        right[at] += n * (logs - logs.mean())
        fetches[at] += n
        covered.append(at)

    # Dates that share a fetch, directly or through others, take the label of the first of them.
    segment = np.arange(len(days))
    covered.sort(key=lambda at: at[0])
    changed = True
    while changed:
        changed = False
        for at in covered:
            first = segment[at].min()
            if (segment[at] != first).any():
                segment[at], changed = first, True

    level = np.zeros(len(days))
    for first in np.unique(segment):
        at = np.flatnonzero(segment == first)
        free = at[1:]  # levels are relative, so the first date's stays at 0
        level[free] = np.linalg.solve(normal[np.ix_(free, free)], right[free])
        level[at] = 100 * np.exp(level[at] - level[at].max())
    dates = days.astype("datetime64[D]")
    return pd.DataFrame({"keyword": spans["keyword"].iloc[0], "country": spans["country"].iloc[0], "date": dates.astype(object),
                         "level": level, "segment_start": dates[segment].astype(object), "fetches": fetches})


def rescaled(points: DataFrame) -> DataFrame:
    """One row per keyword, country and date; the highest level of each segment is 100.

    A segment is a run of fetches that share dates.  Levels of different segments can't be compared.  Points
    without keyword, country, date or frequency are left out.
    """
    return distinct_spans(points).groupBy("keyword", "country").applyInPandas(common_levels, LEVELS)


def search_interest_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long series of search interest per keyword and country, comparable over all dates that fetches connect."""
    return rescaled(read_table(spark, data_dir, "search_interest"))
