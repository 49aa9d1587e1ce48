"""Decoding of wide search-interest frames (one column per keyword)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_search_frames(frames: DataFrame) -> DataFrame:
    """Long rows (keyword, country, date, search_frequency, isPartial), one for each cell of each frame.

    Cells without a frequency stay, so a later load can tell a gap from a day that was never fetched.
    """
    days = frames.select("country", "keywords", F.inline("points"))
    cells = F.arrays_zip(F.col("keywords").alias("keyword"), F.col("frequencies").alias("search_frequency"))
    return days.select("country", "date", "isPartial", F.inline(cells)).select(
        "keyword", "country", "date", "search_frequency", "isPartial")
