"""Keep-first / keep-last de-duplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
          T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, _FIXED)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], latest: bool) -> DataFrame:
    payload_cols = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    if len(order) == 1 and isinstance(order[0], str):
        order_col = F.col(order[0])
        order_fixed = _fixed_width(df.schema[order[0]].dataType)
    else:
        order_col = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
        order_fixed = False
    if order_fixed and all(_fixed_width(df.schema[c].dataType) for c in payload_cols):
        # Fixed-width buffers let Spark use a hash aggregate; the order is a
        # total order, so every column comes from the same winning row.
        aggs = [pick(F.col(c), order_col).alias(c) for c in payload_cols]
        return df.groupBy(*keys).agg(*aggs).select(*df.columns)
    payload = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*keys).agg(pick(payload, order_col).alias("_row"))
    return picked.select("_row.*")


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    A grouped aggregate with ``max_by`` rather than a ranking window: the
    partial aggregate collapses each key inside every map task, so a key
    holding a third of the input never reaches one task whole.  ``order``
    must break all ties (rows equal in it must be copies) for the result to
    be deterministic.
    """
    return _pick(df, keys, order, latest=True)


def keep_earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    return _pick(df, keys, order, latest=False)
