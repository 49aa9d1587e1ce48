"""Row filters: sparse-row removal and parameter-driven filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresignal.functions.common import ntz_literal


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_sparse_rows(df: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """Keep a row when its share of missing values is strictly below ``threshold``.

    Missing means NULL, or NaN for floating-point columns.
    """
    missing = sum(_missing(df, c).cast("int") for c in columns)
    return df.where(missing / F.lit(len(columns)) < F.lit(threshold))


def _bound(value: Any) -> Column:
    """A literal to compare with; times are taken as written, whatever the session's time zone."""
    return ntz_literal(value) if isinstance(value, dt.datetime) else F.lit(value)


def filter_by_params(df: DataFrame, spec: dict[str, tuple[str, Any]]) -> DataFrame:
    """AND together optional filters; parameters set to None are skipped.

    ``spec`` maps a column to (operator, value).  Operators: 'exact',
    'iexact' (case-insensitive equality), 'icontains' (case-insensitive
    substring), 'gte', 'lte', 'range' (inclusive pair), 'in', 'isnull',
    'year', 'month'.  Text parameters are lower-cased once on the driver, so
    only the column side is folded per row.
    """
    cond: Column | None = None
    for column, (op, value) in spec.items():
        if value is None:
            continue
        c = F.col(column)
        if op == "exact":
            part = c == F.lit(value)
        elif op == "iexact":
            part = F.lower(c) == F.lit(str(value).lower())
        elif op == "icontains":
            part = F.lower(c).contains(str(value).lower())
        elif op == "gte":
            part = c >= _bound(value)
        elif op == "lte":
            part = c <= _bound(value)
        elif op == "range":
            lo, hi = value
            if lo is None and hi is None:
                continue
            part = F.lit(True)
            if lo is not None:
                part = part & (c >= _bound(lo))
            if hi is not None:
                part = part & (c <= _bound(hi))
        elif op == "in":
            part = c.isin(list(value))
        elif op == "isnull":
            part = c.isNull() if value else c.isNotNull()
        elif op == "year":
            part = F.year(c) == F.lit(value)
        elif op == "month":
            part = F.month(c) == F.lit(value)
        else:
            raise ValueError(f"unknown filter operator {op!r}")
        part = F.coalesce(part, F.lit(False))
        cond = part if cond is None else (cond & part)
    return df if cond is None else df.where(cond)
