"""Small column helpers shared by every source."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space; Spark's trim only spaces.
_LEADING_WS = r"(?U)^\s+"
_TRAILING_WS = r"(?U)\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once, however many later expressions use it.

    Spark copies a column's expression into all places that use the column, filters on it even below a ``distinct``,
    but not the output of a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.regexp_replace(col_(c), _LEADING_WS, ""), _TRAILING_WS, "")


def strip_or_unknown(c: str | Column) -> Column:
    return F.coalesce(strip(c), F.lit("unknown"))


def nan_text_to_null(c: str | Column) -> Column:
    """The text 'nan' in any case becomes NULL."""
    c = col_(c)
    return F.when(F.lower(c) == "nan", F.lit(None).cast("string")).otherwise(c)


def map_lookup(mapping: dict[str, str], key: Column) -> Column:
    """Exact lookup in a literal map; NULL when the key is absent or NULL."""
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*entries), key)


def first_contained(text: Column, rules: Sequence[tuple[str, str]], default) -> Column:
    """Label of the first rule whose needle is a substring of ``text``."""
    expr = None
    for needle, label in rules:
        cond = text.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def last_regex_match(text: Column, rules: Sequence[tuple[str, str]], default: Column) -> Column:
    """Label of the LAST rule whose case-insensitive regex finds a match."""
    expr = None
    for pattern, label in reversed(rules):
        cond = text.rlike("(?i)" + pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(default)


def half_even_mean(values: Column, scale: int = 2) -> Column:
    """Exact mean rounded half-even to ``scale`` places, as double.

    Integers and decimals are averaged as decimals so the tie rule sees the
    exact mean rather than a binary approximation.
    """
    exact = F.avg(values.cast("decimal(30,4)"))
    return F.bround(exact, scale).cast("double")


def round_half_even(c: Column, scale: int = 2) -> Column:
    return F.bround(c, scale).cast("double")


def null_if_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(None)).otherwise(c)


def stable_id(*cols: str | Column) -> Column:
    """A bigint derived from the key columns, stable across reruns.

    Each key part contributes a NULL flag and its value, so NULL and every
    spelling of a value hash differently.
    """
    parts: list[Column] = []
    for c in cols:
        c = col_(c)
        parts += [c.isNull(), F.coalesce(c.cast("string"), F.lit(""))]
    return F.xxhash64(*parts)


def quality_label(score: Column) -> Column:
    return (F.when(score >= 80, "high").when(score >= 60, "medium").otherwise("low"))


def popularity_label(freq: Column) -> Column:
    return (F.when(freq >= 80, "viral").when(freq >= 50, "high").when(freq >= 20, "medium")
            .when(freq > 0, "low").otherwise("minimal"))


def lit_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def empty_counts() -> Column:
    return F.create_map().cast("map<string,bigint>")


def empty_pairs() -> Column:
    return F.array().cast("array<struct<value:string,n:bigint>>")


def parse_period(text: Column) -> Column:
    """A date from 'yyyy-MM-dd' or 'yyyy-MM' text (first of the month); else NULL."""
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyy-MM"))


def date_parts(d: Column) -> dict[str, Column]:
    """Year, month and day of a date and its 'yyyy', 'yyyy-MM', 'yyyy-MM-dd' period labels."""
    return {
        "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d),
        "period_year": F.date_format(d, "yyyy"), "period_month": F.date_format(d, "yyyy-MM"),
        "period_day": F.date_format(d, "yyyy-MM-dd"),
    }


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal that does not depend on any time-zone setting."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
