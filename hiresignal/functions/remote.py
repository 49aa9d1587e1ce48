"""Standardization rules for remote-job listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import col_, first_contained, map_lookup, strip

_LEVELS = [("senior", "Senior"), ("junior", "Junior"), ("mid", "Mid-level"), ("entry", "Entry-level")]
_TYPES = [("full", "Full-time"), ("part", "Part-time"), ("contract", "Contract"),
          ("freelance", "Freelance")]


def country_from_geo(location: str | Column) -> Column:
    """Lower-case country code of a feed location.

    Stripped and lower-cased; empty, NULL or 'unknown' give 'unknown'; then
    an exact name, then the first name found as a substring.
    """
    loc = F.lower(strip(location))
    exact = map_lookup(dict(rules.REMOTE_COUNTRY_NAMES), loc)
    by_substring = first_contained(loc, rules.REMOTE_COUNTRY_NAMES, F.lit("unknown"))
    return (F.when(loc.isNull() | (loc == "") | (loc == "unknown"), "unknown")
            .otherwise(F.coalesce(exact, by_substring)))


def standard_level(level: str | Column) -> Column:
    return first_contained(F.lower(col_(level)), _LEVELS, "Not specified")


def standard_type(job_type: str | Column) -> Column:
    return first_contained(F.lower(col_(job_type)), _TYPES, "Not specified")


def space_trim(c: str | Column) -> Column:
    """Remove leading and trailing space characters only."""
    return F.btrim(col_(c), F.lit(" "))


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """Mean of the bounds, only when both are set."""
    return F.when(lo.isNotNull() & hi.isNotNull(), ((lo + hi) / 2).cast("decimal(15,2)"))


def _whole_units(x: Column) -> Column:
    return F.format_number(F.bround(x, 0), 0)


def salary_text(lo: Column, hi: Column, avg: Column, currency: Column) -> Column:
    """'EUR 50,000 - 70,000', 'EUR 60,000 (avg)' or 'Not specified'."""
    cur = F.coalesce(F.nullif(currency, F.lit("")), F.lit("USD"))
    both = lo.isNotNull() & hi.isNotNull() & (lo != 0) & (hi != 0)
    has_avg = avg.isNotNull() & (avg != 0)
    return (F.when(both, F.concat(cur, F.lit(" "), _whole_units(lo), F.lit(" - "), _whole_units(hi)))
            .when(has_avg, F.concat(cur, F.lit(" "), _whole_units(avg), F.lit(" (avg)")))
            .otherwise("Not specified"))


def not_specified_if_blank(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), "Not specified").otherwise(c)
