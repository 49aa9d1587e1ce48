"""Cleaning and scoring rules for developer-survey answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import col_, last_regex_match, map_lookup, strip

STACK_FIELDS = ["languages_worked", "databases_worked", "platforms_worked",
                "webframes_worked", "tools_tech_worked"]

SALARY_MIN_VALID = 1_000
SALARY_MAX_VALID = 1_000_000


def primary_role(developer_type: str | Column) -> Column:
    """First ';' item, stripped (NULL -> 'unknown'), renamed by exact aliases."""
    first = F.coalesce(strip(F.get(F.split(col_(developer_type), ";"), 0)), F.lit("unknown"))
    return F.coalesce(map_lookup(rules.SURVEY_ROLE_ALIASES, first), first)


def education_level(education: str | Column) -> Column:
    """Case-insensitive patterns, the last match wins; otherwise 'other'."""
    return last_regex_match(F.coalesce(col_(education), F.lit("")), rules.EDUCATION_PATTERNS,
                            F.lit("other"))


def canonical_country(country: str | Column) -> Column:
    c = F.coalesce(strip(country), F.lit("unknown"))
    return F.coalesce(map_lookup(rules.SURVEY_COUNTRY_ALIASES, c), c)


def valid_salary(salary: str | Column) -> Column:
    """The salary when it is a number within [1,000, 1,000,000]; else NULL."""
    s = col_(salary)
    ok = s.isNotNull() & ~F.isnan(s) & (s >= SALARY_MIN_VALID) & (s <= SALARY_MAX_VALID)
    return F.when(ok, s)


def salary_band(salary: Column) -> Column:
    return (F.when(salary.isNull(), "unknown")
            .when(salary < 50_000, "under_50k")
            .when(salary < 80_000, "50k_80k")
            .when(salary < 120_000, "80k_120k")
            .when(salary < 180_000, "120k_180k")
            .otherwise("over_180k"))


def _items(field: Column) -> Column:
    """Stripped, non-blank ';' items of one answer; a 'nan' answer gives none."""
    usable = F.when(field.isNotNull() & (F.lower(field) != "nan"), field)
    parts = F.coalesce(F.split(usable, ";"), F.array().cast("array<string>"))
    return F.filter(F.transform(parts, lambda x: strip(x)), lambda x: x != "")


def merge_tech_stack(*fields: str | Column) -> Column:
    """All stack answers' items in field order, repeats kept; none -> NULL."""
    cols = [col_(f) for f in (fields or STACK_FIELDS)]
    merged = F.concat(*[_items(c) for c in cols])
    return F.when(F.size(merged) > 0, merged)


def primary_language(languages: str | Column) -> Column:
    """First ';' item of the languages answer, stripped; NULL -> 'unknown'."""
    return F.coalesce(strip(F.get(F.split(col_(languages), ";"), 0)), F.lit("unknown"))


def survey_quality(salary: Column, stack: Column, country: Column, role: Column) -> Column:
    has_stack = stack.isNotNull()
    score = (F.lit(100)
             - salary.isNull().cast("int") * 10
             - (~has_stack).cast("int") * 20
             - (country == "unknown").cast("int") * 10
             - (role == "unknown").cast("int") * 15
             + has_stack.cast("int") * 10)
    return F.least(F.greatest(score, F.lit(0)), F.lit(100)).cast("int")
