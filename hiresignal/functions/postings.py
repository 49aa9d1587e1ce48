"""Cleaning and scoring rules for job postings and crawled job pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import (
    col_, last_regex_match, lit_array, map_lookup, strip, strip_or_unknown)


def tag_technologies(text: str | Column, lowered: bool = False) -> Column:
    """Vocabulary terms occurring as substrings of the lower-cased text.

    Plain substring tests, so 'go' matches 'good' and 'java' matches
    'javascript'; terms come out in vocabulary order.  Pass a column that
    is already lower-cased with ``lowered=True`` to fold long texts once
    rather than once per term.
    """
    folded = col_(text) if lowered else F.lower(col_(text))
    return F.filter(lit_array(rules.TECH_VOCABULARY), lambda t: F.contains(folded, t))


def seniority_from_title(title: str | Column) -> Column:
    """First substring hit on the lower-cased title, else 'Mid-level'."""
    t = F.lower(col_(title))
    return (F.when(t.contains("senior") | t.contains("lead") | t.contains("principal"), "Senior")
            .when(t.contains("junior") | t.contains("entry") | t.contains("graduate"), "Junior")
            .when(t.contains("intern") | t.contains("trainee"), "Internship")
            .otherwise("Mid-level"))


def categorize_title(title: str | Column) -> Column:
    """Title category by case-insensitive patterns; the last match wins."""
    t = col_(title)
    return last_regex_match(t, rules.TITLE_CATEGORIES, t)


_LEGAL_FORM = r"\s+(?:" + "|".join(
    s.rstrip(".").replace(".", r"\.") for s in rules.COMPANY_SUFFIXES) + r")\.?"
_SUFFIX_RE = f"(?iU){_LEGAL_FORM}$"


def clean_company(company: str | Column) -> Column:
    """Strip, NULL -> 'unknown', drop one trailing legal-form suffix."""
    return F.regexp_replace(strip_or_unknown(company), _SUFFIX_RE, "")


def without_legal_forms(company: Column) -> Column:
    """A company's name without the legal forms at its end, however many."""
    return F.regexp_replace(strip(company), f"(?iU)(?:{_LEGAL_FORM})+$", "")


def normalize_tech_list(technologies: str | Column) -> Column:
    """Comma items stripped, lower-cased, blanks dropped, aliased, de-duplicated.

    First occurrences keep their order; a NULL list becomes empty.
    """
    items = F.split(F.coalesce(col_(technologies), F.lit("")), ",")
    cleaned = F.transform(items, lambda x: F.lower(strip(x)))
    kept = F.filter(cleaned, lambda x: x != "")
    aliased = F.transform(kept, lambda x: F.coalesce(map_lookup(rules.TECH_ALIASES, x), x))
    return F.array_distinct(aliased)


def primary_technology(techs: str | Column) -> Column:
    """First present preferred language, else the first item, else 'unknown'."""
    xs = col_(techs)
    preferred = F.filter(lit_array(rules.PRIMARY_TECH_PRIORITY), lambda p: F.array_contains(xs, p))
    return F.coalesce(F.get(preferred, 0), F.get(xs, 0), F.lit("unknown"))


def normalize_seniority(job_type: str | Column) -> Column:
    """Lower-cased, stripped seniority label mapped by aliases; NULL -> 'mid_level'."""
    v = F.coalesce(F.lower(strip(job_type)), F.lit("mid_level"))
    return F.coalesce(map_lookup(rules.SENIORITY_ALIASES, v), v)


def slug_category(category: str | Column) -> Column:
    """Strip, NULL -> 'unknown', spaces -> '_', lower-case."""
    return F.lower(F.replace(strip_or_unknown(category), F.lit(" "), F.lit("_")))


def posting_quality(title: Column, company: Column, country: Column, tech_count: Column) -> Column:
    """100 minus penalties for unknown fields, +10 when all are known, in 0..100."""
    t_unknown = title == "unknown"
    c_unknown = company == "unknown"
    k_unknown = country == "unknown"
    no_tech = tech_count == 0
    score = (F.lit(100)
             - t_unknown.cast("int") * 20 - c_unknown.cast("int") * 15
             - k_unknown.cast("int") * 10 - no_tech.cast("int") * 25
             + (~t_unknown & ~c_unknown & ~k_unknown & ~no_tech).cast("int") * 10)
    return F.least(F.greatest(score, F.lit(0)), F.lit(100)).cast("int")
