"""Resolution of free-text posting locations to country codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresignal import rules
from hiresignal.functions.common import computed_once, first_contained, strip

MAX_EDIT_DISTANCE = 2


def _lookup_names(lookup: DataFrame, columns: list[str]) -> DataFrame:
    """(alpha_2, priority, lower-cased name) rows of the country lookup."""
    parts = [lookup.select("alpha_2", F.lit(i).alias("priority"), F.lower(F.col(c)).alias("name_lc"))
             for i, c in enumerate(columns)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("name_lc").isNotNull() & (F.col("name_lc") != ""))


def location_country_codes(locations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map each distinct location text to an upper-case country code.

    ``locations`` has one column ``location`` (already stripped, NULL as
    'unknown').  Rules in order: 'unknown' stays 'unknown'; the first
    listed country name found as a substring; an exact, case-insensitive
    match of the last comma part against the lookup's codes and names; the
    lookup name nearest to it within edit distance 2 (ties by code);
    otherwise 'unknown'.

    The lookup is a fixed list of countries (tens of rows).  Fuzzy candidates
    are found by an equi-join on name length (an edit distance of at most 2
    needs lengths within 2), so no location meets every country name.
    """
    loc = F.col("location")
    lowered = F.lower(loc)
    by_name = first_contained(lowered, rules.POSTING_COUNTRY_NAMES, F.lit(None).cast("string"))
    # Computed once for each location: else Spark would test the names on every row that ``locations`` is distinct of.
    staged = computed_once(locations, "_read", F.struct(
        F.when(lowered == "unknown", F.lit("unknown")).otherwise(by_name).alias("by_name"),
        F.lower(strip(F.element_at(F.split(loc, ","), -1))).alias("tail"))).select("location", "_read.*")

    leftovers = staged.where(F.col("by_name").isNull()).select("location", "tail")
    exact_names = _lookup_names(lookup, ["alpha_2", "alpha_3", "name", "official_name", "common_name"])
    exact = (leftovers.join(exact_names, F.col("tail") == F.col("name_lc"))
             .groupBy("location")
             .agg(F.min_by("alpha_2", F.struct("priority", "alpha_2")).alias("exact_code")))

    fuzzy_names = (_lookup_names(lookup, ["name", "official_name", "common_name"])
                   .withColumn("name_len", F.length("name_lc")))
    probes = leftovers.withColumn(
        "name_len", F.explode(F.sequence(F.length("tail") - MAX_EDIT_DISTANCE,
                                         F.length("tail") + MAX_EDIT_DISTANCE)))
    near = (probes.join(fuzzy_names, "name_len")
            .withColumn("dist", F.levenshtein("tail", "name_lc", MAX_EDIT_DISTANCE))
            .where((F.col("dist") >= 0) & (F.col("dist") <= MAX_EDIT_DISTANCE))
            .groupBy("location")
            .agg(F.min_by("alpha_2", F.struct("dist", "alpha_2")).alias("fuzzy_code")))

    resolved = staged.join(exact, "location", "left").join(near, "location", "left")
    code = F.coalesce(F.col("by_name"), F.upper(F.col("exact_code")), F.upper(F.col("fuzzy_code")),
                      F.lit("unknown"))
    return resolved.select("location", code.alias("country_code"))
