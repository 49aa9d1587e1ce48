"""Quality rules as a ledger: every rule is measured once, and policies are decided from stored bits.

``quality_ledger`` writes one row for each document with what was measured and a bitmask of the rules that
failed.  A policy is a named, versioned mask of the rules that reject a document.  Changing a policy, or asking
what a rule costs, reads the ledger and never the texts again.

Only built-in functions are used.  A null text has no words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresignal.llm.texts import LOWER, SPACE, UPPER

WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"


def measurements() -> dict[str, Column]:
    """What is measured, from the columns text, words and windows (hashes of each eight words, in order)."""
    text, words = F.col("text"), F.col("words")
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda letters: F.length("text") - F.length(F.translate("text", letters, ""))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": without(SYMBOLS).cast("long"),
        "n_dup_lines": (F.size(worded) - F.size(F.array_distinct(worded))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0)
        .otherwise(repeated_words()).cast("long"),
        "n_shouted": without("!").cast("long"),
        "n_capitals": without(UPPER).cast("long"),
        "n_small": without(LOWER).cast("long"),
        "n_distinct_words": F.size(F.array_distinct(words)).cast("long"),
    }


def repeated_words() -> Column:
    """Words that lie in a window found twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the places of those are sorted again, and each
    adds the words up to the next such window, eight at most.
    """
    placed = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("hash"), at.alias("at"))))
    return F.aggregate(
        F.array(placed), F.lit(0),
        lambda total, windows: total + covered(F.sort_array(F.transform(F.filter(
            windows, lambda window, i: (F.get(windows, i - 1)["hash"] == window["hash"]).eqNullSafe(True)
            | (F.get(windows, i + 1)["hash"] == window["hash"]).eqNullSafe(True)), lambda window: window["at"]))))


def covered(places: Column) -> Column:
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(places, start, lambda seen, at: F.struct(
        (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"])


# Each rule's bit is its place in this list; new rules go to the end.  Long texts repeat more of their words, so from
# 10,000 words on the distinct ones asked for grow with the square root of the length only: 1,000, and 10,000 of a million.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 5 and 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "3 * n_shouted > n_words",
    "capitals": "n_capitals > 2 * n_small and n_capitals > 20",
    "few_distinct_words": "n_words >= 50 and 10 * n_distinct_words < least(n_words, 100 * sqrt(n_words))",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_passages"),
    "strict-1": tuple(RULES),
}


def rule_mask(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, every measurement and ``failed``, the bitmask of the rules that the document breaks."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", f"{SPACE}+"), lambda word: word != "")
    # Windows are hashed from the hashes of their words, so that each word is read once.
    windows = F.when(F.size("hashes") < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1), lambda at: F.xxhash64(F.slice("hashes", at, WINDOW))))
    measured = (docs.select("doc_id", text.alias("text")).withColumn("words", words)
                .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
                .withColumn("windows", windows)
                .select("doc_id", *(column.alias(name) for name, column in measurements().items()),
                        F.size(F.split("text", "\n")).cast("long").alias("n_lines")))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of a policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(*POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that break it, and those that only this rule rejects."""
    broken = F.col("failed").bitwiseAND(F.lit(rule_mask(*POLICIES[policy])))
    masks = ledger.groupBy(broken.alias("broken")).count()  # one row for each set of broken rules
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask(rule)).cast("long").alias("bit"))
                                for rule in POLICIES[policy]))).alias("r")
    return masks.select("*", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("broken").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("broken") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"))
