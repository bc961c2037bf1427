"""Heuristic quality rules over whole texts, in one Spark projection.

A threshold table (``RULES``) names a ratio and the range it must lie in. The
table is compiled into column expressions, so adding a rule adds no pass over
the data. Everything runs as built-in Spark functions; nothing is shuffled.

Defined results: a null or blank text has no words, zero counts, and fails.
Rows are judged one by one, so repeated rows repeat their verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import SPACES, read_texts

WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "that", "with", "for", "is", "was",
    "le", "la", "les", "des", "et", "un", "une", "est", "que", "dans",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein",
    "el", "los", "las", "de", "en", "y", "por", "para", "una", "no",
]


@dataclass(frozen=True)
class Rule:
    """``low <= metric <= high``; the metric is SQL over the measured columns."""

    name: str
    metric: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = [
    Rule("mean_word_length", "try_divide(word_chars, n_words)", 2, 15),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", high=0.8),
    Rule("stop_word_share", "try_divide(n_stop_words, n_words)", low=0.01),
    Rule("repeated_line_share", "try_divide(n_dup_lines, n_lines)", high=0.3),
]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document: words, characters, symbols, lines and repetition."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col), text.alias("body"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n_words = F.size("words")
    windows = F.when(n_words >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(n_words - (WINDOW - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        id_col, n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        windows.alias("windows"))
    return hashed.withColumn("n_repeat_words", _covered(F.col("windows"))).drop("windows")


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs again in the same text.

    Equal hashes are neighbours once (hash, position) pairs are sorted; the
    repeated positions, in order, each add the words up to the next one.
    """
    def with_pairs(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, i: (
            F.get(pairs, i - 1)["h"].eqNullSafe(p["h"]) | F.get(pairs, i + 1)["h"].eqNullSafe(p["h"])))
        return F.sort_array(F.transform(twice, lambda p: p["i"]))

    def with_starts(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, step: total + step)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
            .otherwise(_let(pairs, lambda p: _let(with_pairs(p), with_starts))))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def verdict(rules: list[Rule] = RULES) -> Column:
    """The threshold table as one boolean column over ``measure``'s output."""
    passed = F.lit(True)
    for rule in rules:
        passed = passed & F.coalesce(F.expr(rule.metric).between(rule.low, rule.high), F.lit(False))
    return passed


def quality_rules(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Counts, base failure (too short or mostly repeated) and verdict per row."""
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measure(docs, id_col, text_col)
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the collection."""
    return quality_rules(read_texts(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words")
