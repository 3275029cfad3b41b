"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the document's own text, so the
filter is a single pass without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.text import WORD, named_back, once, set_apart, window_hashes, words
from crashframe.sources.tables import load_table

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on with as by be at this are or an a not from but they his her you we",
    "der die das und ist nicht von mit sich den dem ein eine zu auf für im des als auch es an werden aus er hat",
    "le la les de des du et en un une que qui dans pour sur pas par au est il elle ne se ce avec plus sont",
    "el los las del y que es por con para una su no se al lo como más o pero sus le ha si sin son",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= numerator / denominator <= high``; a zero denominator gives 0."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


#: The threshold table. Columns named here are those of :func:`measure`.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.2),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.05, 1.0),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.0, 0.3),
    Rule("capital_word_share", "n_capital_words", "n_words", 0.0, 0.5),
)


def _covered_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more; ``windows`` holds one hash per start."""
    numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = once(numbered, lambda s: F.filter(
        s, lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"])))
    starts = F.array_sort(F.transform(repeated, lambda e: e["i"]))
    # Each start adds the words up to the next one, at most a full window.
    return once(starts, lambda s: F.aggregate(
        F.transform(s, lambda p, k: F.least(F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, n: total + n))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules read, each a long; NULL texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    stop_words = sorted({w for line in STOP_WORDS for w in line.split()})
    parts = docs.select(
        "*",
        words(F.col("text")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    n = F.size("_words")
    hashed = parts.withColumn("_windows", window_hashes(F.col("_words"), WINDOW))
    return hashed.select(
        *docs.columns,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0).cast("long"))
        .otherwise(_covered_words(F.col("_windows"))).alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(stop_words))).cast("long").alias("n_stop_words"),
        F.size(F.filter("_words", lambda w: w.rlike(r"^\p{Lu}{2}"))).cast("long").alias("n_capital_words"),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """The threshold table as one boolean expression over the measured counts."""
    verdict = F.lit(True)
    for rule in rules:
        below = F.col(rule.denominator)
        ratio = F.when(below == 0, F.lit(0.0)).otherwise(F.col(rule.numerator) / below)
        verdict = verdict & ratio.between(rule.low, rule.high)
    return verdict


def filter_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and give ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words and texts of which more than 30%
    of the words lie in eight-word windows that occur twice or more. ``kept`` is
    true for the others when they pass every rule. NULL and empty texts have no
    words and fail; repeated rows are judged alike. Columns of ``docs`` named as
    a measure are replaced by it.
    """
    docs, names = set_apart(docs, "text")
    measured = measure(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))
    return judged.select(*named_back(names, *MEASURES), *MEASURES)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
            "n_capital_words", "base_failed", "kept")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of ``documents``."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return filter_quality(docs).drop("text")
