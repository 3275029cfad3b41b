"""Removal of benchmark passages from a training corpus.

Windows of consecutive benchmark words form a small table that is broadcast;
every document's windows are probed against it by hash, hits are verified on
the words themselves, and the hit words or whole documents can be removed.
Only built-in expressions run over the documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.text import lower_ascii, named_back, set_apart, window_hashes
from crashframe.sources.tables import load_table

WINDOW = 13
#: Characters between normalised words: ASCII other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word before lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmark windows in one broadcast table, about 100 MB; more windows take further passes.
MAX_BROADCAST_WINDOWS = 500_000


def normalised_words(text: Column) -> Column:
    """Lower-cased words of digits, letters and non-ASCII characters; none for NULL."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def benchmark_items(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id`` (as text), ``_words`` and ``length``, the words of each of the item's windows.

    An item shorter than a window is one window of its own length. Items without
    words are left out. An item without an id hits documents like any other, but isn't
    listed among their items.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), normalised_words(F.col("text")).alias("_words"))
    return items.where(F.size("_words") > 0).withColumn("length", F.least(F.size("_words"), F.lit(window)))


def benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of the items with windows of ``length`` words: ``window_key, window_text, item_ids``."""
    keyed = items.where(F.col("length") == length).select(
        "item_id", "_words", F.posexplode(window_hashes(F.col("_words"), length)).alias("pos", "window_key"))
    return keyed.groupBy("window_key", _window_text(length).alias("window_text")).agg(
        F.collect_set("item_id").alias("item_ids"))


def _window_text(length: int) -> Column:
    return F.array_join(F.slice("_words", F.col("pos") + 1, length), " ")


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
              max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Verified occurrences of benchmark windows: ``doc_id, text_key, start, length, item_ids``.

    ``docs`` has ``doc_id``, ``text_key`` and the array ``_words``. The windows are
    counted first. Up to ``max_broadcast`` of them go to the executors at once;
    a larger benchmark is probed in several passes of that size.
    """
    items = benchmark_items(benchmark, window)
    counts = items.groupBy("length").agg(F.sum(F.size("_words") - F.col("length") + 1).alias("n"))
    sizes = {r["length"]: r["n"] for r in counts.collect()} or {window: 0}
    found = None
    for length, n in sorted(sizes.items()):
        windows = benchmark_windows(items, length)
        # The outer form keeps the optimizer from hashing every text once more to skip empty arrays.
        probed = docs.select("*", F.posexplode_outer(window_hashes(F.col("_words"), length)).alias("pos", "window_key"))
        passes = math.ceil(n / max_broadcast) or 1
        for k in range(passes):
            block = windows.where(F.pmod(F.hash("window_key"), F.lit(passes)) == k) if passes > 1 else windows
            # Two prefix tests state equality without becoming a join key, so words are joined for hits only.
            same = _window_text(length).startswith(F.col("window_text")) & F.col("window_text").startswith(_window_text(length))
            hits = probed.join(F.broadcast(block), "window_key").where(same).select(
                "doc_id", "text_key", (F.col("pos") + 1).alias("start"), F.lit(length).alias("length"), "item_ids")
            found = hits if found is None else found.unionByName(hits)
    return found


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words, n_hit, item_ids, hit_words, contaminated`` beside its own columns.

    ``hit_words`` lists the positions (from 1) of the words inside benchmark
    windows. A document is contaminated when these are a twentieth of its words
    or more. Rows with equal id and text get equal results, NULL ids included;
    NULL and empty texts have no words and are clean, and so is every document
    when the benchmark is empty.
    """
    docs, names = set_apart(docs, "doc_id", "text")
    new = ("n_words", "n_hit", "item_ids", "hit_words", "contaminated")
    base = docs.select("*", F.xxhash64("text").alias("text_key"))
    parts = base.select("doc_id", "text_key", normalised_words(F.col("text")).alias("_words"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_set(
        F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))))
    per_doc = find_hits(parts, benchmark, window).groupBy("doc_id", "text_key").agg(
        covered.alias("hit_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    joined = base.withColumn("n_words", n_words).alias("d").join(
        per_doc.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key")), "left")
    n_hit = F.when(F.col("h.hit_words").isNull(), F.lit(0)).otherwise(F.size("h.hit_words")).cast("long")
    return joined.select(
        *[F.col(f"d.{now}").alias(c) for c, now in names.items() if c not in new], "d.n_words", n_hit.alias("n_hit"),
        F.coalesce("h.item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("h.hit_words", F.array().cast("array<int>")).alias("hit_words"),
        ((n_hit > 0) & (20 * n_hit >= F.col("d.n_words"))).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without its contaminated documents; the others keep their text."""
    docs, names = set_apart(docs, "doc_id", "text")
    return mark_contaminated(docs, benchmark, window).where(~F.col("contaminated")).select(*named_back(names))


def cut_hit_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the words inside benchmark windows removed from every text that has some.

    Such a text becomes its remaining normalised words joined by blanks; texts
    without a hit stay as they are.
    """
    docs, names = set_apart(docs, "doc_id", "text")
    marked = mark_contaminated(docs, benchmark, window).withColumn("_words", normalised_words(F.col("text")))
    rest = F.filter("_words", lambda w, i: ~F.array_contains("hit_words", i + 1))
    text = F.when(F.col("n_hit") > 0, F.array_join(rest, " ")).otherwise(F.col("text"))
    return marked.withColumn("text", text).select(*named_back(names))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document of ``documents`` by the items of ``benchmark``."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, load_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
