"""What every corpus operator owes its callers: columns of any name, empty tables, and stages that act on all documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashframe.llm import (
    collocations, decontamination, language_id, licenses, mixing, near_dedup, packing, quality_classifier, quality_rules,
    spelling_variants, suffix_dedup, token_counts,
)

#: Names that operators use for columns of their own, and two that need quoting.
CLASHING = ["notice", "_notice", "_dir", "above", "text_digest", "tokenizer", "text_key", "_words", "pos", "start", "length", "window_key", "block",
            "row_key", "rows", "starts", "_pattern", "_order", "_slice", "_times", "_p", "_lines", "_windows", "own_0", "own_3", "a.b", "two words"]
PASSAGE = " ".join(f"shared{k}" for k in range(30))
BENCHMARK = " ".join(f"question{k}" for k in range(14))
ENGLISH = "the committee will meet again in the old town hall to speak about the new bridge and the river "
GERMAN = "der Ausschuss trifft sich wieder im alten Rathaus und spricht über die neue Brücke und den Fluss "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def operators(spark, scratch_dir: str) -> dict:
    """Each operator that returns its input's columns, and the columns that it adds."""
    benchmark = spark.createDataFrame([("b", BENCHMARK), (None, "hidden " + BENCHMARK)], "item_id string, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    return {
        "licenses": (lambda d: licenses.scan_licenses(d.withColumn("path", F.lit("a/b.py"))).drop("path").withColumn("text", F.lit("x")),
                     ["license", "similarity", "inherited_from"]),
        "languages": (lambda d: language_id.identify(d, language_id.fit(d)), ["lang_pred", "score"]),
        "tokens": (lambda d: token_counts.count_tokens(d, model, os.path.join(scratch_dir, "cache")), ["n_bytes", "n_tokens", "over_limit"]),
        "repeats": (suffix_dedup.cut_repeats, ["kept", "n_bytes", "n_removed", "n_spans"]),
        "rules": (quality_rules.filter_quality, list(quality_rules.MEASURES)),
        "mix": (lambda d: mixing.mix(d.withColumn("members", F.array("source"))).drop("members"), ["size", "taken", "targets", "source_sizes"]),
        "marks": (lambda d: decontamination.mark_contaminated(d, benchmark), ["n_words", "n_hit", "item_ids", "hit_words", "contaminated"]),
        "removal": (lambda d: decontamination.remove_contaminated(d, benchmark), []),
        "cuts": (lambda d: decontamination.cut_hit_words(d, benchmark), []),
    }


@pytest.mark.parametrize("name", ["licenses", "languages", "tokens", "repeats", "rules", "mix", "marks", "removal", "cuts"])
def test_columns_of_any_name_come_back_unchanged(spark, scratch_dir, name):
    apply, new = operators(spark, scratch_dir)[name]
    docs = spark.createDataFrame([(1, ENGLISH * 3, "en", "a", 5), (2, GERMAN * 3, "de", "b", 5), (3, None, None, None, None)], SCHEMA)
    extra = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])
    got = apply(extra)
    assert sorted(got.columns) == sorted([*extra.columns, *new])
    kept = [f"`{c}`" for c in CLASHING]
    assert [tuple(r) for r in got.orderBy("doc_id").select("doc_id", *kept).collect()] == [
        (k, *[f"{c} {k}" for c in CLASHING]) for k in (1, 2, 3)]
    plain = operators(spark, scratch_dir)[name][0](docs)
    columns = [c for c in plain.columns if c != "text"]
    assert got.orderBy("doc_id").select(*columns).collect() == plain.orderBy("doc_id").select(*columns).collect()
    assert apply(extra.limit(0)).count() == 0


def test_other_operators_take_extra_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, ENGLISH * 30, "en", "a", 5), (2, None, None, None, None)], SCHEMA)
    extra = docs.select("*", *[F.lit("x").alias(c) for c in [*CLASHING, "node", "component", "run", "sketch", "n", "word", "phrase", "size"]])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    for apply in (near_dedup.group_near_duplicates, lambda d: packing.pack(d, tokenizer), collocations.mine_phrases,
                  lambda d: spelling_variants.group_variants(spelling_variants.word_occurrences(d)),
                  lambda d: quality_classifier.score_quality(d, quality_classifier.fit(d, labels)).select("doc_id", "score", "predicted")):
        assert apply(extra).count() == apply(docs).count() > 0
        assert apply(extra.limit(0)).count() == 0


def test_an_item_without_an_id_still_hits(spark):
    docs = spark.createDataFrame([(1, "hidden " + " ".join(BENCHMARK.split()[:12])), (2, BENCHMARK)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "hidden " + BENCHMARK)], "item_id string, text string")
    got = {r["doc_id"]: (r["n_hit"], r["item_ids"], r["contaminated"]) for r in decontamination.mark_contaminated(docs, benchmark).collect()}
    # Each text shares at least one window of 13 words with the item.
    assert got == {1: (13, [], True), 2: (14, [], True)}


def test_hit_words_are_cut_and_clean_texts_stay(spark):
    docs = spark.createDataFrame([(1, f"Before, {BENCHMARK} after."), (2, "Nothing, to cut."), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("b", BENCHMARK)], "item_id string, text string")
    got = {r["doc_id"]: r["text"] for r in decontamination.cut_hit_words(docs, benchmark).collect()}
    assert got == {1: "before after", 2: "Nothing, to cut.", 3: None}


@pytest.fixture(scope="module")
def corpus(spark):
    """A corpus made up for the test: one case for each stage among clean documents."""
    clean = [(k, " ".join(f"{w}{k}x{j}" if j % 3 == 0 else w for j, w in enumerate((ENGLISH if k % 2 else GERMAN).split() * 4)), "en" if k % 2 else "de", "a", 0)
             for k in range(1, 21)]
    cases = [(30, "12345 --- 678", None, "a", 0), (31, clean[0][1], "en", "a", 0), (32, clean[2][1] + " more", "en", "b", 0),
             (33, f"{PASSAGE} {ENGLISH}", "en", "b", 0), (34, f"{GERMAN * 2}{PASSAGE}", "de", "b", 0), (35, f"{BENCHMARK} {ENGLISH}", "en", "b", 0), (36, None, None, None, None)]
    return spark.createDataFrame(clean + cases, SCHEMA)


def test_stages_catch_their_cases_and_keep_clean_documents(spark, corpus, scratch_dir):
    corpus.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([("b", BENCHMARK)], "item_id string, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    every, clean = {r["doc_id"] for r in corpus.collect()}, set(range(1, 21))

    def after(stage) -> dict:
        kept = stage(spark, corpus, scratch_dir)
        assert kept.columns == corpus.columns
        return {r["doc_id"]: r["text"] for r in kept.collect()}

    assert set(after(corpus_pipeline.keep_identified)) == every - {30, 36}
    assert set(after(corpus_pipeline.drop_near_duplicates)) == every - {31, 32}
    cut = after(corpus_pipeline.cut_repeated_passages)
    assert PASSAGE in cut[33] and "shared5" not in cut[34] and 31 not in cut
    assert set(after(corpus_pipeline.drop_contaminated)) == every - {35}
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert mixed.columns == [*corpus.columns, "size", "taken"]
    got = {r["doc_id"]: r["taken"] for r in mixed.collect()}
    assert set(got) <= clean | {33, 34} and {33, 34} & set(got) and all(got.values())
