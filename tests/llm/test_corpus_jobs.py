"""Corpus jobs against brute force over small texts, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashframe.llm import (
    decontamination, language_id, licenses, mixing, near_dedup, preferences, quality_classifier, quality_rules,
    suffix_dedup, token_counts,
)

DOCS = "doc_id long, text string, extra string"
WORDS = "the river of stone and a bird in blue light over hills near an old mill with wide fields".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, a very long text, ties, no text and no words."""
    base, passage = prose(1, 120), prose(2, 40)
    near = [base.replace(w, "changed", 1) for w in base.split()[10:90:20]]
    return [base, base, *near, prose(3, 60) + "\n" + passage, passage.upper(), passage + " " + prose(4, 30), None, "", " \n\t ",
            "éé " * 60, "è" + "é " * 60, "one", "one", "one two", prose(5, 4000), prose(5, 4000) + " end", "Der " * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 101, t, "x") for i, t in enumerate(texts())] + [(None, texts()[0], "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_near_duplicates_match_brute_force(spark, docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()

    sets = {7 * i % 101: shingles(t) for i, t in enumerate(texts())}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_dedup.group_near_duplicates(docs, width=3, percent=85))
    assert {k: r["component_id"] for k, r in got.items()} == group
    assert {k: r["n_shingles"] for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert near_dedup.group_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2_000, 1 << 23])
def test_cut_repeats_matches_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block)
    got, seen = by_id(suffix_dedup.cut_repeats(docs)), set()
    for doc_id, text in sorted((7 * i % 101, (t or "").encode()) for i, t in enumerate(texts())):
        gone = bytearray(len(text))
        own = [text[k:k + 50] for k in range(len(text) - 49)]
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        assert got[doc_id]["kept"] == bytes(b for b, g in zip(text, gone) if not g)
        assert (got[doc_id]["n_removed"], got[doc_id]["n_spans"]) == (sum(gone), len(re.findall(b"\1+", gone)))
        assert got[doc_id]["extra"] == "x"


@pytest.mark.parametrize("length", [21, 22, 23, 50, 200])
def test_cover_ranks_settle_long_ties(length):
    rng = np.random.default_rng(length)
    raw = rng.integers(97, 99, 3000).astype(np.uint8)
    raw[1000:1600], raw[2001:2500], raw[2600:2900] = raw[100:700], raw[150:649], 0
    starts = np.arange(len(raw) - length + 1)
    doc = rng.integers(0, 9, len(starts))
    strings, least = [raw[k:k + length].tobytes() for k in starts], {}
    for string, d in zip(strings, doc):
        least[string] = min(least.get(string, d), d)
    assert suffix_dedup.least_documents(raw, starts, doc, length).tolist() == [least[s] for s in strings]
    none = np.zeros(0, np.int64)
    assert len(suffix_dedup.least_documents(raw, none, none, length)) == 0


def test_whole_characters_stay_valid(docs):
    for row in suffix_dedup.cut_repeats(docs, whole_characters=True).collect():
        row["kept"].decode("utf-8")


def test_contamination_matches_brute_force(spark, docs):
    items = [("a", prose(2, 40)), ("b", "one"), ("c", prose(5, 4000)[500:900]), ("d", None), ("e", "?!"), (None, "x y")]
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    got = by_id(decontamination.mark_contaminated(docs, spark.createDataFrame(items, "item_id string, text string")))
    for i, text in enumerate(texts()):
        ws, hit, found = words(text), set(), set()
        for item, t in items[:-1]:
            iw = words(t)
            n = min(13, len(iw))
            windows = {tuple(iw[k:k + n]) for k in range(len(iw) - n + 1)} if n else set()
            starts = [k for k in range(len(ws) - n + 1) if tuple(ws[k:k + n]) in windows]
            hit |= {k + d for k in starts for d in range(n)}
            found |= {item} if starts else set()
        row = got[7 * i % 101]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(ws), len(hit), sorted(found))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(ws))


def test_quality_measures_match_brute_force(docs):
    got = by_id(quality_rules.filter_quality(docs))
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in set(windows)} if len(words) < 1000 else {}
        repeated = {k + d for k, w in enumerate(windows) if counts.get(w, 1) > 1 for d in range(8)}
        row = got[7 * i % 101]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_token_counts_match_the_library_and_the_cache_fills_once(spark, docs, scratch_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    encoder, cache = SentencePieceProcessor(model_file=path), os.path.join(scratch_dir, "cache")
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, path, cache))
        assert {k: r["n_tokens"] for k, r in got.items()} == {
            7 * i % 101: len(encoder.encode(t or "")) for i, t in enumerate(texts())}
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts()})


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    judged = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = quality_classifier.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_tells_wording_of_equal_shape_apart(spark):
    # Made-up texts; good and bad words have the same lengths, so only the words differ.
    good, bad = "river stone light field quiet".split(), "bonus prize cheap click money".split()
    rng = random.Random(5)
    lengths = [[rng.randrange(5) for _ in range(80)] for _ in range(150)]
    rows = [(2 * i + k, " ".join(words[n] for n in ns) + ".", 1 - k) for i, ns in enumerate(lengths) for k, words in enumerate((good, bad))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    held_out = quality_classifier.score_quality(docs.where("doc_id >= 200"), model).collect()
    assert all(r["predicted"] == r["quality"] for r in held_out)


def test_models_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality_classifier.score_quality(docs, quality_classifier.fit(docs, none)).collect()
    assert {r["score"] for r in scores} == {0.5}
    model = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language_id.identify(docs, model).collect()} == {"und"}


def test_long_runs_of_letters_are_read_whole():
    grams = {"a": np.array([0.0, -9.0]), "b": np.array([-9.0, 0.0])}
    model = language_id.LanguageModel(["x", "y"], [{}, grams, {}, {}, {}])
    assert np.allclose(model.word_scores("a" * 100 + "b" * 29_900), [-9 * 299 / 300, -9 / 300])


def test_rare_languages_are_learned_from_a_sample(spark):
    rows = [(i, "the river and the stone", "en") for i in range(3000)] + [(3000 + i, "der fluss und der stein", "de") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["lang"]: r["count"] for r in language_id.sample_languages(docs, 100).groupBy("lang").count().collect()}
    assert kept["de"] == 3 and 50 < kept["en"] < 150
    assert language_id.fit(docs, 100).languages == ["de", "en"]


def test_documents_stay_when_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "a river", None), (2, None, None), (3, "12 !", None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, "").collect()] == [1]


def test_flow_uses_overlapping_sources_before_repeating():
    # 'both' can serve either source, so neither has to repeat its own words.
    taken = mixing.route_words({("a",): 10, ("b",): 10, ("a", "b"): 20}, {"a": 25, "b": 15})
    assert taken == {("a",): 10, ("b",): 10, ("a", "b"): 20}
    assert mixing.source_targets({"a": 10, "b": 90, None: 0}) == {"a": 30.0, "b": 70.0, None: 0.0}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 5), [None, "a", "b", "c"][i % 4]) for i in range(4000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("members", F.array("source")))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("targets")[0].alias("target"),
                                         F.max(F.col("taken") / F.col("size")).alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 5 and r["most"] <= 3


def cheapest(patterns: dict, quotas: dict, repeats: int) -> tuple[int, int]:
    """Most words that any split of the patterns' words over their sources can place, and the least cost of that."""
    best = {tuple(sorted(quotas.items())): 0}  # what is left of the quotas: least cost so far
    for pattern, size in patterns.items():
        found = {}
        for left, cost in best.items():
            for words in itertools.product(range(repeats * size + 1), repeat=len(pattern)):
                rest = dict(left)
                for source, n in zip(pattern, words):
                    rest[source] -= n
                taken = sum(words)
                if taken <= repeats * size and min(rest.values()) >= 0:
                    price = cost + sum(k // size for k in range(taken))
                    key = tuple(sorted(rest.items()))
                    found[key] = min(found.get(key, price), price)
        best = found
    least_left = min(sum(n for _, n in left) for left in best)
    return least_left, min(cost for left, cost in best.items() if sum(n for _, n in left) == least_left)


@pytest.mark.parametrize("seed", range(6))
def test_routes_are_cheapest(seed):
    rng = random.Random(seed)
    patterns = {p: rng.randrange(1, 4) for p in [("a",), ("b",), ("a", "b"), ("b", "c"), ("d",)] if rng.random() < 0.8}
    quotas = {s: rng.randrange(6) for s in {s for p in patterns for s in p}}
    taken = mixing.route_words(patterns, quotas, 2)
    cost = sum(k // patterns[p] for p, n in taken.items() for k in range(n))
    assert (sum(quotas.values()) - sum(taken.values()), cost) == cheapest(patterns, quotas, 2)


def test_many_sources_are_settled_fast():
    patterns = {(f"s{k}",): 1 + k % 50 for k in range(100_000)} | {("s1", "s2"): 40, ("s2", "s3"): 7}
    targets = mixing.source_targets({s: patterns[s,] for (s, *rest) in patterns if not rest})
    start = time.monotonic()
    taken = mixing.route_words(patterns, {s: round(t) for s, t in targets.items()})
    assert len(taken) == len(patterns) and time.monotonic() - start < 30
    assert all(taken[s,] == round(targets[s]) for s in ("s0", "s4", "s99999"))


def test_licenses_inherit_from_the_nearest_directory(spark):
    mit = "/* Licensed under the MIT License. */"
    rows = [("a/LICENSE", licenses.TEMPLATES[0][1]), ("a/b/COPYING", mit), ("a/b/c/x.py", "code"), ("a/y.py", "code\n" + mit),
            ("a/d/z.py", None), ("top.py", "code"), (None, "code")]
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("Apache-2.0", None), "a/b/COPYING": ("MIT", None), "a/b/c/x.py": ("MIT", "a/b"),
                   "a/y.py": ("MIT", None), "a/d/z.py": ("Apache-2.0", "a"), "top.py": (None, None), None: (None, None)}


#: Licence statements made up for the test, none a copy of a template.
STATED = [
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("# it under the terms of the GNU Lesser General Public License as published by\n"
     "# the Free Software Foundation; either version 2.1 of the License, or", "LGPL-2.1"),
    ("You may copy it under version 2 of the GNU General Public License.", "GPL-2.0"), ("This tool is under the GPLv2.", "GPL-2.0"),
    ("Released under the MIT License.", "MIT"), ("// SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Distributed under the Apache License 2.0", "Apache-2.0"),
    ("Published under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"),
    ("Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and its documentation\n"
     "to deal in the Software without restriction, including the rights to use, copy, modify, merge, publish and sell copies", "MIT"),
    ("Licensed under the Quarry Public Terms, Version 2.0.", None), ("All rights reserved.", None)]


def test_stated_licenses_are_not_inherited(spark):
    rows = [("LICENSE", "Licensed under the Eclipse Public License 2.0"), ("w.py", "the license of a bird"), ("z.py", "Licensed as told in the LICENSE file.")]
    expected = {"LICENSE": ("EPL-2.0", None), "w.py": ("EPL-2.0", ""), "z.py": ("EPL-2.0", "")}
    for k, (wording, license) in enumerate(STATED):
        rows += [(f"{k}/x.py", f"code\n{wording}\nmore code"), (f"{k}/a/LICENSE", wording), (f"{k}/a/b/y.py", "code")]
        expected |= {f"{k}/x.py": (license, None), f"{k}/a/LICENSE": (license, None), f"{k}/a/b/y.py": (license, f"{k}/a")}
    files = spark.createDataFrame(rows, "path string, text string")
    assert {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(files).collect()} == expected


def test_preferences_share_the_common_prefix(spark):
    # Chat turns made up for the test.
    kind = "conv_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, "user", "x")], kind)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (None, 0, "user", "x")], kind)
    got = {r["conv_id"]: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n" and got[1]["n_shared"] == 1
    assert [tuple(s) for s in got[1]["chosen"]] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(s) for s in got[1]["rejected"]] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert got[2]["prompt"] == "" and got[2]["rejected"] == []


def test_long_conversations_stay_whole(spark):
    # Turns made up for the test.
    turns = [(1, k, ["user", "assistant"][k % 2], f"turn {k}") for k in range(130)]
    kind = "conv_id long, turn int, role string, text string"
    other = spark.createDataFrame([*turns[:-1], (1, 129, "assistant", "worse")], kind)
    [row] = preferences.format_preferences(spark.createDataFrame(turns, kind), other).collect()
    assert row["n_shared"] == 129 and row["prompt"] == "".join(f"<|{r}|>\n{t}<|end|>\n" for _, _, r, t in turns[:-1])
    assert row["chosen"][1]["text"] == "turn 129<|end|>\n" and row["rejected"][1]["text"] == "worse<|end|>\n"


def test_digests_of_untouched_texts(docs):
    rows = by_id(suffix_dedup.cut_repeats(docs).select("doc_id", "n_removed", "text", F.sha2("kept", 256).alias("sha")))
    assert all(r["sha"] == hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in rows.values() if not r["n_removed"])
