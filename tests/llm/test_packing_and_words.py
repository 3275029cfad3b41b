"""Packed sequences, phrases and spelling variants against plain Python over small texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashframe.llm import byte_bpe, collocations, packing, spelling_variants

DOCS = "doc_id long, text string, lang string, n string, start string, words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: repeated rows, ties, no text, no words, one very long text and one long word."""
    rng = random.Random(3)
    vocabulary = ["harbour", "harbours", "harbor", "lantern", "lanterns", "Lantern", "the", "of", "windmill", "windmil", "éclairé", "in"]
    prose = [" ".join(rng.choices(vocabulary, k=n)) + rng.choice([".", "", "\n", ", "]) for n in (3, 40, 40, 200, 9000)]
    odd = [None, "", " \t ", "!?", "a  b   c\n  d\te", "x" * 9000, "the lantern of the lantern; the lantern of"]
    rows = [(k, t, lang) for k, (t, lang) in enumerate(zip(prose + odd + prose[1:3], ["en", None, "fr", "en"] * 9))]
    return [(*r, "x", "y", "z") for r in [*rows, rows[1], (None, prose[0], "en")]]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL_FILE), encoding="utf-8") as f:
        return f.read()


def test_word_by_word_ids_are_those_of_whole_texts(tokenizer):
    rng = random.Random(1)
    parts = ["a", "Word", " ", " ", "  ", "\n", "\t", "1", "'s", ",", ".", "?", "é", "日本", "\x1c", "\x85", "\0", "<|endoftext|>", "🙂", "z" * 50]
    mixed = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    whole = Tokenizer.from_str(tokenizer).encode_batch(mixed, add_special_tokens=False)
    for _ in range(2):  # the second time from what is known
        assert [ids.tolist() for ids in byte_bpe.encoder(tokenizer)(mixed)] == [e.ids for e in whole]


def test_sequences_hold_every_token_once(spark, texts, tokenizer):
    docs = spark.createDataFrame(texts, DOCS).repartition(2)
    pieces, encoder = packing.pack(docs, tokenizer).collect(), Tokenizer.from_str(tokenizer)
    found, filled = Counter(), defaultdict(list)
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text, *_ in texts:
        found[doc_id, tuple(encoder.encode(text or "", add_special_tokens=False).ids) + (0,)] += 1
    for (doc_id, ids), copies in found.items():
        starts = Counter((p["start"], p["length"], p["ids"]) for p in by_doc[doc_id])
        assert set(starts.values()) == {copies}
        assert np.frombuffer(b"".join(raw for _, _, raw in sorted(starts)), "<u4").tolist() == list(ids)
    sizes = []
    for places in filled.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 1024
        sizes.append(int(ends[-1]))
    assert sum(1024 - s for s in sizes) < 2 * 1024 + 0.02 * sum(sizes)
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_differencing_balances_and_raises_the_count():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(packing.difference(sizes, 2), sizes).tolist()) == [14, 16]  # known outcome of the method
    placed = packing.share_out(np.full(5, 600), 1024)
    assert sorted(placed.tolist()) == [0, 1, 2, 3, 4]  # no two fit, though three bins would hold the sum


def best_phrases(rows, min_count: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*(words[j:] for j in range(k))))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * f[p[i:i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("min_count, top, block", [(2, 10_000, 4_000_000), (30, 7, 300)])
def test_phrases_match_brute_force(spark, texts, monkeypatch, min_count, top, block):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    docs = spark.createDataFrame(texts, DOCS).repartition(3)
    got = collocations.mine_phrases(docs, min_count=min_count, top=top)
    assert sorted(map(tuple, got.collect())) == best_phrases(texts, min_count, top)
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


def test_phrases_survive_a_full_bitmap(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "frequent_pairs", lambda *_: np.full(16, 255, np.uint8))
    got = collocations.mine_phrases(spark.createDataFrame(texts, DOCS), min_count=5)
    assert sorted(map(tuple, got.collect())) == best_phrases(texts, 5, 2000)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_variants_match_brute_force(spark):
    rng = random.Random(5)
    stems = ["harbour", "lanterns", "abababab", "éclairés", "straßen", "aaaaaaa", "q" * 300]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([150, 20, 3])
        for _ in range(25):
            k, letter = rng.randrange(len(stem)), rng.choice("abéz")
            words += [rng.choice([stem[:k] + stem[k + 1:], stem[:k] + letter + stem[k:], stem[:k] + letter + stem[k + 1:]])] * rng.choice([1, 2, 2, 14])
    words += ["windmills"] * 300 + ["windmill"] * 25 + ["windmil"] * 2 + ["short"] * 9 + [None] * 3
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    rows = spark.createDataFrame([(w, "x") for w in words], "word string, form string")
    got = spelling_variants.group_variants(rows).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(root(w) != form[w] for w in form)
    assert spelling_variants.group_variants(rows.limit(0)).count() == 0


def test_word_occurrences(spark):
    docs = spark.createDataFrame([(1, "Lanterns, LANTERN'S short éCLAIRÉS x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants.word_occurrences(docs).collect()] == [(1, "lanterns"), (1, "lantern"), (1, "éclairÉs")]
