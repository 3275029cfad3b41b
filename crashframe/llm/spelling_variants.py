"""Grouping misspelt words with the frequent word that they differ from by one letter.

The vocabulary is an acceptor: an automaton whose paths spell the words, minimised
so that equal endings share their states. Composed with a transducer that makes one
edit, and with the acceptor again, its paths are the pairs of words one edit apart.

Of two such words, the first or the last half is the same in both. The composed
automaton therefore starts where both words have read the same half, and every
such initial state, with its few words, is a piece of work of its own. Words are
sent there once by their first letters and once, turned round, by their last ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import lower_ascii
from crashframe.sources.tables import written
from crashframe.sources.workspace import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST = 7
MIN_COUNT = 2
#: How many times as frequent as a variant its usual form must be.
RATIO = 10
#: Letters of the words that one task call gets, about.
GROUP_LETTERS = 1_000_000


def word_occurrences(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, word``: a row for each run of ``shortest`` or more letters of every text, A-Z lower-cased; none for NULL."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


class Acceptor:
    """Minimised automaton over sorted distinct words of at least ``depth`` letters, from the states at ``depth`` on.

    States are numbers. Each has ``size`` words ahead and is ``final`` if one ends
    there. ``nodes`` and ``first`` list the ways that lead to states: the state and
    the first word that goes on from there. Arcs lead from ``source`` over ``label`` to
    ``target``, past ``skip`` words that go on from the source before those of the arc.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, depth: int):
        n, width = codes.shape
        same = np.ones(n, bool)
        shared = np.zeros(n, np.int64)  # letters shared with the word before
        for d in range(width):
            same[1:] &= codes[1:, d] == codes[:-1, d]
            same &= lengths > d
            shared[1:] += same[1:]
        shared[0] = -1
        keys, firsts, sizes, ends, arcs, total = [], [], [], [], [], 0
        ahead = None
        for d in range(width, depth - 1, -1):
            reached = lengths >= d
            new = reached & (shared < d)
            node = np.cumsum(new) - 1
            first = np.flatnonzero(new)
            end = lengths[first] == d
            key = end.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            if ahead is not None:
                child_first, child_key, child_at = ahead
                parent, label = node[child_first], codes[child_first, d].astype(np.uint64)
                mixed = (child_key ^ (label * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xBF58476D1CE4E5B9)
                np.add.at(key, parent, (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB))
                arcs.append((total + parent, label.astype(np.int64), child_at + np.arange(len(child_first)),
                             child_first - first[parent]))
            keys.append(key)
            firsts.append(first)
            sizes.append(np.bincount(node[reached], minlength=len(first)))
            ends.append(end)
            ahead = first, key, total
            total += len(first)
        # Nodes with the same words ahead are one state; its arcs are those of one of its nodes.
        _, chosen, self.nodes = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        self.first = np.concatenate(firsts)
        self.size, self.final = np.concatenate(sizes)[chosen], np.concatenate(ends)[chosen]
        source, self.label, target, self.skip = (np.concatenate(a) for a in zip(*arcs))
        kept = chosen[self.nodes[source]] == source
        source, self.label, target, self.skip = self.nodes[source][kept], self.label[kept], self.nodes[target][kept], self.skip[kept]
        order = np.lexsort((self.label, source))
        self.source, self.label, self.target, self.skip = source[order], self.label[order], target[order], self.skip[order]
        self.arcs_from = np.searchsorted(self.source, np.arange(len(self.size) + 1))
        self.arc_keys = self.source << 32 | self.label


def _spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the numbers ``start .. start + count - 1``, with the row that they belong to."""
    row = np.repeat(np.arange(len(start)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + start[row]


def one_edit_pairs(a: Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words one edit apart, along the paths of the acceptor composed with a one-edit transducer and itself.

    A state of the composition is a state of either acceptor and whether the edit
    has been made. Until then both are the same.
    """
    arcs = np.diff(a.arcs_from)
    # The edit: one word reads a letter more, or both read different letters.
    row, arc = _spread(a.arcs_from[a.nodes], arcs[a.nodes])
    after = a.first[row] + a.skip[arc]
    _, other = _spread(arc + 1, a.arcs_from[a.nodes[row] + 1] - arc - 1)
    one, _ = _spread(arc, a.arcs_from[a.nodes[row] + 1] - arc - 1)
    left = np.append(a.target[arc], a.target[arc[one]])
    left_word = np.append(after, after[one])
    right = np.append(a.nodes[row], a.target[other])
    right_word = np.append(a.first[row], a.first[row[one]] + a.skip[other])
    while len(left):
        same = left == right
        _, x = _spread(left_word[same], a.size[left[same]])
        _, y = _spread(right_word[same], a.size[left[same]])
        yield x, y
        left, right, left_word, right_word = left[~same], right[~same], left_word[~same], right_word[~same]
        ended = a.final[left] & a.final[right]
        yield left_word[ended], right_word[ended]
        # Both read the same letter.
        row, arc = _spread(a.arcs_from[left], arcs[left])
        wanted = right[row] << 32 | a.label[arc]
        found = np.minimum(np.searchsorted(a.arc_keys, wanted), len(a.arc_keys) - 1)
        hit = a.arc_keys[found] == wanted
        row, arc, found = row[hit], arc[hit], found[hit]
        left, right, left_word, right_word = (
            a.target[arc], a.target[found], left_word[row] + a.skip[arc], right_word[row] + a.skip[found])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of ``vocabulary(word, n)`` that differ by one letter added, left out or replaced.

    Words must be distinct and have two letters or more. Each pair comes in both directions.
    """
    def pairs(group: pa.Table) -> pa.Table:
        half, n = group["half"].to_numpy(), group["n"].to_numpy()
        text = np.array(group["text"].to_pylist(), object)
        found = []
        for h in np.unique(half):
            at = np.flatnonzero(half == h)
            words, chosen = np.unique(text[at], return_index=True)
            at = at[chosen]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            codes = np.array(words, f"U{2 * h + 2}").view(np.uint32).reshape(len(words), -1)
            for x, y in one_edit_pairs(Acceptor(codes, lengths, int(h))):
                found.append(np.stack([at[x], at[y]]))
        x, y = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        return pa.table({"text": group["text"].take(pa.array(x)), "n": n[x], "near": group["text"].take(pa.array(y)), "near_n": n[y],
                         "turned": group["turned"].take(pa.array(x))})

    spark = vocabulary.sparkSession
    length = F.length("word")
    letters = vocabulary.agg(F.sum(length)).first()[0] or 0
    groups = 4 * letters // GROUP_LETTERS + 1
    # Half of the shorter word's letters: a word may be the shorter or the longer one of a pair.
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)))
    ways = F.array(F.struct(F.lit(False).alias("turned"), F.col("word").alias("text")),
                   F.struct(F.lit(True).alias("turned"), F.reverse("word").alias("text")))
    sent = vocabulary.select("n", "word", F.explode(ways).alias("way")).select("n", "way.*", F.explode(halves).alias("half"))
    state = F.xxhash64("turned", "half", F.substring("text", F.lit(1), F.col("half").cast("int")))
    found = sent.withColumn("part", F.pmod(state, F.lit(groups))).groupBy("part", "turned").applyInArrow(
        pairs, "text string, n long, near string, near_n long, turned boolean")

    def straight(c: str):
        return F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c)

    one_way = found.select(straight("text").alias("word"), "n", straight("near").alias("near"), "near_n")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return one_way.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: the last word reached from form to form.

    Counts grow by at least ``RATIO`` a step, so the steps are no more than a count's digits.
    """
    spark = forms.sparkSession
    roots, further = forms.select("word", F.col("form").alias("root")), forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    while True:
        roots = written(spark, roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), new_work_dir(spark, "spelling"))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(words: DataFrame, shortest: int = SHORTEST, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each word of ``words(word)`` with the usual form that it is probably a misspelling of.

    ``words`` has a row per occurrence. Words of ``shortest`` letters or more that occur
    ``min_count`` times or more are returned once, as ``word, form, root, n, n_near, form_n``:
    ``n`` counts the word and ``n_near`` the words one letter apart from it. The most frequent
    of these (the first in code-point order, if several are) is its ``form`` if it occurs at least
    ``ratio`` times as often, else ``form`` is NULL. ``root`` is the last word reached
    from form to form, or the word itself. NULL words and further columns are left out.
    """
    spark = words.sparkSession
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = written(spark, counted, new_work_dir(spark, "spelling"))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * ratio
    judged = written(spark, vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), new_work_dir(spark, "spelling"))
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
