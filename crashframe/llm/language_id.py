"""Language identification by known words, backing off to character n-grams.

The model is learned from labelled texts: log frequencies of the commonest words
per language, and of the character n-grams inside all words. A known word scores
by its frequency in each language; an unseen word by its longest n-grams that any
language knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.llm.text import fold, named_back, set_apart
from crashframe.sources.tables import load_table

UNKNOWN = "und"
LONGEST_GRAM = 4
#: Bounds of the model: labelled documents learned from, and entries per language and n-gram length.
MAX_TRAINING_DOCS = 20_000
MAX_WORDS = 5_000
MAX_GRAMS = 3_000
#: Words that one Python worker remembers the scores of.
REMEMBERED_WORDS = 300_000
#: N-grams of a long run of letters that are looked up at a time.
PIECE = 10_000
LETTERS = r"\p{L}+"


@dataclass
class LanguageModel:
    """Languages in order, and a row of log probabilities per known word and n-gram (length 0: words)."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]]

    def word_scores(self, word: str) -> np.ndarray:
        """Log likelihood of a word in each language; zeros when nothing of it is known."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        marked = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            grams = self.tables[n]
            total, found, end = 0.0, 0, len(marked) - n + 1
            for start in range(0, end, PIECE):
                rows = [r for i in range(start, min(start + PIECE, end)) if (r := grams.get(marked[i:i + n])) is not None]
                if rows:
                    total, found = total + np.sum(rows, axis=0), found + len(rows)
            if found:
                return total / found
        return np.zeros(len(self.languages))


def sample_languages(labelled: DataFrame, max_docs: int) -> DataFrame:
    """About ``max_docs`` rows of ``labelled(doc_id, lang, ...)``, chosen by the hash of the id; all when there are fewer.

    Each language has an equal share of the bound. One with fewer documents keeps
    them all, and leaves the rest of its share to the others.
    """
    counts = sorted((r["n"], r["lang"]) for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect())
    if sum(n for n, _ in counts) <= max_docs:
        return labelled
    limits, left = [], max_docs
    for k, (n, lang) in enumerate(counts):
        kept = min(n, max(left // (len(counts) - k), 1))
        left -= kept
        limits.append((lang, kept * 2**31 // n))
    limit = labelled.sparkSession.createDataFrame(limits, "lang string, _limit long")
    return labelled.join(F.broadcast(limit), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < F.col("_limit")).drop("_limit")


def fit(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn a model from ``docs(doc_id, text, lang)``; rows without a text or language are passed over.

    A sample of about ``max_docs`` labelled documents, rare languages included, is
    counted by Spark; only the commonest ``MAX_WORDS`` words and ``MAX_GRAMS`` n-grams
    of each length per language reach the driver.
    """
    labelled = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    sample = sample_languages(labelled, max_docs)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("part"))
    counted = words.groupBy("lang", "part").agg(F.count("*").alias("n"))
    marked = F.concat(F.lit(" "), F.col("part"), F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
        lambda i: F.struct(n.alias("size"), F.substring(marked, i, n).alias("part")))))
    parts = counted.select("lang", F.explode(grams).alias("g"), "n").groupBy("lang", "g.size", "g.part").agg(
        F.sum("n").alias("n"))
    table = counted.select("lang", F.lit(0).alias("size"), "part", "n").unionByName(parts)
    by_size = Window.partitionBy("lang", "size")
    top = table.select("*", F.sum("n").over(by_size).alias("total"),
                       F.row_number().over(by_size.orderBy(F.desc("n"), "part")).alias("place"))
    rows = top.where(F.col("place") <= F.when(F.col("size") == 0, MAX_WORDS).otherwise(MAX_GRAMS)).toPandas()
    languages = sorted(rows["lang"].unique())
    tables: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
    column = {lang: k for k, lang in enumerate(languages)}
    floor = {(r.lang, r.size): np.log(0.5 / r.total) for r in rows.drop_duplicates(["lang", "size"]).itertuples()}
    for r in rows.itertuples():
        entry = tables[r.size].get(r.part)
        if entry is None:
            entry = tables[r.size][r.part] = np.array([floor.get((lang, r.size), 0.0) for lang in languages])
        entry[column[r.lang]] = np.log(r.n / r.total)
    return LanguageModel(languages, tables)


class _Remembered(dict):
    """Row numbers of words in a growing matrix of their scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        k = len(self)
        if k == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[k] = self.model.word_scores(word)
        self[word] = k
        return k


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    Whole texts are read; only the text is looked at. A NULL text, one without a
    letter, or any text under a model without languages gives ``und`` with score
    0. Ties go to the first language by name. Columns of ``docs`` with the new
    names are replaced.
    """
    docs, names = set_apart(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        letters = regex.compile(LETTERS)
        known = _Remembered(model)

        def judge(text: str | None) -> tuple[str, float]:
            words = letters.findall(text.lower()) if text and model.languages else []
            if not words:
                return UNKNOWN, 0.0
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            total = np.zeros(len(model.languages))
            for start in range(0, len(words), 100_000):
                places = [known[w] for w in words[start:start + 100_000]]
                total += known.rows[places].sum(axis=0)
            best = int(total.argmax())
            return model.languages[best], float(1 / np.exp(total - total[best]).sum())

        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=["lang_pred", "score"])

    # Marked so, the prediction isn't run a second time for a filter on its result.
    predict = F.pandas_udf(run, "lang_pred string, score double").asNondeterministic()
    return docs.select("*", predict("text").alias("_p")).select(*named_back(names, "lang_pred", "score"), "_p.lang_pred", "_p.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
