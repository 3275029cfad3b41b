"""Quality scores by a vote of the most similar labelled documents.

Texts become TF-IDF vectors over their words, and over their shape: pairs of
neighbouring character kinds, repeated words and repeated lines. Each of the two is
reduced to a few latent dimensions, and the labelled documents show how much the
words count beside the shape. The labelled vectors are few enough to broadcast; every
document is compared with all of them, a block at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.text import fold, hash_sample, named_back, set_apart
from crashframe.sources.tables import load_table

#: Bound of the labelled sample that the classifier keeps.
MAX_LABELLED = 4_000
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK = 512
PASS_SCORE = 0.3

KINDS = 32
SHAPES = KINDS * KINDS + 2
#: Words are hashed to so many terms.
WORD_TERMS = 8_192
TERMS = SHAPES + WORD_TERMS
#: The shape terms and the word terms of a vector; each part has its own latent dimensions.
PARTS = (slice(0, SHAPES), slice(SHAPES, TERMS))
#: Shares of the words in the similarity to choose from; the shape has the rest.
WORD_SHARES = (0.5, 0.75, 0.9, 0.25, 0.1, 0.03)
WORD = re.compile(r"\w+")


def _kinds() -> np.ndarray:
    """Kind of each byte: lower case (with all non-ASCII), upper case, digit, blank, line break, or its own mark."""
    kind = np.zeros(256, np.int64)
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kind[marks] = [5 + k % (KINDS - 5) for k in range(len(marks))]
    kind[ord("A"):ord("Z") + 1] = 1
    kind[ord("0"):ord("9") + 1] = 2
    kind[:33] = 3
    kind[10] = 4
    return kind


KIND_OF_BYTE = _kinds()


def term_frequencies(text: str | None) -> np.ndarray:
    """Square roots of the relative frequency of each term; zeros for a text without any."""
    text = text or ""
    kinds = KIND_OF_BYTE[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    counts = np.zeros(TERMS, np.float32)
    if len(kinds) > 1:
        pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        counts[:KINDS * KINDS] = pairs / (len(kinds) - 1)
    words, lines = text.split(), text.split("\n")
    counts[SHAPES - 2] = sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)
    counts[SHAPES - 1] = 1 - len(set(lines)) / len(lines)
    tally = Counter(WORD.findall(text.lower()))
    if tally:
        places = np.fromiter((crc32(w.encode("utf-8", "replace")) % WORD_TERMS for w in tally), np.int64, len(tally))
        counts[SHAPES:] = np.bincount(places, np.fromiter(tally.values(), float, len(tally)), WORD_TERMS) / tally.total()
    return np.sqrt(counts)


def latent_directions(x: np.ndarray) -> np.ndarray:
    """The ``DIMENSIONS`` main directions of the rows of ``x`` as columns, by subspace iteration; zeros for lacking ones."""
    found = np.zeros((x.shape[1], DIMENSIONS), np.float32)
    width = min(2 * DIMENSIONS, *x.shape)
    if width:
        basis = np.random.default_rng(0).standard_normal((x.shape[1], width)).astype(np.float32)
        for _ in range(8):
            basis, _ = np.linalg.qr(x.T @ (x @ basis))
        _, _, turned = np.linalg.svd(x @ basis, full_matrices=False)
        main = basis @ turned[:DIMENSIONS].T
        found[:, :main.shape[1]] = main
    return found


def vote(cosine: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Mean label of the nearest labelled vectors of each row, each weighted by its cosine similarity."""
    k = min(NEIGHBOURS, cosine.shape[1])
    nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-9)
    return np.clip((weight * labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def best_word_share(vectors: np.ndarray, labels: np.ndarray) -> float:
    """The share of the words by which the other labelled vectors tell each one's label best."""
    shape, words = vectors[:, :DIMENSIONS], vectors[:, DIMENSIONS:]
    errors = np.zeros(len(WORD_SHARES))
    for start in range(0, len(labels), BLOCK):
        own = np.arange(start, min(start + BLOCK, len(labels)))
        by_shape, by_words = shape[own] @ shape.T, words[own] @ words.T
        for n, share in enumerate(WORD_SHARES):
            cosine = (1 - share) * by_shape + share * by_words
            cosine[own - start, own] = -1
            errors[n] += ((vote(cosine, labels) - labels[own]) ** 2).sum()
    return WORD_SHARES[int(errors.argmin())]


@dataclass
class NeighbourModel:
    """Term weights, the latent projection of each part, and labelled unit vectors with their labels."""

    weights: np.ndarray
    projections: list[np.ndarray]
    vectors: np.ndarray
    labels: np.ndarray
    word_share: float = WORD_SHARES[0]

    def units(self, frequencies: np.ndarray) -> np.ndarray:
        """Latent unit vectors of the shape and of the words, side by side."""
        weighted = frequencies * self.weights
        latent = [weighted[:, part] @ projection for part, projection in zip(PARTS, self.projections)]
        return np.concatenate([v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12) for v in latent], axis=1)

    def weigh(self, units: np.ndarray) -> np.ndarray:
        return units * np.sqrt(np.repeat([1 - self.word_share, self.word_share], DIMENSIONS))

    def scores(self, frequencies: np.ndarray) -> np.ndarray:
        """Vote of the labelled vectors; 0.5 without any."""
        if not len(self.labels):
            return np.full(len(frequencies), 0.5)
        return vote(self.weigh(self.units(frequencies)) @ self.vectors.T, self.labels)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourModel:
    """Fit on about ``max_labelled`` labelled documents, chosen by the hash of their id.

    ``labels(doc_id, quality)`` may repeat an id: its mean label counts. Rows
    without a label or id are passed over. The term vectors of the sample go to the
    driver, as the places and values of the terms that occur.
    """
    usable = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("quality"))
    sample = hash_sample(usable, "doc_id", max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = [term_frequencies(t) for t in frame["text"]]
            places = [np.flatnonzero(v).astype(np.int32) for v in vectors]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "quality": frame["quality"], "places": [p.tobytes() for p in places],
                                "terms": [v[p].tobytes() for v, p in zip(vectors, places)]})

    rows = texts.mapInPandas(run, "doc_id long, quality double, places binary, terms binary").toPandas().sort_values(
        ["doc_id", "quality"])
    x = np.zeros((len(rows), TERMS), np.float32)
    for row, places, terms in zip(x, rows["places"], rows["terms"]):
        row[np.frombuffer(places, np.int32)] = np.frombuffer(terms, np.float32)
    weights = (1 + np.log((1 + len(x)) / (1 + np.count_nonzero(x, axis=0)))).astype(np.float32)
    x *= weights
    model = NeighbourModel(weights, [latent_directions(x[:, part]) for part in PARTS],
                           np.zeros((0, len(PARTS) * DIMENSIONS)), rows["quality"].to_numpy(float))
    x /= weights
    units = np.concatenate([model.units(x[k:k + BLOCK]) for k in range(0, len(x), BLOCK)] or [model.vectors])
    model.word_share = best_word_share(units, model.labels)
    model.vectors = model.weigh(units)
    return model


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.3 on).

    Every text is read whole; NULL counts as empty and gets the score of a text
    without terms. Equal texts score alike. With no labels at all every score is
    0.5. Columns of ``docs`` with the new names are replaced.
    """
    docs, names = set_apart(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.scores(np.array([term_frequencies(t) for t in texts.iloc[k:k + BLOCK]]))
                     for k in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    scored = docs.select("*", F.pandas_udf(run, "double")("text").alias("score")).select(*named_back(names, "score", "predicted"), "score")
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from the labelled sample."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = fit(docs, labels)
    held_out = fold(F.col("doc_id"), 5) == 0
    return score_quality(docs.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")
