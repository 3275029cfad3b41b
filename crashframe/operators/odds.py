"""Logistic model of an outcome over categories, fitted by Newton steps on counts that Spark sums up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps end when no coefficient moves by more than this; each step squares the error.
TOLERANCE = 1e-9
MAX_STEPS = 100


def _sums(cells: DataFrame, dimensions: list[str], index: dict, weights: np.ndarray) -> pd.DataFrame:
    """The loss, gradient and curvature at ``weights`` (intercept first), as sums over all cells: ``i, j, value``.

    ``i = j = -1`` is the loss, ``j = -1`` the gradient. Categories of one dimension never meet, so the sums are as
    many as the pairs of categories seen together.
    """
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in batches:
            at = [np.zeros(len(cell), dtype=np.int64)] + [cell[d].map(index[d]).to_numpy(np.int64) for d in dimensions]
            n, hits = cell["n"].to_numpy(float), cell["hits"].to_numpy(float)
            score = sum(weights[a] for a in at)
            expected = 1 / (1 + np.exp(-score))
            none = np.full(len(cell), -1)
            parts = [(none, none, n * np.logaddexp(0, score) - hits * score)]
            parts += [(a, none, n * expected - hits) for a in at]
            parts += [(a, b, n * expected * (1 - expected)) for k, a in enumerate(at) for b in at[k:]]
            sums = pd.DataFrame({c: np.concatenate([p[k] for p in parts]) for k, c in enumerate(("i", "j", "value"))})
            yield sums.groupby(["i", "j"], as_index=False)["value"].sum()

    sums = cells.mapInPandas(of_batches, "i long, j long, value double")
    return sums.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()


def _newton_step(gradient: np.ndarray, curvature: pd.DataFrame, penalty: np.ndarray, wide: slice) -> np.ndarray:
    """Solve for the step; the categories in ``wide`` never meet each other and are eliminated first."""
    size, start = len(gradient), wide.start
    diagonal = penalty.copy()
    i, j, value = (curvature[c].to_numpy() for c in ("i", "j", "value"))
    np.add.at(diagonal, i[i == j], value[i == j])
    narrow = np.zeros((start, start))
    across = np.zeros((start, size - start))
    inner, outer = (i != j) & (j < start), (i != j) & (j >= start)
    narrow[i[inner], j[inner]] = value[inner]
    narrow += narrow.T + np.diag(diagonal[:start])
    across[i[outer], j[outer] - start] = value[outer]
    scaled = across / diagonal[start:]
    first = np.linalg.solve(narrow - scaled @ across.T, gradient[:start] - scaled @ gradient[start:])
    return np.concatenate([first, (gradient[start:] - across.T @ first) / diagonal[start:]])


def category_odds(cells: DataFrame, dimensions: list[str]) -> dict[tuple[str, str], float]:
    """Coefficient of each ``(dimension, category)``, the other dimensions held equal.

    ``cells`` is a stored table with one row per combination of categories, its rows ``n`` and those with the outcome
    ``hits``. The coefficients minimise the negative log-likelihood plus half the sum of their squares; the
    intercept is free. The driver holds one number per pair of categories seen together; name the dimension with
    the most categories last. When all rows or none have the outcome, every coefficient is 0.
    """
    found = {d: sorted(r[0] for r in cells.select(d).distinct().collect()) for d in dimensions}
    names = [(d, c) for d in dimensions for c in found[d]]
    index = {d: {} for d in dimensions}
    for k, (d, c) in enumerate(names, 1):
        index[d][c] = k
    n, hits = cells.agg(F.sum("n"), F.sum("hits")).first()
    if not n or hits in (0, n):
        return dict.fromkeys(names, 0.0)
    penalty = np.array([0.0] + [1.0] * len(names))
    wide = slice(len(penalty) - len(found[dimensions[-1]]), len(penalty))
    weights = np.zeros(len(penalty))
    weights[0] = np.log(hits / (n - hits))
    step, best = np.zeros(len(penalty)), np.inf
    for _ in range(MAX_STEPS):
        sums = _sums(cells, dimensions, index, weights + step)
        loss = sums.loc[sums["i"] < 0, "value"].sum() + (penalty * (weights + step) ** 2).sum() / 2
        if loss > best + 1e-9 * abs(best):
            step /= 2
            continue
        weights, best = weights + step, loss
        slope = sums[(sums["i"] >= 0) & (sums["j"] < 0)]
        gradient = penalty * weights
        gradient[slope["i"].to_numpy()] += slope["value"].to_numpy()
        step = -_newton_step(gradient, sums[sums["j"] >= 0], penalty, wide)
        if np.abs(step).max() < TOLERANCE:
            return dict(zip(names, (weights + step)[1:].tolist()))
    raise RuntimeError("the coefficients did not settle")
