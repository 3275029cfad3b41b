"""Computed verdicts for descriptive claims about crash counts.

Each check is one small aggregation that returns the observed figure and
whether the claim holds; ``holds`` is NULL when there is no data or the
denominator is zero. These are descriptive comparisons, not significance
tests.

Every check accepts an optional ``weight`` column, so it can run either on
crash rows (each row counts once) or on a pre-aggregated profile whose ``n``
column holds row counts. Running several checks on one shared profile lets a
report read each feed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.operators.frequencies import tied_extremes


def _count_where(cond: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def month_lift(month_of_row: Column, month: int, weight: str | None = None) -> Column:
    """Aggregate ``(n_month, n_dated, lift, holds)``: does ``month`` exceed the mean month?"""
    n_month, n_dated = _count_where(month_of_row == month, weight), _count_where(month_of_row.isNotNull(), weight)
    lift = F.when(n_dated > 0, (n_month * 12).cast("double") / n_dated)
    return F.struct(n_month.alias("n_month"), n_dated.alias("n_dated"), lift.alias("lift"), (lift > 1).alias("holds"))


def count_ratio(a: Column, b: Column, threshold: float, inclusive: bool = False, weight: str | None = None) -> Column:
    """Aggregate ``(n_a, n_b, ratio, holds)``: do rows meeting ``a`` outnumber those meeting ``b``?"""
    n_a, n_b = _count_where(a, weight), _count_where(b, weight)
    ratio = F.when(n_b > 0, n_a.cast("double") / n_b)
    holds = ratio >= threshold if inclusive else ratio > threshold
    return F.struct(n_a.alias("n_a"), n_b.alias("n_b"), ratio.alias("ratio"), holds.alias("holds"))


def check_month_lift(df: DataFrame, month: int, month_col: str | Column = "month", weight: str | None = None) -> DataFrame:
    """Does ``month`` exceed the mean month? ``lift = 12 * n_month / n_dated``, holds when > 1.

    ``month_col`` is the month 1-12 of each row (NULL when undated); ``n_dated``
    counts rows with a month. ``lift`` and ``holds`` are NULL when it is 0.
    """
    m = F.col(month_col) if isinstance(month_col, str) else month_col
    return df.agg(month_lift(m, month, weight).alias("figure")).select("figure.*")


def check_ratio(df: DataFrame, a: Column, b: Column, threshold: float, inclusive: bool = False,
                weight: str | None = None) -> DataFrame:
    """Do rows meeting ``a`` outnumber rows meeting ``b`` by ``threshold``?

    ``ratio = n_a / n_b``; holds when ``ratio > threshold`` (``>=`` when
    ``inclusive``). Rows where a condition is NULL count in neither group.
    """
    return df.agg(count_ratio(a, b, threshold, inclusive, weight).alias("figure")).select("figure.*")


def check_rank(df: DataFrame, key: str, expected: Sequence, k: int = 1, end: str = "top",
               weight: str | None = None) -> DataFrame:
    """Are the ``k`` most (``top``) or least (``bottom``) frequent keys all in ``expected``?

    Counts rows per non-NULL key; every key whose rank is at most ``k`` is
    observed, ties included. Returns one row: ``observed`` (the keys sorted
    ascending, as text joined with ``,``) and ``holds``; both NULL without data.
    """
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(n.alias("n"))
    return observed_and_holds(tied_extremes(counts, key, k=k, end=end), expected)


def observed_and_holds(keys_df: DataFrame, expected: Sequence) -> DataFrame:
    """Turn a sorted ``keys`` array column into ``observed`` text and ``holds``."""
    keys = F.col("keys")
    known = keys.isNotNull() & (F.size(keys) > 0)
    observed = F.when(known, F.array_join(keys.cast("array<string>"), ","))
    in_expected = F.forall(keys, lambda x: x.isin(*list(expected)))
    others = [c for c in keys_df.columns if c != "keys"]
    return keys_df.select(*others, observed.alias("observed"), F.when(known, in_expected).alias("holds"))


def both_hold(a: Column, b: Column) -> Column:
    """``a AND b``, but NULL whenever either is NULL."""
    return F.when(a.isNotNull() & b.isNotNull(), a & b)


def format_figure(c: Column, decimals: int = 4) -> Column:
    """A ratio as text rounded half up with exactly ``decimals`` decimals; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", F.round(c, decimals)))
