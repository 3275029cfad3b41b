"""Frequency tables, shares and rankings.

Counting is a grouped ``count`` (partial aggregation on the map side, so a
hot key such as the missing marker is pre-counted in every task before the
shuffle). Shares are computed over the already aggregated rows, whose number
is bounded by the number of distinct keys, never by the number of crashes.
Rankings use ``orderBy(...).limit`` (``TakeOrderedAndProject``) or a filtered
``row_number``/``rank`` window, which Spark turns into a per-task group limit
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KeyLike = str | Column


def _key(key: KeyLike, name: str | None) -> tuple[Column, str]:
    if isinstance(key, str):
        return F.col(key).alias(name or key), name or key
    if name is None:
        raise ValueError("a Column key needs a name")
    return key.alias(name), name


def _pct(n: Column, total: Column) -> Column:
    return n.cast("double") * 100 / total


def _with_share(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's share of its ``by`` group; without groups the total is one number, so no key is moved for it."""
    total = F.sum("n").over(Window.partitionBy(*by)) if by else counts.agg(F.sum("n")).scalar()
    return counts.withColumn("pct", _pct(F.col("n"), total))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column, NULL included as one row."""
    return df.select(col).distinct()


def value_counts(df: DataFrame, key: KeyLike, name: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-NULL key (within each ``by`` group); unseen keys get no row."""
    k, name = _key(key, name)
    return (
        df.select(*by, k)
        .where(F.col(name).isNotNull())
        .groupBy(*by, name)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def share_of_all_rows(df: DataFrame, key: KeyLike, name: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Counts per non-NULL key with ``pct`` = 100 * n / all rows of the ``by`` group.

    Rows with a NULL key get no output row but stay in the denominator, so the
    shares may sum to less than 100.
    """
    k, name = _key(key, name)
    counts = df.select(*by, k).groupBy(*by, name).agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts, by).where(F.col(name).isNotNull())


def share_of_known_rows(df: DataFrame, key: KeyLike, name: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Counts per key with ``pct`` = 100 * n / rows whose key is known; sums to 100."""
    k, name = _key(key, name)
    counts = value_counts(df, k, name, by)
    return _with_share(counts, by)


def grouped_value_counts(df: DataFrame, group: KeyLike, key: KeyLike, group_name: str | None = None,
                         key_name: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Counts of each observed (group, key) pair; rows where either is NULL are left out."""
    g, group_name = _key(group, group_name)
    k, key_name = _key(key, key_name)
    return (
        df.select(*by, g, k)
        .na.drop(subset=[group_name, key_name])
        .groupBy(*by, group_name, key_name)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sort_by_frequency(counts: DataFrame, key: str) -> DataFrame:
    """Order by descending count, ties by key ascending (binary string order)."""
    return counts.orderBy(F.col("n").desc(), F.col(key).asc())


def top_k(counts: DataFrame, key: str | Sequence[str], k: int = 10, offset: int = 0) -> DataFrame:
    """Places ``offset + 1`` to ``offset + k`` of the ranking by descending ``n``.

    Ties break on the key columns ascending. A ``position`` column gives the
    place. Planned as one ``TakeOrderedAndProject``; only k + offset rows per
    task reach the final sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordering = [F.col("n").desc(), *[F.col(c).asc() for c in keys]]
    ranked = counts.orderBy(*ordering)
    if offset:
        ranked = ranked.offset(offset)
    head = ranked.limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*ordering)) + offset)


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """Places 1 to ``k`` by descending ``n`` (ties by key) within each group.

    The filtered ``row_number`` is planned with a per-task group limit ahead
    of the shuffle, so a large group is cut to k rows locally first.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(key).asc())
    return counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` rows, or the smallest by ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def tied_extremes(counts: DataFrame, key: str, k: int = 1, end: str = "top", by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group, the sorted keys whose rank is at most ``k`` as an array.

    Rank is 1 plus the number of keys with a strictly higher count (``top``) or
    strictly lower count (``bottom``), so tied keys are all kept. Returns
    ``by`` columns and ``keys`` (ascending); works on aggregated rows only.
    """
    if end not in ("top", "bottom"):
        raise ValueError("end must be 'top' or 'bottom'")
    order = F.col("n").desc() if end == "top" else F.col("n").asc()
    ranked = counts.withColumn("_rank", F.rank().over(Window.partitionBy(*by).orderBy(order)))
    return (
        ranked.where(F.col("_rank") <= k)
        .groupBy(*by)
        .agg(F.array_sort(F.collect_list(key)).alias("keys"))
    )
