"""Side-by-side comparison of per-region distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_regions(stacked: DataFrame, key: str, regions: Sequence[str]) -> DataFrame:
    """Pivot a stacked ``(region, key, n, pct)`` table to one row per key.

    Columns are ``key`` then ``<region>_n, <region>_pct`` for each region in
    order; a key absent from a region gets 0 and 0.0. Planned as a conditional
    aggregation over the already aggregated rows, so it needs no extra pass to
    discover the region values.
    """
    aggs = []
    for r in regions:
        aggs.append(F.coalesce(F.sum(F.when(F.col("region") == r, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{r}_n"))
        aggs.append(F.coalesce(F.sum(F.when(F.col("region") == r, F.col("pct"))), F.lit(0.0)).alias(f"{r}_pct"))
    return stacked.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
