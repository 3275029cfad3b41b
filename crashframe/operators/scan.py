"""Running totals along an ordered column, split so no group lands in one task.

A running sum or maximum over a whole group (for example every line of one
delivered file) would normally be a window partitioned by the group, which
puts the entire group into a single task. Here the ordering column is cut
into fixed-size chunks: each chunk is scanned by its own window task, and the
carry into each chunk comes from a small table of per-chunk totals (one row
per chunk) scanned per group. The work per task is bounded by the chunk size
however large a group grows, and the carry join is keyed by chunk, so it is
as evenly spread as the chunks themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 20


@dataclass(frozen=True)
class Running:
    """One running total: ``name`` = running ``how`` (``sum`` or ``max``) of ``value``."""

    name: str
    value: Column
    how: str = "sum"
    exclusive: bool = False


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    totals: Sequence[Running],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add one column per :class:`Running` spec, computed within ``group`` in ascending ``order``.

    ``order`` must be an integral column such as a line number. With
    ``exclusive`` the current row is not included. An empty running sum is 0;
    an empty running maximum is NULL. All totals share one pass.
    """
    for spec in totals:
        if spec.how not in ("sum", "max"):
            raise ValueError("how must be 'sum' or 'max'")
    agg = {"sum": F.sum, "max": F.max}
    chunk = F.floor(F.col(order) / chunk_rows).alias("_chunk")
    values = [spec.value.alias(f"_v_{i}") for i, spec in enumerate(totals)]
    with_values = df.select("*", chunk, *values)

    chunk_totals = with_values.groupBy(*group, "_chunk").agg(
        *[agg[s.how](f"_v_{i}").alias(f"_t_{i}") for i, s in enumerate(totals)]
    )
    before_chunk = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = chunk_totals.select(
        *group, "_chunk", *[agg[s.how](f"_t_{i}").over(before_chunk).alias(f"_c_{i}") for i, s in enumerate(totals)]
    )

    local_cols = []
    for i, spec in enumerate(totals):
        end = -1 if spec.exclusive else Window.currentRow
        within = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
        local_cols.append(agg[spec.how](f"_v_{i}").over(within).alias(f"_l_{i}"))
    local = with_values.select("*", *local_cols)
    joined = local.join(carries, on=[*group, "_chunk"], how="left")

    results = []
    for i, spec in enumerate(totals):
        carry, here = F.col(f"_c_{i}"), F.col(f"_l_{i}")
        if spec.how == "sum":
            results.append((F.coalesce(carry, F.lit(0)) + F.coalesce(here, F.lit(0))).alias(spec.name))
        else:
            results.append(F.greatest(carry, here).alias(spec.name))
    helpers = {"_chunk"} | {f"_{p}_{i}" for i in range(len(totals)) for p in "vlc"}
    return joined.select(*[c for c in joined.columns if c not in helpers], *results)


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: Column,
    name: str,
    how: str = "sum",
    exclusive: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add column ``name``: the running ``sum`` or ``max`` of ``value`` within ``group``."""
    return running_totals(df, group, order, [Running(name, value, how, exclusive)], chunk_rows)
