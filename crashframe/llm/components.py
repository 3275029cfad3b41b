"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.sources.tables import written
from crashframe.sources.workspace import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)`` but the smallest of each component.

    ``component`` is the smallest node reachable. Each round links every node's
    neighbours to its smallest one, first the larger neighbours, then the smaller
    (alternating stars), which takes a number of rounds that grows with the
    logarithm of the longest chain. Rounds are written to the shared work folder;
    only two sums per round reach the driver.
    """
    spark = edges.sparkSession

    def star(e: DataFrame, larger: bool) -> DataFrame:
        both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if not larger:
            both = both.where("b < a")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        linked = both.join(least, "a")
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else (
            linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                least.select("a", F.col("low").alias("b"))))
        return moved.where("a <> b").distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2**31)))).first())

    current = written(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), new_work_dir(spark, "components"))
    before = state(current)
    while before[0]:
        current = written(spark, star(star(current, True), False), new_work_dir(spark, "components"))
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
