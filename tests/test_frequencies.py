"""Frequency tables, shares, rankings and comparisons on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashframe.operators.compare import compare_regions
from crashframe.operators.frequencies import (
    distinct_values,
    grouped_value_counts,
    share_of_all_rows,
    share_of_known_rows,
    sort_by_frequency,
    tied_extremes,
    top_k,
    top_k_per_group,
    value_counts,
)
from crashframe.plans.city import top_streets
from helpers import physical_plan, rows_of


@pytest.fixture()
def keys(spark):
    return spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")


def test_share_of_all_rows_keeps_null_in_denominator(keys):
    assert rows_of(share_of_all_rows(keys, "k")) == [("a", 2, 50.0), ("b", 1, 25.0)]


def test_share_of_known_rows(keys):
    got = {r["k"]: round(r["pct"], 2) for r in share_of_known_rows(keys, "k").collect()}
    assert got == {"a": 66.67, "b": 33.33}


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "k string")
    assert share_of_all_rows(empty, "k").collect() == []
    assert share_of_known_rows(empty, "k").collect() == []


def test_value_counts_and_distinct(keys):
    assert rows_of(value_counts(keys, "k")) == [("a", 2), ("b", 1)]
    assert sorted(distinct_values(keys, "k").collect(), key=repr) == sorted([("a",), ("b",), (None,)], key=repr)


def test_grouped_counts_drop_nulls(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", None), (None, 2)], "g string, k int")
    assert rows_of(grouped_value_counts(df, "g", "k")) == [("x", 1, 2)]


def test_sort_by_frequency_breaks_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "k string, n long")
    assert [r[0] for r in sort_by_frequency(counts, "k").collect()] == ["c", "a", "b"]


def test_top_streets_skip_modes(spark):
    streets = ["A"] * 3 + ["-"] * 2 + ["B"]
    cleaned = spark.createDataFrame([(s,) for s in streets], "on_street_name string")
    first = top_streets(cleaned, k=2, skip="first").collect()
    assert [(r[0], r[2]) for r in first] == [("-", 2), ("B", 3)]
    sentinel = top_streets(cleaned, k=2, skip="sentinel").collect()
    assert [(r[0], r[2]) for r in sentinel] == [("A", 1), ("B", 2)]


def test_top_k_is_planned_as_take_ordered(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    assert "TakeOrderedAndProject" in physical_plan(top_k(counts, "k", k=1, offset=1))


def test_top_k_per_group_ties_by_key(spark):
    counts = spark.createDataFrame(
        [("g1", "a", 5), ("g1", "b", 5), ("g1", "c", 1), ("g2", "z", 1)], "g string, k string, n long")
    got = rows_of(top_k_per_group(counts, "g", "k", 2))
    assert got == [("g1", "a", 5, 1), ("g1", "b", 5, 2), ("g2", "z", 1, 1)]


def test_tied_extremes_keep_ties(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", 1), ("e", 2)], "k string, n long")
    assert tied_extremes(counts, "k", k=1).collect()[0]["keys"] == ["a", "b"]
    assert tied_extremes(counts, "k", k=2).collect()[0]["keys"] == ["a", "b"]
    assert tied_extremes(counts, "k", k=3).collect()[0]["keys"] == ["a", "b", "e"]
    assert tied_extremes(counts, "k", k=1, end="bottom").collect()[0]["keys"] == ["c", "d"]


def test_compare_regions_fills_absent_keys(spark):
    stacked = spark.createDataFrame(
        [("nyc", 1, 3, 75.0), ("nyc", 2, 1, 25.0), ("srb", 2, 4, 100.0)], "region string, m int, n long, pct double")
    got = rows_of(compare_regions(stacked, "m", ["nyc", "srb"]).orderBy("m"))
    assert got == [(1, 3, 75.0, 0, 0.0), (2, 1, 25.0, 4, 100.0)]


def test_shares_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"))
    one = rows_of(share_of_all_rows(df.coalesce(1), "k"))
    many = rows_of(share_of_all_rows(df.repartition(13), "k"))
    assert one == many and abs(sum(r[2] for r in one) - 100.0) < 1e-9
