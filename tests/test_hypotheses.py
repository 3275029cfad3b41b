"""Each hypothesis check with a true, a false and an empty case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashframe.operators.hypotheses import check_month_lift, check_rank, check_ratio, format_figure
from crashframe.plans.hypotheses import hypothesis_report, nyc_profile, srb_profile


def dates(spark, values):
    return spark.createDataFrame([(v,) for v in values], "crash_date date")


def test_month_lift(spark):
    july_heavy = dates(spark, [dt.date(2021, 7, 1), dt.date(2021, 7, 2), dt.date(2021, 1, 1), None])
    row = check_month_lift(july_heavy.select(F.month("crash_date").alias("month")), 7).collect()[0]
    assert (row.n_month, row.n_dated, row.holds) == (2, 3, True) and row.lift == 8.0
    row = check_month_lift(july_heavy.select(F.month("crash_date").alias("month")), 12).collect()[0]
    assert (row.n_month, row.lift, row.holds) == (0, 0.0, False)
    empty = dates(spark, [None]).select(F.month("crash_date").alias("month"))
    row = check_month_lift(empty, 7).collect()[0]
    assert (row.n_dated, row.lift, row.holds) == (0, None, None)


def test_ratio(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    k = F.col("k")
    row = check_ratio(df, k == "a", k == "b", 2.0, inclusive=True).collect()[0]
    assert (row.n_a, row.n_b, row.ratio, row.holds) == (2, 1, 2.0, True)
    row = check_ratio(df, k == "a", k == "b", 2.0).collect()[0]
    assert row.holds is False
    row = check_ratio(df, k == "a", k == "c", 1.0).collect()[0]
    assert (row.n_b, row.ratio, row.holds) == (0, None, None)


def test_rank(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), ("y",), ("z",)], "k string")
    row = check_rank(df, "k", ["x", "y"], k=1).collect()[0]
    assert (row.observed, row.holds) == ("x,y", True)
    row = check_rank(df, "k", ["x"], k=1).collect()[0]
    assert (row.observed, row.holds) == ("x,y", False)
    row = check_rank(df, "k", ["z"], k=1, end="bottom").collect()[0]
    assert (row.observed, row.holds) == ("z", True)
    empty = spark.createDataFrame([], "k string")
    row = check_rank(empty, "k", ["x"]).collect()[0]
    assert (row.observed, row.holds) == (None, None)


def test_rank_sorts_numbers_numerically(spark):
    df = spark.createDataFrame([(9,), (9,), (10,), (10,)], "k int")
    assert check_rank(df, "k", [9, 10]).collect()[0].observed == "9,10"


def test_format_figure(spark):
    df = spark.createDataFrame([(1.00005,), (2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(format_figure(F.col("x"))).collect()] == ["1.0001", "2.5000", None]


def test_report_has_eleven_rows_even_without_data(spark):
    nyc = spark.createDataFrame(
        [], "crash_date date, crash_time string, contributing_factor_vehicle_1 string")
    srb = spark.createDataFrame(
        [], "crash_date date, timestamp timestamp_ntz, damage string, broj_vozila string")
    rows = hypothesis_report(nyc_profile(nyc), srb_profile(srb)).collect()
    assert len(rows) == 11
    assert {(r.hypothesis, r.region) for r in rows} == {
        ("H1", "nyc"), ("H2", "srb"), ("H3", "nyc"), ("H3", "srb"), ("H4", "nyc"), ("H5", "nyc"),
        ("H5", "srb"), ("H6", "nyc"), ("H6", "srb"), ("H7", "srb"), ("H8", "srb")}
    assert all(r.holds is None and r.observed is None for r in rows)
