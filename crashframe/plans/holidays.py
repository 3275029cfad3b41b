"""Crash dates against their usual level: days that stand out, and tests of even spread."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.functions import day_name, month_of_year
from crashframe.plans.calendar import crashes_by_date

WEEKS_AROUND = 4


def full_calendar(counts: DataFrame) -> DataFrame:
    """``region, crash_date, n`` with a row for every date from a region's first to its last, 0 where it has none.

    ``counts`` has one row per region and date with crashes; the result is bounded
    by the length of the calendar, whatever the number of crashes.
    """
    ends = counts.groupBy("region").agg(F.min("crash_date").alias("first"), F.max("crash_date").alias("last"))
    dates = ends.select("region", F.explode(F.sequence("first", "last")).alias("crash_date"))
    return dates.join(counts, ["region", "crash_date"], "left").select(
        "region", "crash_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def daily_lift(calendar: DataFrame, weeks: int = WEEKS_AROUND) -> DataFrame:
    """``region, crash_date, n, usual, lift``: each date against the same weekday in the ``weeks`` before and after.

    ``calendar`` has every date of a region. Dates beyond its ends take no part in the mean.
    """
    by_date = Window.partitionBy("region").orderBy("crash_date")
    around = F.array_compact(F.array(*[step("n", 7 * k).over(by_date) for k in range(1, weeks + 1) for step in (F.lag, F.lead)]))
    total = F.aggregate("around", F.lit(0).cast("bigint"), lambda a, b: a + b)
    usual = F.when(F.size("around") > 0, total.cast("double") / F.size("around"))
    lifted = calendar.withColumn("around", around).withColumn("usual", usual)
    return lifted.select("region", "crash_date", "n", "usual",
                         F.when(F.col("usual") > 0, F.col("n") / F.col("usual")).alias("lift"))


def daily_crash_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's crashes against the same weekday in the four weeks before and after it, per region."""
    return daily_lift(full_calendar(crashes_by_date(spark, tables_dir)))


def chi_square_tail(x: float, df: int) -> float | None:
    """Probability that a chi-square variable with ``df`` degrees of freedom is at least ``x``; None for 0 degrees."""
    if df == 0:
        return None
    if x <= 0:
        return 1.0
    half = x / 2
    tail, a = (math.erfc(math.sqrt(half)), 0.5) if df % 2 else (math.exp(-half), 1.0)
    while a < df / 2:
        tail += math.exp(a * math.log(half) - half - math.lgamma(a + 1))
        a += 1
    return min(tail, 1.0)


def spread_tests(calendar: DataFrame) -> DataFrame:
    """Pearson's test that crashes spread evenly over the dates of each month and weekday.

    Gives ``region, dimension, statistic, df, p_value``, two rows per region.
    """
    parts = F.array(*[F.struct(F.lit(name).alias("dimension"), part(F.col("crash_date")).cast("string").alias("category"))
                      for name, part in (("month", month_of_year), ("day_name", day_name))])
    counts = calendar.select("region", "n", F.inline(parts)).groupBy("region", "dimension", "category").agg(
        F.sum("n").alias("observed"), F.count(F.lit(1)).alias("dates"))
    whole = Window.partitionBy("region", "dimension")
    expected = F.sum("observed").over(whole) * F.col("dates").cast("double") / F.sum("dates").over(whole)
    off = F.col("observed") - F.col("expected")
    tests = counts.withColumn("expected", expected).groupBy("region", "dimension").agg(
        F.sum(off * off / F.col("expected")).alias("statistic"), (F.count(F.lit(1)) - 1).cast("int").alias("df"))
    # A handful of rows reach this function.
    tail = F.udf(lambda statistic, df: chi_square_tail(statistic, df), "double")
    return tests.withColumn("p_value", F.round(tail("statistic", "df"), 6))


def calendar_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Are crashes spread unevenly over months and weekdays beyond chance, given how many days each has?"""
    return spread_tests(full_calendar(crashes_by_date(spark, tables_dir)))
