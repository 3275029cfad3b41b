"""Forecasts of each region's daily crashes, with a test on the last known weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.plans.calendar import crashes_by_date
from crashframe.plans.holidays import full_calendar
from crashframe.sources.tables import written
from crashframe.sources.workspace import new_work_dir

PART_DAYS = 28
RECENT_DAYS = 56
YEAR_DAYS = 364
#: Four-week blocks forecast: the coming one, the test and those before, which show what forecasts well.
BLOCKS = 14


def block_forecasts(calendar: DataFrame) -> DataFrame:
    """Forecasts for the last blocks of four weeks: ``region, block, crash_date, n, usual, rules``.

    ``calendar`` has every date of a region. Block 0 follows its last date, block 1 ends with it.
    ``rules`` holds the forecasts of several rules, each from dates before the block alone:
    the recent mean of the weekday; the year's weekday pattern at the recent level, and at that of the last
    four weeks; the recent mean of all days.
    """
    ends = calendar.groupBy("region").agg(F.min("crash_date").alias("first"), F.max("crash_date").alias("last"))
    long_enough = ends.where(F.datediff("last", "first") >= PART_DAYS + RECENT_DAYS)
    blocks = long_enough.select("region", "first", "last", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")).select(
        "region", "first", "block", F.date_add("last", 1 - PART_DAYS * F.col("block")).alias("start")).where(
        F.datediff("start", "first") >= RECENT_DAYS)
    age = F.datediff("start", "crash_date")
    past = calendar.join(blocks, "region").where(age.between(1, YEAR_DAYS))

    def mean(days: int):
        return F.avg(F.when(age <= days, F.col("n")))

    levels = past.groupBy("region", "block").agg(
        mean(PART_DAYS).alias("month"), mean(RECENT_DAYS).alias("recent"), mean(YEAR_DAYS).alias("year"))
    weekdays = past.groupBy("region", "block", F.dayofweek("crash_date").alias("weekday")).agg(
        mean(RECENT_DAYS).alias("usual"), mean(YEAR_DAYS).alias("pattern"))
    dates = blocks.select("region", "block", F.explode(F.sequence("start", F.date_add("start", PART_DAYS - 1))).alias("crash_date"))
    share = F.when(F.col("year") > 0, F.col("pattern") / F.col("year")).otherwise(F.lit(0.0))
    return (
        dates.withColumn("weekday", F.dayofweek("crash_date"))
        .join(weekdays, ["region", "block", "weekday"]).join(levels, ["region", "block"])
        .join(calendar, ["region", "crash_date"], "left")
        .select("region", "block", "crash_date", "n", "usual",
                F.array("usual", share * F.col("recent"), share * F.col("month"), "recent").alias("rules"))
    )


def daily_forecast(calendar: DataFrame) -> DataFrame:
    """``region, crash_date, part, n, usual, forecast`` for the last four known weeks and the four after them.

    For each part the rule with the smallest absolute error over all earlier blocks is chosen; the
    forecast is the mean of that rule and the usual count, which keeps a rule that stops
    working from doing much harm. Regions with fewer than 85 dates are left out.
    """
    spark = calendar.sparkSession
    found = written(spark, block_forecasts(calendar), new_work_dir(spark, "block_forecasts"))
    errors = found.where("block > 0").select("region", "block", "n", F.posexplode("rules").alias("rule", "guess")).groupBy(
        "region", "block", "rule").agg(F.sum(F.abs(F.col("n") - F.col("guess"))).alias("error"))
    parts = spark.createDataFrame([(0, "next"), (1, "test")], "part_block int, part string")
    earlier = errors.join(F.broadcast(parts), F.col("block") > F.col("part_block")).groupBy("region", "part_block", "rule").agg(
        F.sum("error").alias("error"))
    best = earlier.groupBy("region", F.col("part_block").alias("block")).agg(F.min_by("rule", F.struct("error", "rule")).alias("rule"))
    chosen = F.get("rules", F.coalesce("rule", F.lit(0)))
    return found.join(F.broadcast(parts.withColumnRenamed("part_block", "block")), "block").join(best, ["region", "block"], "left").select(
        "region", "crash_date", "part", "n", "usual", ((F.col("usual") + chosen) / 2).alias("forecast"))


def forecast_daily_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's crashes a day over the next four weeks, and how such forecasts did over the last four."""
    calendar = full_calendar(crashes_by_date(spark, tables_dir))
    return daily_forecast(written(spark, calendar, new_work_dir(spark, "crash_calendar")))
