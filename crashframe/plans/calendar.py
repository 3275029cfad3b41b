"""Calendar and time-of-day distributions of both feeds, stacked by region.

Every job takes ``(spark, tables_dir)``, reads the raw tables from the folder,
cleans them and answers one question. Each plan is one union of the two
pruned scans feeding one partially aggregated shuffle keyed by
``(region, key)``; shares are computed over the aggregated rows only.
Calendar parts pool all years.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions import (
    day_name,
    day_of_month,
    day_of_year,
    day_period_index,
    day_period_label,
    is_weekend,
    iso_week,
    month_day_flag,
    month_of_year,
    quarter_of_year,
)
from crashframe.operators.compare import compare_regions
from crashframe.operators.frequencies import (
    grouped_value_counts,
    share_of_all_rows,
    share_of_known_rows,
    value_counts,
)
from crashframe.plans.regions import REGIONS, load_stacked_calendar

BY_REGION = ["region"]


def distribution_by_date_part(stacked: DataFrame, part: Callable[[Column], Column], name: str) -> DataFrame:
    """``region, <name>, n, pct``: share of all region rows per calendar part of ``crash_date``."""
    out = share_of_all_rows(stacked, part(F.col("crash_date")), name, by=BY_REGION)
    return out.select("region", name, "n", "pct")


def distribution_by_hour(stacked: DataFrame) -> DataFrame:
    """``region, hour, n, pct``: share of region rows with a known hour."""
    return share_of_known_rows(stacked, "hour", by=BY_REGION).select("region", "hour", "n", "pct")


def distribution_by_period(stacked: DataFrame, lang: str = "sr") -> DataFrame:
    """``region, period, n, pct``: share per four-hour period among rows with a known hour."""
    period = day_period_label(day_period_index(F.col("hour")), lang)
    return share_of_known_rows(stacked, period, "period", by=BY_REGION).select("region", "period", "n", "pct")


def _by_part(part: Callable[[Column], Column], name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return distribution_by_date_part(load_stacked_calendar(spark, tables_dir), part, name)

    return job


def crashes_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per quarter 1-4."""
    return _by_part(quarter_of_year, "quarter")(spark, tables_dir)


def crashes_by_iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per ISO week 1-53."""
    return _by_part(iso_week, "iso_week")(spark, tables_dir)


def crashes_by_day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per day of the year 1-366."""
    return _by_part(day_of_year, "day_of_year")(spark, tables_dir)


def crashes_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per day of the month 1-31 (not adjusted for month length)."""
    return _by_part(day_of_month, "day_of_month")(spark, tables_dir)


def crashes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per month 1-12."""
    return _by_part(month_of_year, "month")(spark, tables_dir)


def crashes_by_day_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per weekday name."""
    return _by_part(day_name, "day_name")(spark, tables_dir)


def crashes_by_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes on working days (false) and weekends (true)."""
    return _by_part(is_weekend, "is_weekend")(spark, tables_dir)


def crashes_by_month_day_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-of-month flag (0.0 on days 5-9, else 1.0) a weekend chart once computed by mistake.

    A NULL date gets 1.0, so every row has a flag and the shares sum to 100.
    """
    return _by_part(month_day_flag, "flag")(spark, tables_dir)


def crashes_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per region and calendar date; undated rows are not counted."""
    stacked = load_stacked_calendar(spark, tables_dir)
    return value_counts(stacked, "crash_date", by=BY_REGION).select("region", "crash_date", "n")


def crashes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per hour 0-23 among rows with a known hour."""
    return distribution_by_hour(load_stacked_calendar(spark, tables_dir))


def crashes_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's crashes per four-hour period, with Serbian labels."""
    return distribution_by_period(load_stacked_calendar(spark, tables_dir))


def crashes_by_day_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per region, weekday and hour: at most 168 cells per region."""
    stacked = load_stacked_calendar(spark, tables_dir)
    counts = grouped_value_counts(stacked, day_name(F.col("crash_date")), "hour", "day_name", "hour", by=BY_REGION)
    return counts.select("region", "day_name", "hour", "n")


def _compare(distribution: DataFrame, key: str) -> DataFrame:
    return compare_regions(distribution, key, REGIONS)


def compare_regions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_month(spark, tables_dir), "month")


def compare_regions_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_quarter(spark, tables_dir), "quarter")


def compare_regions_by_day_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_day_name(spark, tables_dir), "day_name")


def compare_regions_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_period(spark, tables_dir), "period")


def compare_regions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_hour(spark, tables_dir), "hour")


def compare_regions_by_iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_iso_week(spark, tables_dir), "iso_week")


def compare_regions_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_day_of_month(spark, tables_dir), "day_of_month")


def compare_regions_by_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compare(crashes_by_weekend(spark, tables_dir), "is_weekend")
