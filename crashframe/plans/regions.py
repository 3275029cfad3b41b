"""The two cleaned feeds stacked with a ``region`` column.

Calendar reports only need each crash's date and hour, so the stacked frame
projects just those; Catalyst prunes the raw scans to the two or three text
columns they come from. One union feeds one grouped shuffle for both regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions import hour_of_day, hour_of_hh_mm
from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.schemas import NYC, SRB
from crashframe.sources.tables import load_nyc_raw, load_srb_raw

REGIONS = [NYC, SRB]


def nyc_calendar(nyc_clean: DataFrame) -> DataFrame:
    """``region, crash_date, hour, id`` of cleaned city rows; the hour comes from ``crash_time``
    whether or not the date is known."""
    return nyc_clean.select(
        F.lit(NYC).alias("region"),
        "crash_date",
        hour_of_hh_mm(F.col("crash_time")).alias("hour"),
        F.col("collision_id").alias("id"),
    )


def srb_calendar(srb_clean: DataFrame) -> DataFrame:
    """``region, crash_date, hour, id`` of cleaned national rows; the hour comes from ``timestamp``."""
    return srb_clean.select(
        F.lit(SRB).alias("region"),
        "crash_date",
        hour_of_day("timestamp").alias("hour"),
        "id",
    )


def stacked_calendar(nyc_clean: DataFrame, srb_clean: DataFrame) -> DataFrame:
    return nyc_calendar(nyc_clean).unionByName(srb_calendar(srb_clean))


# Cleaned columns the calendar frame is built from.
NYC_CALENDAR_COLUMNS = ["crash_date", "crash_time", "collision_id"]
SRB_CALENDAR_COLUMNS = ["id", "crash_date", "timestamp"]


def load_cleaned(spark: SparkSession, tables_dir: str, nyc_columns=None, srb_columns=None) -> tuple[DataFrame, DataFrame]:
    """The cleaned city and national tables read from ``tables_dir``, optionally limited to some columns."""
    return (
        clean_nyc(load_nyc_raw(spark, tables_dir), columns=nyc_columns),
        clean_srb(load_srb_raw(spark, tables_dir), columns=srb_columns),
    )


def load_stacked_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stacked_calendar(*load_cleaned(spark, tables_dir, NYC_CALENDAR_COLUMNS, SRB_CALENDAR_COLUMNS))
