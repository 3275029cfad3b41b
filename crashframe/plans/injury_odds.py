"""What makes a city crash more likely to injure someone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions import day_name, day_period_index, day_period_label, hour_of_hh_mm
from crashframe.operators.latest import FILE_COL, ROW_COL, delivery_order, latest_rows, with_delivery_order
from crashframe.operators.odds import category_odds
from crashframe.plans.cleaning import clean_nyc
from crashframe.sources.tables import load_nyc_raw, written
from crashframe.sources.workspace import new_work_dir

DIMENSIONS = ["period", "day_name", "borough", "factor"]


def injury_odds(nyc_clean: DataFrame) -> DataFrame:
    """``dimension, category, crashes, injury_crashes, odds_ratio`` by time of day, weekday, borough and first cause.

    ``nyc_clean`` has each crash once. Crashes without a date, a readable hour or a total of injuries are left out. An
    odds ratio above 1 means more injuries than crashes have that differ in this category alone.
    """
    spark = nyc_clean.sparkSession
    period = day_period_label(day_period_index(hour_of_hh_mm(F.col("crash_time"))))
    rows = nyc_clean.select(period.alias("period"), day_name("crash_date").alias("day_name"), "borough",
                            F.col("contributing_factor_vehicle_1").alias("factor"), (F.col("Total_injuries") > 0).cast("int").alias("hit"))
    counts = rows.na.drop(subset=["period", "day_name", "hit"]).groupBy(*DIMENSIONS).agg(F.count("*").alias("n"), F.sum("hit").alias("hits"))
    cells = written(spark, counts, new_work_dir(spark, "injury_cells"))
    odds = spark.createDataFrame([(d, c, math.exp(w)) for (d, c), w in category_odds(cells, DIMENSIONS).items()],
                                 "dimension string, category string, odds_ratio double")
    each = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in DIMENSIONS]))
    totals = cells.select("n", "hits", each).groupBy("dimension", "category").agg(
        F.sum("n").alias("crashes"), F.sum("hits").alias("injury_crashes"))
    return totals.join(odds, ["dimension", "category"]).select("dimension", "category", "crashes", "injury_crashes", "odds_ratio")


def nyc_injury_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How time of day, weekday, borough and cause each change a city crash's odds of injuring someone."""
    columns = ["collision_id", "crash_date", "crash_time", "borough", "contributing_factor_vehicle_1", "Total_injuries", FILE_COL, ROW_COL]
    delivered = clean_nyc(with_delivery_order(load_nyc_raw(spark, tables_dir)), columns=columns)
    return injury_odds(latest_rows(delivered, "collision_id", delivery_order()))
