"""The study's percentages from saved CSV folders alone, in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashframe.functions import (
    day_name,
    day_of_month,
    day_of_year,
    day_period_index,
    day_period_label,
    hour_of_day,
    hour_of_hh_mm,
    iso_week,
    month_day_flag,
    month_of_year,
    parse_iso_datetime,
    quarter_of_year,
)
from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.schemas import MISSING_MARKER, NYC, NYC_CLEAN_COLUMNS, SRB, SRB_CLEAN_COLUMNS
from crashframe.sources.csv_files import read_cleaned_csv, write_csv
from crashframe.sources.tables import load_nyc_raw, load_srb_raw
from crashframe.sources.workspace import new_work_dir

DATE_REPORTS = {
    "crashes_by_quarter": quarter_of_year,
    "crashes_by_iso_week": iso_week,
    "crashes_by_day_of_year": day_of_year,
    "crashes_by_day_of_month": day_of_month,
    "crashes_by_month": month_of_year,
    "crashes_by_month_day_flag": month_day_flag,
    "crashes_by_day_name": day_name,
}
#: Reports whose shares are of the rows with a known category; the others' are of all rows.
OF_KNOWN_ROWS = ["crashes_by_period", "nyc_crashes_by_borough"]


def read_saved(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A saved cleaned table as text, with dates and wall-clock times restored from their ISO form."""
    saved = read_cleaned_csv(spark, path, StructType([StructField(c, StringType()) for c in columns]))
    return saved.withColumns({"crash_date": parse_iso_datetime("crash_date").cast("date"),
                              "timestamp": parse_iso_datetime("timestamp")})


def study_report(nyc: DataFrame, srb: DataFrame) -> DataFrame:
    """``region, report, category, n, pct`` of all reports, from one pass over each cleaned table."""
    def categories(region: str, cleaned: DataFrame, hour: Column, others: dict[str, Column]) -> DataFrame:
        reports = {name: part(F.col("crash_date")) for name, part in DATE_REPORTS.items()}
        reports |= {"crashes_by_period": day_period_label(day_period_index(hour)), **others}
        items = F.array(*[F.struct(F.lit(name).alias("report"), value.cast("string").alias("category"))
                          for name, value in reports.items()])
        return cleaned.select(F.lit(region).alias("region"), F.inline(items))

    rows = categories(NYC, nyc, hour_of_hh_mm("crash_time"), {
        "nyc_crashes_by_borough": F.nullif(F.col("borough"), F.lit(MISSING_MARKER)),
        "nyc_crashes_by_factor": F.col("contributing_factor_vehicle_1"),
    }).unionByName(categories(SRB, srb, hour_of_day("timestamp"), {
        "srb_crashes_by_severity": F.col("damage"), "srb_crashes_by_involvement": F.col("broj_vozila")}))
    counts = rows.groupBy("region", "report", "category").agg(F.count(F.lit(1)).alias("n"))
    counted = F.when(F.col("category").isNotNull() | ~F.col("report").isin(OF_KNOWN_ROWS), F.col("n"))
    total = F.sum(counted).over(Window.partitionBy("region", "report"))
    shares = counts.withColumn("pct", F.col("n").cast("double") * 100 / total)
    return shares.where(F.col("category").isNotNull()).select("region", "report", "category", "n", "pct")


def study_report_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save both cleaned tables as CSV folders and give all charted percentages from those folders."""
    nyc_path, srb_path = new_work_dir(spark, "study_nyc"), new_work_dir(spark, "study_srb")
    write_csv(clean_nyc(load_nyc_raw(spark, tables_dir)), nyc_path)
    write_csv(clean_srb(load_srb_raw(spark, tables_dir)), srb_path)
    return study_report(read_saved(spark, nyc_path, NYC_CLEAN_COLUMNS), read_saved(spark, srb_path, SRB_CLEAN_COLUMNS))
