"""Data-quality jobs: quarantined values, cleaning audit, repeated deliveries and current versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions import (
    hour_from_time_text,
    month_start,
    parse_date,
    parse_decimal,
    parse_digits,
    split_datetime,
)
from crashframe.operators.latest import (
    FILE_COL,
    ROW_COL,
    delivery_order,
    latest_value,
    upsert_latest,
    with_delivery_order,
)
from crashframe.operators.quality import bad_fields, repeated_ids, version_changes
from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.plans.regions import load_stacked_calendar
from crashframe.schemas import (
    MISSING_MARKER,
    NYC,
    NYC_CLEAN_COLUMNS,
    NYC_COUNT_COLUMNS,
    NYC_RAW_COLUMNS,
    SRB,
    SRB_CLEAN_COLUMNS,
    SRB_RAW_COLUMNS,
)
from crashframe.sources.tables import load_nyc_raw, load_srb_raw, written
from crashframe.sources.workspace import new_work_dir


def nyc_readers() -> dict[str, Column]:
    """Readers of the checked city fields, in table order: date, time (after padding),
    coordinates, the eight counts and the id."""
    readers = {
        "crash_date": parse_date(F.col("crash_date")),
        "crash_time": hour_from_time_text(F.col("crash_time")),
        "latitude": parse_decimal(F.col("latitude")),
        "longitude": parse_decimal(F.col("longitude")),
    }
    readers.update({c: parse_digits(F.col(c), "int") for c in NYC_COUNT_COLUMNS})
    readers["collision_id"] = parse_digits(F.col("collision_id"), "bigint")
    return {c: readers[c] for c in NYC_RAW_COLUMNS if c in readers}


def srb_readers() -> dict[str, Column]:
    """Readers of the checked national fields: id, date and time, coordinates."""
    return {
        "_c0": parse_digits(F.col("_c0"), "bigint"),
        "_c3": split_datetime(F.col("_c3"))[0],
        "_c4": parse_decimal(F.col("_c4")),
        "_c5": parse_decimal(F.col("_c5")),
    }


def nyc_bad_rows(raw: DataFrame) -> DataFrame:
    """City rows with unreadable fields: ``collision_id`` (raw text) and ``bad_columns``."""
    return bad_fields(raw, nyc_readers(), "collision_id", "collision_id")


def srb_bad_rows(raw: DataFrame) -> DataFrame:
    """National rows with unreadable fields: ``id`` (raw ``_c0`` text) and ``bad_columns``."""
    return bad_fields(raw, srb_readers(), "_c0", "id")


def quarantine_nyc_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the city rows holding unreadable values to their own table and return it."""
    bad = nyc_bad_rows(load_nyc_raw(spark, tables_dir))
    return written(spark, bad, new_work_dir(spark, "quarantine_nyc_bad_rows"))


def quarantine_srb_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the national rows holding unreadable values to their own table and return it."""
    bad = srb_bad_rows(load_srb_raw(spark, tables_dir))
    return written(spark, bad, new_work_dir(spark, "quarantine_srb_bad_rows"))


def audit(raw: DataFrame, cleaned: DataFrame, region: str) -> DataFrame:
    """``region, rows_in, rows_out, null_dates, null_timestamps, null_coordinates`` of one feed.

    Raw and cleaned rows are tagged and counted in one global aggregation;
    the raw side reads no columns.
    """
    raw_side = raw.select(
        F.lit(True).alias("_in"), F.lit(None).cast("date").alias("crash_date"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("float").alias("latitude"), F.lit(None).cast("float").alias("longitude"),
    )
    clean_side = cleaned.select(F.lit(False).alias("_in"), "crash_date", "timestamp", "latitude", "longitude")
    both = raw_side.unionByName(clean_side)
    out = ~F.col("_in")
    return both.agg(
        F.lit(region).alias("region"),
        F.count_if(F.col("_in")).alias("rows_in"),
        F.count_if(out).alias("rows_out"),
        F.count_if(out & F.col("crash_date").isNull()).alias("null_dates"),
        F.count_if(out & F.col("timestamp").isNull()).alias("null_timestamps"),
        F.count_if(out & (F.col("latitude").isNull() | F.col("longitude").isNull())).alias("null_coordinates"),
    )


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: rows before and after cleaning and the values cleaning could not read."""
    nyc_raw, srb_raw = load_nyc_raw(spark, tables_dir), load_srb_raw(spark, tables_dir)
    needed = ["crash_date", "latitude", "longitude", "timestamp"]
    nyc_clean = clean_nyc(nyc_raw, columns=needed)
    srb_clean = clean_srb(srb_raw, columns=needed)
    return audit(nyc_raw, nyc_clean, NYC).unionByName(audit(srb_raw, srb_clean, SRB))


def repeated_crash_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ids delivered more than once per feed, with copies and distinct versions."""
    nyc = repeated_ids(load_nyc_raw(spark, tables_dir).where(F.col("collision_id").isNotNull()),
                       "collision_id", NYC_RAW_COLUMNS)
    srb = repeated_ids(load_srb_raw(spark, tables_dir).where(F.col("_c0").isNotNull()), "_c0", SRB_RAW_COLUMNS)
    return nyc.select(F.lit(NYC).alias("region"), "*").unionByName(srb.select(F.lit(SRB).alias("region"), "*"))


def approx_distinct_crashes_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crash ids per region and month of ``crash_date``.

    Repeated deliveries of one crash count once. The HyperLogLog++ sketches
    merge across tasks, so memory per group stays a few kilobytes at any scale.
    """
    stacked = load_stacked_calendar(spark, tables_dir).where(F.col("crash_date").isNotNull())
    return stacked.groupBy("region", month_start(F.col("crash_date")).alias("month_start")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("crashes_estimate")
    )


def merge_nyc_corrections(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the cleaned city feed into a table keyed by ``collision_id``; the last delivery wins."""
    incoming = clean_nyc(with_delivery_order(load_nyc_raw(spark, tables_dir)))
    target = table_path or new_work_dir(spark, "merge_nyc_corrections")
    return upsert_latest(spark, incoming, "collision_id", target)


def merge_srb_corrections(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the cleaned national feed into a table keyed by ``id``; the last delivery wins."""
    incoming = clean_srb(with_delivery_order(load_srb_raw(spark, tables_dir)))
    target = table_path or new_work_dir(spark, "merge_srb_corrections")
    return upsert_latest(spark, incoming, "id", target)


def current_crashes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per region and month counted once per id, each by its last delivered version.

    Repeats and corrections collapse to the current version of each crash
    (the record delivered last), whose ``crash_date`` decides the month;
    crashes whose current version has no date, and rows without an id, are
    left out. The exact counterpart of ``approx_distinct_crashes_by_month``.
    """
    nyc = latest_value(
        clean_nyc(with_delivery_order(load_nyc_raw(spark, tables_dir)), columns=["collision_id", "crash_date", FILE_COL, ROW_COL]),
        "collision_id", "crash_date",
    ).select(F.lit(NYC).alias("region"), "crash_date")
    srb = latest_value(
        clean_srb(with_delivery_order(load_srb_raw(spark, tables_dir)), columns=["id", "crash_date", FILE_COL, ROW_COL]),
        "id", "crash_date",
    ).select(F.lit(SRB).alias("region"), "crash_date")
    dated = nyc.unionByName(srb).where(F.col("crash_date").isNotNull())
    return dated.groupBy("region", month_start(F.col("crash_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("crashes")
    )


def correction_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and cleaned column: how often a later delivery of a crash changes, fills or empties it."""
    nyc = version_changes(clean_nyc(with_delivery_order(load_nyc_raw(spark, tables_dir))), "collision_id",
                          delivery_order(), [c for c in NYC_CLEAN_COLUMNS if c != "collision_id"], MISSING_MARKER)
    srb = version_changes(clean_srb(with_delivery_order(load_srb_raw(spark, tables_dir))), "id",
                          delivery_order(), [c for c in SRB_CLEAN_COLUMNS if c != "id"], MISSING_MARKER)
    return nyc.select(F.lit(NYC).alias("region"), "*").unionByName(srb.select(F.lit(SRB).alias("region"), "*"))
