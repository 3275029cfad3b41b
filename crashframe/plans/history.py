"""The history of every crash: each version of its record, and which delivered file brought it.

The history is a folder with one table per feed. It holds every accepted record
with all cleaned columns, its file and its line, so that files may be loaded in any
order and more than once. Versions, and the crashes as they stood after a given
file, are read from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crashframe.operators.latest import latest_rows, repeated_keys
from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.plans.files import ingest_feed
from crashframe.schemas import NYC, NYC_CLEAN_SCHEMA, SRB, SRB_CLEAN_SCHEMA
from crashframe.sources.feed import accepted_records
from crashframe.sources.keyed_table import merge_keyed, read_keyed
from crashframe.sources.tables import load_feed_lines
from crashframe.sources.workspace import new_work_dir

PLACE = ["file_name", "line_no"]
_PLACE_FIELDS = [StructField("file_name", StringType()), StructField("line_no", LongType())]

#: Per feed: how it is cleaned, its cleaned columns and its id.
FEEDS = {NYC: (clean_nyc, NYC_CLEAN_SCHEMA, "collision_id"), SRB: (clean_srb, SRB_CLEAN_SCHEMA, "id")}


def load_history(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Add the records of delivered lines to the history in ``folder``; records already there stay as they are.

    Only the buckets of the crashes that the lines report are rewritten. Records
    without a readable id are left out.
    """
    parsed = ingest_feed(spark, lines, new_work_dir(spark, "load_history"))
    for feed, (clean, _, crash_id) in FEEDS.items():
        records = clean(accepted_records(parsed, feed)).na.drop(subset=[crash_id])
        # Any copy of a record will do: they are equal.
        merge_keyed(records, [crash_id], os.path.join(folder, feed), lambda rows: latest_rows(rows, PLACE, F.lit(0)))


def read_history(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """All records of one feed in the history: the cleaned columns, ``file_name`` and ``line_no``."""
    return read_keyed(spark, os.path.join(folder, feed), StructType(FEEDS[feed][1].fields + _PLACE_FIELDS))


def record_versions(records: DataFrame, crash_id: str) -> DataFrame:
    """The records that differ from the one before of the same crash, in order of file and line.

    Adds ``version`` (from 1) and ``to_file, to_line``, where the next version starts.
    Only crashes with several records are sorted.
    """
    cleaned = [c for c in records.columns if c not in PLACE]
    repeated = repeated_keys(records, [crash_id])
    order = Window.partitionBy(crash_id).orderBy(*PLACE)
    before = F.lag(F.struct(*cleaned)).over(order)
    changes = records.join(repeated, crash_id, "left_semi").withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.struct(*cleaned).eqNullSafe(F.col("_before"))).drop("_before")
    several = changes.select("*", F.row_number().over(order).alias("version"), F.lead("file_name").over(order).alias("to_file"),
                             F.lead("line_no").over(order).alias("to_line"))
    single = records.join(repeated, crash_id, "left_anti").select(
        "*", F.lit(1).alias("version"), F.lit(None).cast("string").alias("to_file"), F.lit(None).cast("bigint").alias("to_line"))
    return single.unionByName(several)


def crashes_after(spark: SparkSession, folder: str, feed: str, file_name: str) -> DataFrame:
    """The cleaned crashes of one feed as they stood when ``file_name`` was the last delivered file."""
    known = read_history(spark, folder, feed).where(F.col("file_name") <= file_name)
    return latest_rows(known, FEEDS[feed][2], F.struct(*PLACE)).drop(*PLACE)


def history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every crash of both feeds, with the record that brought it and the one that replaced it."""
    def of(feed: str) -> DataFrame:
        crash_id = FEEDS[feed][2]
        return record_versions(read_history(spark, folder, feed), crash_id).select(
            F.lit(feed).alias("region"), F.col(crash_id).alias("crash_id"), "version", "crash_date", "timestamp", "latitude", "longitude",
            F.col("file_name").alias("from_file"), F.col("line_no").alias("from_line"), "to_file", "to_line")

    return of(NYC).unionByName(of(SRB))


def crash_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load the delivered files into a history (a new one unless ``folder`` is given) and return its versions."""
    folder = folder or new_work_dir(spark, "crash_history")
    load_history(spark, load_feed_lines(spark, tables_dir), folder)
    return history_versions(spark, folder)
