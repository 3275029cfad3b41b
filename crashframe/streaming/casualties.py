"""The city's daily crashes and casualties, kept right while files and corrections arrive.

Every batch of delivered lines is merged into a table of current crashes, stored in
buckets by id. The daily figures are kept per bucket: a batch counts only the
buckets that it changed anew and takes the others' figures as they are. A correction
thus takes back what its crash counted before, and a batch that runs twice, or a
file that arrives twice, changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashframe.operators.latest import latest_rows
from crashframe.plans.cleaning import clean_nyc
from crashframe.schemas import FEED_LINES_SCHEMA, NYC
from crashframe.sources.feed import accepted_records, parse_feed
from crashframe.sources.keyed_table import bucket_folders, merge_keyed
from crashframe.sources.snapshots import next_version, read_latest, write_version
from crashframe.sources.tables import FEED_LINES_TABLE, table_path, written
from crashframe.sources.workspace import new_work_dir
from crashframe.streaming.runner import parquet_stream, run_to_completion

_FIGURES = "bucket int, crash_date date, crashes long, injuries long, fatalities long"
_COLUMNS = ["collision_id", "crash_date", "Total_injuries", "Total_fatalities", "file_name", "line_no"]


def add_lines(lines: DataFrame, folder: str) -> None:
    """Merge delivered lines into the current crashes and daily figures in ``folder``."""
    spark = lines.sparkSession
    parsed = written(spark, parse_feed(lines), new_work_dir(spark, "stream_casualties"))
    crashes = clean_nyc(accepted_records(parsed, NYC), columns=_COLUMNS).na.drop(subset=["collision_id"])
    current = os.path.join(folder, "crashes")
    changed = merge_keyed(crashes, ["collision_id"], current, lambda rows: latest_rows(
        rows, "collision_id", F.struct("file_name", "line_no")))
    before = read_latest(spark, os.path.join(folder, "figures"))
    figures = spark.createDataFrame([], _FIGURES) if before is None else before.where(~F.col("bucket").isin(changed))
    if changed:
        folders = bucket_folders(spark, current)
        rows = spark.read.schema(crashes.schema).option("basePath", current).parquet(*[folders[b] for b in changed])
        bucket = F.regexp_extract("_metadata.file_path", r"_bucket=(\d+)", 1).cast("int").alias("bucket")
        figures = figures.unionByName(rows.where("crash_date is not null").groupBy(bucket, "crash_date").agg(
            F.count("*").alias("crashes"), F.coalesce(F.sum("Total_injuries"), F.lit(0)).alias("injuries"),
            F.coalesce(F.sum("Total_fatalities"), F.lit(0)).alias("fatalities")))
    write_version(figures, os.path.join(folder, "figures"), next_version(spark, os.path.join(folder, "figures")))


def daily_figures(spark: SparkSession, folder: str) -> DataFrame:
    """``crash_date, crashes, injuries, fatalities`` over the current version of every crash so far."""
    figures = read_latest(spark, os.path.join(folder, "figures"))
    figures = spark.createDataFrame([], _FIGURES) if figures is None else figures
    return figures.groupBy("crash_date").agg(*[F.sum(c).alias(c) for c in ("crashes", "injuries", "fatalities")])


def start_casualty_stream(spark: SparkSession, lines_source: str, folder: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str = "1 minute") -> StreamingQuery:
    """Start keeping the figures in ``folder``; every delivered CSV file must arrive whole within one batch."""
    lines = parquet_stream(spark, lines_source, FEED_LINES_SCHEMA, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda batch, _: add_lines(batch, folder)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_current_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the delivered files as a stream and return the city's daily crashes and casualties."""
    work = new_work_dir(spark, "stream_current_casualties")
    run_to_completion(start_casualty_stream(
        spark, table_path(tables_dir, FEED_LINES_TABLE), os.path.join(work, "output"), os.path.join(work, "checkpoint")))
    return daily_figures(spark, os.path.join(work, "output"))
