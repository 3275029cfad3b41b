"""Running crash counts per region and date while both feeds stream in.

The counts are a streaming aggregation without a watermark: a record that
arrives late, after newer dates, still adds to its own date, and nothing is
dropped for lateness. The state holds one counter per region and date, so it
grows with the calendar, not with the number of crashes. After every batch
the complete count table is published as a new snapshot version named by the
batch; a replayed batch republishes identical counts, so a restart neither
loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.schemas import NYC, NYC_RAW_SCHEMA, SRB, SRB_RAW_SCHEMA
from crashframe.sources.snapshots import read_latest, write_version
from crashframe.sources.tables import NYC_TABLE, SRB_TABLE, table_path
from crashframe.sources.workspace import new_work_dir
from crashframe.streaming.runner import parquet_stream, run_to_completion


def daily_counts(nyc_raw: DataFrame, srb_raw: DataFrame) -> DataFrame:
    """``region, crash_date, n`` over raw rows of both feeds (batch or streaming)."""
    nyc = clean_nyc(nyc_raw, columns=["crash_date"]).select(F.lit(NYC).alias("region"), "crash_date")
    srb = clean_srb(srb_raw, columns=["crash_date"]).select(F.lit(SRB).alias("region"), "crash_date")
    dated = nyc.unionByName(srb).where(F.col("crash_date").isNotNull())
    return dated.groupBy("region", "crash_date").agg(F.count(F.lit(1)).alias("n"))


def start_daily_counts_stream(
    spark: SparkSession,
    nyc_source: str,
    srb_source: str,
    table_path_out: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start maintaining the count table at ``table_path_out`` from both arriving feeds."""
    counts = daily_counts(
        parquet_stream(spark, nyc_source, NYC_RAW_SCHEMA, max_files_per_trigger),
        parquet_stream(spark, srb_source, SRB_RAW_SCHEMA, max_files_per_trigger),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table_path_out, batch_id + 1)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count crashes per region and date from both feeds as streams; return the published counts."""
    work = new_work_dir(spark, "stream_daily_counts")
    out = os.path.join(work, "counts")
    query = start_daily_counts_stream(
        spark,
        table_path(tables_dir, NYC_TABLE),
        table_path(tables_dir, SRB_TABLE),
        out,
        os.path.join(work, "checkpoint"),
    )
    run_to_completion(query)
    latest = read_latest(spark, out)
    if latest is None:
        return daily_counts(spark.createDataFrame([], NYC_RAW_SCHEMA), spark.createDataFrame([], SRB_RAW_SCHEMA))
    return latest
