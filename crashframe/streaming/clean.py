"""Cleaning each feed continuously as raw files arrive.

The cleaning projection is stateless, so the stream is a plain file source
into a Parquet file sink. The sink's commit log and the checkpointed source
offsets make every file count exactly once: a query stopped at any point
and started again with the same checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.schemas import NYC, NYC_CLEAN_SCHEMA, NYC_RAW_SCHEMA, SRB, SRB_CLEAN_SCHEMA, SRB_RAW_SCHEMA
from crashframe.sources.tables import NYC_TABLE, SRB_TABLE, table_path
from crashframe.sources.workspace import new_work_dir
from crashframe.streaming.runner import parquet_stream, run_to_completion

FEEDS = {
    NYC: (NYC_RAW_SCHEMA, clean_nyc, NYC_CLEAN_SCHEMA, NYC_TABLE),
    SRB: (SRB_RAW_SCHEMA, clean_srb, SRB_CLEAN_SCHEMA, SRB_TABLE),
}


def start_clean_stream(
    spark: SparkSession,
    feed: str,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start cleaning ``feed`` files arriving under ``source_path`` into a Parquet folder.

    With ``available_now`` the query processes what has arrived, in batches
    of ``max_files_per_trigger`` files, and stops; otherwise it keeps running
    on a ``processing_time`` trigger.
    """
    raw_schema, clean, _, _ = FEEDS[feed]
    cleaned = clean(parquet_stream(spark, source_path, raw_schema, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_cleaned_output(spark: SparkSession, feed: str, output_path: str) -> DataFrame:
    """The rows a clean stream has committed so far, with the declared cleaned schema."""
    return spark.read.schema(FEEDS[feed][2]).parquet(output_path)


def _clean_job(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    work = new_work_dir(spark, f"stream_clean_{feed}")
    source = table_path(tables_dir, FEEDS[feed][3])
    query = start_clean_stream(spark, feed, source, os.path.join(work, "cleaned"), os.path.join(work, "checkpoint"))
    run_to_completion(query)
    return read_cleaned_output(spark, feed, os.path.join(work, "cleaned"))


def stream_clean_nyc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the city feed as a stream until the files present are processed; return the output table."""
    return _clean_job(spark, tables_dir, NYC)


def stream_clean_srb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the national feed as a stream until the files present are processed; return the output table."""
    return _clean_job(spark, tables_dir, SRB)
