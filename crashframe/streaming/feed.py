"""Ingesting delivered CSV files of both feeds as they arrive.

Each arriving batch of delivered lines is parsed with the batch parser of
:mod:`crashframe.sources.feed` inside ``foreachBatch`` (it needs windows and
joins, which run on the batch as ordinary Spark jobs). Every delivered file
must arrive whole within one batch. The parsed batch is kept for the two
writes that follow: the accepted records of both feeds and the quarantined
records of the wrong width, each a snapshot part under a version named by
the batch. A replayed batch writes identical parts and readers keep one part
per batch, so no record is lost or repeated across restarts.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crashframe.schemas import FEED_LINES_SCHEMA, NYC_RAW_COLUMNS, SRB_RAW_COLUMNS
from crashframe.sources.feed import parse_feed, rejected_records, stacked_records
from crashframe.sources.snapshots import read_parts, write_version
from crashframe.sources.tables import FEED_LINES_TABLE, table_path
from crashframe.sources.workspace import new_work_dir
from crashframe.streaming.runner import parquet_stream, run_to_completion

STACKED_SCHEMA = StructType(
    [StructField("feed", StringType(), True)]
    + [StructField(c, StringType(), True) for c in NYC_RAW_COLUMNS + SRB_RAW_COLUMNS]
    + [StructField("file_name", StringType(), True), StructField("line_no", LongType(), True)]
)


def start_feed_ingest_stream(
    spark: SparkSession,
    lines_source: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start parsing arriving delivered lines into ``output_path``/{accepted,quarantine}."""
    lines = parquet_stream(spark, lines_source, FEED_LINES_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        parsed = parse_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_version(stacked_records(parsed), os.path.join(output_path, "accepted"), version)
            write_version(rejected_records(parsed), os.path.join(output_path, "quarantine"), version)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_accepted(spark: SparkSession, output_path: str) -> DataFrame:
    """All accepted records ingested so far, one part per processed batch."""
    return read_parts(spark, os.path.join(output_path, "accepted"), STACKED_SCHEMA)


def stream_ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the delivered files of both feeds as a stream; return the accepted records."""
    work = new_work_dir(spark, "stream_ingest_feed_files")
    out = os.path.join(work, "output")
    query = start_feed_ingest_stream(
        spark, table_path(tables_dir, FEED_LINES_TABLE), out, os.path.join(work, "checkpoint")
    )
    run_to_completion(query)
    return read_accepted(spark, out)
