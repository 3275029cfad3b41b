"""File jobs: ingesting delivered CSV files and saving cleaned tables as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.schemas import NYC, NYC_CLEAN_SCHEMA, SRB, SRB_CLEAN_SCHEMA
from crashframe.sources.csv_files import read_cleaned_csv, read_csv_headerless, write_csv
from crashframe.sources.feed import FEEDS, accepted_records, file_summary, parse_feed, rejected_records
from crashframe.sources.tables import load_feed_lines, load_nyc_raw, load_srb_raw, write_table, written
from crashframe.sources.workspace import new_work_dir


def ingest_feed(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Parse delivered lines once, store the parsed records and quarantine the rejected ones.

    The parsed records are written to ``<work_dir>/records`` and the records of
    the wrong width, with file, line and text, to ``<work_dir>/quarantine``.
    Returns the stored parsed records.
    """
    parsed = written(spark, parse_feed(lines), os.path.join(work_dir, "records"))
    write_table(rejected_records(parsed), os.path.join(work_dir, "quarantine"))
    return parsed


def _ingest(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    # Only this feed's folder is read; the prefix filter is pushed into the scan.
    lines = load_feed_lines(spark, tables_dir).where(F.col("file_name").startswith(FEEDS[feed]["prefix"]))
    parsed = ingest_feed(spark, lines, new_work_dir(spark, f"ingest_{feed}_csv"))
    return accepted_records(parsed, feed)


def ingest_nyc_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City records of the delivered files as the 29 raw string columns, with file and line."""
    return _ingest(spark, tables_dir, NYC)


def ingest_srb_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National records of the delivered files as ``_c0`` to ``_c8``, with file and line."""
    return _ingest(spark, tables_dir, SRB)


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: physical lines, empty lines, accepted and rejected records."""
    lines = load_feed_lines(spark, tables_dir)
    return file_summary(lines, parse_feed(lines))


def feed_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that ingestion sets aside: ``file_name, line_no, fields, text``.

    ``fields`` counts the fields, empty ones included; of a record with broken
    quoting it counts the comma-separated parts.
    """
    parsed = ingest_feed(spark, load_feed_lines(spark, tables_dir), new_work_dir(spark, "feed_quarantine_report"))
    parts = F.size(F.split("record", ","))
    fields = F.when(F.col("n_fields") < 0, parts).otherwise(F.col("n_fields")).cast("int")
    return rejected_records(parsed).select("file_name", "line_no", fields.alias("fields"), F.col("record").alias("text"))


def save_cleaned_csv(spark: SparkSession, cleaned: DataFrame, path: str, schema, mode: str = "errorifexists") -> DataFrame:
    """Write a cleaned table as CSV with a header and return it read back with its declared types."""
    write_csv(cleaned, path, mode=mode)
    return read_cleaned_csv(spark, path, schema)


def save_cleaned_nyc_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the city feed, save it as a CSV folder and read it back typed."""
    cleaned = clean_nyc(load_nyc_raw(spark, tables_dir))
    return save_cleaned_csv(spark, cleaned, new_work_dir(spark, "save_cleaned_nyc_csv"), NYC_CLEAN_SCHEMA)


def save_cleaned_srb_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the national feed, save it as a CSV folder and read it back typed."""
    cleaned = clean_srb(load_srb_raw(spark, tables_dir))
    return save_cleaned_csv(spark, cleaned, new_work_dir(spark, "save_cleaned_srb_csv"), SRB_CLEAN_SCHEMA)



def clean_srb_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Clean the headerless national CSV files under ``path``, save the result as a CSV folder and return it typed.

    Fields are placed by position and read as text; an empty one, quoted or not, is NULL.
    """
    raw = read_csv_headerless(spark, path)
    raw = raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])
    return save_cleaned_csv(spark, clean_srb(raw), target, SRB_CLEAN_SCHEMA)
