"""Loading the delivered crash tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashframe.schemas import FEED_LINES_SCHEMA, NYC_RAW_SCHEMA, SRB_RAW_SCHEMA

NYC_TABLE = "nyc_crashes"
SRB_TABLE = "srb_crashes"
FEED_LINES_TABLE = "feed_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (``<name>.parquet``) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table; Catalyst prunes its columns and pushes filters into the scan.

    With a declared ``schema`` no file footer is read to infer one.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def load_nyc_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw city feed with its declared 29 string columns."""
    return load_table(spark, tables_dir, NYC_TABLE, NYC_RAW_SCHEMA)


def load_srb_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw national feed with its declared nine positional string columns."""
    return load_table(spark, tables_dir, SRB_TABLE, SRB_RAW_SCHEMA)


def load_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines: ``file_name, line_no, line``."""
    return load_table(spark, tables_dir, FEED_LINES_TABLE, FEED_LINES_SCHEMA)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table folder; Spark's commit protocol publishes it only when complete."""
    df.write.mode(mode).parquet(path)


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table folder and return the table read back.

    Reading back cuts the lineage: later plans start from the stored files, so a
    lost executor costs a re-read instead of a recomputation.
    """
    write_table(df, path)
    return spark.read.parquet(path)
