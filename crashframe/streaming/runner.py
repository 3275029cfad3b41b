"""Shared pieces of the streaming jobs: file sources and running a query to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def source_glob(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a one-name glob."""
    if _is_dir(spark, path):
        return path
    parent, name = os.path.split(path.rstrip("/"))
    return os.path.join(parent, "{" + name + "}")


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with a declared schema (no inference)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_glob(spark, path))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
