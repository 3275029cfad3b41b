"""Tables kept as numbered snapshot folders.

A table folder holds one sub-folder per written version,
``v00000001-<attempt>``, ``v00000002-<attempt>``, ... A version counts once
Spark has committed it (its ``_SUCCESS`` marker exists) and readers take the
committed folder with the highest number. A job that stops half way leaves
readers on the previous version; writing the same version again (a replayed
stream batch) adds an identical folder under a new attempt name. Nothing is
ever deleted or overwritten.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _listed(spark: SparkSession, table_path: str) -> list[tuple[int, str, bool]]:
    """``(version, folder, committed)`` of every snapshot folder of a table."""
    jvm, fs, path = _fs(spark, table_path)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m:
            committed = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))
            found.append((int(m.group(1)), os.path.join(table_path, name), committed))
    return sorted(found)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the committed snapshots of a table, ascending."""
    return sorted({v for v, _, ok in _listed(spark, table_path) if ok})


def latest_path(spark: SparkSession, table_path: str) -> str | None:
    committed = [(v, p) for v, p, ok in _listed(spark, table_path) if ok]
    return max(committed)[1] if committed else None


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest committed snapshot, or None when the table has none."""
    path = latest_path(spark, table_path)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, table_path: str, version: int) -> str:
    """Write snapshot ``version`` of a table into a new attempt folder and return that folder."""
    target = os.path.join(table_path, f"v{version:08d}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(target)
    return target


def next_version(spark: SparkSession, table_path: str) -> int:
    """One above every version ever attempted, committed or not."""
    listed = _listed(spark, table_path)
    return max(v for v, _, _ in listed) + 1 if listed else 1


def committed_parts(spark: SparkSession, table_path: str) -> list[str]:
    """One committed folder per version number, for tables whose versions are parts to be unioned
    (for example one folder per stream batch)."""
    chosen: dict[int, str] = {}
    for v, p, ok in _listed(spark, table_path):
        if ok and v not in chosen:
            chosen[v] = p
    return [chosen[v] for v in sorted(chosen)]


def read_parts(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The union of :func:`committed_parts`; an empty frame of ``schema`` when there are none."""
    parts = committed_parts(spark, table_path)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)
