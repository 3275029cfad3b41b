"""Tables with one row per key, stored in buckets so that a small change rewrites little.

A table folder holds the data of each merge in a folder of its own, one sub-folder
per bucket of keys, and numbered snapshots (:mod:`crashframe.sources.snapshots`)
of a small list that names the current folder of every bucket. A merge reads and
rewrites only the buckets that its keys fall into and then publishes a new list;
a merge that stops half way leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashframe.sources.snapshots import next_version, read_latest, write_version

#: Rows that a bucket gets when a table is made, until there are as many buckets as allowed.
BUCKET_ROWS = 100_000
MAX_BUCKETS = 10_000

_LIST = "bucket int, buckets int, folder string"


def bucket_folders(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The current folder of every bucket that has rows; none for a table not yet made."""
    current = read_latest(spark, table_path)
    return {r["bucket"]: os.path.join(table_path, r["folder"]) for r in current.collect()} if current is not None else {}


def read_keyed(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All rows of a table; none if it has not been made."""
    folders = sorted(bucket_folders(spark, table_path).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_keyed(incoming: DataFrame, key: Sequence[str], table_path: str, resolve: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Merge rows into the table; ``resolve`` picks, of old and new rows together, those to keep.

    Returns the buckets that were rewritten.

    Rows are put into buckets by the hash of ``key``, whose columns must not be NULL,
    and ``resolve`` sees all rows of a key. The number of buckets follows from the size
    of the first merge.
    """
    spark = incoming.sparkSession
    current = read_latest(spark, table_path)
    listed = current.collect() if current is not None else []
    buckets = listed[0]["buckets"] if listed else min(incoming.count() // BUCKET_ROWS + 1, MAX_BUCKETS)
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
    stored = [os.path.join(table_path, r["folder"]) for r in listed if r["bucket"] in touched]
    rows = incoming
    if stored:
        rows = spark.read.schema(incoming.schema).parquet(*stored).unionByName(incoming)
    attempt = f"data-{uuid.uuid4().hex}"
    kept = resolve(rows).withColumn("_bucket", bucket)
    if buckets > 1:
        kept = kept.repartition("_bucket")
    kept.write.partitionBy("_bucket").parquet(os.path.join(table_path, attempt))
    folders = {r["bucket"]: r["folder"] for r in listed} | {b: f"{attempt}/_bucket={b}" for b in touched}
    write_version(spark.createDataFrame([(b, buckets, f) for b, f in folders.items()], _LIST).coalesce(1), table_path,
                  next_version(spark, table_path))
    return sorted(touched)


def replaced_folders(spark: SparkSession, table_path: str) -> list[str]:
    """Bucket folders that the current version no longer reads, oldest first.

    An operator may remove them once no job that began before the last merge still
    runs; the library itself never deletes stored data.
    """
    used = set(bucket_folders(spark, table_path).values())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_path, "data-*", "_bucket=*"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(s.getModificationTime(), s.getPath()) for s in fs.globStatus(path) or []]
    names = [(t, os.path.join(table_path, p.getParent().getName(), p.getName())) for t, p in found]
    return [name for _, name in sorted(names) if name not in used]
