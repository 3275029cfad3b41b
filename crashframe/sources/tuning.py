"""Session settings sized to the input, for runs over very large feeds.

The jobs never change session settings themselves; a deployment calls
:func:`configure_for_input` once, before running jobs, with the folder of raw
tables. It gives small inputs one shuffle partition per ``target_partition_bytes``
and large ones a fixed number of tasks per core, since the number of shuffle blocks
grows with the square of the partitions, and turns on adaptive execution, which
coalesces small partitions, splits skewed ones and converts joins to
broadcast joins only after measuring the smaller side at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULT_TARGET_PARTITION_BYTES = 256 * 1024 * 1024
TASKS_PER_CORE = 4


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a file or a folder), from the file system listing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def shuffle_partitions_for(total_bytes: int, cores: int, target_partition_bytes: int = DEFAULT_TARGET_PARTITION_BYTES,
                           minimum: int = 8) -> int:
    """One shuffle partition per ``target_partition_bytes`` of input, at most ``TASKS_PER_CORE`` for each core."""
    return max(minimum, min(math.ceil(total_bytes / target_partition_bytes), TASKS_PER_CORE * cores))


def scale_settings(total_bytes: int, cores: int,
                   target_partition_bytes: int = DEFAULT_TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Runtime SQL settings for an input of ``total_bytes`` on a cluster with ``cores``."""
    partitions = shuffle_partitions_for(total_bytes, cores, target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def configure_for_input(spark: SparkSession, tables_dir: str,
                        target_partition_bytes: int = DEFAULT_TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Apply :func:`scale_settings` for the raw tables under ``tables_dir``; returns what was set."""
    settings = scale_settings(input_bytes(spark, tables_dir), spark.sparkContext.defaultParallelism, target_partition_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
