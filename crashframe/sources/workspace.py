"""Shared working folders for written tables, stream progress and checkpoints.

Jobs that must survive lost executors or restarts write their intermediate and
output tables under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only a local-mode session without that setting
(tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a fresh folder is
    made and registered; on a cluster a missing setting is an error, since a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="crashframe-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "crashframe", purpose, uuid.uuid4().hex)
