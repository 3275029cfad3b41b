"""Session settings sized to the input."""

from __future__ import annotations

import os

from crashframe.sources.tuning import input_bytes, scale_settings, shuffle_partitions_for


def test_partitions_grow_with_input():
    assert shuffle_partitions_for(0, cores=4000) == 8
    assert shuffle_partitions_for(100 * 1024**4, cores=4000) == 16000
    settings = scale_settings(10 * 1024**3, cores=4000)
    assert settings["spark.sql.shuffle.partitions"] == "40"
    assert settings["spark.sql.adaptive.enabled"] == "true"


def test_input_bytes_reads_the_listing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "f.bin")
    with open(path, "wb") as fh:
        fh.write(b"x" * 1234)
    assert input_bytes(spark, scratch_dir) == 1234
    assert input_bytes(spark, os.path.join(scratch_dir, "missing")) == 0
