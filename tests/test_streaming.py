"""Streaming jobs: results equal the batch jobs across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.schemas import FEED_LINES_SCHEMA
from crashframe.sources.feed import parse_feed, stacked_records
from crashframe.sources.snapshots import read_latest
from crashframe.streaming.clean import read_cleaned_output, start_clean_stream
from crashframe.streaming.counts import daily_counts, start_daily_counts_stream
from crashframe.streaming.feed import read_accepted, start_feed_ingest_stream
from crashframe.streaming.runner import run_to_completion
from helpers import rows_of


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate arrival files; return their paths in arrival order."""
    paths = []
    with_part = df.withColumn("_part", F.monotonically_increasing_id() % parts)
    for i in range(parts):
        path = os.path.join(folder, f"arrival-{i:03d}")
        with_part.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(paths, folder):
    """Make staged arrival files visible in the watched folder."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(folder, f"{os.path.basename(p)}-{name}"))


def test_clean_stream_survives_restart(spark, data_root, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "srb_crashes.parquet"))
    staged = split_into_files(raw, os.path.join(scratch_dir, "staged"), 4)
    watched, out, ck = (os.path.join(scratch_dir, d) for d in ("in", "out", "ck"))
    move_in(staged[:2], watched)
    run_to_completion(start_clean_stream(spark, "srb", watched, out, ck, max_files_per_trigger=1))
    move_in(staged[2:], watched)
    run_to_completion(start_clean_stream(spark, "srb", watched, out, ck, max_files_per_trigger=1))
    run_to_completion(start_clean_stream(spark, "srb", watched, out, ck, max_files_per_trigger=1))
    assert rows_of(read_cleaned_output(spark, "srb", out)) == rows_of(clean_srb(raw))


def test_daily_counts_count_late_rows_once(spark, data_root, scratch_dir):
    nyc = spark.read.parquet(os.path.join(data_root, "odd", "nyc_crashes.parquet"))
    srb = spark.read.parquet(os.path.join(data_root, "odd", "srb_crashes.parquet"))
    nyc_staged = split_into_files(nyc, os.path.join(scratch_dir, "nyc-staged"), 3)
    srb_staged = split_into_files(srb, os.path.join(scratch_dir, "srb-staged"), 2)
    nyc_in, srb_in = os.path.join(scratch_dir, "nyc-in"), os.path.join(scratch_dir, "srb-in")
    table, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")
    move_in(nyc_staged[:1], nyc_in)
    move_in(srb_staged[:1], srb_in)
    run_to_completion(start_daily_counts_stream(spark, nyc_in, srb_in, table, ck, max_files_per_trigger=1))
    move_in(nyc_staged[1:], nyc_in)
    move_in(srb_staged[1:], srb_in)
    run_to_completion(start_daily_counts_stream(spark, nyc_in, srb_in, table, ck, max_files_per_trigger=1))
    got = rows_of(read_latest(spark, table))
    assert got == rows_of(daily_counts(nyc, srb))
    total = sum(r[2] for r in got)
    dated = clean_nyc(nyc).where("crash_date is not null").count() + clean_srb(srb).where(
        "crash_date is not null").count()
    assert total == dated


def test_feed_ingest_stream_matches_batch(spark, data_root, scratch_dir):
    lines = spark.read.schema(FEED_LINES_SCHEMA).parquet(os.path.join(data_root, "odd", "feed_lines.parquet"))
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    staged = []
    for i, group in enumerate((names[: len(names) // 2], names[len(names) // 2:])):
        path = os.path.join(scratch_dir, "staged", f"arrival-{i}")
        lines.where(F.col("file_name").isin(group)).coalesce(1).write.parquet(path)
        staged.append(path)
    watched, out, ck = (os.path.join(scratch_dir, d) for d in ("in", "out", "ck"))
    move_in(staged[:1], watched)
    run_to_completion(start_feed_ingest_stream(spark, watched, out, ck))
    move_in(staged[1:], watched)
    run_to_completion(start_feed_ingest_stream(spark, watched, out, ck))
    assert rows_of(read_accepted(spark, out)) == rows_of(stacked_records(parse_feed(lines)))
