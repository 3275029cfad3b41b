"""Daily casualties kept by a stream, against a plain Python fold over the accepted records."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from crashframe.plans.cleaning import clean_nyc
from crashframe.sources.feed import accepted_records, parse_feed
from crashframe.sources.tables import load_feed_lines
from crashframe.streaming.casualties import daily_figures, start_casualty_stream, stream_current_casualties
from crashframe.streaming.runner import run_to_completion
from helpers import rows_of, sorted_rows


def fold(lines) -> list[tuple]:
    current = {}
    for r in sorted(clean_nyc(accepted_records(parse_feed(lines), "nyc")).collect(), key=lambda r: (r["file_name"].encode(), r["line_no"])):
        current[r["collision_id"]] = r
    days = defaultdict(lambda: [0, 0, 0])
    for crash_id, r in current.items():
        if crash_id is not None and r["crash_date"] is not None:
            for k, n in enumerate((1, r["Total_injuries"] or 0, r["Total_fatalities"] or 0)):
                days[r["crash_date"]][k] += n
    return sorted_rows((day, *n) for day, n in days.items())


def test_one_batch(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    assert rows_of(stream_current_casualties(spark, tables_dir)) == fold(load_feed_lines(spark, tables_dir))


def test_corrections_take_back_old_figures_across_batches_and_restarts(spark, data_root, scratch_dir):
    lines = load_feed_lines(spark, os.path.join(data_root, "sf0.001")).where("file_name like 'incoming/nyc/%'")
    [name] = lines.select(F.max("file_name")).first()
    whole = lines.where(F.col("file_name") == name)
    # A later file, made up here, repeats crashes of the last one with another date or none.
    later = whole.where("line_no < 40").withColumn("file_name", F.lit(name + "x")).withColumn(
        "line", F.when(F.col("line_no") == 1, F.col("line")).when(F.col("line_no") % 2 == 0, F.regexp_replace("line", r"^\d\d/\d\d/", "01/01/"))
        .otherwise(F.regexp_replace("line", r"^\d\d/", "99/")))
    source, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("source", "out", "checkpoint"))
    for delivered in (later, lines, later):  # the correction arrives first, and again at the end
        delivered.coalesce(1).write.mode("append").parquet(source)
        run_to_completion(start_casualty_stream(spark, source, out, checkpoint, max_files_per_trigger=1))
    assert rows_of(daily_figures(spark, out)) == fold(lines.unionByName(later))
