"""Versions of crashes and dangerous intersections against plain Python folds."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crashframe.plans import history
from crashframe.plans.city import dangerous_intersections
from crashframe.sources.feed import accepted_records, parse_feed
from crashframe.sources.tables import load_feed_lines
from helpers import rows_of, sorted_rows


def srb_line(crash: str, time: str, damage: str = "") -> str:
    return f'{crash},NIŠ,NIŠ,"{time}",20.1,43.3,{damage},Pešak,'


# Made-up deliveries: a crash that changes, changes back and repeats, one without an id, one delivered once.
FILES = {
    "incoming/srb/a.csv": [srb_line("1", "01.01.2022,10:00"), srb_line("1", "01.01.2022,10:00"), srb_line("x", "01.01.2022,10:00")],
    "incoming/srb/b.csv": [srb_line("1", "02.01.2022,10:00"), srb_line("2", "nonsense")],
    "incoming/srb/c.csv": [srb_line("1", "01.01.2022,10:00"), srb_line("1", "01.01.2022,10:00", "Sa poginulim")],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, k, text) for name, texts in FILES.items() for k, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_versions_do_not_depend_on_the_order_of_loading(spark, lines, scratch_dir):
    a, b, c = FILES
    want = [(1, 1, a, 1, b, 1), (1, 2, b, 1, c, 1), (1, 3, c, 1, c, 2), (1, 4, c, 2, None, None), (2, 1, b, 2, None, None)]
    for name in (c, a, b, c):
        history.load_history(spark, lines.where(F.col("file_name") == name), scratch_dir)
    got = history.history_versions(spark, scratch_dir)
    assert rows_of(got.select("crash_id", "version", "from_file", "from_line", "to_file", "to_line")) == sorted_rows(want)
    after = {name: {r["id"]: (str(r["timestamp"]), r["damage"]) for r in history.crashes_after(spark, scratch_dir, "srb", name).collect()}
             for name in FILES}
    assert after == {a: {1: ("2022-01-01 10:00:00", None)}, b: {1: ("2022-01-02 10:00:00", None), 2: ("None", None)},
                     c: {1: ("2022-01-01 10:00:00", "Sa poginulim"), 2: ("None", None)}}


def test_history_matches_a_fold(spark, data_root):
    tables_dir, want = os.path.join(data_root, "odd"), []
    parsed = parse_feed(load_feed_lines(spark, tables_dir)).cache()
    for feed, (clean, schema, crash_id) in history.FEEDS.items():
        records = defaultdict(list)
        for r in clean(accepted_records(parsed, feed)).collect():
            if r[crash_id] is not None:
                records[r[crash_id]].append((r["file_name"].encode(), r["line_no"], tuple(r[c] for c in schema.fieldNames())))
        for key, found in records.items():
            found.sort(key=lambda r: r[:2])
            starts = [r for before, r in zip([None, *found], found) if before is None or before[2] != r[2]]
            ends = [r[:2] for r in starts[1:]] + [(b"", None)]
            want += [(feed, key, k, r[0].decode(), r[1], end[0].decode() or None, end[1])
                     for k, (r, end) in enumerate(zip(starts, ends), 1)]
    got = history.crash_history(spark, tables_dir)
    assert rows_of(got.select("region", "crash_id", "version", "from_file", "from_line", "to_file", "to_line")) == sorted_rows(want)


def test_intersections_count_either_order_of_streets(spark):
    rows = [("B", "A", 1, 0), ("A", "B", None, 2), ("A", "C", 1, 2), ("C", "A", 0, None), ("C", "C", 9, 9), ("-", "A", 9, 9), ("A", "", 9, 9), ("D", "E", None, None)]
    crashes = spark.createDataFrame(rows, "on_street_name string, cross_street_name string, Total_fatalities int, Total_injuries int")
    want = [(1, "A", "B", 2, 1, 2), (2, "A", "C", 2, 1, 2), (3, "D", "E", 1, 0, 0)]
    assert [tuple(r) for r in dangerous_intersections(crashes).orderBy("position").collect()] == want
    assert dangerous_intersections(crashes, 1).count() == 1
