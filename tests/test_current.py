"""Current-version monthly counts against a plain Python fold over the stored row order."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
from crashframe.plans.quality import current_crashes_by_month


def nyc_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y").date()
    except ValueError:
        return None


def srb_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4},([01][0-9]|2[0-3]):[0-5][0-9]", text):
        return None
    try:
        return dt.datetime.strptime(text[:10], "%d.%m.%Y").date()
    except ValueError:
        return None


def expected(tables_dir):
    counts = Counter()
    for region, table, id_col, date_col, reader in (
        ("nyc", "nyc_crashes", "collision_id", "crash_date", nyc_date),
        ("srb", "srb_crashes", "_c0", "_c3", srb_date),
    ):
        rows = pq.read_table(os.path.join(tables_dir, f"{table}.parquet"), columns=[id_col, date_col]).to_pylist()
        latest = {}
        for row in rows:
            key = row[id_col].strip(" ") if row[id_col] is not None else None
            if key is not None and key.isdigit():
                latest[int(key)] = reader(row[date_col])
        for d in latest.values():
            if d is not None:
                counts[(region, d.replace(day=1))] += 1
    return dict(counts)


def test_current_counts_match_fold(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    got = {(r[0], r[1]): r[2] for r in current_crashes_by_month(spark, tables_dir).collect()}
    assert got == expected(tables_dir)
