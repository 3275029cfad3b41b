"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import os

import duckdb
import pytest

from crashframe.plans import city, quality
from crashframe.plans.duckdb_sql import CLEAN_NYC_SQL, CLEAN_SRB_SQL


def exact(tables_dir: str, statement: str) -> dict:
    con = duckdb.connect()
    for name in ("nyc_crashes", "srb_crashes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    return {tuple(r[:-1]): r[-1] for r in con.execute(statement).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streets_by_borough(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = exact(tables_dir, f"""WITH c AS ({CLEAN_NYC_SQL})
        SELECT borough, count(DISTINCT CASE WHEN on_street_name <> '-' THEN on_street_name END) FROM c GROUP BY borough""")
    got = {(r[0],): r[1] for r in city.approx_distinct_streets_by_borough(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crashes_by_month(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = exact(tables_dir, f"""WITH n AS ({CLEAN_NYC_SQL}), s AS ({CLEAN_SRB_SQL})
        SELECT 'nyc', CAST(date_trunc('month', crash_date) AS DATE), count(DISTINCT collision_id) FROM n
          WHERE crash_date IS NOT NULL GROUP BY 2
        UNION ALL
        SELECT 'srb', CAST(date_trunc('month', crash_date) AS DATE), count(DISTINCT id) FROM s
          WHERE crash_date IS NOT NULL GROUP BY 2""")
    got = {(r[0], r[1]): r[2] for r in quality.approx_distinct_crashes_by_month(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, key
