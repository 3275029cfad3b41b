"""Every job with an exact answer equals its DuckDB statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from crashframe.plans import calendar, city, files, hypotheses, national, quality
from crashframe.plans import duckdb_sql as sql
from crashframe.streaming import clean as stream_clean
from crashframe.streaming import counts as stream_counts
from helpers import rows_of, sorted_rows

CASES = [
    (calendar.crashes_by_quarter, sql.CRASHES_BY_QUARTER_SQL),
    (calendar.crashes_by_iso_week, sql.CRASHES_BY_ISO_WEEK_SQL),
    (calendar.crashes_by_day_of_year, sql.CRASHES_BY_DAY_OF_YEAR_SQL),
    (calendar.crashes_by_day_of_month, sql.CRASHES_BY_DAY_OF_MONTH_SQL),
    (calendar.crashes_by_month, sql.CRASHES_BY_MONTH_SQL),
    (calendar.crashes_by_month_day_flag, sql.CRASHES_BY_MONTH_DAY_FLAG_SQL),
    (calendar.crashes_by_day_name, sql.CRASHES_BY_DAY_NAME_SQL),
    (calendar.crashes_by_weekend, sql.CRASHES_BY_WEEKEND_SQL),
    (calendar.crashes_by_date, sql.CRASHES_BY_DATE_SQL),
    (calendar.crashes_by_hour, sql.CRASHES_BY_HOUR_SQL),
    (calendar.crashes_by_period, sql.CRASHES_BY_PERIOD_SQL),
    (calendar.crashes_by_day_and_hour, sql.CRASHES_BY_DAY_AND_HOUR_SQL),
    (calendar.compare_regions_by_month, sql.COMPARE_REGIONS_BY_MONTH_SQL),
    (calendar.compare_regions_by_quarter, sql.COMPARE_REGIONS_BY_QUARTER_SQL),
    (calendar.compare_regions_by_day_name, sql.COMPARE_REGIONS_BY_DAY_NAME_SQL),
    (calendar.compare_regions_by_period, sql.COMPARE_REGIONS_BY_PERIOD_SQL),
    (calendar.compare_regions_by_hour, sql.COMPARE_REGIONS_BY_HOUR_SQL),
    (calendar.compare_regions_by_iso_week, sql.COMPARE_REGIONS_BY_ISO_WEEK_SQL),
    (calendar.compare_regions_by_day_of_month, sql.COMPARE_REGIONS_BY_DAY_OF_MONTH_SQL),
    (calendar.compare_regions_by_weekend, sql.COMPARE_REGIONS_BY_WEEKEND_SQL),
    (city.clean_nyc_crashes, sql.CLEAN_NYC_SQL),
    (city.nyc_totals_persons_only, sql.NYC_TOTALS_PERSONS_ONLY_SQL),
    (city.nyc_fatalities_per_crash, sql.NYC_FATALITIES_PER_CRASH_SQL),
    (city.nyc_injuries_per_crash, sql.NYC_INJURIES_PER_CRASH_SQL),
    (city.nyc_daily_casualties, sql.NYC_DAILY_CASUALTIES_SQL),
    (city.nyc_crashes_by_borough, sql.NYC_CRASHES_BY_BOROUGH_SQL),
    (city.nyc_top_streets, sql.NYC_TOP_STREETS_SQL),
    (city.nyc_top_streets_known, sql.NYC_TOP_STREETS_KNOWN_SQL),
    (city.nyc_top_streets_by_borough, sql.NYC_TOP_STREETS_BY_BOROUGH_SQL),
    (city.nyc_crashes_by_factor, sql.NYC_CRASHES_BY_FACTOR_SQL),
    (city.nyc_hotspot_cells, sql.NYC_HOTSPOT_CELLS_SQL),
    (national.clean_srb_crashes, sql.CLEAN_SRB_SQL),
    (national.srb_distinct_values, sql.SRB_DISTINCT_VALUES_SQL),
    (national.srb_crashes_by_severity, sql.SRB_CRASHES_BY_SEVERITY_SQL),
    (national.srb_crashes_by_involvement, sql.SRB_CRASHES_BY_INVOLVEMENT_SQL),
    (national.srb_severity_by_involvement, sql.SRB_SEVERITY_BY_INVOLVEMENT_SQL),
    (national.srb_top_municipalities, sql.SRB_TOP_MUNICIPALITIES_SQL),
    (hypotheses.check_july_lift_nyc, sql.CHECK_JULY_LIFT_NYC_SQL),
    (hypotheses.check_december_lift_srb, sql.CHECK_DECEMBER_LIFT_SRB_SQL),
    (hypotheses.check_weekday_ratio, sql.CHECK_WEEKDAY_RATIO_SQL),
    (hypotheses.check_top_factor, sql.CHECK_TOP_FACTOR_SQL),
    (hypotheses.check_peak_hour, sql.CHECK_PEAK_HOUR_SQL),
    (hypotheses.check_top_days, sql.CHECK_TOP_DAYS_SQL),
    (hypotheses.check_injury_ratio, sql.CHECK_INJURY_RATIO_SQL),
    (hypotheses.check_involvement_extremes, sql.CHECK_INVOLVEMENT_EXTREMES_SQL),
    (hypotheses.hypothesis_report_job, sql.HYPOTHESIS_REPORT_SQL),
    (quality.quarantine_nyc_bad_rows, sql.QUARANTINE_NYC_BAD_ROWS_SQL),
    (quality.quarantine_srb_bad_rows, sql.QUARANTINE_SRB_BAD_ROWS_SQL),
    (quality.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    (quality.repeated_crash_ids, sql.REPEATED_CRASH_IDS_SQL),
    (files.save_cleaned_nyc_csv, sql.CLEAN_NYC_SQL),
    (files.save_cleaned_srb_csv, sql.CLEAN_SRB_SQL),
    (stream_clean.stream_clean_nyc, sql.CLEAN_NYC_SQL),
    (stream_clean.stream_clean_srb, sql.CLEAN_SRB_SQL),
    (stream_counts.stream_daily_counts, sql.CRASHES_BY_DATE_SQL),
    (city.nyc_vehicle_types, sql.NYC_VEHICLE_TYPES_SQL),
    (city.nyc_casualties_by_borough, sql.NYC_CASUALTIES_BY_BOROUGH_SQL),
    (national.srb_crashes_by_directorate, sql.SRB_CRASHES_BY_DIRECTORATE_SQL),
]


def duckdb_rows(tables_dir: str, statement: str):
    con = duckdb.connect()
    for name in ("nyc_crashes", "srb_crashes", "feed_lines"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted_rows(con.execute(statement).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_statement(spark, data_root, folder, job, statement):
    tables_dir = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables_dir)) == duckdb_rows(tables_dir, statement)
