"""Jobs over a few made-up crashes whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from crashframe.plans import city, hypotheses, loading, national, quality
from crashframe.plans.cleaning import clean_nyc
from crashframe.plans.holidays import chi_square_tail, daily_lift, full_calendar, spread_tests
from crashframe.schemas import FEED_LINES_SCHEMA, NYC_COUNT_COLUMNS, NYC_RAW_COLUMNS, NYC_RAW_SCHEMA, SRB_RAW_SCHEMA
from crashframe.sources.csv_files import read_csv_header
from helpers import rows_of

ALCOHOL = "Alcohol Involvement"


def city_row(**values):
    row = {c: "0" for c in NYC_COUNT_COLUMNS} | {"latitude": "40.7", "longitude": "-73.9"} | values
    return tuple(row.get(c) for c in NYC_RAW_COLUMNS)


def city_rows():
    first = dict(collision_id="1", crash_date="07/04/2021", crash_time="9:05", borough="BROOKLYN",
                 number_of_persons_injured="1", number_of_motorist_injured="1",
                 contributing_factor_vehicle_1=ALCOHOL, contributing_factor_vehicle_2="Glare")
    return [
        city_row(**first), city_row(**first), city_row(**first | {"borough": "QUEENS"}),
        city_row(collision_id="2", crash_date="07/05/2021", crash_time="99:99", latitude="x",
                 number_of_persons_injured=None, contributing_factor_vehicle_1="Glare"),
        city_row(collision_id="3", crash_date="01/02/2021", crash_time="21:00", borough="brooklyn",
                 number_of_persons_killed="1", contributing_factor_vehicle_1="Glare",
                 contributing_factor_vehicle_2=ALCOHOL, contributing_factor_vehicle_3="Glare"),
    ]


NATIONAL = [
    ("10", "NIŠ", "NIŠ", "03.01.2022,14:05", "21.9", "43.3", "Sa povređenim", "Najmanje dva vozila", None),
    ("11", "NIŠ", "Niš ", "04.01.2022,01:00", "21.9", "43.3", "Samo materijalna šteta", "Parkirano vozilo", "a"),
    ("12", "NIŠ", "NIŠ", "7.1.2023,7:05", "20,45", "43.3", "Sa poginulim", "Najmanje dva vozila", "b"),
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="crashframe-hand-")
    spark.createDataFrame(city_rows(), NYC_RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "nyc_crashes.parquet"))
    spark.createDataFrame(NATIONAL, SRB_RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "srb_crashes.parquet"))
    return folder


def test_previews(spark, tables):
    rows = city.preview_cleaned_nyc(spark, tables).collect()
    assert sorted((r.collision_id, r.borough, r.Total_injuries) for r in rows[:3]) == [
        (1, "Brooklyn", 2), (1, "Brooklyn", 2), (1, "Queens", 2)]
    assert len(rows) == 5 and len(rows[0]) == 31
    assert [(r.id, r.opstina, r.timestamp) for r in national.preview_cleaned_srb(spark, tables, 2).collect()] == [
        (10, "Niš", dt.datetime(2022, 1, 3, 14, 5)), (11, "Niš", dt.datetime(2022, 1, 4, 1, 0))]


def test_quality_jobs(spark, tables):
    assert rows_of(quality.quarantine_nyc_bad_rows(spark, tables)) == [("2", ("crash_time", "latitude"))]
    assert rows_of(quality.quarantine_srb_bad_rows(spark, tables)) == [("12", ("_c3", "_c4"))]
    assert rows_of(quality.cleaning_audit(spark, tables)) == [("nyc", 5, 5, 0, 1, 1), ("srb", 3, 3, 1, 1, 1)]
    assert rows_of(quality.repeated_crash_ids(spark, tables)) == [("nyc", "1", 3, 2)]


def test_versions_tell_null_from_a_neighbours_value(spark):
    rows = [("1", "a", None), ("1", None, "a"), ("1", None, "a"), ("2", None, None)]
    df = spark.createDataFrame(rows, "id string, x string, y string")
    assert rows_of(quality.repeated_ids(df, "id", ["id", "x", "y"])) == [("1", 3, 2)]


def test_correction_effects(spark, tables):
    rows = rows_of(quality.correction_effects(spark, tables))
    assert len(rows) == 38 and [r for r in rows if any(r[2:])] == [("nyc", "borough", 1, 0, 0)]


def test_city_reports(spark, tables):
    assert rows_of(city.nyc_casualty_rates_by_period(spark, tables)) == [
        ("Jutro", 3, 6, 0, 2.0, 0.0), ("Uvece", 1, 0, 1, 0.0, 1.0)]
    assert rows_of(city.nyc_factor_pairs(spark, tables)) == [(ALCOHOL, "Glare", 4, 4, 5, 1.0)]
    assert rows_of(city.nyc_daily_casualties(spark, tables)) == [
        (dt.date(2021, 1, 2), 1, 0, 1), (dt.date(2021, 7, 4), 3, 6, 0), (dt.date(2021, 7, 5), 1, 0, 0)]
    assert rows_of(city.nyc_hotspot_cells(spark, tables)) == [(4070, -7390, 4, 1)]


def test_national_reports(spark, tables):
    assert rows_of(national.srb_outcome_by_period(spark, tables)) == [("Podne", 1, 1, 0, 100.0, 0.0), ("Ponoc", 1, 0, 0, 0.0, 0.0)]
    assert rows_of(national.srb_top_municipalities(spark, tables)) == [(1, "Niš", "Niš", 3)]
    assert rows_of(national.srb_severity_by_involvement(spark, tables)) == [
        ("Najmanje dva vozila", "Sa poginulim", 1, 50.0), ("Najmanje dva vozila", "Sa povređenim", 1, 50.0),
        ("Parkirano vozilo", "Samo materijalna šteta", 1, 100.0)]


def test_hypothesis_report(spark, tables):
    got = {(r.hypothesis, r.region): (r.observed, r.holds) for r in hypotheses.hypothesis_report_job(spark, tables).collect()}
    assert got == {
        ("H1", "nyc"): ("9.6000", True), ("H2", "srb"): ("0.0000", False), ("H3", "nyc"): ("0.2500", False),
        ("H3", "srb"): (None, None), ("H4", "nyc"): (ALCOHOL, True), ("H5", "nyc"): ("9", False),
        ("H5", "srb"): ("1,14", False), ("H6", "nyc"): ("Monday,Saturday,Sunday", False),
        ("H6", "srb"): ("Monday,Tuesday", False), ("H7", "srb"): ("1.0000", False),
        ("H8", "srb"): ("Najmanje dva vozila;Parkirano vozilo", True)}


def test_strict_cleaning_refuses_an_impossible_time(spark):
    raw = spark.createDataFrame(city_rows(), NYC_RAW_SCHEMA)
    with pytest.raises(Exception, match="cannot read crash_time: 99:99"):
        clean_nyc(raw, strict=True, columns=["crash_time"]).collect()
    assert clean_nyc(raw.where("collision_id = '3'"), strict=True).count() == 1


def test_daily_lift_and_spread(spark):
    kind = "region string, crash_date date, n long"
    counts = spark.createDataFrame([("a", dt.date(2022, 1, 3 + 7 * k), 2 + 2 * k) for k in range(3)], kind)
    lift = {r.crash_date.day: (r.n, r.usual, r.lift) for r in daily_lift(full_calendar(counts)).collect()}
    assert len(lift) == 15 and lift[10] == (4, 4.0, 1.0) and lift[3] == (2, 5.0, 0.4) and lift[4] == (0, 0.0, None)
    two_days = spark.createDataFrame([("a", dt.date(2022, 1, 3), 3), ("a", dt.date(2022, 1, 4), 1)], kind)
    assert rows_of(spread_tests(two_days)) == [("a", "day_name", 1.0, 1, 0.317311), ("a", "month", 0.0, 0, None)]
    # Critical values at 5% from a printed table.
    for x, df in ((3.8415, 1), (5.9915, 2), (12.5916, 6), (19.6751, 11)):
        assert abs(chi_square_tail(x, df) - 0.05) < 1e-5


# Delivered lines made up for the tests: a later file corrects crash 1, and one record is cut short.
OLD = ["1,NIŠ,NIŠ,\"03.01.2022,14:05\",21.9,43.3,,,", "2,NIŠ", "", "3,NIŠ,NIŠ,\"03.01.2022,14:05\",21.9,43.3,,,"]
NEW = ["1,NIŠ,NIŠ,\"03.01.2022,14:05\",20.5,43.3,,,"]


def lines_of(spark, **files):
    rows = [(f"incoming/srb/{name}.csv", k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_an_old_file_never_undoes_a_correction(spark, scratch_dir):
    table = os.path.join(scratch_dir, "current")
    for files in ({"b": NEW}, {"a": OLD}, {"a": OLD}):
        rows = loading.load_current(spark, lines_of(spark, **files), table).collect()
    assert {(r.crash_id, round(r.longitude, 1), r.file_name[-5:], r.line_no) for r in rows} == {(1, 20.5, "b.csv", 1), (3, 21.9, "a.csv", 4)}
    assert len(rows) == 2


def test_strict_loading(spark):
    lines = lines_of(spark, a=OLD, b=NEW, c=[""])
    assert rows_of(loading.check_files(spark, lines)) == [
        ("incoming/srb/a.csv", 3, 1, 2, False), ("incoming/srb/b.csv", 1, 0, None, True), ("incoming/srb/c.csv", 0, 0, None, True)]
    with pytest.raises(ValueError, match="a.csv, line 2"):
        loading.load_strictly(spark, lines, "srb")
    assert loading.load_strictly(spark, lines_of(spark, b=NEW), "srb").count() == 1


def test_columns_are_bound_by_header_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "city files")
    os.mkdir(folder)
    for name, text in (("a.csv", "CRASH DATE,CRASH TIME\n1,2\n"), ("b.csv", 'CRASH TIME,MORE,CRASH DATE\n"2\n,",x,1\n')):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    assert rows_of(read_csv_header(spark, folder, schema=NYC_RAW_SCHEMA[:2])) == [("1", "2"), ("1", "2\n,")]
    with pytest.raises(ValueError, match="a.csv has no column borough"):
        read_csv_header(spark, folder, schema=NYC_RAW_SCHEMA[:3])
