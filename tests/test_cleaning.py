"""Cleaning pipelines on hand-written raw rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from crashframe.plans.cleaning import clean_nyc, clean_srb, nyc_totals_persons_only
from crashframe.schemas import NYC_CLEAN_SCHEMA, NYC_RAW_COLUMNS, NYC_RAW_SCHEMA, SRB_CLEAN_SCHEMA, SRB_RAW_SCHEMA
from helpers import physical_plan


def shape(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def nyc_row(**values):
    row = {c: None for c in NYC_RAW_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in NYC_RAW_COLUMNS)


# Made-up crash rows for the test: padding, white space, sentinel fill,
# a daylight-saving gap, unreadable counts and an impossible date.
NYC_ROWS = [
    nyc_row(crash_date="07/04/2021", crash_time="9:05", borough="BROOKLYN", zip_code="11208",
            latitude="40.667202", longitude="-73.8665", location="(40.667202, -73.8665)",
            on_street_name="WEST   42ND  STREET  ", cross_street_name="O'BRIEN AVE",
            number_of_persons_injured="2", number_of_persons_killed="0",
            number_of_pedestrians_injured="0", number_of_pedestrians_killed="0",
            number_of_cyclist_injured="0", number_of_cyclist_killed="0",
            number_of_motorist_injured="2", number_of_motorist_killed="0",
            contributing_factor_vehicle_1="Driver Inattention", contributing_factor_vehicle_2="Unspecified",
            collision_id="1", vehicle_type_code_1="Sedan", vehicle_type_code_2="Taxi "),
    nyc_row(crash_date="01/01/2022", crash_time="0:00", off_street_name="1211   BROADWAY",
            number_of_persons_injured="0", number_of_persons_killed="1",
            number_of_pedestrians_injured="0", number_of_pedestrians_killed="1",
            number_of_cyclist_injured="0", number_of_cyclist_killed="0",
            number_of_motorist_injured="0", number_of_motorist_killed="0", collision_id="2"),
    nyc_row(crash_date="03/14/2021", crash_time="2:30", borough="staten  island", zip_code="     ",
            latitude="0", longitude="0", on_street_name="3 AVENUE",
            number_of_persons_injured="two", number_of_persons_killed="0",
            number_of_pedestrians_injured="1", number_of_pedestrians_killed="0",
            number_of_cyclist_injured="0", number_of_cyclist_killed="0",
            number_of_motorist_injured="0", number_of_motorist_killed="0",
            contributing_factor_vehicle_1="Alcohol Involvement", collision_id=" 3 "),
    nyc_row(crash_date="02/30/2021", crash_time="24:00", borough="QUEENS\t", on_street_name="3 avenue",
            number_of_persons_injured="0", number_of_persons_killed="0",
            number_of_pedestrians_injured="0", number_of_pedestrians_killed="0",
            number_of_cyclist_injured="0", number_of_cyclist_killed="0",
            number_of_motorist_injured="0", number_of_motorist_killed="0", collision_id="4"),
    nyc_row(crash_date="07/04/2021", crash_time="9:05", collision_id="5"),
]

# Made-up national rows: day-first dates, a NULL municipality, a decimal
# comma, lower-case names and a malformed date.
SRB_ROWS = [
    ("1", "BEOGRAD", "NOVI  BEOGRAD", "03.01.2022,14:05", "20.41", "44.81", "Samo materijalna šteta",
     "Najmanje dva vozila", "rear-end"),
    ("2", "ČAČAK", None, "31.12.2022,23:59", "20.35", "43.89", "Sa povređenim", "Pešak",
     'at a "marked"\ncrossing'),
    ("3", "niš ", "NIŠ - PALILULA", "05.01.2022,04:00", "20,45", "43.31", None, "Parkirano vozilo", None),
    ("x4", "Beograd", "zemun", "7.1.2023,7:05", None, None, "Sa poginulim", None, ""),
]


@pytest.fixture()
def nyc_clean(spark):
    return clean_nyc(spark.createDataFrame(NYC_ROWS, NYC_RAW_SCHEMA))


@pytest.fixture()
def srb_clean(spark):
    return clean_srb(spark.createDataFrame(SRB_ROWS, SRB_RAW_SCHEMA))


def test_nyc_schema_and_row_count(nyc_clean):
    assert shape(nyc_clean.schema) == shape(NYC_CLEAN_SCHEMA)
    assert nyc_clean.count() == len(NYC_ROWS)


def test_nyc_values(nyc_clean):
    rows = {r["collision_id"]: r for r in nyc_clean.collect()}
    first = rows[1]
    assert first["crash_time"] == "09:05"
    assert first["timestamp"] == dt.datetime(2021, 7, 4, 9, 5)
    assert first["borough"] == "Brooklyn"
    assert first["on_street_name"] == "West 42nd Street"
    assert first["cross_street_name"] == "O'brien Ave"
    assert first["off_street_name"] == "-"
    assert first["vehicle_type_code_2"] == "Taxi "
    assert first["contributing_factor_vehicle_3"] == "-"
    assert (first["Total_injuries"], first["Total_fatalities"]) == (4, 0)
    second = rows[2]
    assert second["borough"] == "-" and second["on_street_name"] == "-"
    assert second["off_street_name"] == "1211 Broadway"
    assert second["timestamp"] == dt.datetime(2022, 1, 1, 0, 0)
    assert (second["Total_injuries"], second["Total_fatalities"]) == (0, 2)
    third = rows[3]
    assert third["timestamp"] == dt.datetime(2021, 3, 14, 2, 30)
    assert third["borough"] == "Staten Island"
    assert third["number_of_persons_injured"] is None and third["Total_injuries"] is None
    assert third["latitude"] == 0.0
    fourth = rows[4]
    assert fourth["crash_date"] is None and fourth["timestamp"] is None
    assert fourth["crash_time"] == "24:00" and fourth["borough"] == "Queens"
    fifth = rows[5]
    assert fifth["Total_injuries"] is None and fifth["latitude"] is None


def test_nyc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = clean_nyc(spark.createDataFrame(NYC_ROWS, NYC_RAW_SCHEMA)).select("collision_id", "timestamp").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dict(rows)[3] == dt.datetime(2021, 3, 14, 2, 30)


def test_header_names_are_normalized(spark):
    raw = spark.createDataFrame(NYC_ROWS, NYC_RAW_SCHEMA)
    headed = raw.toDF(*[c.upper().replace("_", " ") if c != "collision_id" else "COLLISION_ID" for c in raw.columns])
    assert shape(clean_nyc(headed).schema) == shape(NYC_CLEAN_SCHEMA)


def test_persons_only_totals(spark):
    rows = nyc_totals_persons_only(spark.createDataFrame(NYC_ROWS, NYC_RAW_SCHEMA)).collect()
    assert {r[0]: (r[1], r[2]) for r in rows}[1] == (2, 0)
    assert {r[0]: (r[1], r[2]) for r in rows}[3] == (None, 0)


def test_strict_mode_fails_on_unreadable(spark):
    with pytest.raises((PySparkException, CapturedException)):
        clean_nyc(spark.createDataFrame(NYC_ROWS, NYC_RAW_SCHEMA), strict=True).collect()


def test_srb_values(srb_clean):
    assert shape(srb_clean.schema) == shape(SRB_CLEAN_SCHEMA)
    rows = srb_clean.collect()
    assert len(rows) == len(SRB_ROWS)
    by_id = {r["id"]: r for r in rows}
    first = by_id[1]
    assert first["opstina"] == "Novi Beograd" and first["policijska_uprava"] == "Beograd"
    assert first["timestamp"] == dt.datetime(2022, 1, 3, 14, 5) and first["crash_date"] == dt.date(2022, 1, 3)
    assert first["longitude"] == pytest.approx(20.41)
    second = by_id[2]
    assert second["opstina"] is None and second["policijska_uprava"] == "Čačak"
    third = by_id[3]
    assert third["longitude"] is None and third["policijska_uprava"] == "Niš"
    assert third["damage"] is None and third["opstina"] == "Niš - Palilula"
    fourth = by_id[None]
    assert fourth["crash_date"] is None and fourth["timestamp"] is None
    assert fourth["opstina"] == "Zemun"


def test_cleaning_plans_have_no_shuffle_and_no_python(nyc_clean, srb_clean):
    for df in (nyc_clean, srb_clean):
        plan = physical_plan(df)
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
