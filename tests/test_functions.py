"""Column functions on hand-made values, including malformed and NULL input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashframe.functions import temporal, text
from crashframe.functions import (
    combine_date_time,
    day_name,
    day_of_year,
    day_period_index,
    day_period_label,
    floor_hundredths,
    hour_from_time_text,
    is_weekend,
    iso_week,
    month_day_flag,
    normalize_name,
    pad_time,
    parse_date,
    parse_decimal,
    parse_digits,
    row_total,
    split_datetime,
)


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def apply(spark, fn, values, type_name="string"):
    df = one_column(spark, values, type_name)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_name(spark):
    values = ["O'BRIEN AVE", "BRONX-WHITESTONE BR", "(BQE) F.D.R. DR", "ČAČAK", "\tA\tB", "   ", "-",
              None, "STATEN  ISLAND", "brooklyn\t", "NIŠ - PALILULA"]
    expected = ["O'brien Ave", "Bronx-whitestone Br", "(bqe) F.d.r. Dr", "Čačak", "A B", "", "-",
                None, "Staten Island", "Brooklyn", "Niš - Palilula"]
    assert apply(spark, normalize_name, values) == expected


def test_pad_time(spark):
    assert apply(spark, pad_time, ["9:05", "9:5", "12:30:45", None, "", "09:05"]) == [
        "09:05", "09:5", "12:30:45", None, "0", "09:05"]


def test_parse_digits(spark):
    values = [" 2 ", "2.0", "   ", "two", "", "00012", "99999999999", None]
    assert apply(spark, lambda c: parse_digits(c, "int"), values) == [2, None, None, None, None, 12, None, None]
    assert apply(spark, lambda c: parse_digits(c, "bigint"), ["99999999999"]) == [99999999999]


def test_parse_decimal(spark):
    values = ["40.5", " -73.9 ", "20,45", "40.", ".5", "1e3", None, "0"]
    got = apply(spark, parse_decimal, values)
    assert got[0] == pytest.approx(40.5) and got[1] == pytest.approx(-73.9)
    assert got[2:] == [None, None, None, None, None, 0.0]


def test_parse_date_is_strict_about_shape(spark):
    values = ["07/04/2021", "7/4/2021", "02/30/2021", "2021-07-04", "13/01/2021", "01/02/20201", None]
    assert apply(spark, parse_date, values) == [dt.date(2021, 7, 4), None, None, None, None, None, None]


def test_hour_from_time_text(spark):
    values = ["9:05", "24:00", "9:5", "12:30:45", "", "noon", " 9:05", "23:59", "00:00", None]
    assert apply(spark, hour_from_time_text, values) == [9, None, None, None, None, None, None, 23, 0, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_split_datetime_keeps_wall_clock(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_column(spark, ["14.03.2021,02:30", "31.12.2022,23:59", "33.01.2022,10:00", "7.1.2023,7:05",
                                "2022-01-05,04:00", "05.01.2022", None])
        d, t = split_datetime(F.col("v"))
        ts = combine_date_time(d, t)
        rows = df.select(d.alias("d"), ts.alias("ts"), F.hour(ts).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] == (dt.date(2021, 3, 14), dt.datetime(2021, 3, 14, 2, 30), 2)
    assert rows[1] == (dt.date(2022, 12, 31), dt.datetime(2022, 12, 31, 23, 59), 23)
    assert all(r == (None, None, None) for r in rows[2:])


def test_calendar_parts(spark):
    dates = [dt.date(2021, 7, 4), dt.date(2020, 7, 4), dt.date(2022, 1, 1), None]
    assert apply(spark, day_of_year, dates, "date") == [185, 186, 1, None]
    assert apply(spark, iso_week, dates, "date") == [26, 27, 52, None]
    assert apply(spark, day_name, dates, "date") == ["Sunday", "Saturday", "Saturday", None]
    assert apply(spark, is_weekend, dates + [dt.date(2022, 1, 3)], "date") == [True, True, True, None, False]


def test_day_periods(spark):
    hours = [0, 3, 4, 19, 20, 23, None]
    assert apply(spark, day_period_index, hours, "int") == [1, 1, 2, 5, 6, 6, None]
    labels = apply(spark, lambda c: day_period_label(day_period_index(c)), hours, "int")
    assert labels == ["Ponoc", "Ponoc", "Zora", "Predvece", "Uvece", "Uvece", None]
    english = apply(spark, lambda c: day_period_label(day_period_index(c), "en"), [12], "int")
    assert english == ["Noon"]


def test_month_day_flag(spark):
    dates = [dt.date(2022, 1, 4), dt.date(2022, 1, 5), dt.date(2022, 1, 9), dt.date(2022, 1, 10), None]
    assert apply(spark, month_day_flag, dates, "date") == [1.0, 0.0, 0.0, 1.0, 1.0]


def test_floor_hundredths_is_exact(spark):
    values = ["-73.913151", "40.5", "40.999999999", "-0.001", "0", "12", "-73.91", "abc", None]
    assert apply(spark, floor_hundredths, values) == [-7392, 4050, 4099, -1, 0, 1200, -7391, None, None]


def test_row_total_propagates_null(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, None, 3), (2147483647, 1, 0)], "a int, b int, c int")
    assert [r[0] for r in df.select(row_total(["a", "b", "c"])).collect()] == [6, None, None]


def test_trailing_line_breaks_are_not_exact(spark):
    df = spark.createDataFrame([("09:05\n", "03.01.2022,14:05\n", "12\r", "01/02/2021\n")], "t string, dt string, n string, d string")
    got = df.select(temporal.hour_of_hh_mm("t"), temporal.split_datetime("dt")[0], text.parse_digits("n"),
                    temporal.parse_date("d")).first()
    assert tuple(got) == (None, None, None, None)
