"""Writing cleaned tables as CSV and reading them back exactly."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashframe.schemas import SRB_CLEAN_SCHEMA
from crashframe.sources import csv_files
from crashframe.sources.csv_files import csv_records, file_headers, read_cleaned_csv, read_csv_header, read_csv_headerless, write_csv
from helpers import rows_of, sorted_rows

# Made-up cleaned rows with the text a CSV round trip tends to damage.
ROWS = [
    (1, "  Beograd  ", 'Novi "Stari" Beograd', dt.date(2022, 1, 3), 20.41, 44.81, "a,b", "line\nbreak",
     dt.datetime(2022, 1, 3, 14, 5)),
    (2, "Čačak", None, None, None, None, "", "Pešak", None),
    (None, "", "-", dt.date(2021, 3, 14), -73.9, 0.0, "šteta", None, dt.datetime(2021, 3, 14, 2, 30)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_round_trip_is_exact(spark, scratch_dir, zone):
    df = spark.createDataFrame(ROWS, SRB_CLEAN_SCHEMA)
    path = os.path.join(scratch_dir, f"out-{zone.replace('/', '-')}")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        write_csv(df.repartition(2), path)
        back = read_cleaned_csv(spark, path, SRB_CLEAN_SCHEMA)
        assert rows_of(back) == rows_of(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert parts
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8") as fh:
            first = fh.readline().rstrip("\n")
        if first:
            assert first == ",".join(SRB_CLEAN_SCHEMA.fieldNames())


def test_existing_folder_is_refused_unless_replaced(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SRB_CLEAN_SCHEMA)
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path)
    with pytest.raises(FileExistsError):
        write_csv(df, path)
    write_csv(df.limit(1), path, mode="overwrite")
    assert read_cleaned_csv(spark, path, SRB_CLEAN_SCHEMA).count() == 1


def test_raw_readers(spark, scratch_dir):
    with_header = os.path.join(scratch_dir, "nyc.csv")
    with open(with_header, "w", encoding="utf-8") as fh:
        fh.write("CRASH DATE,CRASH TIME\n07/04/2021, 9:05\n,\"a,b\"\n")
    schema = StructType([StructField("crash_date", StringType()), StructField("crash_time", StringType())])
    rows = read_csv_header(spark, with_header, schema=schema).collect()
    assert [tuple(r) for r in rows] == [("07/04/2021", " 9:05"), (None, "a,b")]
    headerless = os.path.join(scratch_dir, "srb.csv")
    with open(headerless, "w", encoding="utf-8") as fh:
        fh.write('1,NIŠ,,"05.01.2022,04:00",20.1,43.3,x,y,"two\nlines"\n')
    row = read_csv_headerless(spark, headerless).collect()[0]
    assert row["_c2"] is None and row["_c3"] == "05.01.2022,04:00" and row["_c8"] == "two\nlines"


def test_values_follow_their_own_header(spark, scratch_dir):
    schema = StructType([StructField(c, StringType()) for c in ("crash_date", "on_street_name")])
    files = {"a b.csv": '\nCRASH DATE,ON STREET NAME\n1,"x,\n""y"""\n\n,""\n', "b.csv": "ON STREET NAME,EXTRA,CRASH DATE\nz,e,2\nshort\n",
             "c.csv": "", "d.csv": "CRASH DATE,ON STREET NAME\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = read_csv_header(spark, scratch_dir, schema=schema)
    assert rows_of(got) == rows_of(spark.createDataFrame([("1", 'x,\n"y"'), (None, ""), ("2", "z"), (None, "short")], schema))
    with open(os.path.join(scratch_dir, "e.csv"), "w", encoding="utf-8") as fh:
        fh.write("CRASH DATE,STREET\n1,2\n")
    with pytest.raises(ValueError, match="e.csv has no column on_street_name"):
        read_csv_header(spark, scratch_dir, schema=schema)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_read_in_blocks(spark, scratch_dir, end):
    """Records of several lines stay whole wherever a block ends, and a file's first record is its header."""
    rows = [(str(k), f'a "{k}",\n\n5" pipe\n' * (k % 4), "z" * (k % 7) or None) for k in range(400)]
    quoted = [",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r).replace("\n", end) for r in rows]
    for name, first in (("a.csv", "\ufeff"), ("b.csv", "")):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(first + end.join(["A,B,C", *quoted]) + end)
    schema = StructType([StructField(c, StringType()) for c in "abc"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert csv_records(spark, scratch_dir).select(F.spark_partition_id()).distinct().count() > 2
        with_header, headerless = rows_of(read_csv_header(spark, scratch_dir, schema=schema)), rows_of(read_csv_headerless(spark, scratch_dir, schema=schema))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert with_header == sorted_rows(rows * 2)
    assert headerless == sorted_rows([*rows, ("A", "B", "C")] * 2)


def test_saved_files_hold_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_A_FILE", 10)
    path = os.path.join(scratch_dir, "out")
    write_csv(spark.range(95).coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 10


def test_header_search_reads_only_the_start_of_a_file(spark, scratch_dir):
    """A file damaged further on still gives its header, while reading it whole fails."""
    rng = random.Random(1)
    text = "CRASH DATE,B\n" + "".join(f"07/04/2021,{rng.getrandbits(300):x}\n" for _ in range(600_000))
    with open(os.path.join(scratch_dir, "a.csv.gz"), "wb") as fh:
        fh.write(gzip.compress(text.encode(), 1)[:-1_000_000])
    assert [(r["names"]) for r in file_headers(spark, scratch_dir).collect()] == [["crash_date", "b"]]
    with pytest.raises(Exception, match="(?i)eof|end of|input stream"):
        spark.read.text(scratch_dir).agg({"value": "max"}).collect()
