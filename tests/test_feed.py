"""Parsing delivered CSV lines, checked against Python's own CSV reader."""

from __future__ import annotations

import csv
import io

import pytest

from crashframe.schemas import NYC_RAW_COLUMNS
from crashframe.sources.feed import accepted_records, file_summary, parse_feed, split_fields
from helpers import rows_of

HEADER = ",".join(c.upper().replace("_", " ") if c != "collision_id" else "COLLISION_ID" for c in NYC_RAW_COLUMNS)


def nyc_line(i: int, street: str = "MAIN STREET") -> str:
    fields = [f"01/0{1 + i % 9}/2021", "9:05", "", "", "40.5", "-73.9", '"(40.5, -73.9)"', street] + [""] * 21
    fields[23] = str(i)
    return ",".join(fields)


# Made-up delivered files: a quoted comma, doubled quotes, a description
# spanning two lines, an empty line, a record cut short and an empty line
# inside a quoted field.
SRB_FILE = [
    '1,BEOGRAD,ZEMUN,"03.01.2022,14:05",20.41,44.81,Samo materijalna šteta,Jedno vozilo,plain',
    '2,BEOGRAD,ZEMUN,"04.01.2022,10:00",20.41,44.81,Sa povređenim,Pešak,"at a ""marked"" crossing"',
    '3,NIŠ,,"05.01.2022,04:00",,,,Parkirano vozilo,"first line',
    'second line"',
    "",
    '4,NIŠ,NIŠ,"06.01.2022,04:00",20.1,43.3,Sa poginulim',
    '5,NIŠ,NIŠ,"07.01.2022,04:00",20.1,43.3,Sa poginulim,Jedno vozilo,"a',
    "",
    'b, ""c"""',
    '6,A,B,"08.01.2022,04:00",1,2,x,y,   spaced   ',
]
NYC_FILE = [HEADER, nyc_line(1), nyc_line(2, '"O\'BRIEN, AVE"'), "", nyc_line(3)[:20], nyc_line(4)]


@pytest.fixture()
def lines(spark):
    rows = [("incoming/srb/a.csv", i + 1, line) for i, line in enumerate(SRB_FILE)]
    rows += [("incoming/nyc/b.csv", i + 1, line) for i, line in enumerate(NYC_FILE)]
    rows += [("elsewhere/c.csv", 1, "x,y")]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def python_records(file_lines, width, header):
    """(start line, fields) of records with ``width`` fields, by Python's csv module."""
    reader = csv.reader(io.StringIO("\n".join(file_lines)), strict=True)
    prev, out, rejected, first = 0, [], 0, header
    for rec in reader:
        start, prev = prev + 1, reader.line_num
        if not rec:
            continue
        if first:
            first = False
            continue
        if len(rec) == width:
            out.append((start, [v if v != "" else None for v in rec]))
        else:
            rejected += 1
    return out, rejected


@pytest.mark.parametrize("chunk_rows", [None, 2, 3])
def test_records_match_python_csv(spark, lines, chunk_rows):
    parsed = parse_feed(lines, chunk_rows=chunk_rows)
    expected, _ = python_records(SRB_FILE, 9, False)
    got = rows_of(accepted_records(parsed, "srb"))
    assert got == rows_of_list([tuple(f) + ("incoming/srb/a.csv", s) for s, f in expected])
    expected, _ = python_records(NYC_FILE, 29, True)
    got = rows_of(accepted_records(parsed, "nyc"))
    assert got == rows_of_list([tuple(f) + ("incoming/nyc/b.csv", s) for s, f in expected])


def rows_of_list(rows):
    return sorted(rows, key=repr)


def test_multi_line_field_keeps_line_feed(spark, lines):
    srb = {r["_c0"]: r for r in accepted_records(parse_feed(lines), "srb").collect()}
    assert srb["3"]["_c8"] == "first line\nsecond line" and srb["3"]["line_no"] == 3
    assert srb["5"]["_c8"] == 'a\n\nb, "c"' and srb["5"]["line_no"] == 7
    assert srb["2"]["_c8"] == 'at a "marked" crossing'
    assert srb["6"]["_c8"] == "   spaced   "
    assert srb["3"]["_c2"] is None


def test_summary(spark, lines):
    got = {r["file_name"]: tuple(r) for r in file_summary(lines, parse_feed(lines)).collect()}
    assert got["incoming/srb/a.csv"] == ("incoming/srb/a.csv", "srb", 10, 2, 5, 1)
    assert got["incoming/nyc/b.csv"] == ("incoming/nyc/b.csv", "nyc", 6, 1, 3, 1)
    assert got["elsewhere/c.csv"] == ("elsewhere/c.csv", None, 1, 0, 0, 0)


def test_split_fields(spark):
    df = spark.createDataFrame([("a,,\"b,c\",\"\"",), (",",), ('a"b,c',), ('"a"b,c',)], "r string")
    fields, ok = split_fields(df["r"])
    got = df.select(fields.alias("f"), ok.alias("ok")).collect()
    assert got[0] == (["a", None, "b,c", None], True)
    assert got[1] == ([None, None], True)
    assert got[2] == (['a"b', "c"], True)
    assert got[3]["ok"] is False


def test_header_after_leading_empty_lines(spark):
    lines = ["", "", HEADER, nyc_line(7), "", nyc_line(8)]
    df = spark.createDataFrame([("incoming/nyc/d.csv", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    parsed = parse_feed(df, chunk_rows=2)
    statuses = {r["line_no"]: r["status"] for r in parsed.collect()}
    assert statuses == {3: "header", 4: "accepted", 6: "accepted"}


def srb_line(i: int, text: str) -> str:
    return f'{i},NIŠ,NIŠ,"07.01.2022,04:00",20.1,43.3,Sa poginulim,Jedno vozilo,{text}'


@pytest.mark.parametrize("chunk_rows", [None, 2, 3])
def test_bad_quotes_affect_only_their_own_record(spark, chunk_rows):
    # Deliberately broken: a quote inside an unquoted field, an opening quote that only
    # the next line's fields end, and one that nothing closes.
    stray = [srb_line(1, 'width 5" pipe'), srb_line(2, "x"), srb_line(3, '"left open'), srb_line(4, "y"), srb_line(5, "z")]
    unclosed = ["1,a,b,c,d,e,f,g,h", '2,a,b,c,d,e,f,g,"left open', "3,a,b,c,d,e,f,g,h", "", "4,a,b,c,d,e,f,g,h"]
    df = spark.createDataFrame([(f"incoming/srb/{name}.csv", i + 1, x) for name, part in (("s", stray), ("u", unclosed))
                                for i, x in enumerate(part)], "file_name string, line_no bigint, line string")
    parsed = {(r["file_name"][13], r["line_no"]): r for r in parse_feed(df, chunk_rows=chunk_rows).collect()}
    assert parsed["s", 1]["fields"][8] == 'width 5" pipe'
    assert [k for k, r in sorted(parsed.items()) if r["status"] == "accepted"] == [
        ("s", 1), ("s", 2), ("s", 5), ("u", 1), ("u", 3), ("u", 5)]
    assert parsed["s", 3]["record"] == stray[2] + "\n" + stray[3]
    assert parsed["u", 2]["record"] == unclosed[1] and parsed["u", 2]["status"] == "rejected"
