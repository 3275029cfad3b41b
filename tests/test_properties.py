"""Generated inputs: Spark expressions agree with plain Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashframe.functions import floor_hundredths, hour_from_time_text, normalize_name, parse_date, parse_digits

LETTERS = "abcXYZčćžšđČĆŽŠĐ'-()/."
NAMES = st.text(alphabet=st.sampled_from(list(LETTERS) + [" ", "\t", "1", "9"]), max_size=20)


def title_words(s: str) -> str:
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.split())


def column_values(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(NAMES, min_size=1, max_size=60))
def test_normalize_name_matches_word_rule(spark, values):
    assert column_values(spark, values, normalize_name) == [title_words(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 10**12).map(str), st.text(" 0123456789.-x", max_size=8)), min_size=1))
def test_parse_digits_matches_rule(spark, values):
    def rule(s):
        t = s.strip(" ")
        if t.isdigit() and t.isascii():
            n = int(t)
            return n if n < 2**31 else None
        return None

    assert column_values(spark, values, lambda c: parse_digits(c, "int")) == [rule(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("0123456789:ab ", max_size=6), min_size=1))
def test_hour_rule(spark, values):
    def rule(s):
        t = "0" + s if len(s) < 5 else s
        ok = len(t) == 5 and t[2] == ":" and t[:2].isdigit() and t[3:].isdigit()
        return int(t[:2]) if ok and int(t[:2]) < 24 and int(t[3:]) < 60 else None

    assert column_values(spark, values, hour_from_time_text) == [rule(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 33), st.integers(1999, 2025)), min_size=1))
def test_parse_date_rule(spark, parts):
    values = [f"{m:02d}/{d:02d}/{y}" for m, d, y in parts]

    def rule(m, d, y):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    assert column_values(spark, values, parse_date) == [rule(*p) for p in parts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-200, max_value=200, places=8, allow_nan=False), min_size=1))
def test_floor_hundredths_is_exact(spark, numbers):
    values = [format(n, "f") for n in numbers]
    expected = [math.floor(Decimal(v) * 100) for v in values]
    assert column_values(spark, values, floor_hundredths) == expected
