"""Column tidying operators."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from crashframe.operators.columns import (
    apply_non_null,
    cast_columns,
    drop_columns,
    drop_missing,
    fill_missing,
    normalize_column_names,
    rename_columns,
    select_columns,
    sentinel_to_null,
)


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([(" 2 ", None, "-"), ("x", "b", "c"), ("x", "b", "c")], "`A B` string, c2 string, c3 string")


def test_names_and_renames(df):
    assert normalize_column_names(df).columns == ["a_b", "c2", "c3"]
    assert rename_columns(df, {"c2": "second"}).columns == ["A B", "second", "c3"]
    assert drop_columns(df, ["c3"]).columns == ["A B", "c2"]
    assert select_columns(df, ["c2"]).count() == 3


def test_casts_lenient_and_strict(df):
    got = [r[0] for r in cast_columns(df, {"A B": "int"}).select("A B").collect()]
    assert got == [2, None, None]
    with pytest.raises((PySparkException, CapturedException)):
        cast_columns(df, {"A B": "int"}, strict=True).collect()


def test_missing_values(df):
    filled = fill_missing(df, ["c2"])
    assert [r[0] for r in filled.select("c2").collect()] == ["-", "b", "b"]
    back = sentinel_to_null(filled, ["c2", "c3"])
    assert [tuple(r) for r in back.select("c2", "c3").collect()] == [(None, None), ("b", "c"), ("b", "c")]
    assert drop_missing(back, ["c3"]).count() == 2
    upper = apply_non_null(df, ["c2"], F.upper)
    assert [r[0] for r in upper.select("c2").collect()] == [None, "B", "B"]
