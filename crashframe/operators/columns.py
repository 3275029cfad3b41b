"""Projection, renaming, casting and missing-value operators.

All of them are narrow transformations: they add ``Project`` or ``Filter``
nodes that Catalyst collapses into one stage, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.schemas import MISSING_MARKER


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn each space into ``_`` (no trimming)."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping; columns not named are kept as they are."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given type names.

    Lenient by default: text that cannot be cast becomes NULL. With
    ``strict=True`` a value that cannot be cast fails the job.
    """
    casts = {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    return df.withColumns(casts)


def fill_missing(df: DataFrame, cols: Iterable[str], value: str = MISSING_MARKER) -> DataFrame:
    """Replace NULL in the listed string columns by ``value``; other values are untouched."""
    cols = list(cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols}) if cols else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Iterable[str | Column]) -> DataFrame:
    """Project columns, keeping duplicate rows."""
    return df.select(*cols)


def apply_non_null(df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a column function to non-NULL values in place; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c).isNotNull(), fn(F.col(c))) for c in cols})


def sentinel_to_null(df: DataFrame, cols: Iterable[str], value: str = MISSING_MARKER) -> DataFrame:
    """Turn a whole-value missing marker back into NULL."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(value)) for c in cols})


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    return df.na.drop(subset=list(cols))
