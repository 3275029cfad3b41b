"""Cleaning pipelines for the two crash feeds.

Both pipelines are single projections over the raw rows: no row is dropped
or added, no shuffle is planned, and every expression is a built-in one, so
the whole clean runs in one whole-stage-codegen stage next to the scan.
Columns a query does not use are pruned down to the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions import (
    combine_date_time,
    hour_of_hh_mm,
    normalize_name,
    pad_time,
    parse_date,
    parse_decimal,
    parse_digits,
    row_total,
    split_datetime,
)
from crashframe.operators.columns import normalize_column_names
from crashframe.schemas import (
    MISSING_MARKER,
    NYC_CLEAN_COLUMNS,
    NYC_COUNT_COLUMNS,
    NYC_FACTOR_COLUMNS,
    NYC_INJURED_COLUMNS,
    NYC_KILLED_COLUMNS,
    NYC_NAME_COLUMNS,
    NYC_RAW_COLUMNS,
    NYC_VEHICLE_COLUMNS,
    SRB_CLEAN_COLUMNS,
    SRB_COLUMN_NAMES,
)

TOTALS_ALL_COUNTS = "all_counts"
TOTALS_PERSONS = "persons"


def _checked(parsed: Column, raw: Column, name: str, strict: bool) -> Column:
    """In strict mode fail the job when a non-NULL raw value cannot be read."""
    if not strict:
        return parsed
    message = F.concat(F.lit(f"cannot read {name}: "), raw)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def _nyc_column(name: str, strict: bool) -> Column:
    raw = F.col(name)
    if name == "crash_date":
        return _checked(parse_date(raw), raw, name, strict)
    if name == "crash_time":
        padded = pad_time(raw)
        return F.when(_checked(hour_of_hh_mm(padded), raw, name, strict).isNotNull(), padded) if strict else padded
    if name in ("latitude", "longitude"):
        return _checked(parse_decimal(raw, "float"), raw, name, strict)
    if name in NYC_COUNT_COLUMNS:
        return _checked(parse_digits(raw, "int"), raw, name, strict)
    if name == "collision_id":
        return _checked(parse_digits(raw, "bigint"), raw, name, strict)
    if name in NYC_NAME_COLUMNS:
        return F.coalesce(normalize_name(raw), F.lit(MISSING_MARKER))
    if name in NYC_FACTOR_COLUMNS or name in NYC_VEHICLE_COLUMNS:
        return F.coalesce(raw, F.lit(MISSING_MARKER))
    return raw


def _wanted(columns, declared: list[str], extras: list[str]) -> list[str]:
    """The requested output columns in declared order (all of them when ``columns`` is None)."""
    every = declared + extras
    if columns is None:
        return every
    unknown = set(columns) - set(every)
    if unknown:
        raise ValueError(f"unknown cleaned columns: {sorted(unknown)}")
    return [c for c in every if c in set(columns)]


def clean_nyc(raw: DataFrame, strict: bool = False, totals: str = TOTALS_ALL_COUNTS,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Clean the city feed into its 31 typed columns, one output row per input row.

    Column names are lower-cased with ``_`` for spaces. ``crash_date`` is read
    from ``MM/dd/yyyy``; ``crash_time`` is padded to ``HH:mm``; ``timestamp``
    joins them as a wall-clock time. Coordinates, counts and the id are cast;
    unreadable values become NULL (or fail the job when ``strict``). Borough and
    street names are normalized, and NULL categories become ``'-'``.
    ``zip_code`` is dropped and ``Total_fatalities`` / ``Total_injuries`` are
    appended: by default the persons column plus the three road-user groups
    (the study's definition, which likely counts people twice), or with
    ``totals='persons'`` the persons columns alone. Columns come in the declared
    order; unknown columns pass through after them.

    ``columns`` limits the output to the named cleaned columns; a report that
    needs two columns then builds two expressions instead of thirty-one, which
    keeps planning cheap. Values are the same either way.
    """
    if totals not in (TOTALS_ALL_COUNTS, TOTALS_PERSONS):
        raise ValueError(f"totals must be {TOTALS_ALL_COUNTS!r} or {TOTALS_PERSONS!r}")
    names = [c.lower().replace(" ", "_") for c in raw.columns]
    df = raw if names == raw.columns else normalize_column_names(raw)
    extras = [c for c in df.columns if c not in NYC_RAW_COLUMNS]
    wanted = _wanted(columns, NYC_CLEAN_COLUMNS, extras)
    with_time = "timestamp" in wanted
    base = [
        c for c in NYC_RAW_COLUMNS
        if c != "zip_code" and (c in wanted or (with_time and c in ("crash_date", "crash_time")))
    ]
    typed_cols = [_nyc_column(c, strict).alias(c) for c in base] + [F.col(c) for c in extras if c in wanted]
    if "Total_fatalities" in wanted:
        killed = ["number_of_persons_killed"] if totals == TOTALS_PERSONS else NYC_KILLED_COLUMNS
        typed_cols.append(row_total([parse_digits(F.col(c), "int") for c in killed]).alias("Total_fatalities"))
    if "Total_injuries" in wanted:
        injured = ["number_of_persons_injured"] if totals == TOTALS_PERSONS else NYC_INJURED_COLUMNS
        typed_cols.append(row_total([parse_digits(F.col(c), "int") for c in injured]).alias("Total_injuries"))
    typed = df.select(*typed_cols)
    if not with_time:
        return typed.select(*wanted)
    # A second projection reads the parsed date and padded time, so neither is parsed twice.
    timestamp = combine_date_time(F.col("crash_date"), F.col("crash_time")).alias("timestamp")
    return typed.select(*[timestamp if c == "timestamp" else F.col(c) for c in wanted])


def clean_srb(raw: DataFrame, strict: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean the headerless national feed into its nine typed columns.

    Positional columns get domain names. ``_c3`` (``dd.MM.yyyy,HH:mm``) gives
    both ``crash_date`` and a wall-clock ``timestamp``, or NULL for both when it
    does not have exactly that shape. The id and coordinates are cast (a
    decimal comma is not read), directorate and municipality names are
    normalized, categories are kept as delivered and nothing is filled. The
    free-text description ``_c8`` is dropped. Unknown columns pass through.
    ``columns`` limits the output as in :func:`clean_nyc`.
    """
    extras = [c for c in raw.columns if c not in SRB_COLUMN_NAMES]
    wanted = _wanted(columns, SRB_CLEAN_COLUMNS, extras)
    c3 = F.col("_c3")
    crash_date, time_text = split_datetime(c3)
    builders = {
        "id": lambda: _checked(parse_digits(F.col("_c0"), "bigint"), F.col("_c0"), "id", strict),
        "policijska_uprava": lambda: normalize_name(F.col("_c1")),
        "opstina": lambda: normalize_name(F.col("_c2")),
        "crash_date": lambda: _checked(crash_date, c3, "crash_date", strict),
        "longitude": lambda: _checked(parse_decimal(F.col("_c4"), "float"), F.col("_c4"), "longitude", strict),
        "latitude": lambda: _checked(parse_decimal(F.col("_c5"), "float"), F.col("_c5"), "latitude", strict),
        "damage": lambda: F.col("_c6"),
        "broj_vozila": lambda: F.col("_c7"),
    }
    with_time = "timestamp" in wanted
    typed_cols = [
        builders[c]().alias(c) for c in builders if c in wanted or (with_time and c == "crash_date")
    ]
    if with_time:
        typed_cols.append(time_text.alias("_time"))
    typed = raw.select(*typed_cols, *[c for c in extras if c in wanted])
    if not with_time:
        return typed.select(*wanted)
    # A second projection reads the parsed date, so the date text is parsed once.
    timestamp = combine_date_time(F.col("crash_date"), F.col("_time")).alias("timestamp")
    return typed.select(*[timestamp if c == "timestamp" else F.col(c) for c in wanted])


def nyc_totals_persons_only(raw: DataFrame) -> DataFrame:
    """Per city row: the id and casualty totals from the persons columns alone.

    This avoids adding the road-user groups on top of the persons total they
    are part of.
    """
    return clean_nyc(raw, totals=TOTALS_PERSONS, columns=["collision_id", "Total_injuries", "Total_fatalities"]).select(
        "collision_id", "Total_injuries", "Total_fatalities")

