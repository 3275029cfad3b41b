"""Date, time and calendar expressions.

Crash times are local wall-clock times without a zone, so timestamps are
built as ``TIMESTAMP_NTZ`` from their parts and never pass through a zoned
timestamp: a daylight-saving gap cannot shift them and the session time zone
cannot change any result. Weekday names come from ``dayofweek`` arithmetic,
not from locale-dependent formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashframe.functions.text import as_column, pad_time

# Exactly HH:mm with hour 0-23 and minute 0-59.
HH_MM = r"^([01][0-9]|2[0-3]):([0-5][0-9])\z"
# Exactly MM/dd/yyyy with two-digit month and day.
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Exactly dd.MM.yyyy,HH:mm.
DAY_FIRST_DATETIME = r"^([0-9]{2}\.[0-9]{2}\.[0-9]{4}),(([01][0-9]|2[0-3]):([0-5][0-9]))\z"

# Full English weekday names in dayofweek order (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Labels of the six four-hour periods of the day, hours 0-3 first.
PERIOD_LABELS = {
    "sr": ["Ponoc", "Zora", "Jutro", "Podne", "Predvece", "Uvece"],
    "en": ["Midnight", "Dawn", "Morning", "Noon", "Evening", "Night"],
}


def parse_date(c, fmt: str = "MM/dd/yyyy", pattern: str | None = US_DATE) -> Column:
    """Parse a date written as ``fmt``; text that is not a real date is NULL.

    ``pattern`` pins the exact shape first, so unpadded (``7/4/2021``) or
    over-long years are refused rather than read leniently.
    """
    c = as_column(c)
    parsed = F.try_to_date(c, fmt)
    return parsed if pattern is None else F.when(c.rlike(pattern), parsed)


def is_hh_mm(c) -> Column:
    """True when the text is exactly ``HH:mm`` with a valid hour and minute."""
    return as_column(c).rlike(HH_MM)


def hour_of_hh_mm(c) -> Column:
    """Hour 0-23 of text that is exactly ``HH:mm``; NULL for anything else."""
    t = as_column(c)
    return F.when(t.rlike(HH_MM), F.regexp_extract(t, HH_MM, 1).cast("int"))


def hour_from_time_text(c) -> Column:
    """Hour 0-23 of raw ``H:mm`` or ``HH:mm`` text, padded first; NULL for anything else."""
    return hour_of_hh_mm(pad_time(c))


def combine_date_time(d, t) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of a date and exact ``HH:mm`` text.

    Midnight of the date plus the hours and minutes as a day-time interval;
    no time zone takes part. NULL when either is NULL or the time is not
    exactly ``HH:mm``.
    """
    d, t = as_column(d), as_column(t)
    offset = F.make_dt_interval(F.lit(0), F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"))
    return F.when(t.rlike(HH_MM), d.cast("timestamp_ntz") + offset)


def split_datetime(c) -> tuple[Column, Column]:
    """Read ``dd.MM.yyyy,HH:mm`` text into ``(crash_date, time text)``.

    Both are NULL unless the whole text has exactly that shape with a real
    date and a valid time; :func:`combine_date_time` of the two gives the
    wall-clock timestamp.
    """
    c = as_column(c)
    ok = c.rlike(DAY_FIRST_DATETIME)
    d = F.when(ok, F.try_to_date(F.substring(c, 1, 10), "dd.MM.yyyy"))
    return d, F.when(d.isNotNull(), F.substring(c, 12, 5))


def parse_iso_datetime(c) -> Column:
    """Read ISO date or timestamp text back as a wall-clock ``TIMESTAMP_NTZ``, else NULL."""
    return as_column(c).try_cast("timestamp_ntz")


def quarter_of_year(d) -> Column:
    return F.quarter(as_column(d))


def month_of_year(d) -> Column:
    return F.month(as_column(d))


def iso_week(d) -> Column:
    """ISO-8601 week 1-53 (2022-01-01 lies in week 52)."""
    return F.weekofyear(as_column(d))


def day_of_year(d) -> Column:
    return F.dayofyear(as_column(d))


def day_of_month(d) -> Column:
    return F.dayofmonth(as_column(d))


def _label(labels: list[str], index: Column) -> Column:
    """The 1-based ``index``-th label; NULL for a NULL index."""
    # element_at over a literal array is not NULL-safe in the index, so guard it.
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), index))


def day_name(d) -> Column:
    """Full English weekday name, independent of session zone and locale; NULL for NULL."""
    return _label(WEEKDAY_NAMES, F.dayofweek(as_column(d)))


def is_weekend(d) -> Column:
    """True on Saturday and Sunday, false Monday to Friday, NULL for a NULL date."""
    return F.dayofweek(as_column(d)).isin(1, 7)


def hour_of_day(ts) -> Column:
    return F.hour(as_column(ts))


def day_period_index(hour) -> Column:
    """Four-hour bucket 1-6 of an hour 0-23."""
    return F.floor(as_column(hour) / 4).cast("int") + 1


def day_period_label(index, lang: str = "sr") -> Column:
    """Label of a period bucket from :func:`day_period_index`."""
    return _label(PERIOD_LABELS[lang], as_column(index))


def month_day_flag(d) -> Column:
    """0.0 on days 5 to 9 of the month, else 1.0, also for a NULL date.

    This is what a chart titled working week versus weekend really computed;
    it does not depend on the weekday. :func:`is_weekend` is the real split.
    """
    return F.when(F.dayofmonth(as_column(d)).between(5, 9), F.lit(0.0)).otherwise(F.lit(1.0))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_column(d), "month")
