"""Column-level functions: text readers, calendar parts and row arithmetic."""

from crashframe.functions.numeric import row_total
from crashframe.functions.temporal import (
    PERIOD_LABELS,
    WEEKDAY_NAMES,
    combine_date_time,
    day_name,
    day_of_month,
    day_of_year,
    day_period_index,
    day_period_label,
    hour_from_time_text,
    hour_of_day,
    hour_of_hh_mm,
    is_hh_mm,
    is_weekend,
    iso_week,
    month_day_flag,
    month_of_year,
    month_start,
    parse_date,
    parse_iso_datetime,
    quarter_of_year,
    split_datetime,
)
from crashframe.functions.text import (
    floor_hundredths,
    is_decimal_text,
    is_zero_decimal,
    normalize_name,
    pad_time,
    parse_decimal,
    parse_digits,
)

__all__ = [
    "PERIOD_LABELS",
    "WEEKDAY_NAMES",
    "combine_date_time",
    "day_name",
    "day_of_month",
    "day_of_year",
    "day_period_index",
    "day_period_label",
    "floor_hundredths",
    "hour_from_time_text",
    "hour_of_day",
    "hour_of_hh_mm",
    "is_decimal_text",
    "is_hh_mm",
    "is_weekend",
    "is_zero_decimal",
    "iso_week",
    "month_day_flag",
    "month_of_year",
    "month_start",
    "normalize_name",
    "pad_time",
    "parse_date",
    "parse_decimal",
    "parse_digits",
    "parse_iso_datetime",
    "quarter_of_year",
    "row_total",
    "split_datetime",
]
