"""Column expressions that read and tidy delivered text.

Every function returns a built-in Spark ``Column`` expression, so cleaning
stays inside whole-stage code generation with no Python worker in the plan.
Each reader maps text it cannot read to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the ASCII separators 0x1c-0x1f that Python's
# str.split() also treats as white space.
_WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# Words that start with a letter whose title case may differ from its upper case: sharp s, digraphs, ligatures and all
# scripts after Latin but Cyrillic.
_OWN_TITLE_CASE = r"(^| )[ßŉǄ-ǳ\u0250-\u03FF\u0530-\uFFFF]"
# Optional minus, digits, then optionally a point and more digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_TEXT = r"^[0-9]+\z"


def as_column(c) -> Column:
    """A column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c) -> Column:
    """Title-case a place name word by word.

    White-space runs become one space and the ends are trimmed; every
    space-separated word then gets an upper-case first character and lower
    case for the rest (``ČAČAK  novi`` -> ``Čačak Novi``). NULL stays NULL.
    """
    collapsed = F.trim(F.regexp_replace(as_column(c), _WHITESPACE_RUN, " "))
    by_word = F.transform(F.split(collapsed, " "), lambda w: F.concat(
        F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, F.lit(2), F.length(w)))))
    return F.when(collapsed.rlike(_OWN_TITLE_CASE), F.array_join(by_word, " ")).otherwise(F.initcap(collapsed))


def pad_time(c) -> Column:
    """Prepend one ``0`` to text shorter than five characters (``9:05`` -> ``09:05``)."""
    c = as_column(c)
    return F.when(F.length(c) < 5, F.concat(F.lit("0"), c)).otherwise(c)


def parse_digits(c, type_name: str = "int") -> Column:
    """Cast trimmed text of ASCII digits only to ``type_name``; anything else is NULL.

    Values that overflow the type also become NULL.
    """
    t = F.trim(as_column(c))
    return F.when(t.rlike(DIGITS_TEXT), t.try_cast(type_name))


def is_decimal_text(c) -> Column:
    """True when the trimmed text is an optional ``-``, digits, and optionally ``.`` and digits."""
    return F.trim(as_column(c)).rlike(DECIMAL_TEXT)


def parse_decimal(c, type_name: str = "float") -> Column:
    """Cast trimmed decimal text (see :func:`is_decimal_text`) to ``type_name``, else NULL.

    A decimal comma (``20,45``) is not read.
    """
    t = F.trim(as_column(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(type_name))


def is_zero_decimal(c) -> Column:
    """True when readable decimal text denotes zero (``0``, ``-0.000``)."""
    return F.trim(as_column(c)).rlike(r"^-?0+(\.0+)?\z")


def floor_hundredths(c) -> Column:
    """``floor(100 * x)`` of decimal text, computed exactly on the digits.

    No float rounding is involved: ``-73.913151`` gives ``-7392`` and
    ``40.5`` gives ``4050``. Text that is not decimal gives NULL.
    """
    t = F.trim(as_column(c))
    negative = t.startswith("-")
    whole = F.regexp_extract(t, r"^-?([0-9]+)", 1)
    fraction = F.regexp_extract(t, r"\.([0-9]+)\z", 1)
    first_two = F.rpad(F.substring(fraction, 1, 2), 2, "0")
    cents = F.concat(whole, first_two).try_cast("decimal(38,0)")
    remainder = F.substring(fraction, 3, 1 << 30).rlike("[1-9]")
    signed = F.when(negative, -cents - F.when(remainder, 1).otherwise(0)).otherwise(cents)
    return F.when(t.rlike(DECIMAL_TEXT), signed.try_cast("int"))

