"""Arithmetic over casualty counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashframe.functions.text import as_column


def row_total(cols) -> Column:
    """Sum of the given count columns per row; NULL when any part is NULL.

    ``try_add`` turns an overflowing sum into NULL instead of failing the job.
    """
    return reduce(lambda a, b: F.try_add(a, b), [as_column(c) for c in cols])
