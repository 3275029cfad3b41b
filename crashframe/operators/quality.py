"""Finding delivered values that cleaning cannot read, and repeated deliveries.

Cleaning keeps every row and turns unreadable values into NULL; these
operators report what was lost, field by field, without dropping anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.operators.latest import repeated_keys


def unreadable(readers: Mapping[str, Column]) -> Column:
    """Names of the raw columns whose value is not NULL while its cleaned value is."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & parsed.isNull(), F.lit(c)) for c, parsed in readers.items()]))


def bad_fields(df: DataFrame, readers: Mapping[str, Column], id_col: str, id_name: str) -> DataFrame:
    """Rows with at least one unreadable field, as ``<id_name>, bad_columns``.

    ``readers`` maps each checked raw column, in the order to report it, to
    the cleaned value; a field is bad when its raw value is not NULL but the
    cleaned value is NULL.
    """
    out = df.select(F.col(id_col).alias(id_name), unreadable(readers).alias("bad_columns"))
    return out.where(F.size("bad_columns") > 0)


def repeated_ids(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Ids on more than one row: ``crash_id, copies, versions``.

    ``copies`` counts the rows with the id and ``versions`` the distinct rows
    among them over ``cols`` (NULL equal to NULL). Only the id and a 128-bit digest of
    each row are shuffled, not the row, and each task first merges its own repeats.
    """
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])  # hashes skip NULLs
    digest = [F.xxhash64(missing, *cols).alias("_h1"), F.xxhash64(F.lit("second"), *cols, missing).alias("_h2")]
    distinct_rows = df.select(F.col(id_col).alias("crash_id"), *digest).groupBy("crash_id", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_id = distinct_rows.groupBy("crash_id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_id.where(F.col("copies") > 1)


def version_changes(df: DataFrame, id_col: str, order: Column, cols: Sequence[str], missing: str) -> DataFrame:
    """How later versions of a record change each column: ``column_name, changed, filled, emptied``.

    Every row is compared with the row of the same non-NULL id just before it in
    ``order``. ``filled`` counts values that go from missing (NULL or the
    ``missing`` marker) to known, ``emptied`` the reverse; both are also ``changed``.
    Every column of ``cols`` gets a row. Only the rows of repeated ids are moved and sorted.
    """
    df = df.join(repeated_keys(df, [id_col]), id_col, "left_semi")
    before = F.lag(F.struct(*cols)).over(Window.partitionBy(id_col).orderBy(order))
    pairs = df.select(*cols, before.alias("_before")).where(F.col("_before").isNotNull())

    def known(value: Column) -> Column:
        return value.isNotNull() & (F.coalesce(value.cast("string"), F.lit(missing)) != missing)

    def effects(c: str) -> Column:
        new, old = F.col(c), F.col("_before")[c]
        return F.struct(F.lit(c).alias("column_name"), F.count_if(~new.eqNullSafe(old)).alias("changed"),
                        F.count_if(known(new) & ~known(old)).alias("filled"),
                        F.count_if(known(old) & ~known(new)).alias("emptied"))

    return pairs.agg(F.array(*[effects(c) for c in cols]).alias("rows")).select(F.inline("rows"))
