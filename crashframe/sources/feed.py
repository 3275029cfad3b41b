"""Parsing delivered CSV files that arrive as numbered lines.

A delivered file is given as rows ``(file_name, line_no, line)``. Records
follow RFC 4180: fields are comma-separated, a field holding a comma, a
double quote or a line break is enclosed in double quotes with inner quotes
doubled, and an empty field is NULL. A record may therefore span lines.

Everything runs as Spark expressions, distributed over files and lines:

1. A double quote opens a quoted field only as the field's first character.
   Each line is read twice, as if it began outside and inside a quoted field,
   to learn how it ends either way. Running totals along ``line_no`` carry that
   from line to line in bounded chunks (:mod:`crashframe.operators.scan`), so one
   huge file never lands in a single task. The lines are stored with their state.
2. Lines that open and close a record on their own (nearly all) are records
   as they stand; only the lines of multi-line records are grouped by the
   line where their record starts and joined with a line feed. If a quoted field
   is never closed, its lines stay single records.
3. Each record is split into fields by one regular expression; a record whose
   text the expression cannot consume completely is malformed.
4. Records with the expected number of fields are accepted, the rest are set
   aside with their file, line and text. The first record of a file with a
   header is the header; it is found by a running count of non-empty lines in
   the same pass as the quote count, so no join by file is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.operators.scan import Running, running_total, running_totals
from crashframe.schemas import NYC, NYC_RAW_COLUMNS, SRB, SRB_RAW_COLUMNS
from crashframe.sources.tables import written
from crashframe.sources.workspace import new_work_dir

NYC_PREFIX = "incoming/nyc/"
SRB_PREFIX = "incoming/srb/"

# A quoted field (possessive, so long fields do not recurse).
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One field and its terminating comma, anchored where the previous match
# ended. In an unquoted field a quote is plain text.
FIELD_PATTERN = rf'\G({_QUOTED}|(?:[^,"][^,]*+)?),'
# A closed quoted field with what follows it, and a quote that opens a field.
_CLOSED_FIELD = rf'(?<![^,]){_QUOTED}[^,]*+'
_OPENING_QUOTE = r'(?<![^,])"'

FEEDS = {
    NYC: {"prefix": NYC_PREFIX, "columns": NYC_RAW_COLUMNS, "header": True},
    SRB: {"prefix": SRB_PREFIX, "columns": SRB_RAW_COLUMNS, "header": False},
}


def _ends_quoted(line: Column) -> Column:
    """Whether a line that begins outside any quoted field ends inside one."""
    return F.contains(line, F.lit('"')) & F.regexp_replace(line, _CLOSED_FIELD, "x").rlike(_OPENING_QUOTE)


def feed_of(file_name: Column) -> Column:
    """``'nyc'`` or ``'srb'`` from the delivered path, else NULL."""
    return (
        F.when(file_name.startswith(NYC_PREFIX), F.lit(NYC))
        .when(file_name.startswith(SRB_PREFIX), F.lit(SRB))
    )


def split_fields(record: Column) -> tuple[Column, Column]:
    """``(fields, well_formed)`` of one CSV record.

    ``fields`` is an array of field values (quotes removed, doubled quotes
    undone, an empty field as NULL); ``well_formed`` is false when
    the record is not valid RFC 4180 text.
    """
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    consumed = F.aggregate(raw, F.lit(0), lambda acc, f: acc + F.length(f) + 1)
    well_formed = consumed == F.length(record) + 1

    def unquote(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return (
            F.when(f.isin("", '""'), F.lit(None).cast("string"))
            .when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(f)
        )

    return F.transform(raw, unquote), well_formed


def line_ends(line: Column) -> list[Column]:
    """What :func:`line_states` needs to know of a line: whether it holds text, and how it ends for either beginning."""
    return [(line != "").alias("_filled"), _ends_quoted(line).alias("_from_outside"), _ends_quoted(F.concat(F.lit('"'), line)).alias("_from_inside")]


def line_states(ends: DataFrame, keep: list[str], **kw) -> DataFrame:
    """How each line of ``file_name, line_no`` and :func:`line_ends` stands to quoted fields, stored with the columns ``keep``.

    ``inside``: it begins in a quoted field; ``stays_open``: it ends in one; ``is_first``: the first non-empty
    line of its file. Line numbers may have gaps.
    """
    spark = ends.sparkSession
    # A line ends in the same state however it began, keeps the state, or swaps it.
    settles = F.col("_from_outside") == F.col("_from_inside")
    swaps = (F.col("_from_outside") & ~F.col("_from_inside")).cast("int")
    # Stored, so that the lines are not read and judged again for the second running total.
    counted = written(spark, running_totals(ends, ["file_name"], "line_no", [
        Running("_swaps", swaps, "sum", True), Running("_filled_before", F.col("_filled").cast("int"), "sum", True)], **kw), new_work_dir(spark, "feed_lines"))
    # The last settling line before a line, with its state and the swaps up to it in the last bit.
    settled = F.when(settles, F.col("line_no") * 2 + (F.col("_from_outside").cast("int") + F.col("_swaps")) % 2)
    stated = running_total(counted, ["file_name"], "line_no", settled, "_settled", how="max", exclusive=True, **kw)
    inside = (F.coalesce(F.col("_settled"), F.lit(0)) + F.col("_swaps")) % 2 == 1
    return written(spark, stated.select(
        "file_name", "line_no", *keep, inside.alias("inside"),
        F.when(inside, F.col("_from_inside")).otherwise(F.col("_from_outside")).alias("stays_open"),
        # No field is open before the first non-empty line of a file.
        ((F.col("_filled_before") == 0) & F.col("_filled")).alias("is_first")), new_work_dir(spark, "feed_lines"))


def joined_lines(pieces: DataFrame, **kw) -> DataFrame:
    """The records of lines that begin or end in a quoted field; those of a field that never closes stay single records."""
    start_line = F.when(~F.col("inside"), F.col("line_no"))
    pieces = running_total(pieces, ["file_name"], "line_no", start_line, "_record_line", how="max", **kw)
    closed = pieces.where(~F.col("stays_open")).select("file_name", "_record_line").distinct()
    multi = (
        pieces.join(closed, ["file_name", "_record_line"])
        .groupBy("file_name", F.col("_record_line").alias("line_no"))
        .agg(
            F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
            F.max("is_first").alias("is_first"),
        )
        .select("file_name", "line_no", F.array_join(F.col("_parts.line"), "\n").alias("record"), "is_first")
    )
    loose = pieces.join(closed, ["file_name", "_record_line"], "left_anti").where(F.col("line") != "").select(
        "file_name", "line_no", F.col("line").alias("record"), "is_first")
    return multi.unionByName(loose)


def assemble_records(lines: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Group physical lines into CSV records: ``file_name, line_no, record, is_first``.

    ``line_no`` is the line where the record starts and ``is_first`` marks
    the first record of its file. Empty lines outside a quoted field are
    skipped; a quoted line break becomes a line feed.
    """
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    marked = line_states(lines.select("file_name", "line_no", "line", *line_ends(F.col("line"))), ["line"], **kw)
    whole = ~F.col("inside") & ~F.col("stays_open") & (F.col("line") != "")
    single = marked.where(whole).select("file_name", "line_no", F.col("line").alias("record"), "is_first")
    return single.unionByName(joined_lines(marked.where(F.col("inside") | F.col("stays_open")), **kw))


def parse_feed(lines: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Parse delivered lines of both feeds into classified records.

    Columns: ``file_name, line_no, feed, record, fields, n_fields, status``,
    where status is ``header`` (the first record of a city file),
    ``accepted`` or ``rejected`` (wrong number of fields or malformed
    quoting). Files outside both feed folders are ignored.
    """
    known = lines.where(feed_of(F.col("file_name")).isNotNull())
    records = assemble_records(known, chunk_rows).withColumn("feed", feed_of(F.col("file_name")))
    fields, well_formed = split_fields(F.col("record"))
    width = F.when(F.col("feed") == NYC, len(NYC_RAW_COLUMNS)).otherwise(len(SRB_RAW_COLUMNS))
    n_fields = F.when(well_formed, F.size(fields)).otherwise(F.lit(-1))
    status = (
        F.when((F.col("feed") == NYC) & F.col("is_first"), F.lit("header"))
        .when(n_fields == width, F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return records.select(
        "file_name", "line_no", "feed", "record", fields.alias("fields"), n_fields.alias("n_fields"),
        status.alias("status"),
    )


def accepted_records(parsed: DataFrame, feed: str) -> DataFrame:
    """Accepted records of one feed as its raw string columns plus ``file_name, line_no``."""
    cols = FEEDS[feed]["columns"]
    rows = parsed.where((F.col("feed") == feed) & (F.col("status") == "accepted"))
    return rows.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(cols)], "file_name", "line_no")


def stacked_records(parsed: DataFrame) -> DataFrame:
    """Accepted records of both feeds in one frame: ``feed``, the 29 city columns,
    ``_c0`` to ``_c8``, ``file_name, line_no``; the other feed's columns are NULL."""
    rows = parsed.where(F.col("status") == "accepted")
    cols = [F.col("feed")]
    for feed in (NYC, SRB):
        mine = F.col("feed") == feed
        cols += [F.when(mine, F.col("fields")[i]).alias(c) for i, c in enumerate(FEEDS[feed]["columns"])]
    return rows.select(*cols, "file_name", "line_no")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records set aside for the wrong width: ``feed, file_name, line_no, n_fields, record``."""
    return parsed.where(F.col("status") == "rejected").select("feed", "file_name", "line_no", "n_fields", "record")


def file_summary(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per delivered file: ``file_name, feed, lines, empty_lines, accepted, rejected``."""
    physical = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
    )
    outcome = parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    joined = physical.join(outcome, on="file_name", how="left")
    return joined.select(
        "file_name",
        feed_of(F.col("file_name")).alias("feed"),
        "lines",
        "empty_lines",
        F.coalesce(F.col("accepted"), F.lit(0)).alias("accepted"),
        F.coalesce(F.col("rejected"), F.lit(0)).alias("rejected"),
    )
