"""Loading delivered files: by header name, strictly, and into a table of current crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.operators.latest import upsert_latest
from crashframe.operators.quality import unreadable
from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.plans.files import ingest_feed
from crashframe.plans.quality import nyc_readers, srb_readers
from crashframe.schemas import NYC, SRB
from crashframe.sources.csv_files import read_csv_header
from crashframe.sources.feed import accepted_records, parse_feed
from crashframe.sources.tables import load_feed_lines, written
from crashframe.sources.workspace import new_work_dir


def load_nyc_files(spark: SparkSession, path: str) -> DataFrame:
    """City CSV files as the 29 raw text columns, bound by each file's header; empty text is NULL."""
    rows = read_csv_header(spark, path)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])


def check_files(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per delivered file ``records, bad_records, first_bad_line, loadable``.

    A record is bad when its number of fields is wrong or cleaning cannot read one
    of its values. A file without data records is loadable.
    """
    parsed = written(spark, parse_feed(lines), new_work_dir(spark, "check_files"))
    judged = parsed.where(F.col("status") == "rejected").select("file_name", "line_no", F.lit(True).alias("bad"))
    for feed, readers in ((NYC, nyc_readers()), (SRB, srb_readers())):
        judged = judged.unionByName(accepted_records(parsed, feed).select(
            "file_name", "line_no", (F.size(unreadable(readers)) > 0).alias("bad")))
    no_records = lines.select("file_name", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("boolean").alias("bad"))
    return judged.unionByName(no_records).groupBy("file_name").agg(
        F.count("bad").alias("records"),
        F.count_if("bad").alias("bad_records"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
        (F.count_if("bad") == 0).alias("loadable"),
    )


def strict_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a strict load takes each delivered file whole, and its first unreadable record."""
    return check_files(spark, load_feed_lines(spark, tables_dir))


def load_strictly(spark: SparkSession, lines: DataFrame, feed: str) -> DataFrame:
    """Records of one feed's files; an error naming file and line, and no records, if one cannot be read."""
    bad = check_files(spark, lines).where(~F.col("loadable")).orderBy("file_name").first()
    if bad:
        raise ValueError(f"cannot read {bad['file_name']}, line {bad['first_bad_line']}")
    return accepted_records(parse_feed(lines), feed)


def load_current(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Bring the table of current crashes at ``table_path`` up to date with delivered lines and return it.

    Both feeds are cleaned; per region and id the record with the greatest file name
    and line stays, whatever the order of loading. Records of the wrong width are
    set aside in a quarantine table.
    """
    parsed = ingest_feed(spark, lines, new_work_dir(spark, "load_current"))
    columns = ["crash_date", "timestamp", "latitude", "longitude", "file_name", "line_no"]
    nyc = clean_nyc(accepted_records(parsed, NYC), columns=["collision_id", *columns])
    srb = clean_srb(accepted_records(parsed, SRB), columns=["id", *columns])
    rows = nyc.select(F.lit(NYC).alias("region"), F.col("collision_id").alias("crash_id"), *columns).unionByName(
        srb.select(F.lit(SRB).alias("region"), F.col("id").alias("crash_id"), *columns))
    return upsert_latest(spark, rows, ["region", "crash_id"], table_path, F.struct("file_name", "line_no"))


def load_current_crashes(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Delivered files of both feeds as one table of current crashes, corrections applied."""
    target = table_path or new_work_dir(spark, "current_crashes")
    return load_current(spark, load_feed_lines(spark, tables_dir), target)
