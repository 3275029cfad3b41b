"""Reading delivered CSV files and writing cleaned tables as CSV.

Raw feeds are read with a declared all-string schema: no type inference, no
extra pass over the data, and the same columns whatever the content. The CSV
options make a write-then-read round trip exact: quotes are doubled rather
than backslash-escaped, leading and trailing spaces are kept, an empty field
is NULL while an empty string is written quoted, and quoted line breaks are
read back inside their field.

Spark's own reader takes a file with quoted line breaks in one task, however large
it is. Delivered files are therefore read as lines, in blocks, and their records put together
from these (:func:`csv_records`); saved tables are cut into files of bounded length.
"""

from __future__ import annotations

import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashframe.schemas import NYC_RAW_SCHEMA, SRB_RAW_SCHEMA
from crashframe.sources.feed import joined_lines, line_ends, line_states
from crashframe.sources.tables import written
from crashframe.sources.workspace import new_work_dir

# Options shared by writing and reading so that a round trip is exact.
ROUND_TRIP_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}
# NULL is written as an empty unquoted field and an empty string as "".
WRITE_OPTIONS = {**ROUND_TRIP_OPTIONS, "nullValue": "", "emptyValue": '""'}
# The CSV parser hands back an empty unquoted field as its null marker and a
# quoted "" as an empty string; a marker no text field holds (the NUL
# character) keeps the two apart, so only unquoted empty fields read as NULL.
READ_OPTIONS = {**ROUND_TRIP_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}

#: Files whose headers are looked up at the same time.
HEADER_JOBS = 16
#: Bytes of a delivered file whose lines are scanned together for open quotes.
CHUNK_BYTES = 1 << 26
#: Rows of a saved CSV file, which is read by one task.
ROWS_A_FILE = 250_000


def csv_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The records of all CSV files under ``path``: ``file_path, record, is_first``, large files in many tasks.

    Lines end with a line feed, or with a carriage return before it where the first line of the file does.
    Line breaks within quoted fields belong to their record, as line feeds. Empty lines between records are skipped.
    """
    with_commas = F.col("value") if sep == "," else F.translate(F.replace("value", F.lit(sep), F.lit("\x1f")), ",\x1f", "x,")
    text = written(spark, spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"), *line_ends(F.regexp_replace(with_commas, "^\ufeff", ""))), new_work_dir(spark, "csv_lines"))
    # A block has no more lines than bytes, so its first byte plus the lines before gives numbers in the order of the file.
    number = F.col("start") + F.col("id") - F.col("first")
    blocks = text.groupBy("file_path", "start").agg(
        F.min("id").alias("first"), F.min(F.when(~F.col("line").isin("", "\r"), F.col("id"))).alias("filled"),
        F.min_by(F.col("line").endswith("\r"), "id").alias("returns"))
    file = Window.partitionBy("file_path")
    blocks = written(spark, blocks.select(
        "file_path", "start", "first", F.min("first").over(file).alias("file_name"),
        F.min(F.col("start") + F.col("filled") - F.col("first")).over(file).alias("first_record"),
        F.max(F.col("returns") & (F.col("start") == 0)).over(file).alias("returns")), new_work_dir(spark, "csv_blocks"))
    lines = text.join(F.broadcast(blocks.select("file_path", "start", "first", "file_name")), ["file_path", "start"]).select(
        "file_name", number.alias("line_no"), "_filled", "_from_outside", "_from_inside",
        F.when(number == 0, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line")).alias("line"))
    # Only the numbers of lines are shuffled to find the records of several lines; all other text stays where it is.
    states = line_states(lines.drop("line"), [], chunk_rows=CHUNK_BYTES)
    spanning = written(spark, states.where(F.col("inside") | F.col("stays_open")), new_work_dir(spark, "csv_spanning_lines"))
    single = lines.join(spanning, ["file_name", "line_no"], "left_anti").select("file_name", "line_no", F.col("line").alias("record"))
    several = joined_lines(lines.select("file_name", "line_no", "line").join(spanning, ["file_name", "line_no"]), chunk_rows=CHUNK_BYTES).drop("is_first")
    files = blocks.select("file_name", "file_path", "first_record", "returns").distinct()
    record = F.when(F.col("returns"), F.regexp_replace("record", "\r(\n|$)", "$1")).otherwise(F.col("record"))
    return single.unionByName(several).join(F.broadcast(files), "file_name").select(
        "file_path", record.alias("record"), (F.col("line_no") == F.col("first_record")).alias("is_first")).where("record != ''")


def file_headers(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``file_path, names`` for every file under ``path``: the column names in its first non-empty line.

    Names are lower-cased with ``_`` for spaces; files without such a line are
    left out. Each file gives its first line by a small job of its own, several at
    a time, and is not read further however large it is.
    """
    def first_line(file: str) -> Row | None:
        plain = re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(file))
        return spark.read.text(plain).where("value != ''").select("_metadata.file_path", "value").first()

    with ThreadPoolExecutor(HEADER_JOBS) as pool:
        found = [line for line in pool.map(first_line, spark.read.text(path).inputFiles()) if line]
    names = F.split(F.translate(F.lower("value"), ' "\ufeff', "_"), re.escape(sep))
    return spark.createDataFrame(found, "file_path string, value string").select("file_path", names.alias("names"))


def read_csv_header(spark: SparkSession, path: str, sep: str = ",", schema: StructType = NYC_RAW_SCHEMA) -> DataFrame:
    """Read CSV files that start with a header, placing each value by the name in its own file's header.

    Files may order their columns differently and have further ones, which are
    dropped; a file that lacks a column of ``schema`` is refused. All files are read
    together, whatever their headers, and joined with the places of their columns:
    a table of one row per file. Records may span lines inside quoted fields.
    """
    wanted = schema.fieldNames()
    headers = written(spark, file_headers(spark, path, sep), new_work_dir(spark, "csv_headers"))
    columns = F.array(*[F.lit(c) for c in wanted])
    lacking = headers.select("file_path", F.array_except(columns, "names").alias("lacking")).where(F.size("lacking") > 0)
    refused = lacking.orderBy("file_path").first()
    if refused:
        raise ValueError(f"{unquote(refused['file_path'])} has no column {', '.join(refused['lacking'])}")
    width = headers.agg(F.max(F.size("names"))).first()[0]
    if width is None:
        return spark.createDataFrame([], schema)
    fields = StructType([StructField(f"_c{k}", StringType()) for k in range(width)])
    records = csv_records(spark, path, sep).where(~F.col("is_first"))
    lines = records.select("file_path", F.from_csv("record", fields.simpleString(), {**READ_OPTIONS, "sep": sep}).alias("fields"))
    places = headers.select("file_path", F.transform(columns, lambda c: F.array_position("names", c).cast("int") - 1).alias("at"))
    rows = lines.select(F.array(*[F.col("fields")[c] for c in fields.fieldNames()]).alias("values"), "file_path").join(places, "file_path", "left")
    return rows.select(*[F.get("values", F.col("at")[k]).alias(c) for k, c in enumerate(wanted)])


def read_csv_headerless(spark: SparkSession, path: str, sep: str = ",", schema: StructType = SRB_RAW_SCHEMA) -> DataFrame:
    """Read headerless CSV files into positional string columns ``_c0``, ``_c1``, ..."""
    fields = F.from_csv("record", schema.simpleString(), {**READ_OPTIONS, "sep": sep})
    return csv_records(spark, path, sep).select(fields.alias("fields")).select("fields.*")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as one folder of CSV part files, each starting with a header line.

    ``mode='errorifexists'`` refuses an existing folder. The parts are first
    written to a hidden staging folder beside the target and then renamed into
    place, so a stopped job leaves no partial or doubled target and simply
    runs again. ``mode='overwrite'`` replaces an existing folder once the new one is
    complete; the old one stays beside it under a hidden name.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    spark = df.sparkSession
    if mode == "errorifexists" and path_exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    parent, name = os.path.split(path.rstrip("/"))
    attempt = uuid.uuid4().hex
    staging = os.path.join(parent, f".{name}.staging-{attempt}")
    df.write.options(**WRITE_OPTIONS).option("header", "true").option("maxRecordsPerFile", ROWS_A_FILE).mode("errorifexists").csv(staging)
    fs, source = _hadoop_fs(spark, staging)
    _, target = _hadoop_fs(spark, path)
    if mode == "overwrite" and fs.exists(target):
        _, replaced = _hadoop_fs(spark, os.path.join(parent, f".{name}.replaced-{attempt}"))
        if not fs.rename(target, replaced):
            raise OSError(f"could not replace {path}; the finished parts stay in {staging}")
    if not fs.rename(source, target):
        raise FileExistsError(f"could not publish {path}; the finished parts stay in {staging}")


def read_cleaned_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a cleaned table written by :func:`write_csv` back with its declared types."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path, header=True)
    )
