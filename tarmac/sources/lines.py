"""Landed line sources.

A landed feed is a set of text files. Each line keeps where it came from:
``src_file``, its 1-based ``line_no`` in that file, the raw ``line`` and the
``landed_at`` instant of its file. Two physical forms are read:

* a *line table*: Parquet (or any Spark table) with those four columns, the
  form in which landing jobs store raw files without interpreting them;
* raw ``^``-separated text files with a header line, read straight from a
  folder.

Line 1 of a file is its header. A *data line* is any other line that is not
empty or made only of spaces.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import LINE_COLUMNS


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (columns src_file, line_no, line, landed_at)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def table_path(source_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _read_feed(spark: SparkSession, source_dir: str, table: str, folder: str) -> DataFrame:
    """The feed's line table, or its text files if the source folder has no such table."""
    try:
        return read_line_table(spark, table_path(source_dir, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_landed_text(spark, f"{source_dir.rstrip('/')}/{folder}")


def read_booking_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of ``booking_lines.parquet`` in the source folder, or of the text files under ``bookings``."""
    return _read_feed(spark, source_dir, "booking_lines", "bookings")


def read_search_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of ``search_lines.parquet`` in the source folder, or of the text files under ``searches``."""
    return _read_feed(spark, source_dir, "search_lines", "searches")


def read_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "airports"))


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw landed text files as lines, without their header lines.

    A line ends at a line feed and comes back whole, whatever other
    characters it holds. Large files are split across tasks. The header is
    the first line of a file's first split, also if it is blank; which row
    that is comes from a second, narrow scan with one row for each file.
    Line numbers are not known for raw files, so ``line_no`` is NULL (never
    1, so no line is taken for a header again); ``src_file`` and
    ``landed_at`` come from the file's metadata.
    """
    # Ids rise in the order of lines within a split, and both scans split the files alike.
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__at"),
    )
    headers = raw.groupBy("src_file").agg(F.min(F.when(F.col("__start") == 0, F.col("__at"))).alias("__at"))
    return raw.join(headers.select("__at"), "__at", "left_anti").select(*LINE_COLUMNS)


def is_data_line(line_no: str = "line_no", line: str = "line") -> "F.Column":
    """True for data lines: not the header (line 1) and not blank."""
    return (F.col(line_no).isNull() | (F.col(line_no) > 1)) & (F.trim(F.col(line)) != "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Keep only the data lines of a line table."""
    return lines.where(is_data_line())
