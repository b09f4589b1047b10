"""Incremental refresh jobs that merge landed files batch by batch.

Files are taken in landing order, grouped into batches by a unit of their
``landed_at`` (``day``, ``month``, ``year``...): a job fed as files land
merges each landing day, while a backfill of history takes coarse batches. A ledger (``merged_files``) records every
file merged, so re-running skips files already applied; the merges
themselves are idempotent as well (see :mod:`tarmac.streaming.merge`).
The batch keys are a handful of calendar values, the only thing the loop
collects; every batch's work runs as Spark jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import utc_date
from tarmac.operators.quality import valid_rows
from tarmac.schemas import BOOKINGS, SEARCHES
from tarmac.sinks.files import read_if_there, shared_dir
from tarmac.sources.lines import read_booking_lines, read_search_lines
from tarmac.sources.parse import parse_data_lines
from tarmac.streaming.merge import flagged_table, leg_state, merge_flags, merge_legs

LEDGER = "merged_files"


def _batch_key(unit: str):
    return F.date_trunc(unit, F.to_timestamp(utc_date("landed_at")))


def _pending(spark: SparkSession, lines: DataFrame, source: str, state_dir: str) -> DataFrame:
    ledger = read_if_there(spark, f"{state_dir}/{LEDGER}")
    if ledger is None:
        return lines
    return lines.join(ledger.where(F.col("source") == source).select("src_file"), "src_file", "left_anti")


def _record(spark: SparkSession, lines: DataFrame, source: str, state_dir: str, key) -> None:
    files = lines.select("src_file").distinct().select(
        F.lit(source).alias("source"), "src_file", F.lit(key).cast("timestamp").alias("batch")
    )
    files.write.mode("append").parquet(f"{state_dir}/{LEDGER}")


def _batches(*frames: DataFrame) -> list[tuple]:
    """Each batch's key with its first and last landing, in microseconds since 1970, oldest first."""
    landed = F.unix_micros(F.col("landed_at").cast("timestamp"))
    spans = [df.groupBy("__batch").agg(F.min(landed).alias("first"), F.max(landed).alias("last")) for df in frames]
    every = reduce(DataFrame.unionByName, spans).groupBy("__batch").agg(F.min("first"), F.max("last"))
    return sorted(tuple(r) for r in every.collect())


def _batch(lines: DataFrame, key, first: int, last: int) -> DataFrame:
    """The lines of one batch; the bounds on ``landed_at`` let the scan skip all other row groups."""
    landed = F.col("landed_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    return lines.where(landed & (F.col("__batch") == F.lit(key))).drop("__batch")


def refresh_flags(
    spark: SparkSession,
    search_lines: DataFrame,
    booking_lines: DataFrame,
    state_dir: str,
    unit: str = "year",
) -> DataFrame:
    """Merge landed search and booking files, batch by batch, into the
    flagged-search table under ``state_dir`` and return the table."""
    searches = _pending(spark, search_lines, "searches", state_dir).withColumn("__batch", _batch_key(unit))
    bookings = _pending(spark, booking_lines, "bookings", state_dir).withColumn("__batch", _batch_key(unit))
    for batch in _batches(searches, bookings):
        s_lines = _batch(searches, *batch)
        b_lines = _batch(bookings, *batch)
        clean = valid_rows(parse_data_lines(s_lines, SEARCHES), SEARCHES.names)
        routes = valid_rows(parse_data_lines(b_lines, BOOKINGS), ["dep_port", "arr_port"])
        merge_flags(spark, clean, routes, state_dir)
        _record(spark, s_lines, "searches", state_dir, batch[0])
        _record(spark, b_lines, "bookings", state_dir, batch[0])
    return flagged_table(spark, state_dir)


def refresh_legs(spark: SparkSession, booking_lines: DataFrame, state_dir: str, unit: str = "year") -> DataFrame:
    """Merge landed booking files, batch by batch, into the per-leg state."""
    bookings = _pending(spark, booking_lines, "bookings", state_dir).withColumn("__batch", _batch_key(unit))
    for batch in _batches(bookings):
        b_lines = _batch(bookings, *batch)
        rows = valid_rows(parse_data_lines(b_lines, BOOKINGS), BOOKINGS.names)
        merge_legs(spark, rows, BOOKINGS.names, state_dir)
        _record(spark, b_lines, "bookings", state_dir, batch[0])
    return leg_state(spark, state_dir)


def incremental_flag_refresh(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The flagged-search table kept current by merging landed files in batches."""
    out = state_dir or shared_dir(spark, "incremental", "flagged_searches")
    return refresh_flags(spark, read_search_lines(spark, source_dir), read_booking_lines(spark, source_dir), out)


def merge_booking_state(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The per-leg booking state kept current by merging landed files in batches."""
    out = state_dir or shared_dir(spark, "incremental", "booking_legs")
    return refresh_legs(spark, read_booking_lines(spark, source_dir), out)
