"""Shared starting points of the queries: parsed, valid and clean tables.

Every query takes the folder holding the landed line tables and builds one
lazy plan from them; nothing is collected or cached here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import trim_spaces
from tarmac.operators.quality import valid_rows
from tarmac.schemas import BOOKINGS, SEARCHES, Layout
from tarmac.sources.lines import read_airports, read_booking_lines, read_search_lines
from tarmac.sources.parse import parse_data_lines


def parsed_bookings(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Booking data lines with typed fields (all, or those named), ``field_count`` and ``is_valid``."""
    return parse_data_lines(read_booking_lines(spark, source_dir), BOOKINGS, columns=columns)


def parsed_searches(spark: SparkSession, source_dir: str, layout: Layout = SEARCHES, columns: Sequence[str] | None = None) -> DataFrame:
    """Search data lines with typed fields (all, or those named), ``field_count`` and ``is_valid``."""
    return parse_data_lines(read_search_lines(spark, source_dir), layout, columns=columns)


def valid_bookings(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Every valid booking line (copies kept) with its line identity."""
    return valid_rows(parsed_bookings(spark, source_dir, columns))


def valid_searches(
    spark: SparkSession, source_dir: str, layout: Layout = SEARCHES, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every valid search line (copies kept) with its line identity."""
    return valid_rows(parsed_searches(spark, source_dir, layout, columns))


def distinct_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid booking rows made distinct on all 38 parsed values."""
    return valid_rows(parsed_bookings(spark, source_dir), BOOKINGS.names).distinct()


def clean_searches_of(spark: SparkSession, source_dir: str, layout: Layout = SEARCHES) -> DataFrame:
    """Valid search rows made distinct on all 45 parsed values."""
    return valid_rows(parsed_searches(spark, source_dir, layout), layout.names).distinct()


def raw_booked_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (dep_port, arr_port) of valid bookings, values as stored."""
    ports = ["dep_port", "arr_port"]
    return valid_rows(parsed_bookings(spark, source_dir, ports), ports).distinct()


def trimmed_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trimmed (src, dst) booked legs, both sides non-NULL and non-empty."""
    routes = raw_booked_routes(spark, source_dir).select(
        trim_spaces("dep_port").alias("src"), trim_spaces("arr_port").alias("dst")
    )
    return routes.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != "") & (F.col("dst") != "")
    ).distinct()


def located_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known airports with real coordinates."""
    return read_airports(spark, source_dir).where("latitude between -90 and 90 and longitude between -180 and 180")
