"""The building blocks of the travel pipelines, each applied on its own.

Every function runs one operator over the whole landed tables, so each step
of a pipeline can be inspected, timed and tested by itself. They compose the
operators of :mod:`tarmac.operators` and the readers of :mod:`tarmac.sources`
exactly as the pipelines in :mod:`tarmac.plans.travel` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import flag, trim_spaces
from tarmac.operators import quality, ranking
from tarmac.operators.matching import left_join_trimmed
from tarmac.plans import travel
from tarmac.plans.common import (
    clean_searches_of,
    distinct_bookings,
    parsed_bookings,
    parsed_searches,
    raw_booked_routes,
)
from tarmac.schemas import BOOKINGS
from tarmac.sinks.files import read_csv_export, shared_dir, write_csv
from tarmac.sources.parse import IS_VALID

CORRUPT_RECORD = "_corrupt_record"


def scan_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking data lines read against the 38-field layout (typed, with validity)."""
    return parsed_bookings(spark, source_dir)


def scan_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search data lines read against the 45-field layout (typed, with validity)."""
    return parsed_searches(spark, source_dir)


def parse_permissive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed booking rows plus the raw text of lines that failed to parse.

    ``_corrupt_record`` holds the line for corrupt lines and NULL otherwise,
    the shape of Spark's permissive CSV mode, but decided on the whole line.
    """
    parsed = parsed_bookings(spark, source_dir)
    return parsed.select(
        *BOOKINGS.names, F.when(~F.col(IS_VALID), F.col("line")).alias(CORRUPT_RECORD)
    )


def write_csv_step(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the booked routes as CSV with a header and read them back."""
    out = output_dir or shared_dir(spark, "exports", "booked_routes")
    routes = raw_booked_routes(spark, source_dir)
    write_csv(routes, out)
    return read_csv_export(spark, out, routes.schema)


def valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking rows whose line parsed cleanly (copies kept)."""
    return quality.valid_rows(parsed_bookings(spark, source_dir), BOOKINGS.names)


def corrupt_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reject table: booking lines that failed the layout, with raw text."""
    return quality.corrupt_rows(parsed_bookings(spark, source_dir)).select(
        "src_file", "line_no", "line", "field_count"
    )


def filter_year(spark: SparkSession, source_dir: str, year: int = 2013) -> DataFrame:
    """Valid booking rows whose stored ``year`` equals ``year`` (NULL years drop)."""
    return valid_rows(spark, source_dir).where(F.col("year") == F.lit(year))


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid booking rows projected to the ranking inputs."""
    return valid_rows(spark, source_dir).select("year", "arr_port", "arr_city", "pax")


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid permissive rows with the corrupt-record column removed."""
    return parse_permissive(spark, source_dir).where(F.col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid bookings with a derived cancellation flag."""
    return valid_rows(spark, source_dir).withColumn("is_cancellation", flag(F.col("pax") < 0))


def left_join_trimmed_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches left-joined to the raw booked routes on trimmed codes."""
    return left_join_trimmed(
        clean_searches_of(spark, source_dir), raw_booked_routes(spark, source_dir), travel.ROUTE_PAIRS
    )


def flag_matches_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches with the booked-route flag, join repeats kept."""
    return travel.flag_booked_searches(spark, source_dir)


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of valid booking lines."""
    return quality.count_rows(valid_rows(spark, source_dir), "rows")


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid booking rows made distinct on all values."""
    return quality.dedup_rows(valid_rows(spark, source_dir))


def dedup_by_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid booking rows deduplicated on the full column list."""
    return quality.dedup_by_columns(valid_rows(spark, source_dir), BOOKINGS.names)


def distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (dep_port, arr_port) of valid bookings."""
    return quality.distinct_keys(valid_rows(spark, source_dir), ["dep_port", "arr_port"])


def count_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct valid booking rows (rows with NULLs included)."""
    return quality.count_distinct_rows(valid_rows(spark, source_dir), "distinct_rows")


def _pairs_2013(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = distinct_bookings(spark, source_dir).where(F.col("year") == 2013)
    return rows.groupBy("arr_port", "arr_city").agg(F.sum("pax").alias("pair_pax"))


def window_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each 2013 (arr_port, arr_city) with its airport's passenger total."""
    return ranking.window_total(_pairs_2013(spark, source_dir), ["arr_port"], "pair_pax", "cnt_of_pax")


def window_dense_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every 2013 (arr_port, arr_city) with the dense rank of its airport total."""
    return ranking.window_dense_rank(window_total(spark, source_dir), "cnt_of_pax")


def top_k_with_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """2013 airports whose total ranks 10th or better, ties kept."""
    return travel.top_arrival_airports(spark, source_dir)


def sort_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ranking in report order: rank, then port and city (NULL first)."""
    return ranking.sort_by(
        travel.top_arrival_airports(spark, source_dir),
        F.col("rnk").asc(),
        F.col("arr_port").asc_nulls_first(),
        F.col("arr_city").asc_nulls_first(),
    )


def limit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 50 rows of the ranking in report order."""
    return travel.top_airports_report(spark, source_dir)


def surplus_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of valid booking rows."""
    return travel.surplus_duplicate_bookings(spark, source_dir)


def trim_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked routes with both codes trimmed of spaces (tabs and case stay)."""
    return raw_booked_routes(spark, source_dir).select(
        "dep_port", "arr_port", trim_spaces("dep_port").alias("dep_trim"), trim_spaces("arr_port").alias("arr_trim")
    )


def case_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches with a never-NULL round-trip flag."""
    return clean_searches_of(spark, source_dir).withColumn("is_round_trip", flag(F.col("RoundTrip") == 1))


def predicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid bookings filtered by a SQL predicate string and by column predicates."""
    rows = valid_rows(spark, source_dir)
    by_sql = rows.where("year = 2013 AND pax <= 10 AND arr_port IS NOT NULL AND month IS NOT NULL")
    return by_sql.where(F.col("dep_port").isNotNull() & (F.col("pax") >= F.lit(-10)))


def corrupt_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking audit with corrupt lines also computed as the remainder."""
    return quality.corrupt_count(travel.audit_bookings(spark, source_dir))

