"""The travel pipelines: audits, airport rankings, routes and search flags.

Each function takes the folder of landed line tables (``booking_lines``,
``search_lines``) and returns a lazy DataFrame. Functions that must also
write (exports, ingestion, quarantine) take their output folder as a
parameter; when it is omitted they write under the session's shared
checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.matching import flag_matches
from tarmac.operators.quality import AUDIT_COLUMNS, audit, corrupt_rows, surplus_duplicates, valid_rows
from tarmac.operators.ranking import top_k_with_ties, window_total
from tarmac.plans.common import (
    clean_searches_of,
    distinct_bookings,
    parsed_bookings,
    parsed_searches,
    raw_booked_routes,
)
from tarmac.schemas import BOOKINGS, SEARCHES, SEARCHES_UNIFORM, Layout
from tarmac.sinks.files import read_csv_export, shared_dir, write_csv, write_table
from tarmac.sources.lines import read_booking_lines, read_search_lines
from tarmac.sources.parse import FIELD_COUNT, parse_lines

FLAG = "is_search_end_with_booking"
ROUTE_PAIRS = [("Origin", "dep_port"), ("Destination", "arr_port")]


# --- audits -----------------------------------------------------------------

def audit_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, duplicate, distinct and corrupt booking data lines (one row)."""
    return audit(parsed_bookings(spark, source_dir), BOOKINGS.names).select(*AUDIT_COLUMNS)


def audit_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, duplicate, distinct and corrupt search data lines (one row)."""
    return audit(parsed_searches(spark, source_dir), SEARCHES.names).select(*AUDIT_COLUMNS)


def _audit_files(lines: DataFrame, layout: Layout) -> DataFrame:
    # Header and blank lines are parsed too, so files without data lines keep
    # a row (with zeros); they are told apart by line class, not filtered.
    parsed = parse_lines(lines, layout)
    return audit(parsed, layout.names, by=["src_file"]).select("src_file", *AUDIT_COLUMNS)


def audit_booking_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking audit per landed file, copies in other files not counted."""
    return _audit_files(read_booking_lines(spark, source_dir), BOOKINGS)


def audit_search_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The search audit per landed file, copies in other files not counted."""
    return _audit_files(read_search_lines(spark, source_dir), SEARCHES)


def surplus_duplicate_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of valid booking rows: a row seen n times, n-1 times."""
    return surplus_duplicates(parsed_bookings(spark, source_dir), BOOKINGS.names)


def surplus_duplicate_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of valid search rows: a row seen n times, n-1 times."""
    return surplus_duplicates(parsed_searches(spark, source_dir), SEARCHES.names)


# --- airport rankings ---------------------------------------------------------

def _top_airports(rows: DataFrame, port: str, city: str, k: int, by: tuple[str, ...]) -> DataFrame:
    # Aggregate first: one row per (by, port, city) with its passengers, then
    # the airport total over its city spellings, then the rank. The window
    # and the ranking only ever see this small table.
    pairs = rows.groupBy(*by, port, city).agg(F.sum("pax").alias("__pair_pax"))
    totals = window_total(pairs, [*by, port], "__pair_pax", "cnt_of_pax")
    ranked = top_k_with_ties(totals, "cnt_of_pax", k, partition_by=by)
    return ranked.select(*by, port, city, F.col("cnt_of_pax").cast("long"), "rnk")


def top_arrival_airports(spark: SparkSession, source_dir: str, year: int = 2013, k: int = 10) -> DataFrame:
    """Arrival airports ranked by the year's passengers, best ``k`` distinct
    totals with ties; one row per (arr_port, arr_city) with the airport's
    full total. Ports are as stored; NULL is an airport."""
    rows = distinct_bookings(spark, source_dir).where(F.col("year") == F.lit(year))
    return _top_airports(rows, "arr_port", "arr_city", k, ())


def top_airports_report(spark: SparkSession, source_dir: str, year: int = 2013, k: int = 10, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the ranking by rank, port, city (NULL first)."""
    ranked = top_arrival_airports(spark, source_dir, year, k)
    order = [F.col("rnk").asc(), F.col("arr_port").asc_nulls_first(), F.col("arr_city").asc_nulls_first()]
    return ranked.orderBy(*order).limit(n)


def top_arrival_airports_by_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The arrival-airport ranking computed within every year."""
    rows = distinct_bookings(spark, source_dir).where(F.col("year").isNotNull())
    return _top_airports(rows, "arr_port", "arr_city", k, ("year",))


def top_departure_airports_by_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The departure-airport ranking computed within every year."""
    rows = distinct_bookings(spark, source_dir).where(F.col("year").isNotNull())
    return _top_airports(rows, "dep_port", "dep_city", k, ("year",))


# --- routes and search flags ------------------------------------------------

def booked_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (dep_port, arr_port) of valid bookings of all years, as stored."""
    return raw_booked_routes(spark, source_dir)


def clean_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid, distinct searches with their 45 typed columns."""
    return clean_searches_of(spark, source_dir)


def clean_searches_uniform_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches read with segment 6 typed like segments 1 to 5."""
    return clean_searches_of(spark, source_dir, SEARCHES_UNIFORM)


def flag_booked_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean search flagged 1 when its trimmed route was ever booked.

    Routes are the distinct raw booked pairs, so a search whose route was
    booked under m raw spellings comes out m times.
    """
    return flag_matches(
        clean_searches_of(spark, source_dir), raw_booked_routes(spark, source_dir), ROUTE_PAIRS, FLAG
    )


def flag_booked_searches_unique(spark: SparkSession, source_dir: str, layout: Layout = SEARCHES) -> DataFrame:
    """Exactly one row per clean search with its booked-route flag."""
    return flag_matches(
        clean_searches_of(spark, source_dir, layout),
        raw_booked_routes(spark, source_dir),
        ROUTE_PAIRS,
        FLAG,
        unique_keys=True,
    )


def flag_booked_searches_uniform_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row-per-search flag over searches read with uniform segments."""
    return flag_booked_searches_unique(spark, source_dir, SEARCHES_UNIFORM)


def export_flagged_searches(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the flagged searches as CSV with a header, replacing ``output_dir``,
    and return the folder read back with the same columns and types."""
    out = output_dir or shared_dir(spark, "exports", "flagged_searches")
    flagged = flag_booked_searches(spark, source_dir)
    write_csv(flagged, out)
    return read_csv_export(spark, out, flagged.schema)


def input_summary(spark: SparkSession, source_dir: str, year: int = 2013) -> DataFrame:
    """The year's distinct valid bookings, the clean searches and the booked
    routes, counted in one row (zeros for empty inputs).

    Bookings are parsed and deduplicated once. Rows of other years only matter
    for their route, so their other columns are blanked first and most of
    them fall together before anything is moved.
    """
    zero = F.lit(0).cast("long")
    route, in_year = ["dep_port", "arr_port"], F.col("year").eqNullSafe(F.lit(year))
    others = [F.when(in_year, F.col(c)).alias(c) for c in BOOKINGS.names if c not in route]
    rows = valid_rows(parsed_bookings(spark, source_dir), BOOKINGS.names).select(*route, *others).distinct()
    per_route = rows.groupBy(*route).agg(F.count("year").alias("__in_year"))
    booking_part = per_route.agg(
        F.coalesce(F.sum("__in_year"), zero).cast("long").alias("bookings_in_year"),
        zero.alias("clean_searches"),
        F.count(F.lit(1)).alias("booked_routes"),
    )
    search_part = clean_searches_of(spark, source_dir).agg(
        zero.alias("bookings_in_year"), F.count(F.lit(1)).alias("clean_searches"), zero.alias("booked_routes")
    )
    names = ["bookings_in_year", "clean_searches", "booked_routes"]
    return booking_part.unionByName(search_part).agg(*[F.sum(c).cast("long").alias(c) for c in names])


def analyse_feeds(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = 2013, k: int = 10
) -> DataFrame:
    """Run both audits, the airport ranking and the flagged export; one row sums them up.

    Under ``output_dir`` go the corrupt lines of both feeds as tables, and
    ``top_arrival_airports`` and ``flagged_searches`` as CSV with a header.
    Their rows are counted while they are written.
    """
    out = output_dir or shared_dir(spark, "analysis")
    corrupt_booking_lines(spark, source_dir, f"{out}/corrupt_bookings")
    corrupt_search_lines(spark, source_dir, f"{out}/corrupt_searches")
    ranked, flagged, rows = Observation(), Observation(), F.count(F.lit(1)).alias("rows")
    write_csv(top_arrival_airports(spark, source_dir, year, k).observe(ranked, rows), f"{out}/top_arrival_airports")
    booked = F.count(F.when(F.col(FLAG) == 1, F.lit(1))).alias("booked")
    write_csv(flag_booked_searches(spark, source_dir).observe(flagged, rows, booked), f"{out}/flagged_searches")

    both = None
    for name, audited in (("booking", audit_bookings(spark, source_dir)), ("search", audit_searches(spark, source_dir))):
        named = audited.select(*[F.col(c).alias(f"{name}_{c}") for c in AUDIT_COLUMNS])
        both = named if both is None else both.unionByName(named, allowMissingColumns=True)
    counts = {"ranked_airports": ranked.get["rows"], "flagged_searches": flagged.get["rows"], "booked_searches": flagged.get["booked"]}
    return both.agg(*[F.sum(c).alias(c) for c in both.columns]).select(
        "*", *[F.lit(n).cast("long").alias(c) for c, n in counts.items()]
    )


# --- ingestion and quarantine ---------------------------------------------------

def _typed_table(parsed: DataFrame, layout: Layout) -> DataFrame:
    return valid_rows(parsed, [*layout.names, "src_file", "line_no", "landed_at"])


def _quarantine(parsed: DataFrame) -> DataFrame:
    return corrupt_rows(parsed).select("src_file", "line_no", "line", "landed_at", FIELD_COUNT)


def _ingest(parsed: DataFrame, layout: Layout, out: str) -> DataFrame:
    write_table(_quarantine(parsed), f"{out}/quarantine")
    return write_table(_typed_table(parsed, layout), f"{out}/{layout.name}")


def ingest_bookings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load booking lines into a typed table (returned) and a quarantine of
    corrupt lines, both under ``output_dir``; a rerun leaves both unchanged."""
    out = output_dir or shared_dir(spark, "ingest", "bookings")
    return _ingest(parsed_bookings(spark, source_dir), BOOKINGS, out)


def ingest_searches(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load search lines into a typed table (returned) and a quarantine."""
    out = output_dir or shared_dir(spark, "ingest", "searches")
    return _ingest(parsed_searches(spark, source_dir), SEARCHES, out)


def corrupt_booking_lines(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The quarantine of corrupt booking lines, written to ``output_dir``."""
    out = output_dir or shared_dir(spark, "quarantine", "bookings")
    return write_table(_quarantine(parsed_bookings(spark, source_dir)), out)


def corrupt_search_lines(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The quarantine of corrupt search lines, written to ``output_dir``."""
    out = output_dir or shared_dir(spark, "quarantine", "searches")
    return write_table(_quarantine(parsed_searches(spark, source_dir)), out)


__all__ = [
    "FLAG",
    "analyse_feeds",
    "audit_booking_files",
    "audit_bookings",
    "audit_search_files",
    "audit_searches",
    "booked_routes",
    "clean_searches",
    "clean_searches_uniform_segments",
    "corrupt_booking_lines",
    "corrupt_search_lines",
    "export_flagged_searches",
    "flag_booked_searches",
    "flag_booked_searches_uniform_segments",
    "flag_booked_searches_unique",
    "ingest_bookings",
    "ingest_searches",
    "input_summary",
    "surplus_duplicate_bookings",
    "surplus_duplicate_searches",
    "top_airports_report",
    "top_arrival_airports",
    "top_arrival_airports_by_year",
    "top_departure_airports_by_year",
]
