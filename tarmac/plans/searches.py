"""Search analytics over clean searches.

Clean searches are the valid search lines made distinct on all 45 parsed
values. Routes are compared after trimming spaces at both ends (tabs and
case stay). Time of day is the ``HH:mm:ss`` string of the search; ``Date``
is kept as landed text and read as a calendar date only where a query needs
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import date_value, days_between, trim_spaces, utc_date, utc_moment
from tarmac.operators.ranking import top_k_with_ties
from tarmac.plans.common import clean_searches_of, valid_searches
from tarmac.schemas import SEARCHES


def _routes(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("Origin").isNotNull() & F.col("Destination").isNotNull()).select(
        trim_spaces("Origin").alias("origin"), trim_spaces("Destination").alias("destination")
    )


def search_volume_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches per trimmed (origin, destination)."""
    return _routes(clean_searches_of(spark, source_dir)).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("searches")
    )


def searches_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches per hour of the day (NULL time of day is its own group)."""
    clean = clean_searches_of(spark, source_dir)
    return clean.groupBy(F.substring("Time", 1, 2).cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("searches")
    )


def searches_per_office_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches per (OfficeID, Date) as stored."""
    return clean_searches_of(spark, source_dir).groupBy("OfficeID", "Date").agg(F.count(F.lit(1)).alias("searches"))


def top_offices_by_searches(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Offices with the ``k`` highest distinct clean-search counts, ties kept."""
    counts = (
        clean_searches_of(spark, source_dir)
        .where(F.col("OfficeID").isNotNull())
        .groupBy("OfficeID")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    return top_k_with_ties(counts, "searches", k)


def top_routes_by_searches(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Trimmed routes with the ``k`` highest distinct clean-search counts, ties kept."""
    return top_k_with_ties(search_volume_by_route(spark, source_dir), "searches", k)


def search_lead_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches per number of days from the search date to the first flight."""
    clean = clean_searches_of(spark, source_dir)
    lead = days_between(utc_date("Seg1Date"), date_value("Date"))
    return (
        clean.select(lead.alias("lead_days"))
        .where(F.col("lead_days").isNotNull())
        .groupBy("lead_days")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def round_trip_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per searching country, clean searches and the share of round trips."""
    agg = clean_searches_of(spark, source_dir).groupBy("Country").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("RoundTrip") == 1, F.lit(1))).alias("round_trips"),
    )
    return agg.withColumn("share", F.col("round_trips").cast("double") / F.col("searches").cast("double"))


def segment_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches per declared number of segments."""
    return clean_searches_of(spark, source_dir).groupBy("NbSegments").agg(F.count(F.lit(1)).alias("searches"))


def search_cube_country_txn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean-search counts over every combination of Country and TxnCode.

    ``grouping_set`` is 0 for both, 1 for Country alone, 2 for TxnCode alone
    and 3 for the grand total.
    """
    return (
        clean_searches_of(spark, source_dir)
        .cube("Country", "TxnCode")
        .agg(F.grouping_id().cast("int").alias("grouping_set"), F.count(F.lit(1)).alias("searches"))
    )


def busiest_destination_per_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each trimmed origin, the destination(s) searched most often."""
    counts = search_volume_by_route(spark, source_dir)
    top = counts.withColumn("__max", F.max("searches").over(Window.partitionBy("origin")))
    return top.where(F.col("searches") == F.col("__max")).drop("__max")


def monthly_searches_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches per trimmed origin and calendar month of the search date."""
    clean = clean_searches_of(spark, source_dir)
    day = date_value("Date")
    return (
        clean.where(F.col("Origin").isNotNull())
        .select(trim_spaces("Origin").alias("origin"), F.trunc(day, "month").alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("origin", "month")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def office_search_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each office's searches grouped into sessions split by gaps over ``gap_minutes``.

    Built to survive an office holding a large share of all searches:

    1. searches collapse to distinct (office, moment) with a count (map-side);
    2. sessions are cut within each (office, day), so no task holds more than
       one office-day of distinct moments;
    3. the day-level sessions of an office, a far smaller table, are stitched
       where one ends within the gap of the next (only across midnight).
    """
    gap = gap_minutes * 60
    clean = clean_searches_of(spark, source_dir).where(F.col("OfficeID").isNotNull() & F.col("Time").isNotNull())
    moments = (
        clean.select("OfficeID", utc_moment("Date", "Time").alias("moment"))
        .where(F.col("moment").isNotNull())
        .groupBy("OfficeID", "moment")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("__day", utc_date("moment"))
        .withColumn("__sec", F.unix_seconds("moment"))
    )
    in_day = Window.partitionBy("OfficeID", "__day").orderBy("__sec")
    starts = moments.withColumn(
        "__new", F.when(F.col("__sec") - F.lag("__sec").over(in_day) <= gap, F.lit(0)).otherwise(F.lit(1))
    ).withColumn("__sid", F.sum("__new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    day_sessions = starts.groupBy("OfficeID", "__day", "__sid").agg(
        F.min("__sec").alias("__start"), F.max("__sec").alias("__end"), F.sum("n").alias("__n")
    )
    office = Window.partitionBy("OfficeID").orderBy("__start")
    stitched = day_sessions.withColumn(
        "__new", F.when(F.col("__start") - F.lag("__end").over(office) <= gap, F.lit(0)).otherwise(F.lit(1))
    ).withColumn("__gid", F.sum("__new").over(office.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = stitched.groupBy("OfficeID", "__gid").agg(
        F.min("__start").alias("__s"), F.max("__end").alias("__e"), F.sum("__n").cast("long").alias("searches")
    )
    return sessions.select(
        "OfficeID",
        F.timestamp_seconds("__s").alias("session_start"),
        F.timestamp_seconds("__e").alias("session_end"),
        "searches",
    )


def search_itinerary_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid search line and used segment (departure or arrival set)."""
    lines = valid_searches(spark, source_dir)
    segments = []
    for k in range(1, 7):
        if k < 6:
            seg_date = utc_date(f"Seg{k}Date")
        else:
            seg_date = date_value("Seg6Date")
        segments.append(
            F.struct(
                F.lit(k).alias("seg"),
                F.col(f"Seg{k}Departure").cast("string").alias("departure"),
                F.col(f"Seg{k}Arrival").cast("string").alias("arrival"),
                seg_date.alias("seg_date"),
                F.col(f"Seg{k}Carrier").cast("string").alias("carrier"),
                F.col(f"Seg{k}BookingCode").cast("string").alias("booking_code"),
            )
        )
    unfolded = lines.select("src_file", "line_no", F.inline(F.array(*segments)))
    return unfolded.where(F.col("departure").isNotNull() | F.col("arrival").isNotNull())


def sample_searches_by_country(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """About ``fraction`` of the clean searches, each kept independently.

    The keep decision is a hash of the row's own values and the seed, not a
    random draw, so a retried task keeps exactly the same rows, and every
    country keeps about ``fraction`` of its searches.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    clean = clean_searches_of(spark, source_dir)
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(*[F.col(c) for c in SEARCHES.names], F.lit(seed)), F.lit(buckets))
    return clean.where(h < F.lit(int(round(fraction * buckets))))
