"""Queries that bring searches and bookings together by route or office.

Both sides are aggregated to one row per route (or office) before they meet,
so the join is between two tables bounded by the airport and office lists,
and Spark (with AQE) is free to broadcast whichever side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import safe_ratio, trim_spaces
from tarmac.plans.common import clean_searches_of, distinct_bookings, valid_bookings, valid_searches
from tarmac.plans.travel import FLAG, flag_booked_searches_unique
from tarmac.sources.lines import read_airports


def _searched(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_searches_of(spark, source_dir).where(F.col("Origin").isNotNull() & F.col("Destination").isNotNull())
    return clean.groupBy(trim_spaces("Origin").alias("origin"), trim_spaces("Destination").alias("destination")).agg(
        F.count(F.lit(1)).alias("searches")
    )


def _booked(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = distinct_bookings(spark, source_dir).where(F.col("dep_port").isNotNull() & F.col("arr_port").isNotNull())
    return rows.groupBy(trim_spaces("dep_port").alias("origin"), trim_spaces("arr_port").alias("destination")).agg(
        F.count(F.lit(1)).alias("booking_rows"), F.sum("pax").cast("long").alias("pax")
    )


def look_to_book_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean searches per booked passenger on each trimmed route."""
    zero = F.lit(0).cast("long")
    joined = _searched(spark, source_dir).join(_booked(spark, source_dir), ["origin", "destination"], "full")
    out = joined.select(
        "origin",
        "destination",
        F.coalesce("searches", zero).alias("searches"),
        F.coalesce("pax", zero).alias("booked_pax"),
    )
    return out.withColumn("ratio", safe_ratio(F.col("searches"), F.col("booked_pax")))


def booked_share_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trimmed search origin, clean searches whose route was ever booked, and their share."""
    flagged = flag_booked_searches_unique(spark, source_dir)
    agg = flagged.groupBy(trim_spaces("Origin").alias("origin")).agg(
        F.count(F.lit(1)).alias("searches"), F.sum(FLAG).cast("long").alias("flagged")
    )
    return agg.withColumn("share", F.col("flagged").cast("double") / F.col("searches").cast("double"))


def unbooked_searched_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searched trimmed routes that no valid booking of any year served."""
    booked = (
        valid_bookings(spark, source_dir)
        .where(F.col("dep_port").isNotNull() & F.col("arr_port").isNotNull())
        .select(trim_spaces("dep_port").alias("origin"), trim_spaces("arr_port").alias("destination"))
        .distinct()
    )
    return _searched(spark, source_dir).join(booked, ["origin", "destination"], "left_anti")


def booked_routes_never_searched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked trimmed routes without any clean search, with their booking volume."""
    searched = _searched(spark, source_dir).select("origin", "destination")
    never = _booked(spark, source_dir).join(searched, ["origin", "destination"], "left_anti")
    return never.select(
        F.col("origin").alias("dep_port"), F.col("destination").alias("arr_port"), "booking_rows", "pax"
    )


def office_look_to_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per office, clean searches against net booked passengers."""
    zero = F.lit(0).cast("long")
    searches = (
        clean_searches_of(spark, source_dir)
        .where(F.col("OfficeID").isNotNull())
        .groupBy(F.col("OfficeID").alias("office"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    booked = (
        distinct_bookings(spark, source_dir)
        .where(F.col("pos_oid").isNotNull())
        .groupBy(F.col("pos_oid").alias("office"))
        .agg(F.coalesce(F.sum("pax").cast("long"), zero).alias("booked_pax"))
    )
    joined = searches.join(booked, "office", "full")
    out = joined.select(
        "office", F.coalesce("searches", zero).alias("searches"), F.coalesce("booked_pax", zero).alias("booked_pax")
    )
    return out.withColumn("ratio", safe_ratio(F.col("searches"), F.col("booked_pax")))


def unknown_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed codes of valid bookings and searches that the airport list lacks.

    Every line counts (copies included). Codes are counted per field first,
    so only one row per distinct (field, code) meets the airport list.
    """

    def counted(lines: DataFrame, fields: list[str]) -> DataFrame:
        uses = F.array(*[F.struct(F.lit(f).alias("source_column"), trim_spaces(f).alias("code")) for f in fields])
        codes = lines.select(F.inline(uses)).where("code <> ''")
        return codes.groupBy("source_column", "code").agg(F.count(F.lit(1)).alias("occurrences"))

    ports, ends = ["dep_port", "arr_port"], ["Origin", "Destination"]
    uses = counted(valid_bookings(spark, source_dir, ports), ports).unionByName(
        counted(valid_searches(spark, source_dir, columns=ends), ends)
    )
    known = read_airports(spark, source_dir).select(F.col("port").alias("code")).where(F.col("code").isNotNull())
    return uses.join(known, "code", "left_anti").select("source_column", "code", "occurrences")
