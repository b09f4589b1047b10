"""Approximate answers with stated error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna based ``percentile_approx``. Both are
mergeable sketches: every map task builds a small sketch of its rows and
only the sketches are shuffled, so a country or origin holding a third of
all searches costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import date_value, days_between, trim_spaces, utc_date
from tarmac.plans.common import clean_searches_of, valid_searches


def approx_distinct_offices_by_country(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct searching offices per Country (NULL a group).

    Copies of a search do not change a distinct count, so they stay.
    """
    return valid_searches(spark, source_dir, columns=["Country", "OfficeID"]).groupBy("Country").agg(
        F.approx_count_distinct("OfficeID", rsd).cast("long").alias("offices")
    )


def approx_distinct_searched_routes(spark: SparkSession, source_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct trimmed (origin, destination) among valid search lines."""
    lines = valid_searches(spark, source_dir, columns=["Origin", "Destination"]).where(F.col("Origin").isNotNull() & F.col("Destination").isNotNull())
    route = F.struct(trim_spaces("Origin").alias("o"), trim_spaces("Destination").alias("d"))
    return lines.agg(F.approx_count_distinct(route, rsd).cast("long").alias("routes"))


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per trimmed origin: exact search count and approximate median and 90th
    percentile of lead days (rank error at most n/accuracy)."""
    clean = clean_searches_of(spark, source_dir)
    leads = clean.select(
        trim_spaces("Origin").alias("origin"),
        days_between(utc_date("Seg1Date"), date_value("Date")).alias("lead_days"),
    ).where(F.col("origin").isNotNull() & F.col("lead_days").isNotNull())
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return leads.groupBy("origin").agg(F.count(F.lit(1)).alias("searches"), q.alias("__q")).select(
        "origin", "searches", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90")
    )


def heavy_hitter_routes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Trimmed routes with at least ``share`` of all clean searches.

    Counts per route are exact (a combinable count, reduced map-side), and
    the total comes from a scalar subquery over the same counts, so no row is
    dropped before the threshold is known.
    """
    clean = clean_searches_of(spark, source_dir).where(F.col("Origin").isNotNull() & F.col("Destination").isNotNull())
    counts = clean.groupBy(trim_spaces("Origin").alias("origin"), trim_spaces("Destination").alias("destination")).agg(
        F.count(F.lit(1)).alias("searches")
    )
    total = counts.agg(F.sum("searches")).scalar()
    return counts.where(F.col("searches") >= F.lit(share) * total)
