"""The network of booked legs: components, PageRank, reachability.

Booked legs are the distinct trimmed (dep_port, arr_port) pairs of valid
bookings of any year with both codes present and non-empty. The graph is as
large as the set of airport codes in use, not as the bookings, so iterative
algorithms run as a short series of small DataFrame jobs. Each iteration's
result is written as a reliable checkpoint in the shared checkpoint folder,
which keeps plans short and lets a restarted executor resume from the last
iteration instead of from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.graph import connected_components, pagerank, paths_up_to
from tarmac.plans.common import clean_searches_of, trimmed_legs
from tarmac.functions.columns import trim_spaces


def airport_route_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airport with the smallest code of its (undirected) connected group."""
    return connected_components(trimmed_legs(spark, source_dir)).select(
        F.col("node").alias("port"), F.col("component")
    )


def airport_pagerank(spark: SparkSession, source_dir: str, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """PageRank of airports over directed booked legs (dangling mass spread evenly)."""
    return pagerank(trimmed_legs(spark, source_dir), damping=damping, tol=tol).select(
        F.col("node").alias("port"), F.col("rank").alias("page_rank")
    )


def reachable_within_two_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many other airports each airport reaches in 1 to 3 directed legs."""
    legs = trimmed_legs(spark, source_dir)
    reach = paths_up_to(legs, 3)
    counts = reach.where(F.col("src") != F.col("dst")).groupBy("src").agg(F.count_distinct("dst").alias("reachable"))
    nodes = legs.select(F.col("src").alias("port")).union(legs.select(F.col("dst").alias("port"))).distinct()
    return nodes.join(counts.withColumnRenamed("src", "port"), "port", "left").select(
        "port", F.coalesce("reachable", F.lit(0)).cast("long").alias("reachable")
    )


def searched_pairs_min_legs(spark: SparkSession, source_dir: str, max_legs: int = 3) -> DataFrame:
    """For each searched trimmed route, the fewest booked legs joining it (1 to 3)."""
    clean = clean_searches_of(spark, source_dir)
    pairs = (
        clean.select(trim_spaces("Origin").alias("origin"), trim_spaces("Destination").alias("destination"))
        .where(
            F.col("origin").isNotNull()
            & F.col("destination").isNotNull()
            & (F.col("origin") != "")
            & (F.col("destination") != "")
            & (F.col("origin") != F.col("destination"))
        )
        .distinct()
    )
    origins = pairs.select(F.col("origin").alias("src")).distinct()
    reach = paths_up_to(trimmed_legs(spark, source_dir), max_legs, sources=origins)
    shortest = reach.groupBy("src", "dst").agg(F.min("hops").alias("min_legs"))
    return pairs.join(
        shortest.withColumnRenamed("src", "origin").withColumnRenamed("dst", "destination"),
        ["origin", "destination"],
        "left",
    ).select("origin", "destination", F.col("min_legs").cast("int"))
