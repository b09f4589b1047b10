"""Demand for routes: what to offer instead, what to publish, when it shifts and what comes next.

Searches and bookings are first summed per route, office or month. The route
tables that follow are bounded by the pairs of known airports, whatever
number of lines the feeds have.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import date_value, great_circle_km, trim_spaces, utc_date
from tarmac.plans.common import clean_searches_of, distinct_bookings, located_airports, trimmed_legs
from tarmac.sinks.files import checkpointed
from tarmac.sources.lines import read_airports


def _best(rows: DataFrame, count: int, by: list[str], *order: str) -> DataFrame:
    """The first rows of each group, with their ``rank``; Spark cuts the groups before it shuffles them."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= count)


def _distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kilometres between all known airports. The airport list is a fixed reference, so every row carries all of it."""
    places = located_airports(spark, source_dir).select("port", "latitude", "longitude")
    listed = [F.struct(F.lit(p.port).alias("near"), F.lit(p.latitude).alias("lat"), F.lit(p.longitude).alias("lon")) for p in places.collect()]
    if not listed:
        return places.select("port", F.col("port").alias("near"), F.lit(0).cast("long").alias("km"))
    pairs = places.select("*", F.inline(F.array(*listed)))
    return checkpointed(pairs.select("port", "near", great_circle_km("latitude", "longitude", "lat", "lon").alias("km")))


def nearest_booked_alternatives(spark: SparkSession, source_dir: str, count: int = 3) -> DataFrame:
    """For each searched route that nobody booked, the booked routes that start and end closest to it.

    Among the booked routes from one airport, only the ``count`` that end
    closest to the searched destination can be among the best. They are found
    once per pair of airports, and routes are compared with these only.
    """
    km = _distances(spark, source_dir)
    known = km.select(F.col("port").alias("known")).distinct()
    known_only = lambda rows, *ends: rows.join(known, F.col(ends[0]) == F.col("known"), "left_semi").join(
        known, F.col(ends[1]) == F.col("known"), "left_semi"
    )
    booked = trimmed_legs(spark, source_dir).where("src <> dst").select(F.col("src").alias("alt_origin"), F.col("dst").alias("alt_destination"))
    booked = checkpointed(known_only(booked, "alt_origin", "alt_destination"))
    searches = clean_searches_of(spark, source_dir).groupBy(
        trim_spaces("Origin").alias("origin"), trim_spaces("Destination").alias("destination")
    ).agg(F.count(F.lit(1)).alias("searches"))
    same = (F.col("origin") == F.col("alt_origin")) & (F.col("destination") == F.col("alt_destination"))
    asked = known_only(searches.where("origin <> destination"), "origin", "destination").join(booked, same, "left_anti")

    to_end = km.select(F.col("port").alias("alt_destination"), F.col("near").alias("destination"), F.col("km").alias("end_km"))
    ends = _best(booked.join(to_end, "alt_destination"), count, ["alt_origin", "destination"], "end_km", "alt_destination").drop("rank")
    to_start = km.select(F.col("port").alias("origin"), F.col("near").alias("alt_origin"), F.col("km").alias("start_km"))
    offers = asked.join(ends, "destination").join(to_start, ["origin", "alt_origin"])
    offers = offers.withColumn("detour_km", F.col("start_km") + F.col("end_km"))
    best = _best(offers, count, ["origin", "destination"], "detour_km", "alt_origin", "alt_destination")
    return best.select("origin", "destination", "rank", "alt_origin", "alt_destination", "detour_km", "searches")


def publishable_search_demand(spark: SparkSession, source_dir: str, min_offices: int = 5) -> DataFrame:
    """Monthly searches per route, so that no figure rests on fewer than ``min_offices`` offices.

    Routes with too few offices in a month are summed by country, and what
    is still too small in one row per month, which is left out if even that
    has too few. Each search counts in one row at most.
    """
    airports = read_airports(spark, source_dir).select("port", "ctry")
    end = lambda name: airports.select(F.col("port").alias(name), F.col("ctry").alias(f"{name}_ctry"))
    left = (
        clean_searches_of(spark, source_dir)
        .where("OfficeID is not null")
        .groupBy(
            F.trunc(date_value("Date"), "month").alias("month"),
            trim_spaces("Origin").alias("origin"),
            trim_spaces("Destination").alias("destination"),
            F.col("OfficeID").alias("office"),
        )
        .agg(F.count(F.lit(1)).alias("searches"))
        .where("month is not null")
        .join(end("origin"), "origin")
        .join(end("destination"), "destination")
    )
    levels = {
        "route": (F.col("origin"), F.col("destination")),
        "country": (F.col("origin_ctry"), F.col("destination_ctry")),
        "rest": (F.lit(None).cast("string"), F.lit(None).cast("string")),
    }
    published = None
    for level, (start, stop) in levels.items():
        left = checkpointed(left.withColumns({"start": start, "stop": stop}))
        per_office = left.groupBy("month", "start", "stop", "office").agg(F.sum("searches").alias("searches"))
        groups = per_office.groupBy("month", "start", "stop").agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("offices"))
        groups = checkpointed(groups)
        large = groups.where(F.col("offices") >= min_offices).select(
            "month", F.lit(level).alias("level"), F.col("start").alias("origin"), F.col("stop").alias("destination"), "searches", "offices"
        )
        published = large if published is None else published.unionByName(large)
        small = groups.where(F.col("offices") < min_offices).select("month", "start", "stop")
        left = left.join(small, ["month", "start", "stop"], "left_semi").drop("start", "stop")
    return published


def level_runs(values: np.ndarray, shortest: int = 3) -> list[int]:
    """Where the runs begin that a series is cut into at the lowest cost.

    A run costs the squared distances from its mean and 3 ln(n) times the
    noise, which is half the mean squared difference of neighbours.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return [0]
    values = values - values.mean()
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    cost, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + spread + 3 * log(n) * noise
        last[end] = total.argmin()
        cost[end] = total[last[end]]
    begins = [last[n]]
    while begins[0]:
        begins.insert(0, last[begins[0]])
    return [int(b) for b in begins]


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"dep_port": pa.string(), "arr_port": pa.string(), "month": pa.int64(), "mean_before": pa.float64(), "mean_after": pa.float64()}
    )
    for batch in batches:
        rows = []
        for route in batch.to_pylist():
            months = np.array([m["month"] for m in route["series"]])
            values = np.zeros(int(months.max() - months.min()) + 1)
            values[months - months.min()] = [m["pax"] for m in route["series"]]
            begins = level_runs(values)
            means = [float(values[a:b].mean()) for a, b in zip(begins, [*begins[1:], len(values)])]
            for begin, before, after in zip(begins[1:], means, means[1:]):
                rows.append((route["dep_port"], route["arr_port"], int(months.min()) + begin, before, after))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def route_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a route's passengers moved to a lasting new level, with the means before and after.

    Each route's series has one value per month, so it is short however many
    bookings the route has.
    """
    day = utc_date("act_date")
    monthly = (
        distinct_bookings(spark, source_dir)
        .where("act_date is not null and dep_port is not null and arr_port is not null")
        .groupBy(
            trim_spaces("dep_port").alias("dep_port"),
            trim_spaces("arr_port").alias("arr_port"),
            (F.year(day) * 12 + F.month(day) - 1).cast("long").alias("month"),
        )
        .agg(F.coalesce(F.sum("pax"), F.lit(0)).cast("long").alias("pax"))
    )
    series = monthly.groupBy("dep_port", "arr_port").agg(F.collect_list(F.struct("month", "pax")).alias("series"))
    shifts = series.mapInArrow(_shifts, "dep_port string, arr_port string, month long, mean_before double, mean_after double")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return shifts.select("dep_port", "arr_port", first_day.alias("shift_month"), "mean_before", "mean_after")


def destination_recommendations(
    spark: SparkSession, source_dir: str, count: int = 10, years: tuple[str, ...] = ("2012", "2013"), seed: int = 7
) -> DataFrame:
    """Destinations that each office is likely to search next, by factorising searches per office and destination.

    Learns from the searches of the given years. Offices and destinations
    with similar searches get similar factors, so an office is offered places
    that offices like it search, and more so the more it has searched itself.
    """
    searches = clean_searches_of(spark, source_dir).where(F.substring("Date", 1, 4).isin(*years)).select(
        "OfficeID", trim_spaces("Destination").alias("destination")
    )
    counts = checkpointed(
        searches.where("OfficeID is not null and destination <> ''").groupBy("OfficeID", "destination").agg(F.count(F.lit(1)).alias("searches"))
    )
    if counts.isEmpty():
        return spark.createDataFrame([], "OfficeID string, rank int, destination string, score double")
    names = StringIndexer(inputCols=["OfficeID", "destination"], outputCols=["office", "place"]).fit(counts)
    # Most offices search little, so their lists lean on what all offices search unless much speaks against it.
    als = ALS(userCol="office", itemCol="place", ratingCol="searches", implicitPrefs=True, rank=8, alpha=1.0, regParam=1.0, maxIter=8, seed=seed)
    model = als.fit(names.transform(counts))
    lists = model.recommendForAllUsers(count).select("office", F.posexplode("recommendations").alias("place", "found"))
    offices, places = (
        spark.createDataFrame(list(enumerate(labels)), f"{number} int, {name} string")
        for labels, number, name in zip(names.labelsArray, ("office", "number"), ("OfficeID", "destination"))
    )
    named = lists.join(offices, "office").join(places, F.col("found.place") == F.col("number"))
    return named.select("OfficeID", (F.col("place") + 1).alias("rank"), "destination", F.col("found.rating").cast("double").alias("score"))
