"""Booking analytics over distinct valid booking rows.

Every query here starts from the landed booking lines, keeps the valid ones
and (unless it says otherwise) makes them distinct on all 38 parsed values,
so a booking landed twice is counted once. Sums of ``pax`` are net
passengers: cancellations carry negative ``pax`` and subtract, NULL ``pax``
is ignored, and a sum over only NULLs is NULL.

Aggregations are plain ``groupBy`` plans (partial aggregation on the map
side, so a hot airport or route is reduced before the shuffle); windows and
rankings run only on the aggregated tables, whose size is bounded by the
airport list and the calendar, never by the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import days_between, exact_stamp, safe_ratio, trim_spaces, utc_date
from tarmac.operators.quality import valid_rows
from tarmac.plans.common import distinct_bookings, parsed_bookings, raw_booked_routes, valid_bookings


def _net(col: str = "pax"):
    return F.sum(col).cast("long")


def monthly_arrival_pax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net passengers and distinct booking rows per (year, month, trimmed arr_port)."""
    rows = distinct_bookings(spark, source_dir).where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("arr_port").isNotNull()
    )
    return rows.groupBy("year", "month", trim_spaces("arr_port").alias("arr_port")).agg(
        _net().alias("pax"), F.count(F.lit(1)).alias("booking_rows")
    )


def route_pax_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net passengers and distinct booking rows per (year, trimmed route)."""
    rows = distinct_bookings(spark, source_dir).where(
        F.col("year").isNotNull() & F.col("dep_port").isNotNull() & F.col("arr_port").isNotNull()
    )
    return rows.groupBy(
        "year", trim_spaces("dep_port").alias("dep_port"), trim_spaces("arr_port").alias("arr_port")
    ).agg(_net().alias("pax"), F.count(F.lit(1)).alias("booking_rows"))


def pax_by_pos_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net passengers, rows and cancellation rows per point-of-sale country and year."""
    rows = distinct_bookings(spark, source_dir)
    return rows.groupBy("pos_ctry", "year").agg(
        _net().alias("pax"),
        F.count(F.lit(1)).alias("booking_rows"),
        F.count(F.when(F.col("pax") < 0, F.lit(1))).alias("cancelled_rows"),
    )


def pax_rollup_by_arrival_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net passengers rolled up airport -> city -> country -> grand total.

    ``rollup_level`` is 0 for (country, city, airport) rows, 1 for cities,
    2 for countries and 3 for the grand total; real NULL codes stay groups
    of their own and are told apart from subtotals by the level.
    """
    rows = distinct_bookings(spark, source_dir).select(
        trim_spaces("arr_ctry").alias("arr_ctry"),
        trim_spaces("arr_city").alias("arr_city"),
        trim_spaces("arr_port").alias("arr_port"),
        "pax",
    )
    level = F.grouping("arr_ctry") + F.grouping("arr_city") + F.grouping("arr_port")
    return rows.rollup("arr_ctry", "arr_city", "arr_port").agg(
        level.cast("int").alias("rollup_level"),
        _net().alias("pax"),
        F.count(F.lit(1)).alias("booking_rows"),
    ).select("arr_ctry", "arr_city", "arr_port", "rollup_level", "pax", "booking_rows")


def arrival_pax_month_pivot(spark: SparkSession, source_dir: str, year: int = 2013) -> DataFrame:
    """One row per trimmed arr_port with net passengers of each month of ``year``.

    Conditional aggregation in one pass; a month without rows stays NULL, and
    rows with a NULL or unknown month still give their airport a row.
    """
    rows = distinct_bookings(spark, source_dir).where(
        (F.col("year") == F.lit(year)) & F.col("arr_port").isNotNull()
    )
    months = [
        F.sum(F.when(F.col("month") == m, F.col("pax"))).cast("long").alias(f"m{m:02d}") for m in range(1, 13)
    ]
    return rows.groupBy(trim_spaces("arr_port").alias("arr_port")).agg(*months)


def _monthly_airport_pax(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = distinct_bookings(spark, source_dir).where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("arr_port").isNotNull()
    )
    return rows.groupBy(trim_spaces("arr_port").alias("arr_port"), "year", "month").agg(_net().alias("pax"))


def cumulative_monthly_pax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net passengers per trimmed arr_port with the running total."""
    monthly = _monthly_airport_pax(spark, source_dir)
    upto = Window.partitionBy("arr_port").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_pax", F.coalesce(F.sum("pax").over(upto), F.lit(0)).cast("long"))


def monthly_pax_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of net passengers per trimmed arr_port.

    The previous value is taken only from the immediately preceding calendar
    month (December of the prior year for January), never from an older one.
    """
    monthly = _monthly_airport_pax(spark, source_dir)
    # Months in a row, so that the one before is one less; other month values have none.
    real = F.col("month").between(1, 12)
    number = F.when(real, F.col("year").cast("long") * 12 + F.col("month"))
    before = Window.partitionBy("arr_port", number.isNull()).orderBy(number).rangeBetween(-1, -1)
    prev = F.when(number.isNotNull(), F.max("pax").over(before))
    return monthly.withColumn("prev_pax", prev).withColumn("pax_change", F.col("pax") - F.col("prev_pax"))


def carrier_share_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's net passengers on each trimmed route and its share."""
    rows = distinct_bookings(spark, source_dir).where(
        F.col("dep_port").isNotNull() & F.col("arr_port").isNotNull()
    )
    per_carrier = rows.groupBy(
        trim_spaces("dep_port").alias("dep_port"), trim_spaces("arr_port").alias("arr_port"), "carrier"
    ).agg(F.coalesce(_net(), F.lit(0)).cast("long").alias("pax"))
    route = Window.partitionBy("dep_port", "arr_port")
    with_total = per_carrier.withColumn("route_pax", F.sum("pax").over(route).cast("long"))
    return with_total.withColumn("share", safe_ratio(F.col("pax"), F.col("route_pax")))


def cancellation_rate_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked and cancelled passengers per trimmed route and their ratio."""
    rows = distinct_bookings(spark, source_dir).where(
        F.col("dep_port").isNotNull() & F.col("arr_port").isNotNull()
    )
    zero = F.lit(0).cast("long")
    agg = rows.groupBy(trim_spaces("dep_port").alias("dep_port"), trim_spaces("arr_port").alias("arr_port")).agg(
        F.coalesce(F.sum(F.when(F.col("pax") > 0, F.col("pax"))).cast("long"), zero).alias("booked_pax"),
        F.coalesce(F.sum(F.when(F.col("pax") < 0, -F.col("pax").cast("long"))).cast("long"), zero).alias("cancelled_pax"),
    )
    return agg.withColumn("rate", safe_ratio(F.col("cancelled_pax"), F.col("booked_pax")))


def booking_lead_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct positive bookings per number of days from activity to boarding."""
    rows = distinct_bookings(spark, source_dir)
    brd = exact_stamp("brd_time")
    leads = rows.select(
        days_between(utc_date(brd), utc_date("act_date")).alias("lead_days"), "pax", brd.alias("__brd")
    ).where((F.col("pax") > 0) & F.col("__brd").isNotNull() & F.col("lead_days").isNotNull())
    return leads.groupBy("lead_days").agg(F.count(F.lit(1)).alias("booking_rows"), _net().alias("pax"))


def booked_routes_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct booked routes after trimming the codes; NULL stays a value."""
    return raw_booked_routes(spark, source_dir).select(
        trim_spaces("dep_port").alias("dep_port"), trim_spaces("arr_port").alias("arr_port")
    ).distinct()


def airport_city_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival airports (as stored) seen with two or more arrival city values."""
    pairs = valid_rows(parsed_bookings(spark, source_dir), ["arr_port", "arr_city"]).where(
        F.col("arr_port").isNotNull() & F.col("arr_city").isNotNull()
    ).distinct()
    return (
        pairs.groupBy("arr_port")
        .agg(F.count(F.lit(1)).alias("city_count"), F.array_sort(F.collect_list("arr_city")).alias("cities"))
        .where(F.col("city_count") >= 2)
    )


def padded_route_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed booked routes that come from two or more raw spellings."""
    routes = raw_booked_routes(spark, source_dir).where(
        F.col("dep_port").isNotNull() & F.col("arr_port").isNotNull()
    )
    return (
        routes.groupBy(trim_spaces("dep_port").alias("dep_trim"), trim_spaces("arr_port").alias("arr_trim"))
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def late_bookings_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per activity month, valid lines (every copy) and those landed after it ended."""
    rows = valid_bookings(spark, source_dir).where(F.col("act_date").isNotNull())
    act_day = utc_date("act_date")
    month = F.trunc(act_day, "month")
    landed_day = utc_date("landed_at")
    staged = rows.select(
        month.alias("activity_month"),
        (landed_day >= F.add_months(month, 1)).alias("__late"),
        days_between(landed_day, act_day).alias("__delay"),
    )
    return staged.groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("__late"), F.lit(1))).alias("late_lines"),
        F.max("__delay").cast("int").alias("max_delay_days"),
    )


def latest_booking_per_rloc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent valid activity line of each record locator.

    Latest act_date first (NULL oldest), then latest landed_at, greatest
    src_file, greatest line_no. A ``max`` over a struct is a combinable
    aggregate, so even a locator with millions of lines is reduced map-side.
    """
    rows = valid_bookings(spark, source_dir).where(F.col("rloc").isNotNull())
    best = rows.groupBy("rloc").agg(
        F.max(F.struct("act_date", "landed_at", "src_file", "line_no", "dep_port", "arr_port", "pax")).alias("__b")
    )
    return best.select(
        "rloc",
        F.col("__b.act_date").alias("act_date"),
        F.col("__b.dep_port").alias("dep_port"),
        F.col("__b.arr_port").alias("arr_port"),
        F.col("__b.pax").alias("pax"),
        F.col("__b.src_file").alias("src_file"),
        F.col("__b.line_no").alias("line_no"),
    )
