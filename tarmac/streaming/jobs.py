"""Structured Streaming jobs over a landing folder of line files.

Landed lines arrive as Parquet files with the line-table columns
(src_file, line_no, line, landed_at); Spark's file source picks new files up
in the order they appear and records its progress in the query's
checkpoint. Jobs write through ``foreachBatch`` into folders named by the
micro-batch id and overwrite that folder, so when a stopped query is
restarted and Spark replays an unfinished micro-batch, the replay replaces
exactly what the first attempt wrote: nothing is lost and nothing is
repeated.

Jobs that must recognise rows seen before, in any earlier file, use Spark's
stateful streaming ``dropDuplicates`` on a digest of the full row: the digests
seen so far live in the checkpointed state store (no watermark, since a copy may
land at any time), each costs one key lookup, and only rows never seen before
reach the micro-batch handler, with the columns that it needs. These jobs keep
their state in RocksDB, on disk, so the keys need not fit in memory. Every
micro-batch commits each partition of the state, however few rows it brings, so
there are no more partitions than the cluster has cores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac.functions.columns import row_digest, trim_spaces, utc_date, utc_moment
from tarmac.operators.ranking import top_k_with_ties, window_total
from tarmac.operators.quality import valid_rows
from tarmac.schemas import BOOKINGS, LINE_SCHEMA, SEARCHES, Layout
from tarmac.sinks.files import read_if_there
from tarmac.sources.parse import FIELD_COUNT, IS_VALID, parse_data_lines
from tarmac.streaming.conversion import CONVERSION, DAY_MICROS, ROUTE, first_bookings
from tarmac.streaming.merge import merge_flags

BATCH = "batch"
FILE = "landed_file"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", False).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Everything written under ``root`` by all micro-batches (batch column dropped)."""
    df = spark.read.parquet(root) if schema is None else read_if_there(spark, root)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop(BATCH)


def distinct_valid_rows(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    max_files_per_trigger: int | None = None,
    where=None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Valid rows of a landing folder, each distinct row once, with the file it first landed in.

    Rows are told apart by all their fields, also if only some ``columns`` are returned.
    """
    parsed = _parsed_with_file(spark, landing_dir, layout, max_files_per_trigger)
    rows = parsed.where(F.col(IS_VALID))
    if where is not None:
        rows = rows.where(where)
    wanted = layout.names if columns is None else columns
    return rows.select(*wanted, FILE, row_digest(rows, layout.names).alias("__row")).dropDuplicates(["__row"]).drop("__row")


def _parsed_with_file(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    max_files_per_trigger: int | None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    lines = line_stream(spark, landing_dir, max_files_per_trigger).withColumn(FILE, F.col("_metadata.file_path"))
    return parse_data_lines(lines, layout, keep=[FILE], columns=columns)


def _start_writer(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, in a partition for each core at most.

    The checkpoint keeps the number of partitions for later starts. The
    session's own settings stay as they were.
    """
    partitions = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    wanted = {STATE_STORE: ROCKSDB, PARTITIONS: str(partitions)}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _start_writer(stream.sparkSession, writer, available_now)


# --- ingestion ----------------------------------------------------------------

def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint: str,
    layout: Layout,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse landed lines as they arrive; valid rows go to ``output_dir/<layout>``
    and corrupt lines to ``output_dir/quarantine``, both per micro-batch."""
    parsed = parse_data_lines(line_stream(spark, landing_dir, max_files_per_trigger), layout)
    # Only corrupt lines keep their text, so that a parsed micro-batch is small enough to keep for both tables.
    parsed = parsed.withColumn("line", F.when(~F.col(IS_VALID), F.col("line")))
    typed_cols = [*layout.names, "src_file", "line_no", "landed_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col(IS_VALID)).select(*typed_cols).write.mode("overwrite").parquet(
                batch_path(f"{output_dir}/{layout.name}", batch_id)
            )
            batch.where(~F.col(IS_VALID)).select("src_file", "line_no", "line", "landed_at", FIELD_COUNT).write.mode(
                "overwrite"
            ).parquet(batch_path(f"{output_dir}/quarantine", batch_id))
        finally:
            batch.unpersist()

    return _start(parsed, handle, checkpoint, available_now, f"ingest_{layout.name}")


def ingested(spark: SparkSession, output_dir: str, layout: Layout) -> DataFrame:
    """The typed table written by :func:`start_ingest`."""
    return read_batches(spark, f"{output_dir}/{layout.name}").select(
        *layout.names, "src_file", "line_no", "landed_at"
    )


# --- running audit ------------------------------------------------------------

def start_audit(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint: str,
    layout: Layout = BOOKINGS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep the audit counts current as files land.

    Two queries over the same landing folder: one counts the data, valid and
    corrupt lines of each landed file; the other counts the distinct valid
    rows that each file was the first to bring. :func:`audit_so_far` combines
    them.
    """
    parsed = _parsed_with_file(spark, landing_dir, layout, max_files_per_trigger, columns=[])

    def count_lines(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(FILE).agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(F.col(IS_VALID), F.lit(1))).alias("valid"),
            F.count(F.when(~F.col(IS_VALID), F.lit(1))).alias("corrupt"),
        ).write.mode("overwrite").parquet(batch_path(f"{state_dir}/lines", batch_id))

    def count_new(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(FILE).agg(F.count(F.lit(1)).alias("new_distinct")).write.mode("overwrite").parquet(
            batch_path(f"{state_dir}/distinct", batch_id)
        )

    fresh = distinct_valid_rows(spark, landing_dir, layout, max_files_per_trigger, columns=[])
    return [
        _start(parsed, count_lines, f"{checkpoint}/lines", available_now, f"audit_lines_{layout.name}"),
        _start(fresh, count_new, f"{checkpoint}/distinct", available_now, f"audit_distinct_{layout.name}"),
    ]


def audit_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    """The audit row over every file whose lines are counted so far (zeros if none).

    Either query may be ahead of the other. First-seen rows count only for
    files whose lines are counted, so there are never more of them than valid
    lines; files that wait for their distinct rows show as duplicates until then.
    """
    zero = F.lit(0).cast("long")
    lines = read_batches(spark, f"{state_dir}/lines", f"{FILE} string, total long, valid long, corrupt long")
    distinct = read_batches(spark, f"{state_dir}/distinct", f"{FILE} string, new_distinct long")
    total = lambda c: F.coalesce(F.sum(c), zero)
    return lines.join(distinct, FILE, "left").agg(
        total("total").alias("total_rows"),
        (total("valid") - total("new_distinct")).alias("duplicate_rows"),
        total("new_distinct").alias("distinct_rows"),
        total("corrupt").alias("corrupt_rows"),
    )


# --- distinct searches ------------------------------------------------------------

def start_dedup(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint: str,
    layout: Layout = SEARCHES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each distinct valid row once, the first time it lands.

    Spark's streaming ``dropDuplicates`` keeps every key seen so far in the
    checkpointed state store (no watermark: a copy may land at any time),
    and the Parquet file sink commits each micro-batch exactly once.
    """
    rows = distinct_valid_rows(spark, landing_dir, layout, max_files_per_trigger).drop(FILE)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(f"dedup_{layout.name}")
    )
    return _start_writer(spark, writer, available_now)


# --- running aggregates over distinct rows -----------------------------------------

def start_hourly_routes(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean-search counts per trimmed route and hour, however late a search lands."""
    wanted = ["Date", "Time", "Origin", "Destination"]
    fresh = distinct_valid_rows(spark, landing_dir, SEARCHES, max_files_per_trigger, columns=wanted)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.where(F.col("Origin").isNotNull() & F.col("Destination").isNotNull())
            .select(
                F.timestamp_seconds(F.floor(F.unix_timestamp(utc_moment("Date", "Time")) / 3600) * 3600).alias("window_start"),
                trim_spaces("Origin").alias("origin"),
                trim_spaces("Destination").alias("destination"),
            )
            .where(F.col("window_start").isNotNull())
            .groupBy("window_start", "origin", "destination")
            .agg(F.count(F.lit(1)).alias("searches"))
        )
        counts.write.mode("overwrite").parquet(batch_path(f"{state_dir}/counts", batch_id))

    return _start(fresh, handle, checkpoint, available_now, "hourly_route_searches")


def hourly_routes_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = read_batches(
        spark, f"{state_dir}/counts", "window_start timestamp, origin string, destination string, searches long"
    )
    return counts.groupBy("window_start", "origin", "destination").agg(
        F.sum("searches").cast("long").alias("searches")
    )


def rank_pair_totals(pairs: DataFrame, k: int) -> DataFrame:
    """Rank airports from partial passenger sums per (arr_port, arr_city)."""
    summed = pairs.groupBy("arr_port", "arr_city").agg(F.sum("pax").alias("__pair_pax"))
    totals = window_total(summed, ["arr_port"], "__pair_pax", "cnt_of_pax")
    ranked = top_k_with_ties(totals, "cnt_of_pax", k)
    return ranked.select("arr_port", "arr_city", F.col("cnt_of_pax").cast("long"), "rnk")


def start_top_airports(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint: str,
    year: int = 2013,
    k: int = 10,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Republish the year's top arrival airports after every landing.

    Each micro-batch adds the passengers of its newly seen distinct rows
    (the year's valid rows after ``dropDuplicates``) to per-(arr_port,
    arr_city) partial sums, then ranks the summed table (one
    row per airport spelling, bounded by the airport list) and publishes the
    ranking under its batch id; :func:`published_ranking` reads the latest.
    """
    this_year, wanted = F.col("year") == F.lit(year), ["arr_port", "arr_city", "pax"]
    fresh = distinct_valid_rows(spark, landing_dir, BOOKINGS, max_files_per_trigger, this_year, wanted)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("arr_port", "arr_city").agg(F.sum("pax").alias("pax")).write.mode("overwrite").parquet(
            batch_path(f"{state_dir}/pairs", batch_id)
        )
        pairs = spark.read.parquet(f"{state_dir}/pairs").where(F.col(BATCH) <= F.lit(batch_id))
        rank_pair_totals(pairs, k).write.mode("overwrite").parquet(batch_path(f"{state_dir}/ranking", batch_id))

    return _start(fresh, handle, checkpoint, available_now, "top_arrival_airports")


def published_ranking(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ranking published by the latest micro-batch."""
    schema = "arr_port string, arr_city string, cnt_of_pax long, rnk int"
    all_rankings = read_if_there(spark, f"{state_dir}/ranking")
    if all_rankings is None:
        return spark.createDataFrame([], schema)
    latest = all_rankings.agg(F.max(BATCH)).first()[0]
    return all_rankings.where(F.col(BATCH) == F.lit(latest)).drop(BATCH)



# --- booked-route flags from two feeds -------------------------------------------

def start_flag_stream(
    spark: SparkSession,
    search_landing: str,
    booking_landing: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Flag searches as booked-route or not while both feeds land.

    Both landing folders are read as one stream (tagged by feed). Every
    micro-batch merges its clean searches and booked routes into the
    bucketed flagged-search table: new searches are inserted once, and
    searches stored with 0 turn to 1 when a booking on their route lands,
    whichever came first. The merge skips what is already stored, so a
    replayed micro-batch changes nothing.
    """
    searches = line_stream(spark, search_landing, max_files_per_trigger).withColumn("__feed", F.lit("searches"))
    bookings = line_stream(spark, booking_landing, max_files_per_trigger).withColumn("__feed", F.lit("bookings"))
    both = searches.unionByName(bookings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s_lines = batch.where(F.col("__feed") == "searches").drop("__feed")
        b_lines = batch.where(F.col("__feed") == "bookings").drop("__feed")
        clean = valid_rows(parse_data_lines(s_lines, SEARCHES), SEARCHES.names)
        routes = valid_rows(parse_data_lines(b_lines, BOOKINGS), ["dep_port", "arr_port"])
        merge_flags(batch.sparkSession, clean, routes, table_dir)

    return _start(both, handle, checkpoint, available_now, "flag_searches")


# --- searches that led to a booking ------------------------------------------------

_SEARCH = [*ROUTE, "searched_at"]


def _earliest_booking(matches: DataFrame) -> DataFrame:
    """One row for each search: its earliest booking day, and the smallest record locator known for that day."""
    first = F.min(F.struct("booked_on", F.col("rloc").isNull().alias("unknown"), "rloc"))
    return matches.groupBy(*_SEARCH).agg(first.alias("first")).select(*_SEARCH, "first.booked_on", "first.rloc")


def _can_still_match(kept: DataFrame, landing_days: int, late: str) -> DataFrame:
    """The kept lines that landed recently enough to match lines that are yet to land."""
    moment = F.unix_micros(F.col("landed_at") - F.expr(f"interval {late}"))
    is_search = F.col("searched_at").isNotNull()
    latest = tuple(kept.agg(F.max(F.when(is_search, moment)), F.max(F.when(~is_search, moment))).first())
    # A feed that nothing has landed from yet may still bring lines of any time.
    return kept if None in latest else kept.where(F.unix_micros("landed_at") >= min(latest) - landing_days * DAY_MICROS)


def start_search_conversion(
    spark: SparkSession,
    search_landing: str,
    booking_landing: str,
    output_dir: str,
    checkpoint: str,
    booking_days: int = 30,
    landing_days: int = 120,
    late: str = "0 seconds",
    available_now: bool = True,
) -> StreamingQuery:
    """Find the bookings that offices made on the routes they had searched, while both feeds land.

    A booking counts up to ``booking_days`` after the search, and if the two
    landed at most ``landing_days`` apart, whichever came first. Lines that can
    still match are kept in ``output_dir/recent``, where each micro-batch
    writes them anew in the place of those from two micro-batches before. So
    that many days of either feed are kept and not their history, and a replayed
    micro-batch finds what its first attempt found. ``late`` is how far files
    may land out of order.
    """
    searches = parse_data_lines(
        line_stream(spark, search_landing), SEARCHES, ["landed_at"], ["OfficeID", "Origin", "Destination", "Date", "Time"]
    )
    searches = searches.where(F.col(IS_VALID)).select(
        "OfficeID",
        trim_spaces("Origin").alias("origin"),
        trim_spaces("Destination").alias("destination"),
        "landed_at",
        utc_moment("Date", "Time").alias("searched_at"),
        F.lit(None).cast("string").alias("rloc"),
    )
    searches = searches.where("searched_at is not null").withColumn("day", F.unix_date(utc_date("searched_at")))
    wanted = ["pos_oid", "dep_port", "arr_port", "act_date", "pax", "rloc"]
    bookings = parse_data_lines(line_stream(spark, booking_landing), BOOKINGS, ["landed_at"], wanted)
    bookings = bookings.where(F.col(IS_VALID) & (F.col("pax") > 0)).select(
        F.col("pos_oid").alias("OfficeID"),
        trim_spaces("dep_port").alias("origin"),
        trim_spaces("arr_port").alias("destination"),
        "landed_at",
        F.lit(None).cast("timestamp").alias("searched_at"),
        "rloc",
        F.unix_date(utc_date("act_date")).alias("day"),
    )
    both = searches.unionByName(bookings).dropna(subset=[*ROUTE, "landed_at", "day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("fresh", F.lit(True))
        kept = read_if_there(spark, batch_path(f"{output_dir}/recent", (batch_id - 1) % 2)) if batch_id else None
        if kept is not None:
            rows = rows.unionByName(_can_still_match(kept, landing_days, late).withColumn("fresh", F.lit(False)))
        recent = batch_path(f"{output_dir}/recent", batch_id % 2)
        rows.write.mode("overwrite").parquet(recent)
        matches = first_bookings(spark.read.schema(rows.schema).parquet(recent), booking_days, landing_days)
        _earliest_booking(matches).write.mode("overwrite").parquet(batch_path(f"{output_dir}/matches", batch_id))

    return _start(both, handle, checkpoint, available_now, "search_conversion")


def conversions_so_far(spark: SparkSession, output_dir: str) -> DataFrame:
    """Searches that led to a booking; an earlier booking that landed later has replaced a later one."""
    return _earliest_booking(read_batches(spark, f"{output_dir}/matches", CONVERSION))


# --- offices that stop searching -----------------------------------------------------


def start_silence_watch(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str, days: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Note when each office's searches last landed, and every gap of more than ``days`` between two landings.

    A micro-batch needs only the last landing of each office from the one
    before, so the state has one row per office. Files must land in order.
    """
    lines = line_stream(spark, landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_data_lines(batch, SEARCHES, ["landed_at"], ["OfficeID"])
        landed = parsed.where(F.col(IS_VALID) & F.col("OfficeID").isNotNull()).select("OfficeID", "landed_at")
        # The row without an office tells when anything last landed.
        clock = batch.agg(F.max("landed_at").alias("landed_at")).select(F.lit(None).cast("string").alias("OfficeID"), "landed_at")
        landed = landed.unionByName(clock).where("landed_at is not null").unionByName(_last_landings(spark, state_dir, batch_id)).distinct()
        following = F.lead("landed_at").over(Window.partitionBy("OfficeID").orderBy("landed_at"))
        gaps = landed.withColumn("resumed_at", following).where(
            F.col("OfficeID").isNotNull() & (F.col("resumed_at") > F.col("landed_at") + F.make_dt_interval(F.lit(days)))
        )
        gaps.withColumnRenamed("landed_at", "silent_since").write.mode("overwrite").parquet(batch_path(f"{state_dir}/gaps", batch_id))
        latest = landed.groupBy("OfficeID").agg(F.max("landed_at").alias("landed_at"))
        latest.write.mode("overwrite").parquet(batch_path(f"{state_dir}/latest", batch_id))

    return _start(lines, handle, checkpoint, available_now, "silent_offices")


def _last_landings(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The last landing of each office as of the latest micro-batch, or the latest one before the given."""
    stored = read_if_there(spark, f"{state_dir}/latest")
    if stored is not None and before is not None:
        stored = stored.where(F.col(BATCH) < before)
    newest = None if stored is None else stored.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return spark.createDataFrame([], "OfficeID string, landed_at timestamp")
    return stored.where(F.col(BATCH) == newest).drop(BATCH)


def silences_so_far(spark: SparkSession, state_dir: str, days: int = 30) -> DataFrame:
    """Each silence of an office; ``resumed_at`` is NULL while it lasts."""
    gaps = read_batches(spark, f"{state_dir}/gaps", "OfficeID string, silent_since timestamp, resumed_at timestamp")
    latest = _last_landings(spark, state_dir)
    clock = latest.where("OfficeID is null").select(F.col("landed_at").alias("now"))
    quiet = latest.where("OfficeID is not null").join(clock, F.col("now") > F.col("landed_at") + F.make_dt_interval(F.lit(days)))
    still = quiet.select("OfficeID", F.col("landed_at").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at"))
    return gaps.select("OfficeID", "silent_since", "resumed_at").unionByName(still)
