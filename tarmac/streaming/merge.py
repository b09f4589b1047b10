"""Incremental merges into stored tables: search flags and booking-leg state.

Tables are Parquet folders partitioned by a hash bucket of their merge key,
so a merge touches only the buckets its new rows fall in:

* inserts are appended as new files;
* updates rewrite only the affected buckets, with dynamic partition
  overwrite, from a stored copy of their new content (so the write never
  reads the folder it replaces).

Every merge first removes what the table already holds (anti-joins on a
digest of the full key, NULL equal to NULL), which makes re-applying the same input a no-op, and the
merged values (flags that only turn on, sums, minima and maxima) do not
depend on the order in which inputs arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import flag, row_digest, trim_spaces
from tarmac.schemas import SEARCHES
from tarmac.sinks.files import read_if_there as _read
from tarmac.sinks.files import shared_dir

BUCKET = "bucket"
FLAG = "is_search_end_with_booking"
#: Digest of a stored search, so that later merges need not read and hash its fields again.
ROW = "row_digest"
#: Whether a search's route was unknown when it was stored; only such searches ever change.
OPEN = "stored_unflagged"
DEFAULT_BUCKETS = 64


def _materialise(df: DataFrame) -> DataFrame:
    """``df`` worked out once and kept, compressed, in the shared checkpoint location."""
    path = shared_dir(df.sparkSession, "merges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _anti(new: DataFrame, old: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """The new rows whose key is not stored yet; of the stored rows only a digest is moved."""
    if old is None:
        return new
    digest = lambda rows: rows[ROW] if ROW in rows.columns else row_digest(rows, keys)
    known = old.select(digest(old).alias("__known"))
    return new.join(known, digest(new) == F.col("__known"), "left_anti")


def _bucket(cols: Sequence[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def _buckets_of(df: DataFrame) -> list[int]:
    """The bucket ids present in ``df`` (at most the number of buckets)."""
    return sorted(r[BUCKET] for r in df.select(BUCKET).distinct().collect())


def _in_buckets(table: DataFrame | None, ids: list[int]) -> DataFrame | None:
    """Only the given bucket partitions of a stored table (partition pruning)."""
    if table is None:
        return None
    return table.where(F.col(BUCKET).isin(ids))


def _by_bucket(df: DataFrame) -> DataFrame:
    """The rows dealt by bucket, large buckets to several tasks, so that a merge adds few files to each."""
    return df.hint("rebalance", BUCKET)


def _overwrite_buckets(df: DataFrame, path: str, partitions: Sequence[str] = (BUCKET,)) -> None:
    (
        _by_bucket(df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


# --- flagged searches ---------------------------------------------------------

def merge_flags(
    spark: SparkSession,
    new_searches: DataFrame,
    new_routes: DataFrame,
    table_dir: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge clean searches and booked routes into the flagged-search table.

    ``new_searches`` holds search rows (the 45 columns); ``new_routes`` the
    raw (dep_port, arr_port) of valid bookings. New searches are inserted
    once, flagged against every route known after this merge; searches
    already stored turn from 0 to 1 when a new route matches them. The table
    lives in ``table_dir/flags``, the known trimmed routes in
    ``table_dir/routes``, both bucketed by the trimmed route. A bucket is a
    folder of files that many tasks read and write, so a popular route is not
    the work of one task. Within a bucket, searches that were stored with 1 have
    files of their own, which are never written again.
    """
    flags_path, routes_path = f"{table_dir}/flags", f"{table_dir}/routes"
    names = SEARCHES.names
    old_routes = _read(spark, routes_path)
    old_flags = _read(spark, flags_path)
    # A table that was begun without digests stays so.
    stored = [*names, ROW] if old_flags is None or ROW in old_flags.columns else names
    # Likewise one that does not keep apart what can still change.
    partitions = [BUCKET, OPEN] if old_flags is None or OPEN in old_flags.columns else [BUCKET]

    routes = (
        new_routes.select(trim_spaces("dep_port").alias("o"), trim_spaces("arr_port").alias("d"))
        .where(F.col("o").isNotNull() & F.col("d").isNotNull())
        .distinct()
        .withColumn(BUCKET, _bucket([F.col("o"), F.col("d")], buckets))
    )
    routes = _materialise(routes)
    routes = _materialise(_anti(routes, _in_buckets(old_routes, _buckets_of(routes)), ["o", "d"]))

    searches = new_searches.select(*names).distinct()
    searches = searches.withColumn(ROW, row_digest(searches, names))
    route = [trim_spaces("Origin"), trim_spaces("Destination")]
    # Searches without a route match none, so they are spread over all buckets.
    bucket = F.when(route[0].isNull() | route[1].isNull(), _bucket([F.col(n) for n in names], buckets))
    searches = _materialise(searches.withColumn(BUCKET, bucket.otherwise(_bucket(route, buckets))))
    search_buckets = _buckets_of(searches)

    if old_flags is not None and not routes.isEmpty():
        old_flags = _in_buckets(old_flags, _buckets_of(routes))
        if OPEN in partitions:
            old_flags = old_flags.where(F.col(OPEN) == 1)
        fresh = routes.select("o", "d").withColumn("__new", F.lit(True))
        on_new_route = lambda rows: (trim_spaces(rows["Origin"]) == fresh["o"]) & (trim_spaces(rows["Destination"]) == fresh["d"])
        touched = old_flags.where(F.col(FLAG) == 0)
        affected = _buckets_of(touched.join(fresh, on_new_route(touched), "left_semi"))
        if affected:
            rows = _in_buckets(old_flags, affected)
            turned = F.when(F.col("__new").isNotNull(), F.lit(1)).otherwise(F.col(FLAG)).cast("int")
            updated = rows.join(fresh, on_new_route(rows), "left").select(*stored, turned.alias(FLAG), *partitions)
            _overwrite_buckets(_materialise(updated), flags_path, partitions)

    if search_buckets:
        # Only the buckets the new searches fall in are read: a search and the
        # routes it can match share a bucket. The table is listed anew, since
        # updates have replaced files.
        searches = _anti(searches, _in_buckets(_read(spark, flags_path), search_buckets), names)
        old_known = _in_buckets(old_routes, search_buckets)
        known = routes if old_known is None else old_known.select("o", "d", BUCKET).unionByName(routes)
        hit = known.select("o", "d").distinct().withColumn("__hit", F.lit(True))
        inserts = searches.join(
            hit, (trim_spaces(searches["Origin"]) == hit["o"]) & (trim_spaces(searches["Destination"]) == hit["d"]), "left"
        ).select(*stored, flag(F.col("__hit").isNotNull()).alias(FLAG), flag(F.col("__hit").isNull()).alias(OPEN), BUCKET)
        inserts = inserts.select(*stored, FLAG, *partitions)
        _by_bucket(inserts).write.mode("append").partitionBy(*partitions).parquet(flags_path)
    if not routes.isEmpty():
        _by_bucket(routes).write.mode("append").partitionBy(BUCKET).parquet(routes_path)


def flagged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flagged-search table kept by :func:`merge_flags`."""
    flags = _read(spark, f"{table_dir}/flags")
    if flags is None:
        schema = SEARCHES.struct().add(FLAG, "int")
        return spark.createDataFrame([], schema)
    return flags.select(*SEARCHES.names, F.col(FLAG).cast("int"))


# --- booking-leg state ----------------------------------------------------------

LEG_KEYS = ["rloc", "brd_port", "off_port"]


def merge_legs(
    spark: SparkSession,
    new_rows: DataFrame,
    row_columns: Sequence[str],
    state_dir: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge valid booking rows into the per-leg state table.

    A leg is (rloc as stored, brd_port trimmed, off_port trimmed). The
    distinct rows ever merged are kept in ``state_dir/rows`` (new ones are
    appended, rows already there are skipped), and the legs of every bucket
    the input touches are recomputed from those rows into ``state_dir/legs``.
    Re-applying a file or a copy of it therefore changes nothing, a rerun
    after a failure between the two writes repairs the legs, and the result
    does not depend on the order in which files are merged.
    """
    rows_path, legs_path = f"{state_dir}/rows", f"{state_dir}/legs"
    cols = list(row_columns)
    distinct = new_rows.where(F.col("rloc").isNotNull()).select(*cols).distinct()
    leg_cols = [F.col("rloc"), trim_spaces("brd_port"), trim_spaces("off_port")]
    distinct = _materialise(distinct.withColumn(BUCKET, _bucket(leg_cols, buckets)))
    if distinct.isEmpty():
        return
    touched = _buckets_of(distinct)
    fresh = _materialise(_anti(distinct, _in_buckets(_read(spark, rows_path), touched), cols))
    if not fresh.isEmpty():
        _by_bucket(fresh).write.mode("append").partitionBy(BUCKET).parquet(rows_path)

    rows = _in_buckets(spark.read.parquet(rows_path), touched)
    legs = rows.groupBy(
        "rloc", trim_spaces("brd_port").alias("brd_port"), trim_spaces("off_port").alias("off_port"), BUCKET
    ).agg(
        F.coalesce(F.sum("pax"), F.lit(0)).cast("long").alias("net_pax"),
        F.min("act_date").alias("first_activity"),
        F.max("act_date").alias("last_activity"),
    )
    legs = legs.withColumn("status", F.when(F.col("net_pax") <= 0, F.lit("cancelled")).otherwise(F.lit("active")))
    legs = _materialise(legs.select(*LEG_KEYS, "net_pax", "first_activity", "last_activity", "status", BUCKET))
    _overwrite_buckets(legs, legs_path)


def leg_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The per-leg state table kept by :func:`merge_legs`."""
    legs = _read(spark, f"{state_dir}/legs")
    schema = (
        "rloc string, brd_port string, off_port string, net_pax long, "
        "first_activity timestamp, last_activity timestamp, status string"
    )
    if legs is None:
        return spark.createDataFrame([], schema)
    return legs.select("rloc", "brd_port", "off_port", "net_pax", "first_activity", "last_activity", "status")
