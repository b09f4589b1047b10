"""Incremental merges: batch by batch equals the full recomputation, and
re-applying input changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tarmac.operators.quality import valid_rows
from tarmac.plans.common import clean_searches_of, raw_booked_routes
from tarmac.plans.travel import flag_booked_searches_unique
from tarmac.sources.lines import read_booking_lines, read_search_lines
from tarmac.streaming import incremental, merge
from tarmac.streaming.merge import merge_flags
from tests.conftest import assert_same_rows, rows_of


def test_flag_refresh_equals_full_flags_and_is_rerunnable(spark, small_dir):
    state = tempfile.mkdtemp(prefix="tarmac-flags-")
    s_lines, b_lines = read_search_lines(spark, small_dir), read_booking_lines(spark, small_dir)
    table = incremental.refresh_flags(spark, s_lines, b_lines, state, unit="month")
    expected = rows_of(flag_booked_searches_unique(spark, small_dir))
    assert_same_rows(rows_of(table), expected)
    # the ledger skips merged files; forcing the same input through the merge changes nothing either
    again = incremental.refresh_flags(spark, s_lines, b_lines, state, unit="month")
    assert_same_rows(rows_of(again), expected)
    merge_flags(spark, clean_searches_of(spark, small_dir), raw_booked_routes(spark, small_dir), state)
    assert_same_rows(rows_of(incremental.flagged_table(spark, state)), expected)


def test_a_batch_reads_only_its_landing_range(spark, mid_dir):
    lines = read_booking_lines(spark, mid_dir).withColumn("__batch", incremental._batch_key("year"))
    batches = incremental._batches(lines)
    parts = [incremental._batch(lines, *b) for b in batches]
    assert len(batches) > 1 and sum(p.count() for p in parts) == lines.count()
    plan = parts[0]._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in plan


def test_stored_rows_are_recognised_by_a_digest(spark):
    columns = "a string, b string, n int, t timestamp"
    old = spark.sql("select * from values ('x', null, 1, timestamp'2013-01-01 00:00:00'), (null, 'x', 1, null) as r(a, b, n, t)")
    new = spark.createDataFrame([("x", None, 1, None), (None, "x", 1, None), ("", "x", 1, None), (None, "x", 11, None)], columns)
    fresh = merge._anti(new, old, new.columns)
    assert_same_rows(rows_of(fresh), [("x", None, 1, None), ("", "x", 1, None), (None, "x", 11, None)])
    # Of the stored rows the join gets nothing but their digests.
    assert "<=>" not in fresh._jdf.queryExecution().optimizedPlan().toString()


def test_new_searches_are_kept_once_before_they_are_stored(spark, small_dir, tmp_path, monkeypatch):
    kept, keep = [], merge._materialise
    monkeypatch.setattr(merge, "_materialise", lambda df: kept.append(df.columns) or keep(df))
    searches, routes = clean_searches_of(spark, small_dir), raw_booked_routes(spark, small_dir)
    merge_flags(spark, searches, routes.limit(0), str(tmp_path))
    assert sum("OfficeID" in columns for columns in kept) == 1
    # Routes that come later turn the flags of stored searches, and known searches aren't stored again.
    merge_flags(spark, searches, routes, str(tmp_path))
    assert_same_rows(rows_of(incremental.flagged_table(spark, str(tmp_path))), rows_of(flag_booked_searches_unique(spark, small_dir)))


def test_stored_searches_are_told_apart_without_their_fields(spark, small_dir, tmp_path):
    searches, routes = clean_searches_of(spark, small_dir), raw_booked_routes(spark, small_dir)
    table, older = f"{tmp_path}/new", f"{tmp_path}/older"
    merge_flags(spark, searches, routes, table)
    stored = spark.read.parquet(f"{table}/flags")
    plan = merge._anti(stored, stored, merge.SEARCHES.names)._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" not in plan
    # A table without digests is merged into as well.
    stored.drop(merge.ROW).write.partitionBy(merge.BUCKET).parquet(f"{older}/flags")
    merge_flags(spark, searches, routes, older)
    assert_same_rows(rows_of(incremental.flagged_table(spark, older)), rows_of(incremental.flagged_table(spark, table)))


def test_searches_stored_with_a_flag_are_never_written_again(spark, small_dir, tmp_path):
    searches, routes = clean_searches_of(spark, small_dir), raw_booked_routes(spark, small_dir)
    known = routes.where(F.trim("dep_port") < "M")
    merge_flags(spark, searches, known, str(tmp_path))
    stored = lambda opened: {f for f in spark.read.parquet(f"{tmp_path}/flags").inputFiles() if f"{merge.OPEN}={opened}/" in f}
    before = stored(0), stored(1)
    merge_flags(spark, searches, routes, str(tmp_path))
    assert before[0] and before[0] == stored(0)
    assert before[1] - stored(1)
    assert_same_rows(rows_of(incremental.flagged_table(spark, str(tmp_path))), rows_of(flag_booked_searches_unique(spark, small_dir)))
