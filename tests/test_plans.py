"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

import pytest

from tarmac.plans import bookings, routes, searches, travel


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        travel.audit_bookings,
        travel.top_arrival_airports,
        travel.flag_booked_searches,
        bookings.monthly_arrival_pax,
        searches.search_volume_by_route,
        routes.look_to_book_by_route,
    ],
)
def test_no_python_in_plans(spark, small_dir, fn):
    plan = plan_of(fn(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_audit_reads_each_line_once(spark, small_dir):
    plan = plan_of(travel.audit_bookings(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Generate inline") == 1


def test_codes_of_each_feed_are_read_in_one_pass(spark, small_dir):
    plan = plan_of(routes.unknown_airport_codes(spark, small_dir))
    # Bookings and searches once each, and the airport list for either.
    assert plan.count("FileScan parquet") == 4


def test_only_wanted_and_typed_fields_are_parsed(spark, small_dir):
    plan = plan_of(bookings.booked_routes_trimmed(spark, small_dir))
    assert "carrier" not in plan


def test_scan_reads_only_needed_columns_and_pushes_header_filter(spark, small_dir):
    plan = plan_of(travel.top_arrival_airports(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "src_file" not in scan and "landed_at" not in scan
    assert "line_no" in scan and "PushedFilters: [Or(IsNull(line_no),GreaterThan(line_no,1))]" in scan


def test_ranking_limits_each_partition(spark, small_dir):
    plan = plan_of(travel.top_arrival_airports(spark, small_dir))
    assert "WindowGroupLimit" in plan
    # passengers are summed per airport before any window sees them
    assert plan.index("Window [dense_rank") < plan.index("HashAggregate")


def test_small_route_side_is_broadcast_when_it_runs(spark, small_dir):
    df = travel.flag_booked_searches_unique(spark, small_dir)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_validity_filter_stays_above_the_parse(spark, small_dir):
    plan = plan_of(travel.clean_searches(spark, small_dir))
    filter_line = [line for line in plan.splitlines() if "Filter" in line and "is_valid" in line]
    assert filter_line and all("split(" not in line for line in filter_line)


def test_flags_do_not_depend_on_the_join_that_spark_picks(spark, small_dir):
    from tests.conftest import assert_same_rows, rows_of

    small = rows_of(travel.flag_booked_searches_unique(spark, small_dir))
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for limit in limits:
        spark.conf.set(limit, "-1")
    try:
        df = travel.flag_booked_searches_unique(spark, small_dir)
        large = rows_of(df)
        assert "BroadcastHashJoin" not in plan_of(df)
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    assert_same_rows(large, small)


def test_audit_moves_digests_and_not_whole_rows(spark, small_dir):
    plan = plan_of(travel.audit_searches(spark, small_dir))
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and all("__row" in line and "Origin" not in line for line in moved)
