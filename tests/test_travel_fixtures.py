"""The travel pipelines on small hand-made files read as raw landed text."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tarmac.operators.quality import audit, surplus_duplicates, valid_rows
from tarmac.plans import travel
from tarmac.schemas import BOOKINGS, SEARCHES
from tarmac.sources.lines import read_landed_text
from tarmac.sources.parse import parse_data_lines
from tests.fixtures import booking_lines, line_table, search_lines, write_landing


@pytest.fixture(scope="module")
def landing():
    root = tempfile.mkdtemp(prefix="tarmac-landing-")
    write_landing(root, "bookings", {"b1.dat": booking_lines()})
    write_landing(root, "searches", {"s1.dat": search_lines()})
    return root


def _bookings(spark, landing):
    return parse_data_lines(read_landed_text(spark, os.path.join(landing, "bookings")), BOOKINGS)


def _searches(spark, landing):
    return parse_data_lines(read_landed_text(spark, os.path.join(landing, "searches")), SEARCHES)


def test_booking_audit(spark, landing):
    row = audit(_bookings(spark, landing), BOOKINGS.names).collect()[0]
    assert (row.total_rows, row.duplicate_rows, row.distinct_rows, row.corrupt_rows) == (15, 2, 9, 4)


def test_search_audit(spark, landing):
    row = audit(_searches(spark, landing), SEARCHES.names).collect()[0]
    assert (row.total_rows, row.duplicate_rows, row.distinct_rows, row.corrupt_rows) == (11, 1, 8, 2)


def test_header_only_audit_gives_zeros(spark):
    lines = line_table(spark, {"empty.dat": booking_lines([])})
    row = audit(parse_data_lines(lines, BOOKINGS), BOOKINGS.names).collect()[0]
    assert tuple(row) == (0, 0, 0, 0)


def test_top_airports_keep_ties_spellings_and_nulls(spark, landing):
    rows = valid_rows(_bookings(spark, landing), BOOKINGS.names).distinct().where(F.col("year") == 2013)
    ranked = travel._top_airports(rows, "arr_port", "arr_city", 10, ())
    key = lambda r: tuple((x is None, x) for x in r)
    got = sorted((tuple(r) for r in ranked.collect()), key=key)
    expected = [
        ("BBB", "CB", 6, 1),
        ("BBB", "CX", 6, 1),
        ("BBB  ", "CB", 3, 2),
        ("DDD", "CD", 6, 1),
        ("EEE", "CE", None, 4),
        (None, None, 1, 3),
    ]
    assert got == sorted(expected, key=key)


def test_routes_ignore_corrupt_bookings(spark, landing):
    routes = valid_rows(_bookings(spark, landing), ["dep_port", "arr_port"]).distinct()
    assert routes.count() == 8
    trimmed = routes.select(F.trim("dep_port"), F.trim("arr_port")).distinct()
    assert trimmed.count() == 7


def test_surplus_duplicates_match_except_all(spark):
    files = {"a.dat": booking_lines(), "b.dat": booking_lines()[:4]}
    parsed = parse_data_lines(line_table(spark, files), BOOKINGS)
    surplus = surplus_duplicates(parsed, BOOKINGS.names)
    valid = valid_rows(parsed, BOOKINGS.names)
    brute = valid.exceptAll(valid.distinct())
    assert surplus.count() == brute.count()
    assert surplus.exceptAll(brute).count() == 0 and brute.exceptAll(surplus).count() == 0
    dup = audit(parsed, BOOKINGS.names).collect()[0].duplicate_rows
    assert surplus.count() == dup


def test_export_round_trip(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tarmac-export-"), "flagged")
    back = travel.export_flagged_searches(spark, small_dir, out)
    flagged = travel.flag_booked_searches(spark, small_dir)
    assert back.dtypes == flagged.dtypes
    assert back.count() == flagged.count()
    trimmed = [F.trim(c).alias(c) if t == "string" else F.col(c) for c, t in flagged.dtypes]
    assert flagged.select(*trimmed).exceptAll(back.select(*trimmed)).count() == 0
    # a second run replaces the folder instead of adding to it
    assert travel.export_flagged_searches(spark, small_dir, out).count() == flagged.count()


def test_ingest_is_rerunnable(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tarmac-ingest-")
    first = travel.ingest_bookings(spark, small_dir, out).count()
    again = travel.ingest_bookings(spark, small_dir, out)
    assert again.count() == first
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    audit_row = travel.audit_bookings(spark, small_dir).collect()[0]
    assert quarantine.count() == audit_row.corrupt_rows
    assert first == audit_row.total_rows - audit_row.corrupt_rows
