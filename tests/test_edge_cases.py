"""Cases that once lost rows, gave wrong values or hid a fault. All rows are made up."""

from __future__ import annotations

import os

import pytest

from tarmac.operators.graph import connected_components
from tarmac.operators.quality import surplus_duplicates
from tarmac.plans import bookings
from tarmac.schemas import BOOKINGS
from tarmac.sinks.files import read_if_there
from tarmac.sources.lines import read_landed_text
from tarmac.sources.parse import parse_data_lines
from tarmac.streaming.incremental import flagged_table
from tests.fixtures import header, line, write_landing


def stored(spark, folder, rows):
    """A folder with a booking line table of the given data lines."""
    lines = [("bookings/a.dat", k, text) for k, text in enumerate([header(BOOKINGS), *rows], 1)]
    df = spark.createDataFrame(lines, "src_file string, line_no int, line string")
    df.selectExpr("*", "timestamp'2013-06-01' as landed_at").write.parquet(os.path.join(folder, "booking_lines.parquet"))
    return str(folder)


def test_a_line_with_the_readers_own_separator_comes_back_whole(spark, tmp_path):
    folder = write_landing(str(tmp_path), "bookings", {"a.dat": ["h", "c\x01d^e", "plain", "\x01e"]})
    assert sorted(r.line for r in read_landed_text(spark, folder).collect()) == ["\x01e", "c\x01d^e", "plain"]


def test_surplus_copies_of_raw_text_lines(spark, tmp_path):
    same, other = line(BOOKINGS, rloc="R1"), line(BOOKINGS, rloc="R2")
    folder = write_landing(str(tmp_path), "bookings", {"a.dat": [header(BOOKINGS), same, same, same, other]})
    surplus = surplus_duplicates(parse_data_lines(read_landed_text(spark, folder), BOOKINGS), BOOKINGS.names)
    assert [r.rloc for r in surplus.collect()] == ["R1", "R1"]


def test_a_very_frequent_row_keeps_all_its_copies(spark):
    parsed = spark.range(25_001).selectExpr("'a' as x", "'b' as y", "true as is_valid")
    assert surplus_duplicates(parsed, ["x", "y"]).count() == 25_000


def test_the_month_before_january_is_december_whatever_lies_between(spark, tmp_path):
    rows = [line(BOOKINGS, arr_port="AAA", pax=p, year=y, month=m) for p, y, m in ((5, 2012, 12), (1, 2013, 0), (7, 2013, 1))]
    found = {(r.year, r.month): r.prev_pax for r in bookings.monthly_pax_change(spark, stored(spark, tmp_path, rows)).collect()}
    assert found[2013, 1] == 5


def test_the_lowest_integer_can_be_cancelled(spark, tmp_path):
    rows = [line(BOOKINGS, dep_port="AAA", arr_port="BBB", pax=-(2**31))]
    found = bookings.cancellation_rate_by_route(spark, stored(spark, tmp_path, rows)).collect()
    assert found[0].cancelled_pax == 2**31


def test_an_integer_ends_where_the_text_ends(spark):
    from pyspark.sql import functions as F

    from tarmac.functions.columns import int_value

    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in df.select(int_value(F.col("t"))).collect()] == [12, None, None]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id as src", "id + 1 as dst")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_a_table_that_cannot_be_read_is_an_error(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "none")) is None
    broken = tmp_path / "flags"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        flagged_table(spark, str(tmp_path))
