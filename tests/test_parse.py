"""The permissive reader: what is valid, what is corrupt, and typed values."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.schemas import BOOKINGS, SEARCHES, SEARCHES_UNIFORM
from tarmac.sources.parse import parse_data_lines
from tests.fixtures import header, line, line_table


def parse_one(spark, layout, text):
    lines = line_table(spark, {"f.dat": [header(layout), text]})
    rows = parse_data_lines(lines, layout).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "pax, valid, value",
    [
        ("5", True, 5),
        ("+05", True, 5),
        ("-1", True, -1),
        ("", True, None),
        ("x", False, None),
        ("1.0", False, None),
        (" 2", False, None),
        ("2 ", False, None),
        ("2147483647", True, 2147483647),
        ("2147483648", False, None),
        ("+1-2", False, None),
    ],
)
def test_integer_fields(spark, pax, valid, value):
    row = parse_one(spark, BOOKINGS, line(BOOKINGS, pax=pax, year="2013"))
    assert row["is_valid"] is valid
    if valid:
        assert row["pax"] == value


@pytest.mark.parametrize(
    "text, valid, value",
    [
        ("2013-01-02 03:04:05", True, dt.datetime(2013, 1, 2, 3, 4, 5)),
        ("2013-01-02", True, dt.datetime(2013, 1, 2)),
        ("  2013-01-02 03:04:05 ", True, dt.datetime(2013, 1, 2, 3, 4, 5)),
        ("2013-02-30", False, None),
        ("02/01/2013", False, None),
        ("2013/01/02 03:04:05", False, None),
        ("N/A", False, None),
        ("2013-01-02 24:00:00", False, None),
    ],
)
def test_timestamp_fields(spark, text, valid, value):
    row = parse_one(spark, BOOKINGS, line(BOOKINGS, act_date=text))
    assert row["is_valid"] is valid
    if valid:
        assert row["act_date"] == value


@pytest.mark.parametrize(
    "text, valid",
    [("10:11:12", True), ("23:59:59", True), ("24:00:00", False), ("10h11", False), ("--", False), ("", True)],
)
def test_time_of_day(spark, text, valid):
    row = parse_one(spark, SEARCHES, line(SEARCHES, Date="2013-01-01", Time=text))
    assert row["is_valid"] is valid
    if valid and text:
        assert row["Time"] == text


def test_field_count_and_strings_kept(spark):
    ok = parse_one(spark, BOOKINGS, line(BOOKINGS, dep_port="\tAAA  ", arr_port="bbb"))
    assert ok["is_valid"] and ok["dep_port"] == "\tAAA  " and ok["arr_port"] == "bbb"
    assert ok["field_count"] == 38 and ok["source"] is None
    for damage, count in [("short", 37), ("long", 39), ("comma", 1)]:
        bad = parse_one(spark, BOOKINGS, line(BOOKINGS, damage, rloc="R"))
        assert not bad["is_valid"] and bad["field_count"] == count


def test_segment_six_layouts(spark):
    text = line(SEARCHES, Date="2013-01-01", Seg6Arrival="DDD", Seg6Date="2013-02-03")
    assert parse_one(spark, SEARCHES, text)["is_valid"] is False
    uniform = parse_one(spark, SEARCHES_UNIFORM, text)
    assert uniform["is_valid"] is True
    assert uniform["Seg6Arrival"] == "DDD" and uniform["Seg6Date"] == dt.datetime(2013, 2, 3)


def test_headers_and_blank_lines_are_not_data(spark):
    files = {"a.dat": [header(BOOKINGS), "", "   ", header(BOOKINGS), line(BOOKINGS, rloc="R1")]}
    rows = parse_data_lines(line_table(spark, files), BOOKINGS).collect()
    # the blank and all-space lines vanish; the repeated header is corrupt
    assert sorted((r["line_no"], r["is_valid"]) for r in rows) == [(4, False), (5, True)]


def test_validity_does_not_depend_on_projection(spark):
    files = {"a.dat": [header(BOOKINGS), line(BOOKINGS, dep_port="A", pax="x"), line(BOOKINGS, dep_port="B")]}
    parsed = parse_data_lines(line_table(spark, files), BOOKINGS)
    narrow = parsed.where("is_valid").select("dep_port").collect()
    assert [r["dep_port"] for r in narrow] == ["B"]


def test_raw_text_reader_keeps_repeated_headers(spark, tmp_path):
    from tarmac.sources.lines import read_landed_text
    from tests.fixtures import write_landing

    files = {"a.dat": [header(BOOKINGS), line(BOOKINGS, rloc="R1"), header(BOOKINGS), "", "   ", line(BOOKINGS, rloc="R2")]}
    folder = write_landing(str(tmp_path), "bookings", files)
    parsed = parse_data_lines(read_landed_text(spark, folder), BOOKINGS).collect()
    assert sorted((r["rloc"], r["is_valid"]) for r in parsed if r["is_valid"]) == [("R1", True), ("R2", True)]
    assert sum(1 for r in parsed if not r["is_valid"]) == 1
