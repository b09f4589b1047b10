"""Re-delivered files: identical line sequences, earliest file is the original."""

from __future__ import annotations

import datetime as dt

from tarmac.plans.feeds import redelivered_files
from tarmac.schemas import LINE_SCHEMA
from tests.fixtures import booking_lines


def _rows(name, lines, stamp):
    return [(name, i + 1, text, stamp) for i, text in enumerate(lines)]


def test_redelivered_files(spark, tmp_path):
    # made-up booking files
    content = booking_lines()
    shuffled = [content[0]] + list(reversed(content[1:]))
    day1, day2 = dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 5)
    rows = (
        _rows("bookings/a.dat", content, day1)
        + _rows("bookings/b.dat", content, day1)  # same instant, larger name: a copy of a.dat
        + _rows("bookings/a_resend.dat", content, day2)  # later copy of a.dat
        + _rows("bookings/c.dat", shuffled, day2)  # same lines, other order: not a copy
        + _rows("bookings/d.dat", content[:-1], day2)  # a prefix: not a copy
    )
    source = tmp_path / "tables"
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(str(source / "booking_lines.parquet"))
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(str(source / "search_lines.parquet"))
    got = sorted(tuple(r) for r in redelivered_files(spark, str(source)).collect())
    n = len(content)
    assert got == [
        ("bookings", "bookings/a_resend.dat", "bookings/a.dat", n),
        ("bookings", "bookings/b.dat", "bookings/a.dat", n),
    ]
