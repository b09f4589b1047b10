"""Office sessions cut per office-day are stitched across midnight."""

from __future__ import annotations

import datetime as dt

from tarmac.plans.searches import office_search_sessions
from tarmac.schemas import LINE_SCHEMA, SEARCHES
from tests.fixtures import header, line


def test_sessions_cross_midnight(spark, tmp_path):
    # made-up searches of two offices; O1's first session spans midnight
    moments = [
        ("O1", "2013-01-01", "23:40:00"),
        ("O1", "2013-01-01", "23:55:00"),
        ("O1", "2013-01-02", "00:20:00"),
        ("O1", "2013-01-02", "00:51:00"),
        ("O1", "2013-01-02", "00:51:00"),
        ("O2", "2013-01-02", "00:20:00"),
    ]
    texts = [header(SEARCHES)] + [
        line(SEARCHES, Date=d, Time=t, OfficeID=o, TxnCode=f"T{i}") for i, (o, d, t) in enumerate(moments)
    ]
    stamp = dt.datetime(2013, 1, 3)
    rows = [("s.dat", i + 1, text, stamp) for i, text in enumerate(texts)]
    source = tmp_path / "tables"
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(str(source / "search_lines.parquet"))
    got = sorted(tuple(r) for r in office_search_sessions(spark, str(source)).collect())
    assert got == [
        ("O1", dt.datetime(2013, 1, 1, 23, 40), dt.datetime(2013, 1, 2, 0, 20), 3),
        ("O1", dt.datetime(2013, 1, 2, 0, 51), dt.datetime(2013, 1, 2, 0, 51), 2),
        ("O2", dt.datetime(2013, 1, 2, 0, 20), dt.datetime(2013, 1, 2, 0, 20), 1),
    ]
