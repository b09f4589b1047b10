"""Streams over a landing folder: a stop and restart neither loses nor repeats input."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from tarmac.operators.quality import audit
from tarmac.schemas import BOOKINGS, LINE_SCHEMA, SEARCHES
from tarmac.sources.parse import parse_data_lines
from tarmac.streaming import jobs
from tarmac.streaming.conversion import first_bookings
from tests.conftest import assert_same_rows, rows_of
from tests.fixtures import booking_lines, header, line


def _land(spark, landing, name, lines, day):
    stamp = dt.datetime(2015, 1, day)
    rows = [(name, i + 1, text, stamp) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(landing, f"d{day}"))
    return rows


def _run(started):
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()
        assert query.exception() is None


def test_ingest_and_audit_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing = os.path.join(root, "landing")
    first = booking_lines()
    # the second file repeats two data lines of the first and adds a new one
    second = [header(BOOKINGS), first[1], first[4], line(BOOKINGS, rloc="R99", dep_port="ZZZ", pax="3", year="2013")]
    all_rows = _land(spark, landing, "b1.dat", first, 1)
    ingest_out, audit_out = os.path.join(root, "tables"), os.path.join(root, "audit")
    starts = [
        lambda: jobs.start_ingest(spark, landing, ingest_out, os.path.join(root, "ck1"), BOOKINGS, 1),
        lambda: jobs.start_audit(spark, landing, audit_out, os.path.join(root, "ck2"), BOOKINGS, 1),
    ]
    for start in starts:
        _run(start())
    all_rows += _land(spark, landing, "b2.dat", second, 2)
    for start in starts:
        _run(start())
    # a third start with nothing new changes nothing
    for start in starts:
        _run(start())

    lines = spark.createDataFrame(all_rows, LINE_SCHEMA)
    parsed = parse_data_lines(lines, BOOKINGS)
    expected_ingest = rows_of(parsed.where("is_valid").select(*BOOKINGS.names, "src_file", "line_no", "landed_at"))
    assert_same_rows(rows_of(jobs.ingested(spark, ingest_out, BOOKINGS)), expected_ingest)
    assert_same_rows(rows_of(jobs.audit_so_far(spark, audit_out)), rows_of(audit(parsed, BOOKINGS.names)))


def test_dedup_emits_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing = os.path.join(root, "landing")
    a = line(SEARCHES, Date="2013-01-01", Time="10:00:00", Origin="AAA", Destination="BBB")
    b = line(SEARCHES, Date="2013-01-01", Time="11:00:00", Origin="AAA", Destination="CCC")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    _land(spark, landing, "s1.dat", [header(SEARCHES), a, a, b], 1)
    _run(jobs.start_dedup(spark, landing, out, ck, SEARCHES, 1))
    _land(spark, landing, "s2.dat", [header(SEARCHES), b, a], 2)
    _run(jobs.start_dedup(spark, landing, out, ck, SEARCHES, 1))
    got = spark.read.schema(SEARCHES.struct()).parquet(out)
    assert got.count() == 2
    assert sorted(r.Destination for r in got.collect()) == ["BBB", "CCC"]


def test_running_audit_never_counts_more_distinct_than_valid_rows(spark, tmp_path):
    counts = {"lines": [("a", 4, 3, 1)], "distinct": [("a", 2), ("b", 5)]}
    schemas = {"lines": f"{jobs.FILE} string, total long, valid long, corrupt long", "distinct": f"{jobs.FILE} string, new_distinct long"}
    for name, rows in counts.items():
        spark.createDataFrame(rows, schemas[name]).write.parquet(jobs.batch_path(f"{tmp_path}/{name}", 0))
    # The lines of file b are not counted yet, so neither are its distinct rows.
    assert rows_of(jobs.audit_so_far(spark, str(tmp_path))) == [(4, 1, 2, 1)]


def test_rows_seen_before_are_kept_in_rocksdb(spark, tmp_path):
    landing, before = str(tmp_path / "landing"), spark.conf.get(jobs.STATE_STORE, None)
    _land(spark, landing, "s1.dat", [header(SEARCHES), line(SEARCHES, Date="2013-01-01", Origin="AAA")], 1)
    query = jobs.start_dedup(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    _run(query)
    assert "rocksdbBytesCopied" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get(jobs.STATE_STORE, None) == before


def test_state_has_no_more_partitions_than_there_are_cores(spark, tmp_path):
    landing, before = str(tmp_path / "landing"), spark.conf.get(jobs.PARTITIONS)
    cores = spark.sparkContext.defaultParallelism
    _land(spark, landing, "s1.dat", [header(SEARCHES), line(SEARCHES, Date="2013-01-01", Origin="AAA")], 1)
    spark.conf.set(jobs.PARTITIONS, str(cores + 5))
    try:
        query = jobs.start_dedup(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert spark.conf.get(jobs.PARTITIONS) == str(cores + 5)
    finally:
        spark.conf.set(jobs.PARTITIONS, before)
    _run(query)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == cores


def test_searches_are_joined_with_bookings_that_land_before_or_after(spark, tmp_path):
    root = str(tmp_path)
    search = lambda day, **fields: line(SEARCHES, Date=day, Time="10:00:00", **{"OfficeID": "o1", "Origin": "AAA ", "Destination": "BBB", **fields})
    booking = lambda day, rloc, **fields: line(
        BOOKINGS, act_date=day, rloc=rloc, **{"pax": "1", "pos_oid": "o1", "dep_port": "AAA", "arr_port": " BBB", **fields}
    )

    def land(step, searches, bookings, stamp):
        for folder, lines, layout in (("searches", searches, SEARCHES), ("bookings", bookings, BOOKINGS)):
            rows = [(f"{folder}{step}", i + 1, text, stamp) for i, text in enumerate([header(layout), *lines])]
            spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{folder}")
        _run(jobs.start_search_conversion(spark, f"{root}/searches", f"{root}/bookings", f"{root}/out", f"{root}/checkpoint"))
        return {(r.OfficeID, r.searched_at.day, str(r.booked_on), r.rloc) for r in jobs.conversions_so_far(spark, f"{root}/out").collect()}

    first = [search("2013-01-05"), search("2013-01-05"), search("2013-01-20"), search("2013-01-06", OfficeID="o2"), search("2013-01-07", Origin="CCC")]
    assert land(1, first, [booking("2013-01-10", "R2"), booking("2013-01-04", "R0"), booking("2013-01-10", "R3", pax="-1")], dt.datetime(2013, 2, 1)) == {
        ("o1", 5, "2013-01-10", "R2")
    }
    # An earlier booking and a smaller locator land later, as does a booking of the other search.
    later = [booking("2013-01-07", ""), booking("2013-01-07", "R9"), booking("2013-02-19 23:00:00", "R8"), booking("2013-02-20", "R7")]
    found = {("o1", 5, "2013-01-07", "R9"), ("o1", 20, "2013-02-19", "R8")}
    assert land(2, [], later, dt.datetime(2013, 5, 1)) == found
    # More than 120 days after the searches landed, nothing changes them.
    assert land(3, [search("2013-06-01")], [booking("2013-01-05", "R1")], dt.datetime(2013, 6, 20)) == found


def test_first_bookings_are_those_of_all_pairs_without_pairing_them(spark):
    # Searches and bookings of two routes, made up for the test.
    dice, start = random.Random(5), dt.datetime(2013, 1, 1)
    moment = lambda days: start + dt.timedelta(days=dice.randrange(days), hours=dice.randrange(2))
    rows = []
    for n in range(600):
        day, route = moment(90), dice.choice(["BBB", "CCC"])
        searched = day if n % 2 else None
        rows.append(("o1", "AAA", route, moment(60), searched, None if n % 2 else dice.choice([None, "R1", "R2", "R3"]), (day - dt.datetime(1970, 1, 1)).days, True))
    schema = "OfficeID string, origin string, destination string, landed_at timestamp, searched_at timestamp, rloc string, day int, fresh boolean"
    table = spark.createDataFrame(rows, schema)
    expected = {}
    for _, _, route, landed, searched, _, day, _ in rows:
        fits = [
            (b[6], b[5] is None, b[5] or "")
            for b in rows
            if searched and not b[4] and b[2] == route and 0 <= b[6] - day <= 3 and abs(b[3] - landed) <= dt.timedelta(days=7)
        ]
        if fits:
            expected[route, searched] = min([*fits, expected.get((route, searched), min(fits))])
    found = first_bookings(table, 3, 7)
    got = {(r.destination, r.searched_at): ((r.booked_on - dt.date(1970, 1, 1)).days, r.rloc is None, r.rloc or "") for r in jobs._earliest_booking(found).collect()}
    assert got == expected and len(got) > 100
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_lines_that_can_no_longer_match_are_forgotten(spark):
    lines = [(dt.datetime(2013, 1, 1), None), (dt.datetime(2013, 1, 20), None), (dt.datetime(2013, 3, 1), None), (dt.datetime(2013, 2, 1), dt.datetime(2013, 2, 1))]
    kept = spark.createDataFrame(lines, "landed_at timestamp, searched_at timestamp")
    days = lambda df: sorted(r.landed_at.strftime("%m-%d") for r in df.collect())
    # Searches have landed up to February only, so bookings from 20 days before that are still wanted.
    assert days(jobs._can_still_match(kept, 20, "0 seconds")) == ["01-20", "02-01", "03-01"]
    assert len(days(jobs._can_still_match(kept, 20, "15 days"))) == 4
    assert len(days(jobs._can_still_match(kept.where("searched_at is null"), 1, "0 seconds"))) == 3


def test_silent_offices_are_reported_before_and_after_they_return(spark, tmp_path):
    root = str(tmp_path)

    def land(step, day, offices, watch=True):
        stamp = dt.datetime(2013, 1, 1) + dt.timedelta(days=day)
        texts = [header(SEARCHES), *(line(SEARCHES, Date="2013-01-01", Time="10:00:00", OfficeID=o) for o in offices), "corrupt"]
        rows = [(f"s{step}", i + 1, text, stamp) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        if watch:
            _run(jobs.start_silence_watch(spark, f"{root}/landing", f"{root}/state", f"{root}/checkpoint"))
        since = lambda t: None if t is None else (t - dt.datetime(2013, 1, 1)).days
        return {(r.OfficeID, since(r.silent_since), since(r.resumed_at)) for r in jobs.silences_so_far(spark, f"{root}/state").collect()}

    assert land(1, 0, ["a", "b", "b", ""]) == set()
    assert land(2, 30, ["b"]) == set()
    assert land(3, 31, []) == {("a", 0, None)}
    land(4, 40, ["a"], watch=False)
    assert land(5, 90, ["b"]) == {("a", 0, 40), ("a", 40, None), ("b", 30, 90)}
