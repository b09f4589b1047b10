"""Level shifts, recommendations, onward flights and repaired lines against brute force and planted rows.

All lines, offices and searches are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import demand, feeds
from tarmac.plans.common import clean_searches_of, parsed_bookings, parsed_searches
from tarmac.schemas import BOOKINGS, INT, SEARCHES, TIME, TIMESTAMP
from tests.conftest import data_dir
from tests.fixtures import header, line, line_table


def cost_of(values, begins):
    noise = np.mean(np.diff(values) ** 2) / 2
    runs = [values[a:b] for a, b in zip(begins, [*begins[1:], len(values)])]
    return sum(((run - run.mean()) ** 2).sum() + 3 * log(len(values)) * noise for run in runs)


def test_runs_cost_no_more_than_any_other_cut():
    numbers = np.random.default_rng(5)
    for n in (1, 5, 6, 9, 12):
        for _ in range(12):
            values = numbers.integers(0, 4, n) + np.where(np.arange(n) >= numbers.integers(0, n + 1), 20.0, 0.0)
            begins = demand.level_runs(values)
            cuts = [(0, *c) for k in range(n // 3) for c in itertools.combinations(range(3, n - 2), k)] if n >= 6 else [(0,)]
            allowed = [c for c in cuts if all(b - a >= 3 for a, b in zip(c, [*c[1:], n]))] or [(0,)]
            assert begins[0] == 0 and (n < 6 or tuple(begins) in allowed or not np.diff(values).any())
            if n > 1:
                assert cost_of(values, begins) <= min(cost_of(values, c) for c in allowed) * (1 + 1e-9) + 1e-9
    assert demand.level_runs(np.full(30, 7.0)) == [0]


def test_a_lasting_shift_is_found_and_a_single_month_is_not(spark, tmp_path):
    rows = [header(BOOKINGS)]
    for month in range(1, 13):
        if month != 4:
            day = f"2013-{month:02}-03"
            rows.append(line(BOOKINGS, act_date=day, dep_port="AAA  ", arr_port="BBB", pax=str(10 if month < 8 else 50), rloc=f"A{month}"))
            rows.append(line(BOOKINGS, act_date=day, dep_port="BBB", arr_port="AAA", pax=str(90 if month == 6 else 10), rloc=f"B{month}"))
    rows.append(line(BOOKINGS, act_date="2013-04-01", dep_port="AAA", arr_port="BBB", pax="10"))
    rows.append(line(BOOKINGS, act_date="2013-04-01", dep_port="BBB", arr_port="AAA", pax="10"))
    line_table(spark, {"b": rows}).write.parquet(f"{tmp_path}/booking_lines.parquet")
    found = demand.route_level_shifts(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("AAA", "BBB", dt.date(2013, 8, 1), 10.0, 50.0)]


def test_recommendations_reach_later_searches(spark, mid_dir):
    lists = demand.destination_recommendations(spark, mid_dir).cache()
    ranks = lists.groupBy("OfficeID").agg(F.count("*").alias("n"), F.countDistinct("destination").alias("d"), F.max("rank").alias("last"))
    assert ranks.where("n <> 10 or d <> 10 or last <> 10").count() == 0
    pairs = lists.alias("a").join(lists.alias("b"), (F.col("a.OfficeID") == F.col("b.OfficeID")) & (F.col("a.rank") + 1 == F.col("b.rank")))
    assert pairs.where("a.score < b.score").count() == 0
    assert lists.groupBy("OfficeID").agg(F.sort_array(F.collect_list("destination")).alias("l")).select("l").distinct().count() > 20
    searches = clean_searches_of(spark, mid_dir).select("OfficeID", F.trim("Destination").alias("destination"), F.substring("Date", 1, 4).alias("year"))
    searches = searches.where("OfficeID is not null and destination <> ''").cache()
    learned, later = searches.where("year in ('2012', '2013')"), searches.where("year = '2014'").join(lists.select("OfficeID").distinct(), "OfficeID")
    common = [r.destination for r in learned.groupBy("destination").count().orderBy(F.desc("count"), "destination").take(10)]
    reached = later.join(lists, ["OfficeID", "destination"], "left_semi").count()
    assert reached >= 0.8 * later.where(F.col("destination").isin(common)).count()


def is_valid(record, layout):
    """The rules of a valid line, field by field."""
    fields = record.split("^")

    def right(value, kind):
        if value == "" or kind not in (INT, TIME, TIMESTAMP):
            return True
        if kind == INT:
            return bool(re.fullmatch("[+-]?[0-9]+", value)) and -(2**31) <= int(value) < 2**31
        text = value.strip(" ")
        text = f"2000-01-01 {text}" if kind == TIME else text if len(text) > 10 else f"{text} 00:00:00"
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)) and bool(dt.datetime.fromisoformat(text))
        except ValueError:
            return False

    return len(fields) == layout.width and all(right(f, kind) for f, (_, kind) in zip(fields, layout.fields))


def mended(text, layout, start):
    text = text if "^" in text else text.replace(",", "^")
    fields = text.split("^")
    records, width = [fields], layout.width
    if len(fields) == 2 * width - 1 and (cut := re.search(rf"(?:{start})\Z", fields[width - 1])):
        glued = fields[width - 1]
        records = [[*fields[: width - 1], glued[: cut.start()]], [glued[cut.start() :], *fields[width:]]]
    for part, record in enumerate(records, 1):
        for k, (_, kind) in enumerate(layout.fields[: len(record)]):
            if kind == INT:
                record[k] = re.sub(r"(?<=[0-9])\.0+\Z", "", record[k].strip(" "))
        if is_valid("^".join(record), layout):
            yield part, "^".join(record)


@pytest.mark.parametrize("planted", [True, False])
def test_repaired_records_are_those_of_single_lines(spark, tmp_path, planted):
    day = r"\d{4}-\d\d-\d\d"
    kinds = {"bookings": (BOOKINGS, rf"{day} \d\d:\d\d:\d\d|{day}"), "searches": (SEARCHES, day)}
    source = data_dir("odd")
    if planted:
        source = str(tmp_path)
        one = line(BOOKINGS, act_date="2013-01-02 03:04:05", pax="1", oid="x")
        two = line(SEARCHES, Date="2013-01-02", Time="10:00:00", RoundTrip="1")
        texts = [one.replace("^", ","), one + one, one.replace("^1^", "^ 1.00 ^"), one + "^", one + one.replace("^1^", "^x^"), one.replace("^1^", "^1.5^")]
        line_table(spark, {"b": [header(BOOKINGS), *texts, *texts]}).write.parquet(f"{source}/booking_lines.parquet")
        line_table(spark, {"s": [header(SEARCHES), two + two, two.replace("^", ",")]}).write.parquet(f"{source}/search_lines.parquet")
    want, corrupt = Counter(), {}
    for parsed, (feed, (layout, start)) in zip((parsed_bookings(spark, source), parsed_searches(spark, source)), kinds.items()):
        for r in parsed.where("not is_valid").select("src_file", "line_no", "line").collect():
            found = [(feed, r.src_file, r.line_no, *m) for m in mended(r.line, layout, start)]
            want.update(found)
            corrupt[r.src_file, r.line_no] = r.line
    assert len(want) > 10
    repaired = feeds.repair_corrupt_lines(spark, source, str(tmp_path / "out"))
    assert repaired.columns == ["feed", "src_file", "line_no", "part", "record"]
    assert Counter(tuple(r) for r in repaired.collect()) == want
    left = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert left and all(corrupt[r.src_file, r.line_no] == r.line for r in left)
    assert {(r.src_file, r.line_no) for r in left} | {w[1:3] for w in want} == set(corrupt)
