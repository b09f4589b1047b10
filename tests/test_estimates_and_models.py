"""Queries without an exact answer, checked against brute force or stated bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.columns import trim_spaces
from tarmac.plans import estimates, network, searches
from tarmac.plans.common import clean_searches_of, trimmed_legs, valid_searches
from tarmac.schemas import SEARCHES
from tests.fixtures import header, line, line_table


@pytest.fixture(scope="module")
def source(mid_dir):
    return mid_dir


def test_distinct_offices_within_bounds(spark, source):
    approx = {r.Country: r.offices for r in estimates.approx_distinct_offices_by_country(spark, source).collect()}
    exact = {
        r.Country: r.n
        for r in clean_searches_of(spark, source)
        .groupBy("Country")
        .agg(F.count_distinct("OfficeID").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(approx[country] - n) <= (2 if n < 40 else 0.05 * n)


def test_distinct_routes_within_three_percent(spark, source):
    approx = estimates.approx_distinct_searched_routes(spark, source).first().routes
    lines = valid_searches(spark, source).where(F.col("Origin").isNotNull() & F.col("Destination").isNotNull())
    exact = lines.select(trim_spaces("Origin"), trim_spaces("Destination")).distinct().count()
    assert abs(approx - exact) <= 0.03 * exact


def test_lead_time_quantiles_within_rank_bounds(spark, source):
    got = {r.origin: r for r in estimates.approx_lead_time_quantiles(spark, source).collect()}
    clean = clean_searches_of(spark, source)
    leads = (
        clean.select(
            trim_spaces("Origin").alias("origin"),
            F.datediff(F.to_date("Seg1Date"), F.to_date("Date", "yyyy-MM-dd")).alias("lead"),
        )
        .where(F.col("origin").isNotNull() & F.col("lead").isNotNull())
        .groupBy("origin")
        .agg(F.sort_array(F.collect_list("lead")).alias("v"))
        .collect()
    )
    assert len(leads) == len(got)
    for row in leads:
        values, n = row.v, len(row.v)
        r = got[row.origin]
        assert r.searches == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks, "quantile must be an observed value"
            slack = max(1.0, 0.01 * n)
            assert min(abs(k - q * n) for k in ranks) <= slack + 1


def test_pagerank_matches_exact_solution(spark, small_dir):
    got = {r.port: r.page_rank for r in network.airport_pagerank(spark, small_dir).collect()}
    edges = [(r.src, r.dst) for r in trimmed_legs(spark, small_dir).collect()]
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    index = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    out = np.zeros(size)
    for a, _ in edges:
        out[index[a]] += 1
    m = np.zeros((size, size))
    for a, b in edges:
        m[index[b], index[a]] += 1.0 / out[index[a]]
    dangling = (out == 0).astype(float)
    system = np.eye(size) - 0.85 * (m + np.outer(np.ones(size), dangling) / size)
    exact = np.linalg.solve(system, np.full(size, 0.15 / size))
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n] - exact[index[n]]) <= 1e-6 * exact[index[n]]
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_sample_keeps_about_one_percent_per_country(spark, source):
    sample = searches.sample_searches_by_country(spark, source)
    clean = clean_searches_of(spark, source)
    assert sample.exceptAll(clean).count() == 0
    assert sample.count() == sample.distinct().count()
    kept = {r.Country: r.n for r in sample.groupBy("Country").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in clean.groupBy("Country").agg(F.count(F.lit(1)).alias("n")).collect():
        expected = r.n * 0.01
        sd = math.sqrt(r.n * 0.01 * 0.99)
        assert abs(kept.get(r.Country, 0) - expected) <= 4 * sd + 1e-9
    # the same rows are kept on every run
    assert sample.exceptAll(searches.sample_searches_by_country(spark, source)).count() == 0


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2.0
        rank_sum += avg_rank * sum(lbl for _, lbl in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


@pytest.fixture(scope="module")
def made_up_offices(spark, tmp_path_factory):
    """Ten offices that search by day, ten by night for other trips, and one machine; all made up."""
    rows = []
    for office in range(10):
        for n in range(12):
            day = f"2013-03-{n + 1:02d}"
            rows.append(line(SEARCHES, OfficeID=f"DAY{office}", Date=day, Time=f"{9 + n % 8:02d}:{office:02d}:00", Origin="AAA",
                             Destination=f"D{n}", RoundTrip=1, Seg1Date=f"2013-04-{n + 1:02d}"))
            rows.append(line(SEARCHES, OfficeID=f"NIGHT{office}", Date=day, Time=f"{n % 5:02d}:{office:02d}:00", Origin="BBB",
                             Destination=f"E{n % 3}", RoundTrip=0, Seg1Date=day))
    for n in range(300):
        same = line(SEARCHES, OfficeID="MACHINE", Date="2013-03-01", Time=f"03:{n // 60:02d}:{n % 60:02d}", Origin="CCC", Destination="DDD")
        rows += [same, same]
    folder = str(tmp_path_factory.mktemp("offices"))
    line_table(spark, {"made_up.dat": [header(SEARCHES), *rows]}).write.parquet(f"{folder}/search_lines.parquet")
    return folder
