"""Queries give the same rows from raw text files as from stored line tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.plans import travel
from tarmac.sinks.files import read_csv_export, write_csv
from tarmac.sources.lines import data_lines, read_landed_text
from tests.conftest import assert_same_rows, rows_of
from tests.fixtures import booking_lines, line_table, search_lines, write_landing


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same made-up lines as text files and as tables, with characters that readers may take for separators."""
    text, tables = str(tmp_path_factory.mktemp("text")), str(tmp_path_factory.mktemp("tables"))
    odd = ["c\x01d^e", "a\rb^c", '"quoted^x']
    feeds = {"bookings": {"b1.dat": booking_lines() + odd, "b2.dat": booking_lines()[:3]}, "searches": {"s1.dat": search_lines() + odd}}
    for folder, files in feeds.items():
        write_landing(text, folder, files)
    line_table(spark, feeds["bookings"]).write.parquet(f"{tables}/booking_lines.parquet")
    line_table(spark, feeds["searches"]).write.parquet(f"{tables}/search_lines.parquet")
    return text, tables


@pytest.mark.parametrize(
    "query",
    [travel.audit_bookings, travel.audit_searches, travel.top_arrival_airports, travel.flag_booked_searches, travel.surplus_duplicate_bookings],
)
def test_same_rows_from_text_and_tables(spark, folders, query):
    text, tables = folders
    assert_same_rows(rows_of(query(spark, text)), rows_of(query(spark, tables)))


def test_analysis_writes_corrupt_lines_ranking_and_flags(spark, folders, tmp_path):
    text, tables = folders
    row = travel.analyse_feeds(spark, text, str(tmp_path)).first()
    assert row.booking_total_rows == 20 and row.search_total_rows == 14
    assert row.ranked_airports == travel.top_arrival_airports(spark, tables).count()
    assert (row.flagged_searches, row.booked_searches) == (9, 5)
    corrupt = {r.line for r in spark.read.parquet(str(tmp_path / "corrupt_bookings")).collect()}
    assert {"c\x01d^e", "a\rb^c", '"quoted^x'} <= corrupt
    assert spark.read.option("header", True).csv(str(tmp_path / "flagged_searches")).count() == 9


def test_a_feed_that_is_nowhere_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        travel.audit_bookings(spark, str(tmp_path))


@pytest.mark.parametrize("split", ["128m", "64"])
def test_raw_lines_come_back_unchanged(spark, tmp_path, split):
    """Blank headers, tabs, control characters and Windows line ends, also in files that are split across tasks."""
    lines = ["\t\t", "\x00^b", "\x01", "a^b\r", " c ^\td", '"x', "\\", "é" * 100, "header", *(f"{k}^{k}" for k in range(60))]
    files = {"blank": ["", *lines], "spaces": ["   ", *lines], "header": ["header", *lines], "only": ["header"], "long": ["h" * 500, *lines], "empty": []}
    for name, content in files.items():
        (tmp_path / f"{name}.dat").write_bytes("".join(f"{line}\n" for line in content).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        read = read_landed_text(spark, str(tmp_path))
        found = Counter((r.src_file.rsplit("/", 1)[1], r.line) for r in read.collect())
        assert (read.rdd.getNumPartitions() > 6) == (split == "64")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == Counter((f"{name}.dat", line) for name, content in files.items() for line in content[1:])
    assert data_lines(read).where(F.col("line").isin("\t\t", "\x01")).count() == 8


def test_export_with_carriage_returns_reads_back_equal(spark, tmp_path):
    rows = [("a\r", 1), ("b\rc", 2), (" d\t", 3), ('"e,\r', 4), ("", 5), (None, 6), ("\r", 7), ("plain", None)]
    df = spark.createDataFrame(rows, "oid string, n int")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(rows_of(read_csv_export(spark, str(tmp_path / "out"), df.schema)), rows)
