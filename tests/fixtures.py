"""Small hand-made landed files for edge-case tests.

All rows are made up for the tests. Each helper builds `^`-separated lines
from the fields it names; every other field is empty.
"""

from __future__ import annotations

import os

from tarmac.schemas import BOOKINGS, SEARCHES


def line(layout, damage: str = "", **values) -> str:
    fields = [str(values.get(n, "")) for n in layout.names]
    if damage == "short":
        fields = fields[:-1]
    elif damage == "long":
        fields = fields + ["extra"]
    sep = "," if damage == "comma" else "^"
    return sep.join(fields)


def header(layout) -> str:
    return "^".join(layout.names)


# Bookings: (rloc, dep_port, arr_port, arr_city, pax, year, damage).
F1 = [
    ("R01", "AAA", "BBB", "CB", "5", "2013", ""),
    ("R01", "AAA", "BBB", "CB", "5", "2013", ""),
    ("R01", "AAA", "BBB", "CB", "+05", "2013", ""),
    ("R02", "AAA", "BBB", "CB", "-1", "2013", ""),
    ("R03", "CCC", "BBB", "CX", "2", "2013", ""),
    ("R04", "AAA", "DDD", "CD", "6", "2013", ""),
    ("R05", "AAA  ", "BBB  ", "CB", "3", "2013", ""),
    ("R06", "AAA", "EEE", "CE", "", "2013", ""),
    ("R07", "AAA", "", "", "1", "2013", ""),
    ("R08", "FFF", "GGG", "CG", "99", "2012", ""),
    ("R09", "HHH", "III", "CI", "x", "2013", ""),
    ("R09", "HHH", "III", "CI", "x", "2013", ""),
    ("R10", "JJJ", "KKK", "CK", "1", "2013", "short"),
    ("R11", "JJJ", "KKK", "CK", "1", "2013", "long"),
    ("R12", " ", " ", "", "1", "2012", ""),
]

# Searches: (TxnCode, Origin, Destination, Seg6Arrival, damage).
F2 = [
    ("T1", "AAA", "BBB", "", ""),
    ("T1", "AAA", "BBB", "", ""),
    ("T2", "BBB", "AAA", "", ""),
    ("T3", " CCC", "BBB ", "", ""),
    ("T4", "FFF", "GGG", "", ""),
    ("T5", "AAA", "", "", ""),
    ("T6", "HHH", "III", "", ""),
    ("T7", "  ", "  ", "", ""),
    ("T8", "AAA", "DDD", "DDD", ""),
    ("T9", "AAA", "DDD", "", "comma"),
    ("T10", "aaa", "bbb", "", ""),
]


def booking_lines(rows=F1) -> list[str]:
    out = [header(BOOKINGS)]
    for rloc, dep, arr, city, pax, year, damage in rows:
        out.append(line(BOOKINGS, damage, rloc=rloc, dep_port=dep, arr_port=arr, arr_city=city, pax=pax, year=year))
    return out


def search_lines(rows=F2) -> list[str]:
    out = [header(SEARCHES)]
    for txn, origin, dest, seg6, damage in rows:
        out.append(
            line(
                SEARCHES,
                damage,
                Date="2013-01-01",
                Time="10:11:12",
                TxnCode=txn,
                Origin=origin,
                Destination=dest,
                Seg6Arrival=seg6,
            )
        )
    return out


def write_landing(root: str, table: str, files: dict[str, list[str]]) -> str:
    """Write raw files under root/table and return that folder."""
    folder = os.path.join(root, table)
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def line_table(spark, files: dict[str, list[str]], landed_at: str = "2015-01-01 00:00:00"):
    """The same files as a line table (src_file, line_no, line, landed_at)."""
    import datetime as dt

    from tarmac.schemas import LINE_SCHEMA

    stamp = dt.datetime.fromisoformat(landed_at)
    rows = [(name, i + 1, text, stamp) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)
