"""Reference SQL for the queries, written for DuckDB over the raw tables.

Each query that has one keeps it in ``sql/<query>.sql``; the statements in
``sql/shared/`` restate the line rules (splitting, typing, validity) once and
are put in front of every query as common table expressions. The SQL reads
the line tables by name (``booking_lines``, ``search_lines``, ``airports``),
so it runs wherever those names are bound, for example as DuckDB views over
Parquet files. Tests compare the Spark queries with it.
"""

from __future__ import annotations

from importlib import resources

# Shared statements in dependency order.
SHARED = [
    "parsed_booking_lines",
    "parsed_search_lines",
    "parsed_search_lines_uniform",
    "valid_bookings",
    "distinct_bookings",
    "valid_searches",
    "clean_searches",
    "clean_searches_uniform",
    "booked_routes",
    "booked_routes_trimmed",
    "legs",
]


def _text(*parts: str) -> str:
    return resources.files("tarmac.plans").joinpath("sql", *parts).read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files("tarmac.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    ctes = ",\n".join(f"{s} AS (\n{_strip_comments(_text('shared', s + '.sql'))}\n)" for s in SHARED)
    body = _strip_comments(_text(name + ".sql"))
    head = body[:14].upper()
    if head.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{body[14:].lstrip()}"
    if head.startswith("WITH"):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
