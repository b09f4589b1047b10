"""Permissive parsing of landed lines against a fixed layout.

Each line is split at every ``^`` and every field is checked against its
declared kind. The line is *valid* when it has exactly the layout's number of
fields and every field is NULL (empty) or a value of its kind:

* int: an optional ``+``/``-`` and digits, within 32-bit range
  (no spaces, no decimal point);
* timestamp: after trimming spaces, ``yyyy-MM-dd`` optionally followed by
  `` HH:mm:ss``, naming a real date and time (a date alone is midnight);
* time: after trimming spaces, a real time of day ``HH:mm:ss``.

Other lines are *corrupt*; they keep their raw text so they can be
quarantined. Validity is a column computed from the whole line, so no later
projection can change which lines count as corrupt, unlike Spark's CSV
reader, which only converts the columns a query reads.

Everything is built-in expressions: one ``split`` per line, then one
conversion per typed field, each evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import empty_to_null, int_value, stamp_value, time_value
from tarmac.schemas import BOOKINGS, INT, LINE_COLUMNS, SEARCHES, STRING, TIME, TIMESTAMP, Layout
from tarmac.sources.lines import data_lines

FIELD_COUNT = "field_count"
IS_VALID = "is_valid"

_CONVERT = {
    STRING: lambda c: c,
    INT: int_value,
    TIMESTAMP: stamp_value,
    TIME: time_value,
}


def _raw(name: str) -> str:
    return f"__raw_{name}"


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    keep: Sequence[str] = tuple(LINE_COLUMNS),
    line_col: str = "line",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse text lines into the layout's typed fields.

    Returns the ``keep`` columns, then one column per layout field, or only
    those named in ``columns`` (NULL where the line has the wrong number of
    fields), then ``field_count`` (pieces
    when split at every ``^``) and ``is_valid``.
    """
    width = layout.width
    wanted = [n for n in layout.names if columns is None or n in columns]
    # Typed fields decide whether a line is valid, so they are always read.
    fields = [(n, k) for n, k in layout.fields if n in wanted or k != STRING]
    place = {n: i for i, n in enumerate(layout.names)}
    pieces = lines.select(*keep, F.split(F.col(line_col), r"\^", -1).alias("__all"))
    # Fields are taken only from lines with the right number of pieces; for
    # other lines the array is NULL and so is every field.
    counted = pieces.select(
        *keep,
        F.size("__all").cast("int").alias(FIELD_COUNT),
        F.when(F.size("__all") == width, F.col("__all")).alias("__parts"),
    )
    raw = counted.select(
        *keep,
        FIELD_COUNT,
        *[empty_to_null(F.get(F.col("__parts"), place[n])).alias(_raw(n)) for n, _ in fields],
    )
    typed = raw.select(
        *keep,
        FIELD_COUNT,
        *[F.col(_raw(n)) for n, k in fields if k != STRING],
        *[_CONVERT[k](F.col(_raw(n))).alias(n) for n, k in fields],
    )
    checks = [F.col(FIELD_COUNT) == width]
    checks += [F.col(_raw(n)).isNull() | F.col(n).isNotNull() for n, k in fields if k != STRING]
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    record = F.struct(*[F.col(n) for n in wanted], F.col(FIELD_COUNT), valid.alias(IS_VALID))
    # Expanding the record through a generator keeps later filters on
    # is_valid or on parsed fields above the parse: Catalyst does not push a
    # predicate below the generator that produces its columns, so the line is
    # split and converted exactly once.
    packed = typed.select(*keep, record.alias("__record"))
    return packed.select(*keep, F.inline(F.array(F.col("__record"))))


def parse_data_lines(
    lines: DataFrame, layout: Layout, keep: Sequence[str] = tuple(LINE_COLUMNS), columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop headers and blank lines, then parse the rest."""
    return parse_lines(data_lines(lines), layout, keep, columns=columns)


def parse_bookings(lines: DataFrame, keep: Sequence[str] = tuple(LINE_COLUMNS)) -> DataFrame:
    return parse_data_lines(lines, BOOKINGS, keep)


def parse_searches(lines: DataFrame, keep: Sequence[str] = tuple(LINE_COLUMNS), layout: Layout = SEARCHES) -> DataFrame:
    return parse_data_lines(lines, layout, keep)
