"""Column expressions shared by the readers and the queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"
_STAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_STAMP_EXACT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ssX"
EARTH_RADIUS_KM = 6371


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove spaces at both ends; tabs and case stay. NULL stays NULL."""
    return F.trim(col_of(c))


def empty_to_null(c: str | Column) -> Column:
    """An empty field means NULL."""
    return F.nullif(col_of(c), F.lit(""))


def int_value(text: str | Column) -> Column:
    """The 32-bit integer written in ``text`` (optional sign, digits only),
    or NULL when the text is not one."""
    t = col_of(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def int_ok(text: str | Column) -> Column:
    """True when ``text`` is NULL or a valid 32-bit integer."""
    t = col_of(text)
    return t.isNull() | int_value(t).isNotNull()


def stamp_value(text: str | Column) -> Column:
    """The instant named by ``yyyy-MM-dd[ HH:mm:ss]`` (spaces around it
    allowed), read as UTC wall clock whatever the session zone; NULL when the
    text is not a real date and time in that form."""
    t = F.trim(col_of(text))
    completed = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00Z"))).otherwise(
        F.concat(t, F.lit("Z"))
    )
    return F.when(t.rlike(_STAMP_TEXT), F.try_to_timestamp(completed, F.lit(_STAMP_FORMAT)))


def exact_stamp(text: str | Column) -> Column:
    """The UTC instant written exactly ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    t = col_of(text)
    return F.when(t.rlike(_STAMP_EXACT), F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(_STAMP_FORMAT)))


def stamp_ok(text: str | Column) -> Column:
    t = col_of(text)
    return t.isNull() | stamp_value(t).isNotNull()


def time_value(text: str | Column) -> Column:
    """A time of day ``HH:mm:ss`` (spaces around it allowed) as that string,
    or NULL when it is not a real time of day."""
    t = F.trim(col_of(text))
    real = F.try_to_timestamp(
        F.concat(F.lit("1970-01-01 "), t, F.lit("Z")), F.lit(_STAMP_FORMAT)
    )
    return F.when(t.rlike(_TIME_TEXT) & real.isNotNull(), t)


def time_ok(text: str | Column) -> Column:
    t = col_of(text)
    return t.isNull() | time_value(t).isNotNull()


def date_value(text: str | Column) -> Column:
    """The calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    t = col_of(text)
    return F.when(
        t.rlike(_DATE_TEXT),
        F.to_date(F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00Z")), F.lit(_STAMP_FORMAT))),
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(col_of(ts), F.current_timezone()))


def utc_moment(date_text: str | Column, time_text: str | Column) -> Column:
    """The instant at UTC wall clock ``date_text time_text``; NULL unless the
    date is ``yyyy-MM-dd`` and the time a valid ``HH:mm:ss``."""
    d, t = col_of(date_text), col_of(time_text)
    return F.when(
        d.rlike(_DATE_TEXT) & t.rlike(_TIME_TEXT),
        F.try_to_timestamp(F.concat(d, F.lit(" "), t, F.lit("Z")), F.lit(_STAMP_FORMAT)),
    )


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates), negative if before."""
    return F.datediff(later, earlier).cast("int")


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """32 bytes that two rows share if they are equal in all these columns, NULL equal to NULL.

    Wide rows are compared and shuffled by it at a fraction of their size.
    The columns hold fields of lines (strings, whole numbers, instants), so no
    value has a ``^`` or is a line feed, which stands for NULL.
    """
    kinds = dict(df.dtypes)
    texts = [(F.unix_micros(df[c]) if kinds[c] == "timestamp" else df[c]).cast("string") for c in columns]
    return F.unhex(F.sha2(F.array_join(F.array(*texts), "^", "\n"), 256))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0; never NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is NULL or not positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def great_circle_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """The distance of two places on the Earth taken as a sphere, in whole kilometres."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half(from_lat, to_lat) + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * half(from_lon, to_lon)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("long")
