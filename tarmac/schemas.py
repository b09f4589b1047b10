"""Fixed record layouts of the two landed feeds.

Each feed lands as `^`-separated text lines whose fields bind by position.
A layout lists the fields in file order with the kind of value each holds:

* ``string``     kept exactly as landed; an empty field is NULL
* ``int``        a 32-bit integer with an optional sign
* ``timestamp``  ``yyyy-MM-dd`` with an optional `` HH:mm:ss``, read as UTC
* ``time``       a time of day ``HH:mm:ss``, reported as that string

Layouts never come from the data: validity is decided against them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING, INT, TIMESTAMP, TIME = "string", "int", "timestamp", "time"

_SPARK_TYPES = {
    STRING: T.StringType(),
    INT: T.IntegerType(),
    TIMESTAMP: T.TimestampType(),
    TIME: T.StringType(),
}


@dataclass(frozen=True)
class Layout:
    """An ordered list of (field name, kind) pairs for one feed."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def width(self) -> int:
        return len(self.fields)

    def kind(self, field: str) -> str:
        return dict(self.fields)[field]

    def struct(self) -> T.StructType:
        """Spark schema of the parsed rows (time of day stays a string)."""
        return T.StructType(
            [T.StructField(n, _SPARK_TYPES[k], True) for n, k in self.fields]
        )

    def with_kinds(self, name: str, **kinds: str) -> "Layout":
        """A copy of this layout with some fields retyped."""
        unknown = set(kinds) - set(self.names)
        if unknown:
            raise KeyError(f"unknown fields: {sorted(unknown)}")
        return Layout(name, tuple((n, kinds.get(n, k)) for n, k in self.fields))


# The 38 booking fields in file order, with their declared kinds.
BOOKINGS = Layout(
    "bookings",
    (
        ("act_date", TIMESTAMP),
        ("source", STRING),
        ("pos_ctry", STRING),
        ("pos_iata", STRING),
        ("pos_oid", STRING),
        ("rloc", STRING),
        ("cre_date", STRING),
        ("duration", STRING),
        ("distance", STRING),
        ("dep_port", STRING),
        ("dep_city", STRING),
        ("dep_ctry", STRING),
        ("arr_port", STRING),
        ("arr_city", STRING),
        ("arr_ctry", STRING),
        ("lst_port", STRING),
        ("lst_city", STRING),
        ("lst_ctry", STRING),
        ("brd_port", STRING),
        ("brd_city", STRING),
        ("brd_ctry", STRING),
        ("off_port", STRING),
        ("off_city", STRING),
        ("off_ctry", STRING),
        ("mkt_port", STRING),
        ("mkt_city", STRING),
        ("mkt_ctry", STRING),
        ("intl", STRING),
        ("route", STRING),
        ("carrier", STRING),
        ("bkg_class", STRING),
        ("cab_class", STRING),
        ("brd_time", STRING),
        ("off_time", STRING),
        ("pax", INT),
        ("year", INT),
        ("month", INT),
        ("oid", STRING),
    ),
)

# The 45 search fields in file order, with their declared kinds. Segment 6 is
# declared unlike segments 1-5 (integer arrival and booking code, string
# date), so a search that uses a sixth segment fails this layout.
SEARCHES = Layout(
    "searches",
    (
        ("Date", STRING),
        ("Time", TIME),
        ("TxnCode", STRING),
        ("OfficeID", STRING),
        ("Country", STRING),
        ("Origin", STRING),
        ("Destination", STRING),
        ("RoundTrip", INT),
        ("NbSegments", INT),
        ("Seg1Departure", STRING),
        ("Seg1Arrival", STRING),
        ("Seg1Date", TIMESTAMP),
        ("Seg1Carrier", STRING),
        ("Seg1BookingCode", STRING),
        ("Seg2Departure", STRING),
        ("Seg2Arrival", STRING),
        ("Seg2Date", TIMESTAMP),
        ("Seg2Carrier", STRING),
        ("Seg2BookingCode", STRING),
        ("Seg3Departure", STRING),
        ("Seg3Arrival", STRING),
        ("Seg3Date", TIMESTAMP),
        ("Seg3Carrier", STRING),
        ("Seg3BookingCode", STRING),
        ("Seg4Departure", STRING),
        ("Seg4Arrival", STRING),
        ("Seg4Date", TIMESTAMP),
        ("Seg4Carrier", STRING),
        ("Seg4BookingCode", STRING),
        ("Seg5Departure", STRING),
        ("Seg5Arrival", STRING),
        ("Seg5Date", TIMESTAMP),
        ("Seg5Carrier", STRING),
        ("Seg5BookingCode", STRING),
        ("Seg6Departure", STRING),
        ("Seg6Arrival", INT),
        ("Seg6Date", STRING),
        ("Seg6Carrier", STRING),
        ("Seg6BookingCode", INT),
        ("From", STRING),
        ("IsPublishedForNeg", STRING),
        ("IsFromInternet", STRING),
        ("IsFromVista", STRING),
        ("TerminalID", STRING),
        ("InternetOffice", STRING),
    ),
)

# Corrected search layout: segment 6 typed like segments 1 to 5.
SEARCHES_UNIFORM = SEARCHES.with_kinds(
    "searches_uniform",
    Seg6Arrival=STRING,
    Seg6Date=TIMESTAMP,
    Seg6BookingCode=STRING,
)

# Columns every landed line carries besides its text.
LINE_COLUMNS = ["src_file", "line_no", "line", "landed_at"]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)
