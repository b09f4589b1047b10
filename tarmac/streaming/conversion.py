"""The first booking that follows each search, found in one pass over sorted rows.

A booking follows a search of the same office and route if it was made within
some days and the two landed close enough to each other. Popular routes have
many of both, so they are not paired. The landing times that suit a search are
an interval of fixed length. Time is cut into blocks of that length, so the
interval is the end of one block and the start of the next, and each of the two
has only one open bound. Within a block the rows are read from the latest day to
the earliest. Of the bookings read so far only those are kept that some search
may still take: a booking drops out when an earlier one fits every search that it
fits. A search finds its booking among the rest by bisection.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import row_digest

ROUTE = ["OfficeID", "origin", "destination"]
DAY_MICROS = 86_400_000_000
CONVERSION = "OfficeID string, origin string, destination string, searched_at timestamp, booked_on date, rloc string"


def first_bookings(rows: DataFrame, booking_days: int, landing_days: int) -> DataFrame:
    """The earliest fitting booking of each search, at most once for either block that it looks into.

    ``rows`` are searches and bookings: the route, ``landed_at``, ``day`` (days
    since 1970), ``searched_at`` (NULL for bookings), ``rloc`` and ``fresh``. A
    search and a booking that are both not fresh are left out. Of bookings on
    one day the smallest record locator comes first and NULL last.
    """
    reach = landing_days * DAY_MICROS
    landed, size = F.unix_micros("landed_at"), 2 * reach + 1
    block = lambda moment: moment - F.pmod(moment, F.lit(size))
    # A booking fits a search in the same block and part if its place is not after that of the search.
    place = lambda part, block, at: F.struct(F.lit(part).alias("part"), block.alias("block"), at.alias("at"))
    asked = F.array(place("end", block(landed - reach), reach - landed), place("start", block(landed - reach) + size, landed + reach))
    offered = F.array(place("end", block(landed), -landed), place("start", block(landed), landed))

    is_search = F.col("searched_at").isNotNull()
    dealt = rows.repartition(*ROUTE).withColumn("is_search", is_search)
    placed = dealt.select("*", F.inline(F.when(is_search, asked).otherwise(offered)))
    placed = placed.withColumn("group", row_digest(placed, [*ROUTE, "part", "block"])).drop("part", "block", "landed_at")
    ordered = placed.sortWithinPartitions("group", F.desc("day"), "is_search", F.desc_nulls_first("rloc"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, places, offers = None, [], []
        for batch in batches:
            found, taken = [], []
            columns = [batch[name].to_pylist() for name in ("group", "at", "day", "is_search", "rloc", "fresh")]
            for i, (own, at, day, searched, rloc, fresh) in enumerate(zip(*columns)):
                if own != group:
                    group, places, offers = own, [], []
                if searched:
                    last = bisect_right(places, at) - 1
                    if last >= 0 and offers[last][0] - day <= booking_days and (fresh or offers[last][2]):
                        found.append(i)
                        taken.append(offers[last])
                else:
                    while places and places[-1] >= at:
                        places.pop()
                        offers.pop()
                    places.append(at)
                    offers.append((day, rloc, fresh))
            searches = batch.select([*ROUTE, "searched_at"]).take(pa.array(found, pa.int64()))
            days = pa.array([t[0] for t in taken], pa.int32()).cast(pa.date32())
            yield pa.RecordBatch.from_arrays(
                [*searches.columns, days, pa.array([t[1] for t in taken], pa.string())], [*ROUTE, "searched_at", "booked_on", "rloc"]
            )

    return ordered.mapInArrow(match, CONVERSION)
