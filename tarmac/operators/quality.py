"""Data-quality operators: valid and corrupt rows, deduplication, audits.

Tables are bags: the same row may land many times, in one file or in
several. Rows compare on their parsed values with NULL equal to NULL.

Whole-row deduplication is a Spark aggregate keyed on every column, so the
map side collapses copies before the shuffle: however many copies a hot row
has, each map task sends it once. Counting is done on one aggregate
(a multiplicity per digest of a row) instead of separate ``count()`` actions, so
one plan answers a whole audit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import row_digest
from tarmac.sources.lines import is_data_line
from tarmac.sources.parse import FIELD_COUNT, IS_VALID

AUDIT_COLUMNS = ["total_rows", "duplicate_rows", "distinct_rows", "corrupt_rows"]


def valid_rows(parsed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose line parsed cleanly, without the bookkeeping columns."""
    out = parsed.where(F.col(IS_VALID))
    if columns is not None:
        return out.select(*columns)
    return out.drop(IS_VALID, FIELD_COUNT)


def corrupt_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose line failed the layout (the reject table)."""
    return parsed.where(~F.col(IS_VALID))


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One of each identical row (NULL equals NULL)."""
    return df.distinct()


def dedup_by_columns(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key.

    With every column as key this is ``distinct``. For a proper subset the
    survivor is the first row by ``order`` (required then, so the result is
    deterministic), found with ``max_by``/``min_by`` style aggregation rather
    than a window, so a hot key never lands in one task unreduced.
    """
    keys = list(keys)
    if set(keys) == set(df.columns):
        return df.dropDuplicates(keys)
    if not order:
        raise ValueError("a survivor order is required when deduplicating on a subset of columns")
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*others).alias("__row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in others]).select(*df.columns)


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct values of some columns."""
    return df.select(*columns).distinct()


def count_distinct_rows(df: DataFrame, name: str = "distinct_rows") -> DataFrame:
    """Exact number of distinct rows, rows holding NULLs included."""
    return count_rows(df.distinct(), name)


def line_class(parsed: DataFrame) -> Column:
    """0 for lines that are not data lines, 1 for corrupt, 2 for valid."""
    data = is_data_line()
    return (
        F.when(~data, F.lit(0))
        .when(F.col(IS_VALID), F.lit(2))
        .otherwise(F.lit(1))
    )


def row_multiplicity(parsed: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group, how often each distinct valid row occurs.

    ``parsed`` holds parsed lines. Corrupt lines collapse into one group per
    ``by`` value (class 1, no row); lines that are not data lines into
    another (class 0) so that every ``by`` value survives. Returns
    ``by + [__class, __row, __n]``, where ``__row`` is a digest of the
    columns: counting needs to tell rows apart, not to move their values.
    """
    cls = line_class(parsed) if "line_no" in parsed.columns else (
        F.when(F.col(IS_VALID), F.lit(2)).otherwise(F.lit(1))
    )
    row = F.when(F.col(IS_VALID), row_digest(parsed, columns))
    classed = parsed.select(*by, cls.alias("__class"), row.alias("__row"))
    tagged = classed.withColumn("__row", F.when(F.col("__class") == 2, F.col("__row")))
    return tagged.groupBy(*by, "__class", "__row").agg(F.count(F.lit(1)).alias("__n"))


def audit(parsed: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Total, duplicate, distinct and corrupt data lines, per ``by`` group.

    total = duplicate + distinct + corrupt; a row seen n times is one
    distinct row and n-1 duplicates; corrupt lines are all counted. Counts
    are 0, never NULL.
    """
    m = row_multiplicity(parsed, columns, by)
    n, cls = F.col("__n"), F.col("__class")
    zero = F.lit(0).cast("long")
    return m.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(cls > 0, n)), zero).alias("total_rows"),
        F.coalesce(F.sum(F.when(cls == 2, n - 1)), zero).alias("duplicate_rows"),
        F.count(F.when(cls == 2, F.lit(1))).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(cls == 1, n)), zero).alias("corrupt_rows"),
    )


def corrupt_count(audit_row: DataFrame) -> DataFrame:
    """Corrupt rows as the remainder: total - duplicate - distinct."""
    return audit_row.withColumn(
        "corrupt_rows_by_difference",
        F.col("total_rows") - F.col("duplicate_rows") - F.col("distinct_rows"),
    )


#: Copies that one row of a count is unfolded to at a time.
_COPIES_AT_ONCE = 10_000


def surplus_duplicates(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The surplus copies of valid rows: a row seen n times comes out n-1 times.

    Rows are counted, which moves each distinct row once, and the copies are
    made from the counts. A row with very many copies is first split into
    shares that are dealt to different tasks.
    """
    cols = list(columns)
    counted = parsed.where(F.col(IS_VALID)).groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("__left")).where("__left > 0")
    shares = counted.withColumn("__share", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__left") - 1) / _COPIES_AT_ONCE))))
    own = F.least(F.lit(_COPIES_AT_ONCE), F.col("__left") - F.col("__share") * _COPIES_AT_ONCE)
    dealt = shares.withColumn("__own", own).repartition("__left", "__share", *cols[:3])
    return dealt.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__own").cast("long")))).select(*cols)
