"""Monitoring and repair of the landed feeds: corrupt layouts, landing volume, re-deliveries, field profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import utc_date
from tarmac.operators.quality import corrupt_rows, line_class, valid_rows
from tarmac.plans.common import parsed_bookings, parsed_searches
from tarmac.schemas import BOOKINGS, INT, LINE_COLUMNS, SEARCHES, TIMESTAMP, Layout
from tarmac.sinks.files import checkpointed, shared_dir, write_table
from tarmac.sources.lines import read_booking_lines, read_search_lines
from tarmac.sources.parse import FIELD_COUNT, IS_VALID, parse_lines


def corrupt_lines_by_field_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrupt data lines of both feeds per number of '^'-separated pieces."""

    def per(parsed: DataFrame, source: str) -> DataFrame:
        return (
            parsed.where(~F.col(IS_VALID))
            .groupBy(F.col(FIELD_COUNT).alias("field_count"))
            .agg(F.count(F.lit(1)).alias("corrupt_lines"))
            .select(F.lit(source).alias("source"), "field_count", "corrupt_lines")
        )

    return per(parsed_bookings(spark, source_dir), "bookings").unionByName(
        per(parsed_searches(spark, source_dir), "searches")
    )


def landing_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and UTC landing day: files, data lines, corrupt lines, re-deliveries."""

    def per(lines: DataFrame, source: str, layout) -> DataFrame:
        parsed = parse_lines(lines, layout)
        cls = line_class(parsed)
        staged = parsed.select(
            utc_date("landed_at").alias("landed_day"),
            "src_file",
            cls.alias("__class"),
        )
        return staged.groupBy("landed_day").agg(
            F.count_distinct("src_file").alias("files"),
            F.count(F.when(F.col("__class") > 0, F.lit(1))).alias("data_lines"),
            F.count(F.when(F.col("__class") == 1, F.lit(1))).alias("corrupt_lines"),
            F.count_distinct(F.when(F.col("src_file").endswith("_resend.dat"), F.col("src_file"))).alias(
                "redelivered_files"
            ),
        ).select(F.lit(source).alias("source"), "landed_day", "files", "data_lines", "corrupt_lines", "redelivered_files")

    return per(read_booking_lines(spark, source_dir), "bookings", BOOKINGS).unionByName(
        per(read_search_lines(spark, source_dir), "searches", SEARCHES)
    )


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files whose lines repeat an earlier landed file line for line.

    Files are fingerprinted without gathering any file in one place: each
    line contributes two independent 64-bit hashes of (line_no, line), summed
    per file, plus the line count. Files sharing a fingerprint are candidates;
    each candidate is then checked line by line against the earliest file of
    its group (landed_at, then src_file), so a hash collision can never make
    two different files equal. Only n-1 comparisons are made for n copies.
    """

    def per(lines: DataFrame, source: str) -> DataFrame:
        h1 = F.xxhash64(F.col("line_no"), F.col("line"), F.lit(1))
        h2 = F.xxhash64(F.col("line_no"), F.col("line"), F.lit(2))
        prints = lines.groupBy("src_file").agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("file_lines"),
            F.sum(h1.cast("decimal(38,0)")).alias("__h1"),
            F.sum(h2.cast("decimal(38,0)")).alias("__h2"),
        )
        group = ["file_lines", "__h1", "__h2"]
        firsts = prints.groupBy(*group).agg(F.min(F.struct("landed_at", "src_file")).alias("__first"))
        candidates = (
            prints.join(firsts, group)
            .where(F.col("src_file") != F.col("__first.src_file"))
            .select("src_file", F.col("__first.src_file").alias("original_file"), "file_lines")
        )
        candidates = checkpointed(candidates)
        copy_lines = lines.join(candidates.select("src_file", "original_file"), "src_file")
        originals = candidates.select(F.col("original_file").alias("src_file")).distinct()
        orig_lines = lines.join(originals, "src_file", "left_semi").select(
            F.col("src_file").alias("original_file"), "line_no", F.col("line").alias("__orig_line")
        )
        matched = (
            copy_lines.join(orig_lines, ["original_file", "line_no"])
            .where(F.col("line") == F.col("__orig_line"))
            .groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("__matched"))
        )
        return (
            candidates.join(matched, "src_file")
            .where(F.col("__matched") == F.col("file_lines"))
            .select(F.lit(source).alias("source"), "src_file", "original_file", "file_lines")
        )

    return per(read_booking_lines(spark, source_dir), "bookings").unionByName(
        per(read_search_lines(spark, source_dir), "searches")
    )


def _mended(lines: DataFrame, layout: Layout, start: str) -> DataFrame:
    """The records of corrupt lines after mending: ``part``, ``record`` and whether it is valid now.

    ``start`` is the pattern of a record's first field, at which two records
    that were joined without a separator come apart.
    """
    text = F.when(F.contains("line", F.lit("^")), F.col("line")).otherwise(F.translate("line", ",", "^"))
    pieces = lines.select(*LINE_COLUMNS, F.split(text, r"\^", -1).alias("all"))
    width, joined = layout.width, F.get("all", F.lit(layout.width - 1))
    first_end, second_start = (F.regexp_extract(joined, rf"(?s)^(.*?)({start})\z", k) for k in (1, 2))
    two = F.array(
        F.concat(F.slice("all", 1, width - 1), F.array(first_end)), F.concat(F.array(second_start), F.slice("all", width + 1, width - 1))
    )
    are_two = (F.size("all") == 2 * width - 1) & (second_start != "")
    records = pieces.select(*LINE_COLUMNS, F.posexplode(F.when(are_two, two).otherwise(F.array("all"))).alias("part", "fields"))
    ints = [k for k, (_, kind) in enumerate(layout.fields) if kind == INT]
    whole = lambda field: F.regexp_replace(F.trim(field), r"(?<=[0-9])\.0+\z", "")
    fields = F.transform("fields", lambda field, k: F.when(k.isin(ints), whole(field)).otherwise(field))
    records = records.select(*LINE_COLUMNS, (F.col("part") + 1).alias("part"), F.array_join(fields, "^").alias("record"))
    keep = [*LINE_COLUMNS, "part", "record"]
    return parse_lines(records, layout, keep, "record", columns=[]).select(F.lit(layout.name).alias("feed"), *keep, IS_VALID)


def repair_corrupt_lines(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records won back from corrupt lines whose meaning is plain, written to ``output_dir`` and returned.

    Mends commas in place of separators, two records joined on one line, and
    whole numbers with spaces or a decimal part of zeros. Records that are
    still corrupt go to a quarantine beside them, with their line's raw text.
    """
    out = output_dir or shared_dir(spark, "repaired")
    day = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    bookings = _mended(corrupt_rows(parsed_bookings(spark, source_dir, [])), BOOKINGS, f"{day}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?")
    searches = _mended(corrupt_rows(parsed_searches(spark, source_dir, columns=[])), SEARCHES, day)
    records = checkpointed(bookings.unionByName(searches))
    write_table(records.where(~F.col(IS_VALID)).drop(IS_VALID), f"{out}/quarantine")
    return write_table(records.where(IS_VALID).select("feed", "src_file", "line_no", "part", "record"), f"{out}/records")


def profile_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each field of both feeds: missing, padded and distinct values, and the smallest, largest and most common.

    Lines are counted per field and value first, so a common value is one row
    however many lines have it.
    """
    profiles = None
    for parsed, layout in ((parsed_bookings(spark, source_dir), BOOKINGS), (parsed_searches(spark, source_dir), SEARCHES)):
        values = []
        for position, (name, kind) in enumerate(layout.fields, 1):
            text, number = F.col(name).cast("string"), F.lit(None).cast("long")
            if kind == INT:
                number = F.col(name).cast("long")
            elif kind == TIMESTAMP:
                number = F.unix_timestamp(name)
                text = F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
            values.append(F.struct(F.lit(position).alias("position"), number.alias("number"), text.alias("text")))
        counts = (
            valid_rows(parsed, layout.names).select(F.inline(F.array(*values))).groupBy("position", "number", "text").agg(F.count(F.lit(1)).alias("n"))
        )
        known, value = F.col("text").isNotNull(), F.struct("number", "text")
        common = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "number", "text")))
        padded = F.startswith("text", F.lit(" ")) | F.endswith("text", F.lit(" "))
        total = lambda of: F.coalesce(F.sum(of), F.lit(0)).cast("long")
        figures = counts.groupBy("position").agg(
            total("n").alias("lines"),
            total(F.when(~known, F.col("n"))).alias("nulls"),
            F.count("text").alias("distinct_values"),
            total(F.when(padded, F.col("n"))).alias("padded"),
            F.min(F.when(known, value))["text"].alias("min_value"),
            F.max(F.when(known, value))["text"].alias("max_value"),
            common["text"].alias("top_value"),
            F.coalesce(-common["less"], F.lit(0)).cast("long").alias("top_count"),
        )
        fields = spark.createDataFrame([(layout.name, k, name) for k, name in enumerate(layout.names, 1)], "feed string, position int, field string")
        profile = fields.join(figures, "position", "left").select("feed", "position", "field", *figures.columns[1:])
        profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles.fillna(0, ["lines", "nulls", "distinct_values", "padded", "top_count"])
