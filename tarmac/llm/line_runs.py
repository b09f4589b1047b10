"""Delete repeated runs of lines, keeping the first copy of each.

The lines of all documents form long sequences of line numbers, and a run
that occurs twice is a common prefix of two suffixes of these sequences.
Prefix doubling names the suffixes by their first 1, 2, 4, ... lines: the
name for twice as many lines is made from the two names for half as many.
Suffixes with the same name for enough lines form an interval of the suffix
array with a long common prefix. Wherever such an interval has an earlier
member, its lines are a later copy and go.

Only lines that occur at least twice take part, since no repeated run goes
beyond them. Suffixes are grouped by name instead of being sorted, so no
global order is needed and a very frequent run is counted before it is moved.

Definitions:

* Lines end at a line feed. Lines without any word are not compared, do not
  end a run and stay, unless their whole document goes.
* A run counts if it has at least ``min_words`` words. Every maximal
  repeated run of that length is found: each of its lines lies in a shortest
  run of ``min_words`` words that starts or ends within it.
* Documents are in the order of ``doc_id`` (null first), then of a hash of
  their text. Rows with the same id and text are one document and share its
  outcome.
* Two different lines are taken for equal with a probability of 2^-64.

All steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.sinks.files import checkpoint_dir

#: The document a line belongs to.
_DOCUMENT = ("__id", "__hash")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumns({"__id": F.col("doc_id").cast("long"), "__hash": F.xxhash64("text")})


def _repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines with words that occur at least twice: document, ``at``, ``place``, line number ``line`` and ``words``.

    ``at`` counts the lines with words only, ``place`` all lines.
    """

    def line(text: Column, place: Column) -> Column:
        return F.struct(place.alias("place"), F.xxhash64(text).alias("line"), F.regexp_count(text, F.lit(r"\S+")).alias("words"))

    lines = (
        _keyed(documents)
        .select(*_DOCUMENT, F.posexplode(F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["words"] > 0)).alias("at", "__line"))
        .select(*_DOCUMENT, "at", "__line.*")
    )
    checkpoint_dir(documents.sparkSession)
    lines = lines.checkpoint()
    again = lines.groupBy("line").count().where("count > 1").select("line")
    return lines.join(again, "line", "left_semi")


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The lines that lie in a later copy of a run of at least ``min_words`` words: document and ``place``."""
    in_document = Window.partitionBy(*_DOCUMENT).orderBy("at")
    lines = _repeated_lines(documents).withColumn("__before", F.lag("at").over(in_document))
    # Rows of the same document repeat its lines; a gap between lines with words ends a run.
    lines = lines.where("__before is null or __before < at")
    lines = lines.withColumn("__run", F.sum(F.when(F.col("__before") == F.col("at") - 1, 0).otherwise(1)).over(in_document))
    # Where each line starts and ends in its stretch of repeated lines, in words.
    stretch = Window.partitionBy(*_DOCUMENT, "__run")
    lines = lines.withColumn("__end", F.sum("words").over(stretch.orderBy("at")))
    lines = lines.withColumn("__start", F.col("__end") - F.col("words"))

    names, back, doublings = ["line"], ["line"], min_words.bit_length()
    for k in range(1, doublings):
        ahead = F.lead(names[-1], 2 ** (k - 1)).over(stretch.orderBy("at"))
        lines = lines.withColumn(f"__name{k}", F.xxhash64(names[-1], ahead))
        names.append(f"__name{k}")
    for k in range(1, doublings):
        lines = lines.withColumn(f"__back{k}", F.lag(names[k], 2**k - 1).over(stretch.orderBy("at")))
        back.append(f"__back{k}")

    def name(count: Column, first: Column, last: Column) -> Column:
        """The name of ``count`` lines, from those of the longest doublings that start and end with them."""
        level = F.floor(F.log2(count)).cast("int")
        return F.xxhash64(count, F.element_at(first, level + 1), F.element_at(last, level + 1))

    lines = lines.withColumns({"__names": F.array(*names), "__backs": F.array(*back)})
    forward = stretch.orderBy("__start").rangeBetween(0, min_words - 1)
    backward = stretch.orderBy("__end").rangeBetween(1 - min_words, 0)
    ahead, behind = F.count(F.lit(1)).over(forward), F.count(F.lit(1)).over(backward)

    def run(frame: WindowSpec, name: Column) -> Column:
        return F.when(F.sum("words").over(frame) >= min_words, F.struct(F.collect_list("place").over(frame).alias("places"), name.alias("name")))

    lines = lines.select(
        *_DOCUMENT,
        run(forward, name(ahead, F.col("__names"), F.last("__backs").over(forward))).alias("__ahead"),
        run(backward, name(behind, F.first("__names").over(backward), F.col("__backs"))).alias("__behind"),
    )
    runs = lines.select(*_DOCUMENT, F.explode(F.array_distinct(F.array_compact(F.array("__ahead", "__behind")))).alias("run"))
    runs = runs.select(*_DOCUMENT, F.col("run.places")[0].alias("first"), "run.*").checkpoint()
    first = runs.groupBy("name").agg(F.min(F.struct(*_DOCUMENT, "first")).alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = runs.join(first, "name").where(F.struct(*_DOCUMENT, "first") > F.col("original"))
    return copies.select(*_DOCUMENT, F.explode("places").alias("place"))


def without_repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with later copies of repeated runs cut out of ``text``.

    All rows and columns stay. A document whose lines with words were all
    cut gets an empty text; a null text stays null.
    """
    gone = repeated_runs(documents, min_words).groupBy(*_DOCUMENT).agg(F.collect_set("place").alias("__gone"))
    gone = gone.select(F.col("__id").alias("__gone_id"), F.col("__hash").alias("__gone_hash"), "__gone")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__gone")
    words_left = F.exists(kept, lambda k: F.get(lines, k).rlike(r"\S"))
    text = F.when(words_left, F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")).otherwise("")
    joined = _keyed(documents).join(
        gone, F.col("__id").eqNullSafe(F.col("__gone_id")) & (F.col("__hash") == F.col("__gone_hash")), "left"
    )
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(text)
    return joined.withColumn("text", text).select(*documents.columns)
