"""Clean a document corpus and encode it, in stages.

Each stage reads what the one before it kept, so a lost executor costs at
most the work of one stage. Stages take a session, the documents and the
folder of the other tables; all but the last return the documents' columns.
Columns that documents have besides doc_id and text are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import contamination, line_runs, near_copies, queries, toxicity
from tarmac.sinks.files import shared_dir


def drop_toxic(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that are rather toxic than not."""
    model = queries.fit_toxicity(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.without_toxic(documents, model)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Cut later copies of long runs of lines; a document of which nothing is left goes."""
    had_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    marked = documents.withColumn("__had_words", had_words)
    kept = line_runs.without_repeated_runs(marked)
    return kept.where(~F.col("__had_words") | (F.col("text") != "")).select(*documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.without_near_copies(documents)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return contamination.without_passages(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document that is left, and the text they decode to."""
    return queries.encoded(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, source_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
