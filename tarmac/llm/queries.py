"""The corpus operators applied to whole stored tables.

Each function takes a session and the folder that holds the tables, and
returns one row for each document, page or match.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    bpe,
    contamination,
    fill_in_middle,
    language,
    line_runs,
    min_max_copies,
    near_copies,
    prefix_tokens,
    pseudonyms,
    search,
    url_trust,
    whitening,
)

#: Where pages are allowed or blocked, with subdomains and all paths that begin so.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(of: int) -> Column:
    """A stable fold from 0 to ``of`` - 1 for each document; 0 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of)), F.lit(0))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned outside fold 2 of 4: doc_id, held_out, lang_pred, score, ambiguous."""
    documents = _table(spark, source_dir, "documents")
    model = language.fit(documents.where(_fold(4) != 2))
    return language.predict(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _tokenizer(name: str, folder: str | None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, source_dir: str, budget: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """The token count of every document, whether it exceeds the budget, and the characters that fit."""
    documents = _table(spark, source_dir, "documents")
    counts = prefix_tokens.token_counts(documents, _tokenizer("byte_bpe_50k.json", tokenizer_dir), budget)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "chars_within")


def encoded(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every document and the text they decode to."""
    found = bpe.encode(documents, _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return found.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


def document_encodings(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests stand for the ids and the decoded text."""
    return bpe.digests(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir))


def similar_document_search(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k documents that are most like each document whose id is divisible by 20: query_id, doc_id, score, rank."""
    documents = _table(spark, source_dir, "documents")
    queries = documents.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.top_documents(documents, queries, k)


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms for personal data, and how many pieces were found.

    Without a key a new one is drawn, so that nobody can turn the pseudonyms
    back, and those of two runs don't match.
    """
    return pseudonyms.pseudonymise(_table(spark, source_dir, "documents"), key or secrets.token_hex(16))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return near_copies.similar_documents(_table(spark, source_dir, "documents")).select("doc_id", "class_id", "links")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, also an edited one: doc_id, item_id, score."""
    found = contamination.passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "item_id", "score")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without later copies of runs of lines that have 50 words or more."""
    return line_runs.without_repeated_runs(_table(spark, source_dir, "documents")).select("doc_id", "text")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or by its host's links."""
    return url_trust.judge(_table(spark, source_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of texts at least 85% alike that each document is in, and whether it stands for it."""
    return min_max_copies.near_copies(_table(spark, source_dir, "documents"), n=5, percent=85)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on its 16 main components, each scaled to a variance of one."""
    return whitening.whitened(_table(spark, source_dir, "embeddings"), components=16)


def fill_in_middle_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training; digests stand for the training text and its original."""
    return fill_in_middle.digests(fill_in_middle.store(_table(spark, source_dir, "documents")))
