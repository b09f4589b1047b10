"""Exact top-k search by BM25 with an inverted index.

The documents are indexed in shards, and the queries are kept in blocks in the
same form. Each block meets each shard once, so index and queries are stored
once however many of them there are, while the comparisons grow with both.

For a block and a shard, words that are common in both are multiplied as
matrices of single precision; postings add what the other words are worth.
The result is right to a known share of itself. Documents that may be among
the k best are scored again in double precision, from all their words. The
k-th best score of earlier shards is a bound for later ones. Scores use the
statistics of all documents, so the best of all shards together are exactly
the best of all documents.

A query is the set of distinct words of a text. Scores that are equal to
nine digits after the point are in the order of ids, null first. Texts with the
same words are scored once in a shard, which keeps the first k of their ids, as
no others can be among the best. Texts that are null or have no words are never
found, and as queries they find nothing. Rows that repeat an id and text
are found as often as they are there. A shard ends at a number of words or
documents, so long texts make it no larger; a longer text is a shard of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import hash_words, slices
from tarmac.sinks.files import checkpoint_dir

K1, B = 1.2, 0.75
#: A shard has so many documents at most, and ends at about so many words. Documents are numbered in 16 bits.
SHARD_DOCUMENTS = 1 << 14
SHARD_WORDS = 1 << 22
#: A part of the index covers about so many bytes of text, or less.
PART_BYTES = 1 << 27
#: A block has about so many queries at most, and about so many bytes of text.
BLOCK_QUERIES = 1 << 12
BLOCK_BYTES = 1 << 24
#: Queries whose scores for a shard are in memory at once.
QUERIES_AT_ONCE = 1 << 8
#: So many words at most are multiplied as matrices, if more than this share of all pairs of query and text have them.
COMMON_WORDS, PAIR_SHARE = 384, 1 / 512
#: Scores are compared to so many digits after the point.
DIGITS = 9

#: An index in columns. By id: ids, given (0 for null). By text: kept (its ids), length. By word, in order of
#: hashes: words, found (rows that have it), held (texts that have it). By word and text: text, times.
INDEX = {
    "ids": np.int64, "given": np.uint8, "kept": np.int64, "length": np.int64,
    "words": np.uint64, "found": np.int64, "held": np.int64, "text": np.uint16, "times": np.uint32,
}
#: What is kept of the index of queries.
ASKED = ("ids", "kept", "words", "held", "text")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    total = np.cumsum(lengths)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + lengths, lengths)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def index_texts(ids: pa.Array, hashes: np.ndarray, length: np.ndarray, keep: int | None = None) -> dict[str, np.ndarray]:
    """The columns of ``INDEX`` for texts with these ids, words and numbers of words; ``keep`` ids of equal texts are kept."""
    full = np.flatnonzero(length)
    at = _starts(length)[full]
    # Hashes are spread evenly, so texts with the same sum have the same words.
    sums = np.add.reduceat(hashes, at) if len(full) else hashes
    _, first, text, copies = np.unique(sums, return_index=True, return_inverse=True, return_counts=True)

    given = np.asarray(ids.is_valid())[full]
    number = np.asarray(ids.fill_null(0), np.int64)[full]
    order = np.lexsort((number, given, text))
    place = np.arange(len(order)) - np.repeat(_starts(copies)[:-1], copies)
    order = order[place < (keep or len(order))]

    own = _ranges(at[first], length[full][first])
    owner = np.repeat(np.arange(len(first)), length[full][first])
    by_word = np.argsort(hashes[own], kind="stable")
    words, owner = hashes[own][by_word], owner[by_word]
    begins = np.append(True, words[1:] != words[:-1])[: len(words)]
    entry = np.flatnonzero(begins | np.append(True, owner[1:] != owner[:-1])[: len(words)])
    times, owner = np.diff(np.append(entry, len(words))), owner[entry]
    begin = np.flatnonzero(begins[entry])
    return {
        "ids": number[order], "given": given[order], "kept": np.bincount(text[order], minlength=len(first)), "length": length[full][first],
        "words": words[entry][begin], "found": np.add.reduceat(copies[owner], begin) if len(begin) else begin,
        "held": np.diff(np.append(begin, len(entry))), "text": owner, "times": times,
    }


class Shard:
    """An index that answers queries; it is made of documents (``doc_id``, ``text``) or of the columns of their index."""

    def __init__(self, documents: pa.Table | dict[str, np.ndarray], mean_length: float):
        if isinstance(documents, pa.Table):
            parts = [hash_words(p["text"]) for b in documents.to_batches() for p in slices(b)]
            hashes = np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in parts)])
            length = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.at) for p in parts)])
            documents = index_texts(documents["doc_id"].combine_chunks(), hashes, length)
        self.given = documents["given"].astype(bool)
        self.ids = pa.array(documents["ids"], mask=~self.given)
        self.number, self.kept, self.id_at = documents["ids"], documents["kept"], _starts(documents["kept"])
        self.words, self.held, self.word_at = documents["words"], documents["held"], _starts(documents["held"])
        self.text, times = documents["text"].astype(np.int64), documents["times"]
        self.worth = times * (K1 + 1) / (times + K1 * (1 - B + B * documents["length"] / max(mean_length, 1e-9))[self.text])

    def best(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for distinct words, as places in ``ids``, and their scores, best first."""
        return next(self.answers(words, weights, np.arange(len(words)), np.array([0, len(words)]), np.zeros((1, k))))

    def answers(self, words: np.ndarray, weights: np.ndarray, own: np.ndarray, at: np.ndarray, best: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``best`` returns, for many queries; query i has the words at places ``own[at[i]:at[i + 1]]``.

        ``best`` has the k best scores that are known for each query, and is
        brought up to date. Documents below them all are left out.
        """
        texts, queries = len(self.kept), len(at) - 1
        place = np.searchsorted(self.words, words)
        known = place < len(self.words)
        known[known] = self.words[place[known]] == words[known]
        place = np.where(known, place, 0)
        held = np.where(known, np.append(self.held, 0)[place], 0)
        begin = self.word_at[place]
        weight = np.zeros(len(self.words))
        weight[place[known]] = weights[known]
        adds = self.worth * np.repeat(weight, self.held)

        shared = held * np.bincount(own, minlength=len(words))
        common = np.argsort(-shared, kind="stable")[:COMMON_WORDS]
        common = common[shared[common] > PAIR_SHARE * texts * queries]
        column = np.full(len(words), -1)
        column[common] = np.arange(len(common))
        entries = _ranges(begin[common], held[common])
        exact = np.zeros((texts, len(common)))
        exact[self.text[entries], np.repeat(np.arange(len(common)), held[common])] = adds[entries]
        table = exact.T.astype(np.float32)
        # Nothing is negative, so a sum in single precision is wrong by a share of itself at most.
        near = 1 - (len(common) + 8) * 2.0**-22

        for start in range(0, queries, QUERIES_AT_ONCE):
            many = min(QUERIES_AT_ONCE, queries - start)
            some = own[at[start] : at[start + many]]
            query = np.repeat(np.arange(many), np.diff(at[start : start + many + 1]))
            asked = np.zeros((many, len(common)), np.float32)
            asked[query[column[some] >= 0], column[some[column[some] >= 0]]] = 1
            for i, (has, rough) in enumerate(zip(asked, asked @ table), start):
                mine = own[at[i] : at[i + 1]]
                mine = mine[(column[mine] < 0) & (held[mine] > 0)]
                entries = _ranges(begin[mine], held[mine])
                rest = np.bincount(self.text[entries], adds[entries], texts)
                rough = rough + rest
                # Lower scores may still be equal to the k-th when rounded.
                k, least = best.shape[1], best[i].min() - 10.0**-DIGITS
                found = np.flatnonzero((rough > 0) & (rough >= least * near))
                if len(found) > k:
                    found = found[rough[found] >= np.partition(rough[found], -k)[-k] * near - 10.0**-DIGITS]
                scores = rest[found] + exact[found] @ has
                found, scores = found[scores >= least], scores[scores >= least]
                yield self._first(found, scores, best[i])

    def _first(self, texts: np.ndarray, scores: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first documents with these texts, and their scores, which are added to the best."""
        ids = np.minimum(self.kept[texts], len(best))
        places, scores = _ranges(self.id_at[texts], ids), np.repeat(scores, ids)
        order = np.lexsort((self.number[places], self.given[places], -np.round(scores, DIGITS)))[: len(best)]
        best[:] = np.sort(np.concatenate([best, scores[order]]))[-len(best) :]
        return places[order], scores[order]


def _indexer(rows: int, keep: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn ``id`` and ``text`` into indexes of so many rows at most, each in one row."""

    def packed(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, hashes, length = zip(*parts)
        length = np.concatenate(length)
        index = index_texts(pa.concat_arrays(ids), np.concatenate(hashes), length, keep)
        columns = {name: pa.array([index[name].astype(kind).tobytes()], pa.binary()) for name, kind in INDEX.items()}
        return pa.record_batch({"n_texts": [int((length > 0).sum())], "n_words": [int(length.sum())], **columns})

    def indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, size = [], 0, 0
        for batch in batches:
            for part in slices(batch):
                for start in range(0, part.num_rows, rows):
                    piece = part.slice(start, rows)
                    words = hash_words(piece["text"])
                    if parts and (held + piece.num_rows > rows or size + len(words.hashes) > SHARD_WORDS):
                        yield packed(parts)
                        parts, held, size = [], 0, 0
                    parts.append((piece["id"], words.hashes, np.diff(words.at)))
                    held, size = held + piece.num_rows, size + len(words.hashes)
        if parts:
            yield packed(parts)

    return indexes


def _column(batch: pa.RecordBatch, name: str, row: int, prefix: str = "") -> np.ndarray:
    return np.frombuffer(batch[prefix + name][row].as_buffer(), INDEX[name])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield pa.record_batch({"word": _column(batch, "words", row).view(np.int64), "n": _column(batch, "found", row)})


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            words = _column(batch, "words", row).view(np.int64)
            yield pa.record_batch({"block": np.full(len(words), batch["block"][row].as_py()), "place": np.arange(len(words)), "word": words})


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each query: ``query_id``, ``doc_id``, ``score`` and ``rank`` from 1.

    ``queries`` has ``query_id`` and ``text``. Ids of queries are distinct
    and not null; other queries are left out or answered as one.
    """
    checkpoint_dir(documents.sparkSession)
    schema = ", ".join(["n_texts long", "n_words long", *(f"{name} binary" for name in INDEX)])
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    # Each part of the index meets each block in a task of its own, which finds k documents for a query and
    # may hold all shards of the part at once.
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(4 * documents.sparkSession.sparkContext.defaultParallelism, volume // PART_BYTES)
    index = rows.mapInArrow(_indexer(SHARD_DOCUMENTS, k), schema).repartition(parts, F.xxhash64("words")).checkpoint()
    counts = index.agg(F.sum("n_texts").alias("texts"), F.sum("n_words").alias("words")).first()
    texts = counts["texts"] or 0
    mean_length = (counts["words"] or 0) / max(texts, 1)

    asked = queries.select(F.col("query_id").cast("long").alias("id"), "text").where("id is not null")
    size = asked.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(-(-size["rows"] // BLOCK_QUERIES), -(-(size["bytes"] or 0) // BLOCK_BYTES), 1)
    asked = asked.groupBy("id").agg(F.concat_ws("\n", F.collect_set("text")).alias("text")).repartition(blocks)
    # Blocks differ somewhat in size, so one is cut only at twice the mean.
    asked = asked.mapInArrow(_indexer(2 * BLOCK_QUERIES), schema).withColumn("block", F.monotonically_increasing_id()).checkpoint()

    known = index.select("words", "found").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = F.coalesce("n", F.lit(0))
    weight: Column = F.log(1 + (F.lit(texts) - found + 0.5) / (found + 0.5))
    weights = asked.select("block", "words").mapInArrow(_block_words, "block long, place long, word long").join(known, "word", "left")
    weights = weights.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", weight.alias("weight")))).alias("of"))
    asked = asked.select("block", *(F.col(name).alias(f"asked_{name}") for name in ASKED))
    asked = asked.join(weights.select("block", F.col("of.weight").alias("weights")), "block").repartition(blocks).checkpoint()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        askers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard({name: _column(batch, name, row) for name in INDEX}, mean_length)
                ids, kept, words, held, text = (_column(batch, name, row, "asked_") for name in ASKED)
                own = np.repeat(np.arange(len(words)), held)[np.argsort(text, kind="stable")]
                at, block = _starts(np.bincount(text, minlength=len(kept))), batch["block"][row].as_py()
                if block not in best:
                    best[block], found[block], askers[block] = np.zeros((len(kept), k)), [], (ids.copy(), kept.copy())
                answers = shard.answers(words, batch["weights"][row].values.to_numpy(), own, at, best[block])
                places, scores = zip(*answers) if len(kept) else ([np.zeros(0, np.int64)], [np.zeros(0)])
                query, places = np.repeat(np.arange(len(places)), [len(p) for p in places]), np.concatenate(places)
                found[block].append((query, shard.number[places], shard.given[places], np.concatenate(scores)))
        for block, parts in found.items():
            query, number, given, score = (np.concatenate(part) for part in zip(*parts))
            order = np.lexsort((number, given, -np.round(score, DIGITS), query))
            many = np.bincount(query, minlength=len(best[block]))
            order = order[np.arange(len(order)) - np.repeat(_starts(many)[:-1], many) < k]
            # Queries with the same words have the same answer.
            ids, kept = askers[block]
            many = np.minimum(many, k)
            owner = np.repeat(np.arange(len(kept)), kept)
            order = order[_ranges(_starts(many)[owner], many[owner])]
            columns = {"query_id": np.repeat(ids, many[owner]), "doc_id": pa.array(number[order], mask=~given[order]), "score": score[order]}
            yield pa.record_batch({**columns, "order": -np.round(score[order], DIGITS)})

    pairs = index.crossJoin(asked.hint("shuffle_replicate_nl"))
    best = pairs.mapInArrow(answer, "query_id long, doc_id long, score double, order double")
    first = F.struct("order", "doc_id", "score")
    best = best.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(first)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "best")).select(
        "query_id", "best.doc_id", "best.score", (F.col("rank") + 1).alias("rank")
    )
