"""Find passages of benchmark items in documents, also when they were edited.

Documents are aligned with items by the method of Smith and Waterman, which
allows for words that were changed, left out or put in. The score is the
share of the best possible alignment, 1 for a whole copy.

An item's rarest words are the seeds of the search. A score of s needs at
least the share s of the item's words in the document. So of its rarest
words, taken until a few more than the share 1 - s are together, any match
holds those few, close together. Only such places are aligned. This loses no match,
however it was edited and however short the item is.

Texts stay where they are: tasks join their words to an index of the items'
seeds. Of a large benchmark, a group of items of bounded size is looked for
at a time, each in one pass over the documents.

Null texts, and items without words, are in no match. Rows that repeat an id
and text count once. Very long texts are looked through in steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import Words, hash_words, slices
from tarmac.sinks.files import checkpointed

#: Rare words of an item that a match must hold, beyond those that it may lack.
SEEDS = 4
#: Words of the corpus are counted in so many slots.
COUNT_SLOTS = 1 << 18
#: Items are looked for in groups of about so many words, which bounds what a task holds of them.
ITEM_WORDS = 1 << 21
#: Words of texts that are looked up at once.
STEP = 1 << 18
MATCH, MISMATCH, GAP = 2, 1, 1


def alignment(item: np.ndarray, text: np.ndarray) -> float:
    """The score of the best local alignment of two sequences of words, as a share of the item's own."""
    best, row, slope = 0, np.zeros(len(text) + 1, np.int64), GAP * np.arange(len(text) + 1)
    for word in item:
        step = np.zeros_like(row)
        step[1:] = np.maximum(row[:-1] + np.where(text == word, MATCH, -MISMATCH), row[1:] - GAP)
        # A gap in the item continues from any earlier place in this row.
        row = np.maximum(np.maximum.accumulate(np.maximum(step, 0) + slope) - slope, 0)
        best = max(best, int(row.max()))
    return best / (MATCH * max(len(item), 1))


@lru_cache(1024)
def _word_counts(item: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different words of an item and how often it has each."""
    return np.unique(np.frombuffer(item, np.uint64), return_counts=True)


def best_alignment(item: np.ndarray, text: np.ndarray, least_score: float) -> float:
    """The score of :func:`alignment` if it reaches ``least_score``, else less than that.

    Words of the text between matches cost points, so such an alignment spans
    a bounded number of words. The text is cut into blocks of that length,
    and only two blocks in a row that hold enough of the item's words are
    aligned.
    """
    if not len(item):
        return 0.0
    span = int(len(item) * (1 + MATCH * (1 - least_score) / min(MISMATCH, GAP))) + 1
    words, times = _word_counts(item.tobytes())
    place = np.minimum(np.searchsorted(words, text), len(words) - 1)
    known = words[place] == text
    at = np.flatnonzero(known)
    if times[np.bincount(place[at], minlength=len(words)) > 0].sum() < least_score * len(item) - 1e-9:
        return 0.0
    # Window k holds blocks k - 1 and k.
    windows = np.concatenate([at // span, at // span + 1])
    held = np.unique(windows * len(words) + np.tile(place[at], 2))
    enough = np.flatnonzero(np.bincount(held // len(words), times[held % len(words)]) >= least_score * len(item) - 1e-9)
    best = 0.0
    for k in enough:
        window = slice(max(k - 1, 0) * span, (k + 1) * span)
        # A word of the text matches, if the item has it at all, or costs a mismatch or gap.
        worth = np.cumsum(np.append(0, np.where(known[window], MATCH, -min(MISMATCH, GAP))))
        if (worth - np.minimum.accumulate(worth)).max() >= least_score * MATCH * len(item) - 1e-9:
            best = max(best, alignment(item, text[window]))
    return best


@dataclass(frozen=True)
class Items:
    """Items whose words lie in a row, those of item i at words[at[i]:at[i + 1]], and an index of their seeds.

    The seeds are in order; entries[first[k]:first[k + 1]] are the items that
    have seed k, and times says how often each has it. A match of item i lies
    within two blocks of span[i] words in a row and holds needed[i] seeds.
    """

    ids: pa.Array
    words: np.ndarray
    at: np.ndarray
    seeds: np.ndarray
    first: np.ndarray
    entries: np.ndarray
    times: np.ndarray
    needed: np.ndarray
    span: np.ndarray


def _index(ids: pa.Array, items: list[bytes], often: np.ndarray, least_score: float) -> Items:
    """Take each item's rarest words as its seeds; ``often`` holds the corpus count of each slot of words."""
    words, size = np.frombuffer(b"".join(items), np.uint64), np.array([len(x) // 8 for x in items])
    at = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(items)), size)
    order = np.lexsort((words, often[_slots(words)], owner))
    word, item = words[order], owner[order]
    begin = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (item[1:] != item[:-1])]))
    times = np.diff(np.append(begin, len(words)))
    word, item = word[begin], item[begin]
    missing = size - np.ceil(size * least_score - 1e-9).astype(np.int64)
    # Seeds are taken, the rarest first, until some more than a match may lack are together.
    chosen = begin - at[item] < missing[item] + SEEDS
    word, item, times = word[chosen], item[chosen], times[chosen]
    needed = np.bincount(item, times, len(items)).astype(np.int64) - missing
    by_word = np.argsort(word, kind="stable")
    seeds, first = np.unique(word[by_word], return_index=True)
    span = (size * (1 + MATCH * (1 - least_score) / min(MISMATCH, GAP))).astype(np.int64) + 1
    return Items(ids, words, at, seeds, np.append(first, len(word)), item[by_word], times[by_word], needed, span)


def _slots(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def _windows(items: Items, words: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Where texts hold enough seeds of an item: the item, and the first and last place of the window."""
    seed = np.minimum(np.searchsorted(items.seeds, words), len(items.seeds) - 1)
    hit = np.flatnonzero(items.seeds[seed] == words)
    first = items.first[seed[hit]]
    many = items.first[seed[hit] + 1] - first
    entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
    item = items.entries[entry]
    blocks = int(place[-1]) + 2 if len(place) else 2
    block = item * blocks + np.repeat(place[hit], many) // items.span[item]
    order = np.lexsort((entry, block))
    block, entry = block[order], entry[order]
    # A seed counts once in a block, however often it is there.
    new = np.append(True, (block[1:] != block[:-1]) | (entry[1:] != entry[:-1]))[: len(block)]
    block, entry = block[new], entry[new]
    begin = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
    held = np.add.reduceat(items.times[entry], begin) if len(begin) else begin
    block = block[begin]
    # A window is a block and the one before it.
    held[1:] += np.where(block[1:] == block[:-1] + 1, held[:-1], 0)
    item, block = block // blocks, block % blocks
    enough = held >= items.needed[item]
    for i, k in zip(item[enough].tolist(), block[enough].tolist()):
        yield i, (k - 1) * int(items.span[i]), (k + 1) * int(items.span[i])


def _matches(items: Items, texts: Words, least_score: float) -> dict[tuple[int, int], float]:
    """The best score of each text and item that reaches the least one."""
    best: dict[tuple[int, int], float] = {}
    widest = 2 * int(items.span.max())
    for start in range(0, len(texts.hashes), STEP):
        # Windows that the end of a step cuts are whole in the next one.
        begin = max(start - widest, 0)
        words = texts.hashes[begin : start + STEP]
        text = np.searchsorted(texts.at, np.arange(begin, begin + len(words)), "right") - 1
        # Texts are so far apart that no window holds words of two.
        place = np.arange(len(words)) + (text - text[0]) * widest
        for item, low, high in _windows(items, words, place):
            a, b = np.searchsorted(place, (low, high))
            score = best_alignment(items.words[items.at[item] : items.at[item + 1]], words[a:b], least_score)
            if score >= least_score:
                pair = int(text[a]), item
                best[pair] = max(best.get(pair, 0.0), score)
    return best


def _search(items: Items, least_score: float):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                best = _matches(items, hash_words(part["text"]), least_score)
                text, item = np.array(list(best), np.int64).reshape(-1, 2).T
                columns = {c: part[c].take(pa.array(text)) for c in ("doc_id", "document")}
                yield pa.record_batch(columns | {"item_id": items.ids.take(pa.array(item)), "score": pa.array(best.values(), pa.float64())})

    return found


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item as hashes of its words, in place of the text."""
    for batch in batches:
        for part in slices(batch):
            words = hash_words(part["text"])
            sequences = pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.at, words.at[1:])], pa.binary())
            yield part.drop_columns(["text"]).append_column("words", sequences)


def _slots_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in batch["words"]:
            yield pa.record_batch({"slot": np.unique(_slots(np.frombuffer(words.as_py(), np.uint64)))})


def _count_slots(wanted: np.ndarray):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch):
                often += np.bincount(_slots(hash_words(part["text"]).hashes), minlength=COUNT_SLOTS)
        yield pa.record_batch({"slot": wanted, "often": often[wanted]})

    return counted


def _corpus_counts(rows: DataFrame, items: DataFrame) -> np.ndarray:
    """How often the corpus has the words of each slot that items use; words that share one only look more common."""
    wanted = items.select("words").mapInArrow(_slots_held, "slot long").distinct().toArrow()["slot"].to_numpy()
    counts = rows.select("text").mapInArrow(_count_slots(wanted), "slot long, often long").groupBy("slot").agg(F.sum("often").alias("often")).toArrow()
    often = np.zeros(COUNT_SLOTS, np.int64)
    often[counts["slot"].to_numpy()] = counts["often"].to_numpy()
    return often


def passages(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.6) -> DataFrame:
    """The benchmark items that each document holds: ``doc_id``, ``item_id``, ``score`` and ``document``.

    ``document`` is a hash of id and text, which tells rows of one id apart.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    items = checkpointed(items.mapInArrow(_words, "item_id long, words binary").where(F.length("words") > 0))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("document", F.xxhash64("doc_id", "text"))
    rows = rows.where("text is not null")
    schema = "doc_id long, document long, item_id long, score double"

    size = items.agg(F.coalesce(F.sum(F.length("words")), F.lit(0))).first()[0] // 8
    if not size:
        return documents.sparkSession.createDataFrame([], schema)
    often, groups = _corpus_counts(rows, items), -(-size // ITEM_WORDS)
    found = []
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("words"), F.lit(groups)) == group).toArrow()
        if own.num_rows:
            index = _index(own["item_id"].combine_chunks(), own["words"].to_pylist(), often, least_score)
            found.append(rows.mapInArrow(_search(index, least_score), schema))
    return reduce(DataFrame.unionAll, found).dropDuplicates(["document", "item_id"])


def without_passages(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.6) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    held = passages(documents, benchmark, least_score).select(F.col("document").alias("__held")).distinct()
    keyed = documents.withColumn("__document", F.xxhash64(F.col("doc_id").cast("long"), F.col("text")))
    return keyed.join(held, F.col("__document") == F.col("__held"), "left_anti").select(*documents.columns)
