"""Join texts whose sets of word n-grams are similar, and put them in classes.

Two texts are linked if the Jaccard similarity of their sets of n-grams
reaches a threshold. The search takes four steps:

1. Texts with the same words are one text with a number of copies.
2. Texts that agree in a band of MinHash values are candidates. Their other
   values are compared a few at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold is below a tolerance.
3. What is left joins texts in candidate groups. Within these, the exact
   similarity of every pair decides.
4. Linked texts, and texts linked through others, form a class.

A large group is dealt out in blocks, so that each task compares two blocks.
Tasks return counts of links and a few links that hold a class together,
never all pairs.

Words are those of :mod:`tarmac.llm.words`. A text shorter than n words has
one n-gram of all its words. Texts that are null or have no words are linked
to nothing. A pair right at the threshold shares a band with a probability
of 1 - 3e-6; wrong drops are bounded by the tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import Words, hash_words, mix, power, slices
from tarmac.operators.graph import connected_components
from tarmac.sinks.files import checkpoint_dir

BANDS, ROWS = 24, 4
VALUES = BANDS * ROWS
#: MinHash values compared before pairs are dropped again.
STEP = 16
TOLERANCE = 1e-5
#: Texts in a block of a large bucket or group.
BLOCK = 512
PAIRS_AT_ONCE = 1 << 18

_random = np.random.default_rng(11)
_FLIPS = _random.integers(0, 1 << 32, VALUES, np.uint32)
_FACTORS = _random.integers(0, 1 << 31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)


def _sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text; a text of fewer words has one of all its words."""
    grams, at = words.grams(n)
    short = np.flatnonzero((np.diff(words.at) > 0) & (np.diff(at) == 0))
    if len(short):
        grams = np.insert(grams, at[short], _text_keys(words)[short])
        at = at + np.searchsorted(short, np.arange(len(at)))
    return grams, at


def _text_keys(words: Words) -> np.ndarray:
    """A hash of each text's sequence of words."""
    length, keys = np.diff(words.at), np.zeros(len(words.at) - 1, np.uint64)
    full = np.flatnonzero(length)
    if len(full):
        place = np.arange(len(words.hashes)) - np.repeat(words.at[:-1], length)
        keys[full] = np.add.reduceat(words.hashes * power("up", int(length.max()))[place], words.at[full])
    return mix(keys + length.astype(np.uint64))


def _signatures(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text; all texts have n-grams."""
    x, out = (grams >> np.uint64(32)).astype(np.uint32), np.empty((VALUES, len(at) - 1), np.uint32)
    y = np.empty_like(x)
    for k in range(VALUES):
        np.multiply(np.bitwise_xor(x, _FLIPS[k], out=y), _FACTORS[k], out=y)
        np.minimum.reduceat(y, at[:-1], out=out[k])
    return out.T


def _sketch(n: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part["text"])
                full = np.diff(words.at) > 0
                grams, at = _sets(words, n)
                values = np.zeros((part.num_rows, VALUES), np.uint32)
                if full.any():
                    values[full] = _signatures(grams, at[np.append(full, True)])
                band = mix((values[:, ::2].astype(np.uint64) << np.uint64(32)) | values[:, 1::2])
                band = mix(band[:, ::2] * np.uint64(3) + band[:, 1::2] + np.arange(BANDS, dtype=np.uint64))
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "row": part["row"],
                    "key": pa.array(_text_keys(words).view(np.int64), mask=~full),
                    "bands": pa.array(list(band.view(np.int64)), pa.list_(pa.int64())),
                    "values": pa.array([v.tobytes() for v in values.astype(np.uint16)], pa.binary()),
                })

    return sketched


def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """How many of the compared MinHash values must match for a pair to stay.

    With every similarity equally likely beforehand, the posterior
    probability of at least ``threshold`` after m matches in n values is
    that of at most m successes in n + 1 trials with that chance.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups from rows that are sorted by the column ``group``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        group = table["group"].to_numpy()
        last = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def _blocks(members: DataFrame, by: str) -> DataFrame:
    """Deal the members of each group to tasks that compare two of its blocks.

    Adds ``group``, a number for each such task, and ``side``: 0 and 1 for
    members of two different blocks, which are compared across, 2 for those
    of one block, which are compared with each other. ``members`` has the
    group's size as ``size``.
    """
    count = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("key", F.lit("block")), count)
    dealt = members.withColumn("__own", own).withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    low, high = F.least("__own", "__other"), F.greatest("__own", "__other")
    side = F.when(F.col("__own") == F.col("__other"), 2).when(F.col("__own") == low, 0).otherwise(1)
    return dealt.withColumns({"group": F.xxhash64(by, low, high), "side": side.cast("int")}).drop("__own", "__other")


def _pairs(group: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs to compare, as places of rows, a bounded number at a time."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ends = np.repeat(np.append(starts[1:], len(group)), np.diff(np.append(starts, len(group))))
    later = ends - np.arange(len(group)) - 1
    part = np.cumsum(later) // PAIRS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(group)]
    for a, b in zip(cuts, cuts[1:]):
        left = np.repeat(np.arange(a, b), later[a:b])
        if len(left):
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later[a:b]) - later[a:b], later[a:b])
            apart = (side[left] == 2) | (side[left] != side[right])
            yield left[apart], right[apart]


def _link(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Roots after linking pairs: the first place that each place is linked to, directly or through others."""
    while True:
        a, b = root[left], root[right]
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root[left], root[right]):
            return root


def _compare(threshold: float):
    """Candidate links between the members of buckets, by their MinHash values."""
    least = {k: least_matches(k, threshold) for k in range(STEP, VALUES + 1, STEP)}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            keys = table["key"].to_numpy()
            values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint16).reshape(-1, VALUES)
            root = np.arange(len(keys))
            for left, right in _pairs(table["group"].to_numpy(), table["side"].to_numpy()):
                matches = np.zeros(len(left), np.int64)
                for k in range(0, VALUES, STEP):
                    matches += (values[left, k : k + STEP] == values[right, k : k + STEP]).sum(axis=1)
                    stay = matches >= least[k + STEP]
                    left, right, matches = left[stay], right[stay], matches[stay]
                root = _link(root, left, right)
            linked = np.flatnonzero(root != np.arange(len(keys)))
            yield pa.record_batch({"src": keys[linked], "dst": keys[root[linked]]})

    return compared


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, number = owner[shared[number]], (np.cumsum(shared) - 1)[number[shared[number]]]
    common, order = np.zeros((len(sets), len(sets)), np.float32), np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(number, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], number[a:b] - first] = 1
        common += has @ has.T
    return common


def _verify(threshold: float):
    """Exact links within candidate groups: for each text their number, and a text of the same class."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group = table["group"].to_numpy()
            cuts = [*np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                own = table.slice(a, b - a)
                keys, side, copies = own["key"].to_numpy(), own["side"].to_numpy(), own["copies"].to_numpy()
                sets = [np.frombuffer(s, np.uint64) for s in own["grams"].to_pylist()]
                sizes, common = np.array([len(s) for s in sets]), _common(sets)
                linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
                linked &= (side[:, None] == 2) & ~np.eye(len(keys), dtype=bool) | (side[:, None] != side)
                root = _link(np.arange(len(keys)), *np.nonzero(linked))
                yield pa.record_batch({"src": keys, "dst": keys[root], "links": linked @ copies})

    return verified


def _gram_sets(n: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, at = _sets(hash_words(part["text"]), n)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(at, at[1:])]
                columns = {c: part[c] for c in ("key", "component", "size", "copies")}
                yield pa.record_batch(columns | {"grams": pa.array(sets, pa.binary())})

    return listed


def similar_documents(documents: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each row of ``documents``, with its class and its number of links.

    Returns ``doc_id``; ``row``, a hash of the text that tells rows of one id
    apart; ``class_id``, the smallest id of the class; ``links``, the number
    of other documents that are similar enough, copies included; and
    ``leader``, true for the document that stands for its class. Rows with
    the same id and text count as copies and are all leaders if one is.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    sketches = rows.mapInArrow(_sketch(n), "doc_id long, row long, key long, bands array<long>, values binary").checkpoint()
    texts = (
        sketches.where("key is not null")
        .groupBy("key")
        .agg(
            F.min(F.struct("doc_id", "row")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("bands").alias("bands"),
            F.any_value("values").alias("values"),
        )
        .checkpoint()
    )

    buckets = texts.select("key", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = buckets.join(sizes, "bucket").join(texts.select("key", "values"), "key")
    dealt = _blocks(members, "bucket").select("group", "side", "key", "values")
    near = dealt.repartition("group").sortWithinPartitions("group", "key").mapInArrow(_compare(threshold), "src long, dst long")
    groups = connected_components(near).withColumnRenamed("node", "key")

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    wanted = groups.join(sizes, "component").join(texts.select("key", "first", "copies"), "key")
    wanted = wanted.select("key", "component", "size", "copies", F.col("first.doc_id").alias("id"), F.col("first.row").alias("row"))
    found = rows.join(wanted, "row").where(F.col("doc_id").eqNullSafe(F.col("id")))
    sets = found.select("key", "component", "size", "copies", "text").mapInArrow(
        _gram_sets(n), "key long, component long, size long, copies long, grams binary"
    )
    dealt = _blocks(sets.dropDuplicates(["key"]), "component").select("group", "side", "key", "copies", "grams")
    exact = dealt.repartition("group").sortWithinPartitions("group", "key")
    exact = exact.mapInArrow(_verify(threshold), "src long, dst long, links long").checkpoint()

    links = exact.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    classes = connected_components(exact.where("src <> dst")).withColumnRenamed("node", "key")
    classed = texts.select("key", "first", "copies").join(classes, "key", "left").join(links, "key", "left")
    classed = classed.withColumn("class", F.coalesce("component", "key"))
    leaders = classed.groupBy("class").agg(F.min("first").alias("leader"))
    classed = classed.join(leaders, "class").select(
        "key", "leader", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    return (
        sketches.select("doc_id", "row", "key")
        .join(classed, "key", "left")
        .select(
            "doc_id",
            "row",
            F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("class_id"),
            F.coalesce("links", F.lit(0)).alias("links"),
            (F.col("key").isNull() | F.col("leader").eqNullSafe(F.struct("doc_id", "row"))).alias("leader"),
        )
    )


def without_near_copies(documents: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns; documents without words all stay."""
    leaders = similar_documents(documents, n, threshold).where("leader").select(F.col("doc_id").alias("__id"), F.col("row").alias("__row"))
    keyed = documents.withColumn("__text", F.xxhash64("text"))
    same = (F.col("__text") == F.col("__row")) & F.col("doc_id").cast("long").eqNullSafe(F.col("__id"))
    kept = keyed.join(leaders, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).select(*documents.columns)
