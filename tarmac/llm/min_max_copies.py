"""Find near copies of texts by min-max hashing.

Two texts are linked if their sets of word n-grams have a Jaccard similarity
of at least a given percentage, and texts that are linked, also through
others, are one component.

1. Texts with equal sets are one text with a number of copies.
2. Each hash function gives two values of a set: its smallest and its largest
   hash. Both agree between two sets as often as the sets are similar, so
   half the hash functions give a full signature, and since the two seldom
   fail together its estimates vary less.
3. Texts that agree in a band of values are compared by whole signatures.
   Those that may be similar enough form candidate groups.
4. Within these groups the full sets decide.

In steps 3 and 4 a large group is dealt to tasks in blocks, and the text that
has most in common with the others, its hub, goes to every block. Only texts
that are not linked to the hub are compared with the blocks of others, so the
work of a group of near copies grows with its size and not with its square.

Words are separated by ASCII white space, and A to Z count as lower case. A
text of fewer than n words has one n-gram of all its words. Null texts and
texts without words are linked to nothing. Rows with the same id are rows of
their own; a null id is never a component's smallest if there is another.
Very long texts are handled like all others. Two sets with a similarity right
at 85% agree in no band with a probability below 1e-6; none are lost otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.near_copies import _whole_groups as whole_groups
from tarmac.llm.words import WORD_BYTE, hash_words, mix, slices
from tarmac.operators.graph import connected_components
from tarmac.sinks.files import checkpointed

#: Two bands use the same hash functions, one their smallest and one their largest values.
BANDS, ROWS = 36, 7
HASHES = BANDS // 2 * ROWS
#: Chance to drop two sets that are just similar enough when signatures are compared.
TOLERANCE = 1e-7
#: Texts of a group that one task compares by signatures, and n-grams that one task compares exactly.
SIGNATURES_AT_ONCE, GRAMS_AT_ONCE = 1 << 13, 1 << 20
#: Keys that hold more than one in so many rows are looked up by broadcast, so there are at most so many.
HOT_KEYS = 10_000

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_NO_SPACE = np.isin(np.arange(len(WORD_BYTE)), _SPACES, invert=True)
_random = np.random.default_rng(5)
_FLIPS = _random.integers(0, 1 << 32, HASHES, np.uint32)
_FACTORS = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The set of word n-grams of each text, as sorted hashes."""
    words = hash_words(texts, _NO_SPACE, pc.ascii_lower)
    grams, at = words.grams(n)
    sets = []
    for i in range(len(texts)):
        own = words.hashes[words.at[i] : words.at[i + 1]]
        if 0 < len(own) < n:
            # Words at other places of a sequence are other values.
            place = mix(np.arange(1, len(own) + 1, dtype=np.uint64))
            sets.append(mix(np.sum(mix(own ^ place), keepdims=True) + np.uint64(len(own))))
        else:
            sets.append(np.unique(grams[at[i] : at[i + 1]]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest and largest hash of each set for every hash function; no set may be empty."""
    x, starts = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), np.cumsum([0, *map(len, sets[:-1])])
    values, hashed = np.empty((len(sets), 2, HASHES), np.uint32), np.empty_like(x)
    for k in range(HASHES):
        np.multiply(np.bitwise_xor(x, _FLIPS[k], out=hashed), _FACTORS[k], out=hashed)
        values[:, 0, k] = np.minimum.reduceat(hashed, starts)
        values[:, 1, k] = np.maximum.reduceat(hashed, starts)
    return values


def _band_keys(values: np.ndarray) -> np.ndarray:
    banded, keys = values.reshape(len(values), BANDS, ROWS).astype(np.uint64), np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + banded[:, :, k])
    return keys.view(np.int64)


def _sketch(n: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = gram_sets(part["text"], n)
                full = np.array([len(s) > 0 for s in sets])
                bands, low = np.zeros((len(sets), BANDS), np.int64), np.zeros((len(sets), 2 * HASHES), np.uint8)
                if full.any():
                    values = signatures([s for s in sets if len(s)])
                    bands[full], low[full] = _band_keys(values), values.reshape(len(values), -1).astype(np.uint8)
                keys = mix(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "row": part["row"],
                    "key": pa.array(keys, mask=~full),
                    "grams": pa.array([len(s) for s in sets], pa.int64()),
                    "bands": pa.array(list(bands), pa.list_(pa.int64())),
                    "data": pa.array([v.tobytes() for v in low], pa.binary()),
                })

    return sketched


def look_up(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with the one row that ``table`` has for each key.

    ``total`` is the number of rows and the table's ``size`` that of each
    key. The few keys that hold many rows are broadcast, so that these rows
    stay in the tasks that have them.
    """
    often = F.col("size") * HOT_KEYS > total
    hot, rest = F.broadcast(table.where(often)), table.where(~often)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rest, key))


def least_agreeing(percent: int, tolerance: float = TOLERANCE) -> int:
    """How many values of two signatures must agree for their sets to be compared exactly."""
    count, share, below = 2 * HASHES, percent / 100, 0.0
    for m in range(count + 1):
        below += comb(count, m) * share**m * (1 - share) ** (count - m)
        if below > tolerance:
            return m
    return count


Near = Callable[[int, np.ndarray], np.ndarray]


def _alike(percent: int) -> Callable[[list[bytes]], Near]:
    least = least_agreeing(percent)

    def prepared(data: list[bytes]) -> Near:
        values = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1)
        return lambda i, others: np.count_nonzero(values[others] == values[i], axis=1) >= least

    return prepared


def _similar(percent: int) -> Callable[[list[bytes]], Near]:
    def prepared(data: list[bytes]) -> Near:
        sizes = np.array([len(d) // 8 for d in data])
        names, grams = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        starts = np.cumsum(sizes) - sizes

        def near(i: int, others: np.ndarray) -> np.ndarray:
            has = np.zeros(len(names), np.int64)
            has[grams[starts[i] : starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(has[grams], starts)[others]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return near

    return prepared


def reach(count: int, near: Near) -> np.ndarray:
    """For each text the first one that it is linked to, directly or through others.

    A text is compared only with those that nothing has reached yet.
    """
    root, unseen = np.arange(count), np.arange(count)
    while len(unseen):
        first, unseen = unseen[0], unseen[1:]
        waiting = [first]
        while waiting and len(unseen):
            hit = near(waiting.pop(), unseen)
            root[unseen[hit]] = first
            waiting += unseen[hit].tolist()
            unseen = unseen[~hit]
    return root


def reach_from(sources: np.ndarray, near: Near) -> np.ndarray:
    """As :func:`reach`, by comparing only the texts that ``sources`` marks with all others."""
    root, every = np.arange(len(sources)), np.arange(len(sources))
    for i in np.flatnonzero(sources):
        linked = np.unique(root[near(i, every) | (every == i)])
        root[np.isin(root, linked)] = linked[0]
    return root


def _compare(prepare: Callable[[list[bytes]], Near], across: bool):
    """Links within the groups of ``task``: from each text to another of its class, and whether the hub is of another."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            task, keys, groups = (table[c].to_numpy() for c in ("group", "key", "of"))
            marked, data, roots = table["marked"].to_numpy(), table["data"].to_pylist(), np.arange(len(keys))
            cuts = [*np.flatnonzero(np.append(True, task[1:] != task[:-1])).tolist(), len(task)]
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    near = prepare(data[a:b])
                    roots[a:b] = a + (reach_from(marked[a:b], near) if across else reach(b - a, near))
            # Rows are sorted so that a group's hub is its first row.
            hub = np.repeat(cuts[:-1], np.diff(cuts))
            yield pa.record_batch({"of": groups, "src": keys, "dst": keys[roots], "loose": roots != roots[hub]})

    return compared


def _dealt(rows: DataFrame, *places: Column) -> DataFrame:
    """Rows in the tasks that compare them, those that are marked first."""
    tasks = rows.withColumn("group", F.xxhash64("of", *places)).select("group", "of", "key", "marked", "data")
    return tasks.repartition("group").sortWithinPartitions("group", F.desc("marked"), "key")


def links(members: DataFrame, prepare: Callable[[list[bytes]], Near]) -> DataFrame:
    """Links that connect all similar members of each group: ``src``, ``dst``.

    Members have their group as ``of``, its number of ``blocks``, a ``key``,
    the ``data`` to compare, and ``marked``, true for the group's hub.
    """
    schema, own = "of long, src long, dst long, loose boolean", F.pmod(F.xxhash64("key"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    once = members.withColumn("__block", F.explode(F.when(F.col("marked"), every).otherwise(F.array(own))))
    found = checkpointed(_dealt(once, F.col("__block")).mapInArrow(_compare(prepare, False), schema))

    # What the hub doesn't reach may still be linked to members of other blocks.
    large = members.where("blocks > 1")
    loose = found.where("loose").select("of", F.col("src").alias("key")).distinct()
    loose = large.drop("marked").join(loose, ["of", "key"]).withColumn("marked", F.lit(True))
    parts = loose.groupBy("of").agg(F.ceil(F.count(F.lit(1)) * F.max("blocks") / F.max("size")).alias("parts"))
    parts = F.broadcast(parts)
    part = F.pmod(F.xxhash64("key", F.lit("part")), F.col("parts"))
    sources = loose.join(parts, "of").withColumns({"__block": F.explode(every), "__part": part})
    others = large.withColumn("marked", F.lit(False)).join(parts, "of")
    others = others.withColumns({"__block": own, "__part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))})
    crossed = _dealt(sources.unionByName(others), F.col("__block"), F.col("__part")).mapInArrow(_compare(prepare, True), schema)
    return found.unionByName(crossed).where("src <> dst").select("src", "dst")


def near_copies(documents: DataFrame, n: int = 5, percent: int = 85) -> DataFrame:
    """The component of each row of ``documents``.

    Returns ``doc_id``; ``n_shingles``, the size of the text's set;
    ``component_id``, the smallest id of the component; and ``kept``, true
    for the document that has this id.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    schema = "doc_id long, row long, key long, grams long, bands array<long>, data binary"
    sketches = checkpointed(rows.mapInArrow(_sketch(n), schema))
    texts = checkpointed(
        sketches.where("key is not null")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("smallest"),
            F.min(F.struct("doc_id", "row")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            *[F.any_value(c).alias(c) for c in ("grams", "bands", "data")],
        )
    )
    total = texts.count()

    # Bands in which just the same texts agree are compared once.
    bucketed = texts.select("key", F.explode("bands").alias("of"))
    buckets = bucketed.groupBy("of").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("key")).alias("members"), F.min("key").alias("hub")
    )
    buckets = buckets.where("size > 1").groupBy("size", "members", "hub").agg(F.min("of").alias("of"), F.count(F.lit(1)).alias("times"))
    # A text is in a bucket of each band, so not even a bucket with all texts holds a large share of these rows.
    members = checkpointed(bucketed.join(buckets.drop("members"), "of"))
    compared = members.join(texts.select("key", "data"), "key").withColumns(
        {"marked": F.col("key") == F.col("hub"), "blocks": F.ceil(F.col("size") / SIGNATURES_AT_ONCE)}
    )
    candidates = connected_components(links(compared, _alike(percent))).select(F.col("node").alias("key"), F.col("component").alias("of"))

    # The hub is the text that shares bands with the most others.
    shared = members.groupBy("key").agg(F.sum(F.col("size") * F.col("times")).alias("shared"))
    candidates = checkpointed(candidates.join(shared, "key").join(texts.select("key", "first", "grams"), "key"))
    groups = candidates.groupBy("of").agg(
        F.count(F.lit(1)).alias("size"), F.sum("grams").alias("weight"), F.max(F.struct("shared", "key"))["key"].alias("hub")
    )
    wanted = look_up(candidates.select("of", "key", "first"), checkpointed(groups), "of", total)
    wanted = wanted.select("of", "key", "size", "weight", "hub", F.col("first.doc_id").alias("__id"), F.col("first.row").alias("row"))
    found = rows.join(wanted, "row").where(F.col("doc_id").eqNullSafe(F.col("__id"))).dropDuplicates(["key"])
    exact = found.select(
        "of",
        "key",
        "size",
        (F.col("key") == F.col("hub")).alias("marked"),
        F.ceil(F.col("weight") / GRAMS_AT_ONCE).alias("blocks"),
        "text",
    )

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = pa.array([s.tobytes() for s in gram_sets(part["text"], n)], pa.binary())
                yield part.drop_columns(["text"]).append_column("data", sets)

    sets = checkpointed(exact.mapInArrow(with_sets, "of long, key long, size long, marked boolean, blocks long, data binary"))
    classes = connected_components(links(sets, _similar(percent))).withColumnRenamed("node", "key")

    classed = checkpointed(texts.select("key", "smallest", "copies").join(classes, "key", "left").withColumn("component", F.coalesce("component", "key")))
    smallest = classed.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("smallest").alias("component_id"))
    placed = look_up(classed.drop("smallest"), checkpointed(smallest), "component", total)
    placed = checkpointed(placed.select("key", F.col("copies").alias("size"), "component_id"))
    full = look_up(sketches.where("key is not null").select("doc_id", "grams", "key"), placed, "key", sketches.count())
    empty = sketches.where("key is null").select("doc_id", "grams", F.col("doc_id").alias("component_id"))
    return full.select("doc_id", "grams", "component_id").unionByName(empty).select(
        "doc_id",
        F.col("grams").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
