"""Language identification with error-correcting output codes.

Each language gets a codeword of bits, chosen so that any two differ in
many places. For each bit, a binary classifier over runs of three bytes
tells the languages with a 1 from those with a 0. A text's bits are decoded
to the language whose codeword loses least, where a confident wrong bit
costs much and an unsure one little. So a few wrong classifiers do no harm,
and a text whose two best languages lose nearly the same is flagged as
ambiguous.

A text that is null or has no letters is in no language and gets ``und``
with a score of 0, as does every text if no language was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import SLICE_BYTES, slices, sums_by_text, utf8_bytes

UNDETERMINED = "und"
#: Runs of three bytes are hashed to so many slots, however much text there is.
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS

#: Letters in lower case, bytes of other alphabets as they are, everything else a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
_LETTERS[65:91] += 32


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language.

    Up to five languages get every way to part them in two; more get the
    best of many random codes, by the least distance between two rows.
    """
    if languages <= 5:
        parts = np.arange(max(1, 2 ** (languages - 1) - 1))
        rows = [np.ones(len(parts), int)] + [parts >> k & 1 for k in range(languages - 1)]
        return np.array(rows)[:languages] * 2 - 1
    random, bits = np.random.default_rng(7), 8 * int(np.ceil(np.log2(languages)))
    codes = (random.integers(0, 2, (languages, bits)) * 2 - 1 for _ in range(200))
    return min(codes, key=lambda c: ((c @ c.T) - bits * np.eye(languages)).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    #: For each slot and bit, how much it speaks for a 1, in units of a typical text's evidence.
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of the best language, its probability and that of the second best, for each text."""
        slots, at = _slots(texts)
        bits = sums_by_text(self.weights[slots], at) / np.maximum(np.diff(at), 1)[:, None]
        loss = np.logaddexp(0, -4 * bits[:, None, :] * self.codes[None]).sum(axis=2)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        top = np.sort(odds, axis=1)
        return best, top[:, -1], top[:, -2] if odds.shape[1] > 1 else np.zeros(len(best))


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all runs of three bytes within a text, without those around a space, and where each text starts."""
    data, at = utf8_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros_like(at)
    x = _LETTERS[data]
    runs = (x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA6B) ^ x[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    use = x[1:-1] != 32
    for back in (1, 2):
        over = at[1:-1] - back
        use[over[(over >= 0) & (over < len(use))]] = False
    place = np.flatnonzero(use)
    return (runs[place] >> np.uint32(32 - SLOT_BITS)).astype(np.int64), np.searchsorted(place, at)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text`` and a non-null ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                slots, at = _slots(part["text"])
                names, number = np.unique(part["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                joint = np.bincount(np.repeat(number, np.diff(at)) * SLOTS + slots, minlength=len(names) * SLOTS)
                for name, own in zip(names.tolist(), joint.reshape(-1, SLOTS)):
                    counts[name] = counts.get(name, 0) + own
        for name, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "slot": seen.astype(np.int32), "n": own[seen]})

    known = labelled.select("text", "lang").where("lang is not null and text is not null")
    counted = known.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names, number = np.unique(counted["lang"].to_numpy().astype(str), return_inverse=True)
    codes = codewords(len(names)) if len(names) else np.zeros((0, 1), int)
    shares = np.full((len(names), SLOTS), 0.5)
    shares[number, counted["slot"].to_numpy()] += counted["n"].to_numpy()
    shares /= shares.sum(axis=1, keepdims=True)
    if len(names) < 2:
        return LanguageModel(names.tolist(), codes, np.zeros((SLOTS, codes.shape[1]), np.float32))
    ones, zeros = np.maximum(codes, 0), np.maximum(-codes, 0)
    mean = lambda side: (side / np.maximum(side.sum(axis=0), 1)).T @ shares
    weights = np.log(np.maximum(mean(ones), 1e-12) / np.maximum(mean(zeros), 1e-12)).T
    typical = np.abs(shares @ weights).mean(axis=0)
    return LanguageModel(names.tolist(), codes, (weights / np.maximum(typical, 1e-9)).astype(np.float32))


def predict(documents: DataFrame, model: LanguageModel, ambiguous_from: float = 0.25) -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the probability of that
    language) and ``ambiguous``, true if the second best language has a
    probability of at least ``ambiguous_from``.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES // 2):
                best, score, second = model.predict(part["text"])
                letters = part["letters"].to_numpy(zero_copy_only=False)
                names = [model.languages[k] if own else UNDETERMINED for k, own in zip(best, letters)]
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "lang_pred": pa.array(names, pa.string()),
                    "score": np.where(letters, score, 0.0), "ambiguous": letters & (second >= ambiguous_from),
                })

    letters: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col("doc_id").cast("long"), "text", letters.alias("letters"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double, ambiguous boolean")
