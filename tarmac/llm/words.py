"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, in
lower case. Hashing works on the bytes of a whole Arrow array, so its cost
does not depend on how many words or texts there are. Two different words
share a hash with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20
#: Bytes that are hashed at once.
BLOCK_BYTES = 1 << 17

#: Bytes of ASCII letters and digits and of all other characters beyond ASCII.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def power(direction: str, n: int) -> np.ndarray:
    """The first n powers of the hash's base, or of its inverse modulo 2^64."""
    if len(_powers[direction]) < n:
        base = _BASE if direction == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[direction] = np.cumprod(steps)
    return _powers[direction][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass(frozen=True)
class Words:
    """hashes of all words in a row; those of text i are hashes[at[i]:at[i + 1]]."""

    hashes: np.ndarray
    at: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words within a text, and where each text's runs start."""
        h, count = self.hashes, np.maximum(np.diff(self.at) - n + 1, 0)
        at = np.concatenate([[0], np.cumsum(count)])
        if not at[-1]:
            return np.zeros(0, np.uint64), at
        rolled = h[: len(h) - n + 1].copy()
        for k in range(1, n):
            rolled = rolled * np.uint64(_BASE) + h[k : len(h) - n + 1 + k]
        inside = np.repeat(self.at[:-1] - at[:-1], count) + np.arange(at[-1])
        return mix(rolled[inside]), at


def hash_words(texts: pa.Array, word_byte: np.ndarray = WORD_BYTE, lower: Callable[[pa.Array], pa.Array] = pc.utf8_lower) -> Words:
    """Hash the words of each text; a null text has none.

    ``word_byte`` says which of the 256 bytes belong to words. The bytes are
    worked on in blocks, so besides the text itself memory is taken by its
    words only, however long it is.
    """
    data, at = utf8_bytes(lower(texts))
    up, down = power("up", BLOCK_BYTES), power("down", BLOCK_BYTES)
    begins, shifts, totals = [], [], {"begin": [], "end": []}
    total, scale, back, before = 0, 1, 1, False
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES]
        inside = np.concatenate([[before], word_byte[block]])
        cut = np.zeros(len(block), bool)
        cut[at[np.searchsorted(at, start) : np.searchsorted(at, start + len(block))] - start] = True
        begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        # Sums of all bytes times powers of the base, up to each place; a word is the difference of two.
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block + np.uint64(1)) * up[: len(block)], out=sums[1:])
        sums = sums * np.uint64(scale) + np.uint64(total)
        begins.append(begin + start)
        shifts.append(down[begin] * np.uint64(back))
        totals["begin"].append(sums[begin])
        totals["end"].append(sums[end])
        total, before = int(sums[-1]), bool(inside[-1])
        scale, back = (f * pow(_BASE, e * len(block), 1 << 64) % (1 << 64) for f, e in ((scale, 1), (back, -1)))
    if not begins:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    if before:
        totals["end"].append(np.array([total], np.uint64))
    hashes = mix((np.concatenate(totals["end"]) - np.concatenate(totals["begin"])) * np.concatenate(shifts))
    return Words(hashes, np.searchsorted(np.concatenate(begins), at))


def sums_by_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum the values of each text; 0 for a text without any."""
    total = np.zeros((len(at) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        total[full] = np.add.reduceat(values, at[full], axis=0, dtype=np.float64)
    return total
