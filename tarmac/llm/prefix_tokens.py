"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair encoding has a useful property: the encoding of a prefix is the
encoding of a shorter prefix and one more token, and there is exactly one
token for which the two stay apart when pairs are merged. So the counts of
all prefixes follow from left to right, each in a few look-ups. They answer
how long a text is in tokens, whether it fits a budget and where to cut it,
without encoding anything again.

The tables are worked out once for each distinct piece (a word with its
leading space, a run of signs) and kept while a task runs. A null text is
an empty text, which has no tokens.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.pieces import WITH_SPACES, byte_symbols, special_tokens, splitter
from tarmac.llm.words import SLICE_BYTES, slices

#: Pieces whose counts a task keeps; beyond that it starts anew, which costs time and changes nothing.
KEPT_PIECES = 700_000


class PrefixCounter(dict):
    """Token counts of pieces under one vocabulary; ``self[piece]`` is worked out when it is first asked for."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in definition["model"]["merges"]]
        halves = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        #: Tokens in the order of their merges; -1 marks the ending of a token that is none itself.
        self.numbers = {bytes([b]): b for b in range(256)}
        self.numbers |= {a + b: 256 + k for k, (a, b) in enumerate(halves)}
        self.halves = [(-1, -1)] * 256 + [(self.numbers[a], self.numbers[b]) for a, b in halves]
        self.merged = {pair: 256 + k for k, pair in enumerate(self.halves[256:])}
        self.endings: dict[bytes, int] = {}
        for token, number in self.numbers.items():
            for start in range(1, len(token)):
                self.endings.setdefault(token[start:], -1)
            self.endings[token] = number
        self.known_apart: dict[tuple[int, int], bool] = {}
        self.pieces = splitter(WITH_SPACES)
        self.special_texts, self.special = special_tokens(definition)

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay two tokens.

        Looks back in time: undo the later of the merges that made the two,
        and see whether the parts that then met would have merged first.
        Tokens are numbered in the order of their merges, and of equal
        merges the left one comes first.
        """
        a, b, before = left, right, len(self.halves)
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            if a < 256 and b < 256:
                return True
            if b >= a:
                before, b = b + 1, self.halves[b][0]
            else:
                before, a = a, self.halves[a][1]

    def extend(self, data: bytes, counts: list[int], last: list[int]) -> None:
        """Fill in the token count and the last token of each prefix of ``data`` beyond those given."""
        ending, known = self.endings.get, self.known_apart
        for end in range(len(counts), len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = ending(data[start:end])
                if token is None:
                    break
                if token < 0:
                    continue
                if start:
                    pair = last[start], token
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self.apart(*pair)
                    if not fits:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break

    def learn(self, pieces: set[str]) -> None:
        """Work out many pieces at once: in sorted order, each starts from the prefix it shares with the one before."""
        new = pieces.difference(self)
        if len(self) + len(new) > KEPT_PIECES:
            self.clear()
            new = pieces
        if len(self.known_apart) > 4 * KEPT_PIECES:
            self.known_apart.clear()
        before, counts, last = b"", [0], [-1]
        for piece in sorted(new):
            data, shared = piece.encode(), 0
            for a, b in zip(data, before):
                if a != b:
                    break
                shared += 1
            del counts[shared + 1 :], last[shared + 1 :]
            self.extend(data, counts, last)
            self[piece] = counts[-1]
            before = data

    def __missing__(self, piece: str) -> int:
        counts = [0]
        self.extend(piece.encode(), counts, [-1])
        self[piece] = counts[-1]
        return counts[-1]

    def split(self, text: str) -> tuple[list[str], list[int]]:
        """A text's pieces and their token counts; special tokens are pieces of one token."""
        if not any(s in text for s in self.special_texts):
            pieces = self.pieces(text)
            return pieces, list(map(self.__getitem__, pieces))
        pieces, counts = [], []
        for k, part in enumerate(self.special.split(text)):
            own = [part] if k % 2 else self.pieces(part)
            pieces += own
            counts += [1] if k % 2 else map(self.__getitem__, own)
        return pieces, counts

    def count(self, text: str) -> int:
        return sum(self.split(text)[1])

    def count_all(self, texts: list[str]) -> list[int]:
        special = [any(s in text for s in self.special_texts) for text in texts]
        pieces = [[] if odd else self.pieces(text) for odd, text in zip(special, texts)]
        self.learn(set().union(*pieces))
        return [self.count(text) if odd else sum(map(self.__getitem__, own)) for odd, text, own in zip(special, texts, pieces)]

    def counts_in(self, pieces: list[str], before: list[int], k: int) -> list[int]:
        """Token counts of the prefixes that end after each character of piece ``k``.

        Where a text ends can change how its last two pieces are split, as
        with spaces before a word or short endings. That is over after three
        characters; from there on, the piece's own table holds.
        """
        piece, lead, start = pieces[k], pieces[k - 1] if k else "", before[k - 1] if k else 0
        open_ones = len(piece) if piece in self.special_texts else min(3, len(piece))
        counts = [start + self.count(lead + piece[:n]) for n in range(1, open_ones + 1)]
        if open_ones < len(piece):
            table = [0]
            self.extend(piece.encode(), table, [-1])
            ends = accumulate(len(c.encode()) for c in piece)
            counts += [before[k] + table[end] for end in list(ends)[open_ones:]]
        return counts

    def prefix_counts(self, text: str) -> list[int]:
        """The token count of each prefix of a text, from the empty one to the whole."""
        pieces, counts = self.split(text)
        before = [0, *accumulate(counts)]
        return [0, *(n for k in range(len(pieces)) for n in self.counts_in(pieces, before, k))]

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        pieces, counts = self.split(text)
        before = [0, *accumulate(counts)]
        if before[-1] <= budget:
            return len(text)
        for k in range(min(bisect_left(before, budget + 1), len(pieces) - 1), -1, -1):
            fitting = [n for n, count in enumerate(self.counts_in(pieces, before, k), 1) if count <= budget]
            if fitting:
                return sum(map(len, pieces[:k])) + fitting[-1]
        return 0


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def token_counts(documents: DataFrame, tokenizer_json: str, budget: int) -> DataFrame:
    """Token counts of whole texts and where a budget would cut them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``chars_within``, the characters of the longest prefix that has at most
    ``budget`` tokens. ``tokenizer_json`` is the content of the vocabulary file.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            for part in slices(batch, size=4 * SLICE_BYTES):
                texts = part["text"].to_pylist()
                tokens = counter.count_all(texts)
                within = [len(t) if n <= budget else counter.longest_prefix(t, budget) for t, n in zip(texts, tokens)]
                yield pa.record_batch({"doc_id": part["doc_id"], "n_bytes": part["n_bytes"], "n_tokens": tokens, "chars_within": within})

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, chars_within long")


def prefix_token_counts(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``tokens``: the token count of each prefix, so ``tokens[n]`` is that of the first n characters."""

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            for k, text in enumerate(batch["text"]):
                counts = pa.array([counter.prefix_counts(text.as_py())], pa.list_(pa.int32()))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(k, 1), "tokens": counts})

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(tables, "doc_id long, tokens array<int>")
