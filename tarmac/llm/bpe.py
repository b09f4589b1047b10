"""Byte-pair encoding and decoding with boundaries that the vocabulary forces.

If two neighbouring bytes occur inside no token, no merge ever joins them,
so every encoding has a cut there. Words are cut at all such places, the
fragments are encoded independently, each distinct one once, and the token
ids are put together again. Most fragments come back in many words, so few
texts need new work.

The result is that of the vocabulary's own library, without tokens added at
the ends, truncation or padding. A null text is an empty text and has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tarmac.llm.pieces import WITHOUT_SPACES, Differences, byte_symbols, special_tokens, splitter
from tarmac.llm.words import SLICE_BYTES, slices

#: Words a task remembers; beyond that it starts anew, which costs time and changes nothing.
KEPT_WORDS = 600_000
_LIBRARY_LOWER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


def _lower(text: str) -> str:
    # Letter by letter: a sigma at the end of a word is no special case.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class FragmentEncoder:
    """Encodes lower-cased words under a vocabulary that marks word ends."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        model, self.end = definition["model"], definition["model"]["end_of_word_suffix"]
        self.symbols = {b: c for c, b in byte_symbols().items()}
        self.special_texts, self.special = special_tokens(definition)
        self.names = {n: t for t, n in model["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
        self.special_ids = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.joined = {pair for token in model["vocab"] for pair in pairwise(token.removesuffix(self.end))}
        plain = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None}
        plain |= {"pre_tokenizer": None, "post_processor": None, "decoder": None}
        self.last = Tokenizer.from_str(json.dumps(plain | {"model": model}))
        self.inner = Tokenizer.from_str(json.dumps(plain | {"model": model | {"end_of_word_suffix": None}}))
        self.pieces = splitter(WITHOUT_SPACES)
        self.other_case = Differences(_lower, _LIBRARY_LOWER)
        #: The ids (four bytes each) and the tokens of each word.
        self.known: dict[str, tuple[bytes, str]] = {}

    def cut(self, word: str) -> list[str]:
        """The fragments of a word, in the vocabulary's symbols for bytes."""
        text = word if word.isascii() and word.isprintable() else "".join(map(self.symbols.__getitem__, word.encode()))
        if self.joined.issuperset(pairwise(text)):
            return [text]
        cuts = [0, *(k for k, pair in enumerate(pairwise(text), 1) if pair not in self.joined), len(text)]
        return [text[a:b] for a, b in pairwise(cuts)]

    def fragments(self, texts: set[str], encoder: Tokenizer) -> dict[str, tuple[bytes, str]]:
        texts = list(texts)
        encoded = encoder.encode_batch_fast(texts, add_special_tokens=False)
        return {t: (array("I", e.ids).tobytes(), self.decode(e.ids)) for t, e in zip(texts, encoded)}

    def learn(self, words: set[str]) -> None:
        """Encode the distinct fragments of new words, and put the words together from them."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = words
        cut = {word: self.cut(word) for word in new}
        last = self.fragments({own[-1] for own in cut.values()}, self.last)
        inner = self.fragments({f for own in cut.values() if len(own) > 1 for f in own[:-1]}, self.inner)
        for word, own in cut.items():
            if len(own) == 1:
                self.known[word] = last[own[0]]
            else:
                ids, tokens = zip(*(inner[f] for f in own[:-1]), last[own[-1]])
                self.known[word] = b"".join(ids), " ".join(tokens)

    def words(self, text: str) -> list[str]:
        newer = not text.isascii() and self.other_case.among(text)
        return self.pieces(_LIBRARY_LOWER.normalize_str(text) if newer else _lower(text))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Token ids (little-endian, 32 bits each) and decoded text of each text."""
        parts = [self.special.split(t) if any(s in t for s in self.special_texts) else [t] for t in texts]
        words = [[self.words(part) for part in own[::2]] for own in parts]
        self.learn(set().union(*(w for own in words for w in own)))
        for own, split in zip(words, parts):
            found = []
            for k, part in enumerate(own):
                found += map(self.known.__getitem__, part)
                found += [(self.special_ids[x].to_bytes(4, "little"), x) for x in split[2 * k + 1 : 2 * k + 2]]
            yield b"".join(map(itemgetter(0), found)), " ".join(map(itemgetter(1), found))

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> FragmentEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    return FragmentEncoder(tokenizer_json)


def _rows(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def encode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` (the token ids of the whole text) and ``decoded`` (the text they decode to)."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for part in slices(batch):
                ids, decoded = zip(*encoder.encode(part["text"].to_pylist()))
                ids = pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids], pa.list_(pa.int32()))
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": ids, "decoded": pa.array(decoded)})

    return _rows(documents).mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")


def digests(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded text, to compare encodings by."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for part in slices(batch, size=4 * SLICE_BYTES):
                found = [
                    (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
                    for ids, text in encoder.encode(part["text"].to_pylist())
                ]
                n, ids, text = zip(*found)
                yield pa.record_batch({"doc_id": part["doc_id"], "n_tokens": n, "ids_sha256": ids, "decoded_sha256": text})

    return _rows(documents).mapInArrow(digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
