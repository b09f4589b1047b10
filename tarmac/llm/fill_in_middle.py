"""Turn texts into fill-in-the-middle training texts, from seekable compressed copies.

A text is stored as frames: pieces of 64 KiB that are compressed on their
own, each with the number of bytes, lines and characters up to its end. To
cut a text after a line, only the frame that holds this place is
decompressed. All other frames go into the result as they are, since
zstandard frames in a row are one zstandard stream. Digests and restored
texts are read from that stream piece by piece, so a very long text never
lies decompressed in memory as a whole.

A text of n lines is cut after two of 0 to n lines, which gives a prefix, a
middle and a suffix. Places and form depend only on the document's id and a
seed, so equal runs give equal results and copies of a text under other ids
are cut elsewhere. A null text counts as empty. Empty texts, and texts that
hold a mark already, keep their form. A null id counts as an empty string.
Repeated rows give repeated results. Columns besides doc_id and text are not
carried along.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tarmac.llm.words import slices

#: Bytes of text in a frame.
FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The marks in the order in which a form writes them.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAMES = pa.list_(pa.struct({"data": pa.binary(), "bytes": pa.int64(), "lines": pa.int64(), "chars": pa.int64()}))
_STORED = "doc_id long, frames array<struct<data binary, bytes long, lines long, chars long>>, marked boolean"
_ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


def _chars(data: bytes) -> int:
    """Characters that begin in these bytes of UTF-8."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def frames_of(data: bytes, size: int = FRAME) -> list[dict]:
    """The frames of a text, with counts of all that lies before their ends."""
    packer, frames, lines, chars = zstandard.ZstdCompressor(), [], 0, 0
    for start in range(0, len(data), size):
        piece = data[start : start + size]
        lines, chars = lines + piece.count(b"\n"), chars + _chars(piece)
        frames.append({"data": packer.compress(piece), "bytes": start + len(piece), "lines": lines, "chars": chars})
    if frames and not data.endswith(b"\n"):
        frames[-1]["lines"] += 1
    return frames


def store(documents: DataFrame) -> DataFrame:
    """Each text as compressed frames: ``doc_id``, ``frames`` and ``marked``, true if the text holds a mark."""

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [(t or "").encode() for t in part["text"].to_pylist()]
                marked = [any(mark in t for mark in (PREFIX, SUFFIX, MIDDLE)) for t in texts]
                frames = pa.array([frames_of(t) for t in texts], _FRAMES)
                yield pa.record_batch({"doc_id": part["doc_id"], "frames": frames, "marked": pa.array(marked, pa.bool_())})

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(stored, _STORED)


class _Stream:
    """A zstandard stream in the making, from new bytes and from frames that are taken over."""

    def __init__(self):
        self.frames, self.waiting = [], []

    def close(self) -> bytes:
        if self.waiting:
            self.frames.append(zstandard.ZstdCompressor().compress(b"".join(self.waiting)))
            self.waiting = []
        return b"".join(self.frames)

    def add(self, frames: list[dict], start: int, end: int) -> None:
        """Add a text's bytes from start to end; only frames that are cut are decompressed."""
        for i in range(bisect_left(frames, start + 1, key=lambda f: f["bytes"]), len(frames)):
            first, last = frames[i - 1]["bytes"] if i else 0, frames[i]["bytes"]
            if first >= end:
                return
            if start <= first and last <= end:
                self.close()
                self.frames.append(frames[i]["data"])
            else:
                piece = zstandard.ZstdDecompressor().decompress(frames[i]["data"])
                self.waiting.append(piece[max(start - first, 0) : end - first])


def _place(frames: list[dict], lines: int) -> tuple[int, int]:
    """The bytes and characters of a text's first lines."""
    if lines == 0:
        return 0, 0
    if lines == frames[-1]["lines"]:
        return frames[-1]["bytes"], frames[-1]["chars"]
    i = bisect_left(frames, lines, key=lambda f: f["lines"])
    before = frames[i - 1] if i else {"bytes": 0, "lines": 0, "chars": 0}
    piece = zstandard.ZstdDecompressor().decompress(frames[i]["data"])
    end = int(np.flatnonzero(np.frombuffer(piece, np.uint8) == 10)[lines - before["lines"] - 1]) + 1
    return before["bytes"] + end, before["chars"] + _chars(piece[:end])


def arrange(doc_id: int | None, frames: list[dict], marked: bool, seed: str, changed: int, suffix_first: int) -> tuple:
    """The number of lines, form, lengths of prefix and middle, and the training text as a zstandard stream."""
    lines, out = frames[-1]["lines"] if frames else 0, _Stream()
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, change, order = struct.unpack(">4I", digest[:16])
    if not lines or marked or change % 100 >= changed:
        out.frames = [f["data"] for f in frames]
        return lines, "plain", None, None, out.close()
    cuts = sorted((one % (lines + 1), two % (lines + 1)))
    (a, a_chars), (b, b_chars) = _place(frames, cuts[0]), _place(frames, cuts[1])
    form = "spm" if order % 100 < suffix_first else "psm"
    parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, frames[-1]["bytes"])}
    for mark in FORMS[form]:
        out.waiting.append(mark)
        out.add(frames, *parts[mark])
    return lines, form, a_chars, b_chars - a_chars, out.close()


def pieces(stream: bytes, start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The text of a zstandard stream from byte start to byte end, in pieces of bounded size."""
    at = 0
    with zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True) as reader:
        while (end is None or at < end) and (piece := reader.read(FRAME)):
            if at + len(piece) > start:
                yield piece[max(start - at, 0) : None if end is None else end - at]
            at += len(piece)


def restored(stream: bytes, form: str) -> Iterator[bytes]:
    """The original text of a training text, in pieces, from the marks that it holds."""
    if form == "plain":
        yield from pieces(stream)
        return
    places, window, start = {}, b"", 0
    for piece in pieces(stream):
        window = window[-2:] + piece
        for mark in FORMS[form]:
            if mark not in places and mark in window:
                places[mark] = start + window.index(mark)
        start += len(window) - min(len(window), 2)
    ends = dict(zip(FORMS[form], [*(places[mark] for mark in FORMS[form][1:]), None]))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from pieces(stream, places[mark] + len(mark), ends[mark])


def _sha256(parts: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def _arranged(stored: DataFrame, results: str, finish, seed: str, changed: int, suffix_first: int) -> DataFrame:
    names = [*(c.split()[0] for c in _ARRANGED.split(", ")), *(c.split()[0] for c in results.split(", "))]
    kinds = {"form": pa.string(), "output": pa.binary(), "output_sha256": pa.string(), "restored_sha256": pa.string()}
    schema = pa.schema([(name, kinds.get(name, pa.int64())) for name in names])

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(start, 256).to_pylist():
                    *facts, stream = arrange(row["doc_id"], row["frames"], row["marked"], seed, changed, suffix_first)
                    rows.append((row["doc_id"], *facts, *finish(stream, facts[1])))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return stored.select("doc_id", "frames", "marked").mapInArrow(arranged, f"{_ARRANGED}, {results}")


def fill_in_middle(stored: DataFrame, seed: str = "7", changed: int = 100, suffix_first: int = 50) -> DataFrame:
    """The training text of each stored text.

    ``changed`` is the percentage of texts that are cut, and ``suffix_first``
    that of these in which the suffix comes first. Returns ``doc_id``; ``n``,
    the text's lines; ``form``, which is plain, psm or spm; ``prefix_chars``
    and ``middle_chars``, null for plain; and ``output``, the training text
    as a zstandard stream.
    """
    return _arranged(stored, "output binary", lambda stream, form: (stream,), seed, changed, suffix_first)


def digests(stored: DataFrame, seed: str = "7", changed: int = 100, suffix_first: int = 50) -> DataFrame:
    """As :func:`fill_in_middle`, with digests of the training text and of the text restored from it."""

    def finish(stream: bytes, form: str) -> tuple[str, str]:
        return _sha256(pieces(stream)), _sha256(restored(stream, form))

    return _arranged(stored, "output_sha256 string, restored_sha256 string", finish, seed, changed, suffix_first)
