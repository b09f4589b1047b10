"""Split texts into the pieces that byte-pair encoders work on separately."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex
from tokenizers import Regex, normalizers

#: Letters, numbers and white space: of all characters, and of the first 256, for which a simpler pattern does.
_ALL = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_LATIN = {"L": "A-Za-zªµºÀ-ÖØ-öø-ÿ", "N": "0-9²³¹¼½¾", "S": "\t-\r \x85\xa0"}

_SHORT_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d|"
#: Words, numbers and signs with the space before them, and other white space.
WITH_SPACES = _SHORT_ENDINGS + " ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
#: Words, single digits and runs of signs, without white space.
WITHOUT_SPACES = _SHORT_ENDINGS + "[{L}]+|[{N}]|[^{S}{L}{N}]+"


class Differences:
    """Characters that the tokenizer library treats differently from Python, whose Unicode tables are of another year.

    Each character is compared once, when a text first has it, behind a
    letter with a mark above, so that an unlike order of marks shows too.
    """

    def __init__(self, ours: Callable[[str], str], library: normalizers.Normalizer):
        self.ours, self.library = ours, library.normalize_str
        self.seen: set[str] = {"\n"}
        self.found: dict[str, str] = {}

    def among(self, text: str) -> dict[str, str]:
        """Those characters of a text, and what the library makes of each."""
        characters = set(text)
        new = list(characters - self.seen)
        if new:
            lines = "\n".join(f"a\u0315{c}" for c in new)
            pairs = zip(new, self.ours(lines).split("\n"), self.library(lines).split("\n"), strict=True)
            self.found |= {c: theirs[-1] for c, own, theirs in pairs if own != theirs}
            self.seen.update(new)
        return {c: self.found[c] for c in characters & self.found.keys()}


#: A letter, a number and a sign that stand for all others of their kind.
_KINDS = {r"\p{L}": "é", r"\p{N}": "²", r"[^\s\p{L}\p{N}]": "¤"}


def _kinds(text: str) -> str:
    for kind, one in _KINDS.items():
        text = regex.sub(kind, one, text)
    return text


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists the pieces of a text under one of the patterns above."""
    any_text = regex.compile(pattern.format(**_ALL))
    latin_text = re.compile(pattern.format(**_LATIN)).findall
    library = normalizers.Sequence([normalizers.Replace(Regex(kind), one) for kind, one in _KINDS.items()])
    other_kind = Differences(_kinds, library)

    def pieces(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            others = other_kind.among(text)
            if not others:
                return any_text.findall(text)
            return [text[slice(*m.span())] for m in any_text.finditer(text.translate(str.maketrans(others)))]
        return latin_text(text)

    return pieces


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def special_tokens(definition: dict) -> tuple[list[str], regex.Pattern | None]:
    """The special tokens of a vocabulary file, and a pattern that cuts them out of a text."""
    found = sorted((t["content"] for t in definition["added_tokens"]), key=len, reverse=True)
    return found, regex.compile("(" + "|".join(map(regex.escape, found)) + ")") if found else None
