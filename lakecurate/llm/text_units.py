"""Encode texts unit by unit, each distinct unit once.

The split pattern of the byte-level vocabularies never joins a visible
character with white space after it, nor a letter with an ASCII character behind
it that is none.  A run of white space together with the visible characters
behind it, or with the Latin letters that they begin with, can therefore be
encoded on its own, and the ids of a text are the ids of its units in order.
Words repeat far more than texts do, so a cache of units saves most of the work.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

# The split pattern the byte-level vocabularies are used with.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Unicode's White_Space characters: what \s means in that pattern.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_UNIT = re.compile(rf"[{WHITE}]*+[{LATIN}]++(?![^\x00-\x7f])|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


class UnitCache[V]:
    """What is computed for text units, each once as long as it stays in use.

    ``compute`` takes a list of distinct units and ``size`` tells the bytes that a
    value takes.  The cache holds about ``cache_bytes``: when its newer half is
    full, it becomes the older half, and units that aren't used again from there
    are dropped.  The size changes no result.
    """

    UNIT_BYTES = 120  # what a unit takes besides its characters and its value

    def __init__(self, compute: Callable[[list[str]], Iterable[V]], size: Callable[[V], int], cache_bytes: int):
        self._compute, self._size, self._half_bytes = compute, size, cache_bytes // 2
        self._newer: dict[str, V] = {}
        self._older: dict[str, V] = {}
        self._newer_bytes = 0

    def _learn(self, found: dict[str, V]) -> None:
        self._newer.update(found)
        self._newer_bytes += self.UNIT_BYTES * len(found) + sum(map(len, found)) + sum(map(self._size, found.values()))

    def values_of(self, split: list[list[str]]) -> dict[str, V]:
        """A table that holds at least all units of ``split``; the new ones are computed together."""
        if self._newer_bytes >= self._half_bytes:
            self._older, self._newer, self._newer_bytes = self._newer, {}, 0
        missing = set().union(*split).difference(self._newer)
        older = self._older
        self._learn({unit: older[unit] for unit in missing if unit in older})
        new = list(missing.difference(older))
        if new:
            self._learn(dict(zip(new, self._compute(new), strict=True)))
        return self._newer


class UnitEncoder:
    """Turns texts into ids as little-endian unsigned 32-bit bytes; ``encode_units`` encodes distinct units."""

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]], cache_bytes: int = 48 << 20):
        self._cache = UnitCache(encode_units, sys.getsizeof, cache_bytes)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode a batch of texts."""
        split = [_UNIT.findall(text) for text in texts]
        known = self._cache.values_of(split)
        return [b"".join(map(known.__getitem__, units)) for units in split]


class LineEncoder:
    """Encodes many units in one call of the library, one unit a line.

    A line break is a token of its own between units of visible characters with
    at most one blank before them, and no such unit holds its id, so the ids can
    be cut apart again.  Units with other white space are encoded one by one.
    """

    _PLAIN = re.compile(f" ?[^{WHITE}]++")

    def __init__(self, tokenizer: Tokenizer, lines: int = 500):
        self._tokenizer, self._lines = tokenizer, lines
        self._break, = tokenizer.encode("\n", add_special_tokens=False).ids

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(text.ids, "<u4")
                for text in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_lines(self, units: list[str]) -> list[bytes]:
        ids, = self._ids(["\n".join(units)])
        flat, breaks = ids.tobytes(), (np.flatnonzero(ids == self._break) * 4).tolist()
        if len(breaks) != len(units) - 1:
            raise ValueError(f"{len(units)} units came back in {len(breaks) + 1} parts")
        return [flat[low:high] for low, high in zip([0, *(place + 4 for place in breaks)], [*breaks, len(flat)])]

    def __call__(self, units: list[str]) -> list[bytes]:
        plain = list(filter(self._PLAIN.fullmatch, units))
        spaced = list(set(units).difference(plain))
        found = dict(zip(spaced, map(bytes, self._ids(spaced))))
        for low in range(0, len(plain), self._lines):
            lines = plain[low:low + self._lines]
            found.update(zip(lines, self._encode_lines(lines)))
        return [found[unit] for unit in units]


def load_tokenizer(path: str) -> Tokenizer:
    """A vocabulary whose special tokens are ordinary text where texts spell them out."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
