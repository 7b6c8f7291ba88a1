"""Words of many texts at once, as 64-bit hashes, without a Python loop over words.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All texts of an Arrow batch are treated as one byte buffer: prefix sums of a
polynomial give every word's hash, and the same over word hashes gives every n-word shingle's hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from turnscope.functions.shipping import ship_module

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[128:] = _IS_LETTER[65:91] = _IS_LETTER[97:123] = True
_IS_TERM = _IS_LETTER.copy()
_IS_TERM[48:58] = True


@dataclass
class Words:
    """Words of a batch. ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``buffer``."""

    buffer: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    runs: Runs

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offset of each; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, letters: bool = False, digits: bool = False) -> Words:
    """Words of every text. ``lower`` hashes A-Z like a-z; with ``letters``, words are runs of ASCII letters and non-ASCII characters,
    with ``digits`` also of 0-9."""
    raw, offsets = utf8_buffer(texts)
    inside = (_IS_TERM if digits else _IS_LETTER if letters else ~_IS_SPACE)[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[inner] = inside[inner]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    runs = Runs((_LOWER_VALUES if lower else _BYTE_VALUES)[raw])
    return Words(raw, np.searchsorted(start, offsets), start, end, runs.hashes(start, end), runs)


class Runs:
    """Hashes of runs of a sequence, the same wherever a run stands."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.down = powers(np.uint64(pow(int(_BASE), -1, 2**64)), len(values) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words that lies in one text, and the index of its first word."""
    last = np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero(np.arange(len(last)) + size <= last)
    return Runs(words.hashes).hashes(at, at + size), at


def shingle_sets(texts: pa.Array, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``size``-word shingles of every text, and where each text's begin (and the last end).

    A text with fewer words has its whole word sequence as its only shingle, one without words has none.
    """
    words = split_words(texts, lower)
    found, at = shingles(words, size)
    bounds = np.searchsorted(at, words.first)
    sets = []
    whole = Runs(words.hashes).hashes(words.first[:-1], words.first[1:])
    for k, count in enumerate(words.counts.tolist()):
        sets.append(np.unique(found[bounds[k]:bounds[k + 1]]) if count >= size else whole[k:k + min(count, 1)])
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), ends


ship_module(__name__)
