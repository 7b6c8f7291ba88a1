"""Benchmark passages in documents, also when some characters were changed.

Every edit touches one character, so it can spoil only one of the pieces that an item is cut into. A passage with fewer edits than
there are pieces still has the others unchanged, at about the distances they have in the item. Such pieces are looked for in
the whole text, and where enough of them meet, the exact edit distance decides. Nothing within the limit is passed over.

Case, punctuation and white space don't count, in documents as in items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches
from turnscope.llm.words import mix

#: Items of fewer words are not looked for.
LEAST_WORDS = 3
#: Lengths of pieces. Long ones are rarer in other texts, short ones leave more unchanged.
PIECES = (8, 6, 5, 4, 3, 2, 1)
_BASE = 0x9E3779B97F4A7C15
_SPACE, _EDGE = 32, 1
#: Thai, Lao, Burmese, Khmer, kana and ideographs.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


@cache
def letter_table() -> np.ndarray:
    """For every character its lower case if it is a letter, a digit or a mark on one (such as a vowel sign), otherwise 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(len(table)):
        char = chr(code)
        # Variation selectors are marks too, but only say how a sign is drawn.
        if char.isalnum() or category(char) in ("Mn", "Mc") and not 0xFE00 <= code <= 0xFE0F:
            folded = char.casefold()
            table[code] = ord(folded if len(folded) == 1 else char.lower()[0])
    return table


@dataclass
class Letters:
    """Words of texts in lower case with a space after each, and an edge between texts. ``at`` is where each character stood
    in the texts laid end to end, ``first`` where each text began there, ``edges`` where each one ends in ``codes``."""

    codes: np.ndarray
    at: np.ndarray
    first: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Letters:
        raw = np.frombuffer("".join(text + "\n" for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.cumsum([0, *(len(text) + 1 for text in texts)])
        codes = letter_table()[raw]
        inside = codes > 0
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        codes[~inside] = _SPACE
        codes[first[1:] - 1], kept[first[1:] - 1] = _EDGE, True
        at = np.flatnonzero(kept)
        return cls(codes[at], at, first, np.searchsorted(at, first[1:] - 1))

    def cut(self, start: int, end: int) -> str:
        return self.codes[start:end].tobytes().decode("utf-32-le", "surrogatepass")

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Span, among the texts laid end to end, of the words that ``start:end`` touches."""
        while start and self.codes[start - 1] > _SPACE:
            start -= 1
        while end > start + 1 and self.codes[end - 1] <= _SPACE:
            end -= 1
        while self.codes[end] > _SPACE:
            end += 1
        return int(self.at[start]), int(self.at[end - 1]) + 1


def pieces(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` characters."""
    found = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size if len(found) else 0):
        found *= np.uint64(_BASE)
        found += codes[k:k + len(found)]
    return mix(found)


def edit_distance_within(item: str, text: str) -> tuple[int, int]:
    """Fewest edits from ``item`` to any piece of ``text``, and the first end of such a piece.

    Columns of the distance table are kept as bits of two integers, so a character costs a few operations.
    """
    size = len(item)
    where: dict[str, int] = {}
    for k, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << k
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    for k, char in enumerate(text, 1):
        same = where.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(diagonal | more) & full, more & diagonal
        if score < best:
            best, end = score, k
    return best, end


@dataclass
class Pieces:
    """Pieces of one length of all items that use it, in order of their hashes, and where each one stands in which item."""

    size: int
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.item, self.place = self.hashes[order], self.item[order], self.place[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where ``codes`` has a piece, of which item, and where that item would start."""
        found = pieces(codes, self.size)
        at = np.flatnonzero(self.maybe[found >> np.uint64(42)])
        found = found[at]
        low, high = np.searchsorted(self.hashes, found), np.searchsorted(self.hashes, found, side="right")
        times = high - low
        hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        return at, self.item[hit], at - self.place[hit]


class Benchmark:
    """Items to look for, cut into pieces."""

    def __init__(self, ids: list[int], texts: list[str], edits: float):
        passages = [Letters.of([text]) for text in texts]
        whole = [own.cut(0, own.edges[0]).rstrip() for own in passages]
        kept = [k for k, text in enumerate(whole) if count_words(text) >= LEAST_WORDS]
        self.ids, self.texts = [ids[k] for k in kept], [whole[k] for k in kept]
        lengths = np.array([len(text) for text in self.texts], np.int64)
        self.lengths, self.most = lengths, (edits * lengths).astype(np.int64)
        # Pieces that stay unchanged under the most edits, for every length of piece. Two that must meet are far rarer than one,
        # but where no edit is allowed, one long piece is rarer still.
        left = np.array([lengths // size - self.most for size in PIECES])
        choice = np.where((left >= 2).any(0) & (self.most > 0), (left >= 2).argmax(0), (left >= 1).argmax(0))
        self.needed = np.maximum(1, left[choice, np.arange(len(lengths))])
        self.pieces = []
        for own in np.unique(choice):
            size, items = PIECES[own], np.flatnonzero(choice == own)
            hashes = [pieces(passages[kept[k]].codes[:lengths[k]], size)[::size] for k in items]
            counts = [len(x) for x in hashes]
            place = np.concatenate([np.arange(n) * size for n in counts])
            self.pieces.append(Pieces(size, np.concatenate(hashes), np.repeat(items, counts), place))

    def stretches(self, letters: Letters) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, start and end of every stretch that can hold a passage within the limit."""
        for own in self.pieces:
            at, item, start = own.shared(letters.codes)
            text = np.searchsorted(letters.edges, at)
            order = np.lexsort((start, item, text))
            text, item, start = text[order], item[order], start[order]
            # Edits shift the pieces of a passage against each other by at most their number.
            last = np.arange(len(start)) + self.needed[item] - 1
            inside = np.flatnonzero(last < len(start))
            last = last[inside]
            met = (text[last] == text[inside]) & (item[last] == item[inside]) & (start[last] - start[inside] <= self.most[item[inside]])
            chosen, last = inside[met], last[met]
            if not len(chosen):
                continue
            text, item, low, high = text[chosen], item[chosen], start[chosen], start[last]
            fresh = np.ones(len(chosen), dtype=bool)
            fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] - low[:-1] > self.lengths[item[1:]] // 2)
            first = np.flatnonzero(fresh)
            text, item, low, high = text[first], item[first], low[first], np.maximum.reduceat(high, first)
            begin = np.append(0, letters.edges[:-1] + 1)[text]
            low = np.maximum(low - self.most[item], begin)
            high = np.minimum(high + self.lengths[item] + self.most[item], letters.edges[text])
            yield from zip(text.tolist(), item.tolist(), low.tolist(), high.tolist(), strict=True)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Text, item id, start, end (in characters) and edits of every passage found."""
        letters, out = Letters.of([text or "" for text in texts.to_pylist()]), set()
        for text, item, *stretch in self.stretches(letters):
            wanted, most, work = self.texts[item], self.most[item], [stretch]
            while work:
                start, end = work.pop()
                if end - start < len(wanted) - most:
                    continue
                piece = letters.cut(start, end)
                edits, stop = edit_distance_within(wanted, piece)
                if edits > most:
                    continue
                begin = stop - edit_distance_within(wanted[::-1], piece[:stop][::-1])[1]
                a, b = letters.place(start + begin, start + stop)
                out.add((text, self.ids[item], a - int(letters.first[text]), b - int(letters.first[text]), edits))
                # The same item can follow, or stand before.
                work += [(start, start + begin), (start + stop, end)]
        return sorted(out)


def count_words(text: str) -> int:
    """Number of words. In scripts without spaces between words, every character counts as one."""
    return len(_WORD.findall(text))


def find_passages(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", edits: float = 0.1
) -> DataFrame:
    """``key``, ``item_id``, ``start``, ``end`` and ``edits`` of every passage of ``docs`` that repeats an item.

    An item counts as repeated if a piece of the text is at most ``edits`` times its length away in single-character edits, after both
    are put in lower case and words are joined by single spaces. ``start`` and ``end`` are in characters, end exclusive.
    Texts that are null or empty hold nothing, and items of fewer than ``LEAST_WORDS`` words are not looked for. ``items`` is the
    benchmark, a set that doesn't grow with the corpus; it is sent to every task.
    """
    shared = share_benchmark(items, item, item_text, edits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = shared.value.find(batch.column(1))
            own, *rest = zip(*found, strict=True) if found else [()] * 5
            columns = [batch.column(0).take(pa.array(own, pa.int64())), *(pa.array(x, pa.int64()) for x in rest)]
            yield pa.RecordBatch.from_arrays(columns, [key, "item_id", "start", "end", "edits"])

    kept = docs.select(key, text)
    return kept.mapInArrow(run, f"`{key}` {kept.schema[0].dataType.simpleString()}, item_id long, start long, end long, edits long")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", edits: float = 0.1) -> DataFrame:
    """``docs`` without the rows that hold a passage of the benchmark (``item_id``, ``text``)."""
    shared = share_benchmark(items, "item_id", "text", edits)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[own for own, *_ in shared.value.find(batch.column(at))]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def share_benchmark(items: DataFrame, item: str, text: str, edits: float) -> Broadcast[Benchmark]:
    rows = items.select(item, text).where(F.col(text).isNotNull() & F.col(item).isNotNull()).distinct().collect()
    found = Benchmark([row[0] for row in rows], [row[1] for row in rows], edits)
    return items.sparkSession.sparkContext.broadcast(found)


ship_module(__name__)
