"""Byte-level BPE encoding and decoding of whole texts from a table of merge ranks.

A text is cut by the vocabulary's split pattern and each piece is merged on its own. Per piece, a
segment tree over byte positions keeps the leftmost pair of lowest rank at its root. A merge
changes three leaves (the merged pair, its left neighbour, and the swallowed position) and their
ancestors, so it costs a logarithmic number of updates. Pieces of similar length are merged side by
side in numpy arrays, one merge of every piece per step; a word seen before comes from a bounded
table of finished words.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnscope.functions.shipping import ship_module
from turnscope.llm.tables import read_binary

#: The split pattern that belongs to the rank files. Possessive runs match the same pieces as
#: greedy ones, faster.
SPLIT_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"
FINISHED_WORDS = 700_000
TREE_CELLS = 60_000
_NONE = np.int64(2**62)


class TokenText:
    """Joins a fixed string per token id over long runs of ids."""

    def __init__(self, strings: list[bytes]):
        self.flat = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array([len(x) for x in strings], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.flat[shift + np.arange(len(shift))].tobytes()


class ByteBpe:
    """Encoder and decoder of one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pattern = regex.compile(pattern)
        self.text = TokenText([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])])
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        joins = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        joins.sort()
        self.pair_keys = np.array([key for key, _ in joins] + [_NONE], dtype=np.int64)
        self.pair_ranks = np.array([rank for _, rank in joins] + [_NONE], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        self.finished: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids begin (and the last end).

        No piece of the pattern crosses the place before a space that a visible character follows,
        so texts are cut there into words, and each distinct word is encoded once.
        """
        split = [words_of(text) for text in texts]
        new = list(set().union(*split).difference(self.finished)) if split else []
        if len(self.finished) + len(new) > FINISHED_WORDS:
            self.forget()
            new = list(set().union(*split))
        self._finish(new)
        counts = np.array([len(words) for words in split], dtype=np.int64)
        at = np.fromiter((k for words in split for k in map(self.finished.__getitem__, words)), np.int64, counts.sum())
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes behind token ids."""
        return self.text.join(ids)

    def _finish(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        if not words:
            return
        split = [self.pattern.findall(word) for word in words]
        pieces = {piece: k for k, piece in enumerate(set().union(*split))}
        ids, ends = self.merge([piece.encode() for piece in pieces])
        at = np.array([pieces[piece] for found in split for piece in found], dtype=np.int64)
        sizes = ends[at + 1] - ends[at]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = ids[np.repeat(ends[at] - stops[:-1], sizes) + np.arange(stops[-1])]
        stops = stops[np.cumsum([len(found) for found in split])]
        self.finished.update(zip(words, range(len(self.finished), len(self.finished) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + stops])
        self.ids = np.concatenate([self.ids, ids])

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and where each piece's ids begin (and the last end)."""
        sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
        order = np.argsort(sizes, kind="stable")
        done = int(np.searchsorted(sizes[order], 1))
        found, counts = [], np.zeros(len(pieces), dtype=np.int64)
        while done < len(order):
            width = 1 << max(1, int(sizes[order[done]] - 1).bit_length())
            fits = int(np.searchsorted(sizes[order], width, side="right"))
            some = order[done:min(fits, done + max(1, TREE_CELLS // width))]
            table = self._merge_rows([pieces[k] for k in some], width)
            found.append(table[table >= 0].astype(np.int32))
            counts[some] = (table >= 0).sum(axis=1)
            done += len(some)
        flat = np.concatenate(found) if found else np.zeros(0, np.int32)
        sorted_ends = np.cumsum(counts[order])
        starts = np.empty_like(counts)
        starts[order] = sorted_ends - counts[order]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return flat[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])], ends

    def _pair(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree value of a pair: its rank, then its position. Ties go to the leftmost."""
        key = left << 32 | right
        found = np.searchsorted(self.pair_keys, key)
        return np.where((self.pair_keys[found] == key) & (right >= 0), self.pair_ranks[found] * width + at, _NONE)

    def _merge_rows(self, pieces: list[bytes], width: int) -> np.ndarray:
        """Ids of pieces of at most ``width`` bytes (a power of two), a row for each, -1 where none is.

        Piece ``i`` owns the cells from ``i * (width + 1)`` of the position arrays, whose last cell
        stands for "no neighbour", and the nodes from ``i * 2 * width`` of the tree.
        """
        n, span = len(pieces), width + 1
        raw = np.frombuffer(b"".join([piece.ljust(width, b"\0") for piece in pieces]), np.uint8).reshape(n, width)
        places = np.arange(width)
        table = np.full((n, span), -1, dtype=np.int64)
        table[:, :width] = np.where(places < np.array([[len(piece)] for piece in pieces]), self.byte_ids[raw], -1)
        forest = np.full((n, 2 * width), _NONE, dtype=np.int64)
        forest[:, width:] = self._pair(table[:, :width], table[:, 1:], places, width)
        level = width
        while level > 1:
            np.minimum(forest[:, level:2 * level:2], forest[:, level + 1:2 * level:2], out=forest[:, level // 2:level])
            level //= 2
        ids, tree = table.reshape(-1), forest.reshape(-1)
        after = np.arange(1, n * span + 1)
        before = np.arange(-1, n * span - 1)
        before[::span] += span

        root = np.arange(n) * 2 * width + 1
        cell = np.arange(n) * span
        while True:
            best = tree[root]
            live = best < _NONE
            if not live.all():
                root, cell, best = root[live], cell[live], best[live]
            if not len(root):
                return table
            rank, place = np.divmod(best, width)
            at = cell + place
            gone = after[at]
            right, left = after[gone], before[at]
            ids[at], ids[gone] = rank, -1
            after[at], before[right] = right, at
            top = root - 1
            self._set(tree, top, gone - cell, _NONE, width)
            self._set(tree, top, place, self._pair(rank, ids[right], place, width), width)
            inner = left < cell + width
            left, base = left[inner], cell[inner]
            self._set(tree, top[inner], left - base, self._pair(ids[left], rank[inner], left - base, width), width)

    @staticmethod
    def _set(tree: np.ndarray, top: np.ndarray, place: np.ndarray, value: np.ndarray, width: int) -> None:
        """Set one leaf in each tree and mend its ancestors."""
        node = place + width
        tree[top + node] = value
        while width > 1:
            value = np.minimum(value, tree[top + (node ^ 1)])
            node >>= 1
            tree[top + node] = value
            width >>= 1


def words_of(text: str) -> list[str]:
    """``text`` cut before each space that a visible character follows."""
    words = text.split(" ")
    if "" in words[1:] or _SPACE_RUN.search(text):
        return _CUT.split(text)
    return [words[0], *[" " + word for word in words[1:]]]


_SPACE_RUN = re.compile(r" \s")
_CUT = re.compile(r"(?= \S)")


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids`` (an array of int).

    Null texts count as empty and have no ids. Every row and other column stays as it is; a column
    already named ``ids`` is replaced. Rows are encoded where they are read, without a shuffle.
    """
    bpe = share_vocabulary(docs.sparkSession, rank_path)
    kept = docs.drop(ids)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            flat, ends = bpe.value.encode([x or "" for x in batch.column(at).to_pylist()])
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, ids])

    return kept.mapInArrow(run, with_columns(kept, f"`{ids}` array<int>"))


def decode_documents(docs: DataFrame, rank_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the bytes behind each row's token ids in column ``out``; null ids give no bytes."""
    bpe = share_vocabulary(docs.sparkSession, rank_path)
    kept = docs.drop(out)
    at = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            found = pa.array([bpe.value.decode(row) for row in id_rows(batch.column(at))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, out])

    return kept.mapInArrow(run, with_columns(kept, f"`{out}` binary"))


def id_rows(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The ids of each row, none for null."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    return (flat[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False))


def small_batches(batches: Iterator[pa.RecordBatch], at: int, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that column ``at`` holds about ``most`` bytes in each; a longer row stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * most / max(1, batch.column(at).nbytes)))
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def share_vocabulary(spark: SparkSession, rank_path: str) -> Broadcast[ByteBpe]:
    """The encoder on every executor (a few megabytes). A Python worker keeps its finished words
    from one task to the next."""
    return spark.sparkContext.broadcast(ByteBpe(read_binary(spark, rank_path)))


def with_columns(docs: DataFrame, ddl: str) -> StructType:
    return StructType([*docs.schema.fields, *StructType.fromDDL(ddl).fields])


ship_module(__name__)
