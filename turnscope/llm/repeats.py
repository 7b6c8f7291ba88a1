"""Removal of passages that stand earlier in the corpus.

A passage is a window of consecutive words. Windows with the same words must meet to be compared, but sending every window
through a shuffle would cost many times the text. So each window is filed under its phrase: of the short word runs in it, the
one with the smallest hash. Neighbouring windows mostly share their phrase and travel as one row. Each phrase's rows arrive in the
order of the corpus, and a window seen before under that phrase is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches
from turnscope.llm.words import mix, shingles, split_words

PHRASE_WORDS = 5
#: Bytes kept of a window's hash. With the phrase's 8 they tell windows apart.
WINDOW_BYTES = 6


def smallest_in_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every ``length`` neighbouring values."""
    width = 1
    while width * 2 <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = length - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def filed_windows(docs: DataFrame, size: int) -> DataFrame:
    """Windows of ``docs`` (``id``, ``content``) in runs that share a ``phrase``: the ``id``, the ``start`` of the first and their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 2_000_000):
            words = split_words(batch.column(1))
            windows, at = shingles(words, size)
            if not len(at):
                continue
            # Runs of words across two texts don't belong to any window, so their values don't matter.
            phrases = np.full(len(words.hashes), np.iinfo(np.uint64).max)
            found, place = shingles(words, PHRASE_WORDS)
            phrases[place] = found
            phrase = smallest_in_runs(phrases, size - PHRASE_WORDS + 1)[at]
            text = np.searchsorted(words.first, at, side="right") - 1
            fresh = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.append(True, phrase[1:] != phrase[:-1]))
            ends = np.append(fresh, len(at)).astype(np.int32) * WINDOW_BYTES
            packed = np.ascontiguousarray(windows.view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(phrase[fresh].view(np.int64)),
                    batch.column(0).take(pa.array(text[fresh])),
                    pa.array((at - words.first[text])[fresh].astype(np.int32)),
                    pa.BinaryArray.from_buffers(pa.binary(), len(fresh), [None, pa.py_buffer(ends), pa.py_buffer(packed)]),
                ],
                ["phrase", "id", "start", "windows"],
            )

    return docs.mapInArrow(run, "phrase long, id long, start int, windows binary")


def repeated_windows(filed: DataFrame) -> DataFrame:
    """Runs of windows that stand earlier in the corpus: ``id``, ``start`` of the first window and their number ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            phrase = batch.column(0).to_numpy()
            sizes = np.diff(np.frombuffer(batch.column(3).buffers()[1], np.int32)[batch.column(3).offset:][:batch.num_rows + 1]) // WINDOW_BYTES
            flat = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, WINDOW_BYTES)
            window = np.zeros((len(flat), 8), np.uint8)
            window[:, :WINDOW_BYTES] = flat
            row = np.repeat(np.arange(len(phrase)), sizes)
            key = mix(phrase.view(np.uint64))[row] + window.view(np.uint64)[:, 0]
            order = np.argsort(key, kind="stable")
            repeat = np.zeros(len(key), dtype=bool)
            repeat[order[1:]] = key[order[1:]] == key[order[:-1]]
            # A phrase can go on from the batch before, and into the next.
            if phrase[0] == current:
                own = phrase[row] == current
                repeat[own] |= np.isin(key[own], seen)
            else:
                seen = seen[:0]
            if phrase[-1] != current:
                seen = seen[:0]
            current = phrase[-1]
            seen = np.union1d(seen, key[phrase[row] == current])

            place = np.arange(len(key)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            begin = repeat & ~(np.append(False, repeat[:-1]) & (place > 0))
            first, number = np.flatnonzero(begin), np.cumsum(begin)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(pa.array(row[first])),
                    pa.array((batch.column(2).to_numpy()[row] + place)[first].astype(np.int32)),
                    pa.array(np.bincount(number[repeat] - 1, minlength=len(first)).astype(np.int32)),
                ],
                ["id", "start", "n"],
            )

    return filed.mapInArrow(run, "id long, start int, n int")


def kept_words(texts: pa.Array, owner: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Each text without the spans of words that start at ``start`` in text ``owner``; its number of words, and of removed ones."""
    words = split_words(texts)
    change = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.add.at(change, words.first[owner] + start, 1)
    np.add.at(change, words.first[owner] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    text = np.repeat(np.arange(len(texts)), words.counts)
    at = np.flatnonzero(kept)
    # Each word takes along the character after it, as a space, but for a text's last one.
    joined = np.append(text[at[1:]] == text[at[:-1]], False)[:len(at)]
    raw = np.append(words.buffer, np.uint8(32))
    raw[words.end[at]] = np.where(joined, 32, raw[words.end[at]])
    edge = np.zeros(len(raw) + 1, dtype=np.int8)
    edge[words.start[at]] += 1
    edge[words.end[at] + joined] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    sizes = np.bincount(text[at], weights=words.end[at] - words.start[at] + joined, minlength=len(texts)).astype(np.int64)
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    out = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw[inside])))
    return out, words.counts, words.counts - np.bincount(text[at], minlength=len(texts))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """``key``, ``kept`` (the text without repeats, words joined by one space), ``n_words`` and ``n_removed`` of every row.

    A word goes if it lies in a window of ``size`` words whose word sequence starts earlier as well: in a row with a smaller key, or
    further ahead in the same text. Null texts count as empty. Keys must be distinct integers.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("content"))
    filed = filed_windows(docs, size).repartition("phrase").sortWithinPartitions("phrase", "id", "start")
    spans = repeated_windows(filed).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            spans = batch.column(2)
            counts = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            start, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.flatten().flatten())
            kept, words, removed = kept_words(batch.column(1), np.repeat(np.arange(len(counts)), counts), start, n + size - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), kept, pa.array(words), pa.array(removed)], [key, "kept", "n_words", "n_removed"])

    return docs.join(spans, "id", "left").mapInArrow(run, f"`{key}` long, kept string, n_words long, n_removed long")


ship_module(__name__)
