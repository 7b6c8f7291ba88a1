"""Language of texts by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length. Each filter keeps its largest response in a
window, and a softmax over those gives the window's languages. A text's language is the mean over
all its windows, so whole texts count. The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches
from turnscope.llm.words import utf8_buffer

UNKNOWN = "und"
WIDTHS, FILTERS = (2, 3, 4), 12
WINDOW, WINDOWS_AT_ONCE = 256, 128
#: At most so many texts of each language are learnt from.
EXAMPLES = 400
STEPS, BATCH, RATE = 500, 96, 0.02

#: Symbol of each byte: 0 white space, 1 to 26 letters in either case, 27 digits, 28 other ASCII, from 64 on bytes of other characters.
SYMBOLS = 128
_SYMBOL = np.full(256, 28, dtype=np.uint8)
_SYMBOL[[0, 9, 10, 11, 12, 13, 32]] = 0
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[48:58] = 27
_SYMBOL[128:] = 64 + (np.arange(128, 256) & 63)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all windows, a row each, and the text each belongs to. Short ends are filled with white space."""
    raw, offsets = utf8_buffer(texts)
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    start = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, np.append(_SYMBOL[raw], np.uint8(0))[np.where(inside, at, 0)], 0).astype(np.uint8), owner


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """``filters[w][k]`` has the weight of each symbol at place ``k`` of the filters of width ``w``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], draw: np.random.Generator) -> ByteNetwork:
        filters = {w: draw.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS}
        dense = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, filters, dense, np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter at each place of each window. Pairs of bytes are looked up at once."""
        table = self.filters[width]
        pairs = windows[:, :-1].astype(np.int32) * SYMBOLS + windows[:, 1:]
        places = WINDOW - width + 1
        out = 0
        for k in range(0, width - 1, 2):
            both = (table[k][:, None] + table[k + 1][None]).reshape(-1, FILTERS)
            out = out + both.take(pairs[:, k:k + places], axis=0)
        if width % 2:
            out = out + table[-1].take(windows[:, width - 1:], axis=0)
        return out

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for low in range(0, len(windows), WINDOWS_AT_ONCE):
            some = windows[low:low + WINDOWS_AT_ONCE]
            pooled = np.concatenate([self.responses(some, w).max(axis=1) for w in WIDTHS], axis=1)
            out[low:low + len(some)] = softmax(np.maximum(pooled, 0) @ self.dense + self.bias)
        return out

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text and its probability. Texts without a letter are ``und`` with score 0."""
        windows, owner = cut_windows(texts)
        # A window counts by its letters, so padding, numbers and rules hardly do.
        letters = (((windows > 0) & (windows < 27)) | (windows >= 64)).sum(axis=1)
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, owner, self.predict(windows) * (letters[:, None] + 1e-6))
        worded = np.bincount(owner, weights=((windows > 0) & (windows < 27)).any(axis=1), minlength=len(texts)) > 0
        for k in np.flatnonzero(~worded):
            worded[k] = any(map(str.isalpha, texts[k].as_py() or ""))
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
        best = share.argmax(axis=1)
        names = [self.languages[k] if known else UNKNOWN for k, known in zip(best, worded, strict=True)]
        return names, np.where(worded, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0)


def train(texts: pa.Array, languages: list[str], seed: int = 5) -> ByteNetwork:
    """Network of labelled texts, by Adam on random windows, each language equally often."""
    draw = np.random.default_rng(seed)
    names = sorted(set(languages))
    net = ByteNetwork.fresh(names, draw)
    windows, owner = cut_windows(texts)
    label = np.searchsorted(names, languages)[owner] if len(owner) else owner
    by_label = [np.flatnonzero(label == k) for k in range(len(names))]
    by_label = [(k, own) for k, own in enumerate(by_label) if len(own)]
    if len(by_label) < 2:
        return net
    weights = [*net.filters.values(), net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([draw.choice(own, BATCH // len(by_label) + 1) for _, own in by_label])
        rows, wanted = windows[chosen], label[chosen]
        found = {w: net.responses(rows, w) for w in WIDTHS}
        places = {w: found[w].argmax(axis=1) for w in WIDTHS}
        pooled = np.concatenate([found[w].max(axis=1) for w in WIDTHS], axis=1)
        hidden = np.maximum(pooled, 0)
        error = softmax(hidden @ net.dense + net.bias)
        error[np.arange(len(rows)), wanted] -= 1
        error /= len(rows)
        back = (error @ net.dense.T) * (pooled > 0)
        slopes = []
        for k, w in enumerate(WIDTHS):
            own, slope = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(net.filters[w])
            for place in range(w):
                symbol = np.take_along_axis(rows, places[w] + place, axis=1)
                np.add.at(slope[place], (symbol, np.arange(FILTERS)), own)
            slopes.append(slope)
        slopes += [hidden.T @ error, error.sum(axis=0)]
        for weight, slope, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            weight -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> ByteNetwork:
    """Train on up to ``EXAMPLES`` rows of each language, chosen by a hash of their key. Rows without text or language don't count."""
    rows = docs.select(F.col(key).alias("_id"), F.col(language).alias("_lang")).where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id"))
    chosen = F.broadcast(rows.withColumn("_rank", rank).where(F.col("_rank") <= EXAMPLES).select("_id"))
    found = docs.join(chosen, docs[key] == chosen["_id"], "left_semi").select(F.col(text).alias("text"), F.col(language).alias("lang")).toArrow()
    if not found.num_rows:
        return ByteNetwork.fresh([UNKNOWN], np.random.default_rng(0))
    return train(found["text"].combine_chunks(), found["lang"].to_pylist())


def identify(docs: DataFrame, net: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every row. Null texts and texts without a letter are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 2_000_000):
            names, score = shared.value.identify(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(score)], [key, "lang_pred", "score"])

    kept = docs.select(key, text)
    return kept.mapInArrow(run, f"`{key}` {kept.schema[0].dataType.simpleString()}, lang_pred string, score double")


ship_module(__name__)
