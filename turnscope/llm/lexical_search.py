"""The documents that share the most telling words with each of a set of search texts.

Documents are cut down to the words of the search texts. Of what is left, many are alike: copies, forms, and all those that share only a
few common words. Documents with the same words, counts and length norm get the same scores, so each such class is
scored once against all search texts, and only classes near the top are opened to list their members.

Scores are integers and therefore the same on any machine. A term weighs more the fewer documents have it, further occurrences
count for less and less, and long documents need more of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches
from turnscope.llm.words import split_words, utf8_buffer
from turnscope.operators.materialize import materialize

#: Search texts held in memory at once. Larger sets take one pass over the documents for every so many.
ITEMS_AT_ONCE = 5000
#: Bytes of text whose words are looked up at once.
PIECE = 1_000_000
#: Share of the length norm that depends on a document's length, in percent.
LENGTH_SHARE = 75
#: Additions to scores prepared at once.
ADDITIONS = 1_000_000
BETWEEN_TERMS = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from ``first[i]`` on, ``counts[i]`` of them, for one i after the other."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


@dataclass
class Vocabulary:
    """The terms of all search texts, in order of their hashes, and which texts have them.

    ``spelling[start[t]:start[t] + length[t]]`` are the bytes of term ``t``. The texts ``item[k]`` with ``first[t] <= k < first[t + 1]``
    have it ``times[k]`` times.
    """

    hashes: np.ndarray
    spelling: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    items: int

    @classmethod
    def of(cls, texts: list[str | None]) -> Vocabulary:
        words = split_words(pa.array(texts, pa.string()), lower=True, digits=True)
        hashes, one, term = np.unique(words.hashes, return_index=True, return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), words.counts)
        pairs, times = np.unique(term * len(texts) + owner, return_counts=True)
        first = np.searchsorted(pairs, np.arange(len(hashes) + 1) * len(texts))
        start, length = words.start[one], (words.end - words.start)[one]
        return cls(hashes, _LOWER[words.buffer], start, length, first, pairs % len(texts), times, len(texts))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms in every text, and the text and term of each occurrence of a known one.

        Hashes find the candidates, and their bytes are compared.
        """
        words = split_words(texts, lower=True, digits=True)
        if not len(self.hashes) or not len(words.hashes):
            return words.counts, np.zeros(0, np.int64), np.zeros(0, np.int64)
        term = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        length = words.end - words.start
        at = np.flatnonzero((self.hashes[term] == words.hashes) & (self.length[term] == length))
        term, length = term[at], length[at]
        if len(at):
            same = _LOWER[words.buffer[ranges(words.start[at], length)]] == self.spelling[ranges(self.start[term], length)]
            right = np.logical_and.reduceat(same, np.cumsum(length) - length)
            at, term = at[right], term[right]
        return words.counts, np.searchsorted(words.first, at, side="right") - 1, term

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms in every text, where each text's known terms begin (and the last end), the terms and their counts."""
        known = max(1, len(self.hashes))
        if len(texts) == 1 and texts.nbytes > 2 * PIECE:
            total, tally = 0, np.zeros(known, np.int64)
            for piece in pieces(texts):
                counts, _, term = self.find(piece)
                total += counts[0]
                tally += np.bincount(term, minlength=known)
            term = np.flatnonzero(tally)
            return np.array([total]), np.array([0, len(term)]), term, tally[term]
        counts, owner, term = self.find(texts)
        pairs, times = np.unique(owner * known + term, return_counts=True)
        return counts, np.searchsorted(pairs, np.arange(len(texts) + 1) * known), pairs % known, times


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """The only text of an array in parts that end between terms."""
    raw, _ = utf8_buffer(texts)
    data, begin = memoryview(np.ascontiguousarray(raw)), 0
    while begin < len(data):
        gap = BETWEEN_TERMS.search(data, begin + PIECE)
        end = gap.end() if gap else len(data)
        yield pa.array([bytes(data[begin:end]).decode()], pa.large_string())
        begin = end


def count_terms(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each row of ``docs`` (``id``, ``content``) its number of terms (``n``), and known ones with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, PIECE):
            n, ends, terms, times = shared.value.bags(batch.column(1))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, times array<int>")


class Leaders:
    """The best rows seen so far for every search text: highest score first, then smallest ``first``."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # item, score, first, code

    def add(self, scores: np.ndarray, first: np.ndarray, code: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        rows = np.hstack([self.rows, [item, scores[row, item], first[row], code[row]]])
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.top]
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = last[1]


def score_classes(classes: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, top: int) -> DataFrame:
    """The leading ``classes`` for every search text, as each task sees them: ``item``, ``score``, ``first``, ``code``."""
    shared = classes.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight = shared.value
        leaders = Leaders(known.items, top)
        postings = np.diff(known.first)
        for batch in batches:
            first, code, norm = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("first", "code", "norm"))
            terms, times = (batch.column(name) for name in ("terms", "times"))
            counts = np.diff(terms.offsets.to_numpy())
            owner = np.repeat(np.arange(len(counts)), counts)
            term, tf = (values.flatten().to_numpy().astype(np.int64) for values in (terms, times))
            gain = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[owner]))
            # Rows are taken in groups that fit in memory, whatever the number of search texts that share their terms.
            work = np.cumsum(np.bincount(owner, postings[term], len(counts)) + known.items)
            group = (work // ADDITIONS).astype(np.int64)
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(counts)]
            for low, high in zip(edges, edges[1:], strict=False):
                part = slice(*np.searchsorted(owner, [low, high]))
                at = ranges(known.first[term[part]], postings[term[part]])
                scores = np.zeros((high - low) * known.items, np.int64)
                cell = np.repeat((owner[part] - low) * known.items, postings[term[part]]) + known.item[at]
                np.add.at(scores, cell, np.repeat(gain[part], postings[term[part]]) * known.times[at])
                leaders.add(scores.reshape(high - low, known.items), first[low:high], code[low:high])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in leaders.rows], ["item", "score", "first", "code"])

    return classes.mapInArrow(run, "item long, score long, first long, code long")


def first_rows(rows: DataFrame, by: list[str], order: list, top: int) -> DataFrame:
    """The first ``top`` rows of every group, with their place in ``rank``. Tasks drop later rows before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)


def rank_for(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """``item`` (its place in ``texts``), ``rank``, ``id`` and ``score`` of the leading rows of ``docs`` (``id``, ``content``)."""
    vocabulary = Vocabulary.of(texts)
    bags = materialize(count_terms(docs, vocabulary))
    filled, terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary.hashes), np.int64)
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per known term
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)

    longer = F.col("n").cast("decimal(19,0)") * F.lit(LENGTH_SHARE * filled).cast("decimal(19,0)")
    norm = F.when(F.lit(terms) > 0, F.lit(100 - LENGTH_SHARE) + F.call_function("div", longer, F.lit(max(1, terms)).cast("decimal(19,0)")))
    bags = bags.where("id is not null and size(terms) > 0").withColumn("norm", norm)
    bags = bags.select("id", F.xxhash64("norm", "terms", "times").alias("code"), "norm", "terms", "times")
    same = ["code", "norm", "terms", "times"]
    classes = materialize(bags.groupBy(*same).agg(F.min("id").alias("first")))
    # Members of a class follow each other by id. So the leading documents lie in the classes that lead by score and first member.
    best = first_rows(score_classes(classes, vocabulary, weights, top), ["item"], [F.desc("score"), "first", "code"], top)
    best = materialize(best.drop("rank"))
    chosen = classes.join(F.broadcast(best.select("first", "code").distinct()), ["first", "code"])
    members = first_rows(bags.join(F.broadcast(chosen), same).select("first", "code", "id"), ["first", "code"], ["id"], top).drop("rank")
    ranked = members.join(F.broadcast(best), ["first", "code"])
    return first_rows(ranked, ["item"], [F.desc("score"), "id"], top).select("item", "rank", "id", "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", top: int = 10
) -> DataFrame:
    """The ``top`` documents for every row of ``items``: ``item_key``, ``rank``, ``key`` and ``score``.

    Terms are runs of 0-9, letters and all characters beyond ASCII, with A-Z in lower case. Documents without a common term, or whose
    common terms stand nearly everywhere, score 0 and aren't listed. Equal scores are ordered by ``key``, an
    integer. Rows with a null key count towards the statistics but can't be named. Repeated rows of ``docs`` are listed each,
    those of ``items`` once. Null and empty texts, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("content"))
    wanted = items.select(F.col(item_key).alias("name"), F.col(item_text).alias("content")).distinct()
    found = [spark.createDataFrame([], f"`{item_key}` {wanted.schema['name'].dataType.simpleString()}, rank int, `{key}` long, score long")]
    for block in batched(wanted.toLocalIterator(), ITEMS_AT_ONCE):
        names = spark.createDataFrame([(k, row["name"]) for k, row in enumerate(block)], f"item long, name {wanted.schema['name'].dataType.simpleString()}")
        ranked = rank_for(docs, [row["content"] for row in block], top).join(F.broadcast(names), "item")
        found.append(ranked.select(F.col("name").alias(item_key), "rank", F.col("id").alias(key), "score"))
    return reduce(DataFrame.unionByName, found[1:] or found)


ship_module(__name__)
