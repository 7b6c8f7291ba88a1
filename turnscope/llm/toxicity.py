"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicons of words and word beginnings that toxic examples use far more often than
clean ones, a short list of common insults, and patterns such as repeated or dense hits. A
generative label model learns, without looking at the examples' labels, how accurate each voter is and how far voters repeat each
other, and turns votes into a probability of being toxic. A linear classifier is then trained on those probabilities and scores every text.
The lexicons and the classifier come from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches
from turnscope.llm.words import mix, split_words

INSULTS = "clown disgusting dumb fool garbage hate idiot jerk loser moron pathetic pig scum stupid trash ugly vermin worthless".split()
#: Lengths in bytes of the word beginnings that are looked at beside whole words.
STEMS = (5, 7)
#: At most so many toxic and clean examples are learnt from.
TOXIC_EXAMPLES, CLEAN_EXAMPLES = 1_500, 3_000
#: Mined terms by how surely they point to toxic texts (standard deviations), strongest last.
STRENGTHS = (4.0, 6.0, 9.0)
#: A mined term's examples are toxic at this share at least.
LEAST_TOXIC = 0.75
#: Each strength is dealt to so many lexicons, so that voters are many and independent.
LEXICONS = 6


@dataclass
class Terms:
    """Terms of a batch of texts: whole words and word beginnings, with the text each stands in."""

    text: np.ndarray
    hashes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        words = split_words(texts, lower=True, letters=True)
        owner = np.repeat(np.arange(len(texts)), words.counts)
        found, owners = [words.hashes], [owner]
        for size in STEMS:
            long = words.end - words.start >= size
            start = words.start[long]
            found.append(mix(words.runs.hashes(start, start + size) + np.uint64(size)))
            owners.append(owner[long])
        return cls(np.concatenate(owners), np.concatenate(found), words.counts)

    @classmethod
    def distinct(cls, texts: pa.Array, rows: int = 200) -> Terms:
        """Each text's terms once, read a few texts at a time to spare memory."""
        parts = []
        for low in range(0, len(texts), rows):
            part = cls.of(texts[low:low + rows])
            once = np.unique(part.hashes + mix(part.text.astype(np.uint64)), return_index=True)[1]
            parts.append(cls(part.text[once] + low, part.hashes[once], part.words))
        return cls(*(np.concatenate([getattr(part, name) for part in parts]) for name in ("text", "hashes", "words")))


class Lexicon:
    """Mined terms and the lexicon each belongs to. The last lexicon holds the common insults."""

    def __init__(self, terms: np.ndarray, group: np.ndarray):
        insults = split_words(pa.array([" ".join(INSULTS)]), lower=True, letters=True).hashes
        terms, first = np.unique(np.concatenate([insults, terms]), return_index=True)
        self.size = len(STRENGTHS) * LEXICONS + 1
        self.terms, self.group = terms, np.concatenate([np.full(len(insults), self.size - 1), group])[first]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[terms >> np.uint64(44)] = True

    def hits(self, terms: Terms, texts: int) -> np.ndarray:
        """Number of distinct terms of each lexicon in each text."""
        near = np.flatnonzero(self.maybe[terms.hashes >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.terms, terms.hashes[near]), len(self.terms) - 1)
        exact = self.terms[found] == terms.hashes[near]
        once = np.unique(terms.text[near[exact]] * len(self.terms) + found[exact])
        cell = once // len(self.terms) * self.size + self.group[once % len(self.terms)]
        return np.bincount(cell, minlength=texts * self.size).reshape(texts, self.size)


def surprise(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """By how many standard deviations a term is in more toxic texts than its use in all texts suggests; 0 if it is often in clean ones."""
    share = n_toxic / max(1, n_toxic + n_clean)
    n = toxic + clean
    return np.where((toxic >= 2) & (toxic >= LEAST_TOXIC * n), (toxic - n * share) / np.sqrt(n * share * (1 - share) + 0.25), 0.0)


def mine(terms: Terms, toxic: np.ndarray) -> tuple[Lexicon, np.ndarray]:
    """Lexicon of the examples, and each example's hits as if it had not been mined from."""
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    found, at = np.unique(terms.hashes, return_inverse=True)
    text = terms.text
    in_toxic = np.bincount(at, weights=toxic[text], minlength=len(found))
    in_clean = np.bincount(at, minlength=len(found)) - in_toxic

    def level(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.searchsorted(STRENGTHS, surprise(a, b, n_toxic, n_clean), side="right") - 1

    # The hash deals terms to lexicons; an own text is left out of the counts of its own terms.
    deal = (mix(found) % np.uint64(LEXICONS)).astype(np.int64)
    mined = level(in_toxic, in_clean)
    lexicon = Lexicon(found[mined >= 0], (mined * LEXICONS + deal)[mined >= 0])
    own = level(in_toxic[at] - toxic[text], in_clean[at] - ~toxic[text])
    held = own >= 0
    hits = lexicon.hits(terms, len(toxic))
    hits[:, :-1] = np.bincount(
        text[held] * lexicon.size + (own * LEXICONS + deal[at])[held], minlength=hits.size
    ).reshape(hits.shape)[:, :-1]
    return lexicon, hits


def votes(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A column per voter: 1 toxic, -1 clean, 0 no opinion."""
    strong = hits[:, LEXICONS:].sum(axis=1)
    every = hits.sum(axis=1)
    patterns = [
        np.where(strong >= 2, 1, 0),
        np.where(strong * 100 >= np.maximum(words, 1), 1, 0),
        np.where(every * 20 >= np.maximum(words, 1), 1, 0),
        np.where(every == 0, -1, 0),
        np.where(strong == 0, -1, 0),
    ]
    return np.column_stack([hits > 0, *patterns]).astype(np.int8)


def label_model(cast: np.ndarray, toxic_share: float, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic of each row of votes, by expectation maximisation.

    Each voter has its own chance of each vote in toxic and in clean texts. Voters whose votes go together
    beyond what the hidden label explains count for less, by the number of voters they repeat.
    """
    kinds = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)
    belief = np.clip(0.5 + 0.25 * cast.sum(axis=1), 0.02, 0.98)
    weight = np.ones(cast.shape[1])
    prior = np.log(toxic_share / (1 - toxic_share))
    for _ in range(rounds):
        chance = [
            (np.einsum("n,nvk->vk", p, kinds) + 0.5 * kinds.mean(axis=0) + 0.01) / (p.sum() + 0.53) for p in (belief, 1 - belief)
        ]
        rest = cast - (np.outer(belief, chance[0] @ [-1, 0, 1]) + np.outer(1 - belief, chance[1] @ [-1, 0, 1]))
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-3
        together = np.abs((rest / spread).T @ (rest / spread)) / len(cast)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.where(together > 0.2, together, 0).sum(axis=1))
        evidence = np.einsum("nvk,vk,v->n", kinds, np.log(chance[0]) - np.log(chance[1]), weight)
        belief = 1 / (1 + np.exp(-np.clip(prior + evidence, -30, 30)))
    return belief


def features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    counts = np.log1p(hits)
    rate = np.log1p(1000 * hits.sum(axis=1) / np.maximum(words, 1))
    kinds = np.log1p((hits > 0).sum(axis=1))
    return np.column_stack([np.ones(len(hits)), counts, rate, kinds, votes(hits, words)[:, hits.shape[1]:]])


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        terms = Terms.of(texts)
        x = features(self.lexicon.hits(terms, len(texts)), terms.words)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Model of labelled examples. Repeated texts count once; without toxic examples only the common insults speak."""
    once = np.unique(texts.to_numpy(zero_copy_only=False), return_index=True)[1] if len(texts) else np.zeros(0, int)
    texts, toxic = texts.take(pa.array(once)), toxic[once]
    if not toxic.any() or toxic.all():
        lexicon = Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        weights = np.zeros(features(np.zeros((1, lexicon.size)), np.ones(1)).shape[1])
        weights[0], weights[lexicon.size] = -3, 6
        return ToxicityModel(lexicon, weights)
    terms = Terms.distinct(texts)
    lexicon, hits = mine(terms, toxic)
    belief = label_model(votes(hits, terms.words), float(toxic.mean()))
    return ToxicityModel(lexicon, fit_linear(features(hits, terms.words), belief))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on up to ``TOXIC_EXAMPLES`` and ``CLEAN_EXAMPLES`` labelled rows, chosen by a hash of their key.

    ``labels`` has ``key`` and ``label`` (1 toxic, 0 clean; rows with null count for neither).
    """
    labels = labels.select(F.col(key).alias("_id"), F.col(label).alias("_label")).where("_id is not null")
    some = [
        labels.where(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(most)
        for value, most in ((1, TOXIC_EXAMPLES), (0, CLEAN_EXAMPLES))
    ]
    chosen = F.broadcast(some[0].union(some[1]))
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.join(chosen, texts["_key"] == chosen["_id"]).select("text", "_label").toArrow()
    return fit(rows["text"].combine_chunks(), rows["_label"].to_numpy() == 1)


def score_texts(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: likelier toxic) of every row. Null and empty texts have the score of a text without any hit."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))], [key, "score"])

    kept = docs.select(key, text)
    return kept.mapInArrow(run, f"`{key}` {kept.schema[0].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``least`` or more. Rows are judged where they are read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            yield batch.filter(pa.array(shared.value.score(batch.column(at)) < least))

    return docs.mapInArrow(run, docs.schema)


ship_module(__name__)
