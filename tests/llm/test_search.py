"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import corpus, prose
from turnscope.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ITEMS = [" ".join(prose(1, 40)), "One, ONE two", None, "", "zzz", " ".join(prose(2, 30) + prose(1, 5)), "日本", "ja", "ja"]


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain(texts: dict[int, str | None], query: str | None, top: int) -> list[tuple[int, int]]:
    counts = {key: Counter(terms(text)) for key, text in texts.items()}
    filled = sum(map(bool, counts.values()))
    total = sum(count.total() for count in counts.values())
    scores = []
    for key, count in counts.items():
        norm = 25 + 75 * count.total() * filled // total
        score = 0
        for term in terms(query):
            if count[term]:
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(term in other for other in counts.values()) + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 8 * norm))
        if score > 0:
            scores.append((-score, key))
    return [(key, -score) for score, key in sorted(scores)[:top]]


@pytest.mark.parametrize("top", [3, 10])
def test_equals_a_scan(spark, docs, monkeypatch, top):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 5 if top == 3 else 5000)
    texts = {10 + 3 * k: text for k, text in enumerate(corpus())}
    items = spark.createDataFrame([(k, text, 1) for k, text in enumerate(ITEMS)], "item_id int, text string, item int")
    got: dict[int, list] = {k: [] for k in range(len(ITEMS))}
    for row in sorted(lexical_search.rank_documents(docs, items, top=top).collect(), key=lambda row: row["rank"]):
        got[row.item_id].append((row.doc_id, row.score))
        assert row["rank"] == len(got[row.item_id])
    assert got == {k: plain(texts, query, top) for k, query in enumerate(ITEMS)}


def test_members_of_large_classes(spark):
    rows = [(k, "a b" if k % 3 else "b a!") for k in range(60)] + [(100 + k, f"c{k}") for k in range(80)] + [(None, "a b")]
    items = spark.createDataFrame([(1, "b"), (1, "b")], "item_id long, text string")
    got = lexical_search.rank_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), items, top=7).collect()
    assert sorted((row["rank"], row.doc_id) for row in got) == [(k + 1, k) for k in range(7)]


def test_long_texts_are_read_whole(monkeypatch):
    vocabulary = lexical_search.Vocabulary.of(["alpha é", "omega"])
    text = " ".join(prose(5, 200) + ["É", "alpha", "é"] * 50 + ["Omega"])
    whole = vocabulary.bags(pa.array([text]))
    monkeypatch.setattr(lexical_search, "PIECE", 100)
    assert all(np.array_equal(one, two) for one, two in zip(whole, vocabulary.bags(pa.array([text])), strict=True))
    assert whole[3].tolist() and sum(whole[3]) == 101


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
