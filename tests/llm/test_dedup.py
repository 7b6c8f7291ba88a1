"""Exact and near duplicates, repeated passages and components against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import by_id, corpus, edited, prose
from turnscope.llm import exact_dedup, near_dedup, repeats
from turnscope.operators import graph

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_exact_groups(docs):
    texts = {10 + 3 * k: text or "" for k, text in enumerate(corpus())}
    got = by_id(exact_dedup.copy_groups(docs))
    assert len(got) == len(texts)
    for key, text in texts.items():
        same = [other for other, own in texts.items() if own == text]
        row = got[key]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), key == max(same))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_dedup_keeps_columns(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({text or "" for text in corpus()})


def test_exact_dedup_of_repeated_and_missing_keys(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (None, "a"), (None, "b"), (None, "b"), (None, "")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(2, "a"), (2, "a"), (3, None), (None, "a"), (None, "b"), (None, "b"), (None, "")]))


def components(texts: dict[int, str], size: int, percent: int) -> tuple[dict, dict]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(text.translate(lower))
        sets[key] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    least = {key: key for key in texts}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return sets, least


@pytest.mark.parametrize("size", [2, 5])
def test_near_groups(docs, size):
    texts = {10 + 3 * k: text or "" for k, text in enumerate(corpus())}
    sets, least = components(texts, size, 80)
    got = by_id(near_dedup.near_groups(docs, size=size))
    assert {key: row.n_shingles for key, row in got.items()} == {key: len(own) for key, own in sets.items()}
    assert {key: row.component_id for key, row in got.items()} == least
    assert all(row.kept == (row.component_id == key) for key, row in got.items())


def test_minima_agree_like_the_sets():
    draw = np.random.default_rng(3)
    shared = draw.integers(0, 2**64, 80, dtype=np.uint64)
    one, two = (np.unique(np.concatenate([shared, draw.integers(0, 2**64, 10, dtype=np.uint64)])) for _ in range(2))
    minima = near_dedup.signatures(np.concatenate([one, two]), np.array([0, 90, 180]), 4000)
    assert abs((minima[0] == minima[1]).mean() - 0.8) < 0.06


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, 9), (9, 8), (5, 5)]
    got = {row.node: row.component for row in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), 7: 7, 8: 7, 9: 7}


@pytest.mark.parametrize("size", [6, 20])
def test_repeats(docs, size):
    seen, got = set(), by_id(repeats.remove_repeats(docs, size=size))
    for k, text in enumerate(corpus()):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        row = got[10 + 3 * k]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_empty_tables(table):
    empty = table(["x"]).limit(0)
    for found in (exact_dedup.copy_groups(empty), exact_dedup.drop_copies(empty), near_dedup.near_groups(empty), repeats.remove_repeats(empty)):
        assert found.count() == 0


def test_links_away_from_the_hub_share_differences(spark):
    # A hub and texts that leave out and add shingles, some of them the same ones.
    draw = np.random.default_rng(8)
    hub = set(range(60))
    texts = {0: hub}
    for k in range(1, 90):
        gone = {int(x) for x in draw.integers(0, 60, draw.integers(0, 9))}
        texts[k] = (hub - gone) | {100 + int(x) for x in draw.integers(0, 25, draw.integers(0, 9))}
    sets = spark.createDataFrame([(k, sorted(own)) for k, own in texts.items()], "id long, shingles array<long>")
    near = [(0, k, len(hub), len(own), len(hub & own)) for k, own in texts.items() if k]
    near = spark.createDataFrame(near, "a long, b long, n_a int, n_b int, shared int")
    got = {tuple(row) for row in near_dedup.pairs_by_differences(near, sets, 80).collect()}

    def linked(a: int, b: int) -> bool:
        return 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b])

    missing = {(a, b) for a, b in combinations(range(1, 90), 2) if linked(a, b) and not (linked(0, a) and linked(0, b))}
    assert missing and missing <= got and len(got) < 90 * 89 / 4


def test_texts_with_too_little_in_common_are_not_compared(spark):
    # All texts lack shingle 0 or shingles 1 to 10 of the hub. The last five share just one difference with any other text.
    hub = set(range(60))
    texts = {k: hub - set(range(11)) if k < 6 else hub - set(range(1, 11)) for k in range(1, 46)}
    texts |= {k: hub - {0} | set(range(100 * k, 100 * k + 15)) for k in range(46, 51)}
    sets = spark.createDataFrame([(k, sorted(own)) for k, own in ({0: hub} | texts).items()], "id long, shingles array<long>")
    near = [(0, k, len(hub), len(own), len(hub & own)) for k, own in texts.items()]
    near = spark.createDataFrame(near, "a long, b long, n_a int, n_b int, shared int")
    assert near_dedup.pairs_by_differences(near, sets, 80).collect() == []


def test_a_large_group_needs_few_comparisons(table, monkeypatch):
    base = prose(40, 150)
    texts = [" ".join(edited(base, seed, seed % 24)) for seed in range(300)]
    compared, compare = [], near_dedup.compare
    monkeypatch.setattr(near_dedup, "compare", lambda docs, pairs, size: compared.append(pairs.count()) or compare(docs, pairs, size))
    got = by_id(near_dedup.near_groups(table(texts), size=2))
    _, least = components({10 + 3 * k: text for k, text in enumerate(texts)}, 2, 80)
    assert {key: row.component_id for key, row in got.items()} == least
    # Half of the texts lie close to the threshold. All pairs would be five times as many, at least.
    assert 5 * sum(compared) < len(texts) * (len(texts) - 1) / 2


@pytest.mark.parametrize("size", [1, 2, 5])
def test_very_long_texts_in_pieces(monkeypatch, size):
    for text in ["  ".join(prose(9, 400)), "x" * 700, "x" * 500 + " a " + "y" * 300, "a b c d e " + "z" * 600 + " f g"]:
        whole = near_dedup.sets_of(pa.array([text]), size)
        monkeypatch.setattr(near_dedup, "PIECE", 60)
        pieces = near_dedup.sets_of(pa.array([text]), size)
        monkeypatch.undo()
        assert np.array_equal(whole[0], pieces[0]) and list(whole[1]) == list(pieces[1])
