"""Passage families against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from tests.conftest import data_dir
from turnscope.operators import passages
from turnscope.operators.materialize import materialize
from turnscope.plans.bulletins import template_families
from turnscope.sources.sinks import scratch_path
from turnscope.sources.tables import read_table


def brute_force(texts: dict[int, str | None], size: int, phrase: int = 5, percent: int = 80) -> tuple[dict[int, tuple[int, int]], set]:
    """Family and its number of members of each text in one, and the related pairs, from all pairs."""
    words = {key: (text or "").lower().split() for key, text in texts.items()}

    def runs(key: int, n: int) -> set:
        return {tuple(words[key][k:k + n]) for k in range(len(words[key]) - n + 1)}

    long, short = ({key: runs(key, n) for key in texts} for n in (size, phrase))
    pairs = {
        (a, b) for a, b in combinations(sorted(texts), 2)
        if long[a] & long[b] and 100 * len(short[a] & short[b]) < percent * len(short[a] | short[b])
    }
    least = {key: key for pair in pairs for key in pair}
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    found = list(least.values())
    return {key: (family, found.count(family)) for key, family in least.items()}, pairs


def check(spark, texts: dict[int, str | None], size: int) -> None:
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").repartition(3)
    members, shared = passages.passage_families(docs, "id", "text", size)
    want, pairs = brute_force(texts, size)
    assert {row.id: (row.family_id, row.members) for row in members.collect()} == want
    rows = shared.collect()
    assert sorted(row.family_id for row in rows) == sorted({family for family, _ in want.values()})
    for row in rows:
        assert tuple(sorted((row.first, row.second))) in pairs and want[row.first][0] == row.family_id
        assert len(row.passage.split(" ")) == size
        assert all(row.passage in " ".join(texts[key].lower().split()) for key in (row.first, row.second))


def prose(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(400)}" for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_families_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    templates = [prose(draw, n) for n in (12, 14, 20, 30, 45)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n ", 4: "too short"}
    for key in range(5, 150):
        words = [word for template in draw.sample(templates, draw.choice([1, 1, 2])) for word in template]
        words = prose(draw, draw.choice([0, 0, 3, 20])) + words + prose(draw, draw.choice([0, 0, 1, 8]))
        for _ in range(draw.choice([0, 0, 1, 2])):
            words[draw.randrange(len(words))] = f"x{draw.randrange(5)}"
        text = draw.choice([" ", "  ", "\n", " "]).join(words)
        texts[key] = text.upper() if draw.random() < 0.2 else text
    check(spark, texts, 10)


def test_near_copies_alone_are_no_family(spark):
    # A form letter whose name changes, and one whose changes add up to more than near copies may differ in.
    draw = random.Random(3)
    form, other = prose(draw, 70), prose(draw, 60)
    texts = {k: " ".join([*form[:60], f"name{k}", *form[60:]]) for k in range(40)}
    texts |= {100 + k: " ".join([*other[:50], *(f"y{k}" if j == k else word for j, word in enumerate(other[50:]))]) for k in range(10)}
    assert not any(key < 100 for key in brute_force(texts, 50)[0])
    check(spark, texts, 50)


def test_bulletins(spark):
    bulletins = read_table(spark, data_dir("sf0.001"), "bulletins")
    out = scratch_path(spark, "families")
    got = {row.bulletin_id: (row.family_id, row.members) for row in template_families(bulletins, out).collect()}
    want, _ = brute_force({row.bulletin_id: row.bulletin_text for row in bulletins.collect()}, 50)
    assert got == want and spark.read.parquet(os.path.join(out, "passages")).count() == len({family for family, _ in want.values()})


def test_an_empty_table(spark):
    members, shared = passages.passage_families(spark.createDataFrame([], "id long, text string"), "id", "text")
    assert members.isEmpty() and shared.isEmpty()


def test_each_text_is_split_and_hashed_once(spark, monkeypatch, capsys):
    def shown(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(passages, "materialize", shown)
    texts = [" ".join(f"w{k}" for k in range(start, start + 90)) for start in (0, 30)]
    passages.passage_families(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text")
    plans = capsys.readouterr().out
    assert (plans.count("split("), plans.count("aggregate(")) == (1, 2)  # phrases and long runs are hashed apart
