"""Small corpora with odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `content` string, `id` int"
SYLLABLES = "ba de fi go lu me no pa ri su ta ve".split()


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]


def edited(words: list[str], seed: int, changes: int) -> list[str]:
    draw, words = random.Random(seed), list(words)
    for at in draw.sample(range(len(words)), changes):
        words[at] = f"x{seed}y{at}"
    return words


ODD = [None, "", " \n\t ", "one", "ONE", "one", "  spaced   out \x1c text\x85 ", "é日本 😀 ́a", "x" * 3000, "ja " * 400]


def corpus() -> list[str | None]:
    base, passage = prose(1, 120), prose(2, 60)
    texts = [*ODD, *([" ".join(base)] * 4)]
    texts += [" ".join(edited(base, seed, seed % 9)) for seed in range(1, 24)]
    texts += [" ".join(prose(100 + k, 30 + k) + passage[k:] + prose(200 + k, 5)) for k in range(8)]
    texts += [" ".join(prose(300 + k, k * 7)) for k in range(12)]
    return texts


@pytest.fixture(scope="session")
def table(spark):
    """Builds a documents table with two more columns, whose names operators use within."""

    def build(texts: list[str | None], start: int = 10):
        rows = [(start + 3 * k, text, None, "s", None, "other", 1) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def docs(table):
    return table(corpus()).persist()


def by_id(rows, key: str = "doc_id") -> dict:
    found = {row[key]: row for row in rows.collect()}
    return found
