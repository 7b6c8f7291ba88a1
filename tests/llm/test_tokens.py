"""Encoding and counting against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.conftest import by_id, corpus
from turnscope.llm import byte_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "b ", " ", "\n", "\t", "'s", "'re", "1", "é", "é", "日本", ".", "  ", "\x1c", "\x85", " the", "ing", "<|endoftext|>", "?!", "İ", "😀"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def mixed() -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 90))) for _ in range(400)]


def test_bpe_equals_the_library(docs, table, mixed):
    path = file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for rows, texts in ((docs, corpus()), (table(mixed), mixed)):
        encoded = byte_bpe.encode_documents(rows, path)
        assert encoded.columns == [*rows.columns, "token_ids"]
        got = by_id(byte_bpe.decode_documents(encoded, path))
        for k, text in enumerate(texts):
            row = got[10 + 3 * k]
            assert row.token_ids == library.encode_ordinary(text or "") and bytes(row.decoded) == (text or "").encode()


def test_bpe_of_an_empty_table(table):
    assert byte_bpe.encode_documents(table(["x"]).limit(0), file("byte_bpe_multi_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(docs, name):
    path = file(name)
    library = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(docs, path))
    for k, text in enumerate(corpus()):
        row = got[10 + 3 * k]
        assert (row.n_bytes, row.n_tokens) == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_chunks_equal_one_encoding(mixed, monkeypatch, name):
    with open(file(name), encoding="utf-8") as definition:
        counter = token_counts.TokenCounter(definition.read())
    texts = [*mixed, "日本語ab" * 300, " " * 5000 + "end", "a" + "\n" * 3000]
    whole = [counter.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for text, ids in zip(texts, whole, strict=True):
        assert counter.encode(text, size=60, overlap=10)[0].tolist() == ids
    monkeypatch.setattr(token_counts, "CHUNK", 80)
    assert counter.count(texts) == [len(ids) for ids in whole]
