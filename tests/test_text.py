"""Sentiment and term counts agree with a plain-Python version over the generated remarks."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest
import regex

from tests.conftest import data_dir
from turnscope import runs

LETTERS = regex.compile(r"\p{L}+")
NEGATORS = {"not", "never"}
STOP = {"the", "and", "was", "were", "for", "with", "about", "from", "this", "that", "are", "has", "have",
        "not", "very"}


def _python_scores(folder):
    lex = {r["word"]: (r["polarity"], r["subjectivity"])
           for r in pq.read_table(os.path.join(folder, "sentiment_words.parquet")).to_pylist()}
    out = []
    for r in pq.read_table(os.path.join(folder, "remarks.parquet")).to_pylist():
        text = r["agent_comment"]
        if text is None:
            continue
        toks = LETTERS.findall(text.lower())
        pols, subs = [], []
        for i, t in enumerate(toks):
            if t in lex and t not in NEGATORS:
                p, s = lex[t]
                if i > 0 and toks[i - 1] in NEGATORS:
                    p *= -0.5
                pols.append(p)
                subs.append(s)
        pol = sum(pols) / len(pols) if pols else 0.0
        sub = sum(subs) / len(subs) if subs else 0.0
        lab = "positive" if pol > 0.1 else "negative" if pol < -0.1 else "neutral"
        out.append((r["record_locator"], r["special_service_request"], text, round(pol, 9), round(sub, 9), lab, toks))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sentiment_scores_match_python(spark, scale):
    folder = data_dir(scale)
    def key(row):
        return tuple((v is None, "" if v is None else str(v)) for v in row)

    want = sorted(((a, b, c, d, e, f) for a, b, c, d, e, f, _ in _python_scores(folder)), key=key)
    got = sorted(((r[0], r[1], r[2], round(r[3], 9), round(r[4], 9), r[5])
                  for r in runs.sentiment_scores(spark, folder).collect()), key=key)
    assert got == want


def test_term_frequencies_match_python(spark):
    folder = data_dir("sf0.001")
    counts = collections.defaultdict(collections.Counter)
    for *_, lab, toks in _python_scores(folder):
        for t in toks:
            if len(t) >= 3 and t not in STOP:
                counts["all"][t] += 1
                counts[lab][t] += 1
    want = set()
    for lab, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
        want |= {(lab, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = {tuple(r) for r in runs.term_frequencies(spark, folder).collect()}
    assert got == want
