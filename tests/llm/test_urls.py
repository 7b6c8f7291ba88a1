"""Address rules against a plain rewrite, and mined rules on made-up addresses."""

from __future__ import annotations

import re

import pytest

from turnscope.llm import url_filter

RULES = {"org/": "allow", "a.org/es/": "block", "a.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
URLS = [
    None, "", "no address", "://", "http://A.org", "http://a.org/", "http://x.A.ORG/es/1?q=/en/", "http://xa.org/es/1", "https://a.org/en/12#top",
    "https://a.org/en/2", "ftp://b.com/fr/://x", "ftp://b.com/de", "ftp://b.com/de/?u=http://c.org/", "http://com/de/", "http://b.com?x#y", "http://b.com:80/de/x\ny",
    "HTTP://É.com/FR/", "http://b.com/de/", "http://b.com/de/",
]


def plain(url: str | None) -> tuple[str, str, str | None]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_list_decides_as_written(spark):
    pages = spark.createDataFrame([(k, url, "h", "w") for k, url in enumerate(URLS)], "page_id long, url string, host string, words string")
    got = {row.page_id: row for row in url_filter.judge_urls(pages, RULES).collect()}
    for k, url in enumerate(URLS):
        host, path, rule = plain(url)
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert got[k].verdict == RULES[rule] if rule else got[k].verdict in ("allow", "block")


def test_mined_rules_decide_where_the_list_is_silent(spark):
    urls = [f"http://s{k}.casino-{k % 3}.com/de/{k}" for k in range(40)] + [f"http://s{k}.news.com/fr/{k}" for k in range(60)]
    silent = {"http://casino.net/x": "block", "http://news.net/casino": "allow", "http://other.net/": "allow", "http://x.net/de/9": "block"}
    pages = spark.createDataFrame(list(enumerate(urls + list(silent))), "page_id long, url string")
    got = {row.page_id: row for row in url_filter.judge_urls(pages, RULES).collect()}
    assert {url: got[100 + k].verdict for k, url in enumerate(silent)} == silent
    assert all(got[100 + k].rule is None for k in range(len(silent)))


def test_mined_rules_equal_counting(spark):
    rows = [(["a", "b"], "block"), (["a", "b", "c"], "block"), (["a", "c"], "allow"), (["b"], "allow"), (["c"], "allow")] * 4
    rules = url_filter.mine_rules(spark.createDataFrame(rows, "words array<string>, verdict string"), 0.2, 0.6).collect()
    want = {}
    for own in [{"a"}, {"b"}, {"c"}, {"a", "b"}, {"a", "c"}, {"b", "c"}, {"a", "b", "c"}]:
        held = [verdict for words, verdict in rows if own <= set(words)]
        for verdict in set(held):
            if held.count(verdict) >= 0.2 * len(rows) and held.count(verdict) >= 0.6 * len(held):
                want[frozenset(own), verdict] = pytest.approx(held.count(verdict) / len(held))
    assert {(frozenset(rule.words), rule.verdict): rule.confidence for rule in rules} == want


@pytest.mark.parametrize("verdicts", [RULES, {}])
def test_empty_table_and_list(spark, verdicts):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert url_filter.judge_urls(pages.limit(0), verdicts).count() == 0
    assert url_filter.judge_urls(pages, verdicts).first().verdict == "allow"
