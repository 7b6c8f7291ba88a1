"""Benchmark passages, secrets, toxicity, languages and shards."""

from __future__ import annotations

import base64
import gzip
import random
import re
import time
import zlib
from urllib.parse import quote

import pyarrow as pa
import pytest

from tests.llm.conftest import by_id, corpus, prose
from turnscope.llm import decontaminate, language_id, secrets, sharding, toxicity


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(k, " ".join(prose(900 + k, 35)).capitalize() + ".") for k in range(20)] + [(50, None), (51, ""), (52, "one"), (None, "a b c d e")]
    return spark.createDataFrame(rows, "item_id long, text string")


def changed(text: str, share: float, seed: int) -> str:
    draw, chars = random.Random(seed), list(text)
    for at in draw.sample(range(len(chars)), int(share * len(chars))):
        chars[at] = draw.choice(["", "a", "ee"])
    return "".join(chars)


def test_benchmark_passages(table, benchmark):
    items = {row.item_id: row.text for row in benchmark.where("item_id < 20").collect()}
    around = [" ".join(prose(k, 40)) for k in range(20)]
    texts = [f"é {around[k]}\n{changed(items[k], share, k)} {around[-k]}" for share in (0, 0.04) for k in items]
    clean = [*corpus(), *(" ".join(prose(2000 + k, 300)) for k in range(30))]
    found = decontaminate.find_passages(table([*texts, *clean]), benchmark).collect()
    hits = {(row.doc_id, row.item_id) for row in found}
    wanted = {(10 + 3 * k, k % 20) for k in range(40)}
    assert len(wanted - hits) <= 1 and not hits - wanted
    for row in found:
        if row.doc_id < 10 + 3 * 20:
            piece = texts[(row.doc_id - 10) // 3][row.start:row.end]
            assert row.edits == 0 and piece == items[row.item_id].rstrip(".")


def test_benchmark_passages_without_shared_word_runs(spark, table):
    # Made-up items, with one character of every third word spoilt on purpose, and one of three words.
    items = [" ".join(prose(700 + k, 30)) for k in range(20)] + ["banana defies gravity"]
    texts = [" ".join("q" + word[1:] if at % 3 == 1 else word for at, word in enumerate(item.split())) for item in items[:-1]]
    texts = [f"so {text} it" for text in [*texts, items[-1]]] + [f"{items[0]} {items[0]}"]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_passages(table(texts), rows).collect()
    assert sorted(((row.doc_id - 10) // 3, row.item_id) for row in found) == [*((k, k) for k in range(21)), (21, 0), (21, 0)]


@pytest.mark.parametrize("item", [
    "今天天气很好，我们一起去公园散步吧。", "今天天气很好", "मौसम आज बहुत अच्छा है, हम बाज़ार जाते हैं।", "СЕГОДНЯ ХОРОШАЯ ПОГОДА", "“Bright” — ‘little’ — lamps", "a b c",
])
def test_benchmark_passages_in_any_script(item):
    found = decontaminate.Benchmark([7], [item], 0.1).find(pa.array([None, f"1. {item} 2", "", item.lower()]))
    assert [(text, edits) for text, _, _, _, edits in found] == [(1, 0), (3, 0)]
    assert f"1. {item} 2"[found[0][2]:found[0][3]] == item.strip("“。।")


def test_clean_documents_stay(docs, benchmark):
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        last, row[0] = row[0], k
        for at, b in enumerate(text, 1):
            last, row[at] = row[at], min(row[at] + 1, row[at - 1] + 1, last + (a != b))
    return min(row)


def test_edit_distance():
    draw = random.Random(6)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (12, 30))
        assert decontaminate.edit_distance_within(item, text)[0] == distance(item, text)


# Made-up credentials.
SECRET, ACCESS = 'token = "abcdef123456"', "AKIA" + "Z" * 16


def b64(raw: str | bytes) -> str:
    return base64.b64encode(raw.encode() if isinstance(raw, str) else raw).decode()


@pytest.mark.parametrize("text, wanted", [
    (SECRET, [(0, 21, "assign", False)]),
    ("secret: token = abcdef12", []),
    ("a " + "0f" * 12 + " " + "0f" * 11, [(2, 26, "hex", False)]),
    (f"é {b64(SECRET)} x", [(2, 2 + 28, "assign", True)]),
    (f"{b64(gzip.compress(ACCESS.encode()))}", [(0, len(b64(gzip.compress(ACCESS.encode()))), "access", True)]),
    ("".join(f"\\u{ord(char):04x}" for char in ACCESS), [(0, 120, "access", True)]),
    (quote(b64(b64(zlib.compress(SECRET.encode())))), None),
    (None, []),
])
def test_secrets(text, wanted):
    found = secrets.all_spans(text or "")
    assert found == wanted if wanted is not None else [kind for *_, kind, hidden in found if hidden] == ["assign"]


def wrapped(raw: bytes) -> str:
    return base64.encodebytes(raw).decode()


# Made-up credentials behind other characters, beside a byte that isn't UTF-8, and across line breaks.
@pytest.mark.parametrize("text, kind", [
    *((f"{before}{b64(SECRET)}", "assign") for before in ("h.example/cb/", "session_", "a-", "ab/", "abc_")),
    (b64(b"caf\xe9 " + SECRET.encode()), "assign"),
    (wrapped(b"." * 50 + ACCESS.encode() + b"." * 30), "access"),
    (wrapped(gzip.compress(random.Random(3).randbytes(200) + ACCESS.encode() + b".")), "access"),
    ("session_" + b64(zlib.compress(SECRET.encode())), "assign"),
])
def test_secrets_in_base64_anywhere(text, kind):
    (start, end, found, hidden), = secrets.all_spans(text)
    assert (found, hidden) == (kind, True) and 0 <= start < end <= len(text)


def test_prose_after_a_line_of_base64():
    for k in range(100):
        secret = f"token={k:012d}"
        text = f"{b64(secret)}\n{prose(k, 1)[0].capitalize()} and more"
        assert secrets.all_spans(text) == [(0, 24, "assign", True)]


# Made-up credentials with escapes among white space, and in UTF-16.
@pytest.mark.parametrize("text", [
    r"{\u0022password\u0022: \u0022hunter22abc\u0022}", "a b password%22: %22hunter22abc c", "token%3D hunter22abc", r"password = \u0068unter22abc",
    b64("password = hunter22abc".encode("utf-16-le")), "x " + b64(b"." + "password = hunter22abc".encode("utf-16-be")),
    b64(gzip.compress("password = hunter22abc".encode("utf-16"))),
])
def test_secrets_in_whole_layers(text):
    (start, end, kind, _), = [span for span in secrets.all_spans(text) if span[3]]
    assert kind == "assign" and 0 <= start < end <= len(text)


def test_secrets_in_long_compressed_data(monkeypatch):
    monkeypatch.setattr(secrets, "UNPACKED_AT_ONCE", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    for before in range(900, 1010, 10):
        text = b64(gzip.compress(b"-" * before + SECRET.encode() + b"-" * 3000) + gzip.compress(ACCESS.encode()))
        assert sorted(kind for _, _, kind, _ in secrets.all_spans(text)) == ["access", "assign"]


def test_long_texts_without_white_space_are_quick():
    start = time.monotonic()
    text = "字" * 500_000 + "%41" + "字%" * 200_000 + f"%20{SECRET}"
    assert [span[2:] for span in secrets.all_spans(text)] == [("assign", False)]
    assert time.monotonic() - start < 20


def test_open_secrets_equal_plain_patterns():
    draw = random.Random(12)
    parts = ["password", "Secret", "api_key", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4", "0af9" * 4, "deadbeef", "x", ".", "é", "%41", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        want = [(*m.span(), "assign") for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) > 5]
        want += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
        want += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
        assert {span[:3] for span in secrets.all_spans(text) if not span[3]} == set(want)


def test_secret_rows(table):
    got = by_id(secrets.find_secrets(table([None, "", SECRET])))
    assert [len(got[key].secrets) for key in (10, 13, 16)] == [0, 0, 1]


def test_toxicity_on_held_out_texts(spark, table):
    # Invented words that only toxic examples have.
    rude = ["zorkel", "zorkelu", "mubrax", "mubraxi"]
    texts = [" ".join(prose(k, 80) + (rude[k % 4:k % 4 + 2] if k % 4 == 0 else [])) for k in range(400)]
    texts += ["what an idiot and a worthless moron", None, ""]
    rows = table(texts)
    labels = spark.createDataFrame([(10 + 3 * k, int(k % 4 == 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = by_id(toxicity.score_texts(rows, toxicity.learn(rows, labels)))
    held_out = range(300, 400)
    assert sum((got[10 + 3 * k].score >= 0.5) == (k % 4 == 0) for k in held_out) >= 97
    assert got[10 + 3 * 401].score == got[10 + 3 * 402].score < 0.5
    assert toxicity.score_texts(rows, toxicity.learn(rows, labels.limit(0))).count() == len(texts)


def test_language_on_held_out_texts(spark):
    kinds = {"aa": "sch ung lich ein keit".split(), "bb": "eau oux tion elle ment".split(), "cc": "the ing and wh sh".split()}
    rows = []
    for k in range(240):
        name, draw = list(kinds)[k % 3], random.Random(k)
        words = ["".join(draw.choices(kinds[name], k=2)) for _ in range(draw.randint(5, 120))]
        rows.append((k, " ".join(words), name if k < 150 else None))
    rows += [(1000, None, "aa"), (1001, "12 ... 7", None), (1002, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language_id.identify(docs, language_id.learn(docs)))
    assert sum(got[k].lang_pred == list(kinds)[k % 3] for k in range(150, 240)) >= 88
    assert {got[k].lang_pred for k in (1000, 1001, 1002)} == {"und"}


@pytest.mark.parametrize("texts", [corpus(), ["same"] * 50 + ["a", "a", "b"], ["x"], [str(k // 2) for k in range(64)]])
def test_shards(table, texts):
    rows = sharding.assign_shards(table(texts), shards=4).collect()
    slots = [sorted(row.slot for row in rows if row.shard == k) for k in range(4)]
    assert len(rows) == len(texts) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(own == list(range(len(own))) for own in slots)
    groups: dict[str, set] = {}
    for row in rows:
        text = texts[(row.doc_id - 10) // 3] or ""
        assert (row.size, row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        groups.setdefault(text, set()).add(row.shard)
    small = [shards for text, shards in groups.items() if sum((own or "") == text for own in texts) <= len(texts) // 8]
    assert sum(len(shards) > 1 for shards in small) <= len(small) // 10


def test_no_rows_no_shards(table):
    assert sharding.assign_shards(table(["x"]).limit(0)).count() == 0
