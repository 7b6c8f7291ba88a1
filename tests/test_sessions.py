"""Streamed sessions and recurring replies against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from turnscope import runs
from turnscope.sources.sinks import scratch_path
from turnscope.sources.tables import read_table
from turnscope.streaming.sessions import EVENT, current_sessions, sessions_of, start_session_stream


def expected(rows) -> set:
    users = defaultdict(set)
    for event, at, user in rows:
        if user is not None and at is not None:
            users[user].add((at, event))
    found = set()
    for user, events in users.items():
        run: list = []
        for at, _ in sorted(events):
            if run and at - run[-1] > dt.timedelta(minutes=30):
                found.add((user, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        found.add((user, run[0], run[-1], len(run)))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_equals_batch_in_any_order(spark, seed):
    # Events made up for the test, with gaps of exactly half an hour, repeats and nulls.
    draw = random.Random(seed)
    start = dt.datetime(2024, 3, 9, 20)
    rows = [(k, start + dt.timedelta(minutes=15 * draw.randrange(200)), k % 9) for k in range(400)]
    rows += [*draw.sample(rows, 60), (900, None, 1), (901, start, None), (1, start, 1)]
    draw.shuffle(rows)
    base = scratch_path(spark, "sessions-test")
    for part in (rows[:50], rows[50:300], rows[300:]):
        spark.createDataFrame(part, EVENT).repartition(2).write.mode("append").parquet(os.path.join(base, "in"))
        start_session_stream(spark, os.path.join(base, "in"), os.path.join(base, "out"), os.path.join(base, "state"), max_files_per_trigger=1).awaitTermination()
    got = [tuple(row) for row in current_sessions(spark, os.path.join(base, "out")).collect()]
    assert set(got) == expected(rows) and len(got) == len(set(got))


def test_batch_sessions(spark):
    events = read_table(spark, data_dir("odd"), "events").select("event_id", "ts", "user_id")
    got = sessions_of(events.dropna().distinct()).select("user_id", "session_start", "session_end", "events").collect()
    assert {tuple(row) for row in got} == expected(events.collect())


def test_repeated_turns(spark):
    found = defaultdict(set)
    for chat, turn, role, message in read_table(spark, data_dir("odd"), "chats").select("chat_id", "turn", "role", "message").collect():
        if text := " ".join((message or "").lower().split()):
            found[role, text].add((chat, turn))
    want = {key: (len({chat for chat, _ in turns}), len(turns)) for key, turns in found.items()}
    got = {(row.role, row.message): (row.chats, row.turns) for row in runs.repeated_turns(spark, data_dir("odd")).collect()}
    assert got == {key: n for key, n in want.items() if n[0] > 1} and got
