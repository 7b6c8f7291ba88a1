"""Funnels, combinations, level shifts and booking reach against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations as subsets

import numpy as np
import pytest

from tests.conftest import data_dir
from turnscope import runs
from turnscope.operators import funnel, levels
from turnscope.operators.combinations import frequent_combinations
from turnscope.schemas import DAY, FLIGHT_KEY
from turnscope.sources.tables import read_table

STEPS = ("signup", "view", "click", "purchase")


def furthest(events: list[tuple[dt.datetime, str]], steps=STEPS, hours: int = 24) -> int:
    """The last step that one user reaches, by trying every start."""
    best = 0
    for start, kind in events:
        if kind == steps[0]:
            at, reached = start, 1
            for step in steps[1:]:
                later = [time for time, name in events if name == step and at < time <= start + dt.timedelta(hours=hours)]
                if not later:
                    break
                at, reached = min(later), reached + 1
            best = max(best, reached)
    return best


def expected_users(rows) -> list[int]:
    users = defaultdict(list)
    for user, at, kind in rows:
        if None not in (user, at, kind):
            users[user].append((at, kind))
    reached = [furthest(events) for events in users.values()]
    return [sum(r >= k for r in reached) for k in range(1, 5)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_funnel_equals_trying_every_start(spark, scale):
    rows = read_table(spark, data_dir(scale), "events").select("user_id", "ts", "event_type").collect()
    got = runs.event_funnel(spark, data_dir(scale)).orderBy("step").collect()
    users = expected_users(rows)
    assert [(row.step, row.event_type, row.users) for row in got] == list(zip(range(1, 5), STEPS, users, strict=True))
    assert [row.pct_of_previous for row in got] == pytest.approx([100.0] + [100 * b / a for a, b in zip(users, users[1:], strict=False)])


def test_funnel_ties_and_limits(spark):
    # Events made up for the test: coarse times give many ties, and spans of exactly a day.
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(k % 60, start + dt.timedelta(hours=6 * draw.randrange(9)), draw.choice(STEPS)) for k in range(700)]
    rows += [(100, start, "signup"), (100, start + dt.timedelta(hours=24), "view"), (101, start, "signup"), (101, start, "view")]
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")
    assert [row.users for row in funnel.event_funnel(events, STEPS).orderBy("step").collect()] == expected_users(rows)
    empty = funnel.event_funnel(events.limit(0), STEPS).collect()
    assert [tuple(row)[2:] for row in empty] == [(0, None, None)] * 4


@pytest.mark.parametrize("per_thousand", [1, 40])
def test_combinations_equal_all_subsets(spark, per_thousand):
    rows = [(row[0], row[1]) for row in read_table(spark, data_dir("odd"), "remarks").select("record_locator", "special_service_request").collect()]
    held = defaultdict(set)
    for group, code in rows:
        if group is not None and code is not None:
            held[group].add(code)
    counts = Counter(codes for own in held.values() for size in range(1, len(own) + 1) for codes in subsets(sorted(own), size))
    want = {codes: n for codes, n in counts.items() if len(codes) > 1 and n * 1000 >= len(held) * per_thousand}
    table = spark.createDataFrame(rows, "record_locator string, special_service_request string")
    got = frequent_combinations(table, "record_locator", "special_service_request", per_thousand).collect()
    assert {tuple(row.codes): row.groups for row in got} == want and len(got) == len(want)
    for row in got:
        chance = np.prod([counts[code,] / len(held) for code in row.codes])
        assert row.lift == pytest.approx(row.groups / len(held) / chance) and row.share_pct == pytest.approx(100 * row.groups / len(held))
    assert frequent_combinations(table.limit(0), "record_locator", "special_service_request").count() == 0


def all_splits(n: int, shortest: int):
    yield [n]
    for first in range(shortest, n - shortest + 1):
        for rest in all_splits(n - first, shortest):
            yield [first, *(first + cut for cut in rest)]


def test_levels_equal_trying_all_splits():
    draw = np.random.default_rng(2)
    for n in [1, 5, 6, 13, 17]:
        for kind in range(6):
            values = draw.normal(size=n) + (np.arange(n) > n // 2) * kind if kind % 2 else draw.integers(0, 2, n) * 1.0
            cost = {}
            for cuts in all_splits(n, 3):
                edges = [0, *cuts]
                cost[tuple(edges)] = sum(np.var(values[a:b]) * (b - a) for a, b in zip(edges, edges[1:], strict=False)) + 2 * np.var(values) * np.log(n) * len(cuts)
            least = min(cost.values())
            want = [0, n] if n < 6 or np.var(values) == 0 else min((c for c in cost if cost[c] <= least + 1e-9), key=lambda c: (len(c), c))
            assert levels.split_levels(values, 3) == list(want)


def test_planted_shift_is_found(spark):
    day = dt.date(2025, 1, 1)
    rows = [(s, day + dt.timedelta(days=k), s_shift * (k >= 20) + (k % 3) + c) for s, s_shift in (("A", 30.0), ("B", 0.0)) for k in range(50) if k != 21 for c in (0.0, 1.0)]
    got = levels.daily_levels(spark.createDataFrame([*rows, ("C", day, 3.0), ("C", None, 1.0)], "s string, d date, v double"), "s", "d", "v").collect()
    assert {(row.s, row.first_day, row.last_day, row.days) for row in got} == {
        ("A", day, day + dt.timedelta(days=19), 20), ("A", day + dt.timedelta(days=20), day + dt.timedelta(days=49), 29),
        ("B", day, day + dt.timedelta(days=49), 49), ("C", day, day, 1),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_booking_reach_is_close(spark, scale):
    folder, station = data_dir(scale), "scheduled_arrival_station_code"
    flights = read_table(spark, folder, "flights").select(*FLIGHT_KEY, station)
    located = flights.distinct().join(read_table(spark, folder, "bookings"), list(FLIGHT_KEY)).select(station, DAY, "record_locator").distinct().collect()
    held = defaultdict(set)
    for to, day, code in located:
        held[to, day].add(code)
    got = runs.booking_reach(spark, folder).collect()
    assert {(row[0], row.day) for row in got} == {(row[station], row[DAY]) for row in flights.collect()}
    far = 0
    for row in got:
        true = len(set().union(*(held[row[0], row.day - dt.timedelta(days=k)] for k in range(30))) - {None})
        assert abs(row.bookings_30d - true) <= max(2, 0.15 * true)
        far += abs(row.bookings_30d - true) > max(1, 0.05 * true)
    assert far <= 0.05 * len(got)


def test_delay_levels_cover_every_day(spark):
    got = runs.delay_change_points(spark, data_dir("sf0.01")).collect()
    days = {(row[0], row[1]) for row in read_table(spark, data_dir("sf0.01"), "flights").select("scheduled_arrival_station_code", DAY).collect()}
    assert sum(row.days for row in got) == len(days)
    assert all(sum(row[0] == s and row.first_day <= d <= row.last_day for row in got) == 1 for s, d in days)
