"""Gate demand, response teams, drift, input cleaning and the forecast against plain Python and their own laws."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from turnscope.operators import drift
from turnscope.operators.ordering import value_ladder
from turnscope.plans import cleaning, forecast, gates, teams
from turnscope.plans.inputs import FlightInputs
from turnscope.schemas import DAY, FLIGHT_KEY, SCHEMAS, USED_INPUTS
from turnscope.sources.sinks import scratch_path
from turnscope.sources.tables import read_table

STATION, LEAVES, GROUND = gates.STATION, gates.LEAVES, "scheduled_ground_time_minutes"


def demand(rows) -> dict:
    """Peak and first peak time per station and day, by looking at every instant at which an aircraft arrives."""
    flights = {tuple(row[name] for name in (*FLIGHT_KEY, STATION, LEAVES, GROUND)) for row in rows}
    stays: dict = {}
    for *_, station, leaves, ground in flights:
        ground = ground if ground and 0 < ground < math.inf else 0
        stays.setdefault(station, []).append((leaves - dt.timedelta(seconds=round(ground * 60)), leaves))
    found = {}
    for station, spans in stays.items():
        for day in {leaves.date() for _, leaves in spans}:
            midnight = dt.datetime.combine(day, dt.time())
            instants = {midnight} | {start for start, _ in spans if start.date() == day}
            peak, first = max((sum(start <= at < end for start, end in spans), midnight - at) for at in instants)
            found[station, day] = (sum(end.date() == day for _, end in spans), peak, midnight - first if peak else None)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gate_demand_equals_a_count_per_instant(spark, scale):
    flights = read_table(spark, data_dir(scale), "flights")
    rows = flights.select(*FLIGHT_KEY, STATION, LEAVES, GROUND).collect()
    got = {(row[0], row[1]): tuple(row[2:]) for row in gates.gate_demand(flights).collect()}
    assert got == demand(rows)


def test_gate_demand_over_midnight_and_ties(spark):
    day = dt.datetime(2025, 3, 1)
    stays = [(day, 90.0), (day + dt.timedelta(hours=50), 3000.0), (day + dt.timedelta(hours=1), 60.0), (day + dt.timedelta(hours=2), None),
             (day + dt.timedelta(hours=3), 0.0), (day + dt.timedelta(hours=4), math.inf), (day + dt.timedelta(hours=5), -5.0), (day + dt.timedelta(hours=80), 1e300)]
    rows = [("XM", str(k), leaves.date(), "ORD", leaves, ground) for k, (leaves, ground) in enumerate(stays)]
    flights = spark.createDataFrame(rows * 2, "company_id string, flight_number string, scheduled_departure_date_local date, "
                                    f"{STATION} string, {LEAVES} timestamp_ntz, {GROUND} double")
    got = {row.day: (row.departures, row.peak, row.peak_start) for row in gates.gate_demand(flights).collect()}
    # The last aircraft stands there from long before the first day.
    assert got == {
        dt.date(2025, 3, 1): (6, 3, day), dt.date(2025, 3, 3): (1, 2, day + dt.timedelta(days=2)), dt.date(2025, 3, 4): (1, 1, day + dt.timedelta(days=3)),
    }


def cleaned(tables: dict[str, list[tuple]]) -> dict[str, tuple]:
    """Counts of the rules applied by hand, in their order."""
    names = {name: SCHEMAS[name].fieldNames() for name in USED_INPUTS}
    counts, kept = {}, {}
    for name in USED_INPUTS:
        rows, columns = list(dict.fromkeys(tables[name])), names[name]
        repeated, superseded = len(tables[name]) - len(rows), 0
        keys = [columns.index(c) for c in (("record_locator",) if name == "remarks" else FLIGHT_KEY)]
        if name == "flights":
            latest = {}
            times = [columns.index(f"actual_{what}_datetime_local") for what in ("departure", "arrival")]
            for row in sorted(rows, key=lambda row: [row[t] or dt.datetime.min for t in times]):
                latest[tuple(row[k] for k in keys)] = row
            superseded, left = len(rows) - len(latest), list(latest.values())
        else:
            other = "bookings" if name == "remarks" else "flights"
            places = [names[other].index(columns[k]) for k in keys]
            known = {tuple(row[p] for p in places) for row in kept[other]}
            left = [row for row in rows if None not in (own := tuple(row[k] for k in keys)) and own in known]
        kept[name] = left
        counts[name] = (len(tables[name]), repeated, superseded, len(rows) - superseded - len(left), len(left))
    return counts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_inputs(spark, scale):
    tables = {name: [tuple(row) for row in read_table(spark, data_dir(scale), name).select(*SCHEMAS[name].fieldNames()).collect()] for name in USED_INPUTS}
    out = scratch_path(spark, "clean-test")
    got = {row["table"]: tuple(row[1:]) for row in cleaning.clean_inputs_job(spark, data_dir(scale), out).collect()}
    assert got == cleaned(tables)
    removed = spark.read.parquet(os.path.join(out, "removed", "bags.parquet")).groupBy("_reason").agg(F.sum("_rows")).collect()
    assert dict(removed) == {reason: n for reason, n in zip(("repeated", "unmatched"), (got["bags"][1], got["bags"][3]), strict=True) if n}
    again = cleaning.clean_inputs_job(spark, os.path.join(out, "kept"), scratch_path(spark, "clean-test"))
    assert {row["table"]: tuple(row[1:]) for row in again.collect()} == {name: (n[4], 0, 0, 0, n[4]) for name, n in got.items()}


def test_clean_inputs_of_an_empty_folder(spark):
    got = cleaning.clean_inputs_job(spark, scratch_path(spark, "none"), scratch_path(spark, "clean-test")).collect()
    assert [tuple(row) for row in got] == [(name, 0, 0, 0, 0, 0) for name in USED_INPUTS]


def test_forecast_beats_the_mean_and_ignores_actual_times(spark):
    inputs = FlightInputs.load(spark, data_dir("sf0.1"))
    rows = forecast.difficulty_forecast(inputs).collect()
    last = inputs.flights.agg(F.max(DAY)).first()[0]
    ahead = F.col(DAY) > F.lit(last - dt.timedelta(days=30))
    past = inputs.scored("base").where(~ahead).agg(F.avg("difficulty_score")).first()[0]
    assert len(rows) == inputs.flights.where(ahead).count()
    error = math.fsum((row.difficulty_score - row.predicted_score) ** 2 for row in rows)
    assert error <= 0.64 * math.fsum((row.difficulty_score - past) ** 2 for row in rows)
    assert all(math.isfinite(row.predicted_score) and row.alert == (row.predicted_score > 0.4) for row in rows)

    # Actual times of the forecast days are changed for the test.
    late = {c: F.when(~ahead, F.col(c)) for c in inputs.flights.columns if c.startswith("actual_")}
    inputs.flights = inputs.flights.withColumns(late)
    changed = Counter((row.flight_number, row[DAY], round(row.predicted_score, 9)) for row in forecast.difficulty_forecast(inputs).collect())
    assert changed == Counter((row.flight_number, row[DAY], round(row.predicted_score, 9)) for row in rows)


def test_forecast_without_a_past(spark):
    inputs = FlightInputs.load(spark, data_dir("sf0.001"))
    day = inputs.flights.agg(F.max(DAY)).first()[0]
    inputs.flights = inputs.flights.where(F.col(DAY) == day)
    assert {(row.predicted_score, row.alert) for row in forecast.difficulty_forecast(inputs).collect()} == {(None, None)}
    inputs.flights = inputs.flights.limit(0)
    assert forecast.difficulty_forecast(inputs).count() == 0


def most_at_once(spans) -> int:
    return max(sum(start <= at < end for start, end in spans) for at, _ in spans)


def check_teams(rows):
    """As few teams per station and day as flights need at once, and no team in two places."""
    days: dict = {}
    for row in rows:
        days.setdefault((row[STATION], row[DAY]), []).append(row)
    for flights in days.values():
        assert {row.team for row in flights} == set(range(1, most_at_once([(row.busy_from, row.busy_until) for row in flights]) + 1))
        for team in {row.team for row in flights}:
            spans = sorted((row.busy_from, row.busy_until) for row in flights if row.team == team)
            assert all(end <= start for (_, end), (start, _) in zip(spans, spans[1:], strict=False))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_teams_for_short_turns(spark, scale):
    flights = read_table(spark, data_dir(scale), "flights")
    short = {tuple(row) for row in flights.select(*FLIGHT_KEY, STATION, LEAVES, GROUND, "minimum_turn_minutes").collect()
             if row[GROUND] and row[GROUND] > 0 and row.minimum_turn_minutes and 10 < row.minimum_turn_minutes - row[GROUND] < math.inf}
    rows = teams.response_team_plan(flights).collect()
    assert Counter((*row[:4], row.busy_until) for row in rows) == Counter(flight[:5] for flight in short)
    check_teams(rows)


def test_teams_of_a_busy_day(spark):
    """600 random flights of one station, many at the same minute, so that teams go from flight to flight often."""
    draw, day = random.Random(5), dt.datetime(2025, 3, 1)
    rows = [("XM", str(k), day.date(), "ORD" if k % 7 else None, day + dt.timedelta(minutes=draw.randrange(1400)), float(draw.randrange(1, 40)), 90.0) for k in range(600)]
    odd = [("XM", "odd", day.date(), "ORD", day, ground, turn) for ground, turn in
           [(None, 90.0), (5.0, None), (0.0, 90.0), (-3.0, 90.0), (0.001, 90.0), (5.0, math.inf), (math.inf, 90.0), (20.0, 30.0)]]
    flights = spark.createDataFrame(rows * 2 + odd, "company_id string, flight_number string, scheduled_departure_date_local date, "
                                    f"{STATION} string, {LEAVES} timestamp_ntz, {GROUND} double, minimum_turn_minutes double")
    got = teams.response_team_plan(flights).collect()
    assert len(got) == 600
    check_teams(got)
    assert teams.response_team_plan(flights.limit(0)).count() == 0


def distance(now, before):
    """Largest gap between the two shares of values up to x."""
    if not now or not before:
        return None
    return max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in {*now, *before})


def test_drift_equals_a_comparison_of_shares(spark):
    draw = random.Random(3)
    months = {dt.date(2025, 1, 1): 0, dt.date(2025, 2, 1): 0, dt.date(2025, 5, 1): 40, dt.date(2025, 6, 1): 1000}
    rows = [(month + dt.timedelta(days=draw.randrange(28)), float(draw.randrange(50) + shift) if draw.random() < 0.9 else None, 7 if shift < 1000 else None)
            for month, shift in months.items() for _ in range(draw.randrange(50, 90))]
    table = spark.createDataFrame([*rows, (None, 5.0, 7)], "day date, x double, k int")
    got = {(row.month, row.column): row for row in drift.monthly_drift(table, "day", ["x", "k"]).collect()}
    assert len(got) == 6
    for (month, previous), (place, column) in itertools.product(itertools.pairwise(reversed(months)), enumerate("xk", 1)):
        now, before = ([row[place] for row in rows if row[0].replace(day=1) == m and row[place] is not None] for m in (month, previous))
        row, true = got[month, column], distance(now, before)
        assert (row.n, row.previous_n) == (len(now), len(before))
        assert row.distance == (true if true is None else pytest.approx(true, abs=1e-12))
        assert row.drifted == (None if true is None else true > 1.36 * math.sqrt(1 / len(now) + 1 / len(before)))
    assert got[dt.date(2025, 6, 1), "x"].distance == 1 and got[dt.date(2025, 2, 1), "k"].distance == 0


def test_drift_is_the_same_when_values_are_split_over_tasks(spark, monkeypatch):
    table = spark.range(4000).selectExpr("date_add(date'2025-01-01', cast(id % 59 as int)) as day", "cast(id * id % 997 as double) as x")
    whole = drift.monthly_drift(table, "day", ["x"]).collect()
    monkeypatch.setattr(drift, "value_ladder", functools.partial(value_ladder, buckets=7))
    assert drift.monthly_drift(table, "day", ["x"]).collect() == whole
