"""Correlation-family queries agree with NumPy/pandas brute force over the scored flights."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.oracle import duckdb_result
from turnscope import runs
from turnscope.operators import profile
from turnscope.operators.ordering import exact_quantiles
from turnscope.plans.inputs import FACT_NUMERIC
from turnscope.plans.result_sql import SCORED_FACTS_SQL

TARGET = "difficulty_score"
COLS = FACT_NUMERIC + [TARGET]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def scored(scale):
    return duckdb_result(data_dir(scale), SCORED_FACTS_SQL)


def _pair(df, a, b):
    if a == b:
        v = df[a].dropna().to_numpy(float)
        return v, v
    sub = df[[a, b]].dropna()
    return sub[a].to_numpy(float), sub[b].to_numpy(float)


def _order(values):
    """Names by descending magnitude at 12 places, ties by name."""
    return sorted(values, key=lambda f: (-round(abs(values[f]), 12), f))


def _pearson(x, y):
    if len(x) < 2 or np.var(x) == 0 or np.var(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def _ranks(v):
    order = np.argsort(v, kind="stable")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def _kendall(x, y):
    n = len(x)
    c = d = tx = ty = 0
    for i, j in itertools.combinations(range(n), 2):
        sx, sy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
        tx += sx == 0
        ty += sy == 0
        c += sx * sy > 0
        d += sx * sy < 0
    n0 = n * (n - 1) / 2
    den = math.sqrt((n0 - tx) * (n0 - ty))
    return (c - d) / den if den > 0 else None


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_corr_matrix(spark, scored, scale):
    got = {(r["method"], r["a"], r["b"]): (r["r"], r["n"]) for r in runs.corr_matrix(spark, data_dir(scale)).collect()}
    for a in COLS:
        for b in COLS:
            x, y = _pair(scored, a, b)
            want = {"pearson": _pearson(x, y),
                    "spearman": _pearson(_ranks(x), _ranks(y)),
                    "kendall": _kendall(x, y) if a != b else (1.0 if len(set(x)) > 1 else None)}
            if a == b:
                want = {m: (1.0 if len(x) >= 2 and np.var(x) > 0 else None) for m in want}
            for m, w in want.items():
                r, n = got[(m, a, b)]
                assert n == len(x)
                assert _close(r, w), (m, a, b, r, w)


def test_top_correlations_and_chains(spark, scored, scale):
    r = {f: (_pearson(*_pair(scored, f, TARGET)) or 0.0) for f in FACT_NUMERIC}
    ranked = _order(r)[:10]
    got = runs.top_correlations(spark, data_dir(scale)).orderBy("position").collect()
    assert [g["feature"] for g in got] == ranked
    assert all(_close(g["r"], r[g["feature"]]) for g in got)
    pair = {(a, b): (_pearson(*_pair(scored, a, b)) or 0.0) for a in FACT_NUMERIC for b in FACT_NUMERIC}
    want = set()
    for root in ranked[:3]:
        seen, factor = [root], root
        want.add((root, 0, root, round(r[root], 9), False))
        for d in range(1, 5):
            nxt = _order({g: pair[(factor, g)] for g in FACT_NUMERIC if g != factor})[0]
            if abs(pair[(factor, nxt)]) <= 0.1:
                break
            want.add((root, d, nxt, round(pair[(factor, nxt)], 9), nxt in seen))
            seen.append(nxt)
            factor = nxt
    chains = {(c["root"], c["depth"], c["factor"], round(c["r"], 9), c["revisit"])
              for c in runs.root_cause_chains(spark, data_dir(scale)).collect()}
    assert chains == want


def test_cohort_contrast(spark, scored, scale):
    s = scored[TARGET].to_numpy(float)
    t = np.quantile(s, 0.8)
    high, normal = scored[scored[TARGET] >= t], scored[scored[TARGET] < t]
    rows = []
    for f in FACT_NUMERIC:
        hm, nm = high[f].mean(), normal[f].mean()
        if not (np.isnan(hm) or np.isnan(nm) or nm == 0):
            rows.append((f, (hm - nm) / nm * 100))
    values = dict(rows)
    rows = [(f, values[f]) for f in _order(values)[:8]]
    got = runs.cohort_contrast(spark, data_dir(scale)).orderBy("position").collect()
    assert [g["feature"] for g in got] == [f for f, _ in rows]
    assert all(abs(g["diff_pct"] - v) < 1e-6 for g, (_, v) in zip(got, rows))
    if got:
        assert got[0]["high_flights"] == len(high) and got[0]["normal_flights"] == len(normal)


def test_segment_profile(spark, scored, scale):
    got = runs.segment_profile(spark, data_dir(scale)).collect()
    by_seg = {}
    for g in got:
        by_seg.setdefault(g["fleet_type"], []).append(g)
    segs = scored[scored["fleet_type"].notna()]
    assert set(by_seg) == set(segs["fleet_type"])
    for seg, rows in by_seg.items():
        part = segs[segs["fleet_type"] == seg]
        r = {f: (_pearson(*_pair(part, f, TARGET)) or 0.0) for f in FACT_NUMERIC}
        want = _order(r)[:5]
        rows = sorted(rows, key=lambda g: g["position"])
        assert [g["feature"] for g in rows] == want
        assert rows[0]["rows"] == len(part)
        assert abs(rows[0]["mean"] - part[TARGET].mean()) < 1e-9
        assert abs(rows[0]["median"] - part[TARGET].median()) < 1e-9


def _best(table, k):
    """The k features most correlated with the score, with r."""
    r = {f: (_pearson(*_pair(table, f, TARGET)) or 0.0) for f in FACT_NUMERIC}
    return [(position, f, r[f]) for position, f in enumerate(_order(r)[:k], 1)]


def _same_rows(got, want):
    """Equal keys, and r equal up to rounding."""
    assert {row[:3] for row in got} == {row[:3] for row in want}
    values = {row[:3]: row[3] for row in want}
    assert all(_close(row[3], values[row[:3]]) for row in got)


def test_correlation_within_aircraft_categories(spark, scored, scale):
    features = runs.advanced_features(spark, data_dir(scale)).select("flight_number", "company_id", "scheduled_departure_date_local", "aircraft_category")
    key = ["company_id", "flight_number", "scheduled_departure_date_local"]
    named = features.distinct().toPandas().drop_duplicates(key)
    table = scored.assign(scheduled_departure_date_local=pd.to_datetime(scored["scheduled_departure_date_local"]).dt.date).merge(named, on=key)
    want = [(segment, *row) for segment, part in table.groupby("aircraft_category") for row in _best(part, 10)]
    got = runs.segmented_correlation(spark, data_dir(scale)).select("segment", "position", "feature", "r").collect()
    _same_rows([tuple(row) for row in got], want)


def test_correlation_within_terciles(spark, scored, scale):
    low, high = np.quantile(scored[TARGET], [1 / 3, 2 / 3])
    third = np.select([scored[TARGET] <= low, scored[TARGET] <= high], ["Low", "Medium"], "High")
    want = [(name, *row) for name, part in scored.groupby(third) if len(part) > 10 for row in _best(part, 5)]
    _same_rows([tuple(row) for row in runs.tercile_correlation(spark, data_dir(scale)).collect()], want)


def test_importance_is_the_mean_of_two_z_scores(spark, scored, scale):
    got = runs.feature_importance(spark, data_dir(scale)).toPandas().set_index("feature")
    shared = runs.mutual_information(spark, data_dir(scale)).toPandas().set_index("feature")["mutual_info"]
    r = pd.Series({f: abs(_pearson(*_pair(scored, f, TARGET)) or 0.0) for f in FACT_NUMERIC})
    z = [(v - v.mean()) / v.std(ddof=0) for v in (r, shared.reindex(r.index))]
    assert np.allclose(got["combined_importance"].reindex(r.index), (z[0] + z[1]) / 2)


def test_relationship_counts(spark, scored, scale):
    columns = [TARGET, *(f for _, f, _ in _best(scored, 4))]
    table = scored[columns].dropna().astype(float)
    low, high = table.min(), table.max()
    bins = np.minimum(np.floor((table - low) / ((high - low) / 10)) + 1, 10).astype(int)
    want = {(x, y, *cell): n for x, y in itertools.combinations(columns, 2) for cell, n in bins.groupby([x, y]).size().items()}
    assert {tuple(row[:4]): row[4] for row in runs.relationship_matrix(spark, data_dir(scale)).collect()} == want


def test_significance_of_pairs(spark, scored, scale):
    """The tail is integrated numerically from Student's density."""
    for row in runs.corr_significance(spark, data_dir(scale)).collect():
        x, y = _pair(scored, row.a, row.b)
        assert row.n == len(x) and _close(row.r, _pearson(x, y)) and row.significant == (row.p_value < 0.05)
        if row.t is None:
            assert row.p_value == (0.0 if row.r is not None and row.n > 2 else 1.0)
            continue
        dof = row.n - 2
        assert row.t == pytest.approx(row.r * math.sqrt(dof / (1 - row.r**2)))
        at = np.linspace(0, abs(row.t), 20_001)
        density = np.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi) * (1 + at**2 / dof) ** (-(dof + 1) / 2)
        assert row.p_value == pytest.approx(1 - 2 * np.trapezoid(density, at), abs=1e-6)


def test_box_stats_of_columns(spark):
    draw = random.Random(4)
    rows = [(float(draw.randrange(9)), draw.gauss(0, 1) ** 3, None) for _ in range(500)] + [(None, 90.0, None)]
    got = {row[0]: tuple(row[1:]) for row in profile.column_box_stats(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert got["c"] == (0, None, None, None, None, None, 0)
    for k, name in enumerate("ab"):
        values = sorted(row[k] for row in rows if row[k] is not None)
        q1, median, q3 = statistics.quantiles(values, n=4, method="inclusive")
        inside = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        assert got[name] == pytest.approx((len(values), q1, median, q3, inside[0], inside[-1], len(values) - len(inside)))


def test_quantiles_hold_no_group_in_memory(spark, capsys):
    """A join by ranges keeps all values of a group in memory, for each position that is looked for."""
    exact_quantiles(spark.range(100).selectExpr("id % 2 as g", "id"), "id", [0.5], ["g"]).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("rows_below" in line for line in joins)
