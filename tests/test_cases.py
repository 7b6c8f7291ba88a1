"""Hand-worked cases: small inputs built here, expected values worked out from the formulas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnscope.operators import correlation as corr
from turnscope.operators import profile, segments
from turnscope.operators.normalize import minmax_by_group
from turnscope.operators.ordering import dense_rank_desc, exact_quantiles, value_ladder
from turnscope.plans import facts, reports
from turnscope.plans.features import all_features
from turnscope.plans.scoring import score_flights
from turnscope.schemas import SCHEMAS

DAY = "scheduled_departure_date_local"


def _flights(spark, rows):
    """Flights rows given as dicts; unspecified columns are NULL."""
    names = SCHEMAS["flights"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["flights"])


def _table(spark, name, rows):
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])


def test_normalise_own_value_per_day(spark):
    df = spark.createDataFrame([(2, 10.0, 0), (1, 0.0, 1), (2, 30.0, 2), (1, 5.0, 3), (2, 20.0, 4)], "d int, x double, i int")
    out = minmax_by_group(df, ["d"], ["x"]).orderBy("i").select("x_norm").collect()
    assert [r[0] for r in out] == [0.0, 0.0, 1.0, 1.0, 0.5]


def test_normalise_constant_and_null(spark):
    df = spark.createDataFrame([(1, 7.0), (1, 7.0), (1, None)], "d int, x double")
    assert [r[0] for r in minmax_by_group(df, ["d"], ["x"]).select("x_norm").collect()] == [0.0, 0.0, 0.0]


def _rank_day(spark, scores):
    rows = [("XM", str(i), dt.date(2025, 1, 1), float(s)) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, f"company_id string, flight_number string, {DAY} date, difficulty_score double")
    ranked = dense_rank_desc(df, "difficulty_score", [DAY], 1e-12, "daily_rank")
    n = len(scores)
    out = ranked.withColumn("pct", F.col("daily_rank") / F.lit(n)).orderBy(F.col("flight_number").cast("int"))
    return [(r["daily_rank"], r["pct"]) for r in out.collect()]


def test_dense_rank_and_classes(spark):
    from turnscope.plans.scoring import classify
    got = _rank_day(spark, [0.9, 0.9, 0.5, 0.4, 0.2, 0.1])
    assert [g[0] for g in got] == [1, 1, 2, 3, 4, 5]
    labels = spark.createDataFrame([(p,) for _, p in got], "p double").select(classify(F.col("p"))).collect()
    assert [r[0] for r in labels] == ["Difficult", "Difficult", "Medium", "Medium", "Easy", "Easy"]


def test_small_day_has_no_difficult_flight(spark):
    from turnscope.plans.scoring import classify
    got = _rank_day(spark, [0.9, 0.5, 0.1])
    labels = spark.createDataFrame([(p,) for _, p in got], "p double").select(classify(F.col("p"))).collect()
    assert [r[0] for r in labels] == ["Medium", "Easy", "Easy"]


def test_tied_within_tolerance(spark):
    got = _rank_day(spark, [0.3, 0.1 + 0.2, 0.2])
    assert [g[0] for g in got] == [1, 1, 2]


def test_bucketed_ladder_equals_single_window(spark):
    import random
    rng = random.Random(3)
    rows = [(rng.randint(0, 3), float(rng.randint(0, 40))) for _ in range(500)] + [(0, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    one = value_ladder(df, "v", ["g"], buckets=1).orderBy("g", "v").collect()
    many = value_ladder(df, "v", ["g"], buckets=7).orderBy("g", "v").collect()
    assert one == many
    q1 = exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"], buckets=1).orderBy("g", "p").collect()
    q7 = exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"], buckets=5).orderBy("g", "p").collect()
    assert q1 == q7
    import numpy as np
    for g in range(4):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.quantile(vals, [0.1, 0.5, 0.9])
        got = [r["q"] for r in q1 if r["g"] == g]
        assert np.allclose(got, want)


def test_requests_count_on_every_flight_of_the_booking(spark):
    bookings = _table(spark, "bookings", [
        {"company_id": "XM", "flight_number": "10", DAY: dt.date(2025, 1, 1), "record_locator": "R1", "total_pax": 1},
        {"company_id": "XM", "flight_number": "10", DAY: dt.date(2025, 1, 1), "record_locator": "R1", "total_pax": 1},
        {"company_id": "XM", "flight_number": "20", DAY: dt.date(2025, 1, 1), "record_locator": "R1", "total_pax": 1},
    ])
    remarks = _table(spark, "remarks", [
        {"record_locator": "R1", "special_service_request": "WCHR"},
        {"record_locator": "R1", "special_service_request": "UMNR"},
        {"record_locator": "R1", "special_service_request": None},
        {"record_locator": "R9", "special_service_request": "PETC"},
    ])
    got = {r["flight_number"]: r["ssr_count"] for r in facts.ssr_per_flight(bookings, remarks).collect()}
    assert got == {"10": 2, "20": 2}


def test_bag_counts_and_ratio(spark):
    k = {"company_id": "XM", "flight_number": "1", DAY: dt.date(2025, 1, 1)}
    types = ["Origin", "Origin", "checked ", "Transfer", "Transfer", "Hot Transfer", "Gate", None]
    bags = _table(spark, "bags", [dict(k, bag_tag_unique_number=i, bag_type=t) for i, t in enumerate(types)])
    r = facts.bag_counts(bags).first()
    assert (r["origin_count"], r["transfer_count"], r["total_bags"]) == (3, 3, 7)
    f = _flights(spark, [dict(k, total_seats=100)])
    empty_b = _table(spark, "bookings", [])
    empty_r = _table(spark, "remarks", [])
    row = facts.flight_facts(f, empty_b, empty_r, bags).first()
    assert row["transfer_to_checked_ratio"] == 1.0


def test_ratio_without_origin_bags_and_no_passengers(spark):
    k = {"company_id": "XM", "flight_number": "1", DAY: dt.date(2025, 1, 1)}
    bags = _table(spark, "bags", [dict(k, bag_tag_unique_number=i, bag_type="Transfer") for i in range(4)])
    row = facts.flight_facts(_flights(spark, [dict(k, total_seats=100)]), _table(spark, "bookings", []),
                             _table(spark, "remarks", []), bags).first()
    assert row["transfer_to_checked_ratio"] == 4.0
    assert row["ssr_per_pax"] == 0.0


def test_load_with_missing_and_zero_seats(spark):
    k = {"company_id": "XM", "flight_number": "1", DAY: dt.date(2025, 1, 1)}
    b = _table(spark, "bookings", [dict(k, record_locator="A", total_pax=50)])
    empty = (_table(spark, "remarks", []), _table(spark, "bags", []))
    assert facts.flight_facts(_flights(spark, [dict(k, total_seats=None)]), b, *empty).first()["load_pct"] == 50.0
    assert facts.flight_facts(_flights(spark, [dict(k, total_seats=0)]), b, *empty).first()["load_pct"] is None


def test_delay_minutes_and_summary(spark):
    sched = dt.datetime(2025, 1, 1, 10, 0)
    rows = [
        {"company_id": "XM", "flight_number": "1", DAY: dt.date(2025, 1, 1), "scheduled_departure_datetime_local": sched,
         "actual_departure_datetime_local": sched + dt.timedelta(seconds=90)},
        {"company_id": "XM", "flight_number": "2", DAY: dt.date(2025, 1, 1), "scheduled_departure_datetime_local": sched,
         "actual_departure_datetime_local": sched - dt.timedelta(minutes=5)},
        {"company_id": "XM", "flight_number": "3", DAY: dt.date(2025, 1, 1), "scheduled_departure_datetime_local": sched},
    ]
    f = _flights(spark, rows)
    empty = (_table(spark, "bookings", []), _table(spark, "remarks", []), _table(spark, "bags", []))
    got = [r["delay_minutes"] for r in facts.flight_facts(f, *empty).orderBy("flight_number").collect()]
    assert got == [1.5, -5.0, 0.0]
    s = reports.delay_summary(f).first()
    assert s["avg_delay_minutes"] == pytest.approx(-1.75)
    assert s["pct_late"] == pytest.approx(100 / 3)


def test_aircraft_categories(spark):
    from turnscope.plans.features import aircraft_category
    types = ["erj-175", "B737-800", "B787-9", "B777-200", "B757-300", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(types)], "i int, fleet_type string")
    got = [r[0] for r in df.orderBy("i").select(aircraft_category("fleet_type")).collect()]
    assert got == ["Regional", "Narrow Body", "Wide Body", "Large Body", "Unknown", "Unknown"]


def test_feature_formulas_on_one_flight(spark):
    k = {"company_id": "XM", "flight_number": "100", DAY: dt.date(2025, 8, 2)}
    f = _flights(spark, [dict(k, scheduled_arrival_station_code="LHR", fleet_type="B787-9", total_seats=250,
                              scheduled_departure_datetime_local=dt.datetime(2025, 8, 2, 7, 30),
                              scheduled_ground_time_minutes=40.0, minimum_turn_minutes=30.0)])
    b = _table(spark, "bookings", [dict(k, record_locator="P1", total_pax=200)])
    r = _table(spark, "remarks", [{"record_locator": "P1", "special_service_request": "WCHR"} for _ in range(6)])
    g = _table(spark, "bags", [dict(k, bag_tag_unique_number=i, bag_type="Transfer") for i in range(40)])
    row = all_features(facts.build_facts(f, b, r, g)).first()
    expect = {
        "passenger_complexity_score": 18, "baggage_complexity_score": 60, "operational_pressure_score": 8,
        "weather_risk_score": 1.6, "crew_complexity_score": 3.5, "gate_pressure_score": 3,
        "fuel_complexity_score": 1.2, "boarding_complexity_score": 7, "maintenance_risk_score": 1.3,
        "revenue_complexity_score": 1.92, "competitive_pressure_score": 1.8, "security_complexity_score": 4.5,
    }
    for name, value in expect.items():
        assert row[name] == pytest.approx(value), name
    raw = sum(w * row[n] for n, w in [
        ("weather_risk_score", .15), ("crew_complexity_score", .12), ("gate_pressure_score", .10),
        ("fuel_complexity_score", .08), ("boarding_complexity_score", .12), ("maintenance_risk_score", .10),
        ("revenue_complexity_score", .08), ("competitive_pressure_score", .08), ("security_complexity_score", .12),
        ("operational_pressure_score", .05)])
    assert raw == pytest.approx(3.2636)
    assert row["master_complexity_index"] == 0.0


def test_moments_quartiles_and_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    p = profile.numeric_profile(df, ["x"]).first()
    assert (p["q1"], p["median"], p["q3"]) == (2.0, 3.0, 4.0)
    assert p["std"] == pytest.approx(43.617657, abs=1e-6)
    assert p["skewness"] == pytest.approx(1.497537, abs=1e-6)
    assert p["kurtosis"] == pytest.approx(0.246716, abs=1e-6)
    iqr = profile.outliers_iqr(df, ["x"]).first()
    assert (iqr["lower"], iqr["upper"], iqr["outliers"]) == (-1.0, 7.0, 1)
    assert profile.outliers_zscore(df, ["x"]).first()["outliers"] == 0
    assert profile.target_normality(df, "x").first()["jb"] == pytest.approx(1.881528, abs=1e-6)


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3)], "x double")
    got = {r["bin"]: r["flights"] for r in profile.bin_equal_width(df, "x").collect()}
    assert got == {"Low": 2, "Medium": 1, "High": 1}
    same = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    got = {r["bin"]: r["flights"] for r in profile.bin_equal_width(same, "x").collect()}
    assert got == {"Low": 0, "Medium": 3, "High": 0}


def test_pearson_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (4.0, 3.0), (None, 9.0), (5.0, 2.0)], "x double, y double")
    r = df.agg(corr.pearson_or_zero("x", "y").alias("r"), corr.pair_count("x", "y").alias("n")).first()
    assert r["r"] == pytest.approx(0.720577, abs=1e-6) and r["n"] == 3
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(corr.pearson_or_zero("x", "y")).first()[0] == 0.0


@pytest.mark.parametrize("strips", [None, 2])
def test_rank_correlations(spark, strips):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    cells = corr.pair_cells(df, [("x", "y")])
    if strips is None:
        found = {r["method"]: r["r"] for r in corr.rank_pairs(df, [("x", "y")], ["spearman", "kendall"]).collect()}
        rho, tau = found["spearman"], found["kendall"]
    else:
        rho = corr.spearman_pairs(cells).first()["r"]
        tau = corr.kendall_pairs(cells, strips=strips).first()["r"]
    assert rho == pytest.approx(0.5)
    assert tau == pytest.approx(0.4)


def test_kendall_against_all_pairs(spark):
    import random
    rng = random.Random(5)
    pts = [(float(rng.randint(0, 6)), float(rng.randint(0, 9))) for _ in range(120)]
    c = d = tx = ty = 0
    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            sx = (pts[i][0] > pts[j][0]) - (pts[i][0] < pts[j][0])
            sy = (pts[i][1] > pts[j][1]) - (pts[i][1] < pts[j][1])
            if sx == 0:
                tx += 1
            if sy == 0:
                ty += 1
            if sx * sy > 0:
                c += 1
            elif sx * sy < 0:
                d += 1
    n0 = len(pts) * (len(pts) - 1) / 2
    want = (c - d) / ((n0 - tx) * (n0 - ty)) ** 0.5
    df = spark.createDataFrame(pts, "x double, y double")
    assert corr.kendall_pairs(corr.pair_cells(df, [("x", "y")]), strips=5).first()["r"] == pytest.approx(want)
    assert corr.rank_pairs(df, [("x", "y")], ["kendall"]).first()["r"] == pytest.approx(want)


def test_kendall_with_the_grid_split_over_tasks(spark, monkeypatch):
    df = spark.range(700).selectExpr("cast(id * 37 % 101 as double) as x", "cast(id * id % 211 as double) as y", "cast(id % 5 * id as double) as z")
    pairs = [("x", "y"), ("x", "z"), ("y", "z")]
    cells = corr.pair_cells(df, pairs)
    whole = {(row.a, row.b): row.r for row in corr.kendall_pairs(cells, strips=9).collect()}
    monkeypatch.setattr(corr, "GRID_CELLS", 60)  # three of the twenty strips per task
    assert {(row.a, row.b): row.r for row in corr.kendall_pairs(cells, strips=9).collect()} == pytest.approx(whole)
    table = df.toPandas()
    for a, b in pairs:
        sign_a, sign_b = (np.sign(np.subtract.outer(v, v)) for v in (table[a].to_numpy(), table[b].to_numpy()))
        assert whole[a, b] == pytest.approx((sign_a * sign_b).sum() / np.sqrt((sign_a != 0).sum() * (sign_b != 0).sum()))


def test_pareto_cumulative(spark):
    df = spark.createDataFrame([("a", 50), ("b", 30), ("c", 20)], "k string, v long")
    got = [r["cum_pct"] for r in segments.pareto(df, "k", "v").orderBy("position").collect()]
    assert got == pytest.approx([50.0, 80.0, 100.0])


def test_t_distribution_tail():
    assert corr.t_two_sided_p(2.0, 10) == pytest.approx(0.07338803477074, abs=1e-9)
    assert corr.t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_score_is_within_profile_sum(spark):
    k = {"company_id": "XM", DAY: dt.date(2025, 1, 1)}
    rows = [dict(k, flight_number=str(i), total_seats=100, scheduled_ground_time_minutes=30.0 + i,
                 minimum_turn_minutes=40.0,
                 scheduled_departure_datetime_local=dt.datetime(2025, 1, 1, 8),
                 actual_departure_datetime_local=dt.datetime(2025, 1, 1, 8, i)) for i in range(5)]
    f = _flights(spark, rows)
    built = facts.build_facts(f, _table(spark, "bookings", []), _table(spark, "remarks", []), _table(spark, "bags", []))
    scored = score_flights(built, "base").collect()
    assert len(scored) == 5
    assert all(0.0 <= r["difficulty_score"] <= 0.8 + 1e-12 for r in scored)


def test_split_buckets_equal_single_window_on_scored_flights(spark):
    from tests.conftest import data_dir
    from turnscope.plans.inputs import FlightInputs
    scored = FlightInputs.load(spark, data_dir("sf0.01")).scored("base").select(
        "company_id", "flight_number", DAY, "difficulty_score")
    keys = ["company_id", "flight_number", DAY, "difficulty_score"]
    one = dense_rank_desc(scored, "difficulty_score", [DAY], 1e-12, "r", buckets=1)
    many = dense_rank_desc(scored, "difficulty_score", [DAY], 1e-12, "r", buckets=6)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    g1 = dense_rank_desc(scored, "difficulty_score", [], 1e-12, "r", buckets=1).select(*keys, "r")
    g9 = dense_rank_desc(scored, "difficulty_score", [], 1e-12, "r", buckets=9).select(*keys, "r")
    assert g1.exceptAll(g9).count() == 0 and g9.exceptAll(g1).count() == 0
    q1 = exact_quantiles(scored, "difficulty_score", [0.25, 0.5, 0.8], [DAY], buckets=1)
    q4 = exact_quantiles(scored, "difficulty_score", [0.25, 0.5, 0.8], [DAY], buckets=4)
    assert q1.exceptAll(q4).count() == 0 and q4.exceptAll(q1).count() == 0


def test_batch_job_stops_on_an_empty_input(spark, tmp_path):
    import os
    from tests.conftest import data_dir
    from turnscope.plans import jobs
    from turnscope.sources.validate import InputError
    src = data_dir("sf0.001")
    for name in ("flights", "bookings", "bags", "airports"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(InputError, match="remarks"):
        jobs.batch_scoring_job(spark, str(tmp_path), str(tmp_path / "out"))


def test_validate_reports_missing_columns_and_repeats(spark):
    from turnscope.sources.validate import validate_inputs
    k = {"company_id": "XM", "flight_number": "1", DAY: dt.date(2025, 1, 1)}
    flights = _flights(spark, [k, k, dict(k, flight_number="2")])
    bags = _table(spark, "bags", [dict(k, bag_tag_unique_number=1, bag_type="Origin")]).drop("bag_type")
    got = {r["table"]: r for r in validate_inputs(spark, {"flights": flights, "bags": bags}).collect()}
    assert got["flights"]["repeated_keys"] == 1 and got["flights"]["ok"]
    assert got["bags"]["missing_columns"] == ["bag_type"] and not got["bags"]["ok"]
