"""Files, undefined correlations, empty inputs and mutual information."""

from __future__ import annotations

import math
import os
import random

import pytest

from tests.conftest import data_dir
from turnscope import runs
from turnscope.operators import correlation as corr
from turnscope.plans import facts, jobs
from turnscope.sources import csv, sinks
from turnscope.sources.tables import read_table

TABLES = ("flights", "bookings", "remarks", "bags", "airports", "flight_counts", "sentiment_words")


@pytest.fixture(scope="module")
def no_flights(spark, tmp_path_factory) -> str:
    """The smallest tables, without any flight."""
    folder = str(tmp_path_factory.mktemp("no-flights"))
    for name in TABLES:
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        (rows.limit(0) if name == "flights" else rows).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("write", [sinks.write_csv, sinks.write_one_csv])
def test_csv_round_trip(spark, tmp_path, write):
    # Deliberately awkward texts, made up for the test.
    texts = [" ORD ", "", None, 'say "no"', "two\nlines", "a,b", "\\", "'", "é"]
    df = spark.createDataFrame([(k, text, k / 3) for k, text in enumerate(texts)], "k long, text string, v double")
    back = sinks.read_csv_back(spark, write(df, str(tmp_path / "out")), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_one_csv_keeps_the_order(spark, tmp_path):
    df = spark.range(5000).repartition(7).orderBy("id")
    path = sinks.write_one_csv(df, str(tmp_path / "out"))
    parts = [name for name in os.listdir(path) if name.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as file:
        assert file.read().split() == ["id", *map(str, range(5000))]


def test_typed_csv_keeps_values(spark, tmp_path):
    remarks = read_table(spark, data_dir("odd"), "remarks")
    path = sinks.write_csv(remarks, str(tmp_path / "remarks.csv"))
    back = csv.csv_scan_typed(spark, path, remarks.schema, multi_line=True)
    assert back.exceptAll(remarks).isEmpty() and remarks.exceptAll(back).isEmpty()


def test_full_score_file(spark, tmp_path):
    rows = jobs.full_score_file(spark, data_dir("odd"), str(tmp_path))
    assert len(rows.columns) == 51 and rows.count() == read_table(spark, data_dir("odd"), "flights").count()
    written = sinks.read_csv_back(spark, str(tmp_path / "scores"), rows.schema)
    assert written.count() == rows.count()
    found = {tuple(r)[:3]: r for r in rows.collect()}
    sums: dict[tuple, list] = {}
    for r in read_table(spark, data_dir("odd"), "flight_counts").collect():
        own = sums.setdefault((r.company_id, r.flight_number, r.scheduled_departure_date_local), [0, 0])
        own[0] += (r.unaccompanied_minors or 0) + (r.accompanied_minors or 0)
        own[1] += r.same_day_bag_tags or 0
    for key, r in found.items():
        assert [r.child_count, r.late_bag_tags] == sums.get(key, [0, 0])
        assert (r.haul_type == "Unknown") == (r.flight_duration_hours is None)


def test_bag_types_that_differ_in_case(spark, tmp_path):
    day = "DATE'2025-01-01'"
    types = ["Transfer", "TRANSFER", "transfer", "TRANSFER", "flight_number", "", None]
    bags = spark.createDataFrame([("XM", "1", t) for t in types], "company_id string, flight_number string, bag_type string")
    found = facts.bag_type_pivot(bags.selectExpr("*", f"{day} AS scheduled_departure_date_local"))
    found.write.parquet(str(tmp_path / "pivot"))
    assert sorted(found.drop("company_id", "flight_number", "scheduled_departure_date_local").first()) == [1, 1, 1, 1, 2]


def test_rank_correlation_when_undefined(spark):
    df = spark.createDataFrame([(1.0, float(k), None) for k in range(50)], "a double, b double, c double")
    found = {(r.method, r.a, r.b): (r.r, r.n) for r in corr.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(found) == 27
    for method in ("pearson", "spearman", "kendall"):
        assert found[method, "a", "b"] == (None, 50) and found[method, "b", "c"] == (None, 0)
        assert found[method, "b", "b"] == (1.0, 50)


def test_kendall_with_a_hot_value(spark):
    draw = random.Random(2)
    points = [(0.0 if draw.random() < 0.6 else float(draw.randint(-5, 5)), draw.random()) for _ in range(300)]
    sign = [(a[0] > b[0]) - (a[0] < b[0]) for k, a in enumerate(points) for b in points[:k]]
    other = [(a[1] > b[1]) - (a[1] < b[1]) for k, a in enumerate(points) for b in points[:k]]
    want = sum(a * b for a, b in zip(sign, other)) / math.sqrt(sum(map(abs, sign)) * sum(map(abs, other)))
    cells = corr.pair_cells(spark.createDataFrame(points, "x double, y double"), [("x", "y")])
    assert corr.kendall_pairs(cells, strips=6).first().r == pytest.approx(want)


def test_mutual_information(spark):
    draw = random.Random(3)
    rows = [(float(k), float(k), draw.random(), 1.0) for k in range(8000)]
    df = spark.createDataFrame(rows, "t double, same double, other double, constant double")
    found = {r.feature: r.mutual_info for r in corr.mutual_information(df, "t", ["same", "other", "constant"]).collect()}
    assert found["same"] == pytest.approx(math.log(16), abs=0.01)
    assert found["other"] < 0.03 and found["constant"] == pytest.approx(0, abs=1e-9)


def test_reports_on_no_flights(spark, no_flights):
    assert [(r.n, r.value) for r in runs.score_quantiles_approx(spark, no_flights).collect()] == [(0, None)] * 11
    assert {r.n for r in runs.numeric_profile(spark, no_flights).collect()} == {0}
    assert runs.target_normality(spark, no_flights).first().n == 0
    assert tuple(runs.corr_spearman(spark, no_flights).first()) == tuple(runs.corr_kendall(spark, no_flights).first()) == (0.0, 0)
    assert {(r.n, r.outliers) for r in runs.column_box_stats(spark, no_flights).collect()} == {(0, 0)}
    assert runs.column_histograms(spark, no_flights).count() == 12 * 25 * 3


def test_histograms_and_patterns_add_up(spark):
    folder = data_dir("odd")
    boxes = {r.column: r.n for r in runs.column_box_stats(spark, folder).collect()}
    bins = runs.column_histograms(spark, folder).groupBy("column").sum("flights").collect()
    assert {r[0]: r[1] for r in bins} == boxes
    for r in runs.missing_patterns(spark, folder).groupBy("table").sum("rows").collect():
        assert r[1] == read_table(spark, folder, r[0]).count()
    gaps = {tuple(r)[:4] for r in runs.missing_patterns(spark, folder).where("table = 'flights'").collect()}
    flights = read_table(spark, folder, "flights")
    want: dict[str, int] = {}
    for r in flights.collect():
        name = ",".join(c for c in flights.columns if r[c] is None)
        want[name] = want.get(name, 0) + 1
    assert gaps == {("flights", name, len(name.split(",")) if name else 0, n) for name, n in want.items()}


def test_profile_comparison(spark):
    folder = data_dir("sf0.01")
    rows = runs.profile_comparison(spark, folder).collect()
    total = read_table(spark, folder, "flights").count()
    sums: dict[tuple, int] = {}
    for r in rows:
        sums[r.profile_a, r.profile_b] = sums.get((r.profile_a, r.profile_b), 0) + r.flights
    assert len(rows) == 54 and set(sums.values()) == {total} and len(sums) == 6
    base = {r[0]: r[1] for r in runs.score_flights_base(spark, folder).groupBy("difficulty_classification").count().collect()}
    for name, count in base.items():
        assert sum(r.flights for r in rows if (r.profile_a, r.profile_b, r.class_a) == ("base", "full", name)) == count


def test_ranked_export(spark):
    rows = runs.web_analyze_job(spark, data_dir("sf0.001")).collect()
    key = [(-r.difficulty_score, r.company_id, r.flight_number, r.scheduled_departure_date_local) for r in rows]
    assert key == sorted(key) and len(rows) == read_table(spark, data_dir("sf0.001"), "flights").count()


def test_sentiment_reaches_destinations(spark):
    folder = data_dir("sf0.001")
    tables = {name: read_table(spark, folder, name).collect() for name in ("remarks", "bookings", "flights")}
    scores = {r.agent_comment: r.polarity for r in runs.sentiment_scores(spark, folder).collect()}
    keys = {(r.flight_number, r.scheduled_departure_date_local): r.scheduled_arrival_station_code for r in tables["flights"]}
    reached = {r.scheduled_arrival_station_code for r in runs.sentiment_by_destination(spark, folder).collect()}
    commented = {r.record_locator for r in tables["remarks"] if r.agent_comment in scores}
    want = {keys.get((b.flight_number, b.scheduled_departure_date_local)) for b in tables["bookings"] if b.record_locator in commented}
    assert reached == want - {None}
