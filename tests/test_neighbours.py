"""Recall of the vector index against comparing all pairs, and odd vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from turnscope.operators import neighbours
from turnscope.operators.neighbours import nearest_neighbours
from turnscope.sources.tables import read_table


@pytest.mark.parametrize("scale, cell", [("sf0.1", 50), ("sf0.1", 4000), ("odd", 40)])
def test_recall(spark, scale, cell):
    rows = {row.vec_id: row.embedding for row in read_table(spark, data_dir(scale), "embeddings").collect()}
    rows = {key: np.array(own, float) for key, own in rows.items() if own and None not in own and np.isfinite(own).all() and np.any(own)}
    ids, units = np.array(list(rows)), np.array([own / np.linalg.norm(own) for own in rows.values()])
    scores = units @ units.T
    np.fill_diagonal(scores, -1)
    tenth = dict(zip(ids, np.sort(scores, axis=1)[:, -10], strict=True))
    place = {key: k for k, key in enumerate(ids)}
    got = nearest_neighbours(read_table(spark, data_dir(scale), "embeddings"), "vec_id", "embedding", cell=cell).collect()
    assert len(got) == 10 * len(ids) == len({(row.vec_id, row["rank"]) for row in got}) == len({(row.vec_id, row.neighbour_id) for row in got})
    for row in got:
        assert row.similarity == pytest.approx(scores[place[row.vec_id], place[row.neighbour_id]])
    recall = np.mean([row.similarity >= tenth[row.vec_id] - 1e-9 for row in got])
    assert recall >= 0.93


def test_clustered_vectors_need_few_cells(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + draw.normal(size=16) / 30).tolist()) for k in range(2000)]
    nodes = spark.createDataFrame(rows, "id long, vector array<double>")
    assert neighbours.probes_needed(nodes, neighbours.unit_rows(pa.array([own for _, own in rows[:60]])), 10, 0.95) <= 6


def test_equal_and_odd_vectors(spark):
    rows = [(k, [1.0, 2.0]) for k in range(30)] + [(100, [2.0, 4.0]), (101, [-1.0, 0.0]), (102, [1.0, 2.0, 3.0]), (103, [1e300, 0.0])]
    rows += [(200, None), (201, []), (202, [0.0, 0.0]), (203, [1.0, None]), (204, [float("nan"), 1.0]), (205, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for row in sorted(nearest_neighbours(table, "vec_id", "embedding", count=3).collect(), key=lambda row: row["rank"]):
        got.setdefault(row.vec_id, []).append(row.neighbour_id)
    assert set(got) == {*range(30), 100, 101, 103}
    assert got[0] == [1, 2, 3] and got[1] == [0, 2, 3] and got[29] == [0, 1, 2] and got[100] == [0, 1, 2]
    assert nearest_neighbours(table.limit(0), "vec_id", "embedding").count() == 0


def test_vectors_that_search_a_cell_are_dealt_over_groups(spark):
    draw = np.random.default_rng(4)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(draw.normal(size=(600, 4)))], "id long, vector array<float>")
    placed = rows.selectExpr("id", "vector", "array(int(id % 3), int((id + 1) % 3)) cells")
    groups = neighbours.spread_over_cells(placed, 5).groupBy("cell", "part").agg({"home": "count", "id": "count"}).collect()
    assert len(groups) == 15 and max(row["count(id)"] for row in groups) < 300
    whole = {tuple(row)[:2] for row in neighbours.search_cells(placed, 3).collect()}
    assert whole == {tuple(row)[:2] for row in neighbours.search_cells(placed, 3, 5).collect()} and len(whole) == 600 * 2 * 3
