"""Nearest neighbours of vectors by cosine similarity, over a partitioned index.

A sample of the vectors serves as pivots. Every vector lies in the cell of its nearest pivot and is compared with the vectors of the few
cells nearest to it. How many that takes is measured: for some vectors the true neighbours are sought among all, and the fewest cells that hold
the wanted share of them are searched. In data with clusters that is a few. Vectors without any structure have their neighbours
everywhere, and then a large part of the cells is searched rather than neighbours missed.

As pivots are drawn from the data, dense regions have more of them and cells stay even. Equal vectors are one node of the index, however
many rows have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module
from turnscope.operators.materialize import materialize

#: There is a pivot for so many vectors, up to the second number. Pivots are sent to every task.
CELL, MOST_PIVOTS = 4000, 20_000
#: Share of the true neighbours that the searched cells must hold, measured on so many vectors.
RECALL, MEASURED = 0.95, 300
#: Similarities computed at once.
BLOCK = 4_000_000
#: About so many vectors are compared with a cell in one group, however many search it.
TOGETHER = 50_000


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square goes out of range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def largest(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores of every row, largest first."""
    count = min(count, scores.shape[1])
    best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1, kind="stable"), 1)


def find_cells(nodes: DataFrame, pivots: np.ndarray, probes: int) -> DataFrame:
    """``nodes`` (``id``, ``vector``) with the ``cells`` of their nearest pivots, nearest first."""
    shared = nodes.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, BLOCK // len(shared.value))
            for part in (batch.slice(k, rows) for k in range(0, batch.num_rows, rows)):
                cells = largest(unit_rows(part.column(1)) @ shared.value.T, probes)
                ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(cells.reshape(-1), pa.int32()))], ["id", "vector", "cells"])

    return nodes.mapInArrow(run, f"id long, vector {nodes.schema['vector'].dataType.simpleString()}, cells array<int>")


def probes_needed(nodes: DataFrame, pivots: np.ndarray, count: int, recall: float) -> int:
    """Cells to search, nearest first, so that ``recall`` of the ``count`` nearest of some ``nodes`` lie in them.

    These vectors are compared with all others where those are read. Each task returns the best it has seen.
    """
    some = nodes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(MEASURED).toArrow()
    ids, wanted = some["id"].to_numpy(), unit_rows(some["vector"].combine_chunks())
    shared = nodes.sparkSession.sparkContext.broadcast((pivots, ids, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, ids, wanted = shared.value
        order = np.argsort(np.argsort(-(wanted @ pivots.T), axis=1), axis=1)
        for batch in batches:
            rows = unit_rows(batch.column(1))
            scores, home = wanted @ rows.T, (rows @ pivots.T).argmax(axis=1)
            scores[ids[:, None] == batch.column(0).to_numpy()] = -np.inf
            best = largest(scores, count)
            row = np.repeat(np.arange(len(ids)), best.shape[1])
            found = np.take_along_axis(scores, best, 1).reshape(-1), order[row, home[best.reshape(-1)]]
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), *map(pa.array, found)], ["id", "similarity", "place"])

    seen = nodes.mapInArrow(run, "id long, similarity double, place long").where(F.col("similarity") > float("-inf"))
    nearest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "place"))
    places = sorted(row["place"] for row in seen.withColumn("n", nearest).where(F.col("n") <= count).select("place").collect())
    return int(places[min(len(places) - 1, math.ceil(recall * len(places)))]) + 1 if places else 1


def spread_over_cells(placed: DataFrame, parts: int) -> DataFrame:
    """A row per node and cell that it is compared with. The nodes that ``ask`` a cell are dealt over ``parts``, each with all nodes at ``home`` there."""
    own = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    spread = placed.select("id", "vector", F.posexplode("cells").alias("place", "cell")).withColumn("home", F.col("place") == 0)
    wanted = F.when(F.col("home"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(own))
    return spread.select("id", "vector", "cell", "home", F.explode(wanted).alias("part")).withColumn("asks", F.col("part") == own)


def search_cells(placed: DataFrame, count: int, parts: int = 1) -> DataFrame:
    """The ``count`` nearest others in each cell that a node is compared with: ``id``, ``other``, ``similarity``."""

    def run(table: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        at_home = table.filter(table["home"]).combine_chunks()
        own = at_home["id"].to_numpy()
        members = unit_rows(at_home["vector"].combine_chunks()) if len(own) else None
        for k in range(0, len(table) if len(own) else 0, step := max(1, BLOCK // max(1, len(own)))):
            rows = table.slice(k, step)
            rows = rows.filter(rows["asks"]).combine_chunks()
            if not len(rows):
                continue
            ids = rows["id"].to_numpy()
            scores = unit_rows(rows["vector"].combine_chunks()) @ members.T
            scores[ids[:, None] == own] = -np.inf
            best = largest(scores, count)
            values = np.take_along_axis(scores, best, 1)
            row, place = np.nonzero(values > -np.inf)
            found.append((ids[row], own[best[row, place]], values[row, place]))
        return pa.table([pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], ["id", "other", "similarity"])

    return spread_over_cells(placed, parts).groupBy("cell", "part").applyInArrow(run, "id long, other long, similarity double")


def nearest_neighbours(rows: DataFrame, key: str, vector: str, count: int = 10, recall: float = RECALL, cell: int = CELL) -> DataFrame:
    """The ``count`` most similar other rows of each row of ``rows``: ``key``, ``rank``, ``neighbour_id`` and ``similarity``.

    ``key`` is a distinct integer. Only vectors of the same length are compared. Rows whose vector is null, empty or all zero, or
    has a null or non-finite element, take no part. Similarities are exact, but about 1 - ``recall`` of the true neighbours may be
    missed, as only some cells of about ``cell`` vectors are searched. Equal similarities are ordered by ``neighbour_id``.
    """
    v = F.col("vector")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = materialize(rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.coalesce(sound, F.lit(False))))
    # Equal vectors have one list of neighbours. It needs their own first members, and one more than wanted, as each row leaves itself out.
    nodes = materialize(rows.groupBy("vector").agg(F.min("id").alias("node")))
    owned = materialize(rows.join(nodes, "vector").select("id", "node"))
    first = owned.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("n") <= count + 1)
    first = materialize(first.select("node", "id"))

    near = first.select("node", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    nodes = nodes.select(F.col("node").alias("id"), "vector", F.size("vector").alias("length"))
    for length, total in nodes.groupBy("length").count().collect():  # one row per length
        same = nodes.where(F.col("length") == length).select("id", "vector")
        wanted = min(MOST_PIVOTS, -(-total // cell))
        pivots = unit_rows(same.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").toArrow()["vector"].combine_chunks())
        probes = probes_needed(same, pivots, count, recall) if len(pivots) > 1 else 1
        parts = -(-total * probes // (max(1, len(pivots)) * TOGETHER))
        found = search_cells(find_cells(same, pivots, probes), count, parts)
        near = near.union(found.join(first.select(F.col("node").alias("other"), F.col("id").alias("member")), "other").select("id", "member", "similarity"))
    order = F.struct((-F.col("similarity")).alias("distance"), F.col("other"))
    lists = near.groupBy("node").agg(F.slice(F.array_sort(F.collect_list(order)), 1, count + 1).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["other"] != F.col("id")), 1, count)
    ranked = owned.join(lists, "node").select("id", F.posexplode(others).alias("at", "x"))
    return ranked.select(
        F.col("id").alias(key), (F.col("at") + 1).alias("rank"), F.col("x.other").alias("neighbour_id"), F.least(-F.col("x.distance"), F.lit(1.0)).alias("similarity")
    )


ship_module(__name__)
