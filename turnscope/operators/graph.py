"""Connected components of an edge table, and joins that stand hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.operators.materialize import materialize


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its number of rows in ``size``.

    Keys that hold over a thousandth of the ``total`` rows number under a thousand. They are
    broadcast, so that no task gets all rows of such a key; the others meet by a shuffle.
    """
    hot = groups.where(F.col(size) * 1000 > total)
    cold = groups.where(F.col(size) * 1000 <= total)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(cold, key))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself to the smallest of them. The number of rounds grows with
    the logarithm of the longest chain, and each round only groups and joins the edge table.
    """
    links = materialize(edges.select("a", "b").where("a != b").distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = materialize(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))
            .where("a != b")
            .distinct()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal edge tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
