"""Merkle tree over a table, with a proof for every row.

A row's digest is a leaf. Within every group, runs of consecutive nodes are hashed to their parent until one node is left, and the
groups' last nodes are joined to the root in the same way. A proof lists what stands beside a row's node at every
level, so the root can be worked out from the row and its proof alone.

Proofs come from pointer jumping. Every inner node starts with the step to its parent, and a self-join puts the parent's own steps
behind it. That doubles the distance, so a few joins lead all nodes to the root. Leaves ride along in their runs, since all of a run
share the steps above it, and get their proofs last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscope.operators.materialize import materialize

#: Consecutive nodes that share a parent.
FANOUT = 16
#: Name of the tree that joins the groups. Those of groups begin with another character.
TOP = "^"
#: Ancestors are broadcast while they are at most so many. Each takes about 1 KB a level.
FEW_ANCESTORS = 2000


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values as text, each behind its number of UTF-8 bytes and a colon; a null is a dash."""
    texts = [value.cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*framed), 256)


def number_sorted(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, counted from 0 in the given order within ``by``, and ``size``, the number of rows of ``by``.

    Rows are dealt out by ranges of both, and every task numbers its own part, so no task holds a whole group.
    """
    dealt = materialize(rows.repartitionByRange(*by, *order).withColumn("part", F.spark_partition_id()))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*by, "part").agg(F.count("*").alias("n")).select(
        F.struct(*by, "part").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(group).alias("size")
    )
    own = F.row_number().over(Window.partitionBy(*by, "part").orderBy(*order)) - 1
    numbered = dealt.withColumns({"own": own, "of": F.struct(*by, "part")}).join(parts, "of")
    return numbered.withColumn("pos", F.col("own") + F.col("start")).drop("own", "of", "start", "part")


def beside(digests: Column, at: Column) -> Column:
    """What stands to the left and right of one node of a run."""
    right = F.slice(digests, at + 2, F.size(digests))
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"), F.array_join(right, "").alias("right"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def grow(nodes: DataFrame, largest: int) -> DataFrame:
    """``nodes`` (``tree``, ``level``, ``pos``, ``size``, ``digest``) and all above them, up to the last one of each tree.

    ``size`` is the number of nodes of the tree at that level, at most ``largest``. ``run`` has the digests of a node's children.
    """
    level = nodes.withColumn("run", F.lit(None).cast("array<string>"))
    grown = level
    while largest > 1:
        runs = level.where("size > 1").groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("pos") / FANOUT).alias("pos"))
        level = runs.agg(F.ceil(F.first("size") / FANOUT).alias("size"), F.array_sort(F.collect_list(F.struct("pos", "digest")))["digest"].alias("run"))
        level = level.select("tree", "level", "pos", "size", F.sha2(F.array_join("run", ""), 256).alias("digest"), "run")
        grown, largest = grown.union(level), -(-largest // FANOUT)
    return materialize(grown)


def links_between(nodes: DataFrame) -> DataFrame:
    """The step (``path``) from every node that has a parent among ``nodes`` to that parent (``up``)."""
    children = nodes.where("run is not null").select("*", F.posexplode("run").alias("at", "child"))
    return children.select(
        F.struct("tree", (F.col("level") - 1).alias("level"), (F.col("pos") * FANOUT + F.col("at")).alias("pos")).alias("node"),
        F.struct("tree", "level", "pos").alias("up"),
        F.array(beside(F.col("run"), F.col("at"))).alias("path"),
        F.lit(None).cast("string").alias("subroot"),
        F.lit(None).cast("string").alias("root"),
    )


def lead_to_root(links: DataFrame, height: int) -> DataFrame:
    """``links`` with the steps of every node all the way to the root, which is at most ``height`` steps off."""
    distance = 1
    links = materialize(links)
    while distance < height:
        # Pointers span this distance, so nothing lower in a group's tree is pointed at.
        ancestors = links.where((F.col("node.tree") == TOP) | (F.col("node.level") > distance)).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"), F.col("subroot").alias("own"), F.col("root").alias("end")
        )
        if ancestors.count() <= FEW_ANCESTORS:
            ancestors = F.broadcast(ancestors)
        links = materialize(
            links.join(ancestors, "up", "left").select(
                "node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.array())).alias("path"),
                F.coalesce("subroot", "own").alias("subroot"), F.coalesce("root", "end").alias("root"),
            )
        )
        distance *= 2
    return links


def levels(nodes: int) -> int:
    """Number of levels from so many nodes up to one."""
    return 1 if nodes <= 1 else 1 + levels(-(-nodes // FANOUT))


def prove_rows(leaves: DataFrame, key: str, group: str, leaf: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof`` of every row.

    ``leaf`` has the rows' digests. Groups are ordered by their UTF-8 bytes, null first, and rows by ``key``, null first, then by
    digest. ``proof`` has a step for every level from the leaf upwards: the joined digests of the nodes ``left`` and ``right`` of
    the row's own node under their parent. A group's only row is its own subroot. An empty table gives no rows.
    """
    names = leaves.columns
    rows = leaves.select(F.struct(*names).alias("row"), F.col(group).cast("string").alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("-"))
    numbered = number_sorted(rows, ["group"], ["key", "digest"]).withColumn("tree", tree)
    runs = numbered.groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("run")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("pos", "digest"))).alias("order"), F.collect_list(F.struct("pos", "row")).alias("rows")
    )
    runs = materialize(runs.withColumn("digests", F.col("order.digest")).drop("order"))

    digest = F.when(F.col("size") == 1, F.col("digests")[0]).otherwise(F.sha2(F.array_join("digests", ""), 256))
    above = F.ceil(F.col("size") / FANOUT)
    widest = -(-(runs.agg(F.max("size")).first()[0] or 1) // FANOUT)
    inner = grow(runs.select("tree", F.lit(1).alias("level"), F.col("run").alias("pos"), above.alias("size"), digest.alias("digest")), widest)
    ends = materialize(number_sorted(inner.where("size = 1").select("tree", "level", "digest"), [], ["tree"]))
    groups = ends.count()
    top = grow(ends.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), "pos", "size", "digest"), groups)

    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    first_of_top = F.struct(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), "pos")
    to_top = ends.select(F.struct("tree", "level", F.lit(0).cast("long").alias("pos")), first_of_top, no_steps, "digest", F.lit(None))
    at_root = top.where("size = 1").select(F.struct("tree", "level", "pos"), F.lit(None), no_steps, F.lit(None), "digest")
    links = links_between(inner).union(links_between(top)).union(to_top).union(at_root)
    paths = lead_to_root(links, levels(widest) + levels(groups)).where(F.col("node.level") == 1).drop("up")

    own = F.struct("tree", F.lit(1).alias("level"), F.col("run").alias("pos"))
    placed = runs.withColumn("node", own).join(paths, "node").select("*", F.inline("rows"))
    first = F.when(F.col("size") > 1, F.array(beside(F.col("digests"), (F.col("pos") % FANOUT).cast("int")))).otherwise(no_steps)
    return placed.select(*(F.col("row")[name].alias(name) for name in names), "subroot", "root", F.concat(first, "path").alias("proof"))


def verify_rows(docs: DataFrame, key: str, group: str, columns: list[str], received: dict[str, str]) -> DataFrame:
    """Manifest of ``docs``, and whether what was received of each row belongs to it.

    Rows are digested over ``columns``. ``received`` names, for columns that were sent, the column with what arrived. Returns ``key``,
    ``leaf``, ``subroot``, ``root``, ``proof``, a digest of the proof's nodes, the root that the received row gives with the
    proof, and whether it is the true one. Nulls are values like others, also as keys; see :func:`prove_rows`.
    """
    leaves = docs.select(
        F.col(key).alias("key"), F.col(group).alias("group"), row_digest(*map(F.col, columns)).alias("leaf"),
        row_digest(*(F.col(received.get(name, name)) for name in columns)).alias("received_leaf"),
    )
    proven = prove_rows(leaves, "key", "group", "leaf").withColumn("folded_root", fold(F.col("received_leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select(
        F.col("key").alias(key), "leaf", "subroot", "root", "proof", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
