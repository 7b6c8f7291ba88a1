"""Digests, subroots, root and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from turnscope.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], proofs: list[list[str]]) -> str:
    """The last node over ``nodes``. Each node's siblings are added to its own list and to those beneath it."""
    under = [[proof] for proof in proofs]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for proof in under[at]:
                    proof += [nodes[k] for k in run if k != at]
        under = [[proof for at in run for proof in under[at]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "": 1, "b": 300, "é": 16}, {f"g{k}": k % 3 + 1 for k in range(40)}])
def test_tree_equals_plain_python(spark, sizes):
    rows = [(7 * k, group, digest(str(k), str(group))) for group, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "key long, group string, digest string").withColumns({"size": F.lit("x"), "row": F.lit(1)}).repartition(5)
    got = merkle.prove_rows(leaves, "key", "group", "digest").withColumn("folded", merkle.fold(F.col("digest"), F.col("proof"))).collect()
    assert len(got) == len(rows) and {row.size for row in got} == {"x"}

    proofs, subroots = {}, {}
    order = sorted(sizes, key=lambda group: (group is not None, (group or "").encode()))
    above = [[] for _ in order]
    for group in order:
        mine = [row for row in rows if row[1] == group]
        proofs[group] = [[] for _ in mine]
        subroots[group] = climb([row[2] for row in mine], proofs[group])
    root = climb([subroots[group] for group in order], above)
    for row in got:
        siblings = proofs[row.group][row.key // 7] + above[order.index(row.group)]
        assert (row.subroot, row.root, row.folded) == (subroots[row.group], root, root)
        assert digest(*(step.left + step.right for step in row.proof)) == digest(*siblings)


def test_row_digest(spark):
    row = spark.createDataFrame([(5, None, "é")], "a long, b string, c string").select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("1:5-2:é")


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (1, "a", "b")]
    got = merkle.prove_rows(spark.createDataFrame(rows, "key long, group string, digest string"), "key", "group", "digest")
    assert {row.root for row in got.collect()} == {digest("y", "b", "x", "x")}
    assert merkle.prove_rows(got.limit(0).select("key", "group", "digest"), "key", "group", "digest").count() == 0


def test_changed_rows_are_found(spark):
    # The second text was altered for the test.
    rows = [(1, "a", "one", "one"), (2, "a", "Two", "two"), (3, None, None, None), (4, "b", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, arrived string")
    got = {row.doc_id: row for row in merkle.verify_rows(docs, "doc_id", "source", ["doc_id", "text"], {"text": "arrived"}).collect()}
    assert {key: row.verified for key, row in got.items()} == {1: True, 2: False, 3: True, 4: False}
    assert got[1].leaf == digest("1:13:one") and got[3].subroot == got[3].leaf == digest("1:3-")
    assert got[1].proof_sha256 == digest(got[2].leaf, got[3].subroot, got[4].subroot)
