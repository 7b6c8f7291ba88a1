"""Exact duplicates: one row of every group of equal texts stays.

Copies are combined in three steps, each of which compares the whole text: every reading task
first collapses its own copies, then a text's rows meet in one of several salted groups, and last
the salted groups' winners are combined. No task ever holds the rows of a large group. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.operators.graph import join_groups
from turnscope.operators.materialize import materialize

SALTS = 16


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical; null counts as empty. Of equal texts the row with
    the largest ``key`` stays, and ``keep_id`` names it. Rows whose ``key`` is null are never kept, unless all of
    the group's keys are null. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
        .groupBy("content", "salt")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = materialize(
        salted.groupBy("content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    digests = rows.select("id", F.sha2("content", 256).alias("text_sha256"))
    return join_groups(digests, groups, "text_sha256", "group_size", total).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a larger ``key`` repeats.

    Rows are told apart by ``key``. So of rows that repeat a key as well as a text all stay, and so do rows without a key if any of them does.
    """
    kept = copy_groups(docs, key, text).where("kept").select(F.col(key).alias("_kept_id"))
    return docs.join(kept, docs[key].eqNullSafe(kept["_kept_id"]), "left_semi")
