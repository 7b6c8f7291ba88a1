"""Replies that recur word for word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_turns(chats: DataFrame) -> DataFrame:
    """Messages that occur in at least two chats under the same role, with the number of ``chats`` and of ``turns``.

    Case, edge white space and the length of white space don't matter. Messages without a character other than white space are left out; a
    missing role is a role of its own. Each chat is counted by itself first, so a very common reply is one row per chat when it meets.
    """
    text = F.btrim(F.regexp_replace(F.lower("message"), r"(?U)\s+", " "))
    rows = chats.select("role", text.alias("message"), "chat_id", "turn").where(F.length("message") > 0)
    turns = rows.distinct().groupBy("role", "message", "chat_id").agg(F.count(F.lit(1)).alias("turns"))
    found = turns.groupBy("role", "message").agg(F.count(F.lit(1)).alias("chats"), F.sum("turns").alias("turns"))
    return found.where("chats > 1")
