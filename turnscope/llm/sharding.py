"""Shards of even size that keep linked documents together.

Documents with equal texts are linked. Starting from an even deal, every round moves linked documents
towards the shard that holds most of their group (label propagation), as far as the shards' quotas allow. Documents
without links then fill the shards up, so that row counts differ by one at most. Only DataFrame operations are used; the driver
sees one number per pair of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscope.operators.graph import join_groups
from turnscope.operators.materialize import materialize

ROUNDS = 6
#: About so many rows are numbered by one task.
ROWS_PER_BUCKET = 100_000


def number_rows(rows: DataFrame, total: int, name: str, *within: str) -> DataFrame:
    """``rows`` with a gapless number from 0 in column ``name``, counted anew for each value of ``within``.

    Rows are numbered in buckets by a hash of ``id``, and each bucket starts where the ones before it end. So no task holds
    all rows of a value, however common it is.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(total // ROWS_PER_BUCKET + 1)).alias("bucket")
    dealt = rows.withColumn("bucket", bucket)
    sizes = dealt.groupBy(*within, "bucket").count()
    before = Window.partitionBy(*within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*within, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy(*within, "bucket").orderBy("id"))
    numbered = dealt.withColumn("own", own).join(F.broadcast(starts), [*within, "bucket"])
    return numbered.withColumn(name, F.col("start") + F.col("own") - 1).drop("bucket", "start", "own")


def settle(wanted: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """The largest part of the wanted moves between shards, taken back in turn, that overfills no shard.

    What leaves a shard makes room in it.
    """
    moves = dict(wanted)
    changed = True
    while changed:
        changed = False
        for shard, room in enumerate(free):
            arriving = {pair: n for pair, n in moves.items() if pair[1] == shard}
            over = sum(arriving.values()) - sum(n for pair, n in moves.items() if pair[0] == shard) - room
            for pair, n in arriving.items():
                back = min(n, max(0, over))
                moves[pair] -= back
                over -= back
                changed |= back > 0
    return moves


def by_shard(values: dict[int, int] | list[int], shard: str) -> Column:
    """The number that belongs to the shard in column ``shard``."""
    pairs = enumerate(values) if isinstance(values, list) else values.items()
    return F.create_map(*(F.lit(x) for pair in pairs for x in pair))[F.col(shard)]


def propagate(linked: DataFrame, total: int, quota: list[int]) -> DataFrame:
    """Move linked rows (``id``, ``link``, ``size``, ``shard``) towards their groups, under the quotas."""
    for turn in range(ROUNDS):
        held = {row["shard"]: row["count"] for row in linked.groupBy("shard").count().collect()}
        free = [most - held.get(shard, 0) for shard, most in enumerate(quota)]
        cells = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
        # Ties go to a shard drawn by the group and round. So all of a group agree, no shard is preferred, and a group that
        # found no room gets another shard to go to.
        tie = F.xxhash64("link", "shard", F.lit(turn)).alias("tie")
        rank = F.struct("n", tie, "shard")
        groups = cells.groupBy("link").agg(
            F.sum("n").alias("of"),
            F.max(F.when(by_shard(free, "shard") > 0, rank)).alias("open"),
            F.max(rank).alias("best"),
        )
        # A group whose best shard is full gathers in its next best. With all shards full, only exchanges are left.
        groups = materialize(groups.select("link", "of", F.coalesce("open", "best").alias("best")))
        own = cells.select("link", "shard", rank.alias("here"))
        wishes = own.join(groups, "link").where("here < best").select(
            F.xxhash64("link", "shard").alias("cell"), F.col("best.shard").alias("to"), F.col("here.n").alias("n")
        )
        placed = linked.withColumn("cell", F.xxhash64("link", "shard"))
        movers = materialize(join_groups(placed, wishes, "cell", "n", total).select("id", "shard", "to"))
        wanted = {(row["shard"], row["to"]): row["count"] for row in movers.groupBy("shard", "to").count().collect()}
        moves = {pair: n for pair, n in settle(wanted, free).items() if n}
        if not moves:
            break
        allowed = F.create_map(*(F.lit(x) for (a, b), n in moves.items() for x in (f"{a} {b}", n)))
        numbered = number_rows(movers, total, "turn", "shard", "to")
        going = numbered.where(F.col("turn") < allowed[F.concat_ws(" ", "shard", "to")]).select("id", "to")
        linked = materialize(linked.join(going, "id", "left").select("id", "link", F.coalesce("to", "shard").alias("shard")))
    return linked


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    Shards have equally many rows, or one more. ``slot`` counts a shard's rows from 0. ``size`` is the text's UTF-8 bytes
    plus 1; null texts count as empty and are linked with empty ones. Keys must be distinct and not null.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(key).alias("id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.xxhash64(content).alias("link"),
        )
    )
    total = rows.count()
    quota = [(total + shards - 1 - shard) // shards for shard in range(shards)]
    groups = rows.groupBy("link").agg(F.count("*").alias("of")).where("of > 1")
    linked = materialize(join_groups(rows.select("id", "link"), materialize(groups), "link", "of", total).select("id", "link"))
    start = number_rows(linked, total, "n").select("id", "link", F.pmod("n", F.lit(shards)).cast("int").alias("shard"))
    linked = propagate(materialize(start), total, quota)

    held = {row["shard"]: row["count"] for row in linked.groupBy("shard").count().collect()}
    single = number_rows(rows.select("id").join(linked, "id", "left_anti"), total, "n")
    shard, end = F.lit(None).cast("int"), sum(quota) - sum(held.values())
    for k in reversed(range(shards)):
        # Rows without links fill the room that each shard has left, one shard after the other.
        shard = F.when(F.col("n") < end, F.lit(k)).otherwise(shard)
        end -= quota[k] - held.get(k, 0)
    placed = materialize(linked.select("id", "shard").union(single.select("id", shard.alias("shard"))))
    return (
        rows.join(number_rows(placed, total, "slot", "shard"), "id")
        .select(F.col("id").alias(key), "size", "text_crc32", "shard", "slot")
    )
