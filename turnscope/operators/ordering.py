"""Order statistics computed without a global sort in one task.

Spark's unpartitioned windows and its exact ``percentile`` aggregate both funnel a whole group
through one task. The routines here instead collapse the input to distinct values with counts,
split each group's value range into buckets at approximate cut points, order values inside each
(group, bucket) in parallel, and add per-bucket offsets from a small table. The result is exact:
the approximate cut points only decide how work is spread, never the answer.

The central table is the *ladder*: per group and distinct value, its row count, the number of
rows below it, and its position among the distinct values. Ranks, mid-ranks, dense ranks and
exact interpolated quantiles all follow from it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values one task orders on its own; larger groups are split into range buckets.
VALUES_PER_TASK = 4_000_000


def buckets_for(largest_group: int | None, per_task: int = VALUES_PER_TASK) -> int:
    """Number of range buckets per group so that no bucket holds more than ``per_task`` values."""
    if not largest_group:
        return 1
    return max(1, math.ceil(largest_group / per_task))


def largest_group(df: DataFrame, by: Sequence[str]) -> int:
    """Row count of the largest group (an upper bound on its distinct values)."""
    if not by:
        return df.count()
    top = df.groupBy(*by).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def _join_small(df: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Attach a per-group table. With no group columns the table has exactly one row."""
    if not on:
        return df.crossJoin(F.broadcast(small))
    return df.join(small, list(on), "inner")


def _bucketed_counts(df: DataFrame, value: str, by: Sequence[str], weight: str | None, buckets: int):
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.sum(w).cast("long").alias("rows"))
    )
    if buckets <= 1:
        return counts.withColumn("bucket", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    # Cut points only balance the buckets; their rank error stays well under one bucket's share.
    accuracy = max(1000, 20 * buckets)
    cuts = counts.groupBy(*by).agg(F.percentile_approx(value, probs, accuracy).alias("_cuts"))
    return (
        _join_small(counts, cuts, by)
        .withColumn("bucket", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value))))
        .drop("_cuts")
    )


def _bucket_offsets(counted: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    by = list(by)
    wb = Window.partitionBy(*by).orderBy("bucket") if by else Window.orderBy("bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.groupBy(*by, "bucket")
        .agg(
            F.sum("rows").alias("_b_rows"),
            F.count(F.lit(1)).alias("_b_distinct"),
            F.max(value).alias("_b_max"),
        )
        .withColumn("_b_below", F.coalesce(F.sum("_b_rows").over(before), F.lit(0)).cast("long"))
        .withColumn("_b_index", F.coalesce(F.sum("_b_distinct").over(before), F.lit(0)).cast("long"))
        .withColumn("_prev_max", F.lag("_b_max").over(wb))
    )


def _single_bucket_ladder(df, value, by, weight, tie_tolerance):
    """Ladder for groups small enough to order in one task each: one window, no offsets."""
    w = F.col(weight) if weight else F.lit(1)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.sum(w).cast("long").alias("rows"))
    )
    wl = Window.partitionBy(*by).orderBy(value) if by else Window.orderBy(value)
    lad = counts.withColumns({
        "bucket": F.lit(0),
        "rows_below": F.coalesce(F.sum("rows").over(wl.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).cast("long"),
        "index": (F.row_number().over(wl) - 1).cast("long"),
    })
    if tie_tolerance is None:
        lad = lad.withColumn("dense", F.col("index") + 1)
    else:
        prev = F.lag(value).over(wl)
        start = (prev.isNull() | ((F.col(value) - prev) > F.lit(float(tie_tolerance)))).cast("long")
        lad = lad.withColumn("_start", start).withColumn(
            "dense", F.sum("_start").over(wl.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
        )
    lad = lad.select(*by, value, "bucket", "rows", "rows_below", "index", "dense")
    offsets = lad.groupBy(*by, "bucket").agg(F.sum("rows").alias("_b_rows")).withColumn(
        "_b_below", F.lit(0).cast("long"))
    return lad, offsets


def ladder_parts(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    buckets: int | None = None,
    tie_tolerance: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return (ladder, offsets). The ladder keeps its ``bucket`` column; offsets has one row per
    (group, bucket) with ``_b_rows`` and ``_b_below``.

    ``buckets`` is the number of range buckets per group; by default it is sized from the
    largest group's row count (one extra narrow pass), so small groups use a single window.
    """
    by = list(by)
    if buckets is None:
        buckets = buckets_for(largest_group(df.select(*by), by))
    if buckets <= 1:
        return _single_bucket_ladder(df, value, by, weight, tie_tolerance)
    counted = _bucketed_counts(df, value, by, weight, buckets)
    offsets = _bucket_offsets(counted, value, by)
    wl = Window.partitionBy(*by, "bucket").orderBy(value)
    before = wl.rowsBetween(Window.unboundedPreceding, -1)
    lad = (
        counted.join(offsets, by + ["bucket"], "inner")
        .withColumn(
            "rows_below",
            (F.col("_b_below") + F.coalesce(F.sum("rows").over(before), F.lit(0))).cast("long"),
        )
        .withColumn("index", (F.col("_b_index") + F.row_number().over(wl) - 1).cast("long"))
    )
    if tie_tolerance is None:
        lad = lad.withColumn("dense", F.col("index") + 1)
    else:
        prev = F.coalesce(F.lag(value).over(wl), F.col("_prev_max"))
        start = (prev.isNull() | ((F.col(value) - prev) > F.lit(float(tie_tolerance)))).cast("long")
        lad = lad.withColumn("_start", start).withColumn(
            "_local_groups", F.sum("_start").over(wl.rowsBetween(Window.unboundedPreceding, 0))
        )
        wb = Window.partitionBy(*by).orderBy("bucket") if by else Window.orderBy("bucket")
        group_offsets = (
            lad.groupBy(*by, "bucket")
            .agg(F.sum("_start").alias("_b_groups"))
            .withColumn(
                "_groups_before",
                F.coalesce(
                    F.sum("_b_groups").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
                ),
            )
            .drop("_b_groups")
        )
        lad = lad.join(group_offsets, by + ["bucket"], "inner").withColumn(
            "dense", (F.col("_groups_before") + F.col("_local_groups")).cast("long")
        )
    lad = lad.select(*by, value, "bucket", "rows", "rows_below", "index", "dense")
    return lad, offsets.select(*by, "bucket", "_b_rows", "_b_below")


def value_ladder(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    buckets: int | None = None,
    tie_tolerance: float | None = None,
) -> DataFrame:
    """Distinct non-null values of ``value`` per group, with running counts.

    Columns: by..., value, rows (row count or weight sum), rows_below (rows with a smaller value
    in the group), index (0-based position among distinct values), dense (1-based dense rank;
    with ``tie_tolerance``, consecutive values no further apart than it share a rank).
    """
    lad, _ = ladder_parts(df, value, by, weight, buckets, tie_tolerance)
    return lad.drop("bucket")


def dense_rank_desc(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    tie_tolerance: float | None = None,
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Dense rank, highest first, of each row's ``value`` within its group, as a new column.

    Distinct values are ranked with the bucketed ladder and joined back, so neither a large group
    nor the whole table passes through one task; a value repeated on very many rows is a skewed
    join key that adaptive execution splits.
    """
    by = list(by)
    neg = "_neg_value"
    keyed = df.withColumn(neg, -F.col(value).cast("double"))
    lad = value_ladder(keyed.select(*by, neg), neg, by, buckets=buckets, tie_tolerance=tie_tolerance)
    ranks = lad.select(*by, neg, F.col("dense").alias(rank_col))
    return keyed.join(ranks, by + [neg], "left").drop(neg)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles, interpolated linearly at position p*(n-1) of the sorted non-null values.

    Returns by..., p, q, n: one row per group with at least one non-null value and per p.
    """
    by = list(by)
    spark = df.sparkSession
    lad, offsets = ladder_parts(df.select(*by, value), value, by, buckets=buckets)
    totals = offsets.groupBy(*by).agg(F.sum("_b_rows").alias("n"))
    probs_df = spark.createDataFrame([(float(p),) for p in probs], "p double")
    pos = F.col("p") * (F.col("n") - F.lit(1)).cast("double")
    targets = (
        totals.crossJoin(F.broadcast(probs_df))
        .withColumn("_pos", pos)
        .withColumn("_k0", F.floor("_pos").cast("long"))
        .withColumn("_k1", F.ceil("_pos").cast("long"))
        .select(*by, "p", "n", "_pos", "_k0",
                F.explode(F.array(F.struct(F.lit(0).alias("_which"), F.col("_k0").alias("_k")),
                                  F.struct(F.lit(1).alias("_which"), F.col("_k1").alias("_k")))).alias("_t"))
        .select(*by, "p", "n", "_pos", "_k0", "_t._which", "_t._k")
    )
    t = targets.alias("t")
    o = offsets.alias("o")
    cond = [F.col(f"t.{c}") == F.col(f"o.{c}") for c in by] + [
        F.col("t._k") >= F.col("o._b_below"),
        F.col("t._k") < F.col("o._b_below") + F.col("o._b_rows"),
    ]
    located = t.join(o, cond, "inner").select(*[F.col(f"t.{c}") for c in by], "t.p", "t.n", "t._pos",
                                              "t._k0", "t._which", "t._k", "o.bucket")
    # One row per bucket carries all positions looked for in it, so a join never holds the bucket's values in memory.
    wanted = located.groupBy(*by, "bucket").agg(
        F.collect_list(F.struct("p", "n", "_pos", "_k0", "_which", "_k")).alias("_wanted")
    )
    below, rows = F.col("rows_below"), F.col("rows")
    here = F.filter("_wanted", lambda t: (t["_k"] >= below) & (t["_k"] < below + rows))
    hit = lad.join(wanted.hint("shuffle_hash"), by + ["bucket"], "inner").select(
        *by, F.col(value).cast("double").alias("_v"), F.explode(here).alias("_t")
    ).select(*by, "_v", "_t.*")
    agg = hit.groupBy(*by, "p").agg(
        F.first("n").alias("n"),
        F.first("_pos").alias("_pos"),
        F.first("_k0").alias("_k0"),
        F.max(F.when(F.col("_which") == 0, F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_v1"),
    )
    frac = F.col("_pos") - F.col("_k0").cast("double")
    q = F.when(frac == 0, F.col("_v0")).otherwise(F.col("_v0") + frac * (F.col("_v1") - F.col("_v0")))
    return agg.select(*by, "p", q.alias("q"), F.col("n").cast("long").alias("n"))


def quantile_columns(
    df: DataFrame,
    value: str,
    named_probs: Sequence[tuple[str, float]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles pivoted to one column per name: by..., name1, name2, ..."""
    by = list(by)
    qs = exact_quantiles(df, value, [p for _, p in named_probs], by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name) for name, p in named_probs]
    if by:
        return qs.groupBy(*by).agg(*aggs)
    return qs.agg(*aggs)
