"""Segment, cohort and Pareto analysis for any table with a numeric target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnscope.functions.columns import round_half_even
from turnscope.operators.correlation import target_correlations, top_by_abs
from turnscope.operators.ordering import exact_quantiles, quantile_columns


def segment_stats(df: DataFrame, target: str, segment_cols: Sequence[str], places: int = 4) -> DataFrame:
    """Per segment column and non-null value: mean, median, std (sample), n of the non-null
    target, rounded to ``places`` (halves to even); cv = rounded std / rounded mean."""
    long = df.where(F.col(target).isNotNull()).select(
        F.col(target).cast("double").alias("_t"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("segment_column"), F.col(c).cast("string").alias("segment_value"))
                            for c in segment_cols])).alias("_s"),
    ).select("_s.segment_column", "_s.segment_value", "_t").where(F.col("segment_value").isNotNull())
    keys = ["segment_column", "segment_value"]
    base = long.groupBy(*keys).agg(F.avg("_t").alias("_m"), F.stddev_samp("_t").alias("_s"),
                                   F.count(F.lit(1)).alias("n"))
    med = exact_quantiles(long, "_t", [0.5], keys).select(*keys, F.col("q").alias("_med"))
    out = base.join(med, keys, "left").select(
        *keys, round_half_even("_m", places).alias("mean"), round_half_even("_med", places).alias("median"),
        round_half_even("_s", places).alias("std"), F.col("n").cast("long").alias("n"))
    cv = F.when(F.col("mean") != 0, F.try_divide(F.col("std"), F.col("mean")))
    return out.withColumn("cv", cv)


def segment_profile(df: DataFrame, target: str, segment: str, features: Sequence[str], k: int = 5) -> DataFrame:
    """Per non-null segment: rows, share of all rows, target mean, median and std, and the k
    features most correlated with the target inside it (undefined r as 0, ties by name)."""
    seg = df.where(F.col(segment).isNotNull())
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    stats = seg.groupBy(segment).agg(F.count(F.lit(1)).alias("rows"), F.avg(target).alias("mean"),
                                     F.stddev_samp(target).alias("std"))
    med = quantile_columns(seg.select(segment, target), target, [("median", 0.5)], [segment])
    corr = target_correlations(seg, target, features, [segment]).withColumn("r", F.coalesce("r", F.lit(0.0)))
    top = top_by_abs(corr, "r", k, [segment])
    return (stats.join(med, segment, "left").crossJoin(F.broadcast(total)).join(top, segment)
            .select(segment, F.col("rows").cast("long").alias("rows"),
                    (F.col("rows") / F.col("_all").cast("double")).alias("share"),
                    "mean", "median", "std", "position", "feature", "r"))


def cohort_contrast(df: DataFrame, target: str, features: Sequence[str], quantile: float = 0.8,
                    k: int = 8) -> DataFrame:
    """High cohort (target >= its ``quantile``) against the rest: percent difference of each
    feature's mean, top k by magnitude (ties by name)."""
    t = quantile_columns(df, target, [("_t", quantile)])
    tagged = df.crossJoin(F.broadcast(t)).withColumn("_high", F.col(target) >= F.col("_t"))
    high, normal = F.col("_high"), ~F.col("_high")
    aggs = [F.count_if(high).alias("high_flights"), F.count_if(normal).alias("normal_flights")]
    for i, f in enumerate(features):
        aggs += [F.avg(F.when(high, F.col(f).cast("double"))).alias(f"h{i}"),
                 F.avg(F.when(normal, F.col(f).cast("double"))).alias(f"l{i}")]
    wide = tagged.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"h{i}").alias("high_mean"), F.col(f"l{i}").alias("normal_mean"))
        for i, f in enumerate(features)
    ])).alias("_r")
    long = wide.select("high_flights", "normal_flights", rows).select("_r.*", "high_flights", "normal_flights")
    diff = F.when(F.col("high_mean").isNotNull() & F.col("normal_mean").isNotNull() & (F.col("normal_mean") != 0),
                  (F.col("high_mean") - F.col("normal_mean")) / F.col("normal_mean") * F.lit(100.0))
    long = long.withColumn("diff_pct", diff).where(F.col("diff_pct").isNotNull())
    return top_by_abs(long, "diff_pct", k).select(
        "position", "feature", "high_mean", "normal_mean", "diff_pct",
        F.col("high_flights").cast("long").alias("high_flights"),
        F.col("normal_flights").cast("long").alias("normal_flights"))


def pareto(df: DataFrame, category: str, value: str | None = None, line: float = 80.0) -> DataFrame:
    """Per non-null category: total (row count, or sum of ``value``), in descending order with
    ties by category, cumulative percent of the grand total, and whether it is within the line.

    The running sum runs over the aggregated categories, one row each."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    totals = df.where(F.col(category).isNotNull()).groupBy(category).agg(agg.alias("total"))
    order = [F.desc("total"), F.col(category).cast("binary").asc()]
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    run = F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, 0))
    grand = F.sum("total").over(Window.partitionBy(F.lit(0)))
    cum = F.lit(100.0) * run.cast("double") / grand.cast("double")
    return totals.select(
        F.row_number().over(w).cast("int").alias("position"), category, "total",
        cum.alias("cum_pct"),
    ).withColumn("within_line", F.col("cum_pct") <= F.lit(line))
