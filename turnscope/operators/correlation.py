"""Correlation, rank correlation, significance, mutual information and feature importance.

Pearson's r is built from ``regr_sxy / sqrt(regr_sxx * regr_syy)``: those aggregates skip rows
where either side is NULL (pairwise-complete), are numerically stable, and an undefined result
(fewer than two pairs or a constant side) becomes NULL through ``try_divide`` instead of an
error. Many pairs are computed in one wide aggregate, so the job count does not grow with the
number of columns. Spearman and Kendall work on per-pair value cells (distinct (x, y) with a
count), ranked with the bucketed ladder; Kendall's discordant pairs come from a strip grid with
exact within-strip counts, never from an all-pairs join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnscope.functions.shipping import ship_module
from turnscope.operators.materialize import materialize
from turnscope.operators.ordering import largest_group, value_ladder

ship_module(__name__)


def clip_unit(r: Column) -> Column:
    """r clipped to [-1, 1]; NULL stays NULL (``greatest`` and ``least`` alone would skip it)."""
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both are non-null; NULL when undefined. Clipped to [-1, 1]."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return clip_unit(r)


def pearson_or_zero(x: str | Column, y: str | Column) -> Column:
    return F.coalesce(pearson(x, y), F.lit(0.0))


def pair_count(x: str | Column, y: str | Column) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.regr_count(y.cast("double"), x.cast("double"))


def strength(r: Column) -> Column:
    a = F.abs(r)
    return F.when(a > 0.5, F.lit("Strong")).when(a > 0.3, F.lit("Moderate")).otherwise(F.lit("Weak"))


# Target correlations -------------------------------------------------------------------------

def target_correlations(df: DataFrame, target: str, features: Sequence[str],
                        by: Sequence[str] = ()) -> DataFrame:
    """Long table (by..., feature, r, n) of Pearson r of each feature with the target.

    One aggregate over the table (per group when ``by`` is given); undefined r stays NULL.
    """
    by = list(by)
    aggs = []
    for f in features:
        aggs += [pearson(f, target).alias(f"r__{f}"), pair_count(f, target).alias(f"n__{f}")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"r__{f}").alias("r"), F.col(f"n__{f}").cast("long").alias("n"))
        for f in features
    ])).alias("_c")
    return wide.select(*by, stacked).select(*by, "_c.feature", "_c.r", "_c.n")


def top_by_abs(df: DataFrame, value: str, k: int, by: Sequence[str] = (), name: str = "feature",
               position: str = "position") -> DataFrame:
    """Keep the k rows with the largest |value| per group, ties by name; adds a 1-based position.

    Magnitudes are compared at 12 decimal places, so values equal up to floating-point noise
    (such as a column and a constant multiple of it) tie and fall back to the name. The input is
    a small per-feature result table, so the window per group is bounded."""
    by = list(by)
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(
        F.desc(F.round(F.abs(F.col(value)), 12)), F.col(name).asc()
    )
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)


# Correlation matrix --------------------------------------------------------------------------

def _pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def pair_values(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows exploded into (a, b, x, y), one per pair, before any shuffle."""
    structs = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    return df.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(a, b, r, n) for every ordered pair, a = b included.

    Rows are exploded into one (pair, x, y) row per pair and grouped by pair, so the aggregate
    stays four functions wide whatever the number of columns, and map-side partial aggregation
    leaves a few rows per task to shuffle."""
    columns = list(columns)
    pairs = _pairs(columns) + [(c, c) for c in columns]
    stats = pair_values(df, pairs).groupBy("a", "b").agg(
        pearson("x", "y").alias("r"), pair_count("x", "y").cast("long").alias("n"),
        F.var_pop(F.when(F.col("y").isNotNull(), F.col("x"))).alias("_vx"))
    diag = F.col("a") == F.col("b")
    stats = stats.withColumn("r", F.when(diag, F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.lit(1.0)))
                             .otherwise(F.col("r"))).drop("_vx")
    mirrored = stats.where(~diag).select(F.col("b").alias("a"), F.col("a").alias("b"), "r", "n")
    return stats.unionByName(mirrored)


def pair_cells(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct (a, b, x, y) value cells with their row count w, over rows where both are
    non-null. Rows are exploded into pairs map-side and partially aggregated before the shuffle."""
    structs = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    exploded = df.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")
    return (exploded.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("w")))


def _ranked_cells(cells: DataFrame) -> DataFrame:
    """Adds mid-ranks rx, ry (within each pair) and dense indexes ix, iy to the cells."""
    lx = value_ladder(cells, "x", ["a", "b"], weight="w").select(
        "a", "b", "x", (F.col("rows_below") + (F.col("rows") + 1) / F.lit(2.0)).alias("rx"),
        F.col("index").alias("ix"))
    ly = value_ladder(cells, "y", ["a", "b"], weight="w").select(
        "a", "b", "y", (F.col("rows_below") + (F.col("rows") + 1) / F.lit(2.0)).alias("ry"),
        F.col("index").alias("iy"))
    return cells.join(lx, ["a", "b", "x"]).join(ly, ["a", "b", "y"])


def spearman_pairs(cells: DataFrame) -> DataFrame:
    """(a, b, r, n): Pearson r of mid-ranks per pair; NULL when undefined.

    Mid-ranks average (n + 1) / 2 exactly. They are centred before they are squared, so a constant
    column has a variance of exactly 0 however many rows there are.
    """
    n = cells.groupBy("a", "b").agg(F.sum("w").cast("double").alias("n"))
    ranked = _ranked_cells(cells).join(F.broadcast(n), ["a", "b"])  # one row per pair of columns
    dx, dy = (F.col(c) - (F.col("n") + 1) / F.lit(2.0) for c in ("rx", "ry"))
    sums = ranked.groupBy("a", "b").agg(
        F.first("n").alias("n"), F.sum(F.col("w") * dx * dy).alias("sxy"),
        F.sum(F.col("w") * dx * dx).alias("sxx"), F.sum(F.col("w") * dy * dy).alias("syy"))
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return sums.select("a", "b", clip_unit(r).alias("r"), F.col("n").cast("long").alias("n"))


# Kendall's tau-b -----------------------------------------------------------------------------

#: Cells of the grid between strips that one task adds up.
GRID_CELLS = 4_000_000


def discordant_weight(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    """Sum of w_p * w_q over pairs with x_q < x_p and y_q > y_p (exact, O(m log m)).

    Divide and conquer on x: split at a boundary between distinct x values, count cross pairs
    with a sorted cumulative weight and a binary search, recurse on both halves.
    """
    order = np.lexsort((y, x))
    x, y, w = x[order], y[order], w[order].astype(np.float64)
    total = 0.0
    stack = [(0, len(x))]
    while stack:
        lo, hi = stack.pop()
        if hi - lo < 2 or x[lo] == x[hi - 1]:
            continue
        if hi - lo <= 48:
            xs, ys, ws = x[lo:hi], y[lo:hi], w[lo:hi]
            m = (xs[None, :] < xs[:, None]) & (ys[None, :] > ys[:, None])
            total += float((ws[:, None] * ws[None, :] * m).sum())
            continue
        mid = (lo + hi) // 2
        left = np.searchsorted(x[lo:hi], x[mid], "left") + lo
        split = left if left > lo else np.searchsorted(x[lo:hi], x[mid], "right") + lo
        ly, lw = y[lo:split], w[lo:split]
        o = np.argsort(ly, kind="stable")
        ly_sorted, lw_sorted = ly[o], lw[o]
        cum = np.concatenate([[0.0], np.cumsum(lw_sorted)])
        idx = np.searchsorted(ly_sorted, y[split:hi], "right")
        above = cum[-1] - cum[idx]
        total += float((w[split:hi] * above).sum())
        stack.append((lo, split))
        stack.append((split, hi))
    return total


def _discordant_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    d = discordant_weight(pdf["x"].to_numpy(), pdf["y"].to_numpy(), pdf["w"].to_numpy())
    first = pdf.iloc[0]
    return pd.DataFrame({"a": [first["a"]], "b": [first["b"]], "d": [d * float(first["sign"])]})


def _grid_discordant(pdf: pd.DataFrame, shape: tuple[int, int]) -> pd.DataFrame:
    """Discordant weight between cells of different x-strips and different y-strips of one pair,
    from 2-D prefix sums of a grid of ``shape``."""
    m = np.zeros(shape)
    np.add.at(m, (pdf["sx"].to_numpy(), pdf["sy"].to_numpy()), pdf["gw"].to_numpy())
    # earlier[i, j] = total weight with sx < i and sy > j
    left = np.cumsum(m, axis=0) - m
    earlier = np.cumsum(left[:, ::-1], axis=1)[:, ::-1] - left
    d = float((m * earlier).sum())
    first = pdf.iloc[0]
    return pd.DataFrame({"a": [first["a"]], "b": [first["b"]], "d": [d]})


def _between_strips(grid: DataFrame, width: int) -> DataFrame:
    """(a, b, d): discordant weight between the strips of a grid of ``width`` x ``width``.

    A task gets a block of x-strips. All strips before its block come as one more strip in front, so every pair of strips meets once.
    """
    strips = min(width, max(1, GRID_CELLS // width))
    blocks = math.ceil(width / strips)
    placed = grid.withColumn("block", F.floor(F.col("sx") / F.lit(strips)))
    own = placed.select("a", "b", "block", (F.col("sx") % strips + 1).alias("sx"), "sy", "gw")
    before = (placed.where(F.col("block") < blocks - 1).groupBy("a", "b", "block", "sy").agg(F.sum("gw").alias("gw"))
              .withColumn("block", F.explode(F.sequence(F.col("block") + 1, F.lit(blocks - 1).cast("long"))))
              .groupBy("a", "b", "block", "sy").agg(F.sum("gw").alias("gw")).select("a", "b", "block", F.lit(0).alias("sx"), "sy", "gw"))
    return (own.union(before) if blocks > 1 else own).groupBy("a", "b", "block").applyInPandas(
        lambda pdf: _grid_discordant(pdf, (strips + 1, width)), "a string, b string, d double")


def rank_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], methods: Sequence[str]) -> DataFrame:
    """(method, a, b, r, n), one row for every method (``spearman``, ``kendall``) and pair of columns.

    r is NULL when undefined; a pair without a complete row has n = 0.
    """
    cells = materialize(pair_cells(df, pairs))
    ways = {"spearman": spearman_pairs, "kendall": kendall_pairs}
    found = [ways[m](cells).withColumn("method", F.lit(m)) for m in methods]
    stats = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    wanted = df.sparkSession.createDataFrame([(m, a, b) for m in methods for a, b in pairs], "method string, a string, b string")
    return wanted.join(stats, ["method", "a", "b"], "left").select("method", "a", "b", "r", F.coalesce("n", F.lit(0)).alias("n"))


def strips_for(cells: int) -> int:
    """Strips per axis: strips and the grid of strips grow alike, with the root of the number of cells."""
    return max(2, math.ceil(math.sqrt(cells / 1000)))


def kendall_pairs(cells: DataFrame, strips: int | None = None) -> DataFrame:
    """(a, b, r, n): Kendall's tau-b per pair, exact over all pairs of rows.

    Discordant pairs are counted on the distinct (x, y) cells of each pair, cut into x-strips and y-strips of about
    equally many cells. Discordant pairs in different strips on both axes follow from 2-D prefix
    sums of the strip-grid counts, and pairs sharing an x-strip or a y-strip are counted exactly
    per strip (the cells sharing both are subtracted once). Ties come from grouped counts.
    """
    disc = _strip_discordant(cells, strips or strips_for(largest_group(cells.select("a", "b"), ["a", "b"])))

    def tie_sum(cols):
        return (cells.groupBy("a", "b", *cols).agg(F.sum("w").cast("double").alias("t"))
                .groupBy("a", "b").agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("v")))

    n = cells.groupBy("a", "b").agg(F.sum("w").cast("double").alias("n"))
    stats = (n.join(tie_sum(["x"]).withColumnRenamed("v", "n1"), ["a", "b"])
             .join(tie_sum(["y"]).withColumnRenamed("v", "n2"), ["a", "b"])
             .join(tie_sum(["x", "y"]).withColumnRenamed("v", "n3"), ["a", "b"])
             .join(disc, ["a", "b"], "left"))
    n0 = F.col("n") * (F.col("n") - 1) / 2
    c_minus_d = n0 - F.col("n1") - F.col("n2") + F.col("n3") - F.lit(2.0) * F.coalesce(F.col("D"), F.lit(0.0))
    den = F.sqrt((n0 - F.col("n1")) * (n0 - F.col("n2")))
    r = F.when(den > 0, c_minus_d / den)
    r = clip_unit(r)
    return stats.select("a", "b", r.alias("r"), F.col("n").cast("long").alias("n"))


def _strip_of(cells: DataFrame, value: str, strips: int) -> DataFrame:
    """(a, b, value, s<value>): the strip of each value, in the order of values.

    A value with a strip's worth of cells has a strip of its own, in which nothing is discordant.
    """
    ladder = value_ladder(cells, value, ["a", "b"])
    share = cells.groupBy("a", "b").agg((F.count(F.lit(1)) / F.lit(float(strips))).alias("_share"))
    strip = 2 * F.floor(F.col("rows_below") / F.col("_share")) + (F.col("rows") >= F.col("_share")).cast("int")
    return ladder.join(F.broadcast(share), ["a", "b"]).select("a", "b", value, strip.cast("int").alias(f"s{value}"))


def _strip_discordant(cells: DataFrame, strips: int) -> DataFrame:
    g = materialize(cells.join(_strip_of(cells, "x", strips), ["a", "b", "x"]).join(_strip_of(cells, "y", strips), ["a", "b", "y"])
                    .select("a", "b", "x", "y", "w", "sx", "sy"))
    grid = g.groupBy("a", "b", "sx", "sy").agg(F.sum("w").cast("double").alias("gw"))
    cross = _between_strips(grid, 2 * strips + 2)
    parts = (
        g.withColumns({"kind": F.lit("x"), "k1": F.col("sx"), "k2": F.lit(-1), "sign": F.lit(1)})
        .unionByName(g.withColumns({"kind": F.lit("y"), "k1": F.col("sy"), "k2": F.lit(-1), "sign": F.lit(1)}))
        .unionByName(g.withColumns({"kind": F.lit("c"), "k1": F.col("sx"), "k2": F.col("sy"), "sign": F.lit(-1)}))
        .select("a", "b", "kind", "k1", "k2", "x", "y", "w", "sign")
    )
    # A group whose x values, or y values, are all equal has no discordant pair: drop it before
    # it reaches Python, so a value that fills a strip on its own costs nothing there.
    keys = ["a", "b", "kind", "k1", "k2"]
    live = (parts.groupBy(*keys)
            .agg(F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1"))
            .where((F.col("_x0") < F.col("_x1")) & (F.col("_y0") < F.col("_y1"))).select(*keys))
    parts = parts.join(live, keys, "left_semi")
    within = parts.groupBy("a", "b", "kind", "k1", "k2").applyInPandas(
        _discordant_groups, "a string, b string, d double"
    )
    return cross.unionByName(within).groupBy("a", "b").agg(F.sum("d").alias("D"))


def rank_matrix(df: DataFrame, columns: Sequence[str], methods: Sequence[str] = ("spearman", "kendall")) -> DataFrame:
    """(method, a, b, r, n) for every ordered pair by Spearman and/or Kendall; the diagonal is 1
    when defined."""
    columns = list(columns)
    pairs = _pairs(columns)
    parts = []
    if pairs:
        half = materialize(rank_pairs(df, pairs, methods))
        parts = [half, half.select("method", F.col("b").alias("a"), F.col("a").alias("b"), "r", "n")]
    diag_aggs = []
    for j, c in enumerate(columns):
        v = F.col(c).cast("double")
        diag_aggs += [F.count(v).alias(f"dn{j}"), F.min(v).alias(f"lo{j}"), F.max(v).alias(f"hi{j}")]
    diag = df.agg(*diag_aggs).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("a"), F.lit(c).alias("b"),
                 F.when((F.col(f"dn{j}") >= 2) & (F.col(f"hi{j}") > F.col(f"lo{j}")), F.lit(1.0)).alias("r"),
                 F.col(f"dn{j}").cast("long").alias("n"))
        for j, c in enumerate(columns)
    ])).alias("_d")).select("_d.*")
    for m in methods:
        parts.append(diag.select(F.lit(m).alias("method"), "a", "b", "r", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str],
                       methods: Sequence[str] = ("pearson", "spearman", "kendall")) -> DataFrame:
    """(method, a, b, r, n) for each method and ordered pair of ``columns``."""
    parts = []
    if "pearson" in methods:
        parts.append(pearson_matrix(df, columns).select(F.lit("pearson").alias("method"), "a", "b", "r", "n"))
    rank_methods = [m for m in methods if m != "pearson"]
    if rank_methods:
        parts.append(rank_matrix(df, columns, rank_methods))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Significance --------------------------------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return float("nan")
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@F.pandas_udf(T.DoubleType())
def _t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(float(a), float(b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(t, dof)], dtype="float64")


def significance(pairs: DataFrame) -> DataFrame:
    """Adds t and the two-sided p-value to (a, b, r, n) rows of Pearson coefficients.

    t = r * sqrt((n - 2) / (1 - r^2)); when r is NULL or n < 3 the p-value is 1, when |r| = 1 it
    is 0. The tail probability is evaluated on the small per-pair table by an Arrow-batched UDF.
    """
    r, n = F.col("r"), F.col("n")
    defined = r.isNotNull() & (n >= 3)
    t = F.when(defined & (F.abs(r) < 1), r * F.sqrt((n - 2).cast("double") / (F.lit(1.0) - r * r)))
    out = pairs.withColumn("t", t)
    p = (F.when(~defined, F.lit(1.0))
         .when(F.abs(r) >= 1, F.lit(0.0))
         .otherwise(_t_p_value(F.col("t"), (n - 2).cast("double"))))
    return out.withColumn("p_value", p).withColumn("significant", F.col("p_value") < 0.05)


# Mutual information and importance -----------------------------------------------------------

def mutual_information(df: DataFrame, target: str, features: Sequence[str], bins: int = 16) -> DataFrame:
    """(feature, mutual_info): binned mutual information of each feature with the target, in nats.

    NULLs count as 0. Each column is cut into up to ``bins`` bins of about equal frequency (ties stay in one bin);
    then MI = sum p(x,y) ln(p(x,y) / (p(x) p(y))) over the joint bin counts. The few cut points per column come from one
    pass of mergeable summaries and are part of the plan, so rows are binned where they are read and only bin
    counts are shuffled. Values differ from a nearest-neighbour estimate.
    """
    cols = [*features, target]
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    probs = [k / bins for k in range(1, bins)]
    cuts = filled.agg(*[F.percentile_approx(c, probs, 10_000).alias(c) for c in cols]).first()

    def bin_of(c: str) -> Column:
        return sum(((F.col(c) > F.lit(cut)).cast("int") for cut in sorted(set(cuts[c] or []))), F.lit(0))

    binned = filled.select(bin_of(target).alias("bin__t"), *[bin_of(f).alias(f) for f in features])
    joint = (binned.select("bin__t", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin_v")) for f in features])).alias("_f"))
             .groupBy("_f.feature", "_f.bin_v", "bin__t").agg(F.count(F.lit(1)).cast("double").alias("c")))
    w_f = Window.partitionBy("feature")
    joint = joint.withColumns({
        "_n": F.sum("c").over(w_f),
        "_px": F.sum("c").over(Window.partitionBy("feature", "bin_v")),
        "_py": F.sum("c").over(Window.partitionBy("feature", "bin__t")),
    })
    term = F.col("c") / F.col("_n") * F.log(F.col("c") * F.col("_n") / (F.col("_px") * F.col("_py")))
    return joint.groupBy("feature").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mutual_info"))


def feature_importance(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """(feature, correlation_importance, mutual_info_importance, combined_importance).

    |r| with the target (NULL as 0) and the mutual information are each z-scored across the
    features with the population deviation (0 when it is 0), and averaged.
    """
    corr = target_correlations(df, target, features).select(
        "feature", F.coalesce(F.abs(F.col("r")), F.lit(0.0)).alias("correlation_importance"))
    mi = mutual_information(df, target, features).withColumnRenamed("mutual_info", "mutual_info_importance")
    both = corr.join(mi, "feature", "left").fillna(0.0, ["mutual_info_importance"])
    stats = both.agg(
        F.avg("correlation_importance").alias("_mc"), F.stddev_pop("correlation_importance").alias("_sc"),
        F.avg("mutual_info_importance").alias("_mm"), F.stddev_pop("mutual_info_importance").alias("_sm"),
    )
    z_c = F.coalesce(F.try_divide(F.col("correlation_importance") - F.col("_mc"), F.col("_sc")), F.lit(0.0))
    z_m = F.coalesce(F.try_divide(F.col("mutual_info_importance") - F.col("_mm"), F.col("_sm")), F.lit(0.0))
    return (both.crossJoin(F.broadcast(stats))
            .withColumn("combined_importance", (z_c + z_m) / F.lit(2.0))
            .select("feature", "correlation_importance", "mutual_info_importance", "combined_importance"))
