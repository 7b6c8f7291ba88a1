"""Profiling and data-quality operators for any table.

Each result is a long table with one row per input column (or per table), computed for all
columns at once: single wide aggregates for counts and moments, and a single unpivoted pass
through the ladder for exact quantiles, so the number of jobs does not grow with the width.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnscope.operators.graph import join_groups
from turnscope.operators.materialize import materialize
from turnscope.operators.ordering import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns in schema order; booleans and text are not numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` (cast to DOUBLE) to (extra..., column, value)."""
    return df.select(*extra, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_u")).select(*extra, "_u.column", "_u.value")


def missing_profile(df: DataFrame) -> DataFrame:
    """(column, position, missing, missing_pct) in schema order; NaN counts as missing."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.col(f"_m{i}").alias("missing"),
                 F.try_divide(F.lit(100.0) * F.col(f"_m{i}"), F.col("_n").cast("double")).alias("missing_pct"))
        for i, c in enumerate(cols)
    ])).alias("_r")
    return wide.select(rows).select("_r.*")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n, mean, std, min, max, skewness, kurtosis, std_pop) per column.

    Skewness is m3 / m2^1.5 and kurtosis m4 / m2^2 - 3 over population central moments; both
    are NULL when m2 is 0 or there are no values. Columns are unpivoted map-side and grouped,
    so the aggregate stays narrow whatever the number of columns.
    """
    spark = df.sparkSession
    v = F.col("value")
    stats = _long(df, columns).groupBy("column").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.var_pop(v).alias("_vp"),
        F.skewness(v).alias("_sk"), F.kurtosis(v).alias("_ku"), F.stddev_pop(v).alias("std_pop"))
    ok = F.col("_vp") > 0
    out = stats.select("column", F.col("n").cast("long").alias("n"), "mean", "std", "min", "max",
                       F.when(ok, F.col("_sk")).alias("skewness"), F.when(ok, F.col("_ku")).alias("kurtosis"),
                       "std_pop")
    return _names(spark, columns).join(out, "column", "left").fillna(0, ["n"]).orderBy("_ord").drop("_ord")


def column_quantiles(df: DataFrame, columns: Sequence[str], named_probs: Sequence[tuple[str, float]],
                     by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of every column in one pass: (by..., column, name1, ...)."""
    by = list(by)
    long = _long(df, columns, by)
    qs = exact_quantiles(long, "value", [p for _, p in named_probs], by + ["column"])
    return qs.groupBy(*by, "column").agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name) for name, p in named_probs])


def _names(spark, columns: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _ord int")


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, median, std, extremes, exact quartiles, IQR, skewness and kurtosis per column."""
    columns = list(columns or numeric_columns(df))
    m = moments(df, columns)
    q = column_quantiles(df, columns, [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])
    return (m.join(q, "column", "left")
            .select("column", "n", "mean", "median", "std", "min", "max", "q1", "q3",
                    (F.col("q3") - F.col("q1")).alias("iqr"), "skewness", "kurtosis"))


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null count, most frequent value (ties: smallest in byte order) and its count."""
    columns = list(columns or text_columns(df))
    spark = df.sparkSession
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_u")).select("_u.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    best = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    # Most frequent value with ties broken by the smallest UTF-8 bytes.
    w = Window.partitionBy("column").orderBy(F.desc("rows"), F.col("value").cast("binary").asc())
    top = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "column", F.col("value").alias("top_value"), F.col("rows").alias("top_count"))
    stats = best.select("column", "distinct_values").join(top, "column", "left")
    return (_names(spark, columns).join(stats, "column", "left")
            .select("column", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                    "top_value", F.coalesce("top_count", F.lit(0)).cast("long").alias("top_count"), "_ord")
            .orderBy("_ord").drop("_ord"))


def top_values(df: DataFrame, k: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """The k most frequent non-null values per text column, ties by value in byte order."""
    columns = list(columns or text_columns(df))
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_u")).select("_u.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column").orderBy(F.desc("rows"), F.col("value").cast("binary").asc())
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k).select("column", "position", "value", "rows"))


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, rows, duplicate_rows, duplicate_pct): rows repeating an earlier whole row.

    Grouping by every column treats NULLs as equal and compares text exactly."""
    out = None
    for name, df in tables.items():
        part = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
                .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
                     F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
                .select(F.lit(name).alias("table"), "rows", "duplicate_rows",
                        F.coalesce(F.try_divide(F.lit(100.0) * F.col("duplicate_rows"), F.col("rows").cast("double")),
                                   F.lit(0.0)).alias("duplicate_pct")))
        out = part if out is None else out.unionByName(part)
    return out


def _cell_counts(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    present = None
    missing = None
    for c in cols:
        p = F.count(F.col(c))
        m = F.count_if(_is_missing(df, c))
        present = p if present is None else present + p
        missing = m if missing is None else missing + m
    fams = [f.dataType for f in df.schema.fields]
    numeric = sum(isinstance(t, NUMERIC_TYPES) for t in fams)
    text = sum(isinstance(t, T.StringType) for t in fams)
    time = sum(isinstance(t, TIME_TYPES) for t in fams)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        (present if present is not None else F.lit(0)).cast("long").alias("_present"),
        (missing if missing is not None else F.lit(0)).cast("long").alias("missing_cells"),
    ).select(
        F.lit(name).alias("table"), "rows", F.lit(len(cols)).alias("columns"), "_present", "missing_cells",
        F.lit(numeric).alias("numeric_columns"), F.lit(text).alias("text_columns"),
        F.lit(time).alias("time_columns"), F.lit(len(cols) - numeric - text - time).alias("other_columns"),
    )


def _union(parts):
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def dataset_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union(_cell_counts(n, d) for n, d in tables.items()).drop("_present")


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Share of filled cells per table, rated Excellent (> 95), Good (> 85), Fair (> 70) or Needs
    Improvement; empty strings count as filled."""
    base = _union(_cell_counts(n, d) for n, d in tables.items())
    cells = (F.col("rows") * F.col("columns")).cast("long")
    pct = F.try_divide(F.lit(100.0) * F.col("_present"), cells.cast("double"))
    rated = base.select("table", cells.alias("cells"), pct.alias("present_pct"))
    p = F.col("present_pct")
    return rated.withColumn("rating", F.when(p > 95, "Excellent").when(p > 85, "Good").when(p > 70, "Fair")
                            .otherwise("Needs Improvement"))


def target_normality(df: DataFrame, target: str) -> DataFrame:
    """Moments of the target and the Jarque-Bera statistic with its chi-square(2) p-value."""
    m = moments(df, [target])
    med = column_quantiles(df, [target], [("median", 0.5)])
    jb = F.col("n").cast("double") / F.lit(6.0) * (F.col("skewness") ** 2 + F.col("kurtosis") ** 2 / F.lit(4.0))
    out = m.join(med, "column", "left").withColumn("jb", jb)
    return out.select("n", "mean", "median", "std", "skewness", "kurtosis", "jb",
                      F.exp(-F.col("jb") / F.lit(2.0)).alias("p_value"))


def target_balance(df: DataFrame, target: str) -> DataFrame:
    """Rows and share of all rows per non-null class, with most/least common flags (ties share)."""
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    counts = df.where(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("flights"))
    ext = counts.agg(F.max("flights").alias("_mx"), F.min("flights").alias("_mn"))
    return (counts.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(ext))
            .select(target, "flights",
                    (F.col("flights") / F.col("_all").cast("double")).alias("share"),
                    (F.col("flights") == F.col("_mx")).alias("is_most"),
                    (F.col("flights") == F.col("_mn")).alias("is_least")))


def outliers_iqr(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Tukey fences per column and the count of non-null values strictly outside them."""
    columns = list(columns or numeric_columns(df))
    spark = df.sparkSession
    q = column_quantiles(df, columns, [("q1", 0.25), ("q3", 0.75)]).withColumns({
        "lower": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")),
        "upper": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")),
    })
    fences = _names(spark, columns).join(q, "column", "left")
    long = _long(df, columns)
    n_all = df.agg(F.count(F.lit(1)).alias("_n"))
    flagged = (long.join(F.broadcast(fences.select("column", "lower", "upper")), "column")
               .groupBy("column").agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                                      .alias("outliers")))
    return (fences.join(flagged, "column", "left").crossJoin(F.broadcast(n_all))
            .select("column", "q1", "q3", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
                    F.try_divide(F.lit(100.0) * F.coalesce("outliers", F.lit(0)), F.col("_n").cast("double"))
                    .alias("outlier_pct"), "_ord")
            .orderBy("_ord").drop("_ord"))


def outliers_zscore(df: DataFrame, columns: Sequence[str] | None = None, z: float = 3.0) -> DataFrame:
    """Values with |x - mean| / std_pop > z per column (none when std_pop is 0 or NULL)."""
    columns = list(columns or numeric_columns(df))
    m = moments(df, columns).select("column", "mean", "std_pop")
    n_all = df.agg(F.count(F.lit(1)).alias("_n"))
    long = _long(df, columns)
    score = F.abs(F.col("value") - F.col("mean")) / F.col("std_pop")
    flagged = (long.join(F.broadcast(m), "column")
               .groupBy("column").agg(F.count_if((F.col("std_pop") > 0) & (score > z)).alias("outliers")))
    return (m.join(flagged, "column", "left").crossJoin(F.broadcast(n_all))
            .select("column", "mean", "std_pop", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
                    F.try_divide(F.lit(100.0) * F.coalesce("outliers", F.lit(0)), F.col("_n").cast("double"))
                    .alias("outlier_pct")))


def box_stats(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and outlier count per group."""
    base = df.where(F.col(by).isNotNull() & F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("_v"))
    qs = exact_quantiles(base, "_v", [0.25, 0.5, 0.75], [by])
    q = qs.groupBy(by).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(nm) for nm, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    lo = F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    fences = materialize(q.select(by, "n", "q1", "median", "q3", lo.alias("_lo"), hi.alias("_hi")))
    total = fences.agg(F.sum("n")).first()[0] or 0
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    spread = join_groups(base, fences.select(by, "n", "_lo", "_hi"), by, "n", total).groupBy(by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(~inside).alias("_outside"))
    outliers = F.when(F.col("whisker_low").isNull(), 0).otherwise(F.col("_outside"))
    return (fences.join(spread, by)
            .select(by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
                    outliers.cast("long").alias("outliers")))


def quality_report(df: DataFrame, table: str, max_missing_pct: float = 50.0) -> DataFrame:
    """Findings: drop_column for columns over ``max_missing_pct`` missing, remove_duplicates when a
    row repeats an earlier whole row, and encode_text for each text column."""
    spark = df.sparkSession
    miss = missing_profile(df).where(F.col("missing_pct") > max_missing_pct).select(
        F.lit("drop_column").alias("check"), F.col("column").alias("subject"), F.col("missing_pct").alias("value"))
    dup = duplicate_rows({table: df}).where(F.col("duplicate_rows") > 0).select(
        F.lit("remove_duplicates").alias("check"), F.col("table").alias("subject"),
        F.col("duplicate_rows").cast("double").alias("value"))
    texts = text_columns(df)
    if texts:
        enc = categorical_profile(df, texts).select(
            F.lit("encode_text").alias("check"), F.col("column").alias("subject"),
            F.col("distinct_values").cast("double").alias("value"))
    else:
        enc = spark.createDataFrame([], "check string, subject string, value double")
    return miss.unionByName(dup).unionByName(enc)


# Binning -------------------------------------------------------------------------------------

def bin_equal_width(df: DataFrame, value: str, labels=("Low", "Medium", "High")) -> DataFrame:
    """Three right-closed equal-width bins between min and max; all values Medium when min = max.
    Exactly one row per bin, also when the column is empty."""
    v = F.col(value)
    b = df.agg(F.min(v).cast("double").alias("a"), F.max(v).cast("double").alias("b"), F.count(v).alias("_n"))
    e1 = F.col("a") + (F.col("b") - F.col("a")) / F.lit(3.0)
    e2 = F.col("a") + F.lit(2.0) * (F.col("b") - F.col("a")) / F.lit(3.0)
    b = b.withColumns({"e1": e1, "e2": e2})
    x = F.col(value)
    same = F.col("a") == F.col("b")
    low = x.isNotNull() & ~same & (x <= F.col("e1"))
    med = x.isNotNull() & (same | ((x > F.col("e1")) & (x <= F.col("e2"))))
    high = x.isNotNull() & ~same & (x > F.col("e2"))
    counts = df.select(value).crossJoin(F.broadcast(b)).agg(
        F.count_if(low).alias("c0"), F.count_if(med).alias("c1"), F.count_if(high).alias("c2"))
    both = b.crossJoin(counts)
    edges = [("a", "e1"), ("e1", "e2"), ("e2", "b")]
    rows = F.explode(F.array(*[
        F.struct(F.lit(labels[i]).alias("bin"), F.col(lo).alias("lower"), F.col(hi).alias("upper"),
                 F.col(f"c{i}").cast("long").alias("flights"),
                 F.try_divide(F.col(f"c{i}").cast("double"), F.col("_n").cast("double")).alias("share"))
        for i, (lo, hi) in enumerate(edges)
    ])).alias("_r")
    return both.select(rows).select("_r.*")


def bin_quantile(df: DataFrame, value: str, labels=("Low", "Medium", "High")) -> DataFrame:
    """Right-closed terciles at the exact 1/3 and 2/3 quantiles; when min, c1, c2, max are not all
    distinct, at the 0.33 and 0.67 quantiles; when edges still tie the first matching bin wins."""
    base = df.select(F.col(value).cast("double").alias("_v"))
    qs = exact_quantiles(base, "_v", [1 / 3, 2 / 3, 0.33, 0.67])
    pick = {p: F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))) for p in (1 / 3, 2 / 3, 0.33, 0.67)}
    e = qs.agg(pick[1 / 3].alias("t1"), pick[2 / 3].alias("t2"), pick[0.33].alias("f1"), pick[0.67].alias("f2"))
    mm = base.agg(F.min("_v").alias("mn"), F.max("_v").alias("mx"))
    e = mm.crossJoin(e)
    distinct = (F.col("mn") < F.col("t1")) & (F.col("t1") < F.col("t2")) & (F.col("t2") < F.col("mx"))
    e = e.withColumns({"c1": F.when(distinct, F.col("t1")).otherwise(F.col("f1")),
                       "c2": F.when(distinct, F.col("t2")).otherwise(F.col("f2"))})
    x = F.col("_v")
    low = x <= F.col("c1")
    med = ~low & (x <= F.col("c2"))
    high = ~low & ~med
    counts = base.where(x.isNotNull()).crossJoin(F.broadcast(e.select("c1", "c2"))).agg(
        F.count_if(low).alias("k0"), F.count_if(med).alias("k1"), F.count_if(high).alias("k2"))
    both = e.crossJoin(counts)
    edges = [("mn", "c1"), ("c1", "c2"), ("c2", "mx")]
    rows = F.explode(F.array(*[
        F.struct(F.lit(labels[i]).alias("bin"), F.col(lo).alias("lower"), F.col(hi).alias("upper"),
                 F.col(f"k{i}").cast("long").alias("flights"))
        for i, (lo, hi) in enumerate(edges)
    ])).alias("_r")
    return both.select(rows).select("_r.*")


def tercile_edges(df: DataFrame, value: str) -> DataFrame:
    """One row (c1, c2) of the tercile cut points used by :func:`bin_quantile`."""
    b = bin_quantile(df, value)
    return b.agg(F.max(F.when(F.col("bin") == "Low", F.col("upper"))).alias("c1"),
                 F.max(F.when(F.col("bin") == "Medium", F.col("upper"))).alias("c2"))


def histogram(df: DataFrame, value: str, bins: int = 25) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max (the last bin is closed at max);
    exactly ``bins`` rows, also when empty. With min = max every value is in bin 1. Values are
    compared with the edges as they are returned, so one that lies on an edge opens its bin."""
    spark = df.sparkSession
    v = F.col(value).cast("double")
    b = df.agg(F.min(v).alias("a"), F.max(v).alias("b"))
    w = (F.col("b") - F.col("a")) / F.lit(float(bins))
    near = F.floor((v - F.col("a")) / w).cast("int")  # edges passed; rounding can make it one too many or too few
    passed = near + (v >= F.col("a") + (near + 1) * w).cast("int") - (v < F.col("a") + near * w).cast("int")
    idx = F.when(F.col("b") == F.col("a"), F.lit(1)).otherwise(F.least(passed + 1, F.lit(bins)))
    counts = (df.select(value).where(F.col(value).isNotNull()).crossJoin(F.broadcast(b))
              .select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("flights")))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(b))
    same = F.col("b") == F.col("a")
    lower = F.when(same, F.col("a")).otherwise(F.col("a") + (F.col("bin") - 1) * w)
    upper = F.when(same, F.col("a")).otherwise(
        F.when(F.col("bin") == bins, F.col("b")).otherwise(F.col("a") + F.col("bin") * w))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("flights", F.lit(0)).cast("long").alias("flights"))
            .orderBy("bin"))


# Rows and patterns behind the counts ------------------------------------------------------------

def flagged_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """(keep..., column, method, value): every value that :func:`outliers_iqr` (``iqr``) or
    :func:`outliers_zscore` (``zscore``) counts, with its row's ``keep`` columns."""
    fences = outliers_iqr(df, columns).select("column", "lower", "upper")
    spread = outliers_zscore(df, columns).select("column", "mean", "std_pop")
    value = F.col("value")
    methods = F.array_compact(F.array(
        F.when((value < F.col("lower")) | (value > F.col("upper")), F.lit("iqr")),
        F.when((F.col("std_pop") > 0) & (F.abs(value - F.col("mean")) / F.col("std_pop") > 3.0), F.lit("zscore"))))
    limits = F.broadcast(fences.join(spread, "column"))  # one row per column
    return _long(df, columns, keep).join(limits, "column").select(*keep, "column", F.explode(methods).alias("method"), "value")


def column_box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`box_stats` of every column; one without values has n and outliers 0."""
    found = box_stats(_long(df, columns), "value", "column")
    return _names(df.sparkSession, columns).join(found, "column", "left").fillna(0, ["n", "outliers"]).orderBy("_ord").drop("_ord")


def column_histograms(df: DataFrame, columns: Sequence[str], level: str, levels: Sequence[str], bins: int = 25) -> DataFrame:
    """(column, bin, level, lower, upper, flights): equal-width bins between each column's extremes, counted per
    value of ``level``, zeros included. A value within 1e-9 of the range from an edge counts as on it."""
    spark = df.sparkSession
    long = _long(df, columns, [level]).where(F.col("value").isNotNull())
    ends = long.groupBy("column").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    width = (F.col("b") - F.col("a")) / F.lit(float(bins))
    place = F.floor((F.col("value") - F.col("a")) / width + F.lit(1e-9 * bins)).cast("int") + 1
    bin_ = F.when(F.col("a") == F.col("b"), F.lit(1)).otherwise(F.least(place, F.lit(bins)))
    counts = long.join(F.broadcast(ends), "column").groupBy("column", bin_.alias("bin"), F.col(level).alias("level")).count()
    grid = _names(spark, columns).join(ends, "column", "left").select(
        "column", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
    upper = F.when(F.col("bin") == bins, F.col("b")).otherwise(F.col("a") + F.col("bin") * width)
    return grid.join(counts, ["column", "bin", "level"], "left").select(
        "column", "bin", "level", (F.col("a") + (F.col("bin") - 1) * width).alias("lower"), upper.alias("upper"),
        F.coalesce("count", F.lit(0)).alias("flights"))


def missing_patterns(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, missing_columns, missing_count, rows, table_rows_with_gap): which columns are missing together, in how
    many rows, and how many rows of the table have any gap."""
    parts = []
    for name, df in tables.items():
        gone = F.array_compact(F.array(*[F.when(_is_missing(df, c), F.lit(c)) for c in df.columns]))
        parts.append(df.groupBy(gone.alias("gone")).count().select(F.lit(name).alias("table"), "gone", "count"))
    found = reduce(DataFrame.unionByName, parts)
    with_gap = F.sum(F.when(F.size("gone") > 0, F.col("count")).otherwise(0)).over(Window.partitionBy("table"))
    return found.select("table", F.array_join("gone", ",").alias("missing_columns"), F.size("gone").alias("missing_count"),
                        F.col("count").alias("rows"), with_gap.alias("table_rows_with_gap"))
