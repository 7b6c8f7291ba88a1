"""Composite reports. A bundle is one long table (section, item, metric, value, text) assembled
with ``unionByName`` from the parts it names, over one input that is written once and read back
by every part."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnscope.operators import correlation as corr
from turnscope.operators import profile, segments, sentiment
from turnscope.plans import analysis, reports

BUNDLE_SCHEMA = "section string, item string, metric string, value double, text string"


def to_long(df: DataFrame, section: str, item_cols: Sequence[str] = ()) -> DataFrame:
    """Every non-key column of ``df`` becomes a (metric, value | text) row under ``section``.

    Numbers and booleans fill ``value``; everything else is rendered into ``text``."""
    items = list(item_cols)
    item = F.concat_ws("|", *[F.col(c).cast("string") for c in items]) if items else F.lit(None).cast("string")
    structs = []
    for f in df.schema.fields:
        if f.name in items:
            continue
        numeric = isinstance(f.dataType, profile.NUMERIC_TYPES) or isinstance(f.dataType, T.BooleanType)
        if numeric:
            value, text = F.col(f.name).cast("double"), F.lit(None).cast("string")
        elif isinstance(f.dataType, T.StringType):
            value, text = F.lit(None).cast("double"), F.col(f.name)
        else:
            value, text = F.lit(None).cast("double"), F.to_json(F.struct(F.col(f.name).alias("v")))
        structs.append(F.struct(F.lit(f.name).alias("metric"), value.alias("value"), text.alias("text")))
    if not structs:
        return df.select(F.lit(section).alias("section"), item.alias("item"), F.lit(None).cast("string").alias("metric"),
                         F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
    return df.select(F.lit(section).alias("section"), item.alias("item"),
                     F.explode(F.array(*structs)).alias("_m")).select("section", "item", "_m.*")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def eda_insights(scored: DataFrame, numeric: Sequence[str], target: str, class_col: str) -> DataFrame:
    """Exactly five flags: missing values, strongly correlated pairs, IQR outliers, a skewed
    target (|skewness| > 1) and a rare class (smallest share < 5%)."""
    miss_expr = None
    for c in numeric:
        m = F.count_if(F.col(c).isNull())
        miss_expr = m if miss_expr is None else miss_expr + m
    missing = scored.agg(miss_expr.cast("double").alias("value"))
    pm = corr.pearson_matrix(scored, list(numeric))
    high = (pm.where((F.col("a").cast("binary") < F.col("b").cast("binary")) & F.col("r").isNotNull()
                     & (F.abs("r") > 0.7)).agg(F.count(F.lit(1)).cast("double").alias("value")))
    iqr = profile.outliers_iqr(scored, list(numeric)).agg(F.coalesce(F.sum("outliers"), F.lit(0)).cast("double").alias("value"))
    skew = profile.target_normality(scored, target).select(F.col("skewness").alias("value"))
    rare = profile.target_balance(scored, class_col).agg(F.min("share").alias("value"))
    parts = [
        missing.select(F.lit("missing_values").alias("flag"), "value", F.coalesce(F.col("value") > 0, F.lit(False)).alias("raised")),
        high.select(F.lit("high_correlations").alias("flag"), "value", (F.col("value") > 0).alias("raised")),
        iqr.select(F.lit("iqr_outliers").alias("flag"), "value", (F.col("value") > 0).alias("raised")),
        skew.select(F.lit("skewed_target").alias("flag"), "value",
                    F.coalesce(F.abs("value") > 1, F.lit(False)).alias("raised")),
        rare.select(F.lit("rare_class").alias("flag"), "value", F.coalesce(F.col("value") < 0.05, F.lit(False)).alias("raised")),
    ]
    return union_all(parts)


def sentiment_by_destination(scores: DataFrame, bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Mean comment sentiment per destination. A comment reaches each distinct destination of the
    flights its booking is on. Comments are summed per locator first, so the join carries one row
    per locator and destination."""
    key = ["company_id", "flight_number", "scheduled_departure_date_local"]
    per_locator = scores.groupBy("record_locator").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("polarity").alias("_p"),
        F.count_if(F.col("sentiment_label") == "negative").alias("_neg"))
    dests = (bookings.where(F.col("record_locator").isNotNull()).select("record_locator", *key).distinct()
             .join(flights.where(F.col("scheduled_arrival_station_code").isNotNull())
                   .select(*key, "scheduled_arrival_station_code").distinct(), key)
             .select("record_locator", "scheduled_arrival_station_code").distinct())
    joined = per_locator.join(dests, "record_locator")
    return joined.groupBy("scheduled_arrival_station_code").agg(
        F.sum("_c").cast("long").alias("comments"),
        (F.sum("_p") / F.sum("_c").cast("double")).alias("avg_polarity"),
        (F.sum("_neg").cast("double") / F.sum("_c").cast("double")).alias("negative_share"))


SEGMENT_CANDIDATES = ("difficulty_level", "classification", "category", "type")


def _segment_column(columns: Sequence[str]) -> str | None:
    for name in SEGMENT_CANDIDATES:
        for c in columns:
            if name in c:
                return c
    return None


def insights_report(scored: DataFrame, target: str, features: Sequence[str], comments: DataFrame | None) -> DataFrame:
    """Target statistics, missing profile, top ten features by importance, segment correlations on
    the first segment-like column, sentiment counts, and advice naming the top features."""
    parts = [
        to_long(profile.moments(scored, [target]).join(profile.column_quantiles(scored, [target], [("median", 0.5)]),
                                                        "column"), "target_statistics", ["column"]),
        to_long(profile.missing_profile(scored), "missing_profile", ["column"]),
    ]
    importance = corr.feature_importance(scored, target, features)
    top = corr.top_by_abs(importance, "combined_importance", 10)
    parts.append(to_long(top, "top_features", ["feature"]))
    seg = _segment_column(scored.columns)
    if seg is not None:
        sc = analysis.segmented_correlation(scored, target, features, seg)
        parts.append(to_long(sc, "segment_correlations", ["segment", "position"]))
    if comments is not None:
        parts.append(to_long(sentiment.sentiment_summary(comments), "sentiment", ["sentiment_label"]))
    advice = top.where(F.col("position") <= 3).select(
        F.lit("advice").alias("section"), F.col("position").cast("string").alias("item"),
        F.lit("focus_feature").alias("metric"), F.col("combined_importance").alias("value"),
        F.format_string("Monitor %s: it is among the strongest drivers of %s", F.col("feature"), F.lit(target)).alias("text"))
    parts.append(advice)
    return union_all(parts)


def dashboard_data(scored: DataFrame, target: str, features: Sequence[str], comments: DataFrame | None) -> DataFrame:
    """The insights report with the Pearson matrix, the score summary and the top correlations."""
    parts = [
        insights_report(scored, target, features, comments),
        to_long(corr.pearson_matrix(scored, list(features) + [target]), "correlation_matrix", ["a", "b"]),
        to_long(reports.score_summary(scored, target), "score_summary"),
        to_long(analysis.top_correlations(scored, target, features), "top_correlations", ["position"]),
    ]
    return union_all(parts)


def recommendations(scored: DataFrame, raw_flights: DataFrame, target: str, features: Sequence[str],
                    segment: str = "fleet_type", high_mean: float = 0.7) -> DataFrame:
    """Numbered advice lines (section, item, metric, value, text) drawn from quality findings, the
    top three features, each segment's top correlate, three root causes and segments whose mean
    target exceeds ``high_mean``."""
    q = profile.quality_report(raw_flights, "flights").select(
        F.lit("data_quality").alias("section"), F.col("subject").alias("item"), F.col("check").alias("metric"),
        "value", F.format_string("%s: %s (%.2f)", F.col("check"), F.col("subject"), F.col("value")).alias("text"))
    imp = corr.top_by_abs(corr.feature_importance(scored, target, features), "combined_importance", 3).select(
        F.lit("top_features").alias("section"), F.col("feature").alias("item"), F.lit("combined_importance").alias("metric"),
        F.col("combined_importance").alias("value"),
        F.format_string("Prioritise %s when reducing %s", F.col("feature"), F.lit(target)).alias("text"))
    seg = analysis.segmented_correlation(scored, target, features, segment, k=1).select(
        F.lit("segment_drivers").alias("section"), F.col("segment").alias("item"), F.col("feature").alias("metric"),
        F.col("r").alias("value"),
        F.format_string("In %s, %s moves most with %s (r = %.3f)", F.col("segment"), F.col("feature"),
                        F.lit(target), F.col("r")).alias("text"))
    chains = analysis.root_cause_chains(scored, target, features).where(F.col("depth") == 0).select(
        F.lit("root_causes").alias("section"), F.col("root").alias("item"), F.lit("r").alias("metric"),
        F.col("r").alias("value"),
        F.format_string("Investigate %s as a correlate of %s", F.col("root"), F.lit(target)).alias("text"))
    hot = (scored.where(F.col(segment).isNotNull()).groupBy(segment).agg(F.avg(target).alias("_m"))
           .where(F.col("_m") > high_mean).select(
               F.lit("high_segments").alias("section"), F.col(segment).alias("item"), F.lit("mean").alias("metric"),
               F.col("_m").alias("value"),
               F.format_string("%s has a mean %s above %.2f", F.col(segment), F.lit(target), F.lit(high_mean)).alias("text")))
    return union_all([q, imp, seg, chains, hot])


def operational_eda(facts: DataFrame, scored: DataFrame, raw_flights: DataFrame) -> DataFrame:
    """The five operational questions: delay, ground time, baggage, load and requests."""
    return union_all([
        to_long(reports.delay_summary(raw_flights), "delay_summary"),
        to_long(reports.ground_time_summary(facts), "ground_time_summary"),
        to_long(reports.baggage_summary(facts), "baggage_summary"),
        to_long(reports.load_summary(scored), "load_summary"),
        to_long(reports.ssr_delay_controlled(facts), "ssr_delay_controlled"),
    ])


def generic_eda(scored: DataFrame, target: str, numeric: Sequence[str], segment: str) -> DataFrame:
    """The generic profile set with correlations and segments."""
    num = list(numeric)
    return union_all([
        to_long(profile.missing_profile(scored), "missing_profile", ["column"]),
        to_long(profile.numeric_profile(scored, num), "numeric_profile", ["column"]),
        to_long(profile.categorical_profile(scored), "categorical_profile", ["column"]),
        to_long(profile.target_normality(scored, target), "target_normality"),
        to_long(profile.outliers_iqr(scored, num), "outliers_iqr", ["column"]),
        to_long(profile.outliers_zscore(scored, num), "outliers_zscore", ["column"]),
        to_long(profile.histogram(scored, target, 30), "histogram", ["bin"]),
        to_long(profile.quality_report(scored, "scored_flights"), "quality_report", ["check", "subject"]),
        to_long(corr.significance(corr.pearson_matrix(scored, num).where(
            F.col("a").cast("binary") < F.col("b").cast("binary"))), "correlations", ["a", "b"]),
        to_long(segments.segment_profile(scored, target, segment, [c for c in num if c != target]),
                "segment_profile", [segment, "position"]),
    ])
