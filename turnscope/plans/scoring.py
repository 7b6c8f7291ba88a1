"""Difficulty score, daily rank and class.

Plan shape: one aggregate per day gives the normalisation bounds and the day's flight count
(broadcast back when the checked day count is small), the score is one projection, and the
dense rank within each day comes from the bucketed ladder of distinct (day, score) values
joined back to the rows, so a day with very many flights is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.config import DEFAULT_CONFIG, UNNORMALISED_INPUTS, ScoringConfig
from turnscope.functions.columns import positive_part
from turnscope.operators.normalize import group_count_of, minmax_by_group
from turnscope.operators.ordering import buckets_for, dense_rank_desc, largest_group
from turnscope.schemas import DAY

SCORE_COLUMNS = ["difficulty_score", "daily_rank", "flights_per_day", "daily_percentile",
                 "difficulty_classification"]


def classify(percentile: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    return (
        F.when(percentile <= F.lit(cfg.difficult_percentile), F.lit("Difficult"))
        .when(percentile <= F.lit(cfg.medium_percentile), F.lit("Medium"))
        .otherwise(F.lit("Easy"))
    )


def add_positive_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "delay_pos": positive_part("delay_minutes"),
        "ground_pressure_pos": positive_part("ground_pressure"),
    })


def weighted_sum(df: DataFrame, weights, normalised: set[str]) -> Column:
    """Weighted sum in the profile's term order; an input the table lacks adds 0."""
    total = None
    for name, w in weights:
        src = f"{name}_norm" if name in normalised else name
        value = F.coalesce(F.col(src).cast("double"), F.lit(0.0)) if src in df.columns else F.lit(0.0)
        term = F.lit(float(w)) * value
        total = term if total is None else total + term
    return total


def score_flights(
    facts: DataFrame,
    profile: str | None = None,
    cfg: ScoringConfig = DEFAULT_CONFIG,
    day_count: int | None = None,
    busiest_day: int | None = None,
    keep_inputs: bool = False,
) -> DataFrame:
    """Score each row by a weight profile, then rank and class it within its day.

    ``facts`` is the fact table (with features when the profile uses them). Adds
    difficulty_score, daily_rank (dense, highest first; scores within the tie tolerance share a
    rank), flights_per_day, daily_percentile and difficulty_classification. ``day_count`` and
    ``busiest_day`` (rows on the largest day), when known, save a pass each.
    """
    weights = cfg.profile_weights(profile, facts.columns)
    if DAY not in facts.columns:
        return score_without_day(facts, cfg)
    df = add_positive_parts(facts)
    to_normalise = [n for n, _ in weights if n not in UNNORMALISED_INPUTS and n in df.columns]
    if day_count is None:
        day_count = group_count_of(facts, [DAY])
    df = minmax_by_group(
        df, [DAY], to_normalise, group_count=day_count,
        extra_aggs=[F.count(F.lit(1)).alias("flights_per_day")],
    )
    df = df.withColumn("difficulty_score", weighted_sum(df, weights, set(to_normalise)))
    if not keep_inputs:
        df = df.drop(*[f"{n}_norm" for n in to_normalise])
    if busiest_day is None:
        busiest_day = largest_group(facts.select(DAY), [DAY])
    buckets = buckets_for(busiest_day)
    df = dense_rank_desc(df, "difficulty_score", [DAY], cfg.tie_tolerance, rank_col="daily_rank",
                         buckets=buckets)
    pct = F.col("daily_rank").cast("double") / F.col("flights_per_day").cast("double")
    return df.withColumns({
        "daily_rank": F.col("daily_rank").cast("int"),
        "flights_per_day": F.col("flights_per_day").cast("long"),
        "daily_percentile": pct,
        "difficulty_classification": classify(pct, cfg),
    })


def equal_width_class(score: str, lo: Column, hi: Column) -> Column:
    """Equal-width tercile label (Low, Medium, High), right-closed; all Medium when lo = hi."""
    x = F.col(score)
    e1 = lo + (hi - lo) / F.lit(3.0)
    e2 = lo + F.lit(2.0) * (hi - lo) / F.lit(3.0)
    return (
        F.when(x.isNull(), F.lit(None))
        .when(lo == hi, F.lit("Medium"))
        .when(x <= e1, F.lit("Low"))
        .when(x <= e2, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def global_rank(scored: DataFrame, score: str = "difficulty_score",
                cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rank and class over the whole table, ignoring the day.

    global_rank is the dense rank of the score (highest first) over all rows, computed by the
    bucketed ladder rather than an unpartitioned window; global_percentile = rank / rows, and
    global_class maps the score's equal-width tercile Low/Medium/High to Easy/Medium/Difficult.
    """
    bounds = scored.agg(
        F.min(score).alias("_lo"), F.max(score).alias("_hi"), F.count(F.lit(1)).alias("_rows")
    )
    df = dense_rank_desc(scored, score, [], cfg.tie_tolerance, rank_col="global_rank")
    df = df.crossJoin(F.broadcast(bounds))
    label = equal_width_class(score, F.col("_lo"), F.col("_hi"))
    return df.withColumns({
        "global_rank": F.col("global_rank").cast("long"),
        "global_percentile": F.col("global_rank").cast("double") / F.col("_rows").cast("double"),
        "global_class": F.when(label == "Low", F.lit("Easy")).when(label == "Medium", F.lit("Medium"))
        .when(label == "High", F.lit("Difficult")),
    }).drop("_lo", "_hi", "_rows")


def score_without_day(facts: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scoring for a table without a departure day: the base profile's inputs are scaled over the
    whole table, and flights are ranked and classed globally (see :func:`global_rank`)."""
    from turnscope.operators.normalize import minmax_global

    weights = cfg.profile_weights("base")
    df = add_positive_parts(facts)
    inputs = [n for n, _ in weights if n in df.columns]
    df = minmax_global(df, inputs)
    df = df.withColumn("difficulty_score", weighted_sum(df, weights, set(inputs))).drop(*[f"{n}_norm" for n in inputs])
    ranked = global_rank(df, "difficulty_score", cfg)
    return ranked.withColumnsRenamed({"global_rank": "rank", "global_percentile": "percentile",
                                      "global_class": "difficulty_classification"})
