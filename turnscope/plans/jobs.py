"""End-to-end jobs: batch scoring, the interactive analyze export, the extended analysis run and
incremental day-by-day scoring."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.config import DEFAULT_CONFIG, ScoringConfig
from turnscope.functions.columns import minutes_between
from turnscope.operators.materialize import materialize
from turnscope.plans import bundles, reports
from turnscope.plans.facts import FACT_COLUMNS, build_facts, request_counts
from turnscope.plans.inputs import FACT_NUMERIC, TARGET, FlightInputs
from turnscope.plans.features import all_features
from turnscope.plans.scoring import score_flights
from turnscope.schemas import DAY, FLIGHT_KEY, RAW_INPUTS, USED_INPUTS
from turnscope.sources import sinks, validate
from turnscope.sources.tables import load_tables, path_exists, read_table

BATCH_SCORE_COLUMNS = ["company_id", "flight_number", DAY, "scheduled_arrival_station_code", "difficulty_score",
                       "daily_rank", "flights_per_day", "daily_percentile", "difficulty_classification",
                       "master_complexity_index"]


def batch_scoring_job(spark: SparkSession, inputs: str, output: str,
                      cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read the five raw inputs, validate the four used ones (an empty one stops the job), build
    facts and features, score by the batch profile, rank and class; write the score table and
    the destination report as headed CSV and the insight record as JSON under ``output``.

    Returns the scored rows (read from the written checkpoint of the scored table)."""
    tables = load_tables(spark, inputs, RAW_INPUTS)
    validate.require_valid(validate.validate_inputs(spark, {n: tables[n] for n in USED_INPUTS}))
    i = FlightInputs(tables["flights"], tables["bookings"], tables["remarks"], tables["bags"])
    scored = materialize(i.scored("batch", cfg))
    sinks.export_scores(scored, os.path.join(output, "scores"))
    dest = reports.destination_difficulty(scored, cfg.min_destination_flights)
    sinks.write_csv(dest, os.path.join(output, "destination_difficulty"))
    sinks.write_json(reports.operational_insights(spark, scored, cfg), os.path.join(output, "operational_insights"))
    return scored.select(*BATCH_SCORE_COLUMNS)


def full_score_file(spark: SparkSession, inputs: str, output: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the score file with the optional inputs: counts of children, strollers, fares, short connections and
    late bag tags from the flights' count sheets, and flight times. Returns its rows with the score unrounded.

    Sheets of one flight add up. A flight time that isn't known shows NULL and an unknown haul, and scores as 0.
    """
    i = FlightInputs.load(spark, inputs)
    sheets = read_table(spark, inputs, "flight_counts")
    counts = [c for c in sheets.columns if c not in FLIGHT_KEY]
    sums = sheets.groupBy(*FLIGHT_KEY).agg(*[F.sum(c).alias(c) for c in counts])
    facts = i.facts().join(sums, list(FLIGHT_KEY), "left").withColumns({
        "actual_departure_time": F.col("actual_departure_datetime_local"),
        "actual_arrival_time": F.col("actual_arrival_datetime_local"),
    })
    hours = minutes_between("actual_departure_time", "actual_arrival_time") / F.lit(60.0)
    features = all_features(facts, cfg).withColumns({
        "haul_type": F.when(hours.isNull(), F.lit("Unknown")).otherwise(F.col("haul_type")), "known_hours": hours})
    days, busiest = i.day_stats()
    scored = score_flights(materialize(features), "batch", cfg, day_count=days, busiest_day=busiest)
    scored = materialize(scored.withColumn("flight_duration_hours", F.col("known_hours")))
    sinks.export_scores(scored, os.path.join(output, "scores"))
    return sinks.score_file(scored)


WEB_COLUMNS = list(sinks.RANKED_EXPORT_COLUMNS)


def web_analyze_job(spark: SparkSession, inputs: str, output: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score with all features by the full profile and write one headed CSV ranked by score
    (ties by flight key). Returns the rows read back from that file, in file order."""
    i = FlightInputs.load(spark, inputs)
    scored = i.scored("full", cfg)
    path = sinks.export_ranked(scored, os.path.join(output, "ranked"))
    schema = scored.select(*WEB_COLUMNS).schema
    return sinks.read_csv_back(spark, path, schema)


def export_high_difficulty(spark: SparkSession, scored: DataFrame, output: str, threshold: float = 0.3) -> DataFrame:
    """Write every row scoring above ``threshold`` to one headed CSV and return what is read back."""
    cols = ["company_id", "flight_number", DAY, "scheduled_arrival_station_code", "difficulty_score",
            "difficulty_classification"]
    rows = scored.where(F.col("difficulty_score") > threshold).select(*cols)
    path = sinks.write_one_csv(rows, os.path.join(output, "high_difficulty"))
    return sinks.read_csv_back(spark, path, rows.schema)


def complete_analysis_job(spark: SparkSession, inputs: str, output: str,
                          cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load, score, profile, correlate, analyse comments, trace root causes, build insights and
    write every report under ``output``. Returns a summary (report, rows) of what was written."""
    from turnscope.operators import correlation as corr
    from turnscope.operators import profile, sentiment
    from turnscope.plans import analysis

    tables = load_tables(spark, inputs, RAW_INPUTS + ("sentiment_words",))
    validate.require_valid(validate.validate_inputs(spark, {n: tables[n] for n in USED_INPUTS}))
    i = FlightInputs(tables["flights"], tables["bookings"], tables["remarks"], tables["bags"])
    scored = materialize(i.scored_facts(cfg))
    numeric = FACT_NUMERIC + [TARGET]
    comments = materialize(sentiment.sentiment_scores(
        tables["remarks"], "agent_comment", tables["sentiment_words"], keep=["record_locator"]))
    parts = {
        "scores": scored,
        "eda_operational": bundles.operational_eda(i.facts(), scored, tables["flights"]),
        "eda_generic": bundles.generic_eda(scored, TARGET, numeric, "fleet_type"),
        "feature_importance": corr.feature_importance(scored, TARGET, FACT_NUMERIC),
        "segmented_correlation": analysis.aircraft_segmented_correlation(scored, TARGET, FACT_NUMERIC),
        "root_cause_chains": analysis.root_cause_chains(scored, TARGET, FACT_NUMERIC),
        "sentiment_summary": sentiment.sentiment_summary(comments),
        "term_frequencies": sentiment.term_frequencies(comments, "agent_comment"),
        "insights": bundles.insights_report(scored, TARGET, FACT_NUMERIC, comments),
        "recommendations": bundles.recommendations(scored, tables["flights"], TARGET, FACT_NUMERIC),
        "quality": profile.quality_report(tables["flights"], "flights"),
    }
    written = []
    for name, df in parts.items():
        path = os.path.join(output, name)
        if name == "recommendations":
            sinks.write_text_lines(df, "text", path, ["section", "item"])
        else:
            sinks.write_csv(df, path)
        written.append((name, path))
    summary = None
    for name, path in written:
        fmt = "text" if name == "recommendations" else "csv"
        reader = spark.read.text(path) if fmt == "text" else spark.read.option("header", True).csv(path)
        part = reader.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


# Incremental scoring -------------------------------------------------------------------------

LEDGER = "_finished_days"
SCORE_VIEW = ["company_id", "flight_number", DAY, "scheduled_arrival_station_code", "difficulty_score",
              "daily_rank", "flights_per_day", "daily_percentile", "difficulty_classification"]


def _finished_days(spark: SparkSession, output: str) -> set:
    path = os.path.join(output, LEDGER)
    if not path_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select(DAY).distinct().collect()}


def score_days(inputs: FlightInputs, days: Sequence, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Base-profile scores of the flights of ``days`` only. The day filter reaches the scans of
    flights, bookings and bags; remarks reach a day through their booking's locator."""
    day_lit = [F.lit(d) for d in days]
    on_days = F.col(DAY).isin(*day_lit)
    flights = inputs.flights.where(on_days)
    bookings = inputs.bookings.where(on_days)
    bags = inputs.bags.where(on_days)
    facts = build_facts(flights, bookings, inputs.remarks, bags)
    return score_flights(materialize(facts), "base", cfg, day_count=len(days)).select(*SCORE_VIEW)


def score_flights_incremental(spark: SparkSession, inputs: str, output: str, days_per_batch: int = 92,
                              max_batches: int | None = None, cfg: ScoringConfig = DEFAULT_CONFIG) -> int:
    """Score flights day by day into ``output/scores``, partitioned by day, resuming after a stop.

    Days are processed in batches of ``days_per_batch``. Each batch is written with dynamic
    partition overwrite, so its days are replaced whole at commit; only then are they appended to
    the ledger of finished days. A restarted run skips ledger days and redoes the rest, so no
    day is missing or written twice. ``max_batches`` stops after that many batches (a bounded
    run; call again to continue). Returns the number of days still unfinished."""
    i = FlightInputs.load(spark, inputs)
    i.remarks = materialize(request_counts(i.remarks))  # counted once for all batches
    all_days = sorted(r[0] for r in i.flights.select(DAY).distinct().collect() if r[0] is not None)
    done = _finished_days(spark, output)
    todo = [d for d in all_days if d not in done]
    batches = [todo[k:k + days_per_batch] for k in range(0, len(todo), days_per_batch)]
    if max_batches is not None:
        batches = batches[:max_batches]
    for days in batches:
        scores = score_days(i, days, cfg)
        (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY).parquet(os.path.join(output, "scores")))
        ledger = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
        ledger.write.mode("append").parquet(os.path.join(output, LEDGER))
    return len(todo) - sum(len(b) for b in batches)


def read_incremental_scores(spark: SparkSession, output: str) -> DataFrame:
    """The day-partitioned score table, restricted to finished days, in the published columns."""
    scores = spark.read.parquet(os.path.join(output, "scores"))
    done = spark.read.parquet(os.path.join(output, LEDGER)).select(DAY).distinct()
    return scores.join(done, DAY, "left_semi").select(*SCORE_VIEW)
