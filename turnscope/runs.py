"""One function per named query. Each takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnscope.operators import correlation as corr
from turnscope.operators import combinations, drift, funnel, levels, neighbours, profile, segments, sentiment
from turnscope.operators.materialize import materialize
from turnscope.plans import analysis, bulletins, bundles, chats, cleaning, forecast, gates, jobs, reach, reports, teams
from turnscope.plans import facts as facts_mod
from turnscope.plans.features import ADVANCED_COLUMNS, RISK_COLUMNS, SERVICE_COLUMNS, feature_view
from turnscope.plans.inputs import FACT_NUMERIC, TARGET, FlightInputs
from turnscope.plans.scoring import equal_width_class
from turnscope.plans.scoring import global_rank as _global_rank
from turnscope.schemas import DAY, FLIGHT_KEY, RAW_INPUTS, USED_INPUTS
from turnscope.sources import sinks, validate
from turnscope.sources.tables import load_tables, read_table


def _inputs(spark: SparkSession, folder: str) -> FlightInputs:
    return FlightInputs.load(spark, folder)


# Roll-ups and facts ---------------------------------------------------------------------------

def passengers_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    return facts_mod.passengers_per_flight(read_table(spark, folder, "bookings"))


def booking_flight_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return facts_mod.booking_flight_bridge(read_table(spark, folder, "bookings"))


def ssr_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    return facts_mod.ssr_per_flight(read_table(spark, folder, "bookings"), read_table(spark, folder, "remarks"))


def bag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return facts_mod.bag_counts(read_table(spark, folder, "bags"))


def bag_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return facts_mod.bag_type_pivot(read_table(spark, folder, "bags"))


def flight_facts(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return facts_mod.flight_facts(i.flights, i.bookings, i.remarks, i.bags)


# Features and scores --------------------------------------------------------------------------

def advanced_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_view(_inputs(spark, folder).features(), ADVANCED_COLUMNS)


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_view(_inputs(spark, folder).features(), RISK_COLUMNS)


def service_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_view(_inputs(spark, folder).features(), SERVICE_COLUMNS)


SCORE_VIEW = ["company_id", "flight_number", DAY, "scheduled_arrival_station_code", "difficulty_score",
              "daily_rank", "flights_per_day", "daily_percentile", "difficulty_classification"]


def score_flights_base(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).scored("base").select(*SCORE_VIEW)


def global_rank(spark: SparkSession, folder: str) -> DataFrame:
    scored = _inputs(spark, folder).scored("base")
    return _global_rank(scored).select(*FLIGHT_KEY, "difficulty_score", "global_rank",
                                       "global_percentile", "global_class")


# Business reports -----------------------------------------------------------------------------

def _scored_once(spark: SparkSession, folder: str) -> DataFrame:
    """Scored flights for a report that reads them in one pass."""
    return _inputs(spark, folder).scored_facts()


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    """Scored flights, written once for reports that read them several times."""
    return materialize(_scored_once(spark, folder))


def _facts_wide(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(_inputs(spark, folder).facts())


def delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_summary(read_table(spark, folder, "flights"))


def ground_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ground_time_summary(_inputs(spark, folder).facts())


def baggage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.baggage_summary(_inputs(spark, folder).facts())


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_summary(_scored(spark, folder))


def ssr_delay_controlled(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ssr_delay_controlled(_facts_wide(spark, folder))


def destination_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return reports.destination_difficulty(_scored_once(spark, folder))


def difficulty_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.difficulty_drivers(_scored_once(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trend(_scored_once(spark, folder))


def peak_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_days(_scored_once(spark, folder))


def fleet_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fleet_difficulty(_scored_once(spark, folder))


def priority_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.priority_tiers(_scored_once(spark, folder))


def route_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    scored = _inputs(spark, folder).scored("base")
    return reports.route_difficulty(scored)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_summary(_scored_once(spark, folder))


def delay_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_bands(_inputs(spark, folder).facts())


def ground_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ground_bands(_inputs(spark, folder).facts())


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.class_distribution(_scored_once(spark, folder))


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_summary(_scored(spark, folder))


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_quantiles_approx(_scored_once(spark, folder))


def high_difficulty_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_difficulty_kpis(_scored(spark, folder))


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_report(_scored(spark, folder))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.executive_summary(_scored_once(spark, folder))


def top_flights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_flights(_scored_once(spark, folder))


def destination_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.destination_extremes(reports.destination_difficulty(_scored(spark, folder)))


def operational_insights(spark: SparkSession, folder: str) -> DataFrame:
    record = reports.operational_insights(spark, _scored(spark, folder))
    sinks.write_json(record, sinks.scratch_path(spark, "operational-insights"))
    return record


def drop_incomplete_flights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drop_incomplete_flights(read_table(spark, folder, "flights"))


def ssr_pareto(spark: SparkSession, folder: str) -> DataFrame:
    p = segments.pareto(read_table(spark, folder, "remarks"), "special_service_request")
    return p.select("position", "special_service_request", F.col("total").cast("long").alias("requests"),
                    "cum_pct", F.col("within_line").alias("within_80"))


# Raw-table profiling and quality -------------------------------------------------------------

def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return load_tables(spark, folder, RAW_INPUTS)


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_inputs(spark, load_tables(spark, folder, USED_INPUTS))


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return validate.table_summary(_raw(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_rows(_raw(spark, folder))


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    return profile.completeness(_raw(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_overview(_raw(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(read_table(spark, folder, "flights"))


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.categorical_profile(read_table(spark, folder, "flights"))


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_values(read_table(spark, folder, "flights"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_report(read_table(spark, folder, "flights"), "flights")


# Profiles of the scored flights ---------------------------------------------------------------

NUMERIC_WITH_TARGET = FACT_NUMERIC + [TARGET]


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_profile(_scored(spark, folder), NUMERIC_WITH_TARGET)


def target_normality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.target_normality(_scored(spark, folder), TARGET)


def target_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.target_balance(_scored_once(spark, folder), "difficulty_classification")


def outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return profile.outliers_iqr(_scored(spark, folder), NUMERIC_WITH_TARGET)


def outliers_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return profile.outliers_zscore(_scored(spark, folder), NUMERIC_WITH_TARGET)


def bin_equal_width(spark: SparkSession, folder: str) -> DataFrame:
    return profile.bin_equal_width(_scored(spark, folder), TARGET)


def bin_quantile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.bin_quantile(_scored(spark, folder), TARGET)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(_scored(spark, folder), TARGET, 25)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(_scored(spark, folder), TARGET, "fleet_type")


def eda_insights(spark: SparkSession, folder: str) -> DataFrame:
    return bundles.eda_insights(_scored(spark, folder), NUMERIC_WITH_TARGET, TARGET, "difficulty_classification")


# Segments and correlation --------------------------------------------------------------------

def segment_stats(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_stats(_scored(spark, folder), TARGET,
                                  ["company_id", "fleet_type", "scheduled_arrival_station_code"])


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_profile(_scored(spark, folder), TARGET, "fleet_type", FACT_NUMERIC)


def cohort_contrast(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cohort_contrast(_scored(spark, folder), TARGET, FACT_NUMERIC)


def corr_pearson(spark: SparkSession, folder: str) -> DataFrame:
    return _scored_once(spark, folder).agg(corr.pearson_or_zero("delay_minutes", TARGET).alias("r"),
                                      corr.pair_count("delay_minutes", TARGET).cast("long").alias("n"))


def corr_spearman(spark: SparkSession, folder: str) -> DataFrame:
    found = corr.rank_pairs(_scored(spark, folder), [("load_pct", TARGET)], ["spearman"])
    return found.select(F.coalesce("r", F.lit(0.0)).alias("rho"), "n")


def corr_kendall(spark: SparkSession, folder: str) -> DataFrame:
    found = corr.rank_pairs(_scored(spark, folder), [("ssr_per_pax", TARGET)], ["kendall"])
    return found.select(F.coalesce("r", F.lit(0.0)).alias("tau_b"), "n")


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return corr.correlation_matrix(_scored(spark, folder), NUMERIC_WITH_TARGET)


def _pearson_upper(spark: SparkSession, folder: str) -> DataFrame:
    m = corr.pearson_matrix(_scored(spark, folder), NUMERIC_WITH_TARGET)
    return m.where(F.col("a").cast("binary") < F.col("b").cast("binary"))


def corr_significance(spark: SparkSession, folder: str) -> DataFrame:
    return corr.significance(_pearson_upper(spark, folder)).select(
        "a", "b", "r", "n", "t", "p_value", "significant")


def high_corr_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _pearson_upper(spark, folder).where(F.col("r").isNotNull() & (F.abs("r") > 0.7)).select("a", "b", "r")


def top_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.top_correlations(_scored(spark, folder), TARGET, FACT_NUMERIC)


def segmented_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.aircraft_segmented_correlation(_scored(spark, folder), TARGET, FACT_NUMERIC)


def tercile_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.tercile_correlation(_scored(spark, folder), TARGET, FACT_NUMERIC)


def mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    return corr.mutual_information(_scored(spark, folder), TARGET, FACT_NUMERIC)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return corr.feature_importance(_scored(spark, folder), TARGET, FACT_NUMERIC)


def root_cause_chains(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.root_cause_chains(_scored(spark, folder), TARGET, FACT_NUMERIC)


def relationship_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.relationship_counts(_scored(spark, folder), TARGET, FACT_NUMERIC)


# Text -----------------------------------------------------------------------------------------

def sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    remarks = read_table(spark, folder, "remarks")
    return sentiment.sentiment_scores(remarks, "agent_comment", read_table(spark, folder, "sentiment_words"),
                                      keep=["record_locator", "special_service_request"])


def sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.sentiment_summary(sentiment_scores(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.term_frequencies(sentiment_scores(spark, folder), "agent_comment")


def sentiment_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["flights", "bookings"])
    return bundles.sentiment_by_destination(sentiment_scores(spark, folder), t["bookings"], t["flights"])


# Bundles --------------------------------------------------------------------------------------

def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_scores(spark, folder)


def insights_report(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored(spark, folder)
    return bundles.insights_report(scored, TARGET, FACT_NUMERIC, _comments(spark, folder))


def dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored(spark, folder)
    return bundles.dashboard_data(scored, TARGET, FACT_NUMERIC, _comments(spark, folder))


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored(spark, folder)
    return bundles.recommendations(scored, read_table(spark, folder, "flights"), TARGET, FACT_NUMERIC)


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    scored = materialize(i.scored_facts())
    operational = bundles.operational_eda(materialize(i.facts()), scored, i.flights)
    generic = bundles.generic_eda(scored, TARGET, NUMERIC_WITH_TARGET, "fleet_type")
    return operational.unionByName(generic)


# Jobs -----------------------------------------------------------------------------------------

def batch_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.batch_scoring_job(spark, folder, sinks.scratch_path(spark, "batch-scoring"))


def web_analyze_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.web_analyze_job(spark, folder, sinks.scratch_path(spark, "web-analyze"))


def complete_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.complete_analysis_job(spark, folder, sinks.scratch_path(spark, "complete-analysis"))


def export_high_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_high_difficulty(spark, _scored_once(spark, folder), sinks.scratch_path(spark, "high-difficulty"))


def score_flights_incremental(spark: SparkSession, folder: str) -> DataFrame:
    out = sinks.scratch_path(spark, "incremental-scores")
    jobs.score_flights_incremental(spark, folder, out)
    return jobs.read_incremental_scores(spark, out)


def fleet_turn_buffer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fleet_turn_buffer(_inputs(spark, folder).facts())


def route_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_delay_profile(_facts_wide(spark, folder))


def ssr_mix_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["flights", "bookings", "remarks"])
    return reports.ssr_mix_by_destination(t["remarks"], t["bookings"], t["flights"])


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_drift(_scored(spark, folder))


# Rows and patterns behind the profiles ----------------------------------------------------------

def outlier_flights(spark: SparkSession, folder: str) -> DataFrame:
    return profile.flagged_values(_scored(spark, folder), NUMERIC_WITH_TARGET, FLIGHT_KEY)


def column_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_box_stats(_scored(spark, folder), NUMERIC_WITH_TARGET)


def column_histograms(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored(spark, folder)
    ends = F.broadcast(scored.agg(F.min(TARGET).alias("_lo"), F.max(TARGET).alias("_hi")))  # one row
    binned = scored.crossJoin(ends).withColumn("level", equal_width_class(TARGET, F.col("_lo"), F.col("_hi")))
    return profile.column_histograms(binned, NUMERIC_WITH_TARGET, "level", ("Low", "Medium", "High"))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_patterns(_raw(spark, folder))


def bag_scan_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bag_scan_delay(read_table(spark, folder, "bags"))


def full_score_file(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.full_score_file(spark, folder, sinks.scratch_path(spark, "full-scores"))


def country_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_difficulty(_inputs(spark, folder).scored("base"), read_table(spark, folder, "airports"))


def profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    profiles = ("base", "advanced", "full", "batch")
    return reports.profile_comparison(_inputs(spark, folder).classed_by(profiles), profiles)


# Planning ---------------------------------------------------------------------------------------

def gate_demand(spark: SparkSession, folder: str) -> DataFrame:
    return gates.gate_demand(read_table(spark, folder, "flights"))


def response_team_plan(spark: SparkSession, folder: str) -> DataFrame:
    return teams.response_team_plan(read_table(spark, folder, "flights"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns of the flight facts, month against month."""
    facts = flight_facts(spark, folder)
    numeric = [f.name for f in facts.schema if isinstance(f.dataType, (T.IntegralType, T.FractionalType))]
    return drift.monthly_drift(facts, DAY, numeric)


def clean_inputs_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_inputs_job(spark, folder, sinks.scratch_path(spark, "clean-inputs"))


def difficulty_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.difficulty_forecast(_inputs(spark, folder))


def delay_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting levels of each destination's daily mean departure delay."""
    station = "scheduled_arrival_station_code"
    flights = read_table(spark, folder, "flights").withColumn("delay", facts_mod.departure_delay())
    return levels.daily_levels(flights, station, DAY, "delay").withColumnRenamed("mean", "mean_delay")


def booking_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Different bookings per destination over 30 days, from stored daily summaries."""
    path = sinks.scratch_path(spark, "booking-sketches")
    reach.daily_booking_sketches(read_table(spark, folder, "bookings"), read_table(spark, folder, "flights")).write.parquet(path)
    return reach.booking_reach(spark.read.parquet(path)).withColumnRenamed("bookings", "bookings_30d")


def request_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Service requests that come together on one booking."""
    found = combinations.frequent_combinations(read_table(spark, folder, "remarks"), "record_locator", "special_service_request")
    return found.withColumnRenamed("groups", "bookings")


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users from signup to purchase within a day."""
    return funnel.event_funnel(read_table(spark, folder, "events"), ("signup", "view", "click", "purchase"))


def repeated_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that recur across chats."""
    return chats.repeated_turns(read_table(spark, folder, "chats"))


def passage_families(spark: SparkSession, folder: str) -> DataFrame:
    """Families of bulletins written from the same standard texts."""
    return bulletins.template_families(read_table(spark, folder, "bulletins"), sinks.scratch_path(spark, "passage-families"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar other vectors of each."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
