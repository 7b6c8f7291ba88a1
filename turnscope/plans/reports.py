"""Business reports over the fact table and the scored flights.

Each report is one aggregate (or a grouped aggregate and a bounded top-k) over its input, so a
report costs one pass plus at most one small shuffle. Thresholds are arguments whose defaults
are the published ones; each report keeps its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.config import DEFAULT_CONFIG, ScoringConfig
from turnscope.functions.columns import WHITE_SPACE, clean_text, minutes_between, round_half_even
from turnscope.operators.correlation import pearson_or_zero
from turnscope.operators.ordering import quantile_columns
from turnscope.schemas import DAY

SCORE = "difficulty_score"
DEST = "scheduled_arrival_station_code"


def _pct(part, whole):
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def delay_summary(flights: DataFrame) -> DataFrame:
    """Mean departure delay and share of late departures from the raw flight rows.

    A NULL delay is left out of the mean but stays in the share's denominator."""
    d = minutes_between("scheduled_departure_datetime_local", "actual_departure_datetime_local")
    return flights.agg(
        F.avg(d).alias("avg_delay_minutes"),
        _pct(F.count_if(d > 0), F.count(F.lit(1))).alias("pct_late"),
        F.count(F.lit(1)).alias("flights"),
    )


def ground_time_summary(facts: DataFrame) -> DataFrame:
    sg, mt = F.col("scheduled_ground_time_minutes"), F.col("minimum_turn_minutes")
    return facts.agg(
        F.count_if(F.col("ground_pressure") > 0).alias("tight_turns"),
        _pct(F.count_if(F.col("ground_pressure") > 0), F.count(F.lit(1))).alias("pct_tight"),
        F.avg(sg).alias("avg_scheduled_ground"),
        F.avg(mt).alias("avg_minimum_turn"),
        F.avg(sg - mt).alias("avg_buffer"),
    )


def baggage_summary(facts: DataFrame) -> DataFrame:
    return facts.agg(
        F.avg(F.when(F.col("origin_count") > 0, F.col("transfer_to_checked_ratio"))).alias("avg_transfer_ratio"),
        F.count_if(F.col("transfer_count") > 0).alias("flights_with_transfers"),
        F.avg(F.col("transfer_count").cast("double")).alias("avg_transfer_bags"),
        F.avg(F.col("origin_count").cast("double")).alias("avg_origin_bags"),
        F.avg(F.col("total_bags").cast("double")).alias("avg_total_bags"),
    )


def load_summary(scored: DataFrame) -> DataFrame:
    """Load levels, exact quartiles and the load-score correlation; loads above 1 are kept."""
    load = F.col("load_pct")
    head = scored.agg(
        (F.lit(100.0) * F.avg(load)).alias("avg_load_pct"),
        F.count_if(load > 0.85).alias("high_load_flights"),
        F.count_if((load >= 0.70) & (load <= 0.85)).alias("medium_load_flights"),
        pearson_or_zero("load_pct", SCORE).alias("load_score_corr"),
    )
    qs = quantile_columns(scored, "load_pct", [("load_q1", 0.25), ("load_median", 0.5), ("load_q3", 0.75)])
    return head.crossJoin(qs).select(
        "avg_load_pct", "high_load_flights", "medium_load_flights", "load_q1", "load_median", "load_q3",
        "load_score_corr",
    )


def ssr_delay_controlled(facts: DataFrame, quantile: float = 0.75, high_load: float = 0.8,
                         min_gap: float = 2.0) -> DataFrame:
    """Delay of flights with many requests per passenger against the rest, overall and among
    highly loaded flights (a controlled comparison)."""
    t = quantile_columns(facts, "ssr_per_pax", [("threshold", quantile)])
    df = facts.crossJoin(F.broadcast(t))
    high = F.col("ssr_per_pax") > F.col("threshold")
    low = ~F.coalesce(high, F.lit(False))
    loaded = F.col("load_pct") > high_load
    d = F.col("delay_minutes")
    agg = df.agg(
        F.first("threshold").alias("threshold"),
        F.count_if(high).alias("high_ssr_flights"),
        F.avg(F.when(high, d)).alias("avg_delay_high"),
        F.avg(F.when(low, d)).alias("avg_delay_low"),
        F.count_if(loaded & high).alias("high_load_high_ssr"),
        F.count_if(loaded & low).alias("high_load_low_ssr"),
        F.avg(F.when(loaded & high, d)).alias("_hh"),
        F.avg(F.when(loaded & low, d)).alias("_hl"),
        F.avg("ssr_per_pax").alias("avg_ssr_per_pax"),
        pearson_or_zero("ssr_per_pax", "delay_minutes").alias("ssr_delay_corr"),
    )
    gap = F.when((F.col("high_load_high_ssr") > 0) & (F.col("high_load_low_ssr") > 0), F.col("_hh") - F.col("_hl"))
    return agg.select(
        "threshold", "high_ssr_flights", "avg_delay_high", "avg_delay_low",
        (F.col("avg_delay_high") - F.col("avg_delay_low")).alias("raw_gap"),
        "high_load_high_ssr", "high_load_low_ssr", gap.alias("controlled_gap"),
        F.coalesce(gap > min_gap, F.lit(False)).alias("finding"),
        "avg_ssr_per_pax", "ssr_delay_corr",
    )


def destination_difficulty(scored: DataFrame, min_flights: int = 10) -> DataFrame:
    """Per destination with at least ``min_flights`` rows: mean score and its drivers (3 places,
    halves to even), hardest first. Station codes compare exactly."""
    def r3(c: str):
        return round_half_even(F.avg(c), 3)

    return (
        scored.where(F.col(DEST).isNotNull())
        .groupBy(DEST)
        .agg(
            r3(SCORE).alias("avg_difficulty"),
            F.count(F.lit(1)).alias("flight_count"),
            r3("delay_minutes").alias("avg_delay"),
            r3("ground_pressure").alias("avg_ground_pressure"),
            r3("load_pct").alias("avg_load"),
            r3("ssr_per_pax").alias("avg_ssr_per_pax"),
            r3("transfer_to_checked_ratio").alias("avg_transfer_ratio"),
        )
        .where(F.col("flight_count") >= min_flights)
        .orderBy(F.desc("avg_difficulty"), F.asc(DEST))
    )


def difficulty_drivers(scored: DataFrame) -> DataFrame:
    d = scored.where(F.col("difficulty_classification") == "Difficult")
    return d.agg(
        F.count(F.lit(1)).alias("difficult_flights"),
        F.count_if(F.col("delay_minutes") > 30).alias("long_delay"),
        F.count_if(F.col("ground_pressure") > 0).alias("tight_turn"),
        F.count_if(F.col("transfer_to_checked_ratio") > 2).alias("heavy_transfer"),
        F.count_if(F.col("ssr_per_pax") > 0.1).alias("high_ssr"),
    )


def daily_trend(scored: DataFrame) -> DataFrame:
    return (scored.groupBy(DAY)
            .agg(F.avg(SCORE).alias("avg_difficulty"), F.count(F.lit(1)).alias("flights"))
            .orderBy(DAY))


def peak_days(scored: DataFrame, k: int = 3) -> DataFrame:
    trend = daily_trend(scored)
    top = trend.orderBy(F.desc("avg_difficulty"), F.asc(DAY)).limit(k)
    return _positions(top, [F.desc("avg_difficulty"), F.asc(DAY)]).select(
        "position", DAY, "avg_difficulty", "flights")


def _positions(df: DataFrame, order) -> DataFrame:
    """Adds a 1-based position to a small, already limited table."""
    from pyspark.sql import Window
    return df.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def fleet_difficulty(scored: DataFrame, k: int = 5) -> DataFrame:
    return (scored.where(F.col("fleet_type").isNotNull()).groupBy("fleet_type")
            .agg(F.avg(SCORE).alias("avg_difficulty"), F.count(F.lit(1)).alias("flights"))
            .orderBy(F.desc("avg_difficulty"), F.asc("fleet_type")).limit(k))


def priority_tiers(scored: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    s = F.col(SCORE)
    return scored.agg(
        F.count_if(s > cfg.priority_high).alias("high_priority"),
        F.count_if((s >= cfg.priority_medium) & (s <= cfg.priority_high)).alias("medium_priority"),
    )


def route_difficulty(scored: DataFrame, origin: str = "scheduled_departure_station_code",
                     destination: str = DEST, min_flights: int = 5, k: int = 15) -> DataFrame:
    """Routes (origin, destination as written) with at least ``min_flights`` rows, hardest first."""
    return (
        scored.where(F.col(origin).isNotNull() & F.col(destination).isNotNull())
        .groupBy(F.col(origin).alias("origin"), F.col(destination).alias("destination"))
        .agg(F.avg(SCORE).alias("avg_difficulty"), F.count(F.lit(1)).alias("flights"))
        .where(F.col("flights") >= min_flights)
        .orderBy(F.desc("avg_difficulty"), F.asc("origin"), F.asc("destination"))
        .limit(k)
        .select("origin", "destination",
                F.concat_ws(" → ", "origin", "destination").alias("route"),
                "avg_difficulty", "flights")
    )


def kpi_summary(scored: DataFrame) -> DataFrame:
    d = F.col("delay_minutes")
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("flights"),
        F.try_divide(n.cast("double"), F.count_distinct(DAY).cast("double")).alias("flights_per_day"),
        _pct(F.count_if(d <= 0), n).alias("on_time_pct"),
        F.count_if(d > 0).alias("delayed_flights"),
        F.count_if(F.col("difficulty_classification") == "Difficult").alias("difficult_flights"),
        _pct(F.count_if(F.col("difficulty_classification") == "Difficult"), n).alias("difficult_pct"),
        F.avg(d).alias("avg_delay"),
        (F.sum(d) / F.lit(60.0)).alias("total_delay_hours"),
    )


def _bands(df: DataFrame, bands, denominator_all: bool = True) -> DataFrame:
    """Counts per labelled band as rows, all bands present even when empty."""
    n = F.count(F.lit(1))
    aggs = [F.count_if(cond).alias(f"_b{i}") for i, (_, cond) in enumerate(bands)]
    wide = df.agg(n.alias("_n"), *aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("band"), F.col(f"_b{i}").alias("flights"),
                 _pct(F.col(f"_b{i}"), F.col("_n")).alias("share_pct"))
        for i, (name, _) in enumerate(bands)
    ])).alias("_r")
    return wide.select(rows).select("_r.band", "_r.flights", "_r.share_pct")


def delay_bands(facts: DataFrame) -> DataFrame:
    d = F.col("delay_minutes")
    return _bands(facts, [
        ("on_time", d <= 0), ("minor", (d > 0) & (d <= 15)), ("moderate", (d > 15) & (d <= 30)), ("severe", d > 30),
    ])


def ground_bands(facts: DataFrame) -> DataFrame:
    p = F.col("ground_pressure")
    return _bands(facts, [("adequate", p <= -10), ("tight", (p > -10) & (p <= 0)), ("critical", p > 0)])


def class_distribution(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("difficulty_classification").isNotNull())
            .groupBy("difficulty_classification").agg(F.count(F.lit(1)).alias("flights")))


def score_summary(scored: DataFrame, score: str = SCORE) -> DataFrame:
    s = F.col(score)
    head = scored.agg(F.count(s).alias("n"), F.avg(s).alias("mean"), F.stddev_samp(s).alias("std"),
                      F.min(s).alias("min"), F.max(s).alias("max"))
    qs = quantile_columns(scored, score, [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])
    return head.crossJoin(qs).select("n", "mean", "std", "min", "q1", "median", "q3", "max")


QUANTILE_PROBS = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def score_quantiles_approx(scored: DataFrame, score: str = SCORE, probs=QUANTILE_PROBS,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from one mergeable sketch per task (Greenwald-Khanna summaries).

    With ``accuracy`` a, each returned value is an input value whose rank is within n / a of
    the exact one; the default keeps that under 0.01 n with a wide margin. n is exact.
    """
    s = F.col(score)
    row = scored.agg(F.percentile_approx(s, list(probs), accuracy).alias("_q"), F.count(s).alias("n"))
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("_q")[k].alias("value")) for k, p in enumerate(probs)])
    return row.select(F.explode(pairs).alias("_z"), F.col("n").cast("long").alias("n")).select("_z.p", "_z.value", "n")


def high_difficulty_kpis(scored: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    s = F.col(SCORE)
    n = F.count(F.lit(1))
    head = scored.agg(
        F.count_if(s > cfg.high_score).alias("high_flights"),
        _pct(F.count_if(s > cfg.high_score), n).alias("high_pct"),
        F.coalesce(F.avg(F.when(s > cfg.high_score, F.col("delay_minutes"))), F.lit(0.0)).alias("avg_delay_high"),
        F.count_if(F.col("ground_pressure") > 0).alias("tight_turns"),
        _pct(F.count_if(F.col("ground_pressure") > 0), n).alias("tight_pct"),
    )
    top = (destination_difficulty(scored, cfg.min_destination_flights)
           .select(F.col(DEST).alias("top_destination"), F.col("flight_count").alias("top_destination_flights"),
                   "avg_difficulty")
           .orderBy(F.desc("avg_difficulty"), F.asc("top_destination")).limit(1).drop("avg_difficulty"))
    return head.join(top, how="left").select(
        "high_flights", "high_pct", "avg_delay_high", "tight_turns", "tight_pct", "top_destination",
        "top_destination_flights")


def summary_report(scored: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    s = F.col(SCORE)
    head = scored.agg(
        F.count(F.lit(1)).alias("flights"), F.avg(s).alias("avg_score"),
        F.count_if(s > cfg.high_score).alias("high"),
        F.count_if((s >= 0.15) & (s <= cfg.high_score)).alias("medium"),
        F.count_if(s < 0.15).alias("low"),
        F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date"),
    )
    hardest = (scored.where(F.col(DEST).isNotNull()).groupBy(DEST).agg(F.avg(s).alias("_m"))
               .orderBy(F.desc("_m"), F.asc(DEST)).limit(1)
               .select(F.col(DEST).alias("hardest_destination")))
    return head.join(hardest, how="left").select(
        "flights", "avg_score", "high", "medium", "low", "hardest_destination", "first_date", "last_date")


def executive_summary(scored: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline figures and an overall level; completeness counts non-null cells of all columns."""
    s = F.col(SCORE)
    n = F.count(F.lit(1))
    cols = scored.columns
    present = None
    for c in cols:
        term = F.count(F.col(c))
        present = term if present is None else present + term
    agg = scored.agg(
        n.alias("flights"), F.avg(s).alias("avg_score"), F.stddev_samp(s).alias("std_score"),
        F.count_if(F.col("difficulty_classification") == "Difficult").alias("difficult_flights"),
        F.count_if(s > cfg.very_high_score).alias("very_high"),
        _pct(F.count_if(s > cfg.very_high_score), n).alias("very_high_pct"),
        F.avg("delay_minutes").alias("avg_delay"),
        F.try_divide(F.lit(100.0) * present.cast("double"), (n * F.lit(len(cols))).cast("double")).alias(
            "completeness_pct"),
    )
    level = (F.when(F.col("avg_score") > 0.5, F.lit("elevated"))
             .when(F.col("avg_score") > 0.3, F.lit("moderate")).otherwise(F.lit("low")))
    return agg.withColumn("level", level)


def top_flights(scored: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc(SCORE), F.asc("company_id"), F.asc("flight_number"), F.asc(DAY)]
    top = scored.orderBy(*order).limit(k)
    return _positions(top, order).select(
        "position", "company_id", "flight_number", DAY, DEST, SCORE, "difficulty_classification")


def destination_extremes(report: DataFrame, k: int = 10) -> DataFrame:
    """The first and last ``k`` rows of the destination report (hardest and easiest)."""
    cols = [DEST, "avg_difficulty", "flight_count"]
    hard_order = [F.desc("avg_difficulty"), F.asc(DEST)]
    easy_order = [F.asc("avg_difficulty"), F.desc(DEST)]
    hardest = _positions(report.orderBy(*hard_order).limit(k), hard_order).withColumn("end", F.lit("hardest"))
    easiest = _positions(report.orderBy(*easy_order).limit(k), easy_order).withColumn("end", F.lit("easiest"))
    return hardest.select("end", "position", *cols).unionByName(easiest.select("end", "position", *cols))


def operational_insights(spark: SparkSession, scored: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record: the ten hardest destinations in order, the peak days with their means, and the
    number of flights above the high-priority threshold."""
    dest = destination_difficulty(scored, cfg.min_destination_flights)
    hard_order = [F.desc("avg_difficulty"), F.asc(DEST)]
    top10 = _positions(dest.orderBy(*hard_order).limit(10), hard_order)
    dests = top10.agg(F.transform(F.array_sort(F.collect_list(F.struct("position", DEST))),
                                  lambda x: x[DEST]).alias("difficult_destinations"))
    peaks = peak_days(scored).agg(F.map_from_entries(F.collect_list(F.struct(
        F.date_format(DAY, "yyyy-MM-dd"), F.col("avg_difficulty")))).alias("peak_difficulty_days"))
    high = scored.agg(F.count_if(F.col(SCORE) > cfg.priority_high).alias("total_high_difficulty"))
    return (dests.crossJoin(peaks).crossJoin(high)
            .select(F.coalesce("difficult_destinations", F.array().cast("array<string>")).alias("difficult_destinations"),
                    "peak_difficulty_days", "total_high_difficulty"))


def drop_incomplete_flights(flights: DataFrame) -> DataFrame:
    cols = ["company_id", "flight_number", DAY, DEST, "scheduled_departure_datetime_local"]
    return flights.select(*cols).dropna(subset=[DAY, DEST, "scheduled_departure_datetime_local"])


def fleet_turn_buffer(facts: DataFrame) -> DataFrame:
    """Per fleet type (as written; NULL left out): flights, mean scheduled ground and minimum turn
    minutes, mean buffer (ground minus minimum turn, over rows with both), and the share of
    flights scheduled below their minimum turn (ground_pressure > 0), to size turn standards."""
    sg, mt = F.col("scheduled_ground_time_minutes"), F.col("minimum_turn_minutes")
    n = F.count(F.lit(1))
    return (facts.where(F.col("fleet_type").isNotNull()).groupBy("fleet_type")
            .agg(n.alias("flights"), F.avg(sg).alias("avg_scheduled_ground"), F.avg(mt).alias("avg_minimum_turn"),
                 F.avg(sg - mt).alias("avg_buffer"),
                 _pct(F.count_if(F.col("ground_pressure") > 0), n).alias("tight_pct")))


def route_delay_profile(facts: DataFrame, origin: str = "scheduled_departure_station_code",
                        destination: str = DEST) -> DataFrame:
    """Per route (as written; NULL ends left out) and scheduled departure hour: flights, mean
    delay and the exact median and 90th percentile of delay_minutes, to see where schedule
    padding is short."""
    keyed = (facts.where(F.col(origin).isNotNull() & F.col(destination).isNotNull())
             .select(F.col(origin).alias("origin"), F.col(destination).alias("destination"),
                     F.hour("scheduled_departure_datetime_local").alias("departure_hour"), "delay_minutes"))
    keys = ["origin", "destination", "departure_hour"]
    head = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), F.avg("delay_minutes").alias("avg_delay"))
    qs = quantile_columns(keyed, "delay_minutes", [("median_delay", 0.5), ("p90_delay", 0.9)], keys)
    return head.join(qs, keys, "left").select(*keys, "flights", "avg_delay", "median_delay", "p90_delay")


def ssr_mix_by_destination(remarks: DataFrame, bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Share of each service request code among the requests reaching a destination. A request
    reaches each distinct destination of the flights its booking is on (booking key equal to the
    flight key), once per destination. Requests are counted per locator first."""
    key = ["company_id", "flight_number", DAY]
    per_locator = (remarks.where(F.col("record_locator").isNotNull() & F.col("special_service_request").isNotNull())
                   .groupBy("record_locator", "special_service_request").agg(F.count(F.lit(1)).alias("_n")))
    dests = (bookings.where(F.col("record_locator").isNotNull()).select("record_locator", *key).distinct()
             .join(flights.where(F.col(DEST).isNotNull()).select(*key, DEST).distinct(), key)
             .select("record_locator", DEST).distinct())
    counts = (per_locator.join(dests, "record_locator")
              .groupBy(DEST, "special_service_request").agg(F.sum("_n").cast("long").alias("requests")))
    totals = counts.groupBy(DEST).agg(F.sum("requests").alias("_total"))
    return counts.join(totals, DEST).select(
        DEST, "special_service_request", "requests",
        (F.col("requests") / F.col("_total").cast("double")).alias("share"))


def score_drift(scored: DataFrame) -> DataFrame:
    """Per destination (exact code; NULL left out) and departure day: flights, the mean score, and
    its change from the destination's previous day with flights (NULL on its first day), to flag
    destinations whose difficulty is rising. The window runs over the per-day aggregate, one
    partition per destination."""
    from pyspark.sql import Window
    daily = (scored.where(F.col(DEST).isNotNull()).groupBy(DEST, DAY)
             .agg(F.count(F.lit(1)).alias("flights"), F.avg(SCORE).alias("avg_difficulty")))
    w = Window.partitionBy(DEST).orderBy(DAY)
    return daily.withColumn("change", F.col("avg_difficulty") - F.lag("avg_difficulty").over(w))


def bag_scan_delay(bags: DataFrame) -> DataFrame:
    """Whole days from tag issue to departure per cleaned bag type: late-tagged flows show as ``same_day``."""
    lead = F.datediff(DAY, "bag_tag_issue_date")
    dated = F.count(lead)
    return bags.where(F.col("bag_type").isNotNull()).groupBy(clean_text("bag_type").alias("bag_type")).agg(
        F.count(F.lit(1)).alias("bags"), F.count_if(lead.isNull()).alias("undated"), F.count_if(lead < 0).alias("after_flight_day"),
        F.count_if(lead == 0).alias("same_day"), F.count_if(lead == 1).alias("day_before"), F.count_if(lead > 1).alias("earlier"),
        F.avg(lead).alias("mean_lead_days"), F.try_divide(100.0 * F.count_if(lead == 0), dated.cast("double")).alias("same_day_pct"))


def country_difficulty(scored: DataFrame, airports: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Difficulty and delay per pair of countries, and how many flights the fixed list of international codes covers.

    Station codes match airports without regard to case or edge white space. Stations without a country are ``Unknown``.
    """
    def code(c: str) -> Column:
        return F.upper(F.btrim(F.col(c), F.lit(WHITE_SPACE)))

    countries = airports.groupBy(code("airport_iata_code").alias("_code")).agg(F.min("iso_country_code").alias("_country"))
    df = scored
    for end, station in (("origin_country", "scheduled_departure_station_code"), ("destination_country", DEST)):
        df = df.join(countries, code(station) == F.col("_code"), "left").withColumn(end, F.coalesce("_country", F.lit("Unknown")))
        df = df.drop("_code", "_country")
    known = (F.col("origin_country") != "Unknown") & (F.col("destination_country") != "Unknown")
    return df.groupBy("origin_country", "destination_country").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(SCORE).alias("avg_difficulty"), F.avg("delay_minutes").alias("avg_delay"),
        F.count_if(F.col(DEST).isin(*cfg.international_codes)).alias("listed_flights"),
    ).select("origin_country", "destination_country",
             F.when(known, F.col("origin_country") != F.col("destination_country")).alias("international"),
             "flights", "avg_difficulty", "avg_delay", "listed_flights")


CLASSES = ("Difficult", "Medium", "Easy")


def profile_comparison(scored: DataFrame, profiles: Sequence[str]) -> DataFrame:
    """Flights per pair of weight profiles and pair of classes, zeros included, from rows with a column
    ``class_<profile>`` per profile."""
    counts = scored.groupBy(*[f"class_{p}" for p in profiles]).count()
    pairs = [(a, b) for a in sorted(profiles) for b in sorted(profiles) if a < b]
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("profile_a"), F.lit(b).alias("profile_b"), F.col(f"class_{a}").alias("class_a"),
                 F.col(f"class_{b}").alias("class_b")) for a, b in pairs]))
    keys = ["profile_a", "profile_b", "class_a", "class_b"]
    found = counts.select(cells.alias("_c"), "count").groupBy(*[F.col(f"_c.{k}").alias(k) for k in keys]).agg(F.sum("count").alias("flights"))
    grid = scored.sparkSession.createDataFrame([(*pair, x, y) for pair in pairs for x in CLASSES for y in CLASSES], keys)
    return grid.join(found, keys, "left").fillna(0, ["flights"])
