"""Operational features per flight: time of day, aircraft, route and complexity scores.

Every feature is a fixed formula of the fact row, written as native column expressions so the
whole block compiles into one generated projection. Optional per-flight inputs (actual block
times, child and stroller counts, basic-economy passengers, hot transfers and late bag tags)
are used when the fact table carries them and count as 0 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope import config as C
from turnscope.config import DEFAULT_CONFIG, ScoringConfig
from turnscope.functions.columns import as_int, flag, lookup, minutes_between
from turnscope.operators.normalize import minmax_global
from turnscope.schemas import FLIGHT_KEY

ADVANCED_COLUMNS = [
    "is_rush_hour", "is_red_eye", "is_weekend", "flight_duration_hours", "haul_type",
    "aircraft_category", "is_express", "is_international", "passenger_complexity_score",
    "baggage_complexity_score", "operational_pressure_score",
]
RISK_COLUMNS = [
    "season", "weather_risk_score", "crew_complexity_score", "gate_pressure_score",
    "fuel_complexity_score",
]
SERVICE_COLUMNS = [
    "boarding_complexity_score", "maintenance_risk_score", "revenue_complexity_score",
    "competitive_pressure_score", "security_complexity_score", "master_complexity_index",
]

OPTIONAL_COUNTS = (
    "unaccompanied_minors", "accompanied_minors", "lap_children", "strollers",
    "basic_economy_passengers", "hot_transfers", "same_day_bag_tags",
)


def _optional(df: DataFrame, name: str, default=0.0) -> Column:
    if name in df.columns:
        return F.coalesce(F.col(name).cast("double"), F.lit(float(default)))
    return F.lit(float(default))


def aircraft_category(fleet_type: str | Column) -> Column:
    """First family whose marker occurs in the upper-cased fleet type; Unknown otherwise."""
    up = F.upper(F.col(fleet_type) if isinstance(fleet_type, str) else fleet_type)
    expr = None
    for family, markers in C.AIRCRAFT_FAMILIES:
        cond = None
        for m in markers:
            c = up.contains(m)
            cond = c if cond is None else cond | c
        cond = flag(cond)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("Unknown"))


def season(day: str | Column) -> Column:
    m = F.month(F.col(day) if isinstance(day, str) else day)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def advanced_features(facts: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds rush/red-eye/weekend flags, haul, aircraft category, express and international flags,
    and the passenger, baggage and operational-pressure scores."""
    ts = F.col("scheduled_departure_datetime_local")
    h = F.hour(ts)
    if "actual_departure_time" in facts.columns and "actual_arrival_time" in facts.columns:
        hours = F.coalesce(minutes_between("actual_departure_time", "actual_arrival_time") / F.lit(60.0), F.lit(0.0))
    else:
        hours = F.lit(0.0)
    dest = F.col("scheduled_arrival_station_code")
    df = facts.withColumns({
        "is_rush_hour": flag(h.isin(*cfg.rush_hours)),
        "is_red_eye": flag((h >= 22) | (h <= 5)),
        "is_weekend": flag(F.dayofweek(ts).isin(1, 7)),
        "flight_duration_hours": hours.cast("double"),
        "aircraft_category": aircraft_category("fleet_type"),
        "is_express": flag(F.substring("flight_number", 1, 1).isin(*C.EXPRESS_PREFIXES)),
        "is_international": flag(dest.isin(*cfg.international_codes)),
    })
    dur = F.col("flight_duration_hours")
    children = _optional(df, "unaccompanied_minors") + _optional(df, "accompanied_minors")
    df = df.withColumns({
        "haul_type": F.when(dur.isNull(), F.lit("Unknown"))
        .when(dur < 3, F.lit("Short"))
        .when(dur < 6, F.lit("Medium"))
        .when(dur < 12, F.lit("Long"))
        .otherwise(F.lit("Ultra-Long")),
        "child_count": children,
        "lap_child_count": _optional(df, "lap_children"),
        "stroller_count": _optional(df, "strollers"),
        "hot_transfer_count": _optional(df, "hot_transfers"),
        "late_bag_tags": _optional(df, "same_day_bag_tags"),
        "basic_economy_count": _optional(df, "basic_economy_passengers"),
        "passenger_complexity_score": (
            F.lit(2.0) * children
            + F.lit(1.5) * _optional(df, "lap_children")
            + F.lit(2.0) * _optional(df, "strollers")
            + F.lit(3.0) * F.col("ssr_count").cast("double")
        ),
        "baggage_complexity_score": (
            F.lit(3.0) * _optional(df, "hot_transfers")
            + F.lit(1.5) * F.col("transfer_count").cast("double")
            + F.lit(2.0) * _optional(df, "same_day_bag_tags")
        ),
    })
    tight = flag(F.col("scheduled_ground_time_minutes") < F.lit(cfg.tight_ground_minutes))
    return df.withColumn(
        "operational_pressure_score",
        (F.lit(2) * as_int(F.col("is_rush_hour")) + as_int(F.col("is_weekend"))
         + F.lit(2) * as_int(F.col("is_international")) + F.lit(3) * as_int(tight)).cast("double"),
    )


def risk_features(df: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds season and the weather, crew, gate and fuel risk scores (needs advanced features)."""
    intl = F.col("is_international")
    hours = F.col("flight_duration_hours")
    big = F.col("aircraft_category").isin("Wide Body", "Large Body")
    h = F.hour("scheduled_departure_datetime_local")
    peak = flag(h.isin(*cfg.peak_gate_hours))
    df = df.withColumn("season", season("scheduled_departure_date_local"))
    weather = (
        lookup("season", C.SEASON_WEATHER_RISK, 1.5)
        * F.when(intl, F.lit(2.0)).otherwise(F.lit(1.0))
        * F.when(flag(F.col("scheduled_arrival_station_code").isin(*C.WEATHER_EXPOSED_CODES)), F.lit(1.5))
        .otherwise(F.lit(1.0))
    )
    df = df.withColumn("weather_risk_score", weather)
    return df.withColumns({
        "crew_complexity_score": (
            F.lit(3.0) * as_int(F.col("is_red_eye")) + F.lit(2.0) * as_int(intl)
            + F.lit(2.0) * as_int(hours > 8) + F.lit(1.5) * as_int(F.col("is_weekend"))
        ),
        "gate_pressure_score": F.when(peak & big, F.lit(3.0)).when(peak, F.lit(2.0))
        .when(big, F.lit(1.5)).otherwise(F.lit(1.0)),
        "fuel_complexity_score": (
            lookup("aircraft_category", C.FUEL_CATEGORY_FACTOR, 1.5)
            * (F.lit(1.0) + F.lit(0.1) * hours)
            * F.col("weather_risk_score")
            * F.lit(0.3)
        ),
    })


def service_features(df: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds boarding, maintenance, revenue, competitive and security scores, and the master
    complexity index min-max scaled over the whole table (needs risk features)."""
    intl = F.col("is_international")
    hours = F.col("flight_duration_hours")
    pax = F.col("passenger_count").cast("double")
    basic = F.col("basic_economy_count")
    df = df.withColumns({
        "boarding_complexity_score": (
            lookup("aircraft_category", C.BOARDING_CATEGORY_FACTOR, C.BOARDING_DEFAULT_FACTOR)
            * (F.lit(1.0) + F.lit(0.1) * F.col("passenger_complexity_score"))
            * F.when(basic > 50, F.lit(1.5)).otherwise(F.lit(1.0))
        ),
        "maintenance_risk_score": (
            F.lit(1.0)
            * F.when(flag(F.col("fleet_type").contains("MD-")), F.lit(2.0)).otherwise(F.lit(1.0))
            * F.when(hours > 6, F.lit(1.5)).otherwise(F.lit(1.0))
            * F.when(intl, F.lit(1.3)).otherwise(F.lit(1.0))
        ),
        "revenue_complexity_score": (
            F.coalesce(F.col("load_pct"), F.lit(0.0))
            * F.when(flag(basic > pax / F.lit(2.0)), F.lit(0.8)).otherwise(F.lit(1.2))
            * F.when(intl, F.lit(2.0)).otherwise(F.lit(1.0))
        ),
        "competitive_pressure_score": lookup(
            "scheduled_arrival_station_code", C.COMPETITIVE_PRESSURE, 1.0
        ).cast("double"),
        "security_complexity_score": (
            F.lit(1.0)
            * F.when(intl, F.lit(3.0)).otherwise(F.lit(1.0))
            * F.when(F.col("ssr_count") > 5, F.lit(1.5)).otherwise(F.lit(1.0))
            * F.when(F.col("child_count") > 3, F.lit(1.3)).otherwise(F.lit(1.0))
        ),
    })
    raw = None
    for name, w in C.MASTER_INDEX_WEIGHTS:
        term = F.lit(w) * F.col(name)
        raw = term if raw is None else raw + term
    df = df.withColumn("master_complexity_raw", raw)
    return minmax_global(df, ["master_complexity_raw"], suffix="").withColumnRenamed(
        "master_complexity_raw", "master_complexity_index"
    )


def all_features(facts: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return service_features(risk_features(advanced_features(facts, cfg), cfg), cfg)


def feature_view(df: DataFrame, columns) -> DataFrame:
    return df.select(*FLIGHT_KEY, *columns)
