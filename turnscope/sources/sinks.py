"""Writers for scored tables and reports: headed CSV, JSON records and numbered text lines."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.functions.columns import round_half_even
from turnscope.operators.materialize import checkpoint_dir

# Columns of the written score file, in order.
SCORE_FILE_COLUMNS = (
    "company_id", "flight_number", "scheduled_departure_date_local",
    "scheduled_departure_station_code", "scheduled_arrival_station_code",
    "total_seats", "fleet_type", "aircraft_category", "haul_type",
    "is_international", "is_express", "passenger_count", "load_pct",
    "child_count", "lap_child_count", "stroller_count", "basic_economy_count",
    "transfer_count", "origin_count", "transfer_to_checked_ratio",
    "hot_transfer_count", "late_bag_tags", "ssr_count", "ssr_per_pax",
    "scheduled_ground_time_minutes", "minimum_turn_minutes", "ground_pressure",
    "delay_minutes", "late_departure", "scheduled_departure_hour",
    "flight_duration_hours", "is_rush_hour_departure", "is_red_eye",
    "is_weekend", "season", "weather_risk_score", "crew_complexity_score",
    "gate_pressure_score", "fuel_complexity_score", "boarding_complexity_score",
    "maintenance_risk_score", "revenue_complexity_score",
    "competitive_pressure_score", "security_complexity_score",
    "passenger_complexity_score", "baggage_complexity_score",
    "operational_pressure_score", "master_complexity_index",
    "difficulty_score", "rank_within_day", "difficulty_classification",
)

# Columns of the ranked export of the interactive analysis, in order.
RANKED_EXPORT_COLUMNS = (
    "company_id", "flight_number", "scheduled_departure_date_local",
    "scheduled_departure_station_code", "scheduled_arrival_station_code",
    "passenger_count", "load_pct", "delay_minutes", "ground_pressure",
    "transfer_to_checked_ratio", "ssr_per_pax",
    "passenger_complexity_score", "baggage_complexity_score",
    "operational_pressure_score", "master_complexity_index",
    "difficulty_score", "daily_rank", "difficulty_classification",
)

# Text comes back as it was: edge spaces stay, quotes are doubled, and an empty text is written as two quotes
# while a NULL leaves the field empty.
CSV_OPTIONS = {
    "header": True, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# What an empty field is taken for while reading, so that it differs from an empty text.
CSV_NULL = "\x00"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder, unique to this call."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def write_csv(df: DataFrame, path: str) -> str:
    """Headed CSV; every task writes its own part."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def write_one_csv(df: DataFrame, path: str) -> str:
    """Headed CSV in one part file, in the order of ``df``.

    Rows are scanned, filtered and sorted by many tasks, whose parts are kept in the checkpoint folder. The last
    task only joins them.
    """
    checkpoint_dir(df.sparkSession)
    return write_csv(df.checkpoint().coalesce(1), path)


def read_csv_back(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).option("multiLine", True).option("nullValue", CSV_NULL).schema(schema).csv(path)


def write_json(df: DataFrame, path: str) -> str:
    """JSON lines with typed values (numbers stay numbers, maps and arrays stay nested)."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def write_text_lines(df: DataFrame, text_col: str, path: str, order_cols=()) -> str:
    """Numbered text lines ``1. ...`` in the given order, one part file."""
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(0)).orderBy(*order_cols) if order_cols else Window.partitionBy(F.lit(0)).orderBy(text_col)
    lines = df.select(F.format_string("%d. %s", F.row_number().over(w), F.col(text_col)).alias("value"))
    lines.coalesce(1).write.mode("errorifexists").text(path)
    return path


def score_file(scored: DataFrame) -> DataFrame:
    """The 51 columns of the score file from flights scored with all features. Seats that are NULL show 1."""
    count = {c: F.col(c).cast("long") for c in ("child_count", "lap_child_count", "stroller_count", "basic_economy_count",
                                                "hot_transfer_count", "late_bag_tags")}
    return scored.withColumns({
        **count,
        "total_seats": F.coalesce("total_seats", F.lit(1)),
        "scheduled_departure_hour": F.hour("scheduled_departure_datetime_local"),
        "is_rush_hour_departure": F.col("is_rush_hour"),
        "rank_within_day": F.col("daily_rank"),
    }).select(*SCORE_FILE_COLUMNS)


def export_scores(scored: DataFrame, path: str, places: int = 4) -> str:
    """Write the score file, the score rounded (halves to even)."""
    return write_csv(score_file(scored).withColumn("difficulty_score", round_half_even("difficulty_score", places)), path)


def export_ranked(scored: DataFrame, path: str, key=("company_id", "flight_number", "scheduled_departure_date_local")) -> str:
    """The ranked table: listed columns that exist, highest score first, ties by key, one file."""
    cols = [c for c in RANKED_EXPORT_COLUMNS if c in scored.columns]
    return write_one_csv(scored.select(*cols).orderBy(F.desc("difficulty_score"), *[F.asc(k) for k in key]), path)
