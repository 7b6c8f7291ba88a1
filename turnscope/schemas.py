"""Declared schemas of the raw inputs and the columns each one must carry."""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT_KEY = ("company_id", "flight_number", "scheduled_departure_date_local")
DAY = "scheduled_departure_date_local"

_S, _D, _TS, _L, _F = T.StringType(), T.DateType(), T.TimestampNTZType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "flights": _schema(
        ("company_id", _S),
        ("flight_number", _S),
        ("scheduled_departure_date_local", _D),
        ("scheduled_departure_station_code", _S),
        ("scheduled_arrival_station_code", _S),
        ("scheduled_departure_datetime_local", _TS),
        ("scheduled_arrival_datetime_local", _TS),
        ("actual_departure_datetime_local", _TS),
        ("actual_arrival_datetime_local", _TS),
        ("total_seats", _L),
        ("fleet_type", _S),
        ("carrier", _S),
        ("scheduled_ground_time_minutes", _F),
        ("actual_ground_time_minutes", _F),
        ("minimum_turn_minutes", _F),
    ),
    "bookings": _schema(
        ("company_id", _S),
        ("flight_number", _S),
        ("scheduled_departure_date_local", _D),
        ("record_locator", _S),
        ("pnr_creation_date", _D),
        ("total_pax", _L),
    ),
    "remarks": _schema(
        ("record_locator", _S),
        ("pnr_creation_date", _D),
        ("flight_number", _S),
        ("special_service_request", _S),
        ("agent_comment", _S),
    ),
    "bags": _schema(
        ("company_id", _S),
        ("flight_number", _S),
        ("scheduled_departure_date_local", _D),
        ("bag_tag_unique_number", _L),
        ("bag_tag_issue_date", _D),
        ("bag_type", _S),
    ),
    "airports": _schema(("airport_iata_code", _S), ("iso_country_code", _S)),
    "sentiment_words": _schema(("word", _S), ("polarity", _F), ("subjectivity", _F)),
}

# Columns the scorer reads; a used input that lacks one is reported by validation.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "flights": FLIGHT_KEY + (
        "scheduled_departure_station_code",
        "scheduled_arrival_station_code",
        "scheduled_departure_datetime_local",
        "scheduled_arrival_datetime_local",
        "actual_departure_datetime_local",
        "actual_arrival_datetime_local",
        "total_seats",
        "fleet_type",
        "scheduled_ground_time_minutes",
        "minimum_turn_minutes",
    ),
    "bookings": FLIGHT_KEY + ("record_locator", "total_pax"),
    "remarks": ("record_locator", "special_service_request"),
    "bags": FLIGHT_KEY + ("bag_type",),
}

USED_INPUTS = ("flights", "bookings", "remarks", "bags")
RAW_INPUTS = ("flights", "bookings", "remarks", "bags", "airports")
