"""Per-flight roll-ups and the flight fact table.

Bookings, service requests and bags are aggregated to one row per key *before* they meet the
flight table, so each join sees at most one row per flight and a key that holds a large share
of the bag scans is collapsed by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.functions.columns import clean_text, minutes_between, safe_div
from turnscope.schemas import DAY, FLIGHT_KEY

K = list(FLIGHT_KEY)

FACT_COLUMNS = [
    "company_id", "flight_number", DAY, "scheduled_arrival_station_code", "fleet_type",
    "passenger_count", "ssr_count", "transfer_count", "origin_count", "total_bags",
    "load_pct", "transfer_to_checked_ratio", "ground_pressure", "delay_minutes",
    "late_departure", "ssr_per_pax",
]

TRANSFER_TYPES = ("transfer", "hot transfer")
ORIGIN_TYPES = ("origin", "checked")


def _keyed(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def normalize_keys(df: DataFrame) -> DataFrame:
    """Give the flight-key columns one type across tables: carrier and flight number as text
    (leading zeros kept), the day as DATE. Other columns are unchanged."""
    types = {"company_id": "string", "flight_number": "string", DAY: "date", "record_locator": "string"}
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def conform_columns(df: DataFrame, keep, defaults: dict | None = None) -> DataFrame:
    """Keep the listed columns that exist, in order, and add each absent column of ``defaults``
    with its default value."""
    cols = [c for c in keep if c in df.columns]
    extra = {c: F.lit(v) for c, v in (defaults or {}).items() if c not in df.columns}
    return df.select(*cols).withColumns(extra) if extra else df.select(*cols)


def passengers_per_flight(bookings: DataFrame) -> DataFrame:
    """Booked passengers per flight key; repeated bookings all count, NULL pax is skipped."""
    return _keyed(bookings, K).groupBy(*K).agg(
        F.coalesce(F.sum("total_pax"), F.lit(0)).cast("long").alias("passenger_count")
    )


def booking_flight_bridge(bookings: DataFrame) -> DataFrame:
    """Distinct (record_locator, flight_number, day) of bookings; the carrier plays no part."""
    cols = ["record_locator", "flight_number", DAY]
    return _keyed(bookings, cols).select(*cols).distinct()


def request_counts(remarks: DataFrame) -> DataFrame:
    """Service requests per booking: ``record_locator``, ``requests``."""
    located = remarks.where(F.col("record_locator").isNotNull())
    return located.groupBy("record_locator").agg(F.count("special_service_request").alias("requests"))


def ssr_per_flight(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Service requests per (flight_number, day), reached through each remark's booking.

    ``remarks`` may also be counts that :func:`request_counts` has made of them, in one or several parts.
    The join carries one row per locator; a request then counts once on every flight its
    booking is on. The remark's own flight number is not used. Groups reached only by NULL requests appear with 0.
    """
    counts = remarks if "requests" in remarks.columns else request_counts(remarks)
    per_locator = counts.groupBy("record_locator").agg(F.sum("requests").alias("_requests"))
    return (
        booking_flight_bridge(bookings)
        .join(per_locator, "record_locator", "inner")
        .groupBy("flight_number", DAY)
        .agg(F.sum("_requests").cast("long").alias("ssr_count"))
    )


def bag_counts(bags: DataFrame) -> DataFrame:
    """Transfer, origin and total bag counts per flight key from trimmed, lower-cased types."""
    t = clean_text("bag_type")
    return _keyed(bags, K).groupBy(*K).agg(
        F.count_if(t.isin(*TRANSFER_TYPES)).cast("long").alias("transfer_count"),
        F.count_if(t.isin(*ORIGIN_TYPES)).cast("long").alias("origin_count"),
        F.count("bag_type").cast("long").alias("total_bags"),
    )


def bag_type_pivot(bags: DataFrame) -> DataFrame:
    """One zero-filled count column per raw bag type value (exact text) per flight key.

    The type values become column names, so they are read first. Names are unique without regard to case: of
    ``Transfer`` and ``TRANSFER``, the second in byte order is called ``Transfer_2``. NULL types are not counted.
    """
    rows = bags.where(F.col("bag_type").isNotNull()).select("bag_type").distinct().orderBy(F.col("bag_type").cast("binary")).collect()
    names: dict[str, str] = {}
    taken = {key.lower() for key in K}
    for value in (row[0] for row in rows):
        name, copy = value or "blank", 1
        while name.lower() in taken:
            copy += 1
            name = f"{value or 'blank'}_{copy}"
        taken.add(name.lower())
        names[value] = name
    aggs = [F.count_if(F.col("bag_type") == F.lit(value)).cast("long").alias(name) for value, name in names.items()]
    grouped = _keyed(bags, K)
    return grouped.groupBy(*K).agg(*aggs) if aggs else grouped.select(*K).distinct()


def departure_delay() -> Column:
    """Fractional minutes from the scheduled to the actual departure; NULL counts as on time."""
    return F.coalesce(minutes_between("scheduled_departure_datetime_local", "actual_departure_datetime_local"), F.lit(0.0))


def build_facts(flights: DataFrame, bookings: DataFrame, remarks: DataFrame, bags: DataFrame) -> DataFrame:
    """Every flights row (repeats kept) with its roll-ups and the per-flight measures.

    The result keeps all flight columns, adds the counts (missing counts are 0), and derives:
    load_pct (NULL seats taken as 1, zero seats give NULL), transfer_to_checked_ratio (the
    transfer count itself when there are no origin bags), ground_pressure (minimum turn minus
    scheduled ground minutes), delay_minutes (fractional, NULL as 0), late_departure and
    ssr_per_pax (0 without passengers).
    """
    pax = passengers_per_flight(bookings)
    bag = bag_counts(bags)
    ssr = ssr_per_flight(bookings, remarks)
    joined = (
        flights.join(pax, K, "left")
        .join(bag, K, "left")
        .join(ssr, ["flight_number", DAY], "left")
    )
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
              for c in ("passenger_count", "ssr_count", "transfer_count", "origin_count", "total_bags")}
    facts = joined.withColumns(counts)
    facts = facts.withColumns({
        "load_pct": safe_div("passenger_count", F.coalesce(F.col("total_seats"), F.lit(1))),
        "transfer_to_checked_ratio": F.coalesce(
            safe_div("transfer_count", "origin_count"), F.col("transfer_count").cast("double")
        ),
        "ground_pressure": (F.col("minimum_turn_minutes") - F.col("scheduled_ground_time_minutes")).cast("double"),
        "delay_minutes": departure_delay(),
    })
    return facts.withColumns({
        "late_departure": (F.col("delay_minutes") > 0).cast("int"),
        "ssr_per_pax": F.coalesce(safe_div("ssr_count", "passenger_count"), F.lit(0.0)),
    })


def flight_facts(flights: DataFrame, bookings: DataFrame, remarks: DataFrame, bags: DataFrame) -> DataFrame:
    """The fact table in its published column set."""
    return build_facts(flights, bookings, remarks, bags).select(*FACT_COLUMNS)
