"""Different bookings per destination over any range of days, from one small summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.schemas import DAY, FLIGHT_KEY

STATION = "scheduled_arrival_station_code"
#: Each summary has 2**13 registers: the standard error is about 1.2 %, and it takes at most some 8 KB.
REGISTERS = 13


def daily_booking_sketches(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """``sketch`` of the different booking codes per destination and day with flights; NULL without bookings."""
    to = flights.select(*FLIGHT_KEY, STATION).distinct()
    located = bookings.where(F.col("record_locator").isNotNull()).select(*FLIGHT_KEY, "record_locator")
    sketches = to.join(located, list(FLIGHT_KEY)).groupBy(STATION, DAY).agg(F.hll_sketch_agg("record_locator", REGISTERS).alias("sketch"))
    return flights.select(STATION, DAY).distinct().join(sketches, [STATION, DAY], "left")


def booking_reach(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimated number of different bookings of each destination on a day or the ``days`` - 1 before it, per day with flights.

    Only the daily summaries are read. Each is passed on to the days whose range it lies in, and summaries merge without counting a booking twice.
    """
    sent = sketches.where("sketch is not null").select(STATION, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("on"), DAY, "sketch")
    ranges = sent.select(STATION, F.date_add(DAY, F.col("on")).alias(DAY), "sketch")
    merged = sketches.select(STATION, DAY).join(ranges, [STATION, DAY], "left").groupBy(STATION, DAY).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(STATION, F.col(DAY).alias("day"), F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("bookings"))
