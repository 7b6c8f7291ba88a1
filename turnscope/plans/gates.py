"""Gates in use at a station, from the time aircraft are planned to stand there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscope.schemas import FLIGHT_KEY

STATION, LEAVES = "scheduled_departure_station_code", "scheduled_departure_datetime_local"
DAY_MICROS = 86_400_000_000
#: Longer stays are taken for this long (minutes), so that no time goes out of range.
LONGEST = 1e10


def local_micros(time: str) -> Column:
    """Microseconds of a local time since 1970, whatever the session's time zone."""
    since = F.col(time) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def ground_seconds(minutes: str) -> Column:
    """Minutes on the ground in whole seconds; null unless finite and above 0."""
    known = F.col(minutes)
    return F.when((known > 0) & (known < float("inf")), F.round(F.least(known, F.lit(LONGEST)) * 60).cast("long"))


def gate_demand(flights: DataFrame) -> DataFrame:
    """Most aircraft on the ground at once per station and day with departures, and when that many first stand there.

    Aircraft arrive and leave as changes of +1 and -1. Changes of one instant are added up first, so a day has a bounded number of them.
    Each day starts with the sum of all days before it, which carries aircraft over midnight without comparing flights with days.
    Repeated rows, and rows that differ only in actual times, are one flight.
    """
    planned = flights.where(F.col(LEAVES).isNotNull()).select(*FLIGHT_KEY, STATION, local_micros(LEAVES).alias("leaves"), "scheduled_ground_time_minutes").distinct()
    day = F.floor(F.col("at") / F.lit(DAY_MICROS)).alias("day")
    place = F.struct(STATION, "day").alias("place")

    days = planned.withColumn("at", F.col("leaves")).groupBy(STATION, day).agg(F.count(F.lit(1)).alias("departures"))
    stays = planned.withColumn("seconds", ground_seconds("scheduled_ground_time_minutes")).where("seconds > 0")
    changes = stays.select(STATION, F.explode(F.array(
        F.struct((F.col("leaves") - F.col("seconds") * 1_000_000).alias("at"), F.lit(1).alias("change")), F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("change")),
    )).alias("c")).select(STATION, "c.at", "c.change")
    # Midnight is an instant of every reported day: aircraft that came earlier stand there from then on.
    midnights = days.select(STATION, F.col("day") * DAY_MICROS, F.lit(0))
    moments = changes.union(midnights).groupBy(STATION, "at").agg(F.sum("change").alias("change")).withColumn("day", day)

    before = Window.partitionBy(STATION).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = moments.groupBy(STATION, "day").agg(F.sum("change").alias("net"))
    opening = opening.select(place, F.coalesce(F.sum("net").over(before), F.lit(0)).alias("opening"))
    so_far = F.sum("change").over(Window.partitionBy(STATION, "day").orderBy("at"))
    standing = moments.select(place, "at", so_far.alias("so_far")).join(opening, "place")
    peaks = standing.groupBy("place").agg(F.max(F.struct((F.col("opening") + F.col("so_far")).alias("aircraft"), (-F.col("at")).alias("earliest"))).alias("top"))

    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("place.day").cast("int"))
    seconds = F.pmod(-F.col("top.earliest"), F.lit(DAY_MICROS)).cast("decimal(18,6)") / 1_000_000
    start = date.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return days.select(place, "departures").join(peaks, "place").select(
        f"place.{STATION}", date.alias("day"), "departures", F.col("top.aircraft").alias("peak"),
        F.when(F.col("top.aircraft") > 0, start).alias("peak_start"),
    )
