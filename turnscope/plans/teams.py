"""Rapid response teams for flights whose aircraft stand too briefly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnscope.operators.materialize import materialize
from turnscope.plans.gates import LEAVES, STATION, ground_seconds
from turnscope.schemas import DAY, FLIGHT_KEY

GROUND, TURN = "scheduled_ground_time_minutes", "minimum_turn_minutes"
#: A turn that is short by more minutes than this needs a team.
SHORT_BY = 10


def short_turns(flights: DataFrame, short_by: float = SHORT_BY) -> DataFrame:
    """Flights that need a team, once each, and the time in which it is busy with them.

    The team comes when the aircraft does and stays until it leaves. Repeated rows, and rows that differ only in actual times, are one flight.
    """
    seconds = ground_seconds(GROUND)
    needy = flights.where((F.abs(TURN) < float("inf")) & (F.col(TURN) - F.col(GROUND) > short_by) & (seconds > 0))
    return needy.select(*FLIGHT_KEY, STATION, LEAVES, GROUND, TURN).distinct().select(
        *FLIGHT_KEY, STATION, GROUND, TURN,
        (F.col(LEAVES) - F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).alias("busy_from"), F.col(LEAVES).alias("busy_until"),
    )


def response_team_plan(flights: DataFrame, short_by: float = SHORT_BY) -> DataFrame:
    """A team for every flight that needs one, with as few teams per station and day as possible.

    If at most ``peak`` flights need a team at once, the first ``peak`` flights of the day get new teams, and each later one gets the team that
    became free first of those not yet sent on. So the n-th arrival follows the (n - peak)-th departure, which is over by then: otherwise more than
    ``peak`` flights would need a team. That pairs flights by their numbers alone. The first flight of each chain gives the team its number;
    chains are followed in steps of doubling length.
    """
    needy = short_turns(flights, short_by).withColumn("place", F.struct(STATION, DAY))
    whole = Window.partitionBy("place")
    ties = [*FLIGHT_KEY, GROUND, TURN]
    numbered = materialize(needy.withColumns({
        "arrival": F.row_number().over(whole.orderBy("busy_from", "busy_until", *ties)),
        "departure": F.row_number().over(whole.orderBy("busy_until", "busy_from", *ties)),
    }))

    changes = numbered.select("place", F.explode(F.array(
        F.struct(F.col("busy_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("busy_until").alias("at"), F.lit(-1).alias("change")),
    )).alias("c")).groupBy("place", "c.at").agg(F.sum("c.change").alias("change"))
    peaks = changes.withColumn("busy", F.sum("change").over(whole.orderBy("at"))).groupBy("place").agg(F.max("busy").alias("peak"))

    known = numbered.join(peaks, "place")
    freed = known.select("place", (F.col("departure") + F.col("peak")).alias("arrival"), F.col("arrival").alias("before"))
    chains = materialize(known.join(freed, ["place", "arrival"], "left").withColumn("first", F.coalesce("before", "arrival")).drop("before"))
    while not chains.where("first > peak").isEmpty():
        earlier = chains.select("place", F.col("arrival").alias("first"), F.col("first").alias("before"))
        chains = materialize(chains.join(earlier, ["place", "first"]).withColumn("first", F.col("before")).drop("before"))
    return chains.select(*FLIGHT_KEY, STATION, "busy_from", "busy_until", F.col("first").cast("int").alias("team"))
