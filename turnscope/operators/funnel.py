"""How far users get through an ordered series of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_funnel(events: DataFrame, steps: Sequence[str], hours: int = 24, user: str = "user_id", time: str = "ts", kind: str = "event_type") -> DataFrame:
    """Users who reach each of ``steps`` in order, each strictly later than the one before and all within ``hours``.

    Every event carries the latest first step from which its own step can be reached, which is all that later events need to know. So one
    sorted pass over a user's events is enough, without a join per step. Events are dealt by user and span of ``hours``, each also
    to the span before, as a series may cross into the next one. A very active user's events are thus spread over many tasks.
    Rows with a null in any of the three columns are left out, and repeated rows change nothing.
    """
    span = hours * 3600
    place = F.array_position(F.array(*map(F.lit, steps)), F.col(kind)).cast("int")
    rows = events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).select(F.col(user).alias("user"), _micros(events, time).alias("at"), place.alias("step"))
    period = F.floor(F.col("at") / F.lit(span * 1_000_000))
    own = rows.where("step > 0").distinct().select("*", F.explode(F.array(period, period - 1)).alias("period"), period.alias("in"))
    earlier = Window.partitionBy("user", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    reached = own.withColumn("since", F.when((F.col("step") == 1) & (F.col("in") == F.col("period")), F.col("at")))
    for step in range(2, len(steps) + 1):
        before = F.max(F.when(F.col("step") == step - 1, F.col("since"))).over(earlier)
        reached = reached.withColumn("since", F.when(F.col("step") == step, before).otherwise(F.col("since")))
    inside = reached.where(F.col("at") - F.col("since") <= F.lit(span * 1_000_000))
    furthest = inside.groupBy("user").agg(F.max("step").alias("furthest"))
    # One row: how many users get to each step or beyond.
    counts = furthest.agg(*(F.count_if(F.col("furthest") >= k).alias(f"n{k}") for k in range(1, len(steps) + 1)))
    first = F.col("n1").cast("double")
    table = [
        F.struct(
            F.lit(k).alias("step"), F.lit(name).alias("event_type"), F.col(f"n{k}").alias("users"),
            F.try_divide(F.col(f"n{k}") * F.lit(100.0), first).alias("pct_of_first"),
            F.try_divide(F.col(f"n{k}") * F.lit(100.0), F.col(f"n{max(1, k - 1)}").cast("double")).alias("pct_of_previous"),
        )
        for k, name in enumerate(steps, 1)
    ]
    return counts.select(F.inline(F.array(*table)))


def _micros(events: DataFrame, time: str):
    """Microseconds since 1970; a local time is taken as it stands."""
    if events.schema[time].dataType.typeName() == "timestamp":
        return F.unix_micros(time)
    since = F.col(time) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
