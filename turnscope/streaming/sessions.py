"""Sessions of users kept current while their events stream in, however late.

Events delivered again are dropped by the stream's own state. What is new in a micro-batch is first joined to sessions per user and
day, then with the stored sessions of the users it concerns, so old events are never read again. A late event that closes the gap between
two sessions thereby joins them. Each batch writes all sessions of its users to a ``batch_id`` folder, which is replaced if
the batch is repeated after a restart. A user's current sessions are those of the latest batch with the user.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnscope.sources.tables import path_exists

EVENT = "event_id long, ts timestamp_ntz, user_id long"
SESSIONS = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long"
GAP_MINUTES = 30


def join_spans(spans: DataFrame, by: Sequence[str], minutes: int = GAP_MINUTES) -> DataFrame:
    """Join spans (``session_start``, ``session_end``, ``events``) that are at most ``minutes`` apart within ``by``."""
    order = Window.partitionBy(*by).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") > reached + F.make_dt_interval(mins=F.lit(minutes)), F.lit(True))
    numbered = spans.withColumn("_new", new.cast("int")).withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("_session")


def sessions_of(events: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of distinct ``events`` (``user_id``, ``ts``). Each day's are made first, so no task sorts all events of a busy user."""
    spans = events.select("user_id", F.to_date("ts").alias("_day"), F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("events"))
    return join_spans(join_spans(spans, ["user_id", "_day"], minutes), ["user_id"], minutes)


def _latest(log: DataFrame) -> DataFrame:
    """Every user's sessions as the last batch with the user left them."""
    # Users grow with the stream, so neither they nor their batches are ever broadcast, however few they are.
    last = log.groupBy("user_id").agg(F.max("batch_id").alias("batch_id")).hint("merge")
    return log.join(last, ["user_id", "batch_id"], "left_semi").select("user_id", "session_start", "session_end", "events")


def _update(spark_log: str, minutes: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = sessions_of(batch, minutes).select("user_id", "session_start", "session_end", "events")
        if path_exists(spark, spark_log):
            before = spark.read.schema(f"{SESSIONS}, batch_id long").parquet(spark_log).where(F.col("batch_id") < batch_id)
            known = _latest(before.join(fresh.select("user_id").distinct().hint("merge"), "user_id", "left_semi"))
            fresh = join_spans(fresh.union(known), ["user_id"], minutes)
        fresh.write.mode("overwrite").parquet(os.path.join(spark_log, f"batch_id={batch_id}"))
    return run


def start_session_stream(spark: SparkSession, source: str, output: str, checkpoint: str, minutes: int = GAP_MINUTES,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``source``; it processes what is there and stops.

    Restarting with the same ``checkpoint`` resumes. Rows without a user or time are left out."""
    reader = spark.readStream.schema(EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source).where("user_id is not null and ts is not null").dropDuplicates(["user_id", "event_id", "ts"])
    return (events.writeStream.foreachBatch(_update(os.path.join(output, "log"), minutes))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions as of the last finished batch."""
    return _latest(spark.read.schema(f"{SESSIONS}, batch_id long").parquet(os.path.join(output, "log")))
