"""Per-flight bag counts kept current while bag scans stream in.

The aggregation is a stateful streaming ``groupBy`` with no watermark, because a scan for an old
flight may arrive at any time; its state holds one small row per flight key. Each micro-batch
writes the keys it changed, with their full current counts, to its own ``batch_id`` folder of an
append-only log, replacing that folder if the batch is replayed after a restart. The current
table is the latest logged row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnscope.plans.facts import bag_counts
from turnscope.schemas import FLIGHT_KEY, SCHEMAS

K = list(FLIGHT_KEY)


def _log_batch(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}")))
    return write


def start_bag_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``source``; it processes what is
    there and stops (available-now trigger). Restarting with the same ``checkpoint`` resumes."""
    reader = spark.readStream.schema(SCHEMAS["bags"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = bag_counts(reader.parquet(source))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(_log_batch(os.path.join(output, "log")))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_bag_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest logged counts of every key."""
    log = spark.read.parquet(os.path.join(output, "log"))
    latest = log.groupBy(*K).agg(F.max_by(F.struct("transfer_count", "origin_count", "total_bags"),
                                          F.col("batch_id")).alias("_c"))
    return latest.select(*K, "_c.transfer_count", "_c.origin_count", "_c.total_bags")
