"""Flight scores kept current while flights, bookings, remarks and bags arrive as streams.

The four streams are read as one tagged stream, so a single query sees every arrival in order
and no two rescorings of a day race. Each micro-batch

1. appends its rows of each table to that table's state folder under ``batch_id=<id>``,
   replacing the folder if the batch is replayed after a restart (no row counted twice).
   Flights, bookings and bags are sorted by day within each file, so that reading some days skips the
   pages of the others; remarks are stored as request counts per booking;
2. finds the days it touches: the days of its flights, bookings and bags rows, and the days of
   the bookings that its remarks' locators belong to;
3. rescores those days with the base profile, reading only their part of the state, and writes
   them to its own ``batch_id`` folder of the score log.

The current scores are, for every day, the rows of the latest batch that scored it, so a late
or repeated row replaces its day's earlier version entirely.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnscope.plans.facts import request_counts
from turnscope.plans.inputs import FlightInputs
from turnscope.plans.jobs import SCORE_VIEW, score_days
from turnscope.schemas import DAY, SCHEMAS, USED_INPUTS
from turnscope.sources.tables import path_exists

TAG = "_table"
REQUEST_COUNTS = "record_locator string, requests long"


def _state_path(state: str, table: str) -> str:
    return os.path.join(state, table)


def _read_state(spark: SparkSession, state: str, table: str) -> DataFrame:
    path = _state_path(state, table)
    schema = REQUEST_COUNTS if table == "remarks" else SCHEMAS[table]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _process(state: str, log: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            present = {r[0] for r in batch.select(TAG).distinct().collect()}
            for table in USED_INPUTS:
                if table not in present:
                    continue
                rows = batch.where(F.col(TAG) == table).select(*SCHEMAS[table].fieldNames())
                part = os.path.join(_state_path(state, table), f"batch_id={batch_id}")
                if table == "remarks":
                    request_counts(rows).write.mode("overwrite").parquet(part)
                else:
                    rows.sortWithinPartitions(DAY).write.mode("overwrite").parquet(part)
            tables = {t: _read_state(spark, state, t) for t in USED_INPUTS}
            keyed_days = batch.where(F.col(TAG).isin("flights", "bookings", "bags")).select(DAY)
            locators = batch.where(F.col(TAG) == "remarks").select("record_locator").distinct()
            remark_days = tables["bookings"].join(locators, "record_locator", "left_semi").select(DAY)
            days = sorted(r[0] for r in keyed_days.unionByName(remark_days).distinct().collect() if r[0] is not None)
            if not days:
                return
            inputs = FlightInputs(tables["flights"], tables["bookings"], tables["remarks"], tables["bags"])
            scores = score_days(inputs, days)
            scores.write.mode("overwrite").parquet(os.path.join(log, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return run


def tagged_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The four input streams as one stream, each row tagged with its table."""
    out = None
    for table in USED_INPUTS:
        reader = spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        part = reader.parquet(sources[table]).withColumn(TAG, F.lit(table))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def start_score_stream(spark: SparkSession, sources: dict[str, str], output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the scoring stream over the Parquet folders in ``sources`` (one per input table);
    it processes what has arrived and stops. Restarting with the same ``checkpoint`` resumes."""
    stream = tagged_stream(spark, sources, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(_process(os.path.join(output, "state"), os.path.join(output, "log")))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_scores(spark: SparkSession, output: str) -> DataFrame:
    """For every day, the rows of the latest batch that scored it."""
    log = spark.read.parquet(os.path.join(output, "log"))
    latest = log.groupBy(DAY).agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, [DAY, "batch_id"], "left_semi").select(*SCORE_VIEW)
