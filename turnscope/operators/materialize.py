"""Lineage cuts for plans that read one intermediate result several times."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_written: list[tuple] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When none is configured and Spark runs in local mode, a fresh folder under the system temp
    directory is created and registered. On a cluster an unset folder is an error, because a
    machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        one_machine = sc.master.split("[")[0] == "local"
        if not configured and not one_machine:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="turnscope-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read it back.

    Later branches of the plan then start from the written files instead of re-running the
    joins that built ``df``; a lost executor re-reads them rather than recomputing, and scans of
    the table still prune columns and push filters. (An eager ``checkpoint()`` would run the
    plan twice, once to count and once to write.) The table is deleted when the program ends.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"turnscope-table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    _written.append((place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place))
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def _delete_written() -> None:
    """Delete the tables that this program wrote, as far as Spark's JVM still runs."""
    while _written:
        files, place = _written.pop()
        try:
            files.delete(place, True)
        except (Py4JError, OSError):
            return
