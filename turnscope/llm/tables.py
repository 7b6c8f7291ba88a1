"""Reading the corpus tables and small model files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_binary(spark: SparkSession, path: str) -> bytes:
    """A small file's bytes, from the local disk or from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])
