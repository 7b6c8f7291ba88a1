"""Readers for the raw input tables.

Each table is one Parquet (or CSV) dataset under a folder, named after the table. A table that
is absent reads as an empty DataFrame with its declared schema, so downstream plans still build.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.functions.columns import nan_to_null
from turnscope.schemas import SCHEMAS


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, for local paths and any file system URI Spark can reach."""
    if ":" not in path:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def clean_floats(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL on entry, so it counts as missing and never sorts above numbers."""
    exprs = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            exprs.append(nan_to_null(f.name).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from ``folder/name.parquet``; a typed empty table when absent."""
    path = table_path(folder, name)
    if not path_exists(spark, path):
        if name in SCHEMAS:
            return empty_table(spark, name)
        raise FileNotFoundError(path)
    return clean_floats(spark.read.parquet(path))


def load_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Named tables from one folder, as a dict of lazy DataFrames."""
    return {name: read_table(spark, folder, name) for name in names}
