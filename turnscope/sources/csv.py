"""Typed reading of headed CSV files.

Cells are read as text and converted by column *name* with ``try_cast``, never by position:
timestamps with or without a trailing ``Z`` read as the same wall-clock time, unparsable values
become NULL, text columns such as flight numbers keep leading zeros, and a column the file lacks
is NULL. An absent file reads as an empty table with the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnscope.schemas import RAW_INPUTS, SCHEMAS
from turnscope.sources.sinks import CSV_NULL
from turnscope.sources.tables import clean_floats, empty_table, path_exists


# Tables with free text, in which people may have typed line breaks.
FREE_TEXT = ("remarks",)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with inferred types (for exploration; jobs use :func:`csv_scan_typed`)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def _typed(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.regexp_replace(F.trim(c), r"(?i)z$", "")
        return text.try_cast(dtype)
    return F.trim(c).try_cast(dtype)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, null_tokens: tuple[str, ...] = (),
                   multi_line: bool = False) -> DataFrame:
    """A headed CSV converted to ``schema`` by column name. With ``multi_line``, quoted texts may hold line breaks; each
    file is then read by one task."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "PERMISSIVE").option("multiLine", multi_line).option("escape", '"')
           .option("nullValue", CSV_NULL).csv(path))
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            if null_tokens:
                c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
            cols.append(_typed(c, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return clean_floats(raw.select(*cols))


def ingest_raw_csv(spark: SparkSession, csv_folder: str, output: str, names=RAW_INPUTS) -> DataFrame:
    """Read ``csv_folder/<name>.csv`` for each raw input with its declared schema and store it
    as ``output/<name>.parquet``. Returns (table, rows) counted from the stored tables; an
    absent file stores an empty typed table."""
    out = None
    for name in names:
        src = os.path.join(csv_folder, f"{name}.csv")
        df = csv_scan_typed(spark, src, SCHEMAS[name], multi_line=name in FREE_TEXT) if path_exists(spark, src) else empty_table(spark, name)
        dest = os.path.join(output, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(dest)
        part = spark.read.parquet(dest).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
