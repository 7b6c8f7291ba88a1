"""Clean the raw inputs before scoring: repeated rows, outdated flight versions, and rows that belong to nothing."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnscope.operators.materialize import materialize
from turnscope.plans.facts import conform_columns, normalize_keys
from turnscope.schemas import FLIGHT_KEY, REQUIRED_COLUMNS, SCHEMAS, USED_INPUTS
from turnscope.sources.tables import read_table, table_path

REASONS = ("repeated", "superseded", "unmatched")


def read_conformed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input with keys of one type in all tables. Columns that the scorer needs and the table lacks are added as NULL."""
    rows = normalize_keys(read_table(spark, folder, name))
    types = {field.name: field.dataType for field in SCHEMAS[name]}
    return conform_columns(rows, rows.columns, {column: F.lit(None).cast(types[column]) for column in REQUIRED_COLUMNS[name]})


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Every different row once, with the number of rows like it in ``_rows``. NULLs are equal."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))


def mark_superseded(flights: DataFrame) -> DataFrame:
    """``_reason`` is ``superseded`` for all but the latest version of each flight: by actual departure, then actual arrival, NULL earliest."""
    order = [F.desc_nulls_last(f"actual_{what}_datetime_local") for what in ("departure", "arrival")]
    versions = Window.partitionBy(*FLIGHT_KEY).orderBy(*order, F.xxhash64(*flights.columns))
    whole = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in FLIGHT_KEY))  # a flight without a full key is like no other
    return flights.withColumn("_reason", F.when(whole & (F.row_number().over(versions) > 1), F.lit("superseded")))


def mark_unmatched(rows: DataFrame, kept: DataFrame, key: list[str]) -> DataFrame:
    """``_reason`` is ``unmatched`` for rows whose ``key`` no row of ``kept`` has. A NULL matches nothing."""
    known = kept.select(*key).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, key, "left").withColumn("_reason", F.when(F.col("_known").isNull(), F.lit("unmatched"))).drop("_known")


def clean_inputs_job(spark: SparkSession, inputs: str, output: str) -> DataFrame:
    """Clean flights, bookings, remarks and bags in this order, and count what was removed.

    Each table is matched with what is left of the one before: bookings and bags with kept flights, remarks with kept bookings.
    Kept rows go to ``output/kept``, which has the layout of the input folder, so the scoring jobs can read it. Removed rows
    go to ``output/removed`` with their ``_reason`` and, in ``_rows``, how many there were of each.
    """
    kept: dict[str, DataFrame] = {}
    counts = []
    for name in USED_INPUTS:
        rows = read_conformed(spark, inputs, name)
        columns, rows = rows.columns, distinct_rows(rows)
        if name == "flights":
            marked = mark_superseded(rows)
        elif name == "remarks":
            marked = mark_unmatched(rows, kept["bookings"], ["record_locator"])
        else:
            marked = mark_unmatched(rows, kept["flights"], list(FLIGHT_KEY))
        marked = materialize(marked.select(*columns, "_rows", "_reason"))
        kept[name] = marked.where("_reason is null").select(*columns)
        kept[name].write.parquet(table_path(os.path.join(output, "kept"), name))
        copies = marked.where("_rows > 1").withColumns({"_rows": F.col("_rows") - 1, "_reason": F.lit("repeated")})
        others = marked.where("_reason is not null").withColumn("_rows", F.lit(1).cast("long"))
        copies.unionByName(others).write.parquet(table_path(os.path.join(output, "removed"), name))
        found = {reason: F.count_if(F.col("_reason") == reason) for reason in REASONS} | {"repeated": F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0))}
        total = F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")
        counts.append(marked.agg(total, *(found[r].alias(r) for r in REASONS), F.count_if(F.col("_reason").isNull()).alias("kept")).select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.unionByName, counts)
