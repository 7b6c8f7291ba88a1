"""Checks of the loaded inputs before scoring, and per-table size summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.schemas import FLIGHT_KEY, REQUIRED_COLUMNS


class InputError(ValueError):
    """An input the scorer needs is empty or lacks required columns."""


def validate_inputs(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One finding row per used input: rows, is_empty, missing_columns (sorted), repeated_keys
    (flights only: rows whose complete key occurs on an earlier row) and ok."""
    out = None
    for name, df in tables.items():
        missing = sorted(c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns)
        missing_lit = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
        if name == "flights" and all(k in df.columns for k in FLIGHT_KEY):
            keyed = F.col(FLIGHT_KEY[0]).isNotNull()
            for k in FLIGHT_KEY[1:]:
                keyed = keyed & F.col(k).isNotNull()
            per_key = df.where(keyed).groupBy(*FLIGHT_KEY).agg(F.count(F.lit(1)).alias("_c"))
            rep = per_key.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("repeated_keys"))
        else:
            rep = spark.range(1).select(F.lit(0).cast("long").alias("repeated_keys"))
        part = (df.agg(F.count(F.lit(1)).alias("rows")).crossJoin(rep)
                .select(F.lit(name).alias("table"), "rows", (F.col("rows") == 0).alias("is_empty"),
                        missing_lit.alias("missing_columns"), "repeated_keys",
                        ((F.col("rows") > 0) & F.lit(not missing)).alias("ok")))
        out = part if out is None else out.unionByName(part)
    return out


def require_valid(findings: DataFrame) -> None:
    """Raise :class:`InputError` naming every input that is empty or lacks columns."""
    bad = findings.where(~F.col("ok")).collect()
    if bad:
        detail = "; ".join(
            f"{r['table']}: {'empty' if r['is_empty'] else ''}"
            f"{' missing ' + ','.join(r['missing_columns']) if r['missing_columns'] else ''}"
            for r in bad
        )
        raise InputError(f"invalid inputs: {detail}")


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) and column count per table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"))
        out = part if out is None else out.unionByName(part)
    return out


def table_preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of a table, for a quick look at a loaded input."""
    return df.limit(rows)
