"""Headed CSV files of unknown layout, stored as typed tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Types in the order in which they are tried, and the form of their cells. White space around a number makes it text.
FORMS = {
    "bigint": r"^[+-]?\d+\z",
    "double": r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN)\z",
    "date": r"^\d{4}-\d\d-\d\d\z",
    "timestamp_ntz": r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?\z",
}
PREVIEW_ROWS = 5
#: Column with a row's place in its file. Parts of a file follow each other by name.
PLACE = "place"


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted text may go on in the next line. Some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """All cells as text, empty ones as null, and each row's :data:`PLACE`.

    A path may be a folder with the parts of one file, each with the header. Many tasks read one part, unless texts hold line breaks."""
    raw = spark.read.options(header=True, escape='"', multiLine=holds_line_breaks(spark, path)).csv(path)
    cells = raw.toDF(*(f"c{k}" for k in range(len(raw.columns))))
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return cells.select(
        *(F.nullif(c, F.lit("")).alias(c, metadata={"header": name}) for c, name in zip(cells.columns, raw.columns, strict=True)), place.alias(PLACE)
    )


def fits(cell: str, kind: str) -> Column:
    """Whether a cell can be stored as ``kind``; null for empty cells."""
    return F.when(F.col(cell).isNotNull(), F.col(cell).rlike(FORMS[kind]) & F.col(cell).try_cast(kind).isNotNull())


def store_uploads(spark: SparkSession, files: Mapping[str, str], output: str) -> DataFrame:
    """Store each file (table name: path) as ``output/tables/<name>.parquet`` and its first rows as ``output/previews/<name>.parquet``.

    A column gets the first type of :data:`FORMS` that all its filled cells fit, so one misfit anywhere makes it text, as does having no filled
    cell. Returns a row per file and column with its type, the file's rows and the filled cells. A file without a header is not stored.
    """
    found = []
    for name, path in files.items():
        cells = read_cells(spark, path)
        columns = [c for c in cells.columns if c != PLACE]
        if not columns:
            continue
        counts = cells.agg(F.count(F.lit(1)).alias("rows"), *(
            F.struct(F.count(c).alias("filled"), *(F.bool_and(fits(c, kind)).alias(kind) for kind in FORMS)).alias(c) for c in columns
        )).first()
        kinds = {c: next((kind for kind in FORMS if counts[c][kind]), "string") for c in columns}
        headers = {c: cells.schema[c].metadata["header"] for c in columns}
        as_found = [F.col(c).cast(kind).alias(headers[c]) for c, kind in kinds.items()]
        typed = cells.select(*as_found)
        typed.write.parquet(os.path.join(output, "tables", f"{name}.parquet"))
        preview = spark.createDataFrame(cells.orderBy(PLACE).limit(PREVIEW_ROWS).select(*as_found).collect(), typed.schema)
        preview.coalesce(1).write.parquet(os.path.join(output, "previews", f"{name}.parquet"))
        found += [(name, k, headers[c], kind, counts["rows"], counts[c]["filled"]) for k, (c, kind) in enumerate(kinds.items(), 1)]
    return spark.createDataFrame(found, "table string, position int, column string, type string, rows long, filled long")
