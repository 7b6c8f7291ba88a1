"""Changes of numeric distributions from month to month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnscope.operators.materialize import materialize
from turnscope.operators.ordering import value_ladder

#: Factor of the two-sample Kolmogorov-Smirnov test at the 5 % level.
CRITICAL = 1.36


def monthly_drift(df: DataFrame, day: str, columns: Sequence[str]) -> DataFrame:
    """How far each column's distribution has moved since the latest earlier month with rows.

    ``distance`` is the largest difference between the shares of values up to any x in the two months: 0 for equal distributions, 1 for
    distributions that don't overlap, null if a month has no values. ``drifted`` tells whether chance explains it at the 5 % level.

    Rows are reduced to counts of distinct values first. Both months' counts are scaled to a common denominator, the earlier one's with a
    minus, so a running sum over the values holds the difference exactly. Its terms fit 64 bits up to three billion rows a month.
    """
    key = ["month", "column"]
    cell = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns))).alias("cell")
    cells = df.where(F.col(day).isNotNull()).select(F.trunc(day, "month").alias("month"), cell)
    cells = materialize(cells.groupBy("month", "cell.column", "cell.value").agg(F.count(F.lit(1)).alias("rows")))

    sizes = cells.groupBy(key).agg(F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).alias("n"))
    earlier = Window.partitionBy("column").orderBy("month")
    pairs = materialize(sizes.select(
        *key, "n", F.lag("month").over(earlier).alias("previous"), F.lag("n").over(earlier).alias("previous_n"),
    ).where("previous is not null"))

    values = cells.where("value is not null")
    now = values.join(pairs, key).select(*key, "value", (F.col("rows") * F.col("previous_n")).alias("share"))
    before = values.withColumnRenamed("month", "previous").join(pairs, ["previous", "column"]).select(*key, "value", (-F.col("rows") * F.col("n")).alias("share"))
    ladder = value_ladder(now.union(before), "value", key, weight="share")
    gaps = ladder.groupBy(key).agg(F.max(F.abs(F.col("rows_below") + F.col("rows"))).alias("gap"))

    n, previous_n = F.col("n").cast("double"), F.col("previous_n").cast("double")
    return pairs.join(gaps, key, "left").withColumn(
        "distance", F.when((n > 0) & (previous_n > 0), F.col("gap") / (n * previous_n)),
    ).select(*key, "n", "previous_n", "distance", F.when(
        F.col("distance").isNotNull(), F.col("distance") > CRITICAL * F.sqrt(F.try_divide(n + previous_n, n * previous_n)),
    ).alias("drifted"))
