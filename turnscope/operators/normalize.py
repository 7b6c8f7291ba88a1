"""Min-max normalisation within groups or over a whole table.

Group bounds come from one aggregate (map-side partial min/max), then return to the rows by a
join instead of a window, so rows never shuffle by group and a large group is not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.functions.columns import clip01

# Largest per-group table that is broadcast; beyond it the bounds join by sort-merge.
BROADCAST_GROUP_ROWS = 200_000


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo) clipped to [0, 1]; a NULL x, or a zero or NULL range, gives 0."""
    return F.coalesce(clip01(F.try_divide(x - lo, hi - lo)), F.lit(0.0))


def attach_small(df: DataFrame, small: DataFrame, on: Sequence[str], group_count: int | None,
                 how: str = "left") -> DataFrame:
    """Join a per-group table, broadcast when its checked row count is small enough."""
    if group_count is not None and group_count <= BROADCAST_GROUP_ROWS:
        small = F.broadcast(small)
    return df.join(small, list(on), how)


def group_count_of(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Number of distinct groups, read from the group columns alone (a narrow scan)."""
    return df.select(*group_cols).distinct().count()


def minmax_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    cols: Sequence[str],
    suffix: str = "_norm",
    group_count: int | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Adds ``c + suffix`` = c min-max scaled within its group, for each c in ``cols``.

    Bounds are over the group's non-null values. ``group_count`` (the number of groups, if
    known) lets the bounds table be broadcast. ``extra_aggs`` are further per-group aggregates
    carried onto the rows in the same pass.
    """
    group_cols = list(group_cols)
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"_lo_{c}"), F.max(c).cast("double").alias(f"_hi_{c}")]
    bounds = df.groupBy(*group_cols).agg(*aggs, *extra_aggs)
    out = attach_small(df, bounds, group_cols, group_count)
    out = out.withColumns({
        f"{c}{suffix}": scaled(F.col(c).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")) for c in cols
    })
    return out.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def minmax_global(df: DataFrame, cols: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """Adds ``c + suffix`` = c min-max scaled over the whole table (a one-row broadcast)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"_lo_{c}"), F.max(c).cast("double").alias(f"_hi_{c}")]
    bounds = df.agg(*aggs)
    out = df.crossJoin(F.broadcast(bounds))
    out = out.withColumns({
        f"{c}{suffix}": scaled(F.col(c).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")) for c in cols
    })
    return out.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])
