"""Lasting shifts of a daily series: its best split into levels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module

#: Costs closer than this share of the series' own spread are equal.
TIE = 1e-9


def split_levels(values: np.ndarray, shortest: int) -> list[int]:
    """Where the levels of ``values`` begin, and its length.

    Minimises the squared distances to each level's mean plus ``2 * variance * ln(n)`` per level, over all splits into levels of at least
    ``shortest`` values. The best split of every head of the series is kept, so the last level is all that is left to choose. Of equally good
    splits, the one with fewest levels counts, then the one with the earliest boundaries.
    """
    n, spread = len(values), float(np.var(values))
    if n < 2 * shortest or spread <= TIE * max(1e-300, float(np.mean(values**2))):
        return [0, n]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    penalty, near = 2 * spread * np.log(n), TIE * spread * n
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    best: list[list[int]] = [[0]] + [[] for _ in range(n)]
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        total = cost[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + penalty
        cost[end] = total.min()
        if np.isfinite(cost[end]):
            equal = np.flatnonzero(total <= cost[end] + near)
            best[end] = min((best[k] + [end] for k in equal), key=lambda cuts: (len(cuts), cuts))
    return best[n]


def daily_levels(rows: DataFrame, by: str, day: str, value: str, shortest: int = 7) -> DataFrame:
    """Levels of the daily mean of ``value`` per group: ``by``, ``first_day``, ``last_day``, ``days`` and ``mean``.

    Means are taken before anything meets in one task, so a task holds one number per day of a group, however many rows there are.
    """
    days = rows.groupBy(by, day).agg(F.avg(value).alias("mean")).where(F.col(day).isNotNull() & F.col("mean").isNotNull())

    def levels(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(day)
        cuts = split_levels(group["mean"].to_numpy(), shortest)
        parts = [group.iloc[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        return pd.DataFrame({
            by: [part[by].iloc[0] for part in parts], "first_day": [part[day].iloc[0] for part in parts], "last_day": [part[day].iloc[-1] for part in parts],
            "days": [len(part) for part in parts], "mean": [part["mean"].mean() for part in parts],
        })

    kind = rows.schema[by].dataType.simpleString()
    return days.groupBy(by).applyInPandas(levels, f"`{by}` {kind}, first_day date, last_day date, days long, mean double")


ship_module(__name__)
