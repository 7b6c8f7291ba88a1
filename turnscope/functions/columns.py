"""Column expressions shared across operators. All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE; NULL when den is 0 or either side is NULL (never raises)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed, fractional minutes from start to end; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / F.lit(60_000_000.0)


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale by 10^places, round half to even on the scaled double, and scale back.

    This rounds 1.015 at two places to 1.01 (the scaled value is 101.49999...), unlike
    ``bround``, which rounds the exact decimal form.
    """
    scale = float(10 ** places)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def positive_part(c: str | Column) -> Column:
    """max(c, 0), with NULL taken as 0."""
    return F.greatest(F.coalesce(col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def clip01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def flag(c: Column) -> Column:
    """Boolean condition as a false-on-NULL boolean."""
    return F.coalesce(c, F.lit(False))


def as_int(c: Column) -> Column:
    """Boolean as 0/1, NULL as 0."""
    return flag(c).cast("int")


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes NULL, so that it counts as missing and never sorts above numbers."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


WHITE_SPACE = " \t\n\r\f\v"


def clean_text(c: str | Column) -> Column:
    """Trim leading and trailing white space and lower-case."""
    return F.lower(F.btrim(col(c), F.lit(WHITE_SPACE)))


def lookup(c: str | Column, pairs, default=None) -> Column:
    """Literal map lookup written as a CASE chain, so Catalyst folds it into generated code."""
    c = col(c)
    expr = None
    for key, value in pairs:
        cond = c.isin(*key) if isinstance(key, tuple) else (c == F.lit(key))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
