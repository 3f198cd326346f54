"""Rates, Wilson score intervals and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used for the Wilson score interval.
WILSON_Z = 1.959964

# Amounts are dollars with cents; summing them as decimals is exact and
# independent of the order in which partitions are combined.
MONEY_TYPE = "decimal(18,2)"


def money(c: str | Column) -> Column:
    """An amount column as an exact decimal."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of an amount column, returned as double (null over no values)."""
    return F.sum(money(c)).cast("double")


def _wilson(rows: Column, frauds: Column, sign: int, z: float) -> Column:
    n = rows.cast("double")
    p = frauds.cast("double") / n
    z2 = F.lit(z * z)
    centre = p + z2 / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    bound = (centre + F.lit(float(sign)) * spread) / (F.lit(1.0) + z2 / n)
    # Clamp away rounding noise so that 0 <= low <= rate <= high <= 1 holds.
    if sign < 0:
        bound = F.greatest(F.lit(0.0), F.least(bound, p))
    else:
        bound = F.least(F.lit(1.0), F.greatest(bound, p))
    return F.when(rows > 0, bound)


def wilson_low(rows: Column, frauds: Column, z: float = WILSON_Z) -> Column:
    """Lower end of the Wilson score interval for ``frauds`` out of ``rows``."""
    return _wilson(rows, frauds, -1, z)


def wilson_high(rows: Column, frauds: Column, z: float = WILSON_Z) -> Column:
    """Upper end of the Wilson score interval for ``frauds`` out of ``rows``."""
    return _wilson(rows, frauds, 1, z)


def rate_columns(rows: str = "rows", frauds: str = "frauds", z: float = WILSON_Z) -> dict[str, Column]:
    """``rate``, ``low`` and ``high`` columns from count columns."""
    r, f = F.col(rows), F.col(frauds)
    return {
        "rate": F.when(r > 0, f.cast("double") / r.cast("double")),
        "low": wilson_low(r, f, z),
        "high": wilson_high(r, f, z),
    }
