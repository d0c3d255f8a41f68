"""Percentages with the zero guards the reports use."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_of(part, whole, otherwise=0.0) -> Column:
    """``part / whole × 100`` as a double when ``whole > 0``, else ``otherwise``.

    The guard is evaluated first, so a zero or negative whole never divides
    (ANSI mode would raise on x / 0).
    """
    p = _col(part).cast("double")
    w = _col(whole).cast("double")
    return F.when(w > 0, p / w * F.lit(100.0)).otherwise(F.lit(otherwise).cast("double"))


def share_pct(c, digits: int = 1) -> Column:
    """Each row's share of the column total × 100, rounded half to even.

    Computed in decimal arithmetic so that an exact tie (49 of 400 is 12.25)
    rounds to the even digit instead of depending on binary rounding of a
    double; returned as a double. Values are taken as DECIMAL(38,2); a zero
    total gives null. The total is a window over the whole frame, so use it
    only on small aggregated results (one row per group).
    """
    exact = _col(c).cast("decimal(38,2)")
    total = F.sum(exact).over(Window.partitionBy())
    return F.bround(F.try_divide(exact * F.lit(100), total), digits).cast("double")
