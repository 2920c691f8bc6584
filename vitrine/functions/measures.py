"""Aggregate and ratio expressions with the package's numeric conventions.

Money is summed exactly as ``decimal``; means and ratios are ``double``. A mean
is the exact sum cast to double divided by the count, so it does not drift
with the order rows are added in. Ratios use ``try_divide`` so a zero
denominator gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as double; NULL when there are none."""
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def percent(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def grand_total(c: str | Column) -> Column:
    """Sum of a column over the whole (already aggregated) frame."""
    return F.sum(_col(c)).over(Window.partitionBy())
