"""Numeric helpers: NaN as null, and order-independent sums of money values.

Floating-point sums depend on the order in which partitions are combined, so
the same report could differ in its last digits from run to run. Money and
rates carry at most a few decimals, so summing them as DECIMAL(28,4) is exact
and independent of partitioning; the total is converted to DOUBLE once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_DECIMAL = "decimal(28,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, including infinities, are unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def exact_sum(c: str | Column) -> Column:
    """Sum that skips nulls, computed exactly in decimal and returned as DOUBLE.

    Each value is rounded to four decimals first; an infinite value makes the sum null.
    """
    return F.sum(_col(c).cast(SUM_DECIMAL)).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Mean that skips nulls: the exact sum divided by the count of values."""
    c = _col(c)
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))
