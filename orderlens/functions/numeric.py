"""Numeric rules shared by the reports.

* ``money_sum`` adds doubles as decimals (each value rounded to 10 places): the total then
  no longer depends on how rows are spread over partitions, so reruns agree to the last digit.
* ``round2_half_even`` rounds ``x * 100`` half to even in binary doubles and scales back, the
  rule of the published reports (1.015 gives 1.01, 2.675 gives 2.67); Spark's ``round`` and
  ``bround`` work in decimal and give 1.02.
* ``safe_divide`` gives null for a zero or null divisor instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def money_sum(c: Column | str) -> Column:
    """Exact, partition-independent sum of a double column, as double; 0 when all null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c.cast("decimal(30,10)")), F.lit(0).cast(MONEY)).cast("double")


def money_mean(c: Column | str) -> Column:
    """Mean as the exact sum over the non-null count; null when no value is present."""
    c = F.col(c) if isinstance(c, str) else c
    return safe_divide(F.sum(c.cast("decimal(30,10)")).cast("double"), F.count(c).cast("double"))


def round2_half_even(c: Column) -> Column:
    """Round to two decimals, half to even on the binary value; -0.0 becomes 0.0."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b``, null when ``b`` is null or zero."""
    return F.try_divide(a, b)
