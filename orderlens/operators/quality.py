"""The three validation rules of the cleaned table, evaluated in one aggregate.

A comparison with a null counts as a violation, so a rule passes only when it holds on every
row with known values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.columns import COST_COLUMNS

RULES = ["cost_not_null", "cost_non_negative", "sales_cover_total"]


class QualityCheckError(RuntimeError):
    """Raised when a validation rule fails before the cleaned table is written."""


def quality_checks(df: DataFrame, cost_columns: list[str] = COST_COLUMNS) -> DataFrame:
    """One row per rule: ``(rule, violations, passed)``."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cost_columns])
    any_negative = reduce(
        lambda a, b: a | b, [~F.coalesce(F.col(c) >= 0, F.lit(False)) for c in cost_columns]
    )
    sales_short = ~F.coalesce(F.col("sales") >= F.col("item_total"), F.lit(False))
    counts = df.agg(
        F.count_if(any_null).alias("cost_not_null"),
        F.count_if(any_negative).alias("cost_non_negative"),
        F.count_if(sales_short).alias("sales_cover_total"),
    )
    long = counts.unpivot([], RULES, "rule", "violations")
    return long.select("rule", "violations", (F.col("violations") == 0).alias("passed"))


def assert_quality(df: DataFrame) -> None:
    """Run the checks and raise ``QualityCheckError`` naming every failed rule."""
    failed = [(r["rule"], r["violations"]) for r in quality_checks(df).collect() if not r["passed"]]
    if failed:
        detail = ", ".join(f"{rule}: {n} rows" for rule, n in failed)
        raise QualityCheckError(f"validation failed ({detail}); nothing was written")
