"""Recompute missing or impossible costs from a line's other amounts.

Cleaning drops a line whose product price, sales or item total is missing or not above zero. Often
the line itself still tells the value: the item total has a copy, sales are the item total before
its discount, and the price is sales per unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.columns import COST_COLUMNS
from orderlens.functions.numeric import safe_divide

_REPORTED = ["product_price", "sales", "item_total"]


def _good(cost: Column) -> Column:
    return F.coalesce(cost > 0, F.lit(False))


def repair_costs(standardized: DataFrame) -> DataFrame:
    """All lines, with costs repaired where that gives three good ones, and the costs ``repaired``.

    A line that would keep a bad cost stays as it is; its ``repaired`` is empty, as that of a line
    without bad costs. Good costs never change.
    """
    def kept_or(cost: str, other: Column) -> Column:
        return F.when(_good(F.col(cost)), F.col(cost)).otherwise(other)

    tried = (
        standardized.withColumn("_item_total", kept_or("item_total", F.col("sales_per_customer")))
        .withColumn("_sales", kept_or("sales", F.col("_item_total") + F.col("discount")))
        .withColumn("_product_price", kept_or("product_price", safe_divide(F.col("_sales"), F.col("quantity").cast("double"))))
    )
    whole = _good(F.col("_product_price")) & _good(F.col("_sales")) & _good(F.col("_item_total"))
    bad = F.array_compact(F.array(*[F.when(~_good(F.col(c)), F.lit(c)) for c in _REPORTED]))
    repaired = F.when(whole, bad).otherwise(F.array().cast("array<string>"))
    return (
        tried.withColumn("repaired", repaired)
        .withColumns({c: F.when(whole, F.col(f"_{c}")).otherwise(F.col(c)) for c in COST_COLUMNS})
        .drop(*[f"_{c}" for c in COST_COLUMNS])
    )
