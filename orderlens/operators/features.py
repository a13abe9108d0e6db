"""Derived columns: calendar parts, delivery days and cost metrics.

Unit cost, row margin and the cost bins are computed here from the uncapped values; capping
comes later and leaves them as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_export_timestamp
from orderlens.functions.numeric import safe_divide

# Right-closed bins (lower, upper] and their labels; a value at or below the first lower
# edge, or null, gets no label.
COST_BINS = [(0.0, 100.0, "Low"), (100.0, 500.0, "Medium"), (500.0, math.inf, "High")]
SIZE_BINS = [(0.0, 1.0, "Single"), (1.0, 3.0, "Small"), (3.0, 10.0, "Medium"), (10.0, math.inf, "Bulk")]


def bin_label(c: Column, bins: list[tuple[float, float, str]]) -> Column:
    """Label ``c`` by the right-closed interval it falls in; null outside all of them."""
    expr = None
    for lo, hi, label in bins:
        cond = c > F.lit(lo) if math.isinf(hi) else (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def parse_order_dates(df: DataFrame) -> DataFrame:
    """Parse both date texts and add calendar parts and the delivery-day columns."""
    order_ts = parse_export_timestamp(F.col("order_date"))
    df = df.withColumns(
        {"order_date": order_ts, "shipping_date": parse_export_timestamp(F.col("shipping_date"))}
    )
    return df.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
            "order_day_of_week": F.date_format("order_date", "EEEE"),
            "actual_delivery_days": F.col("days_real"),
            "scheduled_delivery_days": F.col("days_scheduled"),
            "delivery_delay": F.col("days_real") - F.col("days_scheduled"),
        }
    )


def cost_metrics(df: DataFrame) -> DataFrame:
    """Add unit cost, profit, row margin, discount amount and the cost and size bins."""
    return df.withColumns(
        {
            "cost_per_unit": safe_divide(F.col("item_total"), F.col("quantity").cast("double")),
            "profit": F.col("order_profit"),
            "profit_margin_pct": safe_divide(F.col("order_profit"), F.col("sales")) * F.lit(100.0),
            "revenue_per_customer": F.col("sales_per_customer"),
            "discount_amount": F.col("product_price") * F.col("quantity") * F.col("discount_rate"),
            "cost_category": bin_label(F.col("item_total"), COST_BINS),
            "is_late": F.col("late_delivery_risk"),
            "order_size": bin_label(F.col("quantity"), SIZE_BINS),
        }
    )


def high_discount_flag(discount_rate: Column, threshold: float = 0.2) -> Column:
    """'High Discount' above ``threshold``, else 'Normal' (also for a null rate)."""
    return F.when(discount_rate > F.lit(threshold), F.lit("High Discount")).otherwise(F.lit("Normal"))
