"""Forecasts from past orders: monthly item cost per category, and shipping quotes per order.

Both learn a few figures per group with plain aggregates over all past rows, so fitting is one
pass that Spark combines before it shuffles, and both return the forecast that simply repeats
the past (``naive_cost``) beside their own, to show what the model is worth.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_sum
from orderlens.operators.joins import broadcast_if_small
from orderlens.session import materialize

FORECAST_YEAR = 2024


def monthly_category_cost(lines: DataFrame) -> DataFrame:
    """Item cost per category, order year and month, of lines that have a category and a date."""
    dated = lines.where(F.col("order_date").isNotNull() & F.col("category_name").isNotNull())
    return dated.groupBy("category_name", "order_year", "order_month").agg(money_sum("item_total").alias("cost"))


def category_cost_forecast(monthly: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Forecast, naive and actual cost of each month of ``year`` for every category sold before.

    The year's total follows the line through the totals of the years before. A category gets its
    past share of it, and a month the share that this month had of all past cost: single months
    of one category are too noisy to repeat. The naive forecast is the month's cost a year ago.
    """
    past = monthly.where(F.col("order_year") < year)
    yearly = past.groupBy("order_year").agg(F.sum("cost").alias("cost"))
    trend = yearly.agg(
        F.sum("cost").alias("total"),
        F.avg("cost").alias("mean"),
        F.regr_intercept("cost", F.col("order_year") - year).alias("line"),  # its value in ``year``
    ).first()
    expected = trend["mean"] or 0.0 if trend["line"] is None else max(trend["line"], 0.0)
    total = trend["total"] or 1.0

    def cost_in(wanted: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("order_year") == wanted, F.col("cost"))), F.lit(0.0))

    seasons = past.groupBy("order_month").agg((F.sum("cost") / total).alias("month_share"))
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("order_month")
    categories = past.groupBy("category_name").agg((F.sum("cost") / total).alias("share"))
    compared = monthly.groupBy("category_name", "order_month").agg(
        cost_in(year - 1).alias("naive_cost"), cost_in(year).alias("actual_cost")
    )
    rows = categories.select("category_name", "share", months)
    return (
        rows.join(seasons, "order_month", "left")
        .join(compared, ["category_name", "order_month"], "left")
        .select(
            "category_name",
            "order_month",
            F.coalesce(F.lit(expected) * F.col("share") * F.col("month_share"), F.lit(0.0)).alias("forecast_cost"),
            F.coalesce("naive_cost", F.lit(0.0)).alias("naive_cost"),
            F.coalesce("actual_cost", F.lit(0.0)).alias("actual_cost"),
        )
    )


def ordered_units(lines: DataFrame) -> DataFrame:
    """Units per order; a line that was exported several times counts once."""
    once = lines.groupBy("order_id", "line_id").agg(F.max("quantity").alias("quantity"))
    return once.groupBy("order_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def shipping_quotes(
    orders: DataFrame, units: DataFrame, charges: DataFrame, year: int = FORECAST_YEAR
) -> DataFrame:
    """Quoted, naive and billed shipping cost of each order placed from ``year`` on.

    Earlier orders give each shipping mode a rate card: a fee per order and a rate per unit, the
    line that fits their billed costs best. A mode that no earlier order has, or whose orders
    all have the same number of units, is quoted by means. The naive forecast is the mean cost
    of the mode's earlier orders. An order without a bill has no billed cost and teaches nothing.
    """
    billed = charges.where("amount is not null").groupBy("order_id").agg(money_sum("amount").alias("actual_cost"))
    joined = (
        orders.where("first_order_date is not null")
        .select("order_id", "shipping_mode", "first_order_date")
        .join(units, "order_id")
        .join(billed, "order_id", "left")
    )
    # The rate cards, the mean and the quotes each read these rows; lines and bills are shuffled once.
    placed = materialize(joined, "placed_orders")
    start = F.lit(dt.datetime(year, 1, 1))
    known = placed.where((F.col("first_order_date") < start) & F.col("actual_cost").isNotNull())
    rates = known.groupBy(F.col("shipping_mode").alias("mode")).agg(
        F.regr_intercept("actual_cost", "units").alias("fee"),
        F.regr_slope("actual_cost", "units").alias("rate"),
        F.avg("actual_cost").alias("mode_mean"),
    )
    mean = known.agg(F.avg("actual_cost")).first()[0] or 0.0
    quoted = placed.where(F.col("first_order_date") >= start).join(
        broadcast_if_small(rates), F.col("shipping_mode").eqNullSafe(F.col("mode")), "left"
    )
    naive = F.coalesce("mode_mean", F.lit(mean))
    return quoted.select(
        "order_id",
        F.greatest(F.coalesce(F.col("fee") + F.col("rate") * F.col("units"), naive), F.lit(0.0)).alias("predicted_cost"),
        naive.alias("naive_cost"),
        "actual_cost",
    )


def absolute_errors(forecast: DataFrame, predicted: str) -> dict[str, float]:
    """Summed absolute error of column ``predicted`` and of the naive forecast."""
    return forecast.agg(
        F.sum(F.abs(F.col(predicted) - F.col("actual_cost"))).alias("model_error"),
        F.sum(F.abs(F.col("naive_cost") - F.col("actual_cost"))).alias("naive_error"),
    ).first().asDict()
