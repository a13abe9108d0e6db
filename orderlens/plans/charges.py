"""Freight bills: current charges, repeat audit and per-carrier summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_sum
from orderlens.functions.text import strip_ws
from orderlens.operators.upsert import latest_per_key


def current_charges(charges: DataFrame) -> DataFrame:
    """The latest billed copy of each charge_id."""
    return latest_per_key(charges, "charge_id", "billed_at")


def charge_repeat_audit(charges: DataFrame) -> DataFrame:
    """Rows, exact repeats, charge ids with several versions and null amounts.

    Distinct rows come from grouping on all columns; a second grouping of those (already
    reduced) rows per charge id gives versions, repeats and null amounts in one pass.
    """
    distinct_rows = charges.groupBy(*charges.columns).agg(F.count(F.lit(1)).alias("k"))
    per_charge = distinct_rows.groupBy("charge_id").agg(
        F.sum("k").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(F.col("amount").isNull(), F.col("k")).otherwise(F.lit(0))).alias("null_rows"),
    )
    return per_charge.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("rows") - F.col("versions")), F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("n_multi_version"),
        F.coalesce(F.sum("null_rows"), F.lit(0)).cast("bigint").alias("n_null_amount"),
    )


def carrier_charge_summary(current: DataFrame) -> DataFrame:
    """Charges, distinct orders, amount and null amounts per carrier and charge type."""
    keyed = current.withColumns(
        {
            "carrier_key": F.lower(strip_ws(F.col("carrier"))),
            "charge_type_key": F.lower(strip_ws(F.col("charge_type"))),
        }
    )
    return keyed.groupBy("carrier_key", "charge_type_key").agg(
        F.count(F.lit(1)).alias("n_charges"),
        F.count_distinct("order_id").alias("n_orders"),
        money_sum("amount").alias("amount_sum"),
        F.count_if(F.col("amount").isNull()).alias("n_null_amount"),
    ).orderBy("carrier_key", "charge_type_key")


def shipping_cost_per_order(current: DataFrame) -> DataFrame:
    """Sum of non-null current charge amounts per order, all charge types, credits included."""
    return current.groupBy("order_id").agg(money_sum("amount").alias("shipping_cost"))
