"""Analyses joining the cleaned lines with freight bills and the product catalog.

Both the per-order line totals and the per-order charges grow with the data, so they are
aggregated to one row per order first and then joined by shuffle on order_id; the catalog is
broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_sum, safe_divide
from orderlens.functions.text import strip_ws
from orderlens.operators.distribution import iqr_fences
from orderlens.operators.joins import broadcast_if_small
from orderlens.plans.charges import shipping_cost_per_order
from orderlens.plans.reports import top_n

HIGH_SHIPPING_SHARE = 0.15
BASELINE_MODE = "Same Day"


def high_shipping_share(cleaned: DataFrame, current: DataFrame, threshold: float = HIGH_SHIPPING_SHARE) -> DataFrame:
    """Share of orders whose shipping charges exceed ``threshold`` of their capped sales."""
    orders = cleaned.groupBy("order_id").agg(money_sum("sales").alias("order_value"))
    ship = shipping_cost_per_order(current)
    joined = orders.join(ship, "order_id", "left").withColumn(
        "shipping_cost", F.coalesce("shipping_cost", F.lit(0.0))
    )
    high = F.col("shipping_cost") > F.lit(threshold) * F.col("order_value")
    agg = joined.agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(high).alias("n_high"))
    return agg.withColumn(
        "high_pct", safe_divide(F.col("n_high").cast("double") * F.lit(100.0), F.col("n_orders").cast("double"))
    )


def profit_after_shipping(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """Profit per category after shipping, each order's charges spread over its lines by sales.

    Lines are added up per order and category first; only these sums meet the charges.
    """
    parts = cleaned.groupBy("order_id", "category_name").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("sales").alias("sales"), money_sum("profit").alias("profit")
    )
    order_sales = F.sum("sales").over(Window.partitionBy("order_id"))
    share = parts.withColumn("share", safe_divide(F.col("sales"), order_sales))
    charged = share.join(shipping_cost_per_order(current), "order_id", "left").withColumn(
        "shipping", F.coalesce(F.col("shipping_cost") * F.col("share"), F.lit(0.0))
    )
    per_category = charged.where("category_name is not null").groupBy("category_name").agg(
        F.sum("lines").alias("n_lines"),
        money_sum("sales").alias("sales_sum"),
        money_sum("profit").alias("profit_sum"),
        money_sum("shipping").alias("shipping_cost_sum"),
    )
    after = F.col("profit_sum") - F.col("shipping_cost_sum")
    return per_category.withColumn("profit_after_shipping", after).withColumn(
        "margin_after_shipping_pct", safe_divide(F.lit(100.0) * after, F.col("sales_sum"))
    ).orderBy("category_name")


def shipping_mode_tradeoff(cleaned: DataFrame, current: DataFrame, baseline: str = BASELINE_MODE) -> DataFrame:
    """Per shipping mode: mean shipping cost per order and mean delivery days, against a baseline.

    An order's mode is the mode shared by all its lines; orders with mixed or null modes are
    left out.
    """
    orders = cleaned.groupBy("order_id").agg(
        F.count_if(F.col("shipping_mode").isNull()).alias("null_modes"),
        F.min("shipping_mode").alias("mode_lo"),
        F.max("shipping_mode").alias("mode_hi"),
        F.sum("actual_delivery_days").alias("days_sum"),
        F.count("actual_delivery_days").alias("days_n"),
    ).where((F.col("null_modes") == 0) & (F.col("mode_lo") == F.col("mode_hi")))
    ship = shipping_cost_per_order(current)
    per_order = orders.join(ship, "order_id", "left").select(
        F.col("mode_lo").alias("shipping_mode"),
        F.coalesce("shipping_cost", F.lit(0.0)).alias("shipping_cost"),
        "days_sum",
        "days_n",
    )
    per_mode = per_order.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("n_orders"),
        (money_sum("shipping_cost") / F.count(F.lit(1)).cast("double")).alias("avg_shipping_cost"),
        safe_divide(F.sum("days_sum").cast("double"), F.sum("days_n").cast("double")).alias("avg_delivery_days"),
    )
    # The baseline's figures, spread over the handful of mode rows by a window.
    everywhere = Window.partitionBy(F.lit(1))
    is_base = F.col("shipping_mode") == F.lit(baseline)
    base_cost = F.max(F.when(is_base, F.col("avg_shipping_cost"))).over(everywhere)
    base_days = F.max(F.when(is_base, F.col("avg_delivery_days"))).over(everywhere)
    return per_mode.select(
        "shipping_mode",
        "n_orders",
        "avg_shipping_cost",
        "avg_delivery_days",
        F.when(is_base, F.lit(0.0))
        .otherwise(F.lit(100.0) * (F.lit(1.0) - safe_divide(F.col("avg_shipping_cost"), base_cost)))
        .alias("cost_saving_pct"),
        (F.col("avg_delivery_days") - base_days).alias("extra_days"),
    ).orderBy("shipping_mode")


def referential_checks(lines: DataFrame, catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Counts of lines naming unknown products or mismatched categories, and orphan charges."""
    cat = broadcast_if_small(
        catalog.select(
            "product_id",
            F.col("category_id").alias("cat_category_id"),
            F.col("department_id").alias("cat_department_id"),
            F.lit(True).alias("known"),
        )
    )
    checked = lines.select("product_id", "category_id", "department_id").join(cat, "product_id", "left")
    known = F.col("known").isNotNull()
    mismatch = known & (
        ~F.col("category_id").eqNullSafe(F.col("cat_category_id"))
        | ~F.col("department_id").eqNullSafe(F.col("cat_department_id"))
    )
    line_stats = checked.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~known).alias("unknown"),
        F.count_if(known).alias("n_known"),
        F.count_if(mismatch).alias("mismatch"),
    )
    order_ids = lines.select("order_id").distinct().withColumn("seen", F.lit(True))
    charge_stats = current.select("order_id").join(order_ids, "order_id", "left").agg(
        F.count(F.lit(1)).alias("n_charges"), F.count_if(F.col("seen").isNull()).alias("orphans")
    )
    a = line_stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("line_product_known").alias("rule"), F.col("n_lines").alias("n_checked"), F.col("unknown").alias("violations")),
                F.struct(F.lit("line_category_matches").alias("rule"), F.col("n_known").alias("n_checked"), F.col("mismatch").alias("violations")),
            )
        ).alias("r")
    ).select("r.*")
    b = charge_stats.select(
        F.lit("charge_order_known").alias("rule"), F.col("n_charges").alias("n_checked"), F.col("orphans").alias("violations")
    )
    return a.unionByName(b).select("rule", F.col("n_checked").cast("bigint"), F.col("violations").cast("bigint"))


def catalog_price_drift(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products whose line prices differ from the catalog list price."""
    per_product = cleaned.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )
    # Drift needs the list price per line; the catalog side is small and checked.
    cat = broadcast_if_small(catalog.select("product_id", "product_name", "list_price"))
    drift = (
        cleaned.select("product_id", "product_price")
        .join(cat.select("product_id", "list_price"), "product_id")
        .groupBy("product_id")
        .agg(F.count_if(~F.col("product_price").eqNullSafe(F.col("list_price"))).alias("n_drift"))
    )
    return (
        per_product.join(drift.where(F.col("n_drift") > 0), "product_id")
        .join(cat, "product_id")
        .select("product_id", "product_name", "list_price", "n_lines", "n_drift", "min_price", "max_price")
        .orderBy("product_id")
    )


def product_profit_ranking(cleaned: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest total profit, with catalog names."""
    per_product = cleaned.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("item_total").alias("item_total_sum"),
        money_sum("profit").alias("profit_sum"),
    )
    top = top_n(per_product, n, [F.desc("profit_sum"), F.asc("product_id")])
    names = catalog.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "n_lines", "item_total_sum", "profit_sum"
    ).orderBy("rank")


def outliers_by_category(normalized: DataFrame) -> DataFrame:
    """Item-total outliers per category, by the three-IQR fences of the whole table."""
    lo, hi = iqr_fences(normalized, ["item_total"])["item_total"]
    out = F.lit(False) if lo is None else (F.col("item_total") < F.lit(lo)) | (F.col("item_total") > F.lit(hi))
    return normalized.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(out).alias("n_outliers")
    ).withColumn(
        "outlier_pct", F.col("n_outliers").cast("double") * F.lit(100.0) / F.col("n_lines").cast("double")
    ).orderBy("category_name")


def carrier_cost_by_mode(cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """Per shipping mode and carrier: orders billed, freight amount, amount per order, share.

    An order's mode is the mode shared by all its lines (mixed or null modes are left out).
    Charges are first reduced to one row per order and carrier, so the shuffle join on
    order_id carries two small per-order tables; ``share_pct`` is the carrier's part of the
    mode's billed amount.
    """
    orders = (
        cleaned.groupBy("order_id")
        .agg(
            F.count_if(F.col("shipping_mode").isNull()).alias("null_modes"),
            F.min("shipping_mode").alias("mode_lo"),
            F.max("shipping_mode").alias("mode_hi"),
        )
        .where((F.col("null_modes") == 0) & (F.col("mode_lo") == F.col("mode_hi")))
        .select("order_id", F.col("mode_lo").alias("shipping_mode"))
    )
    per_carrier = (
        current.withColumn("carrier_key", F.lower(strip_ws(F.col("carrier"))))
        .groupBy("order_id", "carrier_key")
        .agg(money_sum("amount").alias("amount"))
    )
    joined = orders.join(per_carrier, "order_id", "inner")
    per_pair = joined.groupBy("shipping_mode", "carrier_key").agg(
        F.count(F.lit(1)).alias("n_orders"),
        money_sum("amount").alias("amount_sum"),
    )
    mode_total = F.sum("amount_sum").over(Window.partitionBy("shipping_mode"))
    return per_pair.select(
        "shipping_mode",
        "carrier_key",
        "n_orders",
        "amount_sum",
        (F.col("amount_sum") / F.col("n_orders").cast("double")).alias("avg_amount_per_order"),
        safe_divide(F.col("amount_sum") * F.lit(100.0), mode_total).alias("share_pct"),
    ).orderBy("shipping_mode", "carrier_key")
