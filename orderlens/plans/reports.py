"""Reports over the cleaned (capped) table.

Conventions shared by all reports: rows with a null key are left out; a sum skips nulls and is
0 when every value is null; a mean skips nulls and is null when none is present; "rounded"
means half to even at two decimals on the binary value. Every report is a partial and a final
hash aggregate, so a hot key costs one partial row per task, not a hot partition. Results
are small (one row per key) and come back sorted by key, or by the report's measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_mean, money_sum, round2_half_even, safe_divide

# Upper bounds of the discount bands above 0%; higher rates are "over 20%".
DISCOUNT_BANDS = [(0.05, "0-5%"), (0.1, "5-10%"), (0.15, "10-15%"), (0.2, "15-20%")]


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def _rounded(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: round2_half_even(F.col(c)) for c in columns})


def weighted_margin(profit_sum: Column, sales_sum: Column, rounded: bool = True) -> Column:
    """Group margin as a ratio of sums, ``profit / sales * 100``; null on zero sales."""
    margin = safe_divide(profit_sum, sales_sum) * F.lit(100.0)
    return round2_half_even(margin) if rounded else margin


def rank_by(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank over a small result (one row per report key)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_n(df: DataFrame, n: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank.

    ``orderBy().limit()`` runs as a per-partition top-n and a merge of n rows per partition,
    so it scales with the number of keys; the rank is then numbered over those n rows only.
    """
    return rank_by(df.orderBy(*order).limit(n), order, name)


def kpi_summary(cleaned: DataFrame) -> DataFrame:
    """Eight headline KPIs as one numeric row; nothing is rounded."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("sales").alias("total_revenue"),
        money_sum("item_total").alias("total_cost"),
        money_sum("profit").alias("total_profit"),
        money_mean("sales").alias("avg_order_value"),
        money_mean("item_total").alias("avg_cost_per_order"),
        money_mean("profit_margin_pct").alias("avg_profit_margin_pct"),
        safe_divide(
            F.coalesce(F.sum("late_delivery_risk"), F.lit(0)).cast("double") * F.lit(100.0),
            F.count(F.lit(1)).cast("double"),
        ).alias("late_delivery_rate_pct"),
    )


# Metric names of the formatted KPI table, in output order.
KPI_METRICS = [
    ("Total Orders", "total_orders", "count"),
    ("Total Revenue", "total_revenue", "money"),
    ("Total Cost", "total_cost", "money"),
    ("Total Profit", "total_profit", "money"),
    ("Avg Order Value", "avg_order_value", "money"),
    ("Avg Cost per Order", "avg_cost_per_order", "money"),
    ("Avg Profit Margin %", "avg_profit_margin_pct", "pct"),
    ("Late Delivery Rate %", "late_delivery_rate_pct", "pct"),
]


def _format_value(c: Column, kind: str) -> Column:
    if kind == "count":
        return F.format_number(c, 0)
    if kind == "money":
        return F.concat(F.lit("$"), F.format_number(c, 2))
    return F.when(c.isNull(), F.lit("nan%")).otherwise(
        F.concat(F.regexp_replace(F.format_number(c, 2), ",", ""), F.lit("%"))
    )


def kpi_summary_formatted(kpis: DataFrame) -> DataFrame:
    """The KPIs as eight ``(metric_no, metric, value)`` text rows.

    ``format_number`` rounds the exact binary value half to even (2.675 gives 2.67), as the
    published summary file does; the two rates drop the thousands separators.
    """
    entries = [
        F.struct(
            F.lit(i).alias("metric_no"),
            F.lit(label).alias("metric"),
            _format_value(F.col(col), kind).alias("value"),
        )
        for i, (label, col, kind) in enumerate(KPI_METRICS, start=1)
    ]
    return kpis.select(F.explode(F.array(*entries)).alias("m")).select("m.*")


def dataset_totals(cleaned: DataFrame) -> DataFrame:
    """Year range, row count, total capped sales and total profit."""
    return cleaned.agg(
        F.min("order_year").alias("first_year"),
        F.max("order_year").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )


def _cost_by(cleaned: DataFrame, key: str) -> DataFrame:
    agg = _keyed(cleaned, [key]).groupBy(key).agg(money_sum("item_total").alias("total_cost"))
    return rank_by(agg, [F.desc("total_cost"), F.col(key)]).orderBy("rank")


def cost_by_category(cleaned: DataFrame) -> DataFrame:
    """Total item cost per category, largest first, with its rank."""
    return _cost_by(cleaned, "category_name")


def cost_by_department(cleaned: DataFrame) -> DataFrame:
    """Total item cost per department, largest first, with its rank."""
    return _cost_by(cleaned, "department_name")


def shipping_cost_vs_days(cleaned: DataFrame) -> DataFrame:
    """Mean item cost and mean real delivery days per shipping mode, cheapest first."""
    agg = _keyed(cleaned, ["shipping_mode"]).groupBy("shipping_mode").agg(
        money_mean("item_total").alias("avg_cost"),
        F.avg("actual_delivery_days").alias("avg_delivery_days"),
    )
    return rank_by(agg, [F.asc_nulls_last("avg_cost"), F.col("shipping_mode")]).orderBy("rank")


def year_month_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with a two-digit month."""
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Monthly totals of item cost, sales and profit with a year-month label."""
    keys = ["order_year", "order_month"]
    agg = _keyed(cleaned, keys).groupBy(*keys).agg(
        money_sum("item_total").alias("total_cost"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )
    return agg.withColumn("year_month", year_month_label(F.col("order_year"), F.col("order_month"))).orderBy(*keys)


def market_performance(cleaned: DataFrame) -> DataFrame:
    """Sales, item cost, profit and late rate per market, rounded."""
    agg = _keyed(cleaned, ["market"]).groupBy("market").agg(
        money_sum("sales").alias("sales_sum"),
        money_sum("item_total").alias("item_total_sum"),
        money_sum("profit").alias("profit_sum"),
        F.avg("late_delivery_risk").alias("late_delivery_risk_mean"),
    )
    return _rounded(agg, ["sales_sum", "item_total_sum", "profit_sum", "late_delivery_risk_mean"]).orderBy("market")


def category_summary(cleaned: DataFrame, rounded: bool = True) -> DataFrame:
    """Per category: cost, sales, profit, mean row margin and late rate."""
    agg = _keyed(cleaned, ["category_name"]).groupBy("category_name").agg(
        money_sum("item_total").alias("item_total_sum"),
        money_mean("item_total").alias("item_total_mean"),
        F.count("item_total").alias("item_total_count"),
        money_sum("sales").alias("sales_sum"),
        money_mean("sales").alias("sales_mean"),
        money_sum("profit").alias("profit_sum"),
        money_mean("profit_margin_pct").alias("profit_margin_pct_mean"),
        F.avg("late_delivery_risk").alias("late_delivery_risk_mean"),
    )
    doubles = [
        "item_total_sum", "item_total_mean", "sales_sum", "sales_mean", "profit_sum",
        "profit_margin_pct_mean", "late_delivery_risk_mean",
    ]
    return (_rounded(agg, doubles) if rounded else agg).orderBy("category_name")


def _sums_with_margin(cleaned: DataFrame, keys: list[str], late_mean: bool, rounded: bool) -> DataFrame:
    measures = [
        money_sum("item_total").alias("item_total_sum"),
        money_sum("sales").alias("sales_sum"),
        money_sum("profit").alias("profit_sum"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity_sum"),
    ]
    if late_mean:
        measures.append(F.avg("late_delivery_risk").alias("late_delivery_risk_mean"))
    agg = _keyed(cleaned, keys).groupBy(*keys).agg(*measures)
    margin = weighted_margin(F.col("profit_sum"), F.col("sales_sum"), rounded)
    return agg.withColumn("weighted_margin_pct", margin).orderBy(*keys)


def region_summary(cleaned: DataFrame, rounded: bool = True) -> DataFrame:
    """Per market and region: sums, late rate and weighted margin."""
    return _sums_with_margin(cleaned, ["market", "order_region"], late_mean=True, rounded=rounded)


def monthly_kpi(cleaned: DataFrame, rounded: bool = True) -> DataFrame:
    """Per year and month: sums, late rate and weighted margin."""
    return _sums_with_margin(cleaned, ["order_year", "order_month"], late_mean=True, rounded=rounded)


def department_summary(cleaned: DataFrame, rounded: bool = True) -> DataFrame:
    """Per department: sums and weighted margin."""
    return _sums_with_margin(cleaned, ["department_name"], late_mean=False, rounded=rounded)


def shipping_summary(cleaned: DataFrame, rounded: bool = True) -> DataFrame:
    """Per shipping mode: count, cost, delivery days, delay, late rate and row margin."""
    agg = _keyed(cleaned, ["shipping_mode"]).groupBy("shipping_mode").agg(
        F.count("item_total").alias("item_total_count"),
        money_sum("item_total").alias("item_total_sum"),
        money_mean("item_total").alias("item_total_mean"),
        F.avg("actual_delivery_days").alias("actual_delivery_days_mean"),
        F.avg("delivery_delay").alias("delivery_delay_mean"),
        F.avg("late_delivery_risk").alias("late_delivery_risk_mean"),
        money_mean("profit_margin_pct").alias("profit_margin_pct_mean"),
    )
    doubles = [
        "item_total_sum", "item_total_mean", "actual_delivery_days_mean", "delivery_delay_mean",
        "late_delivery_risk_mean", "profit_margin_pct_mean",
    ]
    return (_rounded(agg, doubles) if rounded else agg).orderBy("shipping_mode")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequencies of the non-null values of each column, ranked most frequent first.

    The columns are stacked to ``(column_name, value)`` and counted in one aggregate; the rank
    is numbered per column over the (small) distinct values.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.*")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w)).orderBy("column_name", "rank")


def late_rate_by_mode_market(cleaned: DataFrame) -> DataFrame:
    """Late rate and mean delay per shipping mode and market."""
    keys = ["shipping_mode", "market"]
    return _keyed(cleaned, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("late_delivery_risk").alias("late_rate"),
        F.avg("delivery_delay").alias("avg_delay"),
    ).orderBy(*keys)


def late_delivery_by_customer_region(cleaned: DataFrame) -> DataFrame:
    """Late rate and mean delay per customer state and shipping mode."""
    keys = ["customer_state", "shipping_mode"]
    return _keyed(cleaned, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("late_delivery_risk").alias("late_rate"),
        F.avg("delivery_delay").alias("avg_delay"),
    ).orderBy(*keys)


def discount_margin_curve(cleaned: DataFrame) -> DataFrame:
    """Mean row margin and profit per category and discount band."""
    band = F.when(F.col("discount_rate") <= 0.0, "0%")
    for limit, label in DISCOUNT_BANDS:
        band = band.when(F.col("discount_rate") <= limit, label)
    keys = ["category_name", "discount_band"]
    known = cleaned.where("discount_rate is not null")
    banded = known.withColumn("discount_band", band.otherwise("over 20%"))
    return _keyed(banded, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_mean("profit_margin_pct").alias("profit_margin_pct_mean"),
        money_sum("profit").alias("profit_sum"),
    ).orderBy(*keys)


def delivery_delay_distribution(cleaned: DataFrame) -> DataFrame:
    """Share of each delivery delay within its shipping mode."""
    keys = ["shipping_mode", "delivery_delay"]
    counts = _keyed(cleaned, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"))
    mode_total = F.sum("n_lines").over(Window.partitionBy("shipping_mode"))
    return counts.withColumn(
        "share_pct", F.col("n_lines").cast("double") * F.lit(100.0) / mode_total.cast("double")
    ).orderBy(*keys)


def discount_impact_by_category(cleaned: DataFrame) -> DataFrame:
    """Discount amounts, mean rate and high-discount lines per category."""
    return _keyed(cleaned, ["category_name"]).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("discount_amount").alias("discount_amount_sum"),
        money_mean("discount_rate").alias("discount_rate_mean"),
        F.count_if(F.col("high_discount_flag") == "High Discount").alias("n_high_discount"),
    ).orderBy("category_name")


def weekday_profile(cleaned: DataFrame) -> DataFrame:
    """Lines, item cost and late rate per weekday of the order date."""
    return _keyed(cleaned, ["order_day_of_week"]).groupBy("order_day_of_week").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("item_total").alias("item_total_sum"),
        F.avg("late_delivery_risk").alias("late_rate"),
    ).orderBy("order_day_of_week")


def monthly_cost_growth(trend: DataFrame) -> DataFrame:
    """Month-over-month change of total item cost, from the monthly trend.

    The previous month is found by a join on the month index ``year * 12 + month - 1``, so a
    missing month gives null rather than the month before it.
    """
    idx = F.col("order_year") * 12 + F.col("order_month") - 1
    cur = trend.select("order_year", "order_month", "total_cost", idx.alias("m"))
    prev = trend.select((idx + 1).alias("m"), F.col("total_cost").alias("prev_total_cost"))
    joined = cur.join(prev, "m", "left")
    change = F.when(
        F.col("prev_total_cost") != 0,
        F.lit(100.0) * (F.col("total_cost") - F.col("prev_total_cost")) / F.col("prev_total_cost"),
    )
    return joined.select(
        "order_year", "order_month", "total_cost", "prev_total_cost", change.alias("mom_change_pct")
    ).orderBy("order_year", "order_month")


def top_category_share(by_category: DataFrame, n: int = 3) -> DataFrame:
    """The top ``n`` categories by item cost with share and cumulative share of all cost."""
    # The sum over all categories is a window over the small per-category result.
    all_cost = F.sum("total_cost").over(Window.partitionBy(F.lit(1)))
    shares = by_category.withColumn("share_pct", F.lit(100.0) * F.col("total_cost") / all_cost)
    top = shares.where(F.col("rank") <= n)
    cum = F.sum("share_pct").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return top.select(
        "rank", "category_name", "total_cost", "share_pct", cum.alias("cumulative_share_pct")
    ).orderBy("rank")


def quarterly_seasonality(cleaned: DataFrame) -> DataFrame:
    """Mean yearly item cost per calendar quarter and its ratio to the mean quarter."""
    per_year = _keyed(cleaned, ["order_year", "order_quarter"]).groupBy("order_year", "order_quarter").agg(
        money_sum("item_total").alias("cost")
    )
    per_q = per_year.groupBy("order_quarter").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("cost").alias("avg_quarter_cost")
    )
    mean_q = F.avg("avg_quarter_cost").over(Window.partitionBy(F.lit(1)))
    return per_q.withColumn("seasonal_index", F.col("avg_quarter_cost") / mean_q).orderBy("order_quarter")


def customer_revenue_ranking(cleaned: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest capped sales, with distinct orders and lines."""
    per_customer = cleaned.groupBy("order_customer_id").agg(
        money_sum("sales").alias("sales_sum"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    order = [F.desc("sales_sum"), F.asc("order_customer_id")]
    return top_n(per_customer, n, order).select("rank", "order_customer_id", "sales_sum", "n_orders", "n_lines").orderBy("rank")


def order_level_rollup(cleaned: DataFrame) -> DataFrame:
    """One row per order: line count, sums, first order date, shared mode and any late line."""
    return cleaned.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("sales").alias("sales_sum"),
        money_sum("item_total").alias("item_total_sum"),
        money_sum("profit").alias("profit_sum"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity_sum"),
        F.min("order_date").alias("first_order_date"),
        F.when(
            (F.count_if(F.col("shipping_mode").isNull()) == 0)
            & (F.min("shipping_mode") == F.max("shipping_mode")),
            F.min("shipping_mode"),
        ).alias("shipping_mode"),
        F.max("late_delivery_risk").alias("any_late"),
    )
