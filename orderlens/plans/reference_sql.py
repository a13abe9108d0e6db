"""Reference SQL of the jobs, for checking them against an independent engine (DuckDB).

Each constant states in plain SQL what one job returns, over views named after the input
tables (``supply_lines``, ``shipping_charges``, ``product_catalog``). ``CLEANED_CTE`` is the
cleaning pipeline as common table expressions; the report queries start from it. Sums of
money add decimals, as the Spark jobs do, so both sides agree to the last digit.
"""

from __future__ import annotations

from orderlens.columns import RAW_COLUMNS
from orderlens.functions.missing import NA_TOKENS

_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


# Month/day/year hour:minute as the export writes it.
EXPORT_DATE = "(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda r: upper(substring(r, 1, 1)) || lower(substring(r, 2))), '')"
    )


def _parse(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{EXPORT_DATE}') THEN try_strptime({x}, '%m/%d/%Y %H:%M') END"


def _money_sum(x: str) -> str:
    return f"CAST(coalesce(sum(CAST({x} AS DECIMAL(30,10))), 0) AS DOUBLE)"


def _money_mean(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(30,10))) AS DOUBLE) / nullif(count({x}), 0)"


def _round2(x: str) -> str:
    return f"(round_even(({x}) * 1e2, 0) / 1e2 + 0.0)"


def _std_column(name: str, typ: str) -> str:
    if typ == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    if typ == "string":
        return f"CASE WHEN {name} IN ({_TOKENS}) THEN NULL ELSE {name} END AS {name}"
    return name


_ALL = ", ".join(n for n, _ in RAW_COLUMNS)
_NO_BENEFIT = ", ".join(n for n, _ in RAW_COLUMNS if n != "benefit_per_order")

STANDARDIZED_SQL = "SELECT " + ", ".join(_std_column(n, t) for n, t in RAW_COLUMNS) + " FROM supply_lines"

_FILLED = ", ".join(
    f"coalesce({n}, 'Unknown') AS {n}" if n in ("customer_city", "customer_state", "product_description") else n
    for n, _ in RAW_COLUMNS
)

CORE_CTE = f"""
std AS ({STANDARDIZED_SQL}),
filled AS (
  SELECT {_FILLED} FROM std
  WHERE product_price IS NOT NULL AND item_total IS NOT NULL AND sales IS NOT NULL
),
core AS (
  SELECT DISTINCT * FROM filled WHERE true
),
core_pos AS (
  SELECT * FROM core WHERE product_price > 0 AND item_total > 0 AND sales > 0
)"""

_LABELS = {
    "shipping_mode": _title(_strip("shipping_mode")),
    "market": f"upper({_strip('market')})",
    "order_region": _title(_strip("order_region")),
    "category_name": _strip("category_name"),
    "department_name": _strip("department_name"),
}
_LABEL_REPLACE = ", ".join(f"{expr} AS {name}" for name, expr in _LABELS.items())

METRICS_CTE = CORE_CTE + f""",
normalized AS (
  SELECT * REPLACE ({_LABEL_REPLACE}) FROM core_pos
),
dated AS (
  SELECT * REPLACE ({_parse('order_date')} AS order_date, {_parse('shipping_date')} AS shipping_date),
    CAST(year({_parse('order_date')}) AS INTEGER) AS order_year,
    CAST(month({_parse('order_date')}) AS INTEGER) AS order_month,
    CAST(quarter({_parse('order_date')}) AS INTEGER) AS order_quarter,
    dayname({_parse('order_date')}) AS order_day_of_week,
    days_real AS actual_delivery_days,
    days_scheduled AS scheduled_delivery_days,
    days_real - days_scheduled AS delivery_delay
  FROM normalized
),
metrics AS (
  SELECT *,
    item_total / nullif(CAST(quantity AS DOUBLE), 0) AS cost_per_unit,
    order_profit AS profit,
    order_profit / nullif(sales, 0) * 1e2 AS profit_margin_pct,
    sales_per_customer AS revenue_per_customer,
    product_price * quantity * discount_rate AS discount_amount,
    CASE WHEN item_total > 0 AND item_total <= 100 THEN 'Low'
         WHEN item_total > 100 AND item_total <= 500 THEN 'Medium'
         WHEN item_total > 500 THEN 'High' END AS cost_category,
    late_delivery_risk AS is_late,
    CASE WHEN quantity > 0 AND quantity <= 1 THEN 'Single'
         WHEN quantity > 1 AND quantity <= 3 THEN 'Small'
         WHEN quantity > 3 AND quantity <= 10 THEN 'Medium'
         WHEN quantity > 10 THEN 'Bulk' END AS order_size
  FROM dated
)"""

_DERIVED = (
    "order_year, order_month, order_quarter, order_day_of_week, actual_delivery_days, "
    "scheduled_delivery_days, delivery_delay, cost_per_unit, profit, profit_margin_pct, "
    "revenue_per_customer, discount_amount, cost_category, is_late, order_size"
)

CLEANED_CTE = METRICS_CTE + f""",
caps AS (
  SELECT quantile_cont(item_total, 0.99) AS cap_total, quantile_cont(sales, 0.99) AS cap_sales FROM metrics
),
capped AS (
  SELECT m.* REPLACE (
      CASE WHEN m.item_total > c.cap_total THEN c.cap_total ELSE m.item_total END AS item_total,
      CASE WHEN m.sales > c.cap_sales THEN c.cap_sales ELSE m.sales END AS sales)
  FROM metrics m CROSS JOIN caps c
),
flag_cut AS (SELECT quantile_cont(item_total, 0.95) AS p95 FROM capped),
cleaned AS (
  SELECT {_NO_BENEFIT}, {_DERIVED},
    CASE WHEN item_total > (SELECT p95 FROM flag_cut) THEN 'High' ELSE 'Normal' END AS high_cost_flag,
    CASE WHEN discount_rate > 0.2 THEN 'High Discount' ELSE 'Normal' END AS high_discount_flag
  FROM capped
)"""


def with_cleaned(select: str, ctes: str = "") -> str:
    """A query over the cleaned table, with optional further common table expressions."""
    more = f",\n{ctes}" if ctes else ""
    return f"WITH {CLEANED_CTE}{more}\n{select}"


def with_metrics(select: str) -> str:
    """A query over the uncapped metric rows."""
    return f"WITH {METRICS_CTE}\n{select}"


def with_core(select: str) -> str:
    """A query over the core cleaned rows (``core_pos``)."""
    return f"WITH {CORE_CTE}\n{select}"


CLEAN_LINES_CORE_SQL = with_core(f"SELECT {_ALL} FROM core_pos")
STANDARDIZE_MISSING_SQL = STANDARDIZED_SQL
NORMALIZE_LABELS_SQL = with_metrics(f"SELECT {_ALL} FROM normalized")
PARSE_ORDER_DATES_SQL = with_metrics(
    f"SELECT {_ALL}, order_year, order_month, order_quarter, order_day_of_week, actual_delivery_days, "
    "scheduled_delivery_days, delivery_delay FROM dated"
)
COST_METRICS_SQL = with_metrics(f"SELECT {_ALL}, {_DERIVED} FROM metrics")
CAP_AND_FLAG_SQL = with_cleaned("SELECT * FROM cleaned")

MONTHLY_KPI_SQL = with_cleaned(f"""
SELECT order_year, order_month,
  {_money_sum('item_total')} AS item_total_sum, {_money_sum('sales')} AS sales_sum,
  {_money_sum('profit')} AS profit_sum, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum,
  avg(late_delivery_risk) AS late_delivery_risk_mean,
  {_round2(f"{_money_sum('profit')} / nullif({_money_sum('sales')}, 0) * 1e2")} AS weighted_margin_pct
FROM cleaned WHERE order_year IS NOT NULL AND order_month IS NOT NULL
GROUP BY order_year, order_month""")

REGION_SUMMARY_SQL = with_cleaned(f"""
SELECT market, order_region,
  {_money_sum('item_total')} AS item_total_sum, {_money_sum('sales')} AS sales_sum,
  {_money_sum('profit')} AS profit_sum, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum,
  avg(late_delivery_risk) AS late_delivery_risk_mean,
  {_round2(f"{_money_sum('profit')} / nullif({_money_sum('sales')}, 0) * 1e2")} AS weighted_margin_pct
FROM cleaned WHERE market IS NOT NULL AND order_region IS NOT NULL
GROUP BY market, order_region""")

DEPARTMENT_SUMMARY_SQL = with_cleaned(f"""
SELECT department_name,
  {_money_sum('item_total')} AS item_total_sum, {_money_sum('sales')} AS sales_sum,
  {_money_sum('profit')} AS profit_sum, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum,
  {_round2(f"{_money_sum('profit')} / nullif({_money_sum('sales')}, 0) * 1e2")} AS weighted_margin_pct
FROM cleaned WHERE department_name IS NOT NULL
GROUP BY department_name""")

KPI_SUMMARY_SQL = with_cleaned(f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders, {_money_sum('sales')} AS total_revenue,
  {_money_sum('item_total')} AS total_cost, {_money_sum('profit')} AS total_profit,
  {_money_mean('sales')} AS avg_order_value, {_money_mean('item_total')} AS avg_cost_per_order,
  {_money_mean('profit_margin_pct')} AS avg_profit_margin_pct,
  CAST(coalesce(sum(late_delivery_risk), 0) AS DOUBLE) * 1e2 / nullif(count(*), 0) AS late_delivery_rate_pct
FROM cleaned""")

DATASET_TOTALS_SQL = with_cleaned(f"""
SELECT min(order_year) AS first_year, max(order_year) AS last_year, CAST(count(*) AS BIGINT) AS n_rows,
  {_money_sum('sales')} AS total_sales, {_money_sum('profit')} AS total_profit
FROM cleaned""")

COST_BY_CATEGORY_SQL = with_cleaned(f"""
SELECT category_name, {_money_sum('item_total')} AS total_cost,
  CAST(row_number() OVER (ORDER BY {_money_sum('item_total')} DESC, category_name) AS INTEGER) AS rank
FROM cleaned WHERE category_name IS NOT NULL GROUP BY category_name""")

COST_BY_DEPARTMENT_SQL = with_cleaned(f"""
SELECT department_name, {_money_sum('item_total')} AS total_cost,
  CAST(row_number() OVER (ORDER BY {_money_sum('item_total')} DESC, department_name) AS INTEGER) AS rank
FROM cleaned WHERE department_name IS NOT NULL GROUP BY department_name""")

SHIPPING_COST_VS_DAYS_SQL = with_cleaned(f"""
SELECT shipping_mode, {_money_mean('item_total')} AS avg_cost, avg(actual_delivery_days) AS avg_delivery_days,
  CAST(row_number() OVER (ORDER BY {_money_mean('item_total')} ASC NULLS LAST, shipping_mode) AS INTEGER) AS rank
FROM cleaned WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode""")

MONTHLY_TREND_SQL = with_cleaned(f"""
SELECT order_year, order_month, {_money_sum('item_total')} AS total_cost, {_money_sum('sales')} AS total_sales,
  {_money_sum('profit')} AS total_profit,
  CAST(order_year AS VARCHAR) || '-' || lpad(CAST(order_month AS VARCHAR), 2, '0') AS year_month
FROM cleaned WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY order_year, order_month""")

MARKET_PERFORMANCE_SQL = with_cleaned(f"""
SELECT market, {_round2(_money_sum('sales'))} AS sales_sum, {_round2(_money_sum('item_total'))} AS item_total_sum,
  {_round2(_money_sum('profit'))} AS profit_sum, {_round2('avg(late_delivery_risk)')} AS late_delivery_risk_mean
FROM cleaned WHERE market IS NOT NULL GROUP BY market""")

CATEGORY_SUMMARY_SQL = with_cleaned(f"""
SELECT category_name, {_round2(_money_sum('item_total'))} AS item_total_sum,
  {_round2(_money_mean('item_total'))} AS item_total_mean, CAST(count(item_total) AS BIGINT) AS item_total_count,
  {_round2(_money_sum('sales'))} AS sales_sum, {_round2(_money_mean('sales'))} AS sales_mean,
  {_round2(_money_sum('profit'))} AS profit_sum, {_round2(_money_mean('profit_margin_pct'))} AS profit_margin_pct_mean,
  {_round2('avg(late_delivery_risk)')} AS late_delivery_risk_mean
FROM cleaned WHERE category_name IS NOT NULL GROUP BY category_name""")

SHIPPING_SUMMARY_SQL = with_cleaned(f"""
SELECT shipping_mode, CAST(count(item_total) AS BIGINT) AS item_total_count,
  {_round2(_money_sum('item_total'))} AS item_total_sum, {_round2(_money_mean('item_total'))} AS item_total_mean,
  {_round2('avg(actual_delivery_days)')} AS actual_delivery_days_mean, {_round2('avg(delivery_delay)')} AS delivery_delay_mean,
  {_round2('avg(late_delivery_risk)')} AS late_delivery_risk_mean,
  {_round2(_money_mean('profit_margin_pct'))} AS profit_margin_pct_mean
FROM cleaned WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode""")

LATE_RATE_BY_MODE_MARKET_SQL = with_cleaned("""
SELECT shipping_mode, market, CAST(count(*) AS BIGINT) AS n_lines, avg(late_delivery_risk) AS late_rate,
  avg(delivery_delay) AS avg_delay
FROM cleaned WHERE shipping_mode IS NOT NULL AND market IS NOT NULL GROUP BY shipping_mode, market""")

LATE_DELIVERY_BY_CUSTOMER_REGION_SQL = with_cleaned("""
SELECT customer_state, shipping_mode, CAST(count(*) AS BIGINT) AS n_lines, avg(late_delivery_risk) AS late_rate,
  avg(delivery_delay) AS avg_delay
FROM cleaned WHERE shipping_mode IS NOT NULL AND customer_state IS NOT NULL GROUP BY customer_state, shipping_mode""")

DISCOUNT_MARGIN_CURVE_SQL = with_cleaned(f"""
SELECT category_name, CASE WHEN discount_rate <= 0 THEN '0%' WHEN discount_rate <= 5e-2 THEN '0-5%'
    WHEN discount_rate <= 1e-1 THEN '5-10%' WHEN discount_rate <= 15e-2 THEN '10-15%'
    WHEN discount_rate <= 2e-1 THEN '15-20%' ELSE 'over 20%' END AS discount_band,
  CAST(count(*) AS BIGINT) AS n_lines, {_money_mean('profit_margin_pct')} AS profit_margin_pct_mean,
  {_money_sum('profit')} AS profit_sum
FROM cleaned WHERE category_name IS NOT NULL AND discount_rate IS NOT NULL GROUP BY 1, 2""")

DELIVERY_DELAY_DISTRIBUTION_SQL = with_cleaned("""
SELECT shipping_mode, delivery_delay, CAST(count(*) AS BIGINT) AS n_lines,
  count(*) * 1e2 / sum(count(*)) OVER (PARTITION BY shipping_mode) AS share_pct
FROM cleaned WHERE shipping_mode IS NOT NULL AND delivery_delay IS NOT NULL GROUP BY shipping_mode, delivery_delay""")

DISCOUNT_IMPACT_BY_CATEGORY_SQL = with_cleaned(f"""
SELECT category_name, CAST(count(*) AS BIGINT) AS n_lines, {_money_sum('discount_amount')} AS discount_amount_sum,
  {_money_mean('discount_rate')} AS discount_rate_mean,
  CAST(count(*) FILTER (WHERE high_discount_flag = 'High Discount') AS BIGINT) AS n_high_discount
FROM cleaned WHERE category_name IS NOT NULL GROUP BY category_name""")

WEEKDAY_PROFILE_SQL = with_cleaned(f"""
SELECT order_day_of_week, CAST(count(*) AS BIGINT) AS n_lines, {_money_sum('item_total')} AS item_total_sum,
  avg(late_delivery_risk) AS late_rate
FROM cleaned WHERE order_day_of_week IS NOT NULL GROUP BY order_day_of_week""")

MONTHLY_COST_GROWTH_SQL = with_cleaned(f"""
, trend AS (
  SELECT order_year, order_month, {_money_sum('item_total')} AS total_cost
  FROM cleaned WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY order_year, order_month
)
SELECT t.order_year, t.order_month, t.total_cost, p.total_cost AS prev_total_cost,
  CASE WHEN p.total_cost <> 0 THEN 1e2 * (t.total_cost - p.total_cost) / p.total_cost END AS mom_change_pct
FROM trend t LEFT JOIN trend p
  ON p.order_year * 12 + p.order_month = t.order_year * 12 + t.order_month - 1""")

TOP_CATEGORY_SHARE_SQL = with_cleaned(f"""
, by_cat AS (
  SELECT category_name, {_money_sum('item_total')} AS total_cost FROM cleaned
  WHERE category_name IS NOT NULL GROUP BY category_name
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_cost DESC, category_name) AS rank,
    1e2 * total_cost / sum(total_cost) OVER () AS share_pct FROM by_cat
)
SELECT CAST(rank AS INTEGER) AS rank, category_name, total_cost, share_pct,
  sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share_pct
FROM ranked WHERE rank <= 3""")

QUARTERLY_SEASONALITY_SQL = with_cleaned(f"""
, per_year AS (
  SELECT order_year, order_quarter, {_money_sum('item_total')} AS cost FROM cleaned
  WHERE order_year IS NOT NULL AND order_quarter IS NOT NULL GROUP BY order_year, order_quarter
), per_q AS (
  SELECT order_quarter, CAST(count(*) AS BIGINT) AS n_years, avg(cost) AS avg_quarter_cost FROM per_year GROUP BY order_quarter
)
SELECT order_quarter, n_years, avg_quarter_cost, avg_quarter_cost / avg(avg_quarter_cost) OVER () AS seasonal_index
FROM per_q""")

CUSTOMER_REVENUE_RANKING_SQL = with_cleaned(f"""
, per_c AS (
  SELECT order_customer_id, {_money_sum('sales')} AS sales_sum, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
    CAST(count(*) AS BIGINT) AS n_lines FROM cleaned GROUP BY order_customer_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales_sum DESC, order_customer_id) AS INTEGER) AS rank, * FROM per_c
) WHERE rank <= 100""")

ORDER_LEVEL_ROLLUP_SQL = with_cleaned(f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS n_lines, {_money_sum('sales')} AS sales_sum,
  {_money_sum('item_total')} AS item_total_sum, {_money_sum('profit')} AS profit_sum,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum, min(order_date) AS first_order_date,
  CASE WHEN count(*) FILTER (WHERE shipping_mode IS NULL) = 0 AND min(shipping_mode) = max(shipping_mode)
       THEN min(shipping_mode) END AS shipping_mode,
  max(late_delivery_risk) AS any_late
FROM cleaned GROUP BY order_id""")

QUALITY_CHECKS_SQL = with_cleaned("""
SELECT 'cost_not_null' AS rule, CAST(count(*) FILTER (WHERE product_price IS NULL OR item_total IS NULL OR sales IS NULL) AS BIGINT) AS violations FROM cleaned
UNION ALL
SELECT 'cost_non_negative', CAST(count(*) FILTER (WHERE NOT coalesce(product_price >= 0 AND item_total >= 0 AND sales >= 0, false)) AS BIGINT) FROM cleaned
UNION ALL
SELECT 'sales_cover_total', CAST(count(*) FILTER (WHERE NOT coalesce(sales >= item_total, false)) AS BIGINT) FROM cleaned""")
QUALITY_CHECKS_SQL = f"SELECT rule, violations, violations = 0 AS passed FROM ({QUALITY_CHECKS_SQL})"

_CURRENT_CHARGES = """current_charges AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY billed_at DESC, charge_id, order_id NULLS FIRST,
      charge_type NULLS FIRST, carrier NULLS FIRST, amount NULLS FIRST, billed_at, invoice_ref NULLS FIRST) AS rn
    FROM shipping_charges
  ) WHERE rn = 1
)"""

UPSERT_SHIPPING_CHARGES_SQL = f"WITH {_CURRENT_CHARGES} SELECT * FROM current_charges"

_ORDER_ALL_LINES = ", ".join(f"{n} ASC NULLS FIRST" for n, _ in RAW_COLUMNS)
UPSERT_LINE_EXPORTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC, {_ORDER_ALL_LINES}) AS rn
  FROM supply_lines
) WHERE rn = 1"""

CHARGE_REPEAT_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipping_charges)) AS BIGINT) AS n_exact_repeats,
  CAST((SELECT count(*) FROM (SELECT charge_id FROM (SELECT DISTINCT * FROM shipping_charges) GROUP BY charge_id HAVING count(*) >= 2)) AS BIGINT) AS n_multi_version,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n_null_amount
FROM shipping_charges"""

CARRIER_CHARGE_SUMMARY_SQL = f"""WITH {_CURRENT_CHARGES}
SELECT lower({_strip('carrier')}) AS carrier_key, lower({_strip('charge_type')}) AS charge_type_key,
  CAST(count(*) AS BIGINT) AS n_charges, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
  {_money_sum('amount')} AS amount_sum, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n_null_amount
FROM current_charges GROUP BY 1, 2"""

HIGH_SHIPPING_SHARE_SQL = with_cleaned(f""",
{_CURRENT_CHARGES},
orders AS (SELECT order_id, {_money_sum('sales')} AS order_value FROM cleaned GROUP BY order_id),
ship AS (SELECT order_id, {_money_sum('amount')} AS shipping_cost FROM current_charges GROUP BY order_id)
SELECT CAST(count(*) AS BIGINT) AS n_orders,
  CAST(count(*) FILTER (WHERE coalesce(s.shipping_cost, 0) > 0.15 * o.order_value) AS BIGINT) AS n_high,
  count(*) FILTER (WHERE coalesce(s.shipping_cost, 0) > 0.15 * o.order_value) * 1e2 / nullif(count(*), 0) AS high_pct
FROM orders o LEFT JOIN ship s USING (order_id)""")

PROFIT_AFTER_SHIPPING_SQL = with_cleaned(f""",
{_CURRENT_CHARGES},
ship AS (SELECT order_id, {_money_sum('amount')} AS shipping_cost FROM current_charges GROUP BY order_id),
lines AS (
  SELECT c.category_name, c.sales, c.profit,
    coalesce(s.shipping_cost, 0) * c.sales / sum(c.sales) OVER (PARTITION BY c.order_id) AS shipping
  FROM cleaned c LEFT JOIN ship s USING (order_id)
), sums AS (
  SELECT category_name, CAST(count(*) AS BIGINT) AS n_lines, {_money_sum('sales')} AS sales_sum,
    {_money_sum('profit')} AS profit_sum, {_money_sum('shipping')} AS shipping_cost_sum
  FROM lines WHERE category_name IS NOT NULL GROUP BY category_name
)
SELECT *, profit_sum - shipping_cost_sum AS profit_after_shipping,
  1e2 * (profit_sum - shipping_cost_sum) / nullif(sales_sum, 0) AS margin_after_shipping_pct
FROM sums""")

SHIPPING_MODE_TRADEOFF_SQL = with_cleaned(f""",
{_CURRENT_CHARGES},
orders AS (
  SELECT order_id, min(shipping_mode) AS shipping_mode, sum(actual_delivery_days) AS days_sum,
    count(actual_delivery_days) AS days_n
  FROM cleaned GROUP BY order_id
  HAVING count(*) FILTER (WHERE shipping_mode IS NULL) = 0 AND min(shipping_mode) = max(shipping_mode)
),
ship AS (SELECT order_id, {_money_sum('amount')} AS shipping_cost FROM current_charges GROUP BY order_id),
per_mode AS (
  SELECT o.shipping_mode, CAST(count(*) AS BIGINT) AS n_orders,
    {_money_sum('coalesce(s.shipping_cost, 0)')} / count(*) AS avg_shipping_cost,
    CAST(sum(days_sum) AS DOUBLE) / nullif(sum(days_n), 0) AS avg_delivery_days
  FROM orders o LEFT JOIN ship s USING (order_id) GROUP BY o.shipping_mode
)
SELECT shipping_mode, n_orders, avg_shipping_cost, avg_delivery_days,
  1e2 * (1 - avg_shipping_cost / nullif(max(CASE WHEN shipping_mode = 'Same Day' THEN avg_shipping_cost END) OVER (), 0)) AS cost_saving_pct,
  avg_delivery_days - max(CASE WHEN shipping_mode = 'Same Day' THEN avg_delivery_days END) OVER () AS extra_days
FROM per_mode""")

REFERENTIAL_CHECKS_SQL = f"""WITH {_CURRENT_CHARGES}
SELECT 'line_product_known' AS rule, CAST(count(*) AS BIGINT) AS n_checked,
  CAST(count(*) FILTER (WHERE c.product_id IS NULL) AS BIGINT) AS violations
FROM supply_lines l LEFT JOIN product_catalog c ON l.product_id = c.product_id
UNION ALL
SELECT 'line_category_matches', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE l.category_id IS DISTINCT FROM c.category_id OR l.department_id IS DISTINCT FROM c.department_id) AS BIGINT)
FROM supply_lines l JOIN product_catalog c ON l.product_id = c.product_id
UNION ALL
SELECT 'charge_order_known', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM supply_lines)) AS BIGINT)
FROM current_charges"""

CATALOG_PRICE_DRIFT_SQL = with_cleaned("""
SELECT c.product_id, c.product_name, c.list_price, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE l.product_price IS DISTINCT FROM c.list_price) AS BIGINT) AS n_drift,
  min(l.product_price) AS min_price, max(l.product_price) AS max_price
FROM cleaned l JOIN product_catalog c ON l.product_id = c.product_id
GROUP BY c.product_id, c.product_name, c.list_price
HAVING count(*) FILTER (WHERE l.product_price IS DISTINCT FROM c.list_price) > 0""")

PRODUCT_PROFIT_RANKING_SQL = with_cleaned(f"""
, per_p AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS n_lines, {_money_sum('item_total')} AS item_total_sum,
    {_money_sum('profit')} AS profit_sum FROM cleaned GROUP BY product_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY profit_sum DESC, product_id) AS INTEGER) AS rank, * FROM per_p
)
SELECT r.rank, r.product_id, c.product_name, r.n_lines, r.item_total_sum, r.profit_sum
FROM ranked r LEFT JOIN product_catalog c USING (product_id) WHERE r.rank <= 20""")

CARRIER_COST_BY_MODE_SQL = with_cleaned(f""",
{_CURRENT_CHARGES},
orders AS (
  SELECT order_id, min(shipping_mode) AS shipping_mode FROM cleaned GROUP BY order_id
  HAVING count(*) FILTER (WHERE shipping_mode IS NULL) = 0 AND min(shipping_mode) = max(shipping_mode)
),
per_carrier AS (
  SELECT order_id, lower({_strip('carrier')}) AS carrier_key, {_money_sum('amount')} AS amount
  FROM current_charges GROUP BY 1, 2
),
per_pair AS (
  SELECT o.shipping_mode, c.carrier_key, CAST(count(*) AS BIGINT) AS n_orders, {_money_sum('c.amount')} AS amount_sum
  FROM orders o JOIN per_carrier c USING (order_id) GROUP BY 1, 2
)
SELECT shipping_mode, carrier_key, n_orders, amount_sum, amount_sum / n_orders AS avg_amount_per_order,
  amount_sum * 1e2 / nullif(sum(amount_sum) OVER (PARTITION BY shipping_mode), 0) AS share_pct
FROM per_pair""")


MONTHLY_KPI_RESTATEMENTS_SQL = f"""
WITH versions AS (SELECT *, year(exported_at) * 12 + month(exported_at) - 1 AS m FROM supply_lines),
months AS (SELECT DISTINCT m AS as_of FROM versions),
standing AS (
  SELECT as_of, versions.*,
    row_number() OVER (PARTITION BY as_of, line_id ORDER BY exported_at DESC, {_ORDER_ALL_LINES}) AS rn
  FROM months JOIN versions ON m <= as_of),
counted AS (
  SELECT as_of, {_parse('order_date')} AS ordered, item_total, sales, order_profit FROM standing
  WHERE rn = 1 AND product_price > 0 AND item_total > 0 AND sales > 0
    AND NOT isnan(product_price) AND NOT isnan(item_total) AND NOT isnan(sales))
SELECT as_of // 12 AS export_year, as_of % 12 + 1 AS export_month, year(ordered) AS order_year,
  month(ordered) AS order_month, count(*) AS n_lines, {_money_sum('item_total')} AS item_total_sum,
  {_money_sum('sales')} AS sales_sum, {_money_sum('CASE WHEN NOT isnan(order_profit) THEN order_profit END')} AS profit_sum
FROM counted WHERE ordered IS NOT NULL GROUP BY ALL"""

REEXPORT_STATUS_CHANGES_SQL = f"""
WITH exports AS (
  SELECT line_id, exported_at, CASE WHEN order_status NOT IN ({_TOKENS}) THEN order_status END AS status,
    row_number() OVER (PARTITION BY line_id, exported_at ORDER BY {_ORDER_ALL_LINES}) AS rn
  FROM supply_lines),
neighbours AS (
  SELECT *, lag(status) OVER w AS before, row_number() OVER w AS place
  FROM exports WHERE rn = 1 WINDOW w AS (PARTITION BY line_id ORDER BY exported_at))
SELECT line_id, count(*) AS n_exports, list(status ORDER BY exported_at) AS statuses,
  count(*) FILTER (WHERE place > 1 AND status IS DISTINCT FROM before) AS n_changes,
  min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM neighbours GROUP BY line_id"""

DASHBOARD_CUBE_SQL = with_cleaned(f"""
SELECT order_year, market, category_name, shipping_mode, count(*) AS n_lines,
  count(DISTINCT order_id) AS n_orders, count(DISTINCT order_customer_id) AS n_customers,
  {_money_sum('item_total')} AS item_total_sum, {_money_sum('sales')} AS sales_sum,
  {_money_sum('profit')} AS profit_sum, avg(late_delivery_risk) AS late_rate
FROM cleaned GROUP BY CUBE (order_year, market, category_name, shipping_mode)
HAVING (grouping(order_year) = 1 OR order_year IS NOT NULL) AND (grouping(market) = 1 OR market IS NOT NULL)
  AND (grouping(category_name) = 1 OR category_name IS NOT NULL)
  AND (grouping(shipping_mode) = 1 OR shipping_mode IS NOT NULL)""")

YEARLY_COST_DRIVERS_SQL = with_cleaned(f""",
sold AS (
  SELECT product_id, category_name, order_year AS y, {_money_sum('item_total')} AS cost, sum(quantity) AS units
  FROM cleaned WHERE quantity > 0 AND order_year IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
),
years AS (SELECT DISTINCT y FROM sold WHERE y - 1 IN (SELECT y FROM sold)),
both_years AS (
  SELECT coalesce(n.category_name, p.category_name) AS category_name, coalesce(n.y, p.y + 1) AS y,
    n.cost, n.units, p.cost AS prev_cost, p.units AS prev_units
  FROM sold n FULL JOIN sold p ON n.product_id = p.product_id AND n.category_name = p.category_name AND n.y = p.y + 1
)
SELECT category_name, CAST(y AS INTEGER) AS order_year, coalesce(sum(cost), 0) AS cost, coalesce(sum(prev_cost), 0) AS prev_cost,
  coalesce(sum((units - prev_units) * prev_cost / prev_units), 0) AS volume_effect,
  coalesce(sum((cost / units - prev_cost / prev_units) * units), 0) AS unit_cost_effect,
  coalesce(sum(cost) FILTER (WHERE prev_cost IS NULL), 0) AS new_effect,
  coalesce(-sum(prev_cost) FILTER (WHERE cost IS NULL), 0) AS dropped_effect
FROM both_years WHERE y IN (SELECT y FROM years) GROUP BY category_name, y""")

PRODUCTS_ORDERED_TOGETHER_SQL = with_cleaned(""",
held AS (SELECT DISTINCT order_id, product_id FROM cleaned),
alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
  CAST(n_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM cleaned) / (a.n * b.n) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b""")

UNBILLED_FREIGHT_SQL = with_cleaned(f""",
{_CURRENT_CHARGES},
placed AS (
  SELECT order_id, date_trunc('month', min(order_date)) AS m FROM cleaned
  GROUP BY order_id HAVING min(order_date) IS NOT NULL
),
billed AS (
  SELECT order_id, date_trunc('month', min(billed_at)) AS billed FROM shipping_charges
  WHERE lower({_strip('charge_type')}) = 'freight' GROUP BY order_id
),
amounts AS (
  SELECT order_id, {_money_sum('amount')} AS amount FROM current_charges
  WHERE lower({_strip('charge_type')}) = 'freight' GROUP BY order_id
),
months AS (SELECT DISTINCT m AS as_of FROM placed)
SELECT CAST(year(as_of) AS INTEGER) AS year, CAST(month(as_of) AS INTEGER) AS month, count(*) AS n_orders,
  count(*) FILTER (WHERE billed > as_of) AS n_billed_later, count(*) FILTER (WHERE billed IS NULL) AS n_never_billed,
  coalesce(sum(amount) FILTER (WHERE billed > as_of), 0) AS later_billed_sum
FROM months JOIN placed ON m <= as_of LEFT JOIN billed USING (order_id) LEFT JOIN amounts USING (order_id)
GROUP BY as_of""")

REPAIR_MISSING_COSTS_SQL = f"""
WITH std AS ({STANDARDIZED_SQL}),
totals AS (SELECT *, CASE WHEN item_total > 0 THEN item_total ELSE sales_per_customer END AS new_total FROM std),
sold AS (SELECT *, CASE WHEN sales > 0 THEN sales ELSE new_total + discount END AS new_sales FROM totals),
priced AS (
  SELECT *, CASE WHEN product_price > 0 THEN product_price ELSE new_sales / nullif(quantity, 0) END AS new_price FROM sold
)
SELECT line_id, exported_at,
  list_filter([CASE WHEN coalesce(product_price <= 0, true) THEN 'product_price' END,
    CASE WHEN coalesce(sales <= 0, true) THEN 'sales' END,
    CASE WHEN coalesce(item_total <= 0, true) THEN 'item_total' END], lambda c: c IS NOT NULL) AS repaired,
  new_price AS product_price, new_sales AS sales, new_total AS item_total
FROM priced
WHERE new_price > 0 AND new_sales > 0 AND new_total > 0
  AND NOT coalesce(product_price > 0 AND sales > 0 AND item_total > 0, false)"""
