"""Each job with a SQL statement of its result equals that statement run in DuckDB.

The statements in ``orderlens.plans.reference_sql`` state each result declaratively over
the input tables; DuckDB runs them independently of Spark. The jobs run on the smallest
folder and on the small folder of odd rows (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from orderlens import jobs
from orderlens.plans import reference_sql as sql

from comparing import assert_same_rows, data_root, duck_for

CASES = {
    "standardize_missing": (jobs.standardize_missing, sql.STANDARDIZE_MISSING_SQL),
    "clean_lines_core": (jobs.clean_lines_core, sql.CLEAN_LINES_CORE_SQL),
    "normalize_labels": (jobs.normalize_labels, sql.NORMALIZE_LABELS_SQL),
    "parse_order_dates": (jobs.parse_order_dates, sql.PARSE_ORDER_DATES_SQL),
    "cost_metrics": (jobs.cost_metrics, sql.COST_METRICS_SQL),
    "cap_and_flag": (jobs.cap_and_flag, sql.CAP_AND_FLAG_SQL),
    "quality_checks": (jobs.quality_checks, sql.QUALITY_CHECKS_SQL),
    "kpi_summary": (jobs.kpi_summary, sql.KPI_SUMMARY_SQL),
    "dataset_totals": (jobs.dataset_totals, sql.DATASET_TOTALS_SQL),
    "cost_by_category": (jobs.cost_by_category, sql.COST_BY_CATEGORY_SQL),
    "cost_by_department": (jobs.cost_by_department, sql.COST_BY_DEPARTMENT_SQL),
    "shipping_cost_vs_days": (jobs.shipping_cost_vs_days, sql.SHIPPING_COST_VS_DAYS_SQL),
    "monthly_trend": (jobs.monthly_trend, sql.MONTHLY_TREND_SQL),
    "market_performance": (jobs.market_performance, sql.MARKET_PERFORMANCE_SQL),
    "category_summary": (jobs.category_summary, sql.CATEGORY_SUMMARY_SQL),
    "region_summary": (jobs.region_summary, sql.REGION_SUMMARY_SQL),
    "shipping_summary": (jobs.shipping_summary, sql.SHIPPING_SUMMARY_SQL),
    "monthly_kpi": (jobs.monthly_kpi, sql.MONTHLY_KPI_SQL),
    "department_summary": (jobs.department_summary, sql.DEPARTMENT_SUMMARY_SQL),
    "late_rate_by_mode_market": (jobs.late_rate_by_mode_market, sql.LATE_RATE_BY_MODE_MARKET_SQL),
    "late_delivery_by_customer_region": (jobs.late_delivery_by_customer_region, sql.LATE_DELIVERY_BY_CUSTOMER_REGION_SQL),
    "discount_margin_curve": (jobs.discount_margin_curve, sql.DISCOUNT_MARGIN_CURVE_SQL),
    "profit_after_shipping": (jobs.profit_after_shipping, sql.PROFIT_AFTER_SHIPPING_SQL),
    "delivery_delay_distribution": (jobs.delivery_delay_distribution, sql.DELIVERY_DELAY_DISTRIBUTION_SQL),
    "discount_impact_by_category": (jobs.discount_impact_by_category, sql.DISCOUNT_IMPACT_BY_CATEGORY_SQL),
    "weekday_profile": (jobs.weekday_profile, sql.WEEKDAY_PROFILE_SQL),
    "monthly_cost_growth": (jobs.monthly_cost_growth, sql.MONTHLY_COST_GROWTH_SQL),
    "top_category_share": (jobs.top_category_share, sql.TOP_CATEGORY_SHARE_SQL),
    "quarterly_seasonality": (jobs.quarterly_seasonality, sql.QUARTERLY_SEASONALITY_SQL),
    "customer_revenue_ranking": (jobs.customer_revenue_ranking, sql.CUSTOMER_REVENUE_RANKING_SQL),
    "order_level_rollup": (jobs.order_level_rollup, sql.ORDER_LEVEL_ROLLUP_SQL),
    "upsert_shipping_charges": (jobs.upsert_shipping_charges, sql.UPSERT_SHIPPING_CHARGES_SQL),
    "upsert_line_exports": (jobs.upsert_line_exports, sql.UPSERT_LINE_EXPORTS_SQL),
    "monthly_kpi_restatements": (jobs.monthly_kpi_restatements, sql.MONTHLY_KPI_RESTATEMENTS_SQL),
    "reexport_status_changes": (jobs.reexport_status_changes, sql.REEXPORT_STATUS_CHANGES_SQL),
    "charge_repeat_audit": (jobs.charge_repeat_audit, sql.CHARGE_REPEAT_AUDIT_SQL),
    "carrier_charge_summary": (jobs.carrier_charge_summary, sql.CARRIER_CHARGE_SUMMARY_SQL),
    "high_shipping_share": (jobs.high_shipping_share, sql.HIGH_SHIPPING_SHARE_SQL),
    "shipping_mode_tradeoff": (jobs.shipping_mode_tradeoff, sql.SHIPPING_MODE_TRADEOFF_SQL),
    "carrier_cost_by_mode": (jobs.carrier_cost_by_mode, sql.CARRIER_COST_BY_MODE_SQL),
    "referential_checks": (jobs.referential_checks, sql.REFERENTIAL_CHECKS_SQL),
    "catalog_price_drift": (jobs.catalog_price_drift, sql.CATALOG_PRICE_DRIFT_SQL),
    "product_profit_ranking": (jobs.product_profit_ranking, sql.PRODUCT_PROFIT_RANKING_SQL),
    "repair_missing_costs": (jobs.repair_missing_costs, sql.REPAIR_MISSING_COSTS_SQL),
    "dashboard_cube": (jobs.dashboard_cube, sql.DASHBOARD_CUBE_SQL),
    "yearly_cost_drivers": (jobs.yearly_cost_drivers, sql.YEARLY_COST_DRIVERS_SQL),
    "products_ordered_together": (jobs.products_ordered_together, sql.PRODUCTS_ORDERED_TOGETHER_SQL),
    "unbilled_freight": (jobs.unbilled_freight, sql.UNBILLED_FREIGHT_SQL),
}

FOLDERS = ["sf0.001", "odd"]


def _folder(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, folder):
    data_dir = _folder(folder)
    job, statement = CASES[name]
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    expected = duck_for(data_dir).execute(statement).fetchall()
    assert_same_rows(got, expected)
