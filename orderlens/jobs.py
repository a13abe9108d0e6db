"""Runnable jobs: each takes a SparkSession and a data folder holding the input tables.

These are the entry points a scheduler calls. Each reads the Parquet tables it needs from the
folder, runs the operators of the package and returns the result as a DataFrame. Jobs that
write (the cleaned table, CSV exports, reports, merges, streams) put their output under the
work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.columns import COST_COLUMNS
from orderlens.operators import cleaning, distribution, profiling, quality, repair
from orderlens.operators.quantiles import exact_quantiles, quantiles_frame
from orderlens.operators import approximate
from orderlens.plans import charges, exports, forecasts, ingest, insights, landed_reports, late_risk
from orderlens.plans import pipeline, planning, prepared, reports, versions
from orderlens.sources import landed as landed_source
from orderlens.operators.upsert import upsert_into
from orderlens.session import materialize, new_path, work_dir
from orderlens.sources import tables


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared.cleaned_lines(spark, tables.table_path(data_dir, "supply_lines"))


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared.prepared_lines(spark, tables.table_path(data_dir, "supply_lines"))


def _current_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges.current_charges(tables.shipping_charges(spark, data_dir))


# Cleaning steps -------------------------------------------------------------------------


def standardize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with NaN and NA tokens made null."""
    return cleaning.standardize_missing(tables.supply_lines(spark, data_dir))


def clean_lines_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop missing costs, fill text, drop exact repeats, keep positive costs."""
    return cleaning.clean_lines_core(tables.supply_lines(spark, data_dir))


def repair_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export with bad costs recomputed from other amounts; returns the repaired lines."""
    written = materialize(repair.repair_costs(standardize_missing(spark, data_dir)), "repaired_lines")
    return written.where(F.size("repaired") > 0).select(
        "line_id", "exported_at", "repaired", "product_price", "sales", "item_total"
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core rows with stripped and re-cased report labels."""
    return cleaning.normalize_labels(clean_lines_core(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised rows with parsed dates, calendar parts and delivery days."""
    from orderlens.operators.features import parse_order_dates as parse

    return parse(normalize_labels(spark, data_dir))


def cost_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with the uncapped cost metrics."""
    return pipeline.uncapped_lines(clean_lines_core(spark, data_dir))


def cap_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table: capped costs and the two flags."""
    return _cleaned(spark, data_dir)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the cleaned table; returns the published rows."""
    root = os.path.join(work_dir(spark), "cleaned_order_lines")
    return pipeline.publish_cleaned(_cleaned(spark, data_dir), root)


def exact_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of the cost columns of the core rows."""
    core = _prepared(spark, data_dir)
    return quantiles_frame(spark, exact_quantiles(core, COST_COLUMNS, [0.25, 0.5, 0.75, 0.95, 0.99]))


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost outliers of the core rows by the three-IQR fences."""
    core = _prepared(spark, data_dir)
    return distribution.iqr_outlier_rows(core, COST_COLUMNS, ["line_id", "exported_at"])


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier counts and fences of the cost columns."""
    core = _prepared(spark, data_dir)
    return distribution.iqr_outlier_summary(core, COST_COLUMNS)


def histogram_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histograms of capped item total, capped sales and row margin."""
    return distribution.histogram(_cleaned(spark, data_dir), ["item_total", "sales", "profit_margin_pct"])


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three validation rules on the cleaned table."""
    return quality.quality_checks(_cleaned(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, with the reason."""
    return profiling.rejected_lines(tables.supply_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each row-removing cleaning step."""
    return profiling.cleaning_audit(tables.supply_lines(spark, data_dir))


# Profiling ------------------------------------------------------------------------------


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw export."""
    return profiling.profile_shape(tables.supply_lines(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns with missing values."""
    return profiling.profile_nulls(tables.supply_lines(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows repeating an earlier row."""
    return profiling.profile_duplicates(tables.supply_lines(spark, data_dir))


def profile_describe_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the raw cost columns."""
    raw = cleaning.standardize_missing(tables.supply_lines(spark, data_dir))
    return distribution.describe(raw, COST_COLUMNS)


def profile_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the raw export; shape, repeats and costs are written beside it."""
    return profiling.write_raw_profile(tables.supply_lines(spark, data_dir), new_path(spark, "raw_profile"))


def describe_derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of unit cost, row margin and discount amount."""
    metrics = _prepared(spark, data_dir)
    return distribution.describe(metrics, ["cost_per_unit", "profit_margin_pct", "discount_amount"])


def value_counts_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of shipping modes and markets, and of the two flags."""
    columns = ["shipping_mode", "market", "high_cost_flag", "high_discount_flag"]
    return reports.value_counts(_cleaned(spark, data_dir), columns)


def missing_value_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells as a percentage of all raw cells."""
    return profiling.missing_value_rate(tables.supply_lines(spark, data_dir))


# Reports --------------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight headline KPIs of the cleaned table."""
    return reports.kpi_summary(_cleaned(spark, data_dir))


def kpi_summary_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs as formatted text rows."""
    return reports.kpi_summary_formatted(kpi_summary(spark, data_dir))


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year range, rows and totals of the cleaned table."""
    return reports.dataset_totals(_cleaned(spark, data_dir))


def cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total item cost per category, ranked."""
    return reports.cost_by_category(_cleaned(spark, data_dir))


def cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total item cost per department, ranked."""
    return reports.cost_by_department(_cleaned(spark, data_dir))


def shipping_cost_vs_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean item cost and delivery days per shipping mode."""
    return reports.shipping_cost_vs_days(_cleaned(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost, sales and profit."""
    return reports.monthly_trend(_cleaned(spark, data_dir))


def market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-market sales, cost, profit and late rate."""
    return reports.market_performance(_cleaned(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category summary."""
    return reports.category_summary(_cleaned(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and region summary."""
    return reports.region_summary(_cleaned(spark, data_dir))


def shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping mode summary."""
    return reports.shipping_summary(_cleaned(spark, data_dir))


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs with weighted margin."""
    return reports.monthly_kpi(_cleaned(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department summary."""
    return reports.department_summary(_cleaned(spark, data_dir))


def late_rate_by_mode_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate and delay per shipping mode and market."""
    return reports.late_rate_by_mode_market(_cleaned(spark, data_dir))


def delivery_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay distribution within each shipping mode."""
    return reports.delivery_delay_distribution(_cleaned(spark, data_dir))


def discount_impact_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts per category."""
    return reports.discount_impact_by_category(_cleaned(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, cost and late rate per weekday."""
    return reports.weekday_profile(_cleaned(spark, data_dir))


def monthly_cost_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of item cost."""
    return reports.monthly_cost_growth(monthly_trend(spark, data_dir))


def top_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories by item cost with their shares."""
    return reports.top_category_share(cost_by_category(spark, data_dir))


def quarterly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average quarterly item cost and seasonal index."""
    return reports.quarterly_seasonality(_cleaned(spark, data_dir))


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top hundred customers by sales."""
    return reports.customer_revenue_ranking(_cleaned(spark, data_dir))


def order_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order."""
    return reports.order_level_rollup(_cleaned(spark, data_dir))


def late_delivery_by_customer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate and delay per customer state and shipping mode."""
    return reports.late_delivery_by_customer_region(_cleaned(spark, data_dir))


def discount_margin_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and profit per category and discount band."""
    return reports.discount_margin_curve(_cleaned(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of year, market, category and shipping mode, with subtotals."""
    return planning.dashboard_cube(_cleaned(spark, data_dir))


def yearly_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's yearly change in item cost by volume, unit cost, new and dropped products."""
    return planning.yearly_cost_drivers(_cleaned(spark, data_dir))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance."""
    return planning.products_ordered_together(_cleaned(spark, data_dir))


# Freight bills and catalog --------------------------------------------------------------


def upsert_shipping_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the freight bills into a current-charges table: the latest billed copy per charge."""
    target = new_path(spark, "current_charges")
    return upsert_into(spark, target, tables.shipping_charges(spark, data_dir), "charge_id", "billed_at")


def upsert_line_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export rows into a current-lines table: the latest exported copy per line."""
    target = new_path(spark, "current_lines")
    return upsert_into(spark, target, tables.supply_lines(spark, data_dir), "line_id", "exported_at")


def merge_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports year by year into a lasting table; returns what each merge changed."""
    return versions.merge_yearly_batches(tables.supply_lines(spark, data_dir), new_path(spark, "merged_lines"))


def monthly_kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals as they stood at the end of each export month."""
    return versions.monthly_restatements(tables.supply_lines(spark, data_dir))


def reexport_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: the sequence of its order states over its exports."""
    return versions.status_changes(tables.supply_lines(spark, data_dir))


def charge_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, versions and null amounts in the freight bills."""
    return charges.charge_repeat_audit(tables.shipping_charges(spark, data_dir))


def carrier_charge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current charges per carrier and charge type."""
    return charges.carrier_charge_summary(_current_charges(spark, data_dir))


def high_shipping_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders with shipping charges above 15% of their value."""
    return insights.high_shipping_share(_cleaned(spark, data_dir), _current_charges(spark, data_dir))


def shipping_mode_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping-cost saving and extra days per mode against Same Day."""
    return insights.shipping_mode_tradeoff(_cleaned(spark, data_dir), _current_charges(spark, data_dir))


def profit_after_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per category once each order's shipping charges are spread over its lines."""
    return insights.profit_after_shipping(_cleaned(spark, data_dir), _current_charges(spark, data_dir))


def unbilled_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose freight is not billed yet at each month end, and what it costs once billed."""
    return planning.unbilled_freight(
        order_level_rollup(spark, data_dir), tables.shipping_charges(spark, data_dir), _current_charges(spark, data_dir)
    )


def carrier_cost_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight billed per shipping mode and carrier, per order and as a share of the mode."""
    return insights.carrier_cost_by_mode(_cleaned(spark, data_dir), _current_charges(spark, data_dir))


def referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown products, mismatched categories and orphan charges."""
    return insights.referential_checks(
        tables.supply_lines(spark, data_dir), tables.product_catalog(spark, data_dir), _current_charges(spark, data_dir)
    )


def catalog_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose line prices differ from the list price."""
    return insights.catalog_price_drift(_cleaned(spark, data_dir), tables.product_catalog(spark, data_dir))


def product_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty products by profit."""
    return insights.product_profit_ranking(_cleaned(spark, data_dir), tables.product_catalog(spark, data_dir))


def outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-total outliers per category."""
    return insights.outliers_by_category(_prepared(spark, data_dir))


# Landed CSV files -------------------------------------------------------------------------


def ingest_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed CSV file into typed order-line records and write the table."""
    return ingest.ingest_landed_csv(tables.landed_files(spark, data_dir), new_path(spark, "landed_records"))


def ingest_landed_csv_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files exactly once, in arrival order, skipping redelivered names."""
    ingester = ingest.IncrementalIngester(spark, new_path(spark, "landed_ingest"))
    return ingester.run(tables.landed_files(spark, data_dir))


def landed_csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files, publish their cleaned table and return all cells of its reports."""
    records = ingest_landed_csv_incremental(spark, data_dir).drop("file_id", "record_no")
    return landed_reports.publish_reports(records, new_path(spark, "landed_reports"))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: records, short records, missing cells, header check, redelivery."""
    return landed_source.file_audit(tables.landed_files(spark, data_dir))


# Approximate statistics -------------------------------------------------------------------


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the core cost columns, rank error within 0.0001 of n."""
    core = _prepared(spark, data_dir)
    return approximate.approx_quantiles(core, COST_COLUMNS, approximate.APPROX_QUANTILES)


def approx_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate caps and high-cost threshold with the rows above each."""
    return approximate.approx_caps(_prepared(spark, data_dir))


def approx_distinct_orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and approximate distinct orders per order month of the cleaned table."""
    cleaned = _cleaned(spark, data_dir).where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
    keys = ["order_year", "order_month"]
    return approximate.approx_distinct_by(cleaned, keys, "order_id", "approx_orders").orderBy(*keys)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of the cleaned lines, with their line counts."""
    return approximate.frequent_values(_cleaned(spark, data_dir), "product_id", 0.01, "est_lines").orderBy(
        F.desc("est_lines"), "product_id"
    )


# Outputs of the cleaned table ---------------------------------------------------------------


def sample_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible uniform sample of a thousand cleaned lines."""
    lines = prepared.keyed_cleaned_lines(spark, tables.table_path(data_dir, "supply_lines"))
    return exports.sample_rows(lines, key=pipeline.ROW_KEY)


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned table, write it as UTF-8 CSV and return the export read back."""
    cleaned = _cleaned(spark, data_dir)
    quality.assert_quality(cleaned)
    return exports.export_csv(cleaned, new_path(spark, "cleaned_order_lines_csv"))


def write_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six dashboard report CSVs from the validated cleaned table; rows per report."""
    cleaned = _cleaned(spark, data_dir)
    quality.assert_quality(cleaned)
    return exports.write_dashboard_reports(cleaned, new_path(spark, "dashboard_reports"))


# Late-delivery risk ---------------------------------------------------------------------


def _with_metrics(scored: DataFrame, name: str, measure: Callable[[DataFrame], dict[str, float]]) -> DataFrame:
    """Write ``scored`` and, beside it as text under ``metrics``, what ``measure`` finds in it."""
    spark = scored.sparkSession
    out = new_path(spark, name)
    scored.write.mode("errorifexists").parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    metrics = measure(written)
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(f"{out}/metrics")
    logging.getLogger(__name__).info("%s: %s", name, metrics)
    return written


def late_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the late-risk model on lines before 2024, score 2024 lines and record the AUC."""
    cleaned = _cleaned(spark, data_dir)
    scored = late_risk.score(late_risk.fit(cleaned), cleaned)
    written = _with_metrics(scored, "late_risk", lambda df: {"area_under_roc": late_risk.area_under_roc(df)})
    return written.select("line_id", "exported_at", "p_late")


def category_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's item cost for the months of 2024 and record the error."""
    monthly = materialize(forecasts.monthly_category_cost(_prepared(spark, data_dir)), "monthly_category_cost")
    forecast = forecasts.category_cost_forecast(monthly)
    written = _with_metrics(forecast, "category_cost", lambda df: forecasts.absolute_errors(df, "forecast_cost"))
    return written.drop("naive_cost")


def shipping_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote the shipping cost of orders placed from 2024 on and record the error."""
    units = forecasts.ordered_units(_cleaned(spark, data_dir))
    orders = order_level_rollup(spark, data_dir)
    quotes = forecasts.shipping_quotes(orders, units, _current_charges(spark, data_dir))
    written = _with_metrics(quotes, "shipping_cost", lambda df: forecasts.absolute_errors(df, "predicted_cost"))
    return written.drop("naive_cost")
