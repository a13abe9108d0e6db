"""Approximate statistics against exact brute force, the sample, the CSV export and reports."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import approximate
from orderlens.plans import exports
from orderlens.session import new_path

from comparing import assert_same_rows


def _rank_ok(values: np.ndarray, v: float, q: float, tol: float) -> bool:
    n = len(values)
    below = int((values < v).sum())
    at_or_below = int((values <= v).sum())
    return below <= q * n + tol * n and at_or_below >= q * n - tol * n


def test_approx_quantiles_within_rank_error(spark, small_dir):
    got = jobs.approx_cost_quantiles(spark, small_dir).collect()
    core = jobs.clean_lines_core(spark, small_dir).select("product_price", "item_total", "sales").toPandas()
    assert len(got) == 21
    for r in got:
        values = core[r.column_name].dropna().to_numpy()
        assert _rank_ok(values, r.value, r.q, 0.001), r


def test_approx_quantiles_skip_nan_and_null(spark):
    rows = [(float(i),) for i in range(1000)] + [(None,), (float("nan"),)] * 50
    df = spark.createDataFrame(rows, "x double")
    got = {r.q: r.value for r in approximate.approx_quantiles(df, ["x"], [0.01, 0.5, 0.99]).collect()}
    values = np.arange(1000.0)
    for q, v in got.items():
        assert _rank_ok(values, v, q, 0.001)


def test_approx_caps_match_exact_counts(spark, small_dir):
    got = {r.cap: r for r in jobs.approx_caps(spark, small_dir).collect()}
    m = jobs.cost_metrics(spark, small_dir).select("item_total", "sales").toPandas()
    it, sa = m["item_total"].to_numpy(), m["sales"].to_numpy()
    assert _rank_ok(it, got["item_total_p99"].value, 0.99, 0.001)
    assert _rank_ok(sa, got["sales_p99"].value, 0.99, 0.001)
    capped = np.minimum(it, got["item_total_p99"].value)
    assert _rank_ok(capped, got["item_total_capped_p95"].value, 0.95, 0.001)
    assert got["item_total_p99"].n_above == int((it > got["item_total_p99"].value).sum())
    assert got["sales_p99"].n_above == int((sa > got["sales_p99"].value).sum())
    assert got["item_total_capped_p95"].n_above == int((capped > got["item_total_capped_p95"].value).sum())


def test_approx_distinct_orders_within_five_percent(spark, small_dir):
    got = jobs.approx_distinct_orders_monthly(spark, small_dir).collect()
    exact = (
        jobs.cap_and_flag(spark, small_dir)
        .where("order_year IS NOT NULL AND order_month IS NOT NULL")
        .groupBy("order_year", "order_month")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("d"))
        .collect()
    )
    exact = {(r.order_year, r.order_month): r for r in exact}
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.order_year, r.order_month)]
        assert r.n_lines == e.n
        assert abs(r.approx_orders - e.d) <= 0.05 * e.d


def test_top_products_hold_one_percent(spark, small_dir):
    got = {r.product_id: r.est_lines for r in jobs.approx_top_products(spark, small_dir).collect()}
    counts = jobs.cap_and_flag(spark, small_dir).groupBy("product_id").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * n:
            assert abs(got[r.product_id] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert r.product_id not in got


def test_sample_is_reproducible_subset(spark, small_dir):
    cleaned = jobs.cap_and_flag(spark, small_dir)
    first = [tuple(r) for r in exports.sample_rows(cleaned).collect()]
    again = [tuple(r) for r in exports.sample_rows(cleaned.repartition(3)).collect()]
    assert len(first) == min(1000, cleaned.count())
    assert sorted(map(str, first)) == sorted(map(str, again))
    everything = {str(tuple(r)) for r in cleaned.collect()}
    assert all(str(r) in everything for r in first)
    other = {str(r) for r in exports.sample_rows(cleaned, seed=7).collect()}
    assert other != set(map(str, first))


def test_sample_smaller_table_returns_all(spark):
    df = spark.createDataFrame([(i, "x") for i in range(10)] + [(3, "x")], "a int, b string")
    assert sorted(tuple(r) for r in exports.sample_rows(df, 1000).collect()) == sorted(
        tuple(r) for r in df.collect()
    )


def test_csv_export_round_trips_odd_text(spark):
    # Made-up rows with the text a CSV writer gets wrong: quotes, commas, breaks, padding.
    rows = [
        (1, 'a "quoted", text', "  padded\t", dt.datetime(2024, 2, 29, 23, 59, 1), 1.0 / 3),
        (2, "line\nbreak\r\nend", "São Paulo", None, None),
        (3, "", None, dt.datetime(2021, 1, 1), -0.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, t timestamp_ntz, x double")
    back = exports.export_csv(df, new_path(spark, "csv"))
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


def test_export_cleaned_csv_equals_cleaned(spark, small_dir):
    got = [tuple(r) for r in jobs.export_cleaned_csv(spark, small_dir).collect()]
    expected = [tuple(r) for r in jobs.cap_and_flag(spark, small_dir).collect()]
    assert_same_rows(got, expected)


def test_dashboard_reports_written(spark, small_dir):
    got = {r.report: r.n_rows for r in jobs.write_dashboard_reports(spark, small_dir).collect()}
    assert got["cleaning_summary"] == 8
    assert got["monthly_kpi"] == jobs.monthly_kpi(spark, small_dir).count()
    assert got["category_cost_summary"] == jobs.category_summary(spark, small_dir).count()
    assert len(got) == 6


def test_csv_export_has_files_of_bounded_size(spark):
    df = spark.range(0, 25, 1, 1).withColumn("text", F.lit("two\nlines"))
    back = exports.export_csv(df, new_path(spark, "csv"), rows_per_file=10)
    assert len(back.inputFiles()) == 3
    assert sorted(r["id"] for r in back.collect()) == list(range(25))
