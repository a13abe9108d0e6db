"""Category cost forecasts and shipping quotes: hand-worked rows, error against naive forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import forecasts


def test_forecast_is_trend_times_shares(spark):
    """Totals of 300 and 400 lead to 500; A holds 3/7 of past cost, March 5/7."""
    rows = [("A", 2022, 3, 100.0), ("B", 2022, 3, 200.0), ("A", 2023, 3, 200.0), ("B", 2023, 5, 200.0)]
    rows += [("A", 2024, 3, 70.0), ("new", 2024, 3, 9.0)]
    monthly = spark.createDataFrame(rows, "category_name string, order_year int, order_month int, cost double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in forecasts.category_cost_forecast(monthly).collect()}
    assert len(got) == 24 and {name for name, _ in got} == {"A", "B"}
    assert got["A", 3] == (pytest.approx(500 * 3 / 7 * 5 / 7), 200.0, 70.0)
    assert got["B", 5] == (pytest.approx(500 * 4 / 7 * 2 / 7), 200.0, 0.0)
    assert got["B", 1] == (0.0, 0.0, 0.0)
    later = monthly.withColumn("cost", F.when(F.col("order_year") == 2024, 1e6).otherwise(F.col("cost")))
    changed = {(r[0], r[1]): r[2] for r in forecasts.category_cost_forecast(later).collect()}
    assert changed == {key: values[0] for key, values in got.items()}
    assert forecasts.category_cost_forecast(monthly.limit(0)).count() == 0


def test_quotes_follow_the_rate_card_of_the_mode(spark):
    past, now = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)
    orders = [(1, "Air", past), (2, "Air", past), (3, None, past), (4, "Air", past)]
    orders += [(11, "Air", now), (12, None, now), (13, "Sea", now), (14, "Air", None)]
    units = [(1, 1), (2, 3), (3, 5), (4, 99), (11, 10), (12, 1), (13, 1), (14, 1)]
    charges = [(1, 7.0), (2, 10.0), (2, 1.0), (2, None), (3, 6.0), (4, None), (11, 20.0), (11, -1.0), (12, None)]
    quotes = forecasts.shipping_quotes(
        spark.createDataFrame(orders, "order_id bigint, shipping_mode string, first_order_date timestamp_ntz"),
        spark.createDataFrame(units, "order_id bigint, units bigint"),
        spark.createDataFrame(charges, "order_id bigint, amount double"),
    )
    got = {r.order_id: tuple(r)[1:] for r in quotes.collect()}
    # Air: 5 an order and 2 a unit; no mode: one order at 6; Sea: the mean of 7, 11 and 6.
    assert got == {11: (pytest.approx(25.0), 9.0, 19.0), 12: (6.0, 6.0, None), 13: (8.0, 8.0, None)}


def test_quotes_read_each_order_once(spark):
    """Rate cards, the mean and the quotes share one join of orders, units and bills."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    days = [dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)]
    schema = "order_id bigint, shipping_mode string, first_order_date timestamp_ntz"
    orders = spark.createDataFrame([(i, "Air", days[i % 2]) for i in range(20)], schema)
    units = spark.range(20).select(F.col("id").alias("order_id"), F.col("id").alias("units"))
    charges = spark.range(20).select(F.col("id").alias("order_id"), F.lit(2.0).alias("amount"))
    assert forecasts.shipping_quotes(orders.mapInArrow(counted, schema), units, charges).count() == 10
    assert read.value == 20


def test_a_line_exported_twice_counts_once(spark):
    lines = spark.createDataFrame([(1, 1, 2), (1, 1, 2), (1, 2, None), (2, 3, None)], "order_id int, line_id int, quantity int")
    assert {tuple(r) for r in forecasts.ordered_units(lines).collect()} == {(1, 2), (2, 0)}


def test_forecasts_beat_naive_ones(spark, small_dir):
    monthly = forecasts.monthly_category_cost(jobs.cost_metrics(spark, small_dir))
    errors = forecasts.absolute_errors(forecasts.category_cost_forecast(monthly), "forecast_cost")
    assert errors["model_error"] <= 0.85 * errors["naive_error"]
    units = forecasts.ordered_units(jobs.cap_and_flag(spark, small_dir))
    charges = jobs.upsert_shipping_charges(spark, small_dir)
    quotes = forecasts.shipping_quotes(jobs.order_level_rollup(spark, small_dir), units, charges)
    errors = forecasts.absolute_errors(quotes, "predicted_cost")
    assert errors["model_error"] <= 0.7 * errors["naive_error"]
