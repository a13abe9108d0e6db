"""Outliers, histograms, audits, counts and formatted KPIs against NumPy and hand-worked results."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import numpy as np
import pytest

from orderlens import jobs
from orderlens.columns import RAW_COLUMNS
from orderlens.operators import distribution, profiling
from orderlens.plans import exports, insights, reports
from orderlens.session import new_path

RAW_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in RAW_COLUMNS)


def _raw(spark, *changes: dict):
    """Made-up export rows: complete lines that differ only where ``changes`` says so."""
    filled = {"bigint": 7, "int": 3, "double": 10.0, "string": "text", "timestamp_ntz": dt.datetime(2024, 1, 1)}
    rows = [tuple(change.get(name, filled[kind]) for name, kind in RAW_COLUMNS) for change in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def numbers(spark):
    rng = np.random.default_rng(12)
    a = np.round(rng.lognormal(3, 1.2, 500), 2)
    b = np.concatenate([rng.normal(0, 1, 480), [50.0, -60.0] * 10])
    rows = [(i, float(x), float(y), 4.0, None) for i, (x, y) in enumerate(zip(a, b))] + [(500, None, None, None, None)]
    return spark.createDataFrame(rows, "id int, a double, b double, same double, none double"), {"a": a, "b": b}


def test_outliers_match_numpy(numbers):
    df, values = numbers
    summary = {r.column_name: r for r in distribution.iqr_outlier_summary(df, ["a", "b", "none"]).collect()}
    rows = distribution.iqr_outlier_rows(df, ["a", "b", "none"], ["id"]).collect()
    for name, x in values.items():
        low, high = np.percentile(x, [25, 75])
        lower, upper = low - 3 * (high - low), high + 3 * (high - low)
        assert (summary[name].lower, summary[name].upper) == pytest.approx((lower, upper))
        assert summary[name].n_outliers == ((x < lower) | (x > upper)).sum() > 0
        found = {(r.id, r.value, r.side) for r in rows if r.column_name == name}
        sides = [(i, v, "low" if v < lower else "high") for i, v in enumerate(x) if v < lower or v > upper]
        assert found == set(sides)
    assert (summary["none"].n_outliers, summary["none"].lower) == (0, None)


def test_histogram_matches_numpy(numbers):
    df, values = numbers
    found = distribution.histogram(df, ["a", "b", "same", "none"]).collect()
    for name, x in (values | {"same": np.full(500, 4.0)}).items():
        counts, edges = np.histogram(x, bins=50)
        bins = sorted((r for r in found if r.column_name == name), key=lambda r: r.bin)
        assert [r.n for r in bins] == counts.tolist()
        assert [r.lower for r in bins] + [bins[-1].upper] == pytest.approx(edges.tolist())
    assert not [r for r in found if r.column_name == "none"]


def test_describe_matches_numpy(numbers):
    df, values = numbers
    for row in distribution.describe(df, ["a", "b"]).collect():
        x = values[row.column_name]
        expected = (len(x), x.mean(), x.std(ddof=1), x.min(), *np.percentile(x, [25, 50, 75]), x.max())
        assert tuple(row)[1:] == pytest.approx(expected)


def test_outliers_by_category_use_the_fences_of_the_whole_table(spark):
    rows = [("a", float(v)) for v in range(1, 40)] + [("b", 1000.0), ("b", 5.0), (None, 2000.0), ("c", 6.0)]
    found = insights.outliers_by_category(spark.createDataFrame(rows, "category_name string, item_total double"))
    got = {r.category_name: r for r in found.collect()}
    assert got["b"].n_outliers == 1
    assert sum(r.n_outliers for r in got.values() if r.category_name in ("a", "c")) == 0


def test_audit_and_rejections_of_hand_made_lines(spark):
    raw = _raw(
        spark,
        {"line_id": 1},
        {"line_id": 1},
        {"line_id": 1},
        {"line_id": 2, "sales": None},
        {"line_id": 3, "sales": float("nan"), "item_total": None},
        {"line_id": 4, "product_price": 0.0},
        {"line_id": 5, "item_total": -1.0},
        {"line_id": 5, "item_total": -1.0},
        {"line_id": 6, "customer_city": None},
        {"line_id": 6, "customer_city": "Unknown"},
    )
    steps = [tuple(r) for r in profiling.cleaning_audit(raw).orderBy("step_no").collect()]
    assert steps == [
        ("drop_missing_costs", 1, 10, 8, 2),
        ("drop_duplicates", 2, 8, 4, 4),
        ("keep_positive_costs", 3, 4, 2, 2),
    ]
    rejected = sorted((r.line_id, r.reason) for r in profiling.rejected_lines(raw).collect())
    assert rejected == [
        (1, "duplicate"), (1, "duplicate"), (2, "missing_cost"), (3, "missing_cost"), (4, "non_positive_cost"),
        (5, "duplicate"), (5, "non_positive_cost"), (6, "duplicate"),
    ]


def test_missing_value_rate_of_hand_made_lines(spark):
    raw = _raw(spark, {"sales": None, "market": "NA", "discount": float("nan")}, {"market": "na"})
    row = profiling.missing_value_rate(raw).first()
    assert (row.n_cells, row.n_missing) == (88, 3)
    assert row.missing_pct == pytest.approx(300 / 88)
    assert tuple(profiling.missing_value_rate(raw.limit(0)).first()) == (0, 0, None)


def test_value_counts_rank_ties_by_value(spark):
    rows = [("x", 1), ("y", 1), ("y", None), ("x", 2), (None, 2), ("z", 2)]
    found = reports.value_counts(spark.createDataFrame(rows, "mode string, flag int"), ["mode", "flag"]).collect()
    assert [(r.column_name, r.value, r.n, r["rank"]) for r in found] == [
        ("flag", "2", 3, 1), ("flag", "1", 2, 2), ("mode", "x", 2, 1), ("mode", "y", 2, 2), ("mode", "z", 1, 3),
    ]


def test_formatted_kpis(spark):
    names = [column for _, column, _ in reports.KPI_METRICS]
    values = (1234567, 1234.5, 0.0, -9876.543, 2.675, None, 1234.567, 54.8)
    schema = ", ".join(f"{n} {'bigint' if n == 'total_orders' else 'double'}" for n in names)
    rows = reports.kpi_summary_formatted(spark.createDataFrame([values], schema)).orderBy("metric_no").collect()
    assert [r.value for r in rows] == [
        "1,234,567", "$1,234.50", "$0.00", "$-9,876.54", "$2.67", None, "1234.57%", "54.80%",
    ]


def test_report_files_hold_the_reports(spark, small_dir):
    cleaned = jobs.cap_and_flag(spark, small_dir)
    folder = new_path(spark, "reports")
    exports.write_dashboard_reports(cleaned, folder)
    for name, build in exports.DASHBOARD_REPORTS.items():
        report = build(cleaned)
        (path,) = glob.glob(os.path.join(folder, name, "part-*.csv"))
        with open(path, encoding="utf-8", newline="") as file:
            header, *written = csv.reader(file)
        assert header == report.columns
        expected = [tuple(r) for r in report.collect()]
        assert len(written) == len(expected) > 0
        for fields, row in zip(written, expected):
            for text, value in zip(fields, row):
                if isinstance(value, float):
                    assert float(text) == value
                else:
                    assert text == ("" if value is None else str(value))
