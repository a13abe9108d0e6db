"""Reports from landed files equal the report SQL run in DuckDB over the ingested records."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.columns import RAW_COLUMNS
from orderlens.plans import reference_sql as sql

from comparing import data_root

STATEMENTS = {
    "kpi_summary": (sql.KPI_SUMMARY_SQL, 0),
    "category_summary": (sql.CATEGORY_SUMMARY_SQL, 1),
    "region_summary": (sql.REGION_SUMMARY_SQL, 2),
    "shipping_summary": (sql.SHIPPING_SUMMARY_SQL, 1),
    "monthly_kpi": (sql.MONTHLY_KPI_SQL, 2),
    "department_summary": (sql.DEPARTMENT_SUMMARY_SQL, 1),
}


def test_cells_equal_the_reports_of_the_records(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    cells = jobs.landed_csv_to_reports(spark, data_dir).collect()
    found = {(c.report, c.key_1, c.key_2, c.measure): c.value for c in cells}
    assert len(found) == len(cells)

    records = jobs.ingest_landed_csv_incremental(spark, data_dir)
    # Columns that the files lack are null in all rows, so equal rows stay equal.
    lines = records.select(*[
        F.col(name) if name in records.columns else F.lit(None).cast(kind).alias(name) for name, kind in RAW_COLUMNS
    ])
    lines.write.parquet(str(tmp_path / "lines"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW supply_lines AS SELECT * FROM read_parquet('{tmp_path}/lines/*.parquet')")
    expected = {}
    for report, (statement, n_keys) in STATEMENTS.items():
        result = con.execute(statement)
        names = [d[0] for d in result.description]
        for row in result.fetchall():
            keys = [str(v) for v in row[:n_keys]] + [None] * (2 - n_keys)
            expected |= {(report, *keys, m): v for m, v in zip(names[n_keys:], row[n_keys:])}
    assert found.keys() == expected.keys()
    for cell, value in expected.items():
        # Some statements round to two places.
        assert found[cell] == (None if value is None else pytest.approx(value, rel=1e-9, abs=0.00501)), cell
