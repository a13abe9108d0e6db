"""Outputs of the cleaned table: a reproducible sample, a CSV export and the dashboard reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans import reports

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
ROWS_PER_FILE = 100_000

# CSV conventions of the export: quotes doubled inside quoted fields, spaces kept, null as an
# empty field, timestamps to the second.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def sample_rows(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED, key: str | None = None) -> DataFrame:
    """``min(n, rows)`` rows drawn without replacement, every subset equally likely.

    Each row gets a pseudo-random number, a seeded 64-bit hash, and the ``n`` smallest win. It
    hashes the column ``key``, which tells equal rows apart and is left out of the result, or
    without one the row's values. The same seed and input give the same sample however the
    input is partitioned. Spark runs the ordered limit as a per-task top ``n`` merged at the
    end: no shuffle of the table.
    """
    values = [key] if key else df.columns
    ranked = df.withColumn("__draw", F.xxhash64(F.lit(seed), *values)).orderBy("__draw", *df.columns).limit(n)
    return ranked.drop("__draw", *([key] if key else []))


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``df`` as a folder of UTF-8 CSV files with a header; return it read back, typed.

    Fields may hold line breaks, so a file is read by one task; ``rows_per_file`` bounds its size.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read a CSV export written by :func:`export_csv` with the table's schema."""
    # An unquoted empty field is null and a quoted one ("") the empty string: the reader maps
    # only unquoted empty fields to its null marker, so a marker no text holds keeps the two apart.
    return (
        spark.read.options(**CSV_OPTIONS)
        .options(multiLine="true", nullValue="\u0000")
        .schema(schema)
        .csv(path)
    )


DASHBOARD_REPORTS = {
    "cleaning_summary": lambda cleaned: reports.kpi_summary_formatted(reports.kpi_summary(cleaned)),
    "category_cost_summary": reports.category_summary,
    "region_cost_summary": reports.region_summary,
    "shipping_analysis": reports.shipping_summary,
    "monthly_kpi": reports.monthly_kpi,
    "department_summary": reports.department_summary,
}


def write_dashboard_reports(cleaned: DataFrame, folder: str) -> DataFrame:
    """Write the six dashboard reports as CSV under ``folder``; return (report, n_rows).

    Each report is a small aggregate of the cleaned table; it is written as one CSV file in
    its row order (a single ordered partition) under ``<folder>/<report>``.
    """
    counts = []
    for name, build in DASHBOARD_REPORTS.items():
        report = build(cleaned)
        written = os.path.join(folder, name)
        report.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(written)
        counts.append((name, cleaned.sparkSession.read.options(**CSV_OPTIONS).csv(written).count()))
    return cleaned.sparkSession.createDataFrame(counts, "report string, n_rows bigint")
