"""From landed files to published reports in one run.

The records are profiled, cleaned, capped and validated; only then is the cleaned table published,
and every report is computed from what was published. A run that fails a rule publishes nothing, so
readers keep the table of the run before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_lines_core
from orderlens.operators.profiling import write_raw_profile
from orderlens.plans import reports
from orderlens.plans.exports import write_dashboard_reports
from orderlens.plans.pipeline import cap_and_flag, publish_cleaned, uncapped_lines
from orderlens.session import materialize

_REPORTS = {
    "kpi_summary": (reports.kpi_summary, []),
    "category_summary": (lambda cleaned: reports.category_summary(cleaned, rounded=False), ["category_name"]),
    "region_summary": (lambda cleaned: reports.region_summary(cleaned, rounded=False), ["market", "order_region"]),
    "shipping_summary": (lambda cleaned: reports.shipping_summary(cleaned, rounded=False), ["shipping_mode"]),
    "monthly_kpi": (lambda cleaned: reports.monthly_kpi(cleaned, rounded=False), ["order_year", "order_month"]),
    "department_summary": (lambda cleaned: reports.department_summary(cleaned, rounded=False), ["department_name"]),
}


def report_cells(cleaned: DataFrame) -> DataFrame:
    """The six reports, unrounded, as one row per cell: report, key_1, key_2, measure and value."""
    tables = []
    for name, (build, keys) in _REPORTS.items():
        report = build(cleaned)
        texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        cells = [
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
            for c in report.columns
            if c not in keys
        ]
        cell = F.explode(F.array(*cells)).alias("cell")
        tables.append(
            report.select(F.lit(name).alias("report"), texts[0].alias("key_1"), texts[1].alias("key_2"), cell).select(
                "report", "key_1", "key_2", "cell.*"
            )
        )
    return reduce(DataFrame.union, tables)


def publish_reports(records: DataFrame, folder: str) -> DataFrame:
    """Profile, clean, validate and publish ``records``, write the report files, return all cells.

    The cleaned table lies under ``<folder>/cleaned``, where a later run replaces it; each run writes
    its profile and report files to a folder of its own under ``<folder>/runs``.
    """
    run = f"{folder}/runs/{uuid.uuid4().hex}"
    write_raw_profile(records, f"{run}/profile")
    lines = materialize(uncapped_lines(clean_lines_core(records)), "landed-lines")
    published = publish_cleaned(cap_and_flag(lines), f"{folder}/cleaned")
    write_dashboard_reports(published, f"{run}/reports")
    return report_cells(published)
