"""Profiling of the raw export: shape, schema, missing values, repeats and cleaning audit.

Every per-column statistic comes from one aggregate over the scan, so the number of passes
does not grow with the number of columns. Repeats are counted by grouping the rows that may have
copies on every column, the only whole-row shuffle here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.columns import COST_COLUMNS
from orderlens.operators.cleaning import fill_unknown_text, positive_costs, standardize_missing
from orderlens.operators.distribution import describe
from orderlens.operators.shared_keys import count_copies


def profile_shape(raw: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats included) and ``n_columns``."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(raw.columns)))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type, non-missing and missing counts."""
    std = standardize_missing(raw)
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"nm_{i}").alias("non_missing"),
            (F.col("n_rows") - F.col(f"nm_{i}")).alias("missing"),
        )
        for i, f in enumerate(raw.schema.fields, start=1)
    ]
    counts = std.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(f.name)).alias(f"nm_{i}") for i, f in enumerate(raw.schema.fields, start=1)],
    )
    return counts.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def _with_missing(columns: DataFrame) -> DataFrame:
    return columns.where(F.col("missing") > 0).select("column_name", F.col("missing").alias("n_missing"))


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Columns with at least one missing value and their missing counts."""
    return _with_missing(profile_columns(raw))


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row over all columns; k copies count k - 1."""
    groups = count_copies(standardize_missing(raw), "k")
    return groups.agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def missing_value_rate(raw: DataFrame) -> DataFrame:
    """Missing cells as a percentage of all cells."""
    std = standardize_missing(raw)
    n_cols = len(std.columns)
    missing = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in std.columns])
    agg = std.agg((F.count(F.lit(1)) * F.lit(n_cols)).cast("bigint").alias("n_cells"), missing.cast("bigint").alias("n_missing"))
    return agg.withColumn(
        "missing_pct", F.try_divide(F.col("n_missing").cast("double") * F.lit(100.0), F.col("n_cells").cast("double"))
    )


def write_raw_profile(raw: DataFrame, folder: str, cost_columns: list[str] = COST_COLUMNS) -> DataFrame:
    """Profile the raw export into five tables under ``folder``; returns the per-column one.

    ``columns`` holds one row per column, ``nulls`` those with missing values, ``shape`` the row
    and column count, ``duplicates`` the number of repeated rows and ``costs`` the statistics of
    the cost columns.
    """
    spark = raw.sparkSession

    def write(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    columns = write("columns", profile_columns(raw))
    write("nulls", _with_missing(columns))
    write("shape", profile_shape(raw))
    write("duplicates", profile_duplicates(raw))
    write("costs", describe(standardize_missing(raw), cost_columns))
    return columns


def _audit_groups(raw: DataFrame, cost_columns: list[str] = COST_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Rows missing a cost, and the groups of equal filled rows with their copy counts."""
    std = standardize_missing(raw)
    has_costs = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cost_columns])
    missing = std.where(~has_costs)
    filled = std.where(has_costs).transform(fill_unknown_text)
    groups = count_copies(filled, "k").withColumn("positive", positive_costs(cost_columns))
    return missing, groups


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows before, after and removed at each row-removing cleaning step."""
    spark = raw.sparkSession
    n0 = raw.count()
    _, groups = _audit_groups(raw)
    row = groups.agg(
        F.coalesce(F.sum("k"), F.lit(0)).alias("n1"),
        F.count(F.lit(1)).alias("n2"),
        F.count_if("positive").alias("n3"),
    ).first()
    n1, n2, n3 = int(row["n1"]), int(row["n2"]), int(row["n3"])
    rows = [
        ("drop_missing_costs", 1, n0, n1, n0 - n1),
        ("drop_duplicates", 2, n1, n2, n1 - n2),
        ("keep_positive_costs", 3, n2, n3, n2 - n3),
    ]
    return spark.createDataFrame(rows, "step string, step_no int, rows_before bigint, rows_after bigint, removed bigint")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning removes, with its line_id, exported_at and reason.

    One grouping over all columns gives both later reasons: a group of ``k`` equal rows yields
    ``k - 1`` duplicates, and a group with a non-positive cost yields one more rejection.
    """
    missing, groups = _audit_groups(raw)
    missing_rows = missing.select("line_id", "exported_at", F.lit("missing_cost").alias("reason"))
    reasons = F.concat(
        F.array_repeat(F.lit("duplicate"), (F.col("k") - 1).cast("int")),
        F.array_repeat(F.lit("non_positive_cost"), F.when(F.col("positive"), 0).otherwise(1)),
    )
    return missing_rows.unionByName(groups.select("line_id", "exported_at", F.explode(reasons).alias("reason")))
