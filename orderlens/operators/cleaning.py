"""Row-level cleaning of the order-line export.

The order of the steps is part of the result: missing costs are dropped first, customer and
product text is filled, exact repeats are removed over every column (so a filled null and a
literal ``Unknown`` collapse while rows differing in case or padding both stay), and only then
are non-positive costs removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.columns import COST_COLUMNS, FILL_TEXT_COLUMNS, FILL_VALUE
from orderlens.functions.missing import null_if_missing
from orderlens.functions.text import strip_ws, title_case, upper_strip
from orderlens.operators.shared_keys import count_copies


def standardize_missing(df: DataFrame) -> DataFrame:
    """NaN doubles and NA-token text become null; everything else is unchanged."""
    return df.select(
        *[null_if_missing(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def drop_missing_costs(df: DataFrame, cost_columns: list[str] = COST_COLUMNS) -> DataFrame:
    """Drop rows where any cost column is null."""
    return df.dropna(how="any", subset=cost_columns)


def fill_unknown_text(
    df: DataFrame, columns: list[str] = FILL_TEXT_COLUMNS, value: str = FILL_VALUE
) -> DataFrame:
    """Fill missing customer and product text with ``value``; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in present})


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Keep one copy of each group of rows equal in all columns (null equals null).

    Only rows that may have copies are shuffled, by all their columns, so even a hot product or
    customer spreads over all partitions.
    """
    return count_copies(df, "__copies").drop("__copies")


def positive_costs(cost_columns: list[str] = COST_COLUMNS) -> Column:
    """Predicate: every cost is strictly above zero (a null never passes)."""
    return reduce(lambda a, b: a & b, [F.col(c) > 0 for c in cost_columns])


def keep_positive_costs(df: DataFrame, cost_columns: list[str] = COST_COLUMNS) -> DataFrame:
    """Keep rows whose cost columns are all strictly positive."""
    return df.filter(positive_costs(cost_columns))


def clean_lines_core(raw: DataFrame) -> DataFrame:
    """Missing values made uniform, then drop, fill, de-duplicate and keep positive costs."""
    return (
        raw.transform(standardize_missing)
        .transform(drop_missing_costs)
        .transform(fill_unknown_text)
        .transform(drop_exact_repeats)
        .transform(keep_positive_costs)
    )


def normalize_labels(df: DataFrame) -> DataFrame:
    """Strip and re-case the report keys; other columns and the row count are unchanged."""
    return df.withColumns(
        {
            "shipping_mode": title_case(strip_ws(F.col("shipping_mode"))),
            "market": upper_strip(F.col("market")),
            "order_region": title_case(strip_ws(F.col("order_region"))),
            "category_name": strip_ws(F.col("category_name")),
            "department_name": strip_ws(F.col("department_name")),
        }
    )
