"""Approximate statistics with a stated error bound, for tables too large to sort.

- Quantiles come from Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna summary):
  each task summarises its rows, the summaries merge in the final aggregate, and the rank
  error is at most ``1 / accuracy`` of the row count. No shuffle of rows, no sort.
- Distinct counts come from a HyperLogLog sketch per group, merged after the partial aggregate.
  The sketch lists its values while they are few, so small groups are counted nearly exactly.
- Heavy products are counted exactly per product with a partial aggregate; the shuffle
  carries one row per product and task, so the hot product costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1/ACCURACY of n, ten times tighter than the 0.001·n the reports allow.
ACCURACY = 10_000
# Base-2 logarithm of the distinct-count sketch's registers: a relative standard error of about
# 0.8% at 2^14 (some 16 KB per group and task), so a 5% error is six deviations.
SKETCH_SIZE = 14

APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(df: DataFrame, columns: list[str], qs: list[float], accuracy: int = ACCURACY) -> DataFrame:
    """Rows (column_name, q, value): approximate quantiles of each column's non-null values.

    All columns are summarised in one aggregate over the data; NaN counts as missing.
    """
    probs = F.array(*[F.lit(float(q)) for q in qs])
    aggs = [
        F.percentile_approx(F.when(~F.isnan(c), F.col(c)), probs, accuracy).alias(c) for c in columns
    ]
    summary = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(q)).alias("q"),
            F.col(c)[i].cast("double").alias("value"),
        )
        for c in columns
        for i, q in enumerate(qs)
    ]
    return summary.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_caps(metrics: DataFrame, cap_q: float = 0.99, flag_q: float = 0.95, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate caps of item_total and sales, the high-cost threshold, and rows above each.

    Capping keeps the order of values, so the ``flag_q`` quantile of the capped total is the
    smaller of the cap and the uncapped ``flag_q`` quantile: one summary pass gives all three
    values, and one counting pass gives the rows above them.
    """
    item = F.when(~F.isnan("item_total"), F.col("item_total"))
    sales = F.when(~F.isnan("sales"), F.col("sales"))
    summary = metrics.agg(
        F.percentile_approx(item, F.array(F.lit(cap_q), F.lit(flag_q)), accuracy).alias("it"),
        F.percentile_approx(sales, F.lit(cap_q), accuracy).alias("sp"),
    )
    caps = summary.select(
        F.col("it")[0].alias("item_cap"),
        F.col("sp").alias("sales_cap"),
        F.least(F.col("it")[1], F.col("it")[0]).alias("flag"),
    ).first()
    item_cap, sales_cap, flag = caps.item_cap, caps.sales_cap, caps.flag

    def above(c, v):
        return F.count_if(c > F.lit(v)) if v is not None else F.lit(0)

    capped = F.least(item, F.lit(item_cap)) if item_cap is not None else item
    counts = metrics.agg(
        above(item, item_cap).alias("a"), above(sales, sales_cap).alias("b"), above(capped, flag).alias("c")
    ).first()
    spark = metrics.sparkSession
    return spark.createDataFrame(
        [
            ("item_total_p99", item_cap, counts.a),
            ("sales_p99", sales_cap, counts.b),
            ("item_total_capped_p95", flag, counts.c),
        ],
        "cap string, value double, n_above bigint",
    )


def approx_distinct_by(
    df: DataFrame, keys: list[str], column: str, name: str, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Exact row count and estimated distinct ``column`` per group of ``keys``, in one aggregate."""
    sketch = F.hll_sketch_agg(column, sketch_size)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"), F.hll_sketch_estimate(sketch).cast("bigint").alias(name)
    )


def frequent_values(df: DataFrame, column: str, min_share: float, count_name: str) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the rows, with their row counts.

    Counts are exact (partial then final aggregate); the threshold compares against the total
    row count, a scalar computed from the same per-value counts.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).first()[0] or 0
    return counts.where(F.col(count_name) >= F.lit(min_share * total))
