"""Exact interpolated quantiles that stay distributed.

The quantile of ``q`` over ``n`` sorted non-null values is ``s[k] + (s[k+1] - s[k]) * f`` with
``k = floor(q * (n - 1))`` and ``f`` its fractional part. Spark's ``percentile`` aggregate is
exact but merges a value-to-count map of the whole column in one task. Here the values are
counted by a partial and final aggregate, so a price that half the rows share is one row with
its count. The counted values are range-partitioned into blocks and written; the blocks' totals
tell which block holds each wanted position, and only those blocks are accumulated. The method
is the same at every size, and no task holds more than one range of distinct values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize


@dataclass
class QuantileResult:
    """Exact quantile with the two order statistics it interpolates between."""

    column_name: str
    q: float
    n: int
    lower_value: float | None
    upper_value: float | None
    fraction: float

    @property
    def value(self) -> float | None:
        if self.lower_value is None:
            return None
        return self.lower_value + (self.upper_value - self.lower_value) * self.fraction

    def value_capped(self, cap: float) -> float | None:
        """The same quantile over the column after ``min(x, cap)``: capping keeps the order."""
        if self.lower_value is None:
            return None
        lo = min(self.lower_value, cap)
        hi = min(self.upper_value, cap)
        return lo + (hi - lo) * self.fraction


def _counted_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (column_name, value, n) of the non-null values, in numbered blocks of rising values."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    counts = (
        long.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    blocks = counts.repartitionByRange("column_name", "value").withColumn("block", F.spark_partition_id())
    return materialize(blocks, "value-counts")


def _values_at(counted: DataFrame, wanted: dict[tuple[str, int], list[tuple[int, int]]]) -> dict[tuple[str, int], float]:
    """Values at the wanted positions: per (column, block), pairs (position, rows before the block)."""
    in_blocks = F.lit(False)
    for column, block in wanted:
        in_blocks = in_blocks | ((F.col("column_name") == column) & (F.col("block") == block))
    upto = F.sum("n").over(Window.partitionBy("column_name", "block").orderBy("value"))
    running = counted.where(in_blocks).withColumn("upto", upto)
    hits = F.lit(False)
    for (column, block), positions in wanted.items():
        here = (F.col("column_name") == column) & (F.col("block") == block)
        for position, before in positions:
            inside = position - before
            hits = hits | (here & (F.col("upto") > inside) & (F.col("upto") - F.col("n") <= inside))
    rows = running.where(hits).collect()  # at most one row per wanted position
    return {
        (column, position): row["value"]
        for (column, block), positions in wanted.items()
        for position, before in positions
        for row in rows
        if (row["column_name"], row["block"]) == (column, block)
        and row["upto"] - row["n"] <= position - before < row["upto"]
    }


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> list[QuantileResult]:
    """Exact linear-interpolated quantiles of each column at each probability."""
    counted = _counted_values(df, columns)
    blocks: dict[str, list[tuple[int, int]]] = {c: [] for c in columns}
    for row in counted.groupBy("column_name", "block").agg(F.sum("n").alias("n")).orderBy("column_name", "block").collect():
        blocks[row["column_name"]].append((row["block"], row["n"]))
    totals = {c: sum(n for _, n in found) for c, found in blocks.items()}
    plan = []
    positions: dict[str, set[int]] = {c: set() for c in columns}
    for c in columns:
        for q in probs:
            at = q * max(totals[c] - 1, 0)
            k = math.floor(at)
            k1 = min(k + 1, totals[c] - 1)
            plan.append((c, q, k, k1, at - k))
            if totals[c]:
                positions[c] |= {k, k1}
    wanted: dict[tuple[str, int], list[tuple[int, int]]] = {}
    for c, found in blocks.items():
        before = 0
        for block, n in found:
            inside = sorted(p for p in positions[c] if before <= p < before + n)
            if inside:
                wanted[(c, block)] = [(p, before) for p in inside]
            before += n
    values = _values_at(counted, wanted) if wanted else {}
    return [QuantileResult(c, q, totals[c], values.get((c, k)), values.get((c, k1)), f) for c, q, k, k1, f in plan]


def quantiles_frame(spark, results: list[QuantileResult]) -> DataFrame:
    """Small result table ``(column_name, q, value)``."""
    rows = [(r.column_name, float(r.q), r.value) for r in results]
    return spark.createDataFrame(rows, "column_name string, q double, value double")
