"""Distribution statistics: describe, three-IQR outlier fences and equal-width histograms.

Whole-table statistics (quartiles, fences, minimum and maximum) are small aggregates computed
first; they come back to the driver as a few numbers and enter the row-level expressions as
literals, which Catalyst folds into the scan's filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_mean
from orderlens.operators.quantiles import exact_quantiles

IQR_FACTOR = 3.0
HISTOGRAM_BINS = 50


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column (nulls skipped)."""
    spark = df.sparkSession
    quart = {(r.column_name, r.q): r.value for r in exact_quantiles(df, columns, [0.25, 0.5, 0.75])}
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            money_mean(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).first()
    rows = []
    for c in columns:
        n = row[f"{c}__count"]
        rows.append(
            (
                c, int(n), row[f"{c}__mean"], row[f"{c}__std"] if n >= 2 else None,
                row[f"{c}__min"], quart[(c, 0.25)], quart[(c, 0.5)], quart[(c, 0.75)], row[f"{c}__max"],
            )
        )
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def iqr_fences(df: DataFrame, columns: list[str], factor: float = IQR_FACTOR) -> dict[str, tuple[float, float]]:
    """``(lower, upper)`` fences ``Q1 - factor * IQR`` and ``Q3 + factor * IQR`` per column."""
    res = {(r.column_name, r.q): r.value for r in exact_quantiles(df, columns, [0.25, 0.75])}
    fences = {}
    for c in columns:
        q1, q3 = res[(c, 0.25)], res[(c, 0.75)]
        if q1 is None:
            fences[c] = (None, None)
        else:
            iqr = q3 - q1
            fences[c] = (q1 - factor * iqr, q3 + factor * iqr)
    return fences


def iqr_outlier_rows(df: DataFrame, columns: list[str], id_columns: list[str], factor: float = IQR_FACTOR) -> DataFrame:
    """One row per (row, column) whose value lies strictly outside the column's fences."""
    entries = []
    for c, (lo, hi) in iqr_fences(df, columns, factor).items():
        v = F.col(c).cast("double")
        lower, upper = F.lit(lo).cast("double"), F.lit(hi).cast("double")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                v.alias("value"),
                lower.alias("lower"),
                upper.alias("upper"),
                F.when(v < lower, F.lit("low")).when(v > upper, F.lit("high")).alias("side"),
            )
        )
    outside = F.filter(F.array(*entries), lambda e: e["side"].isNotNull())
    return df.select(*id_columns, F.explode(outside).alias("e")).select(*id_columns, "e.*")


def iqr_outlier_summary(df: DataFrame, columns: list[str], factor: float = IQR_FACTOR) -> DataFrame:
    """Outlier count and fences per column, from one counting pass."""
    spark = df.sparkSession
    fences = iqr_fences(df, columns, factor)
    aggs = []
    for c in columns:
        lo, hi = fences[c]
        cond = F.lit(False) if lo is None else (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))
        aggs.append(F.count_if(cond).alias(c))
    counts = df.agg(*aggs).first()
    rows = [(c, int(counts[c]), fences[c][0], fences[c][1]) for c in columns]
    return spark.createDataFrame(rows, "column_name string, n_outliers bigint, lower double, upper double")


def histogram(df: DataFrame, columns: list[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bin counts per column over ``[min, max]``, empty bins included.

    Bin ``i`` holds ``lower_i <= x < upper_i`` with edges ``min + i * width``; the last bin
    also holds the maximum. A constant column uses ``min - 0.5`` to ``min + 0.5``. The bin
    index comes from ``floor((x - lo) / width)`` and is moved by one where floating-point
    rounding put a value on the wrong side of an edge, so bins agree with the edges exactly.
    """
    spark = df.sparkSession
    ranges = df.agg(
        *[F.min(c).alias(f"{c}__min") for c in columns], *[F.max(c).alias(f"{c}__max") for c in columns]
    ).first()
    entries = []
    edges_rows = []
    for c in columns:
        m, mx = ranges[f"{c}__min"], ranges[f"{c}__max"]
        if m is None:
            continue
        lo, hi = (m - 0.5, m + 0.5) if m == mx else (float(m), float(mx))
        width = (hi - lo) / bins
        edges = [lo + i * width for i in range(bins)] + [hi]
        for i in range(bins):
            edges_rows.append((c, i, edges[i], edges[i + 1]))
        x = F.col(c).cast("double")
        raw = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")))

        def lower_of(b, lo=lo, width=width):
            """Exact lower edge of bin ``b``: ``lo + b * width``."""
            return b.cast("double") * F.lit(width) + F.lit(lo)

        fixed = (
            F.when((raw > 0) & (x < lower_of(raw)), raw - 1)
            .when((raw < bins - 1) & (x >= lower_of(raw + 1)), raw + 1)
            .otherwise(raw)
        )
        entries.append(F.struct(F.lit(c).alias("column_name"), fixed.alias("bin"), x.isNotNull().alias("known")))
    schema = "column_name string, bin int, lower double, upper double"
    all_bins = spark.createDataFrame(edges_rows, schema)
    if not entries:
        return all_bins.withColumn("n", F.lit(0).cast("bigint"))
    stacked = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("known")
    counts = stacked.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    # The bin list is a fixed 50 rows per column: a broadcast side of known size.
    return (
        counts.join(F.broadcast(all_bins), ["column_name", "bin"], "right")
        .select("column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("column_name", "bin")
    )
