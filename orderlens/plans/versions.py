"""What re-exported lines tell: changes by batch, restated months and moves between order states.

An export repeats a line when something about it changed. These jobs follow the versions of each
line instead of looking at its latest one only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.columns import COST_COLUMNS
from orderlens.functions.dates import parse_export_timestamp
from orderlens.functions.numeric import MONEY
from orderlens.operators.cleaning import positive_costs, standardize_missing
from orderlens.operators.upsert import MergeTarget, latest_per_key

_SUMS = {"item_total_sum": "item_total", "sales_sum": "sales", "profit_sum": "order_profit"}


def merge_yearly_batches(lines: DataFrame, root: str) -> DataFrame:
    """Merge each year of exports, in order, into the current-lines table at ``root``.

    Returns the changes of all merges: what each year inserted or updated, and in which columns.
    """
    target = MergeTarget(lines.sparkSession, root, lines.schema, "line_id", "exported_at")
    year = F.year("exported_at")
    feeds = []
    for row in lines.select(year.alias("y")).distinct().orderBy("y").collect():  # one row per calendar year
        changes = target.merge(lines.where(year == row["y"]))
        feeds.append(changes.select(F.lit(row["y"]).cast("int").alias("batch_year"), "*"))
    if not feeds:
        feeds = [target.merge(lines).select(F.lit(0).cast("int").alias("batch_year"), "*")]
    changes = feeds[0]
    for feed in feeds[1:]:
        changes = changes.union(feed)
    return changes.withColumnsRenamed({"old_version": "old_exported_at", "new_version": "new_exported_at"})


def _month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def monthly_restatements(lines: DataFrame) -> DataFrame:
    """Totals per order month as they stood at the end of each month of exports.

    The version of a line that is current at the end of a month adds to its order month from
    then on, until the month in which a newer version replaces it. So each version is counted
    once as coming and once as going, and the totals are running sums over export months.
    """
    dated = lines.withColumn("export_month", _month_number(F.col("exported_at")))
    current = standardize_missing(latest_per_key(dated, ["line_id", "export_month"], "exported_at"))
    ordered = parse_export_timestamp(F.col("order_date"))
    values = {name: F.coalesce(F.col(c).cast("decimal(30,10)"), F.lit(0)).cast(MONEY) for name, c in _SUMS.items()}
    versions = current.select(
        "export_month",
        F.lead("export_month").over(Window.partitionBy("line_id").orderBy("export_month")).alias("until"),
        positive_costs(COST_COLUMNS).alias("positive"),
        _month_number(ordered).alias("order_month"),
        *[value.alias(name) for name, value in values.items()],
    ).where("positive and order_month is not null")
    steps = versions.select(
        "order_month",
        *values,
        F.explode(
            F.array(
                F.struct(F.col("export_month").alias("month"), F.lit(1).alias("sign")),
                F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")),
            )
        ).alias("step"),
    ).where("step.month is not null")
    changes = steps.groupBy("order_month", F.col("step.month").alias("month")).agg(
        F.sum("step.sign").alias("n_lines"),
        *[F.sum(F.when(F.col("step.sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in values],
    )
    # From here on there are at most as many rows as pairs of months.
    so_far = Window.partitionBy("order_month").orderBy("month")
    totals = changes.select(
        "order_month",
        "month",
        F.lead("month").over(so_far).alias("next"),
        *[F.sum(c).over(so_far).alias(c) for c in ("n_lines", *values)],
    )
    months = dated.select("export_month").distinct()
    last = F.lit(months.agg(F.max("export_month")).first()[0])
    standing = totals.where("n_lines > 0").select(
        F.explode(F.sequence("month", F.coalesce(F.col("next") - 1, last))).alias("export_month"),
        "order_month",
        "n_lines",
        *values,
    )
    return standing.join(months, "export_month", "left_semi").select(
        F.floor(F.col("export_month") / 12).cast("int").alias("export_year"),
        (F.col("export_month") % 12 + 1).cast("int").alias("export_month"),
        F.floor(F.col("order_month") / 12).cast("int").alias("order_year"),
        (F.col("order_month") % 12 + 1).cast("int").alias("order_month"),
        "n_lines",
        *[F.col(c).cast("double").alias(c) for c in values],
    )


def status_changes(lines: DataFrame) -> DataFrame:
    """Per line: its order status in each of its exports, in order, and how often it changed."""
    exports = standardize_missing(latest_per_key(lines, ["line_id", "exported_at"], "exported_at"))
    entry = F.struct("exported_at", "order_status")
    by_line = exports.groupBy("line_id").agg(F.array_sort(F.collect_list(entry)).alias("exports"))
    statuses = F.col("exports.order_status")
    changed = F.zip_with(
        F.slice(statuses, 1, F.size("exports") - 1),
        F.slice(statuses, 2, F.size("exports")),
        lambda before, after: ~before.eqNullSafe(after),
    )
    return by_line.select(
        "line_id",
        F.size("exports").alias("n_exports"),
        statuses.alias("statuses"),
        F.size(F.filter(changed, lambda c: c)).alias("n_changes"),
        F.array_min("exports.exported_at").alias("first_exported_at"),
        F.array_max("exports.exported_at").alias("last_exported_at"),
    )
