"""The cleaning pipeline: raw export to the validated, capped cleaned table.

Steps, in order: uniform missing values; drop rows missing a cost; fill customer and product
text; drop exact repeats; keep positive costs; normalise labels; parse dates; derive metrics
(from uncapped values); cap ``item_total`` and ``sales`` at their exact 0.99 quantiles; flag
high-cost and high-discount lines. ``orderlens.plans.prepared`` keeps the result for all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.columns import DROPPED_FROM_CLEANED
from orderlens.operators.cleaning import clean_lines_core, normalize_labels
from orderlens.operators.features import cost_metrics, high_discount_flag, parse_order_dates
from orderlens.operators.quality import assert_quality
from orderlens.operators.quantiles import exact_quantiles
from orderlens.sinks import publish_table

CAP_QUANTILE = 0.99
HIGH_COST_QUANTILE = 0.95
ROW_KEY = "row_key"


def uncapped_lines(core: DataFrame) -> DataFrame:
    """Core rows with normalised labels, parsed dates and the cost metrics; not capped."""
    return core.transform(normalize_labels).transform(parse_order_dates).transform(cost_metrics)


def keyed_lines(raw: DataFrame) -> DataFrame:
    """Uncapped lines with ``row_key``, a hash of the row before its labels are re-cased.

    Core rows differ from each other, so rows that become equal by re-casing keep keys of
    their own.
    """
    core = clean_lines_core(raw)
    return uncapped_lines(core.withColumn(ROW_KEY, F.xxhash64(*core.columns)))


def cap_thresholds(
    metrics: DataFrame, cap_q: float = CAP_QUANTILE, flag_q: float = HIGH_COST_QUANTILE
) -> dict[str, float | None]:
    """Exact caps of item_total and sales and the high-cost threshold of the capped total.

    The threshold is the ``flag_q`` quantile of ``min(item_total, cap)``. Capping keeps the
    order of values, so it follows from the two order statistics of the uncapped quantile and
    needs no further pass.
    """
    res = {(r.column_name, r.q): r for r in exact_quantiles(metrics, ["item_total", "sales"], [cap_q, flag_q])}
    cap_total = res[("item_total", cap_q)].value
    cap_sales = res[("sales", cap_q)].value
    threshold = None
    if cap_total is not None:
        threshold = res[("item_total", flag_q)].value_capped(cap_total)
    return {"cap_total": cap_total, "cap_sales": cap_sales, "high_cost_threshold": threshold}


def cap_and_flag(metrics: DataFrame, caps: dict[str, float | None] | None = None) -> DataFrame:
    """Cap item_total and sales and add the two flags; this is the cleaned table."""
    caps = caps or cap_thresholds(metrics)

    def capped(name: str, cap: float | None):
        c = F.col(name)
        return c if cap is None else F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)

    item_total = capped("item_total", caps["cap_total"])
    threshold = caps["high_cost_threshold"]
    high_cost = (
        F.lit("Normal")
        if threshold is None
        else F.when(item_total > F.lit(threshold), F.lit("High")).otherwise(F.lit("Normal"))
    )
    out = metrics.withColumns(
        {
            "item_total": item_total,
            "sales": capped("sales", caps["cap_sales"]),
            "high_cost_flag": high_cost,
            "high_discount_flag": high_discount_flag(F.col("discount_rate")),
        }
    )
    return out.drop(*DROPPED_FROM_CLEANED)


def publish_cleaned(cleaned: DataFrame, output_root: str) -> DataFrame:
    """Validate the cleaned rows and publish them as the table under ``output_root``.

    The validation runs before anything is written; a failed rule raises and writes nothing.
    Each run publishes a new version and the table's current version is the latest one, so a
    rerun replaces what readers see. Returns the published rows.
    """
    assert_quality(cleaned)
    return publish_table(cleaned, output_root)
