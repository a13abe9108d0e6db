"""Running freight-bill totals per order, as bills stream in.

Each micro-batch appends the latest copy of every charge it holds to an update log. Readers take
the current version of each charge over the whole log and total those per order, so a
correction replaces the earlier copy even when it moves the charge to another order. Taking the
latest copy is idempotent: exact repeats, replayed micro-batches and late bills change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.upsert import latest_per_key
from orderlens.streaming.results import append_batch, read_log, sum_decimal

TOTALS_SCHEMA = "order_id bigint, n_charges bigint, amount_sum double, last_billed_at timestamp_ntz"
_CHARGES_SCHEMA = (
    "charge_id bigint, order_id bigint, charge_type string, carrier string, amount double, "
    "billed_at timestamp_ntz, invoice_ref string"
)
_COLUMNS = [field.split(" ")[0] for field in _CHARGES_SCHEMA.split(", ")]


def start_charge_totals(
    charges: DataFrame, result_root: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep the current charges in the update log at ``result_root``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_per_key(batch, "charge_id", "billed_at"), result_root, batch_id)

    rows = charges.select(*_COLUMNS).withColumn("billed_at", F.col("billed_at").cast("timestamp_ntz"))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def read_charge_totals(spark: SparkSession, result_root: str) -> DataFrame:
    """Per order: its current charges, their total amount and the last billing time."""
    log = read_log(spark, result_root, _CHARGES_SCHEMA)
    if log is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    current = latest_per_key(log.select(*_COLUMNS), "charge_id", "billed_at")
    return current.groupBy("order_id").agg(
        F.count("*").alias("n_charges"),
        F.coalesce(sum_decimal("amount").cast("double"), F.lit(0.0)).alias("amount_sum"),
        F.max("billed_at").alias("last_billed_at"),
    )
