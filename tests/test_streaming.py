"""Streaming jobs on small made-up streams: corrections, repeats, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from orderlens.session import new_path
from orderlens.streaming import charges as charge_streams

CHARGES = "charge_id bigint, order_id bigint, charge_type string, carrier string, amount double, billed_at timestamp_ntz, invoice_ref string"


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def _land(spark, root: str, name: str, rows) -> None:
    spark.createDataFrame(rows, CHARGES).coalesce(1).write.parquet(os.path.join(root, name))


def _run(spark, landing: str, result: str, checkpoint: str) -> None:
    stream = spark.readStream.schema(CHARGES).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(landing, "*", "*.parquet")
    )
    query = charge_streams.start_charge_totals(stream, result, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def test_charge_totals_apply_corrections_across_restarts(spark):
    # Made-up freight bills: a repeat, a later correction, a null amount and a credit.
    landing, result, checkpoint = (new_path(spark, n) for n in ("landing", "totals", "checkpoint"))
    _land(spark, landing, "a", [
        (1, 10, "freight", "Acme", 5.0, _t(1), "i1"),
        (1, 10, "freight", "Acme", 5.0, _t(1), "i1"),
        (2, 10, "handling", "Acme", None, _t(1, 1), "i2"),
        (3, 11, "freight", "Zeta", 7.5, _t(2), "i3"),
    ])
    _run(spark, landing, result, checkpoint)
    _land(spark, landing, "b", [
        (1, 10, "freight", "Acme", 6.0, _t(3), "i1c"),
        (4, 11, "credit", "Zeta", -2.5, _t(3, 2), "i4"),
        (2, 12, "handling", "Acme", 3.0, _t(4), "i2c"),  # moved to another order
    ])
    _run(spark, landing, result, checkpoint)
    _run(spark, landing, result, checkpoint)  # nothing new: no change
    got = {r.order_id: (r.n_charges, r.amount_sum, r.last_billed_at) for r in charge_streams.read_charge_totals(spark, result).collect()}
    assert got == {10: (1, 6.0, _t(3)), 11: (2, 5.0, _t(3, 2)), 12: (1, 3.0, _t(4))}
