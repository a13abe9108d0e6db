"""The late-risk model: order-time features only, held-out scoring, and its ROC area."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import late_risk

FORBIDDEN = {"days_real", "delivery_status", "shipping_date", "actual_delivery_days", "delivery_delay", "is_late"}


def test_features_use_order_time_columns_only():
    used = set(late_risk.CATEGORICAL) | set(late_risk.NUMERIC)
    assert not used & FORBIDDEN
    assert "label" not in used


def test_scores_cover_2024_and_rank_late_lines(spark, small_dir):
    cleaned = jobs.cap_and_flag(spark, small_dir)
    scored = late_risk.score(late_risk.fit(cleaned), cleaned)
    expected = (
        cleaned.where(F.col("late_delivery_risk").isNotNull() & (F.year("order_date") == 2024)).count()
    )
    assert scored.count() == expected
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert late_risk.area_under_roc(scored) >= 0.68


def test_training_ignores_scored_labels(spark, small_dir):
    """Flipping every 2024 label changes no score: scored labels never reach the fit."""
    cleaned = jobs.cap_and_flag(spark, small_dir)
    flipped = cleaned.withColumn(
        "late_delivery_risk",
        F.when(F.year("order_date") == 2024, 1 - F.col("late_delivery_risk")).otherwise(F.col("late_delivery_risk")),
    )
    a = {(r.line_id, r.exported_at): r.p_late for r in late_risk.score(late_risk.fit(cleaned), cleaned).collect()}
    b = {(r.line_id, r.exported_at): r.p_late for r in late_risk.score(late_risk.fit(flipped), flipped).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
