"""Late-delivery risk of an order line, learned from what is known when the order is placed.

A Spark ML pipeline: categorical order attributes are indexed and one-hot encoded (an unseen
or missing value gets its own slot), numeric attributes are filled and assembled, and a
logistic regression is fitted on the lines ordered before the cut-off date. Fitting runs as
distributed passes over the training rows (tree aggregation of gradients), so it grows with
the data without sampling. Lines ordered from the cut-off on are scored; their labels are
used only to report the area under the ROC curve.

Only order-time attributes are features: never the real shipping days, delivery status,
shipping date or anything derived from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = dt.datetime(2024, 1, 1)
SCORE_END = dt.datetime(2025, 1, 1)

# The schedule of the shipping mode carries most of the signal; the other order attributes
# add small shifts. High-cardinality keys (product, country) and calendar parts are left out:
# on held-out years they add noise rather than signal.
CATEGORICAL = [
    "shipping_mode", "days_scheduled_key", "mode_schedule", "market", "order_region",
    "category_name", "department_name", "payment_type", "customer_segment",
]
NUMERIC = ["quantity_f", "product_price_f", "discount_rate_f", "days_scheduled_f"]


def order_time_features(lines: DataFrame) -> DataFrame:
    """The lines with the model's input columns, built only from order-time attributes."""
    return lines.withColumns(
        {
            "days_scheduled_key": F.col("days_scheduled").cast("string"),
            "mode_schedule": F.concat_ws("|", "shipping_mode", F.col("days_scheduled").cast("string")),
            "quantity_f": F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)),
            "product_price_f": F.coalesce(F.col("product_price"), F.lit(0.0)),
            "discount_rate_f": F.coalesce(F.col("discount_rate"), F.lit(0.0)),
            "days_scheduled_f": F.coalesce(F.col("days_scheduled").cast("double"), F.lit(0.0)),
            "label": F.col("late_delivery_risk").cast("double"),
        }
    )


def _pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*encoded, *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def labelled_lines(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines with a known label and order date."""
    return cleaned.where(F.col("late_delivery_risk").isNotNull() & F.col("order_date").isNotNull())


def fit(cleaned: DataFrame, cutoff: dt.datetime = CUTOFF) -> PipelineModel:
    """Fit the pipeline on the lines ordered before ``cutoff``."""
    train = order_time_features(labelled_lines(cleaned)).where(F.col("order_date") < F.lit(cutoff))
    return _pipeline().fit(train)


def score(model: PipelineModel, cleaned: DataFrame, start: dt.datetime = CUTOFF, end: dt.datetime = SCORE_END) -> DataFrame:
    """(line_id, exported_at, p_late, label) for the lines ordered in [start, end)."""
    rows = order_time_features(labelled_lines(cleaned)).where(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    )
    scored = model.transform(rows)
    return scored.select(
        "line_id", "exported_at", vector_to_array("probability")[1].alias("p_late"), "label"
    )


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of p_late against the label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored)
