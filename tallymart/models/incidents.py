"""Logistic regression trained on operator reviews to predict which shop days are real incidents.

The model is a table of one weight per feature, so it is stored, versioned and inspected like any
other table, and scoring is a plain column expression.
"""

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.models.deviations import compute_deviations
from tallymart.operators.groups import first_per_group
from tallymart.scratch import materialize
from tallymart.tables import MONITORED_METRICS, SHOP_DAY_KEY

INTERCEPT = "intercept"

# Deviations are scaled to units of 2% and log-transformed, so that a wiped table doesn't dominate
# subtler incidents. Rises and falls are separate features as they indicate different failure modes.
_DEVIATION_SCALE = 0.02
FEATURES = {
    **{
        f"{name}_rise": f"ln(1 + greatest({name}, 0) / {_DEVIATION_SCALE})"
        for name in MONITORED_METRICS
    },
    **{
        f"{name}_fall": f"ln(1 + greatest(-{name}, 0) / {_DEVIATION_SCALE})"
        for name in MONITORED_METRICS
    },
}
FEATURES["largest_deviation"] = f"greatest({', '.join(FEATURES)})"

_REGULARIZATION = 0.01
# Distributed floating-point sums vary slightly between runs, so round weights for reproducibility.
_WEIGHT_DIGITS = 4


def get_incident_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_incident`` label for each shop day."""
    labelled = reviews.filter("is_incident IS NOT NULL")
    latest = first_per_group(
        labelled, SHOP_DAY_KEY, [F.desc("reviewed_at"), F.desc("review_id")]
    )
    return latest.select(*SHOP_DAY_KEY, "is_incident")


def train(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the model weights on the labelled shop days in ``history``.

    If either class is missing, fall back to weights that rank by the largest deviation alone.
    """
    examples = materialize(
        _build_features(history).join(labels, SHOP_DAY_KEY), "examples"
    )
    weights = {INTERCEPT: -math.log(10), "largest_deviation": 1.0}
    if examples.selectExpr("min(is_incident) < max(is_incident)").first()[0]:
        fitted = LogisticRegression(regParam=_REGULARIZATION).fit(
            examples.select(
                array_to_vector(F.array(*FEATURES)).alias("features"),
                F.col("is_incident").cast("double").alias("label"),
            )
        )
        weights = dict(
            zip(FEATURES, fitted.coefficients.toArray().tolist(), strict=True)
        )
        weights[INTERCEPT] = fitted.intercept
    model = pa.table({"feature": list(weights), "weight": list(weights.values())})
    return history.sparkSession.createDataFrame(model).withColumn(
        "weight", F.round("weight", _WEIGHT_DIGITS)
    )


def incident_scores(history: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the incident probability for each shop day, using only that day and earlier ones."""
    weights = dict(model.select("feature", "weight").collect())
    logit = F.lit(weights.pop(INTERCEPT))
    for feature, weight in sorted(weights.items()):
        logit += F.col(feature) * weight
    return _build_features(history).select(
        *SHOP_DAY_KEY, (1 / (1 + F.exp(-logit))).alias("incident_score")
    )


def _build_features(history: DataFrame) -> DataFrame:
    columns = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    return compute_deviations(history).selectExpr(*SHOP_DAY_KEY, *columns)
