"""Logistic regression that predicts whether two nearby places match, trained on labelled pairs."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from placematch.session import materialize, create_literal_df

# Place features that the model requires in addition to those used by the rule score.
PLACE_FEATURES = ("trigram_codes", "is_named")

_BOTH_NAMED = "fsq_is_named AND osm_is_named"
_LOCAL_DIGITS = 7
_SAME_PHONE = f"right(fsq_phone, {_LOCAL_DIGITS}) = right(osm_phone, {_LOCAL_DIGITS})"

# Maps each feature's SQL expression over a scored pair to its value for a perfect match. Null
# features are imputed as 0.
_MODEL_FEATURES = {
    "exp(-distance_km / 0.01)": 1,
    "exp(-distance_km / 0.05)": 1,
    "name_jaccard": 1,
    "sqrt(name_jaccard)": 1,
    f"{_BOTH_NAMED} AND name_jaccard < 0.2": 0,
    f"NOT ({_BOTH_NAMED})": 0,
    "category_score": 1,
    "nullif(fsq_category, '') != nullif(osm_category, '')": 0,
    _SAME_PHONE: 1,
    f"NOT {_SAME_PHONE}": 0,
    "fsq_website = osm_website": 1,
    "substring_index(fsq_website, '/', 1) != substring_index(osm_website, '/', 1)": 0,
}


def _model_feature_columns() -> list[Column]:
    return [expr(f"nvl(double({feature_sql}), 0)") for feature_sql in _MODEL_FEATURES]


def train(pairs: DataFrame) -> LogisticRegressionModel:
    """Fit the model to scored pairs with ``name_jaccard`` and ``is_match``.

    A synthetic perfect match and its complement act as a weak prior, so the model is reasonable
    even if the labels are few or all belong to one class.
    """
    perfect_match = [float(value) for value in _MODEL_FEATURES.values()]
    prior = create_literal_df(
        pairs.sparkSession,
        [(perfect_match, 1.0), ([1 - value for value in perfect_match], 0.0)],
        "features array<double>, label double",
    )
    examples = prior.union(
        pairs.select(array(*_model_feature_columns()), col("is_match").cast("double"))
    )
    examples = materialize(examples.hint("rebalance"))
    estimator = LogisticRegression(regParam=0.003, maxIter=40, tol=1e-4)
    return estimator.fit(examples.withColumn("features", array_to_vector("features")))


def probability(model: LogisticRegressionModel) -> Column:
    """Return the match probability as a column expression, which avoids a vector per pair."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _model_feature_columns())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def quality(predictions: DataFrame) -> dict[str, float]:
    """Return the pair count, and the ROC AUC and mean squared error of ``probability``."""
    labelled = materialize(
        predictions.selectExpr("probability", "double(is_match) AS label")
    )
    n_pairs, mse = labelled.selectExpr(
        "count(*)", "avg(pow(probability - label, 2))"
    ).first()
    if not n_pairs:
        return {"pairs": 0, "roc_area": math.nan, "squared_error": math.nan}
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return {"pairs": n_pairs, "roc_area": roc_auc, "squared_error": mse}
