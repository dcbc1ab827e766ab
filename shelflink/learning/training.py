"""Shared training utilities: the held-out split and logistic regression."""

from collections.abc import Collection, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from shelflink.storage.scratch import materialize


def is_held_out() -> Column:
    """Return whether a record is held out of training for model evaluation (every fifth ``bib_id``)."""
    return col("bib_id") % 5 == 0


def fit_log_odds(
    examples: DataFrame,
    features: Mapping[str, float],
    never_negative: Collection[str] = (),
) -> Column:
    """Fit a logistic regression for the boolean ``label`` and return the log-odds as a column expression.

    ``features`` maps each feature column to a fallback weight, used if either class is missing from the examples.
    Examples that are equal to two decimals are aggregated first, so the optimizer iterates over a small weighted
    table. Negative weights of the ``never_negative`` features are clipped to zero.
    """
    rounded_features = array(
        *(F.round(col(name).cast("double"), 2) for name in features)
    )
    weighted_examples = materialize(
        examples.groupBy(
            rounded_features.alias("x"), col("label").cast("double").alias("label")
        ).count()
    )
    weights, intercept = list(features.values()), 0.0
    if weighted_examples.select("label").distinct().count() == 2:
        regression = LogisticRegression(
            weightCol="count", regParam=1e-3, tol=1e-4, maxIter=50
        )
        model = regression.fit(
            weighted_examples.withColumn("features", array_to_vector("x"))
        )
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
    weights = [
        max(weight, 0.0) if name in never_negative else weight
        for name, weight in zip(features, weights)
    ]
    return sum(
        (col(name).cast("double") * weight for name, weight in zip(features, weights)),
        lit(intercept),
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
