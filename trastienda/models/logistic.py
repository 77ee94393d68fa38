"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.sources.scratch import materialize_with_aggregates


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model and return the probability of `label` as an expression for any DataFrame with the features.

    Falls back to the Laplace-smoothed base rate if the training data does not contain both classes.
    """
    training_df, counts = materialize_with_aggregates(
        examples.select(
            array_to_vector(F.array(*features)).alias("features"),
            label.cast("double").alias("label"),
        ),
        examples=F.count("*"),
        positives=F.count_if(F.col("label") == 1),
    )
    if counts["positives"] in (0, counts["examples"]):
        return F.lit((counts["positives"] + 1) / (counts["examples"] + 2))
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training_df)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
