"""Linear models fitted with MLlib and scored as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, exp, expr

from repotide.scratch import keep, observe_metrics

_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class LinearModel:
    """Weights by feature column. Null features are treated as 0 in both training and scoring."""

    weights: Mapping[str, float]
    intercept: float

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        terms = [
            f"{weight!r}D * {_feature_sql(name)}"
            for name, weight in self.weights.items()
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        """Convert :meth:`value` from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))


def fit_logistic(
    examples: DataFrame, label: str, features: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    training, stats = _build_training_set(examples, label, features)
    if not stats["varies"]:
        num_positives = stats["rows"] * stats["mean"]
        return LinearModel(
            {}, math.log((num_positives + 1) / (stats["rows"] - num_positives + 1))
        )
    fitted = LogisticRegression(
        regParam=_RIDGE_PENALTY, family="binomial", tol=1e-4
    ).fit(training)
    return LinearModel(
        dict(zip(features, map(float, fitted.coefficients))), fitted.intercept
    )


def fit_least_squares(
    examples: DataFrame, label: str, features: Sequence[str]
) -> LinearModel:
    """Fit a ridge regression in one pass, or an intercept-only model if ``label`` is constant."""
    training, stats = _build_training_set(examples, label, features)
    if not stats["varies"]:
        return LinearModel({}, stats["mean"])
    fitted = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(training)
    return LinearModel(
        dict(zip(features, map(float, fitted.coefficients))), fitted.intercept
    )


def _feature_sql(name: str) -> str:
    return f"zeroifnull(double({name}))"


def _build_training_set(
    examples: DataFrame, label: str, features: Sequence[str]
) -> tuple[DataFrame, dict]:
    feature_exprs = ", ".join(map(_feature_sql, features))
    training, observation = observe_metrics(
        examples.selectExpr(
            f"double({label}) AS label", f"array({feature_exprs}) AS features"
        ),
        rows=count("*"),
        mean=expr("zeroifnull(avg(label))"),
        varies=expr("min(label) < max(label)"),
    )
    return (
        keep(training).withColumn("features", array_to_vector("features")),
        observation.get,
    )
