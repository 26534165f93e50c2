"""Linear models on the normalised sum of a text's word vectors, fitted with MLlib."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from postlens.functions.matrices import unit_rows
from postlens.functions.vectors import RowTransform
from postlens.learning.features import to_ml_features
from postlens.operators.frames import from_records
from postlens.session import checkpoint
from postlens.sinks.versioned import VersionedTable

_SCHEMA = "weights array<double>, intercept double"
# The L2 penalties are relative to the summed loss, so regularisation weakens as the training set grows.
_LOGISTIC_PENALTY = 0.3
_RIDGE_PENALTY = 0.3
_LOGISTIC_ITERATIONS = 25


class LinearModel(NamedTuple):
    """Weights for a text's unit vector, and an intercept. With empty weights, the model predicts the intercept."""

    weights: list[float]
    intercept: float

    def predictor(self) -> RowTransform:
        """Return a function that maps rows of summed word vectors to a column of predictions, for use on executors."""
        weights = np.array(self.weights)
        intercept = self.intercept

        def predict(vector_sums: np.ndarray) -> np.ndarray:
            linear_term = (
                unit_rows(vector_sums) @ weights
                if weights.size
                else np.zeros(len(vector_sums))
            )
            return (linear_term + intercept)[:, None]

        return predict

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, replacing any existing model at `path`."""
        VersionedTable(spark, path).replace(
            from_records(spark, [self._asdict()], _SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(*VersionedTable(spark, path).read().first())


def fit_logistic(training_df: DataFrame) -> LinearModel | None:
    """Fit a logistic regression of a boolean `label` on a unit `vector`; return None for empty input."""
    features_df, count, label_mean, label_stddev = _prepare_training_data(training_df)
    if not count:
        return None
    if not label_stddev:
        return LinearModel(
            [], float(np.log((label_mean * count + 1) / ((1 - label_mean) * count + 1)))
        )
    penalty = _LOGISTIC_PENALTY / count
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=_LOGISTIC_ITERATIONS, tol=1e-3
    )
    model = estimator.fit(features_df)
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def fit_ridge(training_df: DataFrame) -> LinearModel | None:
    """Fit a ridge regression of a numeric `label` on a unit `vector` in one pass; return None for empty input."""
    features_df, count, label_mean, label_stddev = _prepare_training_data(training_df)
    if not count:
        return None
    if not label_stddev:
        return LinearModel([], label_mean)
    # MLlib divides the penalty by the label's standard deviation.
    estimator = LinearRegression(
        regParam=_RIDGE_PENALTY * label_stddev / count,
        standardization=False,
        solver="normal",
    )
    model = estimator.fit(features_df)
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def _prepare_training_data(
    training_df: DataFrame,
) -> tuple[DataFrame, int, float, float]:
    features_df = checkpoint(
        training_df.select(to_ml_features(), col("label").cast("double"))
    )
    return (
        features_df,
        *features_df.agg(F.count("*"), avg("label"), stddev_pop("label")).first(),
    )
