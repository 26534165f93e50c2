"""Author age prediction, trained on manually annotated age estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, greatest, least, lit

from postlens.functions.vectors import map_vectors
from postlens.learning.features import author_vectors
from postlens.learning.labels import OLDEST, YOUNGEST
from postlens.learning.linear import LinearModel, fit_ridge
from postlens.operators.joins import shuffle_join
from postlens.operators.word_model import WordModel


def author_features(messages: DataFrame, word_model: WordModel) -> DataFrame:
    """Return each `author` with the normalised embedding of all their words as `vector`, defaulting to zeros."""
    authors = messages.select("author").dropna().distinct()
    features = shuffle_join(
        authors, author_vectors(messages, word_model), "author", "left"
    )
    return features.withColumn(
        "vector",
        coalesce("vector", array_repeat(lit(0.0), max(word_model.dimension, 1))),
    )


def fit(examples: DataFrame) -> LinearModel | None:
    """Fit a ridge regression on `author_features` rows with the age as `label`; return None if there are no rows."""
    return fit_ridge(examples)


def predict(authors: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add a clamped `predicted_age` column to `author_features` rows; it is null if there is no model."""
    if model is None:
        return authors.withColumn("predicted_age", lit(None).cast("double"))
    return authors.withColumn(
        "predicted_age", clamp_age(map_vectors("vector", model.predictor())[0])
    )


def clamp_age(age: Column) -> Column:
    """Clamp an age estimate to the valid label range."""
    return greatest(lit(YOUNGEST), least(lit(OLDEST), age))
