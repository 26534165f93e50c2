"""Predict the probability that a message's author is ill, using a model trained on manual labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from postlens.functions.matrices import unit_rows
from postlens.learning.linear import LinearModel, fit_logistic
from postlens.operators.word_model import WordModel

_WORDS_COLUMN = "metadata.message_words"


def fit(training_df: DataFrame, word_model: WordModel) -> LinearModel | None:
    """Fit a classifier on tokenised messages with a boolean `label`; return None if there are none."""
    return fit_logistic(
        word_model.with_sums(training_df, col(_WORDS_COLUMN), unit_rows)
    )


def predict(
    messages_df: DataFrame, word_model: WordModel, model: LinearModel | None
) -> DataFrame:
    """Add a `probability` column to tokenised messages; it is null if `model` is None."""
    if model is None:
        return messages_df.withColumn("probability", lit(None).cast("double"))
    log_odds_df = word_model.with_sums(
        messages_df, col(_WORDS_COLUMN), model.predictor()
    )
    return log_odds_df.select(
        *messages_df.columns, (1 / (1 + exp(-col("vector")[0]))).alias("probability")
    )
