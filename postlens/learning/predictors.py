"""Analysers that predict a message's location and its author's age from its words alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from postlens import schemas
from postlens.learning import age, location
from postlens.learning.linear import LinearModel
from postlens.operators.word_model import WordModel

LOCATION = "location"


class LocationAnalyser:
    """Sets `lon` and `lat` in the `predictions` struct of tokenised messages; both are null without a model."""

    def __init__(self, model: location.LocationModel | None) -> None:
        self.model = model

    def __call__(self, messages: DataFrame) -> DataFrame:
        predictions_df = location.predict(
            messages.withColumn("words", col("metadata.message_words")), self.model
        )
        return _with_predictions(predictions_df, lon=col("lon"), lat=col("lat")).drop(
            "words", "lon", "lat"
        )


class AgeAnalyser:
    """Sets `age` in the `predictions` struct of tokenised messages; it is null without a model."""

    def __init__(self, model: LinearModel | None, words: WordModel) -> None:
        self.model, self.words = model, words

    def __call__(self, messages: DataFrame) -> DataFrame:
        if self.model is None:
            return _with_predictions(messages)
        predictions_df = self.words.with_sums(
            messages, col("metadata.message_words"), self.model.predictor()
        )
        return _with_predictions(
            predictions_df, age=age.clamp_age(col("vector")[0])
        ).drop("known_words", "vector")


def _with_predictions(messages: DataFrame, **updates: Column) -> DataFrame:
    existing = (
        col("predictions")
        if "predictions" in messages.columns
        else lit(None).cast(schemas.PREDICTIONS)
    )
    fields = (
        updates.get(name, existing[name]).alias(name) for name in ("lon", "lat", "age")
    )
    return messages.withColumn("predictions", struct(*fields))
