"""Set up all four analysers: topics, sentiment, and the trained location and age predictors."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postlens.functions.locales import DUTCH
from postlens.functions.text import tokens
from postlens.learning import age, location
from postlens.learning.labels import age_labels, split, filter_training_rows
from postlens.learning.linear import LinearModel
from postlens.learning.predictors import LOCATION, AgeAnalyser, LocationAnalyser
from postlens.operators.analysers import Analyser, load_analysers
from postlens.operators.joins import shuffle_join
from postlens.operators.reports import AGE, NLP, WORDVEC
from postlens.operators.word_model import WordModel
from postlens.session import checkpoint
from postlens.sources import files
from postlens.sources.live import deduplicate_statuses, coordinate_columns

ANALYSERS = (WORDVEC, NLP, LOCATION, AGE)
_TRAINED_MARKER = "trained"


def build_location_dataset(statuses: DataFrame) -> DataFrame:
    """Return `id`, `words`, `lon`, `lat` and `split` for each Dutch post.

    Geotagged posts whose ID is divisible by 5 form the holdout set.
    """
    dutch_posts = deduplicate_statuses(
        statuses, "lang", "text", *coordinate_columns()
    ).filter(col("lang") == DUTCH)
    split_column = split("lon", col("id") % 5 == 0).alias("split")
    return checkpoint(
        dutch_posts.select(
            "id", split_column, "lon", "lat", tokens("text").alias("words")
        )
    )


def build_age_dataset(
    stored_messages: DataFrame, annotations: DataFrame, word_model: WordModel
) -> DataFrame:
    """Return `vector`, age `label` and `split` for each `author`, holding out a quarter of the pseudonyms."""
    labelled = shuffle_join(
        age.author_features(stored_messages, word_model),
        age_labels(stored_messages, annotations),
        "author",
        "left",
    )
    return checkpoint(
        labelled.withColumn("split", split("label", col("author").rlike(r"[0-3]\z")))
    )


def train_predictors(
    model_dir: str,
    statuses: DataFrame,
    stored_messages: DataFrame,
    annotations: DataFrame,
    vectors: DataFrame,
) -> None:
    """Train the location and age models and save them in `model_dir`, skipping any that lacks training data.

    Does nothing if the completion marker exists, so a restarted job keeps its models.
    """
    spark = statuses.sparkSession
    marker_path = f"{model_dir}/{_TRAINED_MARKER}"
    if files.read_small_file(spark, marker_path):
        return
    marker_entries = [_TRAINED_MARKER]
    if location_model := location.fit(
        filter_training_rows(build_location_dataset(statuses))
    ):
        location_model.save(f"{model_dir}/{LOCATION}")
        marker_entries.append(LOCATION)
    if age_model := age.fit(
        filter_training_rows(
            build_age_dataset(stored_messages, annotations, WordModel(vectors))
        )
    ):
        age_model.save(spark, f"{model_dir}/{AGE}")
        marker_entries.append(AGE)
    files.write_small_file(spark, marker_path, " ".join(marker_entries))


def load_all_analysers(
    enabled: Iterable[str],
    reports: DataFrame,
    vectors: DataFrame | None = None,
    lexicon: DataFrame | None = None,
    model_dir: str | None = None,
) -> list[Analyser]:
    """Like `load_analysers`, but also load 'location' and 'age' from the models saved by `train_predictors`."""
    spark, enabled = reports.sparkSession, list(enabled)
    analysers = load_analysers(
        [name for name in enabled if name not in (LOCATION, AGE)],
        reports,
        vectors,
        lexicon,
    )
    marker_entries = (
        files.read_small_file(spark, f"{model_dir}/{_TRAINED_MARKER}").split()
        if model_dir
        else []
    )
    if (not marker_entries and {LOCATION, AGE} & set(enabled)) or (
        AGE in enabled and vectors is None
    ):
        raise ValueError(
            f"{LOCATION!r} and {AGE!r} need a folder of trained models, and {AGE!r} word vectors too."
        )
    if LOCATION in enabled:
        location_model = (
            location.LocationModel.load(spark, f"{model_dir}/{LOCATION}")
            if LOCATION in marker_entries
            else None
        )
        analysers.append(LocationAnalyser(location_model))
    if AGE in enabled:
        age_model = (
            LinearModel.load(spark, f"{model_dir}/{AGE}")
            if AGE in marker_entries
            else None
        )
        analysers.append(AgeAnalyser(age_model, WordModel(vectors)))
    return analysers
