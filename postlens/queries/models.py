"""Queries that fit, save and apply author and location models.

A test set is held out of the labelled rows by a deterministic rule on the key; those rows have `split` set to 'test'.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.learning import age, clustering, illness, location
from postlens.learning.features import author_vectors
from postlens.learning.labels import illness_labels, split, filter_training_rows
from postlens.learning.mixture import fit_mixture
from postlens.learning.neighbours import nearest_neighbours
from postlens.operators.joins import lookup_join
from postlens.plans.deployment import build_age_dataset, build_location_dataset
from postlens.queries.common import load_word_model
from postlens.session import checkpoint, new_temp_path
from postlens.sinks.versioned import VersionedTable
from postlens.sources.live import deduplicate_statuses, coordinate_columns
from postlens.sources.tables import read_table


def author_groups(spark: SparkSession, folder: str, num_clusters: int = 8) -> DataFrame:
    """Cluster authors by the content of their messages."""
    return clustering.cluster_authors(
        read_table(spark, folder, "stored_messages"),
        load_word_model(spark, folder),
        num_clusters,
    )


def approx_similar_authors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find each author's `k` approximate nearest neighbours by embedding similarity."""
    vectors = author_vectors(
        read_table(spark, folder, "stored_messages"), load_word_model(spark, folder)
    )
    return nearest_neighbours(vectors, "author", k)


def illness_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict, for each stored message, the probability that its author is ill."""
    stored = read_table(spark, folder, "stored_messages", spread=True).withColumn(
        "url", col("metadata.url")
    )
    labels = checkpoint(illness_labels(read_table(spark, folder, "annotations")))
    is_holdout = col("url").rlike(r"[012]\z")
    messages = lookup_join(stored, labels, "url", "left").withColumn(
        "split", split("label", is_holdout)
    )
    word_model = load_word_model(spark, folder)
    if model := illness.fit(filter_training_rows(messages), word_model):
        model.save(spark, new_temp_path(spark, "illness-model"))
    predictions = illness.predict(messages, word_model, model)
    return predictions.select(
        col("_id").alias("message_id"), "split", "label", "probability"
    )


def predict_author_age(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each author's age from the text of their messages."""
    stored = read_table(spark, folder, "stored_messages")
    authors = build_age_dataset(
        stored, read_table(spark, folder, "annotations"), load_word_model(spark, folder)
    )
    if model := age.fit(filter_training_rows(authors)):
        model.save(spark, new_temp_path(spark, "age-model"))
    return age.predict(authors, model).select(
        "author", "split", col("label").alias("label_age"), "predicted_age"
    )


def predict_post_location(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the location of each Dutch live post from its text."""
    posts = build_location_dataset(read_table(spark, folder, "live_statuses"))
    if model := location.fit(filter_training_rows(posts)):
        path = new_temp_path(spark, "location-model")
        model.save(path)
        model = location.LocationModel.load(spark, path)
    return location.predict(posts, model).select("id", "split", "lon", "lat")


def location_mixture(
    spark: SparkSession, folder: str, components: int = 12
) -> DataFrame:
    """Fit a Gaussian mixture to the post coordinates, save it and return the saved table."""
    points = deduplicate_statuses(
        read_table(spark, folder, "live_statuses"), *coordinate_columns()
    ).dropna()
    return VersionedTable(spark, new_temp_path(spark, "mixture")).replace(
        fit_mixture(points, components)
    )
