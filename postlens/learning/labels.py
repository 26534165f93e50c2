"""Derive labels from manual annotations and assign train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from postlens.operators.joins import lookup_join
from postlens.session import materialise

# Age estimates outside this range are treated as data entry errors.
YOUNGEST, OLDEST = 10, 100


def illness_labels(annotations_df: DataFrame) -> DataFrame:
    """Return the majority of the deduplicated annotator votes per `url` as `label`, dropping ties."""
    votes_df = (
        annotations_df.select("url", "annotator", "ill").dropna(subset="ill").distinct()
    )
    margins_df = votes_df.groupBy("url").agg(
        F.sum(when(col("ill"), 1).otherwise(-1)).alias("margin")
    )
    return margins_df.filter(col("margin") != 0).select(
        "url", (col("margin") > 0).alias("label")
    )


def age_labels(messages_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Return the mean of the deduplicated, valid age estimates across each `author`'s URLs as `label`."""
    valid_df = annotations_df.filter(col("author_age").between(YOUNGEST, OLDEST))
    estimates_df = valid_df.select("url", "annotator", "author_age").distinct()
    url_totals_df = estimates_df.groupBy("url").agg(
        F.sum("author_age").alias("years"), count("*").alias("estimates")
    )
    author_urls_df = messages_df.select("author", "metadata.url").dropna()
    labelled_df = lookup_join(
        author_urls_df, materialise(url_totals_df, "ages"), "url"
    ).distinct()
    return labelled_df.groupBy("author").agg(
        (F.sum("years") / F.sum("estimates")).alias("label")
    )


def split(label_col: str, is_held_out: Column) -> Column:
    """Return 'unknown' if the label is null, 'test' if `is_held_out` is true, and 'train' otherwise."""
    return (
        when(col(label_col).isNull(), "unknown")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `split` is 'train'."""
    return df.filter(col("split") == "train")
