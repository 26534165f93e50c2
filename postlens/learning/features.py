"""L2-normalised word and author vectors, used as features by the machine learning jobs."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode

from postlens.functions.matrices import unit_rows
from postlens.functions.vectors import is_nonzero, map_vectors
from postlens.operators.frames import with_column_computed_once
from postlens.operators.joins import lookup_join
from postlens.operators.word_model import WordModel, build_word_bags


def to_ml_features() -> Column:
    """Convert the `vector` column to an MLlib `features` column."""
    return array_to_vector(col("vector")).alias("features")


def directions(vectors_df: DataFrame) -> DataFrame:
    """Keep the rows with a nonzero `vector` and normalise it to unit length."""
    return vectors_df.filter(is_nonzero("vector")).withColumn(
        "vector", map_vectors("vector", unit_rows)
    )


def author_vectors(messages_df: DataFrame, model: WordModel) -> DataFrame:
    """Return the normalised sum of each `author`'s word vectors, dropping authors without a nonzero sum.

    Words are counted per author first, so the cost per author is bounded by the vocabulary size and no
    per-message vectors are shuffled.
    """
    tokens_df = messages_df.select(
        "author", explode("metadata.message_words").alias("word")
    ).dropna()
    in_vocab_df = lookup_join(
        tokens_df, model.vectors.select("word"), "word", "semi", model.size
    )
    counts_df = in_vocab_df.groupBy("author", "word").agg(count("*").alias("weight"))
    normalised_df = model.sum_bags(
        build_word_bags(counts_df, "author", model.size), "author", unit_rows
    )
    return with_column_computed_once(normalised_df, "vector", col("vector")).filter(
        is_nonzero("vector")
    )
