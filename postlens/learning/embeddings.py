"""Train word embeddings from word co-occurrences.

Skip-gram training implicitly factorises the matrix of pointwise mutual information (PMI) between
words and their contexts (Levy and Goldberg, 2014). The default method does so explicitly: it counts
co-occurrences in one aggregation and then uses only those counts. It is reproducible, and the model
need not fit on a single machine. Skip-gram is also available for vocabularies that do fit on one.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    transform,
    when,
    xxhash64,
)

from postlens.functions.vectors import is_nonzero
from postlens.learning.corpus import MIN_OCCURRENCES, vocabulary
from postlens.learning.skip_gram import train_skip_gram
from postlens.operators.frames import with_column_computed_once
from postlens.operators.joins import fits_broadcast, lookup_join, shuffle_join
from postlens.operators.word_model import WordModel, build_word_bags
from postlens.session import MODEL_BYTES, checkpoint, materialise

METHODS = ("pmi", "skip-gram")


@dataclass(frozen=True)
class Training:
    """Word model hyperparameters. A word's context is the `window` words on either side, within the same text."""

    dimension: int = 200
    window: int = 5
    min_occurrences: int = MIN_OCCURRENCES
    method: Literal["pmi", "skip-gram"] = "pmi"
    passes: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.method not in METHODS
            or min(self.dimension, self.window, self.passes) < 1
        ):
            raise ValueError(f"Unusable settings: {self}")


DEFAULT_TRAINING_CONFIG = Training()


def train_vectors(
    texts: DataFrame, config: Training = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Train a `vector` for each frequent `word` in the array column `words`, and return it with its `occurrences`.

    `texts` is read several times, so it should be persisted or checkpointed.
    """
    words = checkpoint(vocabulary(texts, config.min_occurrences))
    size = words.count()
    # Words with no co-occurrences fall back to a small random vector.
    fallback = _random_vector(config.dimension, config.seed)
    if size == 0:
        return words.withColumn("vector", fallback)
    trained_df = (
        _factorise_pmi if config.method == "pmi" else _train_skip_gram_vectors
    )(texts, words, size, config)
    vector = when(is_nonzero("vector"), col("vector")).otherwise(fallback)
    return shuffle_join(words, trained_df, "word", "left").select(
        "word", "occurrences", vector.alias("vector")
    )


def _mask_rare_words(hashed_df: DataFrame, words: DataFrame) -> DataFrame:
    """Replace hashes that are not in the vocabulary `words` with null, so that their pairs are never shuffled."""
    vocab_hashes = words.sparkSession.sparkContext.broadcast(
        np.sort(words.selectExpr("xxhash64(word)").toArrow()[0])
    )

    @arrow_udf("array<bigint>")
    def mask_rare_hashes(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy()
        end_offsets = np.cumsum(hash_lists.value_lengths().fill_null(0))
        is_rare = (
            vocab_hashes.value.take(
                np.searchsorted(vocab_hashes.value, hashes), mode="clip"
            )
            != hashes
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), pa.array(hashes, mask=is_rare)
        )

    return with_column_computed_once(hashed_df, "words", mask_rare_hashes("words"))


def _count_cooccurrences(hashed_df: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences within `window` words, giving closer pairs a higher weight.

    Each unordered pair appears once, keyed by the hashes `first` and `second`, which are much cheaper to group by.
    """
    shifted_cols = [
        F.slice("words", offset + 1, F.size("words")).alias(f"ahead_{offset}")
        for offset in range(window + 1)
    ]
    next_words = array(*(f"ahead_{offset}" for offset in range(1, window + 1)))
    return (
        hashed_df.select(inline(arrays_zip(*shifted_cols)))
        .select("ahead_0", posexplode(next_words).alias("skipped", "follower"))
        .dropna()
        .groupBy(
            least("ahead_0", "follower").alias("first"),
            greatest("ahead_0", "follower").alias("second"),
        )
        .agg(expr(f"sum({window} - skipped) / {window} AS together"))
    )


def _positive_pmi(
    texts: DataFrame, words: DataFrame, size: int, window: int
) -> DataFrame:
    """Return the PMI of each `target` and context `word` as `weight`, keeping only positive values."""
    offsets = range(1, window + 1)
    pair_weight_sql = " + ".join(
        f"greatest(size(words) - {offset}, 0) * {window + 1 - offset}D"
        for offset in offsets
    )
    num_tokens, total_weight = texts.selectExpr(
        "sum(array_size(words))", f"sum({pair_weight_sql}) / {window}"
    ).first()
    hashed_df = texts.select(
        transform("words", lambda word: xxhash64(word)).alias("words")
    )
    if fits_broadcast(words, size):
        pairs_df = _count_cooccurrences(hashed_df, window)
    else:
        # Without a broadcast, the joins below first scan for skewed keys and would recompute the pair counts each time.
        can_broadcast_hashes = 8 * size <= MODEL_BYTES.of(texts.sparkSession)
        pairs_df = materialise(
            _count_cooccurrences(
                (
                    _mask_rare_words(hashed_df, words)
                    if can_broadcast_hashes
                    else hashed_df
                ),
                window,
            ),
            "pairs",
        )
    frequencies_df = words.selectExpr(
        "xxhash64(word)", "word", f"occurrences / {num_tokens}"
    )
    for side in ("first", "second"):
        pairs_df = lookup_join(
            pairs_df,
            frequencies_df.toDF(side, f"{side}_word", f"{side}_share"),
            side,
            size=size,
        )
    expected_count_sql = (
        f"first_share * second_share * if(first = second, 1, 2) * {total_weight}D"
    )
    ppmi_df = pairs_df.withColumn(
        "weight", expr(f"ln(together / ({expected_count_sql}))")
    ).filter("weight > 0")
    symmetric_df = ppmi_df.withColumn(
        "target", explode(array_distinct(array("first_word", "second_word")))
    )
    return symmetric_df.selectExpr(
        "target", "if(target = first_word, second_word, first_word) AS word", "weight"
    )


def _factorise_pmi(
    texts: DataFrame, words: DataFrame, size: int, config: Training
) -> DataFrame:
    """Factorise the positive PMI matrix by subspace iteration.

    Each pass sets a word's vector to the weighted sum of its contexts' orthonormalised vectors.
    All words share the dominant component, which would make any two texts look similar, so one
    extra dimension is trained and the last pass drops that component.
    """
    contexts_df = checkpoint(
        build_word_bags(
            _positive_pmi(texts, words, size, config.window), "target", size
        )
    )
    num_components = config.dimension + 1
    vectors_df = words.select(
        "word", _random_vector(num_components, config.seed).alias("vector")
    )
    for remaining_passes in reversed(range(config.passes)):
        model = WordModel(vectors_df, shape=(size, num_components))
        basis = _whitening_matrix(model.gram_matrix())
        sums_df = model.sum_bags(
            contexts_df,
            "target",
            partial(_apply_linear_map, basis if remaining_passes else basis[:, 1:]),
        )
        vectors_df = checkpoint(
            sums_df.selectExpr("target AS word", "CAST(vector AS array<float>)")
        )
    return vectors_df


def _apply_linear_map(linear_map: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return rows @ linear_map


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the map that orthonormalises a matrix's columns, largest eigenvalue first; null directions stay zero."""
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > eigenvalues[0] * 1e-10, eigenvalues, np.inf)
    )


def _train_skip_gram_vectors(
    texts: DataFrame, words: DataFrame, size: int, config: Training
) -> DataFrame:
    spark = texts.sparkSession
    if 4 * size * config.dimension > MODEL_BYTES.of(spark):
        raise ValueError(
            f"Skip-gram holds all {size} vectors on one machine, which is beyond {MODEL_BYTES.setting}. "
            "Raise that or min_occurrences, or use the method 'pmi', which has no such limit."
        )
    return train_skip_gram(
        texts, words, config.dimension, config.window, config.passes, config.seed
    )


def _random_vector(dimension: int, seed: int) -> Column:
    """Return a small-magnitude pseudorandom vector that depends only on the word and the seed."""
    element_sql = f"xxhash64(word, axis, {seed}) / pow(2, 63) / {dimension}"
    return expr(f"transform(sequence(1, {dimension}), axis -> float({element_sql}))")
