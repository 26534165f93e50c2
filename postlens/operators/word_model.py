"""Sum word vectors over the token arrays of a DataFrame.

A model that fits in `MODEL_BYTES` is broadcast, which avoids a shuffle and also supports streaming.
For a larger model, only the words most frequent in the input are broadcast. The remaining rare words
are joined to each text, so that join has no hot keys. Both strategies give bit-identical results.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from postlens.functions.matrices import segment_sums, to_list_array, to_matrix
from postlens.functions.vectors import RowTransform, map_vectors, sum_vectors
from postlens.operators.frames import sum_over_batches
from postlens.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    shuffle_join,
)
from postlens.session import MODEL_BYTES, materialise

# Expected maximum number of words in one output row of `build_word_bags`.
BAG_WORDS = 50_000
# Estimated memory overhead of a word's string and its hash table entry.
_BYTES_PER_WORD = 100


class _EmbeddingTable(NamedTuple):
    words: pd.Index
    matrix: np.ndarray


class WordModel:
    """A word embedding table with `word` and `vector` columns, snapshotted at construction.

    `shape` is (vocabulary size, vector dimension) and is computed from the data if not provided.
    """

    def __init__(
        self, vectors: DataFrame, shape: tuple[int, int] | None = None
    ) -> None:
        self.vectors = vectors.select("word", col("vector").cast("array<float>"))
        self.size, self.dimension = shape or self._shape()
        self._room = MODEL_BYTES.of(vectors.sparkSession) // (
            4 * self.dimension + _BYTES_PER_WORD
        )
        self._whole: _EmbeddingTable | None = None
        if self.size <= self._room:
            self._whole = _collect_embeddings(self.vectors)
            self._shared = self._broadcast(self._whole)
        else:
            self.vectors = materialise(self.vectors, "model")

    def lookup(self, words: Iterable[str | None]) -> dict[str, np.ndarray]:
        """Return the vectors for a small set of words, omitting out-of-vocabulary words."""
        unique_words = sorted({word for word in words if word is not None})
        table = self._whole or _collect_embeddings(
            self.vectors.filter(col("word").isin(unique_words))
        )
        indices = table.words.get_indexer(unique_words)
        return {
            word: table.matrix[index].astype(np.float64)
            for word, index in zip(unique_words, indices)
            if index >= 0
        }

    def with_sums(
        self,
        df: DataFrame,
        words: Column,
        postprocess: RowTransform | None = None,
        weights: Column | None = None,
        average: bool = False,
    ) -> DataFrame:
        """Add `known_words` (the in-vocabulary `words`) and `vector` (the sum or `average` of their vectors).

        Order and duplicates are preserved, and a null array is treated as empty. `postprocess` maps the matrix
        of sums to the final values, such as cosine similarities, so full vectors need not leave the task.
        """
        inputs = {"words": words} | ({} if weights is None else {"weights": weights})
        if self._whole:
            broadcast_table = self._shared
        else:
            broadcast_table, df = self._split_by_use(
                materialise(df.withColumn("_words", words), "texts")
            )
            inputs |= {
                name: col(f"_{name}")
                for name in ("words", "rare")
                if f"_{name}" in df.columns
            }
        udf_input = struct(*(column.alias(name) for name, column in inputs.items()))
        udf_output = _make_vector_sum_udf(
            broadcast_table, self.dimension, postprocess, average
        )(udf_input)
        with_vectors = df.withColumns(
            {"known_words": udf_output["known_words"], "vector": udf_output["vector"]}
        )
        return with_vectors.drop("_words", "_text", "_rare")

    def sum_bags(
        self, word_bags: DataFrame, key: str, postprocess: RowTransform
    ) -> DataFrame:
        """Compute the weighted sum of word vectors per key of `build_word_bags` output, then apply `postprocess`."""
        words, weights = col("words"), col("weights")
        if self.size <= BAG_WORDS:
            return self.with_sums(word_bags, words, postprocess, weights).select(
                key, "vector"
            )
        partial_sums = self.with_sums(word_bags, words, weights=weights)
        grouped = partial_sums.groupBy(key).agg(collect_list("vector").alias("parts"))
        return grouped.select(
            key, map_vectors(sum_vectors("parts"), postprocess).alias("vector")
        )

    def gram_matrix(self) -> np.ndarray:
        """Return the `dimension` x `dimension` Gram matrix `X.T @ X` of the embedding matrix X."""

        def compute_gram(vectors: np.ndarray) -> np.ndarray:
            return np.matmul(vectors.T, vectors, dtype=np.float64)

        if self._whole:
            return compute_gram(self._whole.matrix.reshape(-1, self.dimension))
        shape = (self.dimension, self.dimension)
        return sum_over_batches(
            self.vectors.select("vector"),
            lambda batch: compute_gram(to_matrix(batch[0])),
            shape,
        )

    def _shape(self) -> tuple[int, int]:
        length = coalesce(array_size("vector"), lit(0))
        size, min_length, max_length = self.vectors.agg(
            count("*"), F.min(length), F.max(length)
        ).first()
        if min_length != max_length:
            raise ValueError(
                f"Word vectors must be equally long, but have {min_length} to {max_length} numbers."
            )
        return size, max_length or 0

    def _broadcast(self, table: _EmbeddingTable) -> Broadcast:
        return self.vectors.sparkSession.sparkContext.broadcast(tuple(table))

    def _split_by_use(self, df: DataFrame) -> tuple[Broadcast, DataFrame]:
        """Broadcast the most frequent words' vectors. If not all fit, join the rest to each row as `_rare`."""
        keyed = df.withColumn("_text", unhex(sha2(to_json("_words"), 224)))
        occurrences = keyed.select(
            "_text", explode(array_distinct("_words")).alias("word")
        )
        word_counts = shuffle_join(
            occurrences.groupBy("word").count(), self.vectors, "word", "semi"
        )
        most_frequent = materialise(
            word_counts.orderBy(desc("count"), "word").limit(self._room), "common-words"
        )
        common_words = broadcast(most_frequent.select("word"))
        table = _collect_embeddings(self.vectors.join(common_words, "word", "semi"))
        if len(table.words) < self._room:
            return self._broadcast(table), df
        rare_occurrences = occurrences.join(common_words, "word", "anti").distinct()
        # Out-of-vocabulary words can also be frequent, so drop them first to avoid skew in the shuffle join.
        known_occurrences = lookup_join(
            rare_occurrences, self.vectors.select("word"), "word", "semi", self.size
        )
        rare_vectors = (
            shuffle_join(known_occurrences, self.vectors, "word")
            .groupBy("_text")
            .agg(collect_list(struct("word", "vector")).alias("_rare"))
        )
        return self._broadcast(table), salted_join(
            keyed, rare_vectors, ["_text"], find_hot_keys(keyed, ["_text"]), "left"
        )


def build_word_bags(
    word_weights: DataFrame, key: str, vocabulary_size: int
) -> DataFrame:
    """Aggregate rows of `key`, `word` and `weight` into `words` and `weights` arrays for `sum_bags`.

    Each word must be in the vocabulary and unique per key. A large vocabulary is sharded across
    several rows per key to bound the array size.
    """
    num_shards = math.ceil(vocabulary_size / BAG_WORDS)
    group_keys = [key]
    if num_shards > 1:
        word_weights = word_weights.withColumn(
            "shard", pmod(xxhash64("word"), lit(num_shards))
        )
        group_keys = [key, "shard"]
    # Repartition first, since map-side aggregation would not reduce the shuffle size.
    grouped = (
        word_weights.repartition(*group_keys)
        .groupBy(group_keys)
        .agg(collect_list(struct("word", "weight")).alias("bag"))
    )
    return grouped.select(
        key,
        col("bag.word").alias("words"),
        col("bag.weight").cast("array<double>").alias("weights"),
    )


def with_mean_vectors(messages: DataFrame, model: WordModel) -> DataFrame:
    """Add each message's `known_words` and their mean `vector`, which is null if there are none."""
    averaged = model.with_sums(messages, col("metadata.message_words"), average=True)
    return averaged.withColumn("vector", when(F.size("known_words") > 0, col("vector")))


def _collect_embeddings(vectors: DataFrame) -> _EmbeddingTable:
    table = vectors.toArrow()
    words = pd.Index(table["word"].to_pylist(), dtype=object)
    if not words.is_unique:
        raise ValueError("A word model must hold each word once.")
    return _EmbeddingTable(words, to_matrix(table["vector"]))


def _make_vector_sum_udf(
    broadcast_table: Broadcast,
    dimension: int,
    postprocess: RowTransform | None,
    average: bool,
) -> Callable[[Column], Column]:
    @arrow_udf("known_words array<string>, vector array<double>")
    def sum_word_vectors(batch: pa.Array) -> pa.Array:
        inputs = dict(zip(batch.type.names, batch.flatten()))
        tokens = inputs["words"].flatten()
        encoded = tokens.dictionary_encode(null_encoding="encode")
        has_vector, matrix = _lookup_batch_vectors(
            encoded.dictionary,
            _EmbeddingTable(*broadcast_table.value),
            inputs.get("rare"),
            dimension,
        )

        token_ids = encoded.indices.to_numpy()
        is_known = has_vector[token_ids]
        list_ends = np.cumsum(inputs["words"].value_lengths().fill_null(0).to_numpy())
        offsets = np.append(0, np.cumsum(is_known))[np.append(0, list_ends)]
        weights = (
            inputs["weights"].flatten().to_numpy()[is_known]
            if "weights" in inputs
            else None
        )
        sums = segment_sums(matrix, token_ids[is_known], np.diff(offsets), weights)
        if average:
            sums /= np.maximum(np.diff(offsets), 1)[:, None]

        known_words = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.filter(is_known)
        )
        vectors = to_list_array(postprocess(sums) if postprocess else sums)
        return pa.StructArray.from_arrays(
            [known_words, vectors], ["known_words", "vector"]
        )

    return sum_word_vectors


def _lookup_batch_vectors(
    words: pa.Array,
    common_embeddings: _EmbeddingTable,
    rare_embeddings: pa.ListArray | None,
    dimension: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-vocabulary mask and the embedding matrix for the distinct words of a batch."""
    matrix = np.zeros((len(words), dimension))
    has_vector = np.zeros(len(words), dtype=bool)
    sources = [
        (
            common_embeddings.words.get_indexer(words.to_numpy(zero_copy_only=False)),
            common_embeddings.matrix,
        )
    ]
    if rare_embeddings is not None:
        rare_words, rare_vectors = rare_embeddings.flatten().flatten()
        sources.append(
            (
                pc.index_in(words, rare_words).fill_null(-1).to_numpy(),
                to_matrix(rare_vectors),
            )
        )
    for indices, vectors in sources:
        found = indices >= 0
        if found.any():
            matrix[found] = vectors[indices[found]]
            has_vector |= found
    return has_vector, matrix
