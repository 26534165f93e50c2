"""Skip-gram with hierarchical softmax (Mikolov et al., 2013), trained in parallel on partitions of the texts.

Words are the leaves of a Huffman tree, and each word vector is trained to predict the branches on the
paths to nearby words. In each epoch, every task trains a model replica on its partition, and Spark
averages the replicas. Within a slice of text, words that are close in the tree share most of their inner nodes,
so a task processes their pairs as one minibatch of matrix products rather than one pair and node at a time.

The model is a matrix with one row per word, in ascending frequency, followed by one row per inner node.
"""

import math
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, size, spark_partition_id

from postlens.functions.matrices import segment_sums, to_list_array, to_matrix
from postlens.session import checkpoint

# The learning rate decays linearly from this value to zero over all epochs.
_INITIAL_LEARNING_RATE = 0.025
# Replicas are averaged, so too many tasks or very small partitions leave each one undertrained.
_MAX_TASKS, _MIN_SHARE_WORDS = 64, 100_000
# Partitions are processed in slices: the minimum slice count and the maximum words per slice.
_MIN_SLICES, _SLICE_WORDS = 128, 32_768
# Minibatch size in words, and the extra cost of each distinct word, which adds its own inner nodes.
_STEP_WORDS, _EXTRA_WORDS = 128, 16
_GROUP_ROWS = 1024
_MODEL_SCHEMA = "row bigint, vector array<float>"


class _MinibatchSide(NamedTuple):
    """The context words or the inner nodes of a minibatch, as distinct `rows` of the model.

    For context words, `counts` has one column of co-occurrence counts per center word. For inner nodes it
    has two per center word, indicating whether its path branches left or right at that node.
    """

    rows: np.ndarray
    counts: np.ndarray


def train_skip_gram(
    texts: DataFrame,
    vocab_df: DataFrame,
    dimension: int,
    window: int,
    epochs: int,
    seed: int,
) -> DataFrame:
    """Train a `vector` for each `word` in `vocab_df` on the token lists in the `words` column of `texts`.

    `vocab_df` must also have an `occurrences` column. Out-of-vocabulary words are dropped from the texts.
    The model must fit in the memory of one task.
    """
    spark = texts.sparkSession
    sc = spark.sparkContext
    vocab = vocab_df.toArrow().sort_by(
        [("occurrences", "ascending"), ("word", "ascending")]
    )
    vocab_size = len(vocab)
    counts = vocab["occurrences"].to_pylist()
    num_partitions = min(
        sc.defaultParallelism, _MAX_TASKS, math.ceil(sum(counts) / _MIN_SHARE_WORDS)
    )
    encoded_df = checkpoint(
        _encode_texts(texts, vocab["word"]).repartition(num_partitions)
    )
    partition_sizes = dict(
        encoded_df.groupBy(spark_partition_id()).agg(F.sum(size("rows"))).collect()
    )
    tree_bc = sc.broadcast(_build_huffman_tree(counts))

    model = np.zeros((2 * vocab_size - 1, dimension), np.float32)
    model[:vocab_size] = (
        np.random.default_rng(seed % 2**64).random((vocab_size, dimension), np.float32)
        - 0.5
    ) / dimension
    learning_rates = np.linspace(_INITIAL_LEARNING_RATE, 0, epochs + 1)
    for epoch in range(epochs):
        model_bc = sc.broadcast(model)
        train = partial(
            _train_partition,
            model_bc,
            tree_bc,
            partition_sizes,
            window,
            learning_rates[epoch : epoch + 2],
            (seed % 2**64, epoch),
        )
        replicas_df = encoded_df.mapInArrow(train, _MODEL_SCHEMA).withColumn(
            "group", expr(f"row div {_GROUP_ROWS}")
        )
        for means in (
            replicas_df.groupBy("group")
            .applyInArrow(_average_models, _MODEL_SCHEMA)
            .toArrow()
            .to_batches()
        ):
            if len(means):
                model[means["row"].to_numpy()] = to_matrix(means["vector"])
        model_bc.destroy()
    tree_bc.destroy()
    return spark.createDataFrame(
        pa.table({"word": vocab["word"], "vector": to_list_array(model[:vocab_size])})
    )


def _encode_texts(texts: DataFrame, vocab: pa.ChunkedArray) -> DataFrame:
    """Encode each text as `rows`, the model row indices of its in-vocabulary words."""
    vocab_bc = texts.sparkSession.sparkContext.broadcast(
        pd.Index(vocab.to_pylist(), dtype=object)
    )

    @arrow_udf("array<int>")
    def encode_tokens(token_lists: pa.Array) -> pa.Array:
        tokens = token_lists.flatten().dictionary_encode(null_encoding="encode")
        word_ids = vocab_bc.value.get_indexer(
            tokens.dictionary.to_numpy(zero_copy_only=False)
        )[tokens.indices.to_numpy()]
        ends = np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.append(0, np.cumsum(word_ids >= 0))[np.append(0, ends)]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), word_ids[word_ids >= 0].astype(np.int32)
        )

    return texts.select(encode_tokens("words").alias("rows"))


def _build_huffman_tree(ascending_counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and branch sign of each node: 1 for a left child, -1 for a right child, 0 for the root."""
    vocab_size = len(ascending_counts)
    parents = np.zeros(2 * vocab_size - 1, np.int64)
    branch_signs = np.zeros(2 * vocab_size - 1, np.float32)
    heap = list(zip(ascending_counts, range(vocab_size)))
    for node in range(vocab_size, 2 * vocab_size - 1):
        (left_count, left), (right_count, right) = heappop(heap), heappop(heap)
        parents[left], parents[right], branch_signs[left], branch_signs[right] = (
            node,
            node,
            1,
            -1,
        )
        heappush(heap, (left_count + right_count, node))
    return parents, branch_signs


def _train_partition(
    start: Broadcast,
    tree_bc: Broadcast,
    partition_sizes: dict[int, int],
    window: int,
    learning_rates: np.ndarray,
    seed: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the `start` model for one epoch on a partition and yield the updated rows.

    The learning rate decays from the first of `learning_rates` to the second.
    """
    partition_id = TaskContext.get().partitionId()
    rng = np.random.default_rng([*seed, partition_id])
    model = start.value.copy()
    words_processed = 0
    is_updated = np.zeros(len(model), bool)
    total_words = partition_sizes.get(partition_id, 0)
    slice_size = min(total_words // _MIN_SLICES + 1, _SLICE_WORDS)
    for batch in batches:
        word_ids = batch["rows"].flatten().to_numpy()
        text_ids = np.repeat(
            np.arange(len(batch), dtype=np.int32),
            batch["rows"].value_lengths().to_numpy(),
        )
        # Sample a window size per word so that closer context words get more weight.
        window_sizes = rng.integers(1, window, len(word_ids), np.int32, endpoint=True)
        for offset in range(0, len(word_ids), slice_size):
            positions = np.arange(offset, min(offset + slice_size, len(word_ids)))
            learning_rate = float(
                np.interp(words_processed, [0, total_words], learning_rates)
            )
            minibatches = _build_minibatches(
                word_ids[positions],
                *_generate_context_pairs(word_ids, text_ids, window_sizes, positions),
                *tree_bc.value,
            )
            for index in rng.permutation(len(minibatches)):
                contexts, inner_nodes = minibatches[index]
                _apply_gradient_step(model, contexts, inner_nodes, learning_rate)
                is_updated[contexts.rows] = is_updated[inner_nodes.rows] = True
            words_processed += len(positions)
    updated_rows = np.flatnonzero(is_updated)
    for offset in range(0, len(updated_rows), _GROUP_ROWS):
        chunk = updated_rows[offset : offset + _GROUP_ROWS]
        yield pa.record_batch({"row": chunk, "vector": to_list_array(model[chunk])})


def _generate_context_pairs(
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    window_sizes: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the center index (into `positions`) and context word ID of each in-window pair from the same text."""
    max_window = window_sizes[positions].max()
    offsets = np.r_[-max_window:0, 1 : max_window + 1]
    context_positions = positions[:, None] + offsets
    in_window = (
        (abs(offsets) <= window_sizes[positions, None])
        & (context_positions >= 0)
        & (context_positions < len(word_ids))
    )
    in_window &= (
        text_ids.take(context_positions, mode="clip") == text_ids[positions, None]
    )
    return in_window.nonzero()[0], word_ids[context_positions[in_window]]


def _build_minibatches(
    word_ids: np.ndarray,
    center_indices: np.ndarray,
    context_ids: np.ndarray,
    parents: np.ndarray,
    branch_signs: np.ndarray,
) -> list[tuple[_MinibatchSide, _MinibatchSide]]:
    """Split the pairs of `word_ids[center_indices]` and `context_ids` into minibatches, in leaf order of the tree."""
    unique_ids, inverse = np.unique(word_ids, return_inverse=True)
    tree_positions = np.zeros(len(unique_ids))
    for word_indices, _, level_signs in _walk_to_root(
        unique_ids, parents, branch_signs
    ):
        tree_positions[word_indices] = (tree_positions[word_indices] + level_signs) / 2
    order = np.argsort(tree_positions[inverse], kind="stable")
    is_first = np.diff(word_ids[order], prepend=-1) != 0
    batch_ids = np.cumsum(1 + _EXTRA_WORDS * is_first) // _STEP_WORDS
    is_first |= np.diff(batch_ids, prepend=-1) != 0
    columns = np.cumsum(is_first)
    columns -= columns[np.searchsorted(batch_ids, batch_ids)]
    width = columns.max() + 1
    first_indices = np.flatnonzero(is_first)
    center_ranks = np.argsort(order)[center_indices]
    word_indices, inner_nodes, path_signs = map(
        np.concatenate,
        zip(*_walk_to_root(word_ids[order[first_indices]], parents, branch_signs)),
    )
    leaves = first_indices[word_indices]
    inputs = _build_minibatch_sides(
        batch_ids[center_ranks],
        context_ids,
        columns[center_ranks],
        batch_ids[-1] + 1,
        width,
    )
    outputs = _build_minibatch_sides(
        batch_ids[leaves],
        inner_nodes,
        2 * columns[leaves] + (path_signs < 0),
        batch_ids[-1] + 1,
        2 * width,
    )
    return list(zip(inputs, outputs))


def _build_minibatch_sides(
    batch_ids: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    num_batches: int,
    width: int,
) -> list[_MinibatchSide]:
    """Count the occurrences of each (row, column) pair per minibatch."""
    keys, columns = np.divmod(
        np.sort(((batch_ids << 32) + rows) * width + columns), width
    )
    is_first = np.diff(keys, prepend=-1) != 0
    unique_keys = keys[is_first]
    counts = np.zeros((len(unique_keys), width), np.float32)
    np.add.at(
        counts.ravel(), (np.cumsum(is_first) - 1) * width + columns, np.float32(1)
    )
    bounds = np.searchsorted(unique_keys, np.arange(num_batches + 1) << 32)
    return [
        _MinibatchSide(unique_keys[start:end] & 0xFFFFFFFF, counts[start:end])
        for start, end in pairwise(bounds)
    ]


def _walk_to_root(
    word_ids: np.ndarray, parents: np.ndarray, branch_signs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Walk up the tree by level, yielding the indices, parent nodes and branch signs of words not yet at the root."""
    word_indices = np.arange(len(word_ids))
    nodes = word_ids
    while len(word_indices):
        below_root = branch_signs[nodes] != 0
        word_indices = word_indices[below_root]
        nodes = nodes[below_root]
        yield word_indices, parents[nodes], branch_signs[nodes]
        nodes = parents[nodes]


def _apply_gradient_step(
    model: np.ndarray,
    contexts: _MinibatchSide,
    inner_nodes: _MinibatchSide,
    learning_rate: float,
) -> None:
    """Update the context and inner-node vectors in place by gradient ascent on the minibatch log-likelihood."""
    inputs = model.take(contexts.rows, 0)
    outputs = model.take(inner_nodes.rows, 0)
    left, right = (
        np.ascontiguousarray(inner_nodes.counts.T[branch::2]) * (learning_rate / 2)
        for branch in (0, 1)
    )
    weights = contexts.counts @ (left + right)
    errors = contexts.counts @ (left - right) - weights * np.tanh(
        inputs @ np.ascontiguousarray(outputs.T / 2)
    )
    # Rows that occur in many pairs would overshoot, so scale each update down by a bound on its curvature.
    input_bounds = np.maximum(weights @ np.vecdot(outputs, outputs) / 2, 1)
    output_bounds = np.maximum(np.vecdot(inputs, inputs) @ weights / 2, 1)
    model[inner_nodes.rows] = outputs + errors.T @ inputs / output_bounds[:, None]
    inputs += (errors / input_bounds[:, None]) @ outputs
    model[contexts.rows] = inputs


def _average_models(copies: pa.Table) -> pa.Table:
    """Average each model row over the replicas that updated it."""
    row_ids = copies["row"].to_numpy()
    unique_rows, counts = np.unique(row_ids, return_counts=True)
    means = (
        segment_sums(
            to_matrix(copies["vector"]).astype(np.float64), np.argsort(row_ids), counts
        )
        / counts[:, None]
    )
    return pa.table(
        {"row": unique_rows, "vector": to_list_array(means.astype(np.float32))}
    )
