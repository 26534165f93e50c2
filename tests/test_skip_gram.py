"""Tests for skip-gram training, using a per-pair reference update and synthetic texts."""

from collections import Counter

import numpy as np
import pytest

from postlens.learning import skip_gram
from postlens.learning.embeddings import Training, train_vectors


def trained(spark, texts, **config_options):
    corpus_df = spark.createDataFrame(
        [(text,) for text in texts], "words array<string>"
    )
    vectors_df = train_vectors(
        corpus_df, Training(dimension=16, method="skip-gram", **config_options)
    )
    return {row["word"]: row["vector"] for row in vectors_df.collect()}


def test_distributed_training_is_deterministic_and_clusters_related_words(spark):
    token_ids = np.random.default_rng(1).integers(0, 8, (2200, 100)).tolist()
    texts = [
        [f"{i % 5} {token_id}" for token_id in text] for i, text in enumerate(token_ids)
    ]
    vectors = trained(spark, texts)
    assert vectors == trained(spark, texts)
    unit_vectors = {
        word: np.array(vector) / np.linalg.norm(vector)
        for word, vector in vectors.items()
    }
    assert len(unit_vectors) == 40
    for word, unit_vector in unit_vectors.items():
        nearest = sorted(
            (-unit_vector @ unit_vectors[other], other) for other in unit_vectors
        )[:8]
        assert {other[0] for _, other in nearest} == {word[0]}


def test_minibatch_updates_match_per_pair_gradients():
    rng = np.random.default_rng(2)
    word_ids = 59 - rng.zipf(1.3, 900) % 60
    text_ids = np.sort(rng.integers(0, 90, 900))
    windows = rng.integers(1, 6, 900)
    counts = sorted(np.bincount(word_ids).tolist())
    (parents, branches), weights = skip_gram._build_huffman_tree(counts), rng.normal(
        0, 0.5, (119, 6)
    )
    pair_counts = Counter(
        (word_ids[pos], word_ids[context_pos])
        for pos in range(900)
        for context_pos in range(
            max(pos - windows[pos], 0), min(pos + windows[pos] + 1, 900)
        )
        if context_pos != pos and text_ids[context_pos] == text_ids[pos]
    )
    expected = np.zeros_like(weights)
    for (node, context_id), count in pair_counts.items():
        while branches[node]:
            error = count * (
                (branches[node] > 0)
                - 1 / (1 + np.exp(-weights[context_id] @ weights[parents[node]]))
            )
            node = parents[node]
            expected[context_id] += error * weights[node]
            expected[node] += error * weights[context_id]

    updated_weights = weights.copy()
    minibatches = []
    learning_rate = 2.0**-30
    for positions in np.array_split(np.arange(900), 3):
        minibatches += skip_gram._build_minibatches(
            word_ids[positions],
            *skip_gram._generate_context_pairs(word_ids, text_ids, windows, positions),
            parents,
            branches,
        )
    for contexts, inner_nodes in minibatches:
        skip_gram._apply_gradient_step(
            updated_weights, contexts, inner_nodes, learning_rate
        )
    np.testing.assert_allclose(
        (updated_weights - weights) / learning_rate, expected, atol=0.01
    )
    assert len(minibatches) < pair_counts.total() / 100


@pytest.mark.parametrize(
    "texts",
    [
        [["a"] * 30],
        [["a"], ["b"]] * 10,
        [None, [], [None], ["rare"], ["a", None, "b"] * 60_000],
    ],
    ids=["one word", "no neighbours", "gaps and one long text"],
)
def test_edge_case_texts_produce_bounded_nonzero_vectors(spark, texts):
    vectors = trained(spark, texts, seed=-1)
    assert vectors.keys() == {word for text in texts for word in text or []} - {
        None,
        "rare",
    }
    assert all(0 < np.linalg.norm(vector) < 20 for vector in vectors.values())
