"""Test multi-probe LSH nearest-neighbour search against brute force."""

import math
from itertools import accumulate

import numpy as np
import pytest

from postlens.llm.neighbours import exact_neighbours, nearest_neighbours
from postlens.llm.stable_hashing import (
    HashTables,
    TuningConfig,
    project_queries,
    perturbation_sets,
    tune_hash_tables,
)
from tests.brute_force import group_rows
from tests.helpers import assert_same_rows, create_df, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, score string"


def create_vectors_df(spark, pairs):
    return create_df(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs],
        VECTOR_SCHEMA,
    )


def check_and_compute_recall(result_df, matrix, k):
    """Verify scores and ranks and return recall@k, where the queries are every 20th row of `matrix`."""
    rows_by_query = group_rows(collect_rows(result_df), lambda row: row["query_id"])
    hits = 0
    assert sorted(rows_by_query) == list(range(0, len(matrix), 20))
    for query_id, rows in rows_by_query.items():
        exact_scores = {
            row["vec_id"]: [*accumulate(matrix[query_id] * matrix[row["vec_id"]])][-1]
            for row in rows
        }
        ranked_ids = sorted(
            exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        expected = [
            (rank, vec_id, exact_scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids, 1)
        ]
        assert (
            sorted((row["rank"], row["vec_id"], row["score"]) for row in rows)
            == expected
        )
        assert len(rows) == k and query_id not in exact_scores
        ids_by_score = np.argsort(
            -(matrix * matrix[query_id]).sum(axis=1), kind="stable"
        )
        true_neighbours = ids_by_score[ids_by_score != query_id].tolist()
        hits += len(exact_scores.keys() & set(true_neighbours[:k]))
    return hits / (k * len(rows_by_query))


def generate_clustered_vectors(n_vectors, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((60, 24))
    points = centres[rng.integers(0, 60, n_vectors)] + 0.15 * rng.standard_normal(
        (n_vectors, 24)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "shape", ["uneven lengths", "clusters, loners and a hot vector"]
)
def test_recall_on_held_out_queries(spark, shape):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))
    if shape != "uneven lengths":
        outliers = matrix[20::1000] / np.linalg.norm(
            matrix[20::1000], axis=1, keepdims=True
        )
        matrix = generate_clustered_vectors(3000)
        matrix[1::6] = matrix[1] + 1e-3 * rng.standard_normal((500, 24))
        matrix[::3], matrix[20::1000], matrix[40] = matrix[0], outliers, matrix[1]
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        20,
        TuningConfig(sample=50),
        task_bytes=2**18,
    )
    assert check_and_compute_recall(result_df, matrix, 20) >= 0.9


def test_outlier_query_returns_k_neighbours(spark):
    matrix = (
        np.repeat(generate_clustered_vectors(20), 50, axis=0)
        .astype(np.float32)
        .astype(float)
    )
    matrix[500] = -matrix.mean(axis=0).astype(np.float32)
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), tuning=TuningConfig(sample=5)
    )
    assert check_and_compute_recall(result_df, matrix, 20) >= 0.99


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (1, [2.0, 5.0]),
        (2, [-9.0, 0.0, 1.0]),
        (None, [7.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_vector_rows,
            *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    scores = {1: 2.0, 3: 2.0, 2: -9.0}
    expected = [
        {"query_id": 0, "rank": rank, "vec_id": vec_id, "score": scores[vec_id]}
        for rank, vec_id in enumerate(scores, 1)
    ]
    for search in (nearest_neighbours, exact_neighbours):
        assert_same_rows(
            search(vectors_df, vectors_df.filter("vec_id % 20 = 0")), expected
        )


@pytest.mark.parametrize("pairs", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, pairs):
    result_df = nearest_neighbours(
        create_vectors_df(spark, pairs), create_vectors_df(spark, pairs)
    )
    assert (result_df.columns, collect_rows(result_df)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_clustered_vectors_need_few_candidates():
    matrix = generate_clustered_vectors(6000)
    queries = matrix[:50]
    index = tune_hash_tables(
        queries,
        [matrix[np.argsort(-matrix @ query)[1:21]] for query in queries],
        1.0,
        len(matrix),
        TuningConfig(),
    )
    buckets = index.buckets(matrix)
    assert (
        np.mean(
            [
                np.isin(buckets, keys).any(axis=1).mean()
                for keys in index.probe_sequence(queries)
            ]
        )
        < 0.1
    )


def test_probes_are_ordered_by_squared_distance_to_bucket():
    index = HashTables.draw(4, 1.0, 1, 3, 0.5, 27, seed=1)
    query = np.array([[0.5, -0.5, 0.5, 0.5]])
    projection = index.directions[0] @ project_queries(query)[0] + index.shifts[0]
    slots = np.floor(projection) + np.array(list(np.ndindex(3, 3, 3))) - 1
    squared_distances = ((np.clip(projection, slots, slots + 1) - projection) ** 2).sum(
        axis=1
    )
    assert (
        index.probe_sequence(query)[0].tolist()
        == (slots @ index.strides[0])[np.argsort(squared_distances)].tolist()
    )
    assert len(perturbation_sets(3, 1000)) == 27
