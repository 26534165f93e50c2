"""Tests that approximate queries stay within their error bounds of the exact result."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from postlens.analytics.sketches import frequent_words
from postlens.learning.neighbours import nearest_neighbours
from postlens.queries import insights, insights_sql, messages, models, words
from tests import brute_force as plain
from tests.helpers import create_df, collect_rows, run_sql


def test_topic_authors(spark, folder):
    hits = [
        (report_id, period, row["author"])
        for row, report_id, score in plain.compute_best_scores(folder)
        if score >= 0.4
        and row["author"] is not None
        and (date := plain.get_nested_field(row, "metadata", "date"))
        for period in ("all", str(date.date() - timedelta(days=date.weekday())))
    ]
    exact = plain.group_rows(hits, lambda hit: hit[:2])
    estimates = collect_rows(insights.approx_topic_authors(spark, folder))
    assert len(estimates) == len(exact)
    for row in estimates:
        group_hits = exact[row["report_id"], row["period"]]
        assert row["hits"] == len(group_hits)
        assert row["authors"] == pytest.approx(len(set(group_hits)), rel=0.05)


def test_score_quantiles(spark, folder):
    exact = plain.group_rows(plain.compute_best_scores(folder), lambda entry: entry[1])
    estimates = collect_rows(insights.approx_score_quantiles(spark, folder))
    assert len(estimates) == 7 * len(exact)
    for row in estimates:
        scores = np.sort([score for _, _, score in exact[row["report_id"]]])
        ranks = np.flatnonzero(scores == row["score"]) + 1
        assert row["messages"] == len(scores)
        assert (
            np.abs(ranks - len(scores) * row["pct"] / 100).min()
            <= 0.002 * len(scores) + 1
        )


def test_frequent_words(spark, folder):
    exact = Counter(
        word
        for row in plain.load_dutch_messages(folder)
        for word in plain.tokens(row["message"])
    )
    error_bound = exact.total() / 4000
    vectors = plain.word_vectors(folder)
    estimates = collect_rows(messages.approx_frequent_words(spark, folder))
    assert {row["word"] for row in estimates} >= {
        word for word, count in exact.items() if count >= 2 * error_bound
    }
    for row in estimates:
        assert (
            error_bound
            <= exact[row["word"]]
            <= row["occurrences"]
            <= exact[row["word"]] + error_bound
        )
        assert row["known"] == (row["word"] in vectors)


def test_frequent_words_when_cardinality_far_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 100 = 0 THEN 'vaak' WHEN id % 300 = 1 THEN 'soms' ELSE string(id) END"
    texts = spark.range(0, 300_000, numPartitions=7).selectExpr(
        f"array({word_expr}) AS words"
    )
    [estimate] = collect_rows(frequent_words(texts, one_in=100))
    assert estimate["word"] == "vaak" and 3000 <= estimate["occurrences"] <= 4500


def test_mention_influence(spark, folder):
    edges = run_sql(folder, insights_sql.MENTION_GRAPH)
    account_index = {
        name: i
        for i, name in enumerate(
            {edge[endpoint] for edge in edges for endpoint in ("author", "mentioned")}
        )
    }
    weights = np.zeros((len(account_index), len(account_index)))
    for edge in edges:
        weights[account_index[edge["mentioned"]], account_index[edge["author"]]] = edge[
            "messages"
        ]
    transition_weights = np.where(weights.any(axis=0), weights, 1)
    coefficients = np.eye(
        len(account_index)
    ) - 0.85 * transition_weights / transition_weights.sum(axis=0)
    exact = np.linalg.solve(
        coefficients, np.full(len(account_index), 0.15 / len(account_index))
    )
    ranked = collect_rows(insights.mention_influence(spark, folder))
    assert sorted(row["account"] for row in ranked) == sorted(account_index)
    for row in ranked:
        assert row["influence"] == pytest.approx(
            exact[account_index[row["account"]]], rel=0.01
        )
        assert row["mentioned_by"] == np.count_nonzero(
            weights[account_index[row["account"]]]
        )


def check_and_get_similarities(result_df, key_col, unit_vectors, k):
    """Validate each neighbour list's length, order and scores; return the actual and exact top-k similarities."""
    neighbours_by_key = plain.group_rows(
        collect_rows(result_df), lambda row: row[key_col]
    )
    assert neighbours_by_key.keys() == unit_vectors.keys()
    matrix = np.array(list(unit_vectors.values()))
    k = min(k, len(unit_vectors) - 1)
    actual, exact = [], []
    for i, (key, vector) in enumerate(unit_vectors.items()):
        ranked = sorted(
            neighbours_by_key[key],
            key=lambda row: (-row["similarity"], row["neighbour"]),
        )
        assert [row["rank_no"] for row in ranked] == list(range(1, k + 1))
        assert len({row["neighbour"] for row in ranked} - {key}) == k
        actual.append([row["similarity"] for row in ranked])
        assert actual[-1] == pytest.approx(
            [vector @ unit_vectors[row["neighbour"]] for row in ranked], abs=1e-6
        )
        exact.append(-np.sort(-np.delete(matrix @ vector, i))[:k])
    return np.array(actual), np.array(exact)


def test_word_neighbours(spark, folder):
    vectors = plain.word_vectors(folder)
    unit_vectors = {
        word: vector / np.linalg.norm(vector)
        for word, vector in vectors.items()
        if vector.any()
    }
    actual, exact = check_and_get_similarities(
        words.approx_word_neighbours(spark, folder), "word", unit_vectors, 10
    )
    assert (actual >= exact[:, -1:] - 1e-5).mean() >= 0.85


def test_similar_authors(spark, folder):
    result_df = models.approx_similar_authors(spark, folder)
    actual, exact = check_and_get_similarities(
        result_df, "author", plain.compute_author_unit_vectors(folder), 5
    )
    assert actual.mean() >= exact.mean() - 0.01


def test_neighbours_with_duplicates_skewed_cells_and_outlier(spark):
    points = np.random.default_rng(1).normal(size=(300, 6)) + [4, 0, 0, 0, 0, 0]
    points[:100], points[-1] = points[0], [-1, 0, 0, 0, 0, 0]
    unit_vectors = {
        f"item {i:03}": point / np.linalg.norm(point) for i, point in enumerate(points)
    }
    rows = [{"key": key, "vector": vector} for key, vector in unit_vectors.items()]
    vectors_df = create_df(spark, rows, "key string, vector array<double>")
    result_df = nearest_neighbours(vectors_df, "key", 4, probes=3, block_rows=10)
    actual, exact = check_and_get_similarities(result_df, "key", unit_vectors, 4)
    assert actual[:100] == pytest.approx(1)
    assert actual.mean() >= exact.mean() - 0.01


@pytest.mark.parametrize("check", [test_mention_influence, test_similar_authors])
def test_large_input_code_paths_meet_same_error_bounds(
    spark, rough_folder, as_if_huge, check
):
    check(spark, rough_folder)


@pytest.mark.parametrize(
    "query",
    [
        insights.approx_topic_authors,
        insights.approx_score_quantiles,
        insights.mention_influence,
        messages.approx_frequent_words,
        models.approx_similar_authors,
        words.approx_word_neighbours,
    ],
)
def test_query_handles_empty_tables(spark, empty_folder, query):
    assert collect_rows(query(spark, empty_folder)) == []
