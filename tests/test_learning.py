"""Test that trained models produce complete output for any input and beat a baseline on held-out data."""

from collections import Counter

import numpy as np
import pytest

from postlens.functions.geo import NETHERLANDS
from postlens.learning import illness, location
from postlens.learning.embeddings import Training, train_vectors
from postlens.learning.linear import LinearModel
from postlens.queries import models, words, words_sql
from postlens.queries.common import load_word_model
from postlens.session import BROADCAST_ROWS, MODEL_BYTES
from tests import brute_force as plain
from tests import rough_tables
from tests.helpers import assert_same_rows, create_df, collect_rows, run_sql, table


def get_split_column(rows, split, column):
    return np.array([row[column] for row in rows if row["split"] == split])


def test_author_clustering(spark, folder):
    unit_vectors = plain.compute_author_unit_vectors(folder)
    rows = collect_rows(models.author_groups(spark, folder))
    message_counts = Counter(row["author"] for row in table(folder, "stored_messages"))
    assert sorted((row["author"], row["messages"]) for row in rows) == sorted(
        (name, message_counts[name]) for name in unit_vectors
    )
    points = np.array([unit_vectors[row["author"]] for row in rows])
    clusters = np.array([row["group_no"] for row in rows])
    assert set(clusters) == set(range(8))
    distances = np.array(
        [
            np.linalg.norm(points - points[clusters == i].mean(axis=0), axis=1)
            for i in range(8)
        ]
    )
    assigned_distances = distances[clusters, np.arange(len(rows))]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.9
    assert (
        np.square(assigned_distances).sum()
        <= 0.88 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_author_cluster_count_matches_distinct_vector_count(spark, tmp_path, distinct):
    vocabulary = list(rough_tables.VECTORS)[:distinct]
    stored_messages = [
        {"_id": str(i), "author": str(i), "metadata": {"message_words": [word]}}
        for i, word in enumerate(vocabulary + vocabulary[:1] * 300)
    ]
    folder = rough_tables.write(
        tmp_path, rough_tables.build_tables() | {"stored_messages": stored_messages}
    )
    rows = collect_rows(models.author_groups(spark, folder))
    assert {row["group_no"] for row in rows} == set(range(distinct))
    assert max(row["distance"] for row in rows) < 1e-9


def illness_rows(spark, folder):
    vote_margins = Counter()
    for url, _, ill in {
        (row["url"], row["annotator"], row["ill"])
        for row in table(folder, "annotations")
    }:
        vote_margins[url] += {True: 1, False: -1, None: 0}[ill]
    expected = {}
    for row in table(folder, "stored_messages"):
        url = plain.get_nested_field(row, "metadata", "url")
        split_and_label = vote_margins[url] and (
            "test" if url.endswith(tuple("012")) else "train",
            vote_margins[url] > 0,
        )
        expected[row["_id"]] = split_and_label or ("unknown", None)
    rows = collect_rows(models.illness_probability(spark, folder))
    assert sorted(
        (row["message_id"], (row["split"], row["label"])) for row in rows
    ) == sorted(expected.items())
    assert all(0 <= row["probability"] <= 1 for row in rows)
    return rows


def test_illness_model_beats_baseline_on_held_out_labels(spark, sample_folder):
    rows = illness_rows(spark, sample_folder)
    labels = get_split_column(rows, "test", "label")
    probs = get_split_column(rows, "test", "probability")
    assert plain.compute_auc(probs[labels], probs[~labels]) >= 0.85
    assert (
        np.square(probs - labels).mean()
        < np.square(get_split_column(rows, "train", "label").mean() - labels).mean()
    )


def test_saved_model_scores_unseen_messages(spark, rough_folder, tmp_path):
    train_rows = [
        {"metadata": {"message_words": [word]}, "label": word == "ziek"}
        for word in ["ziek", "regen"] * 20
    ]
    test_rows = [{"metadata": {"message_words": [word]}} for word in ("griep", "storm")]
    schema = "metadata struct<message_words array<string>>, label boolean"
    vectors = load_word_model(spark, rough_folder)
    illness.fit(create_df(spark, train_rows, schema), vectors).save(
        spark, str(tmp_path)
    )
    flu, storm = collect_rows(
        illness.predict(
            create_df(spark, test_rows, schema),
            vectors,
            LinearModel.load(spark, str(tmp_path)),
        )
    )
    assert flu["probability"] > 0.8 and storm["probability"] < 0.3


def age_rows(spark, folder):
    annotations = {
        (row["url"], row["annotator"], row["author_age"])
        for row in table(folder, "annotations")
    }
    ages_by_url = plain.group_rows(
        (entry for entry in annotations if 10 <= (entry[2] or 0) <= 100),
        lambda entry: entry[0],
    )
    expected = []
    for author, posts in plain.group_rows(
        table(folder, "stored_messages"), lambda row: row["author"]
    ).items():
        ages = [
            age
            for url in {plain.get_nested_field(row, "metadata", "url") for row in posts}
            for _, _, age in ages_by_url[url]
        ]
        if author is not None:
            split = (
                "unknown"
                if not ages
                else "test" if author.endswith(tuple("0123")) else "train"
            )
            expected.append(
                {
                    "author": author,
                    "split": split,
                    "label_age": sum(ages) / len(ages) if ages else None,
                }
            )
    rows = collect_rows(models.predict_author_age(spark, folder))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(10 <= row["predicted_age"] <= 100 for row in rows)
    return rows


def test_age_model_beats_mean_baseline_on_held_out_authors(spark, sample_folder):
    rows = age_rows(spark, sample_folder)
    ages = get_split_column(rows, "test", "label_age")
    baseline = get_split_column(rows, "train", "label_age").mean()
    assert (
        np.abs(get_split_column(rows, "test", "predicted_age") - ages).mean()
        <= 0.8 * np.abs(baseline - ages).mean()
    )


def location_rows(spark, folder):
    points = {
        post["id"]: plain.get_point_in_region(post)
        for post in plain.load_deduplicated_statuses(folder)
        if post["lang"] == "nl"
    }
    splits = {
        post_id: "unknown" if not point else "train" if post_id % 5 else "test"
        for post_id, point in points.items()
    }
    rows = collect_rows(models.predict_post_location(spark, folder))
    assert sorted((row["id"], row["split"]) for row in rows) == sorted(splits.items())
    west, south, east, north = NETHERLANDS
    assert all(
        west <= row["lon"] <= east and south <= row["lat"] <= north for row in rows
    )
    return [
        row | {"predicted": (row["lon"], row["lat"]), "true": points[row["id"]]}
        for row in rows
    ]


def test_location_model_beats_geometric_median_on_held_out_posts(spark, sample_folder):
    rows = location_rows(spark, sample_folder)
    true_points = get_split_column(rows, "test", "true")
    median = true_points.mean(axis=0)
    for _ in range(200):
        median = np.average(
            true_points,
            axis=0,
            weights=1 / (np.linalg.norm(true_points - median, axis=1) + 1e-12),
        )
    error = np.linalg.norm(
        true_points - get_split_column(rows, "test", "predicted"), axis=1
    ).mean()
    assert error <= 0.9 * np.linalg.norm(true_points - median, axis=1).mean()


@pytest.mark.parametrize("checked_rows", [illness_rows, age_rows, location_rows])
def test_predictions_cover_edge_case_rows(spark, rough_folder, checked_rows):
    assert checked_rows(spark, rough_folder)


@pytest.mark.parametrize("checked_rows", [illness_rows, age_rows, location_rows])
def test_predictions_cover_edge_case_rows_on_large_input_paths(
    spark, rough_folder, as_if_huge, checked_rows
):
    assert checked_rows(spark, rough_folder)


@pytest.mark.parametrize("checked_rows", [illness_rows, age_rows])
def test_constant_labels_give_constant_predictions(spark, tmp_path, checked_rows):
    tables = rough_tables.build_tables()
    constant_annotations = [
        row | {"ill": True, "author_age": 40} for row in tables["annotations"]
    ]
    rows = checked_rows(
        spark,
        rough_tables.write(tmp_path, tables | {"annotations": constant_annotations}),
    )
    assert len({list(row.values())[-1] for row in rows}) == 1


def test_predictions_are_null_without_training_data(spark, tmp_path):
    tables = rough_tables.build_tables()
    without_coordinates = [
        status | {"coordinates": None} for status in tables["live_statuses"]
    ]
    folder = rough_tables.write(
        tmp_path, tables | {"annotations": [], "live_statuses": without_coordinates}
    )
    for query in (
        models.illness_probability,
        models.predict_author_age,
        models.predict_post_location,
    ):
        assert {
            (row["split"], list(row.values())[-1])
            for row in collect_rows(query(spark, folder))
        } == {("unknown", None)}


def test_held_out_labels_do_not_leak_into_training(spark, rough_folder, tmp_path):
    tables = rough_tables.build_tables()
    train_messages = [
        row
        for row in tables["stored_messages"]
        if not (row["author"] or "x").endswith(tuple("0123"))
    ]
    train_urls = {
        plain.get_nested_field(row, "metadata", "url") for row in train_messages
    }
    for row in {id(row): row for row in tables["annotations"]}.values():
        if row["url"] not in train_urls and 10 <= (row["author_age"] or 0) <= 100:
            row["author_age"] = 110 - row["author_age"]
        if row["url"].endswith(tuple("012")) and row["ill"] is not None:
            row["ill"] = not row["ill"]
    for status in tables["live_statuses"]:
        if status["id"] % 5 == 0 and plain.get_point_in_region(status):
            status["coordinates"] = {"coordinates": [7.0, 51.0]}
    perturbed_folder = rough_tables.write(tmp_path, tables)
    for query in (
        models.illness_probability,
        models.predict_author_age,
        models.predict_post_location,
    ):
        assert_same_rows(
            *(
                query(spark, path).drop("label", "label_age")
                for path in (perturbed_folder, rough_folder)
            )
        )


def test_location_model_is_no_worse_than_majority_point_baseline(spark):
    rng = np.random.default_rng(1)
    town_centers = np.array([[4.3, 52.1], [5.5, 51.4], [6.6, 53.2], [4.9, 52.4]])
    town_ids = rng.integers(0, 4, 4500)
    points = np.where(
        rng.random((4500, 1)) < 0.6,
        [5.12, 52.09],
        town_centers[town_ids] + rng.normal(0, 0.05, (4500, 2)),
    )
    rows = [
        {
            "id": i,
            "lon": lon,
            "lat": lat,
            "words": [f"town {town_ids[i]}", *map(str, rng.integers(0, 900, 8))],
        }
        for i, (lon, lat) in enumerate(points)
    ]
    posts_df = create_df(
        spark, rows, "id int, lon double, lat double, words array<string>"
    )
    predictions_df = location.predict(
        posts_df.filter("id < 900"), location.fit(posts_df.filter("id >= 900"))
    ).orderBy("id")
    error = np.linalg.norm(
        np.array(predictions_df.select("lon", "lat").collect()) - points[:900], axis=1
    ).mean()
    assert error <= np.linalg.norm([5.12, 52.09] - points[:900], axis=1).mean() + 1e-9


def test_skip_gram_over_model_size_limit_raises_instead_of_falling_back(
    spark, settings
):
    settings(MODEL_BYTES.setting, 10)
    with pytest.raises(ValueError, match="use the method 'pmi'"):
        train_vectors(
            create_df(spark, [{"words": ["a", "b"] * 10}], "words array<string>"),
            Training(method="skip-gram"),
        )


def test_filtering_rare_words_before_counting_pairs_preserves_vectors(spark, settings):
    rng = np.random.default_rng(1)
    rows = [
        {"words": [str(number) for number in rng.zipf(1.5, 12)]} for _ in range(300)
    ]
    texts_df = create_df(
        spark, [*rows, {}, {"words": [None, "1"]}], "words array<string>"
    )
    config = Training(4, passes=1)
    expected = dict(train_vectors(texts_df, config).select("word", "vector").collect())
    settings(BROADCAST_ROWS.setting, 0)
    for row in collect_rows(train_vectors(texts_df, config)):
        assert row["vector"] == pytest.approx(expected.pop(row["word"]), abs=1e-4)
    assert not expected


def test_location_mixture_outperforms_single_gaussian(spark, folder):
    points = np.array(
        [
            point
            for post in plain.load_deduplicated_statuses(folder)
            if (point := plain.get_point_in_region(post))
        ]
    )

    def gaussian_pdf(mean, covariance):
        covariance = np.array(covariance) + 1e-6 * np.eye(2)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
        )
        return np.exp(-mahalanobis_sq / 2) / (
            2 * np.pi * np.sqrt(np.linalg.det(covariance))
        )

    components = collect_rows(models.location_mixture(spark, folder))
    mixture_pdf = 0
    assert sorted((row["component"], row["points"]) for row in components) == [
        (i, len(points)) for i in range(12)
    ]
    assert sum(row["weight"] for row in components) == pytest.approx(1)
    for row in components:
        covariance = [
            [row["var_lon"], row["covariance"]],
            [row["covariance"], row["var_lat"]],
        ]
        assert row["weight"] >= 0 and np.linalg.eigvalsh(covariance).min() >= 0
        assert plain.is_in_region(
            {"coordinates": {"coordinates": [row["mean_lon"], row["mean_lat"]]}}
        )
        mixture_pdf = mixture_pdf + row["weight"] * gaussian_pdf(
            [row["mean_lon"], row["mean_lat"]], covariance
        )
    assert (
        np.log(mixture_pdf).mean()
        >= np.log(gaussian_pdf(points.mean(axis=0), np.cov(points.T, bias=True))).mean()
        + 1
    )


@pytest.mark.parametrize(("distinct", "components"), [(11, 0), (12, 12)])
def test_location_mixture_requires_one_distinct_point_per_component(
    spark, tmp_path, distinct, components
):
    statuses = [
        {
            "id": i,
            "received_at": rough_tables.START,
            "coordinates": {"coordinates": [5 + i % distinct * 1e-6, 52.0]},
        }
        for i in range(40)
    ]
    rows = collect_rows(
        models.location_mixture(
            spark, rough_tables.write(tmp_path, {"live_statuses": statuses})
        )
    )
    assert len(rows) == components
    assert np.isfinite([list(row.values()) for row in rows]).all()


def train_and_collect_post_vectors(spark, folder):
    original_posts = [
        row
        for row in plain.load_dutch_messages(folder)
        if row["metadata"]["url"] is not None and not plain.is_retweet(row["message"])
    ]
    url_groups = plain.group_rows(
        original_posts, lambda row: row["metadata"]["url"]
    ).values()
    word_counts = Counter(
        word
        for duplicates in url_groups
        for word in plain.tokens(duplicates[0]["message"])
    )
    rows = collect_rows(words.train_post_vectors(spark, folder))
    assert sorted((row["word"], row["occurrences"]) for row in rows) == sorted(
        c for c in word_counts.items() if c[1] >= 10
    )
    assert all(
        len(row["vector"]) == 200
        and np.isfinite(row["vector"]).all()
        and any(row["vector"])
        for row in rows
    )
    return rows


def test_post_vectors_capture_semantic_similarity(spark, sample_folder):
    assert (
        plain.count_same_category_neighbours(
            train_and_collect_post_vectors(spark, sample_folder)
        )
        >= 15
    )


def test_post_vectors_cover_small_edge_case_vocabulary(spark, rough_folder):
    assert train_and_collect_post_vectors(spark, rough_folder)


def test_post_vectors_on_large_input_paths(spark, rough_folder, as_if_huge):
    assert train_and_collect_post_vectors(spark, rough_folder)


def test_skip_gram_vectors_cover_vocabulary_and_capture_semantic_similarity(
    spark, sample_folder
):
    vectors_df = words.wiki_skip_gram_vectors(spark, sample_folder)
    assert_same_rows(
        vectors_df.drop("vector"), run_sql(sample_folder, words_sql.VOCABULARY_COUNTS)
    )
    assert plain.count_same_category_neighbours(collect_rows(vectors_df)) >= 14


def test_retrained_model_recovers_stored_topic_matches(spark, sample_folder):
    vocabulary = {
        row["word"] for row in run_sql(sample_folder, words_sql.VOCABULARY_COUNTS)
    }
    active_seeds = plain.load_active_seeds(sample_folder, vocabulary)
    stored_messages = table(sample_folder, "stored_messages")
    new_scores = {
        (row["message_id"], row["report_id"]): row
        for row in collect_rows(words.train_and_score(spark, sample_folder))
    }
    assert new_scores.keys() == {
        (row["_id"], report_id) for row in stored_messages for report_id in active_seeds
    }
    for row in stored_messages:
        known_words = [
            word
            for word in plain.get_nested_field(row, "metadata", "message_words") or []
            if word in vocabulary
        ]
        for report_id in active_seeds:
            assert new_scores[row["_id"], report_id]["scored_words"] == " ".join(
                known_words
            )
            assert abs(new_scores[row["_id"], report_id]["score"]) <= 15 * len(
                known_words
            ) / (15 * len(known_words) + 1)
    stored_scores = plain.group_rows(
        plain.compute_best_scores(sample_folder), lambda best: (best[1], best[2] >= 0.4)
    )
    evaluated_report_ids = [
        report_id
        for report_id in active_seeds
        if len(stored_scores[report_id, True]) >= 30
    ]
    assert evaluated_report_ids
    for report_id in evaluated_report_ids:
        positive_scores = [
            new_scores[row["_id"], report_id]["score"]
            for row, _, _ in stored_scores[report_id, True]
        ]
        negative_scores = [
            new_scores[row["_id"], report_id]["score"]
            for row, _, _ in stored_scores[report_id, False]
        ]
        assert plain.compute_auc(positive_scores, negative_scores) >= 0.8
        assert np.mean(negative_scores) < 0.2 < 0.5 < np.mean(positive_scores)


@pytest.mark.parametrize(
    "texts", [[["alleen"]], [["alleen"], ["steeds", "samen"], None, []]]
)
def test_words_without_cooccurrences_get_a_vector(spark, texts):
    rows = collect_rows(
        train_vectors(
            create_df(
                spark, [{"words": text} for text in texts * 10], "words array<string>"
            )
        )
    )
    assert {row["word"] for row in rows} == {
        word for text in texts for word in text or []
    }
    assert all(
        len(row["vector"]) == 200
        and np.isfinite(row["vector"]).all()
        and any(row["vector"])
        for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        models.author_groups,
        models.illness_probability,
        models.location_mixture,
        models.predict_author_age,
        models.predict_post_location,
        words.train_and_score,
        words.train_post_vectors,
    ],
)
def test_query_handles_empty_tables(spark, empty_folder, query):
    assert collect_rows(query(spark, empty_folder)) == []
