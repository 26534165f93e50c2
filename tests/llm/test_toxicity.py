"""Test the toxicity classifier chain on held-out texts. All texts and offensive words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from postlens.llm.chains import Features, fit_chain, predict_chain
from postlens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.helpers import create_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
STEMS = {"insult": "grumpf", "threat": "xyloch"}


def example(no):
    rng = random.Random(no)
    flags = {"insult": no % 5 == 0, "threat": no % 7 == 0}
    toxic_words = [
        f"“{STEMS[category]}{rng.randrange(1000)}”"
        for category in flags
        if flags[category]
        for _ in range(2)
    ]
    labels = {"doc_id": no} | {
        category: int(flag)
        for category, flag in (flags | {"toxic": any(flags.values())}).items()
    }
    return " ".join([generate_text(no, rng.randint(3, 60)), *toxic_words]), labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(500)))
    edge_case_labels = [
        labels[0],
        {"doc_id": 1},
        {"toxic": 1},
        {"doc_id": 5, "insult": 0},
        {"doc_id": 500, "toxic": 0},
    ]
    docs_df = documents(spark, [*texts, None]).withColumn("labels", lit("mine"))
    return train_toxicity_model(
        docs_df.union(docs_df),
        create_df(spark, [*labels, *edge_case_labels], LABEL_SCHEMA),
        CATEGORIES,
        max_labelled=400,
    )


def test_predicts_every_category_on_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1300)))
    rows = collect_sorted_by_id(
        score_toxicity(
            documents(spark, texts).withColumn("p_toxic", lit("mine")), model
        )
    )
    for category in CATEGORIES:
        assert [row[f"p_{category}"] >= 0.5 for row in rows] == [
            bool(label[category]) for label in labels
        ]


def test_drops_only_toxic_texts_regardless_of_length(spark, model):
    long_text = generate_text(1, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} GRUMPFish grumpfer",
        "xylochs xylochen",
    ]
    docs_df = documents(spark, texts).withColumns(
        {"p_insult": lit("mine"), "row": lit(1)}
    )
    assert (
        collect_sorted_by_id(drop_toxic(docs_df, model))
        == collect_sorted_by_id(docs_df)[:-2]
    )
    assert drop_toxic(docs_df, model, ["insult"]).count() == len(texts) - 1


def test_handles_empty_inputs(spark, model):
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []
    untrained_model = train_toxicity_model(
        documents(spark, EDGE_CASE_TEXTS),
        create_df(spark, [], LABEL_SCHEMA),
        CATEGORIES,
    )
    assert drop_toxic(
        documents(spark, EDGE_CASE_TEXTS), untrained_model
    ).count() == len(EDGE_CASE_TEXTS)


def create_single_term_features(terms):
    return Features(
        np.zeros((len(terms), 0)),
        np.arange(len(terms)),
        terms,
        np.full(len(terms), 3.0),
    )


def test_downstream_classifier_generalises_from_upstream_predictions():
    terms = np.arange(3000) % 100
    upstream_labels = (terms % 2).astype(float)
    downstream_labels = np.where(terms < 60, upstream_labels, np.nan)
    classifiers = fit_chain(
        create_single_term_features(terms),
        100,
        np.column_stack([upstream_labels, downstream_labels]),
        np.arange(3000) % 3,
    )
    unlabelled_terms = np.arange(60, 100)
    assert (
        (
            predict_chain(classifiers, create_single_term_features(unlabelled_terms))[1]
            > 0.5
        )
        == unlabelled_terms % 2
    ).all()


def test_overfitted_upstream_classifier_gets_low_downstream_weight():
    labels = np.random.default_rng(1).integers(0, 2, 300).astype(float)
    features = create_single_term_features(np.arange(300))
    classifiers = fit_chain(
        features, 300, np.column_stack([labels, labels]), np.arange(300) % 3
    )
    assert ((predict_chain(classifiers, features)[0] > 0.5) == labels).all()
    assert classifiers[1].dense[0] < 0.5
