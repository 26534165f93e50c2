"""Test language spans on synthetic languages, and vectorised Viterbi decoding against a sequential reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from postlens.llm.language import identify_languages, train_language_model
from postlens.llm.viterbi import viterbi_decode
from postlens.session import MODEL_BYTES
from tests.helpers import create_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

SYLLABLES = {
    "aa": ("the", "ing", "er", "on", "st"),
    "bb": ("sch", "ung", "er", "ü", "ei"),
    "cc": ("по", "ст", "на", "ие"),
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


def create_labelled_df(spark, rows):
    return create_df(
        spark,
        [{"lang": lang, "text": text} for lang, text in rows],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, seed, 80))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return train_language_model(
        create_labelled_df(
            spark, [*rows, rows[0], (None, "lost"), ("dd", None), ("aa", "")]
        )
    )


def test_detects_language_spans_in_mixed_texts(spark, model):
    segments = [
        ("aa", generate_language_text("aa", 50, 30)),
        ("bb", generate_language_text("bb", 51, 12).upper()),
        ("cc", "по"),
        ("aa", generate_language_text("aa", 52, 30_000)),
    ]
    mixed_text = " 😷1, ".join(text for _, text in segments)
    loanword_text = f"{generate_language_text('aa', 53, 9)} schungü {generate_language_text('aa', 54, 9)} 東京 {generate_language_text('aa', 55, 3)}"
    mixed_row, loanword_row = collect_sorted_by_id(
        identify_languages(documents(spark, [mixed_text, loanword_text]), model)
    )
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in mixed_row["spans"]
    ] == segments
    assert mixed_row["lang_pred"] == "aa" and 0.99 < mixed_row["score"] < 1
    assert loanword_row["spans"] == [
        {"lang": "aa", "start": 0, "end": len(loanword_text)}
    ]


def test_classifies_held_out_short_texts(spark, model):
    labelled_texts = [
        (lang, generate_language_text(lang, 100 + i, 4))
        for lang in SYLLABLES
        for i in range(50)
    ]
    rows = collect_rows(
        identify_languages(create_labelled_df(spark, labelled_texts), model)
    )
    assert all(row["lang_pred"] == row["lang"] for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 ½ !? 😷 \u0301", "ᚠᚢ"]
    docs_df = documents(spark, texts).withColumns(
        {"score": lit("mine"), "spans": lit(0)}
    )
    for text, row in zip(
        texts, collect_sorted_by_id(identify_languages(docs_df, model)), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert bool(row["spans"]) == has_letter == (0 < row["score"] <= 1)


def test_handles_empty_inputs(spark, model):
    assert collect_rows(identify_languages(documents(spark, []), model)) == []
    assert (
        identify_languages(documents(spark, [None]), model).first().lang_pred == "und"
    )
    untrained_model = train_language_model(create_labelled_df(spark, []))
    assert identify_languages(documents(spark, ["words"]), untrained_model).first()[
        2:
    ] == ("und", 0, [])


def test_rejects_model_too_large_to_broadcast(spark, settings):
    settings(MODEL_BYTES.setting, 2**19)
    with pytest.raises(ValueError, match="do not fit"):
        train_language_model(create_labelled_df(spark, [("aa", "x"), ("bb", "y")]))


def compute_reference_viterbi_path(scores, penalties):
    path_scores = np.zeros(scores.shape[1], np.int64)
    backpointers = []
    for emission_scores, penalty in zip(scores, penalties):
        backpointers.append(
            np.where(
                path_scores > path_scores.max() - penalty,
                np.arange(len(path_scores)),
                path_scores.argmax(),
            )
        )
        path_scores = (
            np.maximum(path_scores, path_scores.max() - penalty) + emission_scores
        )
    path = [path_scores.argmax()]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[-2::-1]


@pytest.mark.parametrize("steps", [0, 1, 256, 257, 3000])
@pytest.mark.parametrize("penalty", [1, 12, 5000])
def test_viterbi_decode_matches_reference(steps, penalty):
    rng = np.random.default_rng(steps)
    scores = rng.integers(-6, 1, (steps, 3))
    penalties = np.where(np.arange(steps) % 1100, penalty, 0)
    assert viterbi_decode(scores, penalties).tolist() == compute_reference_viterbi_path(
        scores, penalties
    )
