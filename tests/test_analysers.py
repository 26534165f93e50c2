"""Tests for topic scoring and sentiment analysis against hand-computed examples."""

import numpy as np
import pytest

from postlens import schemas
from postlens.operators import word_model
from postlens.operators.analysers import apply_analysers, load_analysers
from postlens.operators.sentiment import SentimentAnalyser
from postlens.operators.topics import TopicAnalyser
from postlens.operators.translation import translate_to_english
from postlens.operators.word_model import WordModel
from postlens.session import MODEL_BYTES
from postlens.sources.tables import read_table
from tests.helpers import create_df, collect_rows

VECTORS = {
    "ziek": [1, 0],
    "griep": [0, 1],
    "moe": [1, 1],
    "blij": [-1, -1],
    "hoest": [3, 0],
}
SCORE_CASES = [
    ("moe", "post", 0.9375),
    ("moe", "comment", 0.46875),
    ("moe", "Comment", 0.9375),
    ("ziek", None, 0.662913),
    ("ziek xyz ziek griep", "post", 0.928060),
    ("hoest griep", "post", 0.865575),
    ("blij", "post", -0.9375),
    ("xyz", "post", 0),
    ("moe blij", "post", 0),
    ("", "post", 0),
]
SENTIMENT_CASES = [
    ("goed", 0.75, 0.625),
    ("heel goed", 1, 1),
    ("niet goed", -0.375, 0.625),
    ("niet heel goed", -0.5, 1),
    ("heel niet goed", -0.375, 0.625),
    ("niet zomaar goed", 0.75, 0.625),
    ("beetje slecht goed moe", -0.125 / 3, 0.875 / 3),
    ("good", 0, 0),
]


def create_vectors_df(spark, vectors):
    return create_df(
        spark,
        [{"word": word, "vector": vector} for word, vector in vectors.items()],
        schemas.WORD_VECTOR,
    )


def create_report_df(spark, *seed_words):
    return create_df(
        spark,
        [{"_id": "r", "name": "Griep", "enabled": True, "parameters": seed_words}],
        schemas.REPORT,
    )


def create_messages_df(spark, texts_and_types):
    rows = [
        {
            "arrival": i,
            "metadata": {
                "type": message_type,
                "lang": "NL",
                "message_words": text.split(),
            },
        }
        for i, (text, message_type) in enumerate(texts_and_types)
    ]
    return create_df(spark, rows, schemas.DELIVERY)


def test_topic_scores(spark):
    analyser = TopicAnalyser(
        create_report_df(spark, "ziek", "griep"),
        WordModel(create_vectors_df(spark, VECTORS)),
    )
    scored = collect_rows(
        analyser.scores(
            create_messages_df(spark, [case[:2] for case in SCORE_CASES])
        ).orderBy("arrival")
    )
    assert [row["score"] for row in scored] == pytest.approx(
        [case[2] for case in SCORE_CASES], abs=1e-6
    )
    assert scored[4]["scored_words"] == ["ziek", "ziek", "griep"]


def test_sentiment(spark, rough_folder):
    lexicon = read_table(spark, rough_folder, "sentiment_lexicon")
    analyser = SentimentAnalyser(
        read_table(spark, rough_folder, "report_defs"), lexicon
    )
    scored_df = (
        analyser.scores(
            create_messages_df(spark, [(case[0], None) for case in SENTIMENT_CASES])
        )
        .dropna()
        .orderBy("arrival")
    )
    assert [
        (row["polarity"], row["subjectivity"]) for row in collect_rows(scored_df)
    ] == [case[1:] for case in SENTIMENT_CASES]


def test_scores_are_bit_identical_across_execution_settings(spark, settings):
    rng = np.random.default_rng(1)
    vectors = {
        f"w{i}": rng.normal(size=200) * 10.0 ** rng.integers(-9, 2, 200)
        for i in range(60)
    }
    texts = [
        " ".join(rng.choice([*vectors, "xyz"], size))
        for size in [*rng.integers(0, 30, 200), 3000]
    ]
    messages = create_messages_df(spark, [(text, "post") for text in texts])

    def compute_scores(num_partitions):
        analyser = TopicAnalyser(
            create_report_df(spark, "w1", "w2", "w59"),
            WordModel(create_vectors_df(spark, vectors)),
        )
        scored_df = analyser.scores(messages.repartition(num_partitions))
        return collect_rows(
            scored_df.orderBy("arrival").select("score", "scored_words")
        )

    single_batch_baseline = compute_scores(1)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert compute_scores(5) == single_batch_baseline
    for max_model_bytes in (0, 20_000):
        settings(MODEL_BYTES.setting, max_model_bytes)
        assert compute_scores(3) == single_batch_baseline


def test_sums_key_split_across_multiple_word_bags(spark, monkeypatch):
    monkeypatch.setattr(word_model, "BAG_WORDS", 2)
    model = WordModel(create_vectors_df(spark, VECTORS))
    bags = word_model.build_word_bags(
        model.vectors.selectExpr("'k' AS key", "word", "2 AS weight"), "key", model.size
    )
    assert bags.count() > 1
    assert collect_rows(model.sum_bags(bags, "key", np.square)) == [
        {"key": "k", "vector": [64, 4]}
    ]


def test_logs_unknown_seed_words_and_skipped_reports(spark, caplog):
    model = WordModel(create_vectors_df(spark, VECTORS))
    assert TopicAnalyser(create_report_df(spark, "zieq"), model).topics == []
    assert "zieq" in caplog.text and "'Griep' is skipped" in caplog.text
    with pytest.raises(ValueError, match="zieq"):
        TopicAnalyser(create_report_df(spark, "ziek", "zieq"), model, strict=True)


def test_messages_pass_through_when_no_report_is_active(spark, rough_folder):
    lexicon = read_table(spark, rough_folder, "sentiment_lexicon")
    analysers = load_analysers(
        ["wordvec", "nlp"],
        create_report_df(spark),
        create_vectors_df(spark, VECTORS),
        lexicon,
    )
    assert [
        row["reports"]
        for row in collect_rows(
            apply_analysers(create_messages_df(spark, [("ziek", "post")]), analysers)
        )
    ] == [[]]


@pytest.mark.parametrize(
    ("enabled", "ids"),
    [
        ([], ""),
        (["wordvec"], "r1 r2 r3"),
        (["nlp"], "r6 r7"),
        (["wordvec", "nlp"], "r1 r2 r3 r6 r7"),
    ],
)
def test_applies_only_enabled_analysers(spark, rough_folder, enabled, ids):
    tables = [
        read_table(spark, rough_folder, name)
        for name in ("report_defs", "word_vectors", "sentiment_lexicon")
    ]
    [message] = collect_rows(
        apply_analysers(
            create_messages_df(spark, [("ziek", "post")]),
            load_analysers(enabled, *tables),
        )
    )
    assert [result["id"] for result in message["reports"] or []] == ids.split()


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("a", [1]), ("b", [1, 2])], "equally long"),
        ([("a", [1]), ("b", None)], "equally long"),
        ([("a", [1]), ("a", [1])], "each word once"),
    ],
)
def test_rejects_invalid_word_model(spark, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        WordModel(
            create_df(
                spark,
                [{"word": word, "vector": vector} for word, vector in rows],
                schemas.WORD_VECTOR,
            )
        )


def test_translates_sentences_with_custom_glossary(spark):
    translations = {
        "ik": "I",
        "ben": "am",
        "doodziek": "deathly ill",
        "niet": "not",
        "kind": "child",
        "aardig": "kind",
    }
    entries = [
        {"lang": "nl", "word": word, "english": english}
        for word, english in translations.items()
    ]
    posts = create_messages_df(
        spark,
        [
            ("ik ben niet doodziek", "post"),
            ("utrecht aardig kind hoor", "post"),
            ("", "post"),
        ],
    )
    translated_df = translate_to_english(
        posts, create_df(spark, entries, schemas.GLOSSARY_WORD)
    )
    rows = translated_df.selectExpr(
        "array_join(metadata.message_words, ' ')", "translated_words", "untranslated"
    ).collect()
    expected = [
        ("", 0, []),
        ("i am not deathly ill", 4, []),
        ("utrecht kind child hoor", 2, ["utrecht", "hoor"]),
    ]
    assert sorted(map(tuple, rows)) == expected
