"""Tests for text cleaning, tokenisation and pseudonymisation. All posts and secrets are synthetic."""

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from postlens import schemas
from postlens.functions.pseudonyms import pseudonym, pseudonymise_mentions
from postlens.functions.text import join_words, tokens
from postlens.functions.wikitext import strip_markup
from postlens.operators.cleaning import (
    LENIENT,
    STRICT,
    CleaningRules,
    clean,
    preprocess_messages,
    tokenise,
)
from postlens.operators.ingest import ingest
from postlens.operators.stages import apply_rule
from tests.helpers import assert_same_rows, create_df, collect_rows


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def create_messages_df(spark, texts):
    dutch_metadata = {"metadata": {"lang": "nl"}}
    rows = [
        {"arrival": i, "message": text, "author": text} | dutch_metadata
        for i, text in enumerate(texts)
    ]
    return create_df(spark, rows, schemas.INCOMING_MESSAGE)


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("Hallo Wereld", "hallo wereld"),
        ("mooi, zo'n dag? https://example.com", "mooi zo n dag"),
        ("Één café", "één café"),
        ("a-b-c ziek- x--y", "a-b c ziek- x- y"),
        ("#boos a_1", "boos a_1"),
        ("ok ❤️ m²", "ok m²"),
        ("mail a@example.com nu", "mail a nu"),
        ("@naam blijft HTTP://WEG", "blijft"),
        ("ΟΔΟΣ İS", "οδος i s"),
        (None, ""),
    ],
)
def test_tokenises_text(spark, text, words):
    assert evaluate_expression(spark, join_words(tokens(lit(text)))) == words


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (STRICT, []),
        (CleaningRules(links="keep"), ["zie https://example.com"]),
        (CleaningRules(retweets="marker"), ["ik heb koorts", "@bart hoi"]),
        (LENIENT, ["zie https://example.com", "ik heb koorts", "@bart hoi"]),
    ],
)
def test_retweet_and_link_rules_apply_independently(spark, rules, kept):
    texts = [
        "RT@iemand: hoi",
        " rt",
        "zie https://example.com",
        "ik heb koorts",
        "@bart hoi",
        "zie HTTP://X",
        None,
    ]
    cleaned_df = clean(create_messages_df(spark, texts), rules).orderBy("arrival")
    assert [row["message"] for row in collect_rows(cleaned_df)] == [
        *kept,
        "zie HTTP://X",
        "",
    ]


def test_rejects_unknown_cleaning_rules():
    with pytest.raises(ValueError, match="Unknown cleaning rule"):
        CleaningRules(retweets="never")


@pytest.mark.parametrize(
    ("name", "digest"),
    [
        ("anna", "514d5a14169cdb0b513c8791"),
        ("Anna", "5cf6fb112afa29b3d3917b89"),
        ("Zoë", "656c5fc3659d83659fc5d12a"),
        ("", "cd854b716afd82b8cb17ea36"),
        (None, None),
    ],
)
def test_pseudonyms_match_known_digests(spark, name, digest):
    assert (
        evaluate_expression(spark, pseudonym(lit(name).cast("string"), "fixture-key"))
        == digest
    )


def test_pseudonymises_mentions_including_inside_email_addresses(spark):
    pseudonymised_col = pseudonymise_mentions(
        lit("a@example.com @ @anna!"), "fixture-key"
    )
    assert (
        evaluate_expression(spark, pseudonymised_col)
        == "a@2f3b4887e288caa5715df79b.com @ @514d5a14169cdb0b513c8791!"
    )


@pytest.mark.parametrize("secret", ["", "é" * 9])
def test_rejects_secrets_of_invalid_length(secret):
    with pytest.raises(ValueError, match="1 to 16 bytes"):
        pseudonym("author", secret)


@example_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"rRtT@@ -_éΣ\n", "ht", "tp", "://"]), max_size=9
        ).map("".join),
        min_size=60,
    )
)
def test_hashing_after_cleaning_matches_hashing_before(spark, texts):
    messages_df = create_messages_df(spark, texts)
    for rules in (STRICT, LENIENT):
        assert_same_rows(
            preprocess_messages(messages_df, "geheim", rules=rules),
            tokenise(clean(ingest(messages_df, "geheim"), rules)),
        )


def test_custom_rule_transforms_or_drops_messages_for_downstream_stages(spark):
    def append_suffix_or_drop(message):
        return (
            message | {"message": message["message"] + " HOOR"}
            if message["arrival"]
            else None
        )

    tokenised_df = tokenise(
        apply_rule(create_messages_df(spark, ["weg", "ziek"]), append_suffix_or_drop)
    )
    assert [row["metadata"]["message_words"] for row in collect_rows(tokenised_df)] == [
        ["ziek", "hoor"]
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("a" + "{{x|" * 40 + "}}" * 40 + "b", "ab"),
        ("{{{x}}{y}} {{open", " {{open"),
        ('a<ref name="n"/>b<ref>\nbron</ref>c<!-- <b> -->d<br/>', "abcd"),
        ("[[Doel|x|label]] [[los]] [http://example.com site]", "label los  site]"),
    ],
)
def test_strips_wiki_markup(spark, markup, text):
    assert evaluate_expression(spark, strip_markup(lit(markup))) == text
