"""Test secret detection against reference regexes and hand-written cases. All credentials are fake."""

import random
import re

from pyspark.sql.functions import lit

from postlens.llm.credentials import HIGH_CONFIDENCE_KINDS, find_secrets, redact_secrets
from tests.helpers import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp/Qx7Lw2Zr9Tk4Vb8Nj3Hs6Yc1Gf5EXAMPLE"


def find_high_confidence_spans(text):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    rows = collect_sorted_by_id(
        find_secrets(documents(spark, texts).withColumn("secrets", lit("mine")))
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in rows
    ]


def test_high_confidence_spans_match_reference_regexes(spark):
    fragments = ["token", "PassWd", "api_key", "ſecret", "toKen", *"==::  \"'\n😷é"]
    fragments += ["AKIA", "0123ABCD", "0123abcd" * 2, "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token=abcdef",
        "token=a token:abcdef",
        f"{generate_text(1, 50_000)} {FAKE_ACCESS_KEY_ID}",
        FAKE_ACCESS_KEY_ID[:-1],
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(400)
    ]
    high_confidence_spans = [
        [span for span in spans if span[0] in HIGH_CONFIDENCE_KINDS]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert high_confidence_spans == [find_high_confidence_spans(text) for text in texts]
    assert {span[0] for spans in high_confidence_spans for span in spans} == set(
        HIGH_CONFIDENCE_KINDS
    )


def test_low_confidence_candidates_require_related_credential_in_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_SECRET_KEY} {FAKE_SECRET_KEY}": [],
        f"😷 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 300}{FAKE_ACCESS_KEY_ID}": [
            ("random_key", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 301}{FAKE_ACCESS_KEY_ID}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        f"{FAKE_ACCESS_KEY_ID} {'Aa' * 20}": [("access", FAKE_ACCESS_KEY_ID)],
        "[one]\nuser = anna\n[two]\npwd = x7!\n": [],
        "user=anna host=db.example.com": [],
        "user=anna pwd=${PWD}": [],
        "DB_USER=anna\nDB_PWD='x7!'": [("user", "anna"), ("password", "x7!")],
        "host: db.example.com:5432, pass: x7!": [
            ("host", "db.example.com:5432"),
            ("password", "x7!"),
        ],
        "redis://cache.example.com/0": [],
        "mysql://anna:x7!@db.example/a": [
            ("url_user", "anna"),
            ("url_password", "x7!"),
            ("service", "db.example"),
        ],
    }
    actual_spans = collect_secret_spans(spark, list(cases))
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(cases, actual_spans)
    } == cases


def test_reports_full_assignment_but_redacts_only_value(spark):
    texts = ["😷 Token = 'abcdef'", f"{'0' * 23}api_key=abcdef"]
    assert collect_secret_spans(spark, texts) == [
        [("assign", 2, 17)],
        [("hex", 0, 24), ("assign", 23, 37)],
    ]
    redacted_texts = [
        row["text"]
        for row in collect_sorted_by_id(redact_secrets(documents(spark, texts)))
    ]
    assert redacted_texts == ["😷 Token = '<SECRET>'", "<SECRET>pi_key=<SECRET>"]


def test_detects_all_credential_pairs_in_long_text(spark):
    assert (
        len(collect_secret_spans(spark, ["user=anna pwd=x7! " * 20_000])[0]) == 40_000
    )


def test_redacts_all_secrets_and_preserves_other_text(spark):
    clean_texts = [
        text for text in EDGE_CASE_TEXTS if not find_high_confidence_spans(text)
    ]
    texts = [
        *clean_texts,
        f'é token = "{"ab12" * 10}" and {FAKE_ACCESS_KEY_ID}',
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}.",
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    expected = [*clean_texts, 'é token = "<SECRET>" and <SECRET>', "<SECRET> <SECRET>."]
    assert [
        (row["text"], row["secrets"])
        for row in collect_sorted_by_id(find_secrets(redacted_df))
    ] == [(text, []) for text in expected]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_secrets(redact_secrets(documents(spark, [])))) == []
