"""Test that BPE encoding and decoding exactly match the tokenizers library."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from postlens.llm.bpe import (
    PrefixEncoder,
    bpe_decode,
    bpe_encode,
    bpe_encode_and_decode,
)
from postlens.llm.pieces import read_tokenizer, resolve_tokenizer_path
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_token_boundary_texts,
    generate_text,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def path(request):
    return resolve_tokenizer_path(request.param)


def test_edge_case_texts_match_reference_tokenizer(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_token_boundary_texts(300),
        generate_text(1, 60_000),
    ]
    tokenizer = Tokenizer.from_file(path)
    decoded_df = bpe_decode(
        bpe_encode(documents(spark, texts).withColumn("token_ids", lit("mine")), path),
        path,
    )
    assert decoded_df.columns == ["doc_id", "text", "token_ids", "decoded"]
    for row in collect_sorted_by_id(decoded_df):
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["decoded"]) == (
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_single_pass_round_trip_matches_separate_encode_and_decode(spark, path):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert collect_sorted_by_id(
        bpe_encode_and_decode(docs_df, path)
    ) == collect_sorted_by_id(bpe_decode(bpe_encode(docs_df, path, packed=True), path))


def test_prefix_encoder_matches_reference_on_overlapping_merges(path):
    encoder = PrefixEncoder(read_tokenizer(path)["model"])
    reference_model = Tokenizer.from_file(path).model

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.one_of(
            *(
                st.text(alphabet, min_size=1, max_size=40)
                for alphabet in ("ah", "=-", "inget", ".!o0")
            )
        )
    )
    def assert_matches_reference(word):
        assert encoder.encode(word) == [
            token.id for token in reference_model.tokenize(word)
        ]

    assert_matches_reference()


def test_decode_matches_reference_on_null_unknown_and_invalid_ids(spark, path):
    id_lists = [None, [], [5, None, 10**6, -1, 7], [158, 300, 127]]
    tokens_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, token_ids array<int>"
    )
    expected = [
        Tokenizer.from_file(path).decode(ids) for ids in ([], [], [5, 7], id_lists[-1])
    ]
    assert [
        row["decoded"] for row in collect_sorted_by_id(bpe_decode(tokens_df, path))
    ] == expected


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    assert (
        collect_rows(
            bpe_decode(bpe_encode(documents(spark, []), path, packed=True), path)
        )
        == []
    )


def test_unrecognised_pre_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    tokenizer_config = read_tokenizer(resolve_tokenizer_path(TOKENIZER_FILES[1]))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    expected = (
        Tokenizer.from_str(json.dumps(tokenizer_config)).encode(EDGE_CASE_TEXTS[6]).ids
    )
    assert (
        bpe_encode(
            documents(spark, EDGE_CASE_TEXTS[6:7]), str(tmp_path / "spaced.json")
        )
        .first()
        .token_ids
        == expected
    )


def test_rejects_tokenizer_with_out_of_order_merges(spark, tmp_path):
    tokenizer_config = read_tokenizer(resolve_tokenizer_path(TOKENIZER_FILES[1]))
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="before the merge that makes it"):
        bpe_encode(documents(spark, []), str(tmp_path / "reversed.json"))
