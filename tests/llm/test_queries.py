"""Test the built-in corpus queries and the pipeline on sample tables against pure-Python references."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postlens.llm import queries
from postlens.llm.__main__ import main
from postlens.llm.pieces import resolve_tokenizer_path
from postlens.session import materialise
from tests.helpers import create_arrow_table, assert_same_rows, collect_rows, table
from tests.llm.test_credentials import find_high_confidence_spans
from tests.llm.test_decontamination import compute_reference_matches
from tests.llm.test_near_duplicates import compute_brute_force_groups
from tests.llm.test_neighbours import check_and_compute_recall
from tests.llm.test_web_archives import FIELDS, compute_reference_records
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text


@pytest.fixture(scope="module")
def docs(sample_folder):
    return collect_sorted_by_id(table(sample_folder, "documents"))


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return tokenizer, [encoding.ids for encoding in encodings]


def test_toxicity_on_held_out_labels(spark, sample_folder, docs, tmp_path):
    labels = pq.read_table(f"{sample_folder}/labels.parquet")
    is_held_out = labels["doc_id"].to_numpy() % 4 == 0
    pq.write_table(labels.filter(~is_held_out), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in collect_rows(queries.toxicity_scores(spark, str(tmp_path)))
    }
    assert len(predictions) == len(docs)
    held_out_rows = labels.filter(is_held_out).to_pylist()
    predictions_by_label = [
        [predictions[row["doc_id"]] for row in held_out_rows if row["toxic"] == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.02
        and np.mean(predictions_by_label[1]) >= 0.6
    )


def test_near_duplicates(spark, sample_folder, docs):
    expected = compute_brute_force_groups({row["doc_id"]: row["text"] for row in docs})
    assert (
        collect_sorted_by_id(queries.near_duplicates(spark, sample_folder)) == expected
    )


def test_token_shards(spark, sample_folder, docs):
    expected, start = [], 0
    for row, ids in zip(
        docs,
        encode_with_reference_tokenizer(
            queries.SHARD_TOKENIZER, [row["text"] for row in docs]
        )[1],
    ):
        crc = zlib.crc32(pack_token_ids([*ids, 2]))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids) + 1,
                "ids_crc32": crc,
            }
        )
        start += len(ids) + 1
    assert collect_sorted_by_id(queries.token_shards(spark, sample_folder)) == expected


def test_contamination(spark, sample_folder, docs):
    items = [tuple(row.values()) for row in table(sample_folder, "benchmark")]
    expected = [
        (
            row["doc_id"],
            n_words,
            len(hit_positions),
            len(longest_matches),
            sha256(",".join(sorted(map(str, longest_matches)))),
            bool(hit_positions),
        )
        for row, (n_words, hit_positions, longest_matches) in zip(
            docs, compute_reference_matches([row["text"] for row in docs], items)
        )
    ]
    assert [
        tuple(row.values())[:6]
        for row in collect_sorted_by_id(queries.contamination(spark, sample_folder))
    ] == expected
    assert any(row[-1] for row in expected)


def test_bpe_round_trip(spark, sample_folder, docs):
    tokenizer, id_lists = encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, [row["text"] for row in docs]
    )
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for row, ids in zip(docs, id_lists)
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(queries.bpe_round_trip(spark, sample_folder))
    ] == expected


def test_language_accuracy_on_held_out_documents(spark, sample_folder, docs):
    rows = collect_sorted_by_id(queries.languages(spark, sample_folder))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1 for row in docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(rows, docs)
                if row["held_out"]
            ]
        )
        >= 0.93
    )


def test_secrets(spark, sample_folder, docs):
    for row, doc in zip(
        collect_sorted_by_id(queries.secrets(spark, sample_folder)), docs, strict=True
    ):
        spans = find_high_confidence_spans(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row.values()) == [
            doc["doc_id"],
            *counts,
            sha256(serialised_spans),
            serialised_spans,
        ]


def test_web_archive_round_trip(spark, sample_folder):
    records_df = queries.web_archive_round_trip(spark, sample_folder)
    assert_same_rows(
        records_df.select(FIELDS),
        compute_reference_records(table(sample_folder, "pages")),
    )


def test_embedding_neighbours(spark, sample_folder):
    matrix = np.array(
        [
            row["embedding"]
            for row in collect_sorted_by_id(
                table(sample_folder, "embeddings"), "vec_id"
            )
        ]
    )
    assert (
        check_and_compute_recall(
            queries.embedding_neighbours(spark, sample_folder), matrix, 20
        )
        >= 0.9
    )


def test_cli_saves_query_result(spark, sample_folder, tmp_path):
    main(["formatted_chats", sample_folder, "--save", str(tmp_path / "chats")], spark)
    saved_conv_ids = pq.read_table(tmp_path / "chats")["conv_id"].to_pylist()
    assert sorted(saved_conv_ids) == sorted(
        {row["conv_id"] for row in table(sample_folder, "conversations")}
    )


def write_corpus_folder(folder, docs, labels, items):
    document_schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, n_hit int, `a.b` int"
    tables = {
        "documents": create_arrow_table(docs, document_schema),
        "labels": create_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": create_arrow_table(items, "item_id bigint, text string"),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def test_each_pipeline_stage_changes_only_targeted_rows(spark, tmp_path):
    # The offensive word and the secret token are synthetic.
    training_texts = [
        generate_text(i, 60) + " grumpf grumpf" * (i % 4 == 0) for i in range(80)
    ]
    targeted_texts = [
        "a grumpf of a grumpf",
        f"{generate_text(1, 60)} again",
        f"{generate_text(90, 20)} {generate_text(91, 12)}",
        "token=abcdef12 x",
    ]
    texts = [
        *training_texts,
        *targeted_texts,
        *EDGE_CASE_TEXTS,
        generate_text(92, 30_000),
    ]
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": -1, "row": 1, "n_hit": 2}
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "quality": doc_id % 3 or None, "toxic": int(doc_id % 4 == 0)}
        for doc_id in range(80)
    ]
    items = [{"item_id": 1, "text": generate_text(91, 12)}, {}]
    folder = write_corpus_folder(
        tmp_path, [*docs, docs[2], {"text": "no id"}], labels, items
    )

    current_df = queries.read_corpus_table(spark, folder, "documents")
    expected = collect_sorted_by_id(current_df)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 81, 4), [81, 89], [82], []]
    ):
        expected = [row for row in expected if row["doc_id"] not in dropped_ids]
        if name == "near_dedup":
            expected = list({row["doc_id"]: row for row in expected}.values())
        if name == "secrets":
            redacted_texts = {
                83: "token=<SECRET> x",
                94: "<SECRET>",
                95: texts[95].rstrip("ab") + "<SECRET>",
            }
            updates = {
                doc_id: {"text": text, "n_chars": len(text)}
                for doc_id, text in redacted_texts.items()
            }
            expected = [row | updates.get(row["doc_id"], {}) for row in expected]
        next_df = materialise(stage(spark, current_df, folder), name)
        assert (
            next_df.dtypes == current_df.dtypes
            and collect_sorted_by_id(next_df) == expected
        )
        current_df = next_df
    id_lists = encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, [row["text"] for row in expected]
    )[1]
    rows = collect_sorted_by_id(
        corpus_pipeline.STAGES[-1][1](spark, current_df, folder)
    )
    assert [row["token_ids"] for row in rows] == [
        pack_token_ids(ids) for ids in id_lists
    ]


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus_folder(tmp_path, [], [], []))
        )
        == []
    )
