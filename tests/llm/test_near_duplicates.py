"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from postlens.llm.components import star_components
from postlens.llm.minhash import MinHash
from postlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def compute_brute_force_groups(texts_by_id):
    """Return the expected row for each document, using exact pairwise Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in sorted(texts_by_id.items())
    }
    component_ids = {}
    for doc_id in shingle_sets:
        stack = [] if doc_id in component_ids else [doc_id]
        component_ids.setdefault(doc_id, doc_id)
        while stack and (doc_shingles := shingle_sets[stack.pop()]):
            for other_id in shingle_sets.keys() - component_ids.keys():
                n_shared = len(doc_shingles & shingle_sets[other_id])
                if 100 * n_shared >= 75 * (
                    len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
                ):
                    component_ids[other_id] = doc_id
                    stack.append(other_id)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": component_ids[doc_id],
            "kept": component_ids[doc_id] == doc_id,
        }
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def generate_edge_case_texts():
    words = [f"w{i}" for i in range(400)]
    borderline_texts = [" ".join(words[300:end]) for end in (316, 313)] + [
        " ".join(words[350:end]) for end in (367, 363)
    ]
    chain_texts = [" ".join(words[start : start + 60]) for start in range(0, 200, 8)]
    # The lowest ids in the cluster are dissimilar to all other texts, so comparing against pivots is not enough.
    cluster_texts = [
        apply_random_edits(generate_text(1, 120), i, 6 if i < 40 else 1 + i % 4)
        for i in range(150)
    ]
    short_texts = ["one TWO", "One\ttwo ", "one two three", "É", "é"]
    long_texts = [
        generate_text(2, 30_000),
        apply_random_edits(generate_text(2, 30_000), 0, 300),
    ]
    return [
        *cluster_texts,
        *EDGE_CASE_TEXTS,
        None,
        "",
        *borderline_texts,
        *random.Random(1).sample(chain_texts, len(chain_texts)),
        *short_texts,
        *long_texts,
    ] + [generate_text(3, 40)] * 100


def test_groups_match_brute_force(spark):
    texts = generate_edge_case_texts()
    docs_df = documents(spark, texts).withColumns(
        {"signature": lit(1), "digest": lit(2), "component_id": lit(3)}
    )
    assert collect_sorted_by_id(
        near_duplicate_groups(docs_df)
    ) == compute_brute_force_groups(dict(enumerate(texts)))


def test_groups_match_brute_force_with_small_blocks_and_large_input_code_paths(
    spark, as_if_huge
):
    texts = generate_edge_case_texts()[:150]
    groups_df = near_duplicate_groups(documents(spark, texts), block_shingles=4000)
    assert collect_sorted_by_id(groups_df) == compute_brute_force_groups(
        dict(enumerate(texts))
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = zip(
        [4, 4, 9, None, 7, 7, -1, 8],
        [text_a, text_a, f"{text_a} more", text_a, None, None, text_b, text_b],
    )
    docs = [{"count": "mine", "doc_id": doc_id, "text": text} for doc_id, text in rows]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, docs, "count string, doc_id bigint, text string")
    )
    assert deduplicated_df.columns == ["count", "doc_id", "text"]
    assert_same_rows(deduplicated_df, [docs[i] for i in (0, 3, 4, 6)])


def test_id_with_multiple_texts_merges_their_groups(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (9, f"{text_b} more"),
        (2, text_c),
        (6, text_c),
        (6, None),
    ]
    groups_df = near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    actual = sorted(
        (row["doc_id"], row["component_id"]) for row in collect_rows(groups_df)
    )
    assert actual == [(1, 1), (2, 2), (5, 1), (5, 1), (6, 2), (6, 2), (9, 1)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_minhash_approximates_jaccard_similarity(spark):
    minhash = MinHash(bands=500)
    texts = [generate_text(1, 300), apply_random_edits(generate_text(1, 300), 1, 9)]
    signature_a, signature_b = (
        row[0].signature
        for row in documents(spark, texts).select(minhash.sketch(col("text"))).collect()
    )
    shingle_sets = [shingles(text) for text in texts]
    estimated_jaccard = sum(
        left == right for left, right in zip(signature_a, signature_b)
    ) / len(signature_a)
    assert estimated_jaccard == pytest.approx(
        len(shingle_sets[0] & shingle_sets[1]) / len(shingle_sets[0] | shingle_sets[1]),
        abs=0.04,
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, node) for node in range(100, 400)),
        (7, 7),
        (None, 3),
        (100, 500),
    ]
    components_df = star_components(
        spark.createDataFrame(edges, "low bigint, high bigint")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 400), 500], 100)
