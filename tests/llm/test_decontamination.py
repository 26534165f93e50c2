"""Test suffix-array contamination matching against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from postlens.llm.decontamination import BLOCK_BYTES, decontaminate, find_contamination
from postlens.llm.suffix_array import SuffixArray
from tests.helpers import create_df, get_physical_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def create_benchmark_df(spark, items):
    return create_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id bigint, text string",
    )


def compute_reference_matches(texts, items, ngram_size=10):
    """Yield each text's word count, matched word positions and longest match per benchmark item."""
    ngrams_by_size = {}
    for item_id, text in items:
        item_words = words_of(text)
        size = min(ngram_size, len(item_words))
        for item_start in range(len(item_words) - size + 1 if item_words else 0):
            ngram = tuple(item_words[item_start : item_start + size])
            ngrams_by_size.setdefault(size, {}).setdefault(ngram, []).append(
                (item_id, item_words, item_start)
            )
    for words in map(words_of, texts):
        hit_positions, longest_matches = set(), {}
        for size, start in (
            (size, start) for size in ngrams_by_size for start in range(len(words))
        ):
            for item_id, item_words, item_start in ngrams_by_size[size].get(
                tuple(words[start : start + size]), []
            ):
                length = size
                max_length = min(len(item_words) - item_start, len(words) - start)
                while (
                    length < max_length
                    and words[start + length] == item_words[item_start + length]
                ):
                    length += 1
                hit_positions.update(range(start, start + size))
                longest_matches[item_id] = min(
                    longest_matches.get(item_id, (0,)), (-length, start, item_start)
                )
        yield len(words), hit_positions, longest_matches


def collect_matches(result_df):
    for row in collect_sorted_by_id(result_df):
        hit_positions = [
            position
            for span in row["hit_spans"]
            for position in range(span["start"], span["end"])
        ]
        assert hit_positions == sorted(set(hit_positions)) and row["n_hit"] == len(
            hit_positions
        )
        longest_matches = {
            match["item_id"]: (-match["words"], match["start"], match["item_start"])
            for match in row["matches"]
        }
        assert len(longest_matches) == len(row["matches"])
        yield row["n_words"], set(hit_positions), longest_matches


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_contamination_matches_brute_force(spark, block_bytes):
    def generate_ab_text(seed, n_words):
        return " ".join(random.Random(seed).choices("ab", k=n_words))

    passage = generate_text(1, 30).split()
    items = [
        (1, " ".join(passage)),
        (10, "twice THE"),
        (2, None),
        (3, "?!"),
        (None, "x"),
        (4, "a " * 14),
        (5, "東京タワー"),
    ]
    items += [
        (1, generate_text(2, 12)),
        (10, "twice THE"),
        *((20 + i % 3, generate_ab_text(i, 25)) for i in range(6)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
        "; ".join(passage[5:15]).upper(),
        "a " * 40,
    ]
    texts += [
        f"{generate_text(3, 40_000)} {generate_text(2, 12)} {' '.join(passage[3:])}",
        *(generate_ab_text(-i, 90) for i in range(30)),
    ]
    docs_df = documents(spark, texts).withColumns(
        {"n_hit": lit("mine"), "matches": lit(1)}
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), block_bytes=block_bytes
    )
    assert list(collect_matches(result_df)) == list(
        compute_reference_matches(texts, items)
    )


def test_drops_only_contaminated_documents_without_shuffle(spark):
    docs_df = documents(
        spark, [None, generate_text(1, 40), generate_text(2, 40)]
    ).withColumns({"n_hit": lit(7), "row": lit("mine")})
    clean_df = decontaminate(
        docs_df.union(docs_df), create_benchmark_df(spark, [(1, generate_text(1, 12))])
    )
    assert collect_sorted_by_id(clean_df) == [
        row
        for row in collect_sorted_by_id(docs_df.union(docs_df))
        if row["doc_id"] != 1
    ]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_inputs(spark):
    assert (
        collect_rows(
            find_contamination(
                documents(spark, []), create_benchmark_df(spark, [(1, "x")])
            )
        )
        == []
    )
    assert decontaminate(
        documents(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 70_000]), max_size=80))
def test_suffix_array_is_sorted(codes):
    text = [0, *codes, 0]
    suffixes = {
        start: text[start : text.index(0, start)]
        for start, code in enumerate(text)
        if code
    }
    starts = SuffixArray(np.array(text)).starts.tolist()
    assert sorted(starts) == list(suffixes) and [
        suffixes[start] for start in starts
    ] == sorted(suffixes.values())
