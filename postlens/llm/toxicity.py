"""Score texts by toxicity category with a classifier chain, and filter out toxic documents.

Terms are words and their prefix stems, so unseen forms of a known stem also match. Feature selection
runs in Spark, and the chain is fitted only on the terms most associated with each category.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    exists,
    first,
    isnotnull,
    sqrt,
    struct,
    xxhash64,
)

from postlens.llm.batches import (
    TokenizedTexts,
    map_slices,
    list_array,
    offsets_to_segment_ids,
    slice_by_size,
    split_words,
    struct_array,
    to_valid_utf8,
    with_struct_fields,
)
from postlens.llm.chains import Features, ChainClassifier, fit_chain, predict_chain
from postlens.operators.joins import lookup_join, shuffle_join
from postlens.session import materialise

MAX_LABELLED = 30_000
TERMS_PER_CATEGORY = 2048
THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6)
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_FEATURES_SCHEMA = (
    "struct<dense: array<double>, terms: array<int>, values: array<float>>"
)
_NUM_DENSE_FEATURES = 2


class ToxicityModel(NamedTuple):
    """A fitted classifier chain: the categories in chain order, the term vocabulary, and one classifier per category."""

    categories: list[str]
    terms: list[str]
    links: list[ChainClassifier]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = MAX_LABELLED,
    terms_per_category: int = TERMS_PER_CATEGORY,
    folds: int = 3,
) -> ToxicityModel:
    """Fit a classifier chain on the `text` of labelled `doc_id`s; `categories` are 0/1 columns of `labels`.

    At most `max_labelled` documents are sampled by id hash, and only their features for
    `terms_per_category` terms per category are collected to the driver.

    A null label excludes the document from that category only, and null ids never match. Texts are
    deduplicated, and conflicting labels resolve to positive; if an id has several texts, the maximum
    is used. A category with no positive labels, as with empty input, scores near 0.
    """
    sample_df = materialise(
        _sample_labelled_docs(docs, labels, categories, max_labelled), "labelled"
    )
    terms = _select_top_terms(sample_df, len(categories), terms_per_category)
    features_col = map_slices(
        col("text"),
        lambda: partial(_extract_feature_structs, pa.array(terms, pa.string())),
        _FEATURES_SCHEMA,
    )
    table = (
        with_struct_fields(sample_df, features_col)
        .drop("text")
        .toArrow()
        .sort_by("hash")
    )
    dense, term_ids, values, label_lists = (
        table[name].combine_chunks() for name in ("dense", "terms", "values", "labels")
    )
    features = Features(
        dense.flatten().to_numpy().reshape(-1, _NUM_DENSE_FEATURES),
        term_ids.value_parent_indices().to_numpy(),
        term_ids.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    targets = (
        label_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    classifiers = fit_chain(
        features, len(terms), targets, table["hash"].to_numpy() % folds
    )
    return ToxicityModel(list(categories), terms, classifiers)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `p_<category>` column per category, holding its probability for the whole `text`.

    A null text is scored as an empty string, which has no terms. Long texts are not truncated. All
    rows, including duplicates, are preserved without a shuffle, and empty input gives empty output.
    """
    return with_struct_fields(docs, _predict_probabilities(model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    categories: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows, unchanged, that score below `threshold` in each of `categories` (default: all the model's)."""
    score_cols = [f"p_{category}" for category in categories or model.categories]
    scored_df = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(
        array_max(array(*(col(f"`{name}`") for name in score_cols))) < threshold
    ).select("row.*")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_docs: int
) -> DataFrame:
    """Sample labelled documents and return the deduplicated texts with their `hash` and a `labels` array."""
    binary_labels = [
        (col(f"`{category}`").cast("double") > 0).cast("double")
        for category in categories
    ]
    doc_labels_df = labels.groupBy("doc_id").agg(
        array(*map(F.max, binary_labels)).alias("labels")
    )
    eligible_df = shuffle_join(
        doc_labels_df, docs.select("doc_id").distinct(), "doc_id"
    ).filter(exists("labels", isnotnull))
    sample_df = eligible_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts_df = lookup_join(
        docs.select("doc_id", to_valid_utf8("text").alias("text")),
        sample_df,
        "doc_id",
        size=max_docs,
    )
    deduplicated_df = texts_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), first("labels").alias("labels")
    )
    merged_labels = array(*(F.max(col("labels")[i]) for i in range(len(categories))))
    return deduplicated_df.groupBy(xxhash64("text").alias("hash")).agg(
        F.max("text").alias("text"), merged_labels.alias("labels")
    )


def _select_top_terms(
    sample_df: DataFrame, num_categories: int, terms_per_category: int
) -> list[str]:
    """Select the terms most over-represented in each category's positive documents, ranked by approximate z-score."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = (
                batch["labels"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_categories)
            )
            for chunk in slice_by_size(batch["text"]):
                words, variants = _extract_terms(batch["text"][chunk])
                terms = variants.unique().drop_null()
                doc_indices, term_ids, _ = _count_terms(words, variants, terms)
                masks = np.hstack([~np.isnan(labels[chunk]), labels[chunk] == 1]).T
                doc_frequencies = [
                    np.bincount(term_ids[mask[doc_indices]], minlength=len(terms))
                    for mask in masks
                ]
                yield pa.record_batch(
                    [terms, *doc_frequencies],
                    names=["term", *labelled_cols, *positive_cols],
                )

    labelled_cols, positive_cols = (
        [f"{prefix}_{i}" for i in range(num_categories)]
        for prefix in ("known", "positive")
    )
    counts_df = sample_df.mapInArrow(
        count_doc_frequencies,
        ", ".join(
            [
                "term string",
                *(f"{name} bigint" for name in labelled_cols + positive_cols),
            ]
        ),
    )
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in labelled_cols + positive_cols)
    )
    totals_df = materialise(
        totals_df.filter(" OR ".join(f"{name} > 1" for name in positive_cols)), "terms"
    )
    base_rates = sample_df.agg(
        *(avg(col("labels")[i]) for i in range(num_categories))
    ).first()
    terms = set()
    for labelled_col, positive_col, base_rate in zip(
        labelled_cols, positive_cols, base_rates
    ):
        z_score = (col(positive_col) - col(labelled_col) * (base_rate or 0)) / sqrt(
            col(labelled_col) + 1
        )
        ranked_df = totals_df.filter((col(positive_col) > 1) & (z_score > 0)).orderBy(
            z_score.desc(), "term"
        )
        terms.update(
            row.term for row in ranked_df.select("term").take(terms_per_category)
        )
    return sorted(terms)


def _extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokenized texts and the terms of their vocabulary: lowercased words first, then stems by length."""
    words = split_words(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " "),
        _ASCII_SEPARATORS,
    )
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    lengths = pc.utf8_length(lowercased)
    variants = [lowercased]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercased, 0, stem_length), "", "-"
        )
        variants.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
    return words, pa.concat_arrays(variants)


def _count_terms(
    words: TokenizedTexts, variants: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse frequencies of `terms` as (document index, term id, count) arrays, sorted by document."""
    term_ids = (
        pc.index_in(variants, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
    )
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    matched_ids = term_ids[:, words.codes[positions]]
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    pairs, counts = np.unique(
        (doc_indices << 32 | matched_ids)[matched_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts


def _extract_features(terms: pa.Array, texts: pa.Array) -> Features:
    """Extract sparse term features and two dense features: scaled text length and the fraction of non-word bytes."""
    words, variants = _extract_terms(texts)
    doc_indices, term_ids, counts = _count_terms(words, variants, terms)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    word_bytes = np.bincount(
        offsets_to_segment_ids(words.offsets), word_lengths, len(texts)
    )
    text_bytes = pc.binary_length(texts).to_numpy()
    dense = np.column_stack(
        [
            np.tanh(np.log1p(text_bytes) / 8),
            (text_bytes - word_bytes) / np.maximum(text_bytes, 1),
        ]
    )
    return Features(
        dense,
        doc_indices,
        term_ids,
        np.log2(1 + np.minimum(counts, 3), dtype=np.float32),
    )


def _extract_feature_structs(terms: pa.Array, texts: pa.Array) -> pa.Array:
    features = _extract_features(terms, texts)
    row_indices = np.arange(len(texts) + 1)
    offsets = np.searchsorted(features.documents, row_indices)
    return struct_array(
        dense=list_array(_NUM_DENSE_FEATURES * row_indices, features.dense.ravel()),
        terms=list_array(offsets, features.terms),
        values=list_array(offsets, features.values),
    )


def _predict_probabilities(model: ToxicityModel) -> Column:
    def predict(terms: pa.Array, texts: pa.Array) -> pa.Array:
        return struct_array(
            **dict(
                zip(
                    score_cols,
                    predict_chain(model.links, _extract_features(terms, texts)),
                )
            )
        )

    score_cols = [f"p_{category}" for category in model.categories]
    schema = f"struct<{', '.join(f'`{name}`: double' for name in score_cols)}>"
    return map_slices(
        to_valid_utf8("text"),
        lambda: partial(predict, pa.array(model.terms, pa.string())),
        schema,
    )
