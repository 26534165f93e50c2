"""Identify the language of each text, and of each span within mixed-language texts.

A word's script restricts the candidates to the languages written in that script. Character n-grams
score the word for each candidate, and Viterbi decoding with a switch penalty turns the scores into spans.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from postlens.llm.batches import (
    SLICE_BYTES,
    map_slices,
    list_array,
    offsets_to_segment_ids,
    slice_by_size,
    struct_array,
    to_valid_utf8,
    with_struct_fields,
)
from postlens.llm.scripts import (
    SCRIPTS,
    ScriptWords,
    build_script_table,
    split_words_by_script,
)
from postlens.llm.viterbi import viterbi_decode
from postlens.session import MODEL_BYTES

UNDETERMINED = "und"
SWITCH_PENALTY = 16.0

_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A language is a candidate for a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.01
# Weight of the background (cross-language average) distribution in each language's n-gram distribution.
_SMOOTHING = 0.01
# Scores are fixed-point integers with this many units per nat, so that sums and ties are exact.
_SCORE_SCALE = 64
_EXCLUDED_SCORE = -(2**24)
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>"


class LanguageModel(NamedTuple):
    """Languages, most frequent first, with `log_probabilities[n-gram, language]` and `candidates[script, language]`."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray


def train_language_model(docs: DataFrame, hash_bits: int = 17) -> LanguageModel:
    """Train a model from the script and hashed n-gram counts of each full `text`, grouped by `lang`.

    Rows with a null `text` or `lang` are skipped, and duplicate rows are counted each time. The model
    has 2**`hash_bits` entries per language regardless of corpus size. Raises `ValueError` if it would
    exceed the session's model size limit.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    max_languages = MODEL_BYTES.of(docs.sparkSession) // (4 << hash_bits)
    languages = [
        row.lang
        for row in labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    ]
    if len(languages) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages do not fit a model; lower `bits` or raise {MODEL_BYTES.setting}."
        )
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    indexed = labelled.select(
        language_index.alias("language"), to_valid_utf8("text").alias("text")
    )
    table = docs.sparkSession.sparkContext.broadcast(build_script_table())
    partial_counts = indexed.mapInArrow(
        lambda batches: _count(batches, table.value, hash_bits),
        "language bigint, place bigint, amount double",
    )
    language_ids, feature_ids, totals = (
        partial_counts.groupBy("language", "place").sum("amount").toArrow().columns
    )
    counts = np.zeros((2**hash_bits + SCRIPTS, len(languages)))
    counts[feature_ids.to_numpy(), language_ids.to_numpy()] = totals.to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [2**hash_bits])
    )
    background = ngram_freqs.sum(axis=1, keepdims=True) / max(len(languages), 1) + 1e-12
    return LanguageModel(
        languages,
        np.log(ngram_freqs + _SMOOTHING * background, dtype=np.float32),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` for each full `text`, replacing any columns with the same names.

    `spans` are runs of words in one `lang`, with a `start` and an exclusive `end` in code points. Each
    switch costs `switch_penalty` nats, which takes a few words to outweigh. `lang_pred` is the language
    with the most letters; ties go to the one with more training texts. `score` is its fraction of the
    letters, with each span weighted by its probability. Words in a script that no language uses
    inherit the language of their neighbours.

    Null texts and texts without letters get `und`, a score of 0 and no spans, as does every text if the
    model has no languages. Only `text` is read, and all rows are preserved, including duplicates.
    """
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED], np.zeros((2, 1), np.float32), np.zeros((SCRIPTS, 1), bool)
        )
        table = np.zeros_like(build_script_table())
    else:
        table = build_script_table()
    broadcast_model = docs.sparkSession.sparkContext.broadcast((tuple(model), table))

    def build_predictor() -> partial:
        return partial(
            _predict_languages,
            LanguageModel(*broadcast_model.value[0]),
            broadcast_model.value[1],
            round(switch_penalty * _SCORE_SCALE),
        )

    # Every word is scored for every language, so use smaller slices as the number of languages grows.
    max_slice_bytes = 8 * SLICE_BYTES // max(len(model.languages), 8)
    return with_struct_fields(
        docs,
        map_slices(
            to_valid_utf8("text"), build_predictor, _RESULT_SCHEMA, max_slice_bytes
        ),
    )


def _hash_ngrams(
    words: ScriptWords, hash_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets for each n-gram length, and the word offsets into them.

    One n-gram ends at each letter and at the end of each distinct word. N-grams are truncated at the
    start of their word.
    """
    offsets = words.spellings + np.arange(len(words.spellings))
    symbols = np.insert(words.letters, words.spellings[1:], ord(" "))
    hashes = np.zeros(len(symbols), np.uint32)
    buckets = []
    for length in range(_MAX_NGRAM_LENGTH):
        hashes = np.roll(hashes ^ (hashes >> 15), 1)
        hashes[offsets[:-1]] = length
        hashes = (hashes + symbols) * _HASH_MULTIPLIER
        buckets.append(hashes >> (32 - hash_bits))
    return buckets, offsets


def _count(
    batches: Iterator[pa.RecordBatch], table: np.ndarray, hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counts per language: n-grams per hash bucket, followed by letters per script."""
    counts_by_language = {}
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            counts = counts_by_language.setdefault(
                language, np.zeros(2**hash_bits + SCRIPTS)
            )
            texts = batch["text"].filter(languages == language)
            for chunk in slice_by_size(texts):
                words = split_words_by_script(texts[chunk], table)
                word_counts = np.bincount(words.codes, minlength=len(words.scripts))
                buckets, offsets = _hash_ngrams(words, hash_bits)
                weights = np.repeat(word_counts.astype(float), np.diff(offsets))
                counts[: 2**hash_bits] += sum(
                    np.bincount(bucket, weights, 2**hash_bits) for bucket in buckets
                )
                counts[2**hash_bits :] += np.bincount(
                    words.scripts, word_counts * np.diff(words.spellings), SCRIPTS
                )
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(feature_ids), language),
                "place": feature_ids,
                "amount": counts[feature_ids],
            }
        )


def score_words(model: LanguageModel, words: ScriptWords) -> np.ndarray:
    """Return each distinct word's fixed-point score per language, relative to its best-scoring candidate."""
    buckets, offsets = _hash_ngrams(
        words, len(model.log_probabilities).bit_length() - 1
    )
    letter_scores = sum(
        model.log_probabilities.take(bucket, axis=0) for bucket in buckets
    )
    scores = np.add.reduceat(letter_scores, offsets[:-1]) / _MAX_NGRAM_LENGTH
    is_candidate = model.candidates[words.scripts]
    best_scores = scores.max(
        axis=1, keepdims=True, where=is_candidate, initial=np.finfo(np.float32).min / 2
    )
    # Names and loan words are common, so clip the scores to limit the influence of any single word.
    relative_scores = np.clip(
        scores - best_scores, -3 * np.sqrt(np.diff(words.spellings))[:, None], 0
    )
    excluded_scores = np.where(model.candidates.any(axis=1), _EXCLUDED_SCORE, 0)[
        words.scripts, None
    ]
    return np.where(
        is_candidate, np.rint(relative_scores * _SCORE_SCALE), excluded_scores
    ).astype(np.int32)


def _predict_languages(
    model: LanguageModel, table: np.ndarray, penalty: int, texts: pa.Array
) -> pa.Array:
    words = split_words_by_script(texts, table)
    scores = score_words(model, words).take(words.codes, axis=0)
    is_text_start = np.zeros(len(scores) + 1, bool)
    is_text_start[words.offsets] = True
    labels = viterbi_decode(scores, np.where(is_text_start[:-1], 0, penalty))

    bounds = np.flatnonzero(
        is_text_start | (np.diff(labels, prepend=-1, append=-1) != 0)
    )
    first_words = bounds[:-1]
    last_words = bounds[1:] - 1
    offsets = np.searchsorted(bounds, words.offsets)
    span_labels = labels[first_words]
    word_lengths = np.diff(words.spellings)[words.codes]
    span_scores = np.add.reduceat(scores, first_words, dtype=np.int64) / _SCORE_SCALE
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    probability = likelihoods[
        np.arange(len(first_words)), span_labels
    ] / likelihoods.sum(axis=1)

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    span_letters = np.add.reduceat(word_lengths, first_words)
    np.add.at(
        letter_counts, (offsets_to_segment_ids(offsets), span_labels), span_letters
    )
    np.add.at(
        weighted_counts,
        (offsets_to_segment_ids(offsets), span_labels),
        span_letters * probability,
    )
    predictions = letter_counts.argmax(axis=1)
    language_names = pa.array([*model.languages, UNDETERMINED])
    starts = words.starts[first_words].astype(np.int32)
    ends = (words.starts[last_words] + word_lengths[last_words]).astype(np.int32)
    return struct_array(
        lang_pred=language_names.take(
            np.where(letter_counts.any(axis=1), predictions, len(model.languages))
        ),
        score=weighted_counts[np.arange(len(texts)), predictions]
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=list_array(
            offsets,
            struct_array(lang=language_names.take(span_labels), start=starts, end=ends),
        ),
    )
