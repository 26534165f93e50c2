"""Word shingling, MinHash signatures and similarity checks for near-duplicate detection."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from postlens.llm.batches import (
    map_slices,
    list_array,
    to_python_values,
    split_words,
    struct_array,
)

_WHITESPACE = b" \t\n\x0b\x0c\r"
_SHINGLE_BATCH_SIZE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum probability that the signature filter rejects a pair exactly at the similarity threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9


class MinHash(NamedTuple):
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds its distinct
    n-grams of `words` words, or a single shingle if the text is shorter. Two texts are near-duplicates
    if their Jaccard similarity is at least `percent`. With the defaults, the probability that a pair
    shares no band is 2.5e-7 at the threshold and 7e-10 at a similarity of 0.8.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    seed: int = 1

    def sketch(self, text: Column) -> Column:
        """Return a struct of `n_shingles` and `signature` for a non-null text."""
        return map_slices(
            text,
            lambda: self._sketch,
            "struct<n_shingles: bigint, signature: array<int>>",
        )

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values for a pair to qualify for exact comparison."""
        num_hashes = self.bands * self.rows
        threshold = self.percent / 100
        false_negative_rate = 0.0
        for num_matches in range(num_hashes):
            false_negative_rate += (
                math.comb(num_hashes, num_matches)
                * threshold**num_matches
                * (1 - threshold) ** (num_hashes - num_matches)
            )
            if false_negative_rate > _SIGNATURE_FALSE_NEGATIVE_RATE:
                return num_matches
        return num_hashes

    def shingles(self, text: str) -> set[bytes]:
        """Return the exact, unhashed shingle set of a text."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(min(self.words, len(words))))),
            )
        )

    def linked(self, left: set, right: set) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold; an empty set never matches."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        num_hashes = self.bands * self.rows
        # Multiply-add-shift on 32-bit keys is a strongly universal family (Dietzfelbinger, 1996).
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**64, (2, num_hashes), np.uint64
        )
        words = split_words(texts, _WHITESPACE)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_values(words.vocabulary)), np.uint64
        )[words.codes]
        counts = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), num_hashes), 2**64 - 1, np.uint64)
        scratch = np.empty((_SHINGLE_BATCH_SIZE, num_hashes), np.uint64)
        for row, word_hashes in enumerate(np.split(hashes, words.offsets[1:-1])):
            keys = self._shingle_hashes(word_hashes) >> 32
            counts[row] = len(keys)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                batch = keys[start : start + _SHINGLE_BATCH_SIZE, None]
                values = np.multiply(batch, multipliers, out=scratch[: len(batch)])
                values += increments
                np.minimum(min_hashes[row], values.min(axis=0), out=min_hashes[row])
        signatures = (min_hashes >> 32).astype(np.uint32).view(np.int32).ravel()
        return struct_array(
            n_shingles=counts,
            signature=list_array(num_hashes * np.arange(len(texts) + 1), signatures),
        )

    def _shingle_hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the distinct 64-bit hashes of one text's shingles."""
        width = min(self.words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = word_hashes[:count] * _HASH_MULTIPLIER
        for shift in range(1, width):
            hashes = (
                (hashes ^ (hashes >> 29)) + word_hashes[shift : shift + count]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
