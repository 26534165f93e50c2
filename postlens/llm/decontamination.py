"""Detect benchmark passages in training documents with suffix arrays, and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. The corpus is never shuffled. The benchmark is broadcast
in blocks of a configurable size, with one pass over the corpus per block.
"""

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from postlens.llm.batches import (
    map_slices,
    list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    chunk_by_size,
    split_words,
    struct_array,
    to_valid_utf8,
    with_struct_fields,
)
from postlens.llm.suffix_array import SENTINEL, SuffixArray
from postlens.operators.frames import with_column_computed_once
from postlens.session import checkpoint

WINDOW = 10
BLOCK_BYTES = 2**24
# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SHARD_BYTES = 2**22
_MAX_OCCURRENCES_PER_BATCH = 2**19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each `text` with its verbatim overlap with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match is
    at least `window` consecutive words of an item, or the whole of a shorter item. Positions are
    zero-based word offsets. These columns are added, replacing any with the same names:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `hit_spans`: the matched ranges, as ascending (`start`, `end`) with an exclusive end;
    - `matches`: the longest match per matching item, sorted by `item_id`, with its `start` in the
      document, its `item_start` and its length in `words`. Ties go to the earliest match.

    Null and empty texts have no words or matches; long texts are not truncated. Matches never cross
    document or item boundaries. All rows are preserved, including duplicates. Items with the same id,
    including null, are treated as one item. An empty benchmark produces no matches.
    """
    items = benchmark.select("item_id", to_valid_utf8("text").alias("text"))
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) / block_bytes
        ),
        1,
    )
    result_cols = [f"found_{uuid.uuid4().hex}" for _ in range(num_blocks)]
    for block_index, col_name in enumerate(result_cols):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
        ).distinct()
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block.toArrow())
        docs = with_column_computed_once(
            docs,
            col_name,
            _search_benchmark_block(
                broadcast_block, window, dict(items.dtypes)["item_id"]
            ),
        )
        if col_name != result_cols[-1]:
            docs = checkpoint(docs)
            broadcast_block.destroy()
    return with_struct_fields(
        docs, _combine([col(col_name) for col_name in result_cols])
    ).drop(*result_cols)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, with only the input columns."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return annotated.filter("n_hit = 0").select("row.*")


class _BenchmarkIndex:
    """A block of benchmark items encoded as sentinel-delimited word codes, with the suffixes long enough to match."""

    def __init__(self, block: pa.Table, window: int) -> None:
        words = split_words(block["text"].combine_chunks(), _SEPARATORS)
        self.ids = block["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.text, self.firsts = _insert_sentinels(words.codes + 1, words.offsets)
        lengths = np.diff(words.offsets)
        windows = np.minimum(lengths, window)
        suffix_counts = np.where(lengths > 0, lengths - windows + 1, 0)
        self.suffixes = concat_ranges(self.firsts[:-1], suffix_counts)
        self.windows = np.repeat(windows, suffix_counts)

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, _SEPARATORS)
        # Words outside the benchmark vocabulary become sentinels, so they end a match like a document boundary.
        shard_indices = (
            pc.index_in(self.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
        )
        codes = np.full(len(words.vocabulary) + 1, SENTINEL, np.int32)
        codes[shard_indices] = np.arange(1, len(shard_indices) + 1)
        text, doc_offsets = _insert_sentinels(codes[words.codes], words.offsets)

        match_ends = np.zeros(len(text), np.int64)
        longest_matches = np.zeros((5, 0), np.int64)
        for starts, item_starts, lengths in self._maximal_matches(SuffixArray(text)):
            np.maximum.at(match_ends, starts, starts + lengths)
            doc_index = np.searchsorted(doc_offsets, starts, "right") - 1
            item_index = np.searchsorted(self.firsts, item_starts, "right") - 1
            batch_matches = np.stack(
                [
                    doc_index,
                    item_index,
                    -lengths,
                    starts - doc_offsets[doc_index],
                    item_starts - self.firsts[item_index],
                ]
            )
            longest_matches = _deduplicate_pairs(
                np.concatenate([longest_matches, batch_matches], axis=1)
            )

        is_hit = np.maximum.accumulate(match_ends) > np.arange(len(text))
        spans = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        span_offsets = np.searchsorted(spans[:, 0], doc_offsets)
        spans -= doc_offsets[offsets_to_segment_ids(span_offsets), None]
        doc_index, item_index, neg_length, start, item_start = longest_matches
        matches = struct_array(
            item_id=self.ids.take(item_index),
            start=start,
            item_start=item_start,
            words=-neg_length,
        )
        return struct_array(
            n_words=np.diff(words.offsets),
            spans=list_array(
                span_offsets, struct_array(start=spans[:, 0], end=spans[:, 1])
            ),
            matches=list_array(
                sizes_to_offsets(np.bincount(doc_index, minlength=len(texts))), matches
            ),
        )

    def _maximal_matches(
        self, index: SuffixArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (shard positions, block positions, lengths) for matches that cannot be extended."""
        low, high = index.find(self.text, self.suffixes, self.windows)
        counts = high - low
        for chunk in chunk_by_size(counts, _MAX_OCCURRENCES_PER_BATCH):
            starts = index.starts[concat_ranges(low[chunk], counts[chunk])]
            item_starts = np.repeat(self.suffixes[chunk], counts[chunk])
            is_left_maximal = ~self._same(index.text, starts - 1, item_starts - 1)
            starts = starts[is_left_maximal]
            item_starts = item_starts[is_left_maximal]
            lengths = np.repeat(self.windows[chunk], counts[chunk])[is_left_maximal]
            active = np.arange(len(starts))
            while active.size:
                active_lengths = lengths[active]
                active = active[
                    self._same(
                        index.text,
                        starts[active] + active_lengths,
                        item_starts[active] + active_lengths,
                    )
                ]
                lengths[active] += 1
            yield starts, item_starts, lengths

    def _same(
        self, text: np.ndarray, positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        return (text[positions] == self.text[item_positions]) & (
            text[positions] != SENTINEL
        )


def _insert_sentinels(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a sentinel before, between and after the texts; return the codes and the adjusted offsets."""
    return np.insert(codes, offsets, SENTINEL), offsets + np.arange(1, len(offsets) + 1)


def _deduplicate_pairs(columns: np.ndarray) -> np.ndarray:
    """Sort columnar records and deduplicate on the first two columns, keeping the first record per key."""
    columns = columns[:, np.lexsort(columns[::-1])]
    return columns[:, np.diff(columns[:2], prepend=-1).any(axis=0)]


def _search_benchmark_block(block: Broadcast, window: int, id_type: str) -> Column:
    match_schema = (
        f"struct<item_id: {id_type}, start: bigint, item_start: bigint, words: bigint>"
    )
    result_schema = f"struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, matches: array<{match_schema}>>"
    return map_slices(
        to_valid_utf8("text"),
        lambda: _BenchmarkIndex(block.value, window).search,
        result_schema,
        _SHARD_BYTES,
    )


def _combine(block_results: list[Column]) -> Column:
    """Merge the per-block results into a single struct."""
    spans = (
        block_results[0]["spans"]
        if len(block_results) == 1
        else _merge_spans(concat(*(block["spans"] for block in block_results)))
    )
    n_hit = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    matches = _longest_match_per_item(
        concat(*(block["matches"] for block in block_results))
    )
    fields = {
        "n_words": block_results[0]["n_words"],
        "n_hit": n_hit,
        "hit_spans": spans,
        "matches": matches,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """

    def split_at_gaps(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        return zip_with(
            F.filter(
                starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
            ),
            F.filter(
                ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
            ),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return _bind_once(
        array(sort_array(spans["start"]), sort_array(spans["end"])), split_at_gaps
    )


def _longest_match_per_item(matches: Column) -> Column:
    def keep_first_per_item(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda entry, i: (i == 0)
            | ~entry["id"].eqNullSafe(get(ranked, i - 1)["id"]),
        )

    def with_rank(match: Column) -> Column:
        return struct(
            match["item_id"].alias("id"),
            (-match["words"]).alias("rank"),
            match.alias("match"),
        )

    return _bind_once(sort_array(transform(matches, with_rank)), keep_first_per_item)[
        "match"
    ]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced inside array functions."""
    return transform(array(value), func)[0]
