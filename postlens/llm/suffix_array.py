"""A suffix array over a shard of dictionary-encoded words, with vectorised multi-pattern search."""

import numpy as np

from postlens.llm.batches import sizes_to_offsets, offsets_to_segment_ids

SENTINEL = 0


class SuffixArray:
    """The sorted suffixes of `text`, each compared up to the next `SENTINEL`. The text must start and end with one.

    A sentinel never matches, so suffixes that start with one are excluded, and suffixes that are
    equal up to a sentinel need no further sorting.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self.starts = _sort_suffixes(text)

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching range of `self.starts` for each slice of `patterns`. Slices must not contain a sentinel.

        All ranges are narrowed at once, with two vectorised binary searches per word.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.starts))
        active = np.arange(len(starts))
        for depth in range(lengths.max(initial=0)):
            active = active[(lengths[active] > depth) & (low[active] < high[active])]
            words = patterns[starts[active] + depth]
            low[active] = self._first_from(words, low[active], high[active], depth)
            high[active] = self._first_from(words + 1, low[active], high[active], depth)
        return low, high

    def _first_from(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose word at `depth` is at least the given word."""
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_less = self.text[self.starts[middle] + depth] < words[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only those that are still tied."""
    sentinel_positions = np.flatnonzero(text == SENTINEL)
    next_sentinel = sentinel_positions[
        offsets_to_segment_ids(
            sizes_to_offsets(np.diff(sentinel_positions, prepend=-1))
        )
    ]
    order = np.flatnonzero(text != SENTINEL)
    # Tied suffixes share a rank, the 1-based start position of their group; sentinels have rank 0.
    ranks = np.zeros(len(text), np.int64)
    positions, depth = np.arange(len(order)), 1
    keys = text[order].astype(np.min_scalar_type(text.max()))
    while positions.size:
        key_order = np.argsort(keys, kind="stable" if keys.itemsize <= 2 else None)
        starts = order[positions[key_order]]
        keys = keys[key_order]
        order[positions] = starts
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[starts] = np.maximum.accumulate(
            np.where(is_group_start[:-1], positions + 1, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:]) & (
            starts + depth <= next_sentinel[starts]
        )
        positions = positions[is_tied]
        starts = starts[is_tied]
        keys = ranks[starts] << 32 | ranks[starts + depth]
        depth *= 2
    return order
