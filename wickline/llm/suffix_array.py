"""Word-level suffix array over a shard of documents, with vectorized batch search."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from wickline.llm.arrays import lengths_to_offsets, run_start_mask, find_runs
from wickline.llm.texts import Words

# Prefixes of up to this many words are indexed, so most searches finish after a few vectorized lookups.
LISTED_WORDS = 3


class SuffixArray:
    """Word-level suffix array over a batch of texts. ``order`` holds the suffix positions in sorted order.

    Each text is followed by a unique separator, so matches never cross text boundaries. ``starts`` holds the
    position of each text's first word, followed by the total number of positions.
    """

    def __init__(self, words: Words):
        separators = len(words.vocabulary) + np.arange(len(words.counts))
        self._symbols = np.insert(
            words.ids, lengths_to_offsets(words.counts)[1:], separators
        )
        self.starts = lengths_to_offsets(words.counts + 1)
        self.order = _build_suffix_array(self._symbols)

    def search(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Binary-search every suffix of ``query``, which must end with the sentinel -1 that matches nothing.

        Yields ``(suffixes, lengths, low, high)`` for suffixes with a right-maximal match of at least their
        ``min_lengths`` words. ``order[low:high]`` contains all of a suffix's matches of at least the yielded length.
        """
        # Skip suffixes that hit an out-of-vocabulary word before reaching their minimum match length.
        oov_positions = np.flatnonzero(query < 0)
        suffixes = np.flatnonzero(
            np.repeat(oov_positions, np.diff(oov_positions, prepend=-1))
            - np.arange(len(query))
            >= min_lengths
        )
        prefix_ids = query[suffixes].astype(np.int64)
        bounds = lengths_to_offsets(np.bincount(self._symbols))
        for length, (keys, next_bounds) in enumerate(self._prefixes, start=1):
            targets = (prefix_ids << 32) | query[suffixes + length]
            key_indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
            can_extend, eligible = keys[key_indices] == targets, np.flatnonzero(
                min_lengths[suffixes] <= length
            )
            low, high = bounds[prefix_ids[eligible]], bounds[prefix_ids[eligible] + 1]
            has_maximal_match = (
                can_extend[eligible]
                * (
                    next_bounds[key_indices[eligible] + 1]
                    - next_bounds[key_indices[eligible]]
                )
                < high - low
            )
            yield suffixes[eligible[has_maximal_match]], np.full(
                has_maximal_match.sum(), length
            ), low[has_maximal_match], high[has_maximal_match]
            suffixes, prefix_ids, bounds = (
                suffixes[can_extend],
                key_indices[can_extend],
                next_bounds,
            )

        low, high, lengths = (
            bounds[prefix_ids],
            bounds[prefix_ids + 1],
            np.full_like(suffixes, LISTED_WORDS),
        )
        while len(suffixes):
            # A prefix shared with both endpoints of a sorted range is shared with every entry in between.
            lengths = np.minimum(
                *(
                    self._common_lengths(query, suffixes, endpoint, lengths)
                    for endpoint in (low, high - 1)
                )
            )
            targets = query[suffixes + lengths]
            next_low = self._first_at_least(targets, low, high, lengths)
            next_high = self._first_at_least(targets + 1, next_low, high, lengths)
            is_long_enough, can_extend = (
                lengths >= min_lengths[suffixes],
                next_low < next_high,
            )
            yield suffixes[is_long_enough], lengths[is_long_enough], low[
                is_long_enough
            ], high[is_long_enough]
            suffixes, low, high, lengths = (
                array[can_extend]
                for array in (suffixes, next_low, next_high, lengths + 1)
            )

    @cached_property
    def _prefixes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """One table per prefix length from two: distinct (parent prefix ID, word) keys and their ``order`` offsets."""
        tables = []
        prefix_ids = self._symbols[self.order].astype(np.int64)
        for depth in range(1, LISTED_WORDS):
            keys = (prefix_ids << 32) | self._symbols.take(
                self.order + depth, mode="clip"
            )
            is_run_start = run_start_mask(keys)
            tables.append(
                (keys[is_run_start], np.flatnonzero(np.append(is_run_start, True)))
            )
            prefix_ids = np.cumsum(is_run_start) - 1
        return tables

    def _common_lengths(
        self,
        query: np.ndarray,
        suffixes: np.ndarray,
        slots: np.ndarray,
        known_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each query suffix and the indexed suffix at its slot.

        ``suffixes`` must be ascending, and the first ``known_lengths`` words are assumed to match. Consecutive
        suffixes within the same match share its end position, so only the last one in each run is compared.
        """
        shifts = self.order[slots] - suffixes
        run_starts, run_lengths = find_runs(
            run_start_mask(shifts) | run_start_mask(suffixes - np.arange(len(suffixes)))
        )
        last_indices = run_starts + run_lengths - 1
        match_ends = (suffixes + known_lengths)[last_indices]
        pending = np.arange(len(last_indices))
        step = 1
        while len(pending):
            positions = match_ends[pending, None] + np.arange(step)
            shard_symbols = self._symbols.take(
                positions + shifts[last_indices[pending], None], mode="clip"
            )
            is_match = np.logical_and.accumulate(
                query.take(positions, mode="clip") == shard_symbols, axis=1
            )
            match_ends[pending] += is_match.sum(axis=1)
            pending = pending[is_match[:, -1]]
            step = min(2 * step, len(query) // max(len(pending), 1))
        return np.repeat(match_ends, run_lengths) - suffixes

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) // 2
            is_below = (
                self._symbols[self.order[mid] + depths[pending]] < targets[pending]
            )
            low[pending[is_below]] = mid[is_below] + 1
            high[pending[~is_below]] = mid[~is_below]
        return low


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.arange(size)
    tied_slots = np.arange(size)
    ranks = symbols.astype(np.int64)
    step = 1
    while len(tied_slots):
        suffixes = order[tied_slots]
        keys = (ranks[suffixes] << 32) | ranks[np.minimum(suffixes + step, size - 1)]
        sort_indices = np.argsort(keys)
        is_run_start = run_start_mask(keys[sort_indices])
        order[tied_slots] = suffixes = suffixes[sort_indices]
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied_slots, 0))
        tied_slots = tied_slots[~(is_run_start & np.append(is_run_start[1:], True))]
        step = 2 * step
    return order
