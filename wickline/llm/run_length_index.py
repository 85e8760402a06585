"""Run-length index (r-index) of a shard of strings: a run-length encoded Burrows-Wheeler transform (BWT).

The suffix array is sampled at the end of each run. Repetitive strings produce long runs, so the index size scales with
the amount of distinct content (Gagie, Navarro and Prezza, 2020). Matching statistics are streamed from right to left,
and the text is accessed only at run boundaries (Bannai, Gagie and I, 2020).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickline.llm.arrays import lengths_to_offsets, run_start_mask, find_runs
from wickline.llm.texts import flatten_bytes

# Suffix sorting packs two ranks and a position into one 64-bit key.
_RANK_BITS = 21
MAX_SYMBOLS = (1 << _RANK_BITS) - 1

_END_SYMBOL = 0
# Bit masks for the first one to four 16-bit symbols of a little-endian word.
_PREFIX_MASKS = np.array(
    [0xFFFF, 0xFFFF_FFFF, 0xFFFF_FFFF_FFFF, 0xFFFF_FFFF_FFFF_FFFF], np.uint64
)


class SuffixMatches(NamedTuple):
    """Suffixes of ``size`` bytes: their string indices, BWT rows and common prefix lengths with the previous row."""

    size: int
    strings: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """Index over strings totaling at most ``MAX_SYMBOLS`` symbols: one per byte, plus one terminator per string.

    Rows are the suffixes in sorted order. For each run, ``heads`` stores its symbol, ``starts`` its first row and
    ``samples`` the text position of its last row. The full suffix array is not stored.
    """

    def __init__(self, strings: pa.LargeBinaryArray):
        data, offsets = flatten_bytes(strings)
        symbols = np.insert(data.astype("<u2") + 1, offsets[1:], _END_SYMBOL)
        if not 0 < len(symbols) <= MAX_SYMBOLS:
            raise ValueError(
                f"an index holds 1 to {MAX_SYMBOLS} symbols, not {len(symbols)}"
            )
        suffix_array, ranks = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self.starts, run_lengths = find_runs(run_start_mask(bwt))
        self.heads = bwt[self.starts]
        self.samples = suffix_array[self.starts + run_lengths - 1]

        # LF mapping: stepping back one text position maps the runs, sorted by symbol, to consecutive row ranges.
        symbol_order = np.argsort(self.heads, kind="stable")
        self._targets, self._samples_above = np.empty_like(self.starts), np.empty_like(
            self.starts
        )
        self._targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[:-1]
        self._samples_above[symbol_order] = self.samples[np.roll(symbol_order, 1)]

        self._sizes = np.diff(offsets)
        self._ends = offsets[1:] + np.arange(len(strings))
        self._end_rows = ranks[self._ends]
        self._words = np.ndarray(
            len(symbols) + 1, "<u8", np.pad(symbols, (0, 4)), strides=2
        )

    def matching_statistics(self, min_size: int = 1) -> Iterator[SuffixMatches]:
        """Scan all strings backward one byte at a time, yielding matches for suffixes of at least ``min_size`` bytes.

        Within a run, a suffix and its previous row stay adjacent under LF mapping, so their match grows by one. At the
        start of a run, the new previous row comes from the sampled end of another run, and the match is recomputed.
        """
        string_ids = np.argsort(self._end_rows)
        # A suffix equals its previous row until it reaches a run start, so its own position serves as a placeholder.
        rows = self._end_rows[string_ids]
        prev_pos = self._ends[string_ids]
        lengths = np.zeros_like(string_ids)
        for size in range(1, self._sizes.max() + 1):
            runs = np.searchsorted(self.starts, rows, "right") - 1
            symbols = self.heads[runs]
            # Drop fully consumed strings and keep the rows sorted for the next search.
            active = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == _END_SYMBOL) :
            ]
            string_ids = string_ids[active]
            runs = runs[active]
            prev_pos = prev_pos[active] - 1
            lengths = lengths[active] + 1
            offset_in_run = rows[active] - self.starts[runs]
            rows = self._targets[runs] + offset_in_run
            at_run_start = np.flatnonzero(offset_in_run == 0)
            prev_pos[at_run_start] = self._samples_above[runs[at_run_start]] - 1
            if size >= min_size:
                stale = at_run_start if size > min_size else slice(None)
                lengths[stale] = self._common_lengths(
                    self._ends[string_ids[stale]] - size, prev_pos[stale], size
                )
                yield SuffixMatches(size, string_ids, rows, lengths)

    def least_owners(self, owners: np.ndarray, width: int) -> np.ndarray:
        """For each ``width``-byte window, in string order, return the smallest owner id of any string containing it.

        Identical windows are prefixes of consecutive rows, where adjacent rows match for at least ``width`` bytes.
        """
        window_ends = lengths_to_offsets(np.maximum(self._sizes - width + 1, 0))[1:]
        rows = np.empty(window_ends[-1], np.int64)
        window_owners = np.empty(window_ends[-1], owners.dtype)
        equals_prev = np.empty(window_ends[-1], bool)
        for matches in self.matching_statistics(width):
            windows = window_ends[matches.strings] - 1 - (matches.size - width)
            rows[windows], window_owners[windows] = (
                matches.rows,
                owners[matches.strings],
            )
            equals_prev[windows] = matches.lengths >= width
        row_order = _sort_by_key(rows, np.arange(len(rows)))[1]
        group_starts, counts = find_runs(~equals_prev[row_order])
        window_owners[row_order] = np.repeat(
            np.minimum.reduceat(window_owners[row_order], group_starts), counts
        )
        return window_owners

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of text positions, capped at ``limit``."""
        lengths = np.zeros_like(left)
        diffs = self._words[left] ^ self._words[right]
        pending = np.flatnonzero(diffs == 0)
        for offset in range(len(_PREFIX_MASKS), limit, len(_PREFIX_MASKS)):
            next_diffs = (
                self._words[left[pending] + offset]
                ^ self._words[right[pending] + offset]
            )
            lengths[pending], diffs[pending] = offset, next_diffs
            if not len(pending := pending[next_diffs == 0]):
                break
        return np.minimum(
            lengths
            + sum(((diffs & mask) == 0).view(np.uint8) for mask in _PREFIX_MASKS),
            limit,
        )


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse: sort by the symbols that fit in a key, then prefix-double the ties."""
    size = len(symbols)
    codes = np.cumsum(np.bincount(symbols) > 0)
    bits = int(codes[-1]).bit_length()
    step = 2 * _RANK_BITS // bits
    padded = np.pad(codes[symbols], (0, step))
    keys = np.zeros(size, np.int64)
    for shift in range(step):
        keys <<= bits
        keys |= padded[shift : shift + size]

    # Ranks are 1-based so that the end of the text sorts before any symbol.
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    suffixes = tied
    while len(tied):
        keys, suffixes = _sort_by_key(keys, suffixes)
        suffix_array[tied], is_group_start = suffixes, run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (ranks[suffixes].astype(np.int64) << _RANK_BITS) | ranks[
            np.minimum(suffixes + step, size)
        ]
        step *= 2
    return suffix_array, ranks[:size] - 1


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key. Packing each pair into one integer is several times faster than ``argsort``."""
    packed = np.sort((keys << _RANK_BITS) | values)
    return packed >> _RANK_BITS, packed & MAX_SYMBOLS
