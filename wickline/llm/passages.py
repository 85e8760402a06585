"""Splitting of texts into overlapping passages such that identical byte windows get the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of its k-grams, where k is about half the
window width. Adjacent windows usually share an anchor and are merged into one passage. Partitioning passages by
anchor therefore co-locates all occurrences of any window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wickline.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    find_runs,
    splitmix64,
)
from wickline.llm.texts import split_bytes

# Number of windows hashed at a time, small enough to keep their hashes in the CPU cache.
WINDOWS_PER_CHUNK = 1 << 15


class Passages(NamedTuple):
    """Runs of ``counts`` consecutive windows beginning at ``starts``, each with the anchor its windows share."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, width: int) -> "Passages":
        """Split the texts delimited by ``offsets`` into passages that cover each window exactly once.

        Every passage is shorter than ``2 * width`` bytes.
        """
        kgram_size = max(width // 2 - 1, 1)
        kgrams_per_window = width - kgram_size + 1
        num_windows = len(data) - width + 1
        # Windows that cross a text boundary are isolated in their own runs, which are dropped below.
        boundaries = np.sort(np.append(offsets, offsets - width + 1))
        chunks = [
            cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for chunk_start in range(0, num_windows, WINDOWS_PER_CHUNK):
            minimizers = _sliding_minimum(
                _hash_windows(
                    data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + width - 1],
                    kgram_size,
                ),
                kgrams_per_window,
            )
            is_run_start = run_start_mask(minimizers)
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, (chunk_start, chunk_start + len(minimizers))
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts, counts = find_runs(is_run_start)
            chunks.append(
                cls(starts + chunk_start, counts, splitmix64(minimizers[starts]))
            )
        runs = cls.joined(*chunks)
        runs = runs.take(
            runs.starts + width
            <= offsets[np.searchsorted(offsets, runs.starts, "right")]
        )
        return runs._split(kgrams_per_window)

    @classmethod
    def joined(cls, *parts: "Passages") -> "Passages":
        """Concatenate the passages of all parts in order."""
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selector: np.ndarray) -> "Passages":
        """Select passages by index array or boolean mask."""
        return Passages(*(column[selector] for column in self))

    def windows(self) -> np.ndarray:
        """Return the start offset of every window in every passage."""
        return expand_ranges(self.starts, self.counts)

    def singly(self, data: np.ndarray, width: int) -> "Passages":
        """Return one passage per window, using the hash of the full window as its anchor."""
        starts = self.windows()
        return Passages(
            starts, np.ones_like(starts), splitmix64(_hash_windows(data, width, starts))
        )

    def hashes(self, data: np.ndarray, width: int) -> np.ndarray:
        """Hash each passage from its first and last windows, which together cover all of its bytes."""
        first_hashes, last_hashes = (
            _hash_windows(data, width, starts)
            for starts in (self.starts, self.starts + self.counts - 1)
        )
        return splitmix64(
            splitmix64(first_hashes + self.counts.astype(np.uint64)) ^ last_hashes
        )

    def texts(self, data: np.ndarray, width: int) -> pa.LargeBinaryArray:
        """Return the bytes of each passage."""
        sizes = self.counts + width - 1
        max_size = sizes.max(initial=1)
        rows = sliding_window_view(np.pad(data, (0, max_size)), max_size)[self.starts]
        return split_bytes(
            rows[np.arange(max_size) < sizes[:, None]], lengths_to_offsets(sizes)
        )

    def _split(self, max_windows: int) -> "Passages":
        """Split runs longer than ``max_windows`` windows. These only occur in periodic text."""
        num_parts = -(-self.counts // max_windows)
        parent_runs = self.take(lengths_to_parent_indices(num_parts))
        part_offsets = max_windows * expand_ranges(np.zeros_like(num_parts), num_parts)
        return Passages(
            parent_runs.starts + part_offsets,
            np.minimum(parent_runs.counts - part_offsets, max_windows),
            parent_runs.anchors,
        )


def _hash_windows(
    data: np.ndarray, size: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``size``-byte window at each offset in ``starts``, or at every valid offset by default."""
    words = np.ndarray(len(data) + size, "<u8", np.pad(data, (0, size + 7)), strides=1)
    selector = slice(len(data) - size + 1) if starts is None else starts
    multipliers = splitmix64(np.arange(0, size, 8, dtype=np.uint64)) | np.uint64(1)
    # Shift the last multiplier so that bytes past the end of the window overflow out of the product.
    multipliers[-1] <<= np.uint64(8 * (-size % 8))
    hashes = np.zeros(len(words[selector]), np.uint64)
    for word_index, multiplier in enumerate(multipliers):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[8 * word_index :][selector] * multiplier
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
