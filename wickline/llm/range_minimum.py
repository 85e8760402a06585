"""Constant-time range minimum queries using a sparse table (Bender and Farach-Colton, 2000)."""

import numpy as np


class SparseTable:
    """Precomputed minima for every power-of-two-length range of an integer array. All queries are vectorized."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._minima = np.zeros(
            (max(self._size, 1).bit_length(), self._size + 1), values.dtype
        )
        self._minima[0, : self._size] = values
        for level in range(1, len(self._minima)):
            half = 1 << (level - 1)
            prev_minima = self._minima[level - 1]
            self._minima[level, :-half] = np.minimum(
                prev_minima[:-half], prev_minima[half:]
            )

    def minimum(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, stop)``. Ranges must be non-empty."""
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._minima[levels, starts], self._minima[levels, stops - (1 << levels)]
        )

    def reach_left(self, stops: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each stop, binary search for the smallest start with no value in the range below the threshold."""
        starts = stops
        for level in reversed(range(len(self._minima))):
            next_starts = starts - (1 << level)
            can_extend = (next_starts >= 0) & (
                self._minima[level, np.maximum(next_starts, 0)] >= thresholds
            )
            starts = np.where(can_extend, next_starts, starts)
        return starts

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, binary search for the largest stop with no value in the range below the threshold."""
        stops = starts
        for level in reversed(range(len(self._minima))):
            next_stops = stops + (1 << level)
            stops = np.where(
                (next_stops <= self._size) & (self._minima[level, stops] >= thresholds),
                next_stops,
                stops,
            )
        return stops
