"""MinHash LSH band keys and exact per-tile Jaccard comparison for bags (multisets) of word shingles."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from wickline.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    find_runs,
)
from wickline.llm.bag_minhash import compute_bag_signatures
from wickline.llm.texts import Words
from wickline.operators.components import min_reachable_nodes

SHINGLES_TYPE = pa.list_(pa.int64())
SKETCH_TYPE = pa.struct(
    [("bag", pa.int64()), ("size", pa.int64()), ("buckets", pa.list_(pa.int64()))]
)
MAX_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``width``-word shingle bags have Jaccard similarity >= ``threshold``.

    The number of LSH bands, each with ``band_rows`` signature components, is chosen so that a pair exactly at the
    threshold shares no band with probability at most ``miss_rate``. This drops steeply for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(max(1 - self.threshold**self.band_rows, self.miss_rate))
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``bag`` hash, bag ``size`` and LSH ``buckets``, one per band.

        A text with no words has no buckets, and its bag hash is the hash of its raw bytes.
        """
        shingles, sizes, run_starts, weights = self._bags(texts)
        num_components = self.bands * self.band_rows
        signatures = compute_bag_signatures(
            lengths_to_parent_indices(sizes)[run_starts],
            shingles[run_starts],
            weights,
            len(texts),
            num_components,
        )
        buckets = signatures.reshape(len(texts), self.bands, self.band_rows).sum(
            axis=2
        )[sizes > 0]
        bag_hashes = np.diff(
            np.append(np.uint64(0), np.cumsum(shingles))[lengths_to_offsets(sizes)]
        )
        for row in np.flatnonzero(sizes == 0):
            bag_hashes[row] = xxhash.xxh3_64_intdigest(texts[row].as_py())
        bucket_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(self.bands * (sizes > 0)), buckets.ravel().view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [bag_hashes.view(np.int64), sizes, bucket_lists], fields=list(SKETCH_TYPE)
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Convert each bag to a set by numbering repeated shingles, which preserves intersection sizes."""
        shingles, sizes, run_starts, weights = self._bags(texts)
        occurrence_indices = expand_ranges(np.zeros_like(run_starts), weights)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), shingles.view(np.int64) + occurrence_indices
        )

    def _bags(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted shingles and bag size, plus the first index and count of each distinct shingle."""
        shingles, sizes = Words.alphanumeric(texts).shingles(self.width)
        for text_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1]):
            text_shingles.sort()
        return (
            shingles,
            sizes,
            *find_runs(
                run_start_mask(shingles)
                | run_start_mask(lengths_to_parent_indices(sizes))
            ),
        )


def find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's ``shingles`` pairwise and return an edge from each non-root ``label`` to its component root."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy()
    intersections = _intersection_sizes(
        shingle_sets.flatten().dictionary_encode().indices.to_numpy(), sizes
    )
    is_similar = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    labels = tile["label"].to_numpy()
    roots = labels[
        min_reachable_nodes(len(labels), *np.nonzero(np.triu(is_similar, 1)))
    ]
    return pa.table({"a": labels[labels != roots], "b": roots[labels != roots]})


def _intersection_sizes(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose, in column chunks."""
    is_shared = np.bincount(ids) > 1
    rows = lengths_to_parent_indices(sizes)[is_shared[ids]]
    columns = lengths_to_offsets(is_shared)[ids[is_shared[ids]]]
    intersections = np.zeros((len(sizes), len(sizes)))
    num_columns = is_shared.sum()
    chunk_size = max(1, MAX_MATRIX_CELLS // len(sizes))
    for chunk_start in range(0, num_columns, chunk_size):
        in_chunk = (chunk_start <= columns) & (columns < chunk_start + chunk_size)
        matrix = np.zeros(
            (len(sizes), min(chunk_size, num_columns - chunk_start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersections += matrix @ matrix.T
    return intersections
