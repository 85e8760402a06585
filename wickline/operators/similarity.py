"""An exact cosine similarity self-join of unit vectors that avoids comparing all pairs.

Sampled pivots partition the unit sphere into Voronoi cells, and each vector is a member of its nearest pivot's
cell. The threshold bounds the distance between similar vectors, so if they belong to different cells, one of them
is within half that distance of the cell boundary. A vector therefore probes only the cells whose boundary is that
close (probing vectors are called ``guests`` in the schemas). Each pair is emitted once, by the cell on whose side
of the boundary its midpoint lies.

The number of cells grows with the square root of the number of vectors. Neighbouring cells form a region, and a
vector is shuffled once per region it probes, regardless of how many cells it probes there. Each region is split
into tiles with a bounded number of members and probes, so a skewed region is spread across many tasks. A task
multiplies the matrices one cell at a time and emits only the matches.

Inputs must have a unique string ``id`` and a unit-length ``vector``.
"""

import math
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.components import connected_components, min_reachable_nodes
from wickline.operators.joins import lookup_join, salted_join
from wickline.session import materialize

TILE_SIZE = 131_072
PIVOTS_PER_ROOT = 2
REGIONS_PER_ROOT = 0.4

# Widens the probe radius so that rounding errors never drop a pair at a cell boundary.
_TOLERANCE = 1e-5
_MAX_SCORES_PER_BATCH = 1_000_000
_BLOCK_SIZE = 2048


class _Matches(NamedTuple):
    """The similar pairs in a block, as row indices into its probe (``guests``) and ``members`` tables."""

    guests: pa.Table
    members: pa.Table
    guest_rows: np.ndarray
    member_rows: np.ndarray
    similarity: np.ndarray


def find_similar_pairs(
    vectors: DataFrame, threshold: float, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return every pair of ids ``a`` < ``b`` whose dot product (``similarity``) is at least ``threshold``."""
    schema = "guest string, member string, similarity double"
    pairs = _search_similar(
        vectors.select("id", "vector"), threshold, tile_side, _matches_to_pairs, schema
    )
    return pairs.select(
        F.least("guest", "member").alias("a"),
        F.greatest("guest", "member").alias("b"),
        "similarity",
    )


def find_similarity_groups(
    vectors: DataFrame, threshold: float, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Group vectors into the connected components of the similarity graph.

    Returns each ``id`` with the smallest id in its group (``group_id``), the ``group_size`` and its degree
    (``links``). Identical vectors are deduplicated before the search, and each block emits only degrees and one
    edge per vector, so pairs are never materialized, even for a group of near-duplicates.
    """
    distinct_vectors = materialize(
        vectors.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    edges = materialize(
        _search_similar(
            distinct_vectors,
            threshold,
            tile_side,
            _summarize_edges,
            "a string, b string, links bigint",
        )
    )
    labelled = materialize(
        distinct_vectors.join(
            connected_components(edges).toDF("id", "component"), "id", "left"
        )
        .join(
            edges.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    groups = labelled.groupBy("component").agg(
        F.min("id").alias("group_id"), F.sum("copies").alias("group_size")
    )
    groups_by_vector = lookup_join(labelled, groups, ["component"]).select(
        "vector", "group_id", "group_size", "links"
    )
    vector_counts = distinct_vectors.withColumnRenamed("copies", "count")
    return salted_join(
        vectors.select("id", "vector"),
        groups_by_vector,
        ["vector"],
        "id",
        counts=vector_counts,
    ).drop("vector")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _search_similar(
    vectors: DataFrame,
    threshold: float,
    tile_side: int,
    format_matches: Callable[[_Matches], pa.Table],
    schema: str,
) -> DataFrame:
    """Find all similar pairs and apply ``format_matches`` to the matches of each block."""
    cell_index = vectors.sparkSession.sparkContext.broadcast(
        _sample_cells(vectors, tile_side)
    )
    assigned = materialize(
        _place(vectors, cell_index, reach=math.sqrt(2 - 2 * threshold) / 2)
    )
    is_probe = F.col("is_guest")
    base_cols = [*vectors.columns, "home"]
    probes = assigned.select(
        *base_cols, F.inline("visits"), F.lit(True).alias("is_guest")
    )
    candidates = probes.union(
        assigned.select(*base_cols, "home_region", F.array("home"), F.lit(False))
    )

    tile_grids = candidates.groupBy("region").agg(
        F.ceil(F.count_if(is_probe) / tile_side).alias("rows"),
        F.ceil(F.count_if(~is_probe) / tile_side).alias("columns"),
    )
    # Replicate each probe across one row of its region's tile grid, and each member across one column.
    grid_rows = F.col("rows")
    grid_cols = F.col("columns")
    row_start = F.pmod(F.hash("id"), grid_rows) * grid_cols
    tile_ids = F.when(
        is_probe, F.sequence(row_start, row_start + grid_cols - 1)
    ).otherwise(
        F.sequence(
            F.pmod(F.hash("id"), grid_cols), grid_rows * grid_cols - 1, grid_cols
        )
    )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, _ = cell_index.value
        tile = pa.Table.from_batches(list(batches)).combine_chunks()
        probe_blocks = _blocks_by_cell(tile, tile["is_guest"])
        for cell, member_blocks in _blocks_by_cell(
            tile, pc.invert(tile["is_guest"])
        ).items():
            for block_pair in product(probe_blocks.get(cell, ()), member_blocks):
                if matches := _match_block(
                    *map(tile.drop_columns("cells").take, block_pair), pivots, threshold
                ):
                    yield from format_matches(matches).to_batches()

    return (
        candidates.join(F.broadcast(tile_grids.filter(grid_cols > 0)), "region")
        .select(*candidates.columns, F.explode(tile_ids).alias("tile"))
        .groupBy("region", "tile")
        .applyInArrow(search_tile, schema)
    )


def _sample_cells(vectors: DataFrame, tile_side: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's pivot and region, as plain arrays that executors can deserialize without this package.

    Pivots are sampled from the vectors, so cells are smaller in dense areas. A billion vectors yield about 63,000 pivots.
    """
    num_vectors = vectors.count()
    num_pivots = math.ceil(PIVOTS_PER_ROOT * math.sqrt(num_vectors))
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    # Every partition contributes its smallest keys to the top-k, so first filter out keys too large to be selected.
    sample = (
        vectors.filter(sample_key * num_vectors <= 2 * num_pivots + 100)
        .orderBy(sample_key)
        .select("vector")
        .limit(num_pivots)
    )
    pivots = (
        np.unique(as_matrix(sample.toArrow()["vector"]), axis=0)
        if num_vectors
        else np.ones((1, 1))
    )
    num_regions = math.ceil(
        max(REGIONS_PER_ROOT * math.sqrt(len(pivots)), 2 * num_vectors / tile_side)
    )
    region_centres = np.random.default_rng(0).permutation(pivots)[:num_regions]
    return pivots, np.array(
        [(region_centres @ pivot).argmax() for pivot in pivots], np.int32
    )


def _place(vectors: DataFrame, cell_index: Broadcast, reach: float) -> DataFrame:
    """Add each vector's nearest cell (``home``), its ``home_region`` and the cells to probe per region (``visits``)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots, regions = cell_index.value
            cells_by_region = np.argsort(regions, kind="stable").astype(np.int32)
            chunk_size = max(_MAX_SCORES_PER_BATCH // len(pivots), 1)
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                scores = as_matrix(chunk["vector"]) @ pivots.T
                nearest_cells = scores.argmax(axis=1).astype(np.int32)
                # The distance to a cell boundary is the difference of two scores divided by the distance between their pivots.
                pivot_distances = np.sqrt(
                    np.maximum(2 - 2 * pivots[nearest_cells] @ pivots.T, 0)
                )
                should_probe = (
                    scores.max(axis=1, keepdims=True) - scores
                    <= reach * pivot_distances + _TOLERANCE
                )
                row_indices, col_indices = should_probe[:, cells_by_region].nonzero()
                probes = _group_probes_by_row(
                    row_indices,
                    regions[cells_by_region[col_indices]],
                    cells_by_region[col_indices],
                )
                names = [*chunk.schema.names, "home", "home_region", "visits"]
                yield pa.record_batch(
                    [*chunk.columns, nearest_cells, regions[nearest_cells], probes],
                    names,
                )

    added_fields = (
        "home int, home_region int, visits array<struct<region int, cells array<int>>>"
    )
    return vectors.mapInArrow(assign_cells, f"{vectors.schema.toDDL()}, {added_fields}")


def _group_probes_by_row(
    row_indices: np.ndarray, regions: np.ndarray, cells: np.ndarray
) -> pa.ListArray:
    """Group probes, already sorted by row and region, into one list per row. Every row must have at least one."""
    offsets = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(regions, prepend=-1)
    )
    cell_lists = pa.ListArray.from_arrays(np.append(offsets, len(cells)), cells)
    probes = pa.StructArray.from_arrays(
        [regions[offsets], cell_lists], ["region", "cells"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[offsets], np.arange(row_indices[-1] + 2)), probes
    )


def _blocks_by_cell(
    tile: pa.Table, mask: pa.ChunkedArray
) -> dict[int, list[np.ndarray]]:
    """Group the row indices selected by ``mask`` by cell, in blocks that bound the size of a matrix product."""
    selected = np.flatnonzero(mask.to_numpy())
    cell_lists = tile["cells"].take(selected).combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    sort_order = np.argsort(cells, kind="stable")
    row_indices = np.repeat(selected, cell_lists.value_lengths().to_numpy())[sort_order]
    cell_ids, offsets = np.unique(cells[sort_order], return_index=True)
    groups = zip(cell_ids.tolist(), np.split(row_indices, offsets[1:]))
    return {
        cell: np.array_split(indices, math.ceil(len(indices) / _BLOCK_SIZE))
        for cell, indices in groups
    }


def _match_block(
    probes: pa.Table, members: pa.Table, pivots: np.ndarray, threshold: float
) -> _Matches | None:
    """Return the similar pairs owned by the members' cell, or ``None`` if no pair meets the threshold."""
    left = as_matrix(probes["vector"])
    right = as_matrix(members["vector"])
    similarities = left @ right.T
    is_similar = similarities >= threshold
    matched = np.flatnonzero(is_similar.any(axis=1))
    if not len(matched):
        return None

    probe_cells = probes["home"].to_numpy()[matched]
    member_cell = members["home"][0].as_py()
    boundary_normals = _quantize(pivots[member_cell]) - _quantize(pivots[probe_cells])
    midpoint_side = (boundary_normals * _quantize(left[matched])).sum(
        axis=1, keepdims=True
    ) + boundary_normals @ _quantize(right).T
    # A pair within one cell, or with its midpoint on the boundary, is found twice; keep the one whose probe id is smaller.
    id_ranks = pc.rank(
        pa.concat_tables([probes, members])["id"], tiebreaker="dense"
    ).to_numpy()
    wins_tie = id_ranks[matched, None] < id_ranks[len(probes) :]

    matched_indices, member_rows = np.nonzero(
        is_similar[matched] & ((midpoint_side > 0) | ((midpoint_side == 0) & wins_tie))
    )
    probe_rows = matched[matched_indices]
    return _Matches(
        probes,
        members,
        probe_rows,
        member_rows,
        np.minimum(similarities[probe_rows, member_rows], 1.0),
    )


def _quantize(vectors: np.ndarray) -> np.ndarray:
    """Quantize vectors to 24-bit integers. Their dot products are exact, so two cells agree on a midpoint's side."""
    return np.rint(vectors * 2**24)


def _matches_to_pairs(matches: _Matches) -> pa.Table:
    return pa.table(
        {
            "guest": matches.guests["id"].take(matches.guest_rows),
            "member": matches.members["id"].take(matches.member_rows),
            "similarity": matches.similarity,
        }
    )


def _summarize_edges(matches: _Matches) -> pa.Table:
    """Return each matched vector (``a``) with its component representative (``b``) and degree (``links``) in the block."""
    nodes = pa.concat_tables(
        [side.select(["id", "copies"]) for side in (matches.guests, matches.members)]
    )
    copies = nodes["copies"].to_numpy()
    a = matches.guest_rows
    b = len(matches.guests) + matches.member_rows
    degrees = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    connected = np.flatnonzero(degrees)
    roots = min_reachable_nodes(len(nodes), a, b)[connected]
    return pa.table(
        {
            "a": nodes["id"].take(connected),
            "b": nodes["id"].take(roots),
            "links": degrees[connected],
        }
    )
