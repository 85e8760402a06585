"""A prefix trie over conversation turns, showing what a prefix cache or tree-structured packing could share.

When conversations are sorted by their turns, the members of each node form a contiguous range. The range extends as
long as the longest common prefix (LCP) of adjacent conversations is at least the node's depth. Both ends are found by
binary search in a sparse table over the LCP array, so no stack is needed and nodes are computed independently.

The sorted conversations are split into blocks. Every node statistic is a sum or minimum over the node's members, so a
node that spans many blocks, such as the root or a common system prompt, is merged from one partial aggregate per block.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from wickline.llm.frames import Lookup
from wickline.llm.range_minimum import SparseTable
from wickline.llm.texts import as_bytes, flatten_bytes
from wickline.session import materialize

CONVERSATIONS_PER_BLOCK = 8192
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

NODE_KEY = ("conv_id", "depth")
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_DETAIL_COLUMNS = ("n_tokens", "first_rank")

# A path is the concatenation of one 128-bit hash per turn.
_TURN_HASH_DTYPE = np.dtype("V16")
_PARTIAL_NODE_SCHEMA = ", ".join(
    [
        *(
            f"{name} bigint"
            for name in (*NODE_KEY, "parent_conv_id", *TOTAL_COLUMNS, *_DETAIL_COLUMNS)
        ),
        "ends array<bigint>, seam binary, parent_seam binary",
    ]
)


def collect_turns(turns: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ordered ``turns`` list per conversation.

    Null roles and texts become empty strings. Null turn numbers sort first, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped. As with documents, each
    conversation must fit in a single task.
    """
    turn = F.struct(
        "turn",
        F.struct(
            *(_null_to_empty(F.col(name)).alias(name) for name in ("role", "text"))
        ).alias("said"),
    )
    sorted_turns = F.sort_array(F.collect_list(turn))
    return (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_turns["said"].alias("turns"))
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, including the empty prefix.

    A node's members are the conversations that start with its prefix.

    ``nodes`` is keyed by the smallest member ``conv_id`` and the ``depth``, which also locate the node's turns. Each
    row has the ``parent_conv_id``, the member count ``n_convs``, ``n_children``, the ``n_tokens`` (words) of the last
    turn, and two subtree totals: ``n_leaves`` and ``saved_tokens``, the tokens saved by storing each node only once.

    ``endings`` lists the conversations that end at each node in ``ends``, sorted and split into rows of bounded size.

    ``order`` assigns each ``conv_id`` a zero-based ``rank`` such that a node's members are the ``n_convs`` consecutive
    ranks starting at its ``first_rank``. Serving conversations in this order requires caching only one trie path at
    a time.
    """

    nodes: DataFrame
    endings: DataFrame
    order: DataFrame

    @classmethod
    def build(
        cls,
        conversations: DataFrame,
        block_conversations: int = CONVERSATIONS_PER_BLOCK,
    ) -> "PrefixTrie":
        """Build the trie from rows with a unique ``conv_id`` and a ``turns`` array of ``role`` and ``text`` structs.

        Null arrays, roles and texts are treated as empty, and a conversation with no turns ends at the root. Rows with
        a null id and any extra columns are ignored. Empty input produces a trie with no nodes, not even a root.
        """
        sorted_paths = materialize(_build_hash_paths(conversations)).orderBy(
            "path", "conv_id"
        )
        block_id = F.expr(f"monotonically_increasing_id() DIV {block_conversations}")
        blocks = materialize(sorted_paths.withColumn("block", block_id)).groupBy(
            "block"
        )
        block_window = Window.orderBy("block")
        neighbours = blocks.agg(
            F.lag(F.max("path")).over(block_window).alias("before"),
            F.lead(F.min("path")).over(block_window).alias("after"),
            (F.sum(F.count("*")).over(block_window) - F.count("*")).alias("first_rank"),
        )
        partial_nodes = materialize(
            blocks.cogroup(neighbours.groupBy("block")).applyInArrow(
                _pieces, _PARTIAL_NODE_SCHEMA
            )
        )

        is_complete = F.isnull("seam")
        min_aggs = (
            F.min(name).alias(name)
            for name in (*NODE_KEY, "parent_conv_id", *_DETAIL_COLUMNS, "parent_seam")
        )
        sum_aggs = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        merged_nodes = materialize(
            partial_nodes.filter(~is_complete).groupBy("seam").agg(*min_aggs, *sum_aggs)
        )
        conv_id_lookup = Lookup(
            merged_nodes.selectExpr("seam AS wanted", "conv_id AS name"), ["wanted"]
        )

        def resolve_conv_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
            resolved = conv_id_lookup.join(
                df.filter(F.isnotnull(key_col)).withColumn("wanted", F.col(key_col)),
                spread_by="conv_id",
            )
            return df.filter(F.isnull(key_col)).union(
                resolved.withColumn(id_col, F.col("name")).select(df.columns)
            )

        nodes = resolve_conv_ids(
            partial_nodes.filter(is_complete).drop("ends").unionByName(merged_nodes),
            "parent_seam",
            "parent_conv_id",
        )
        endings = resolve_conv_ids(
            partial_nodes.filter(F.size("ends") > 0), "seam", "conv_id"
        )
        # Within each partial node, the conversations that end at the node sort first.
        exploded_endings = partial_nodes.select(
            "first_rank", F.posexplode("ends").alias("offset", "conv_id")
        )
        return cls(
            nodes.select(*NODE_KEY, "parent_conv_id", *TOTAL_COLUMNS, *_DETAIL_COLUMNS),
            endings.select(*NODE_KEY, "ends"),
            exploded_endings.select(
                "conv_id", (F.col("first_rank") + F.col("offset")).alias("rank")
            ),
        )

    def members(self, conv_id: int, depth: int) -> DataFrame:
        """Return the rows of ``order`` that belong to the given node, or no rows if the node does not exist."""
        node = self.nodes.filter(
            (F.col("conv_id") == conv_id) & (F.col("depth") == depth)
        )
        first_rank, count = node.select("first_rank", "n_convs").first() or (0, 0)
        return self.order.filter(
            F.col("rank").between(first_rank, first_rank + count - 1)
        )

    def with_turns(self, conversations: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn from the conversations used to build the trie.

        Both are null for the root. Together with ``endings``, the result represents every conversation while storing
        each shared turn only once.
        """
        turns = conversations.select(
            "conv_id", F.posexplode("turns").alias("index", "turn")
        )
        turn_columns = (
            _null_to_empty(F.col("turn")[name]).alias(name) for name in ("role", "text")
        )
        turns_by_depth = turns.select(
            "conv_id", (F.col("index") + 1).alias("depth"), *turn_columns
        )
        return self.nodes.join(turns_by_depth, list(NODE_KEY), "left")

    def ending_digests(self) -> DataFrame:
        """For each node where conversations end, return ``ends_sha256``, the SHA-256 of their comma-separated ids.

        SHA-256 cannot be merged from partial results, so a node's id lists are streamed through the hasher in order
        and are never held in memory all at once.
        """

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            buffer = []
            for node_key, node_rows in groupby(rows, itemgetter(0, 1)):
                hasher = hashlib.sha256(next(node_rows)[2].encode())
                for _, _, ids in node_rows:
                    hasher.update(f",{ids}".encode())
                buffer.append(
                    dict(zip(NODE_KEY, node_key), ends_sha256=hasher.hexdigest())
                )
                if len(buffer) == CONVERSATIONS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer = []
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

        sorted_endings = self.endings.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, F.col("ends")[0]
        )
        id_strings = sorted_endings.select(
            *NODE_KEY,
            F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids"),
        )
        return id_strings.mapInArrow(
            compute_digests, "conv_id bigint, depth bigint, ends_sha256 string"
        )


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _build_hash_paths(conversations: DataFrame) -> DataFrame:
    """Replace each conversation's turns with a ``path`` of turn hashes and per-turn word counts in ``tokens``."""

    def hash_turn(turn: Column) -> Column:
        return F.md5(
            F.concat(F.md5(_null_to_empty(turn["role"])), _null_to_empty(turn["text"]))
        )

    turns = F.coalesce("turns", F.array())
    return conversations.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("bigint"),
        F.unhex(F.array_join(F.transform(turns, hash_turn), "")).alias("path"),
        F.transform(
            turns,
            lambda turn: F.regexp_count(
                _null_to_empty(turn["text"]), F.lit(WORD_PATTERN)
            ),
        ).alias("tokens"),
    )


def _pieces(block: pa.Table, neighbours: pa.Table) -> pa.Table:
    """Compute one block's partial aggregates per node. Nodes that extend beyond it get a merge key in ``seam``."""
    block = block.sort_by(
        [("path", "ascending"), ("conv_id", "ascending")]
    ).combine_chunks()
    size = len(block)
    ids = block["conv_id"].to_numpy()
    paths = block["path"].chunk(0)
    tokens = block["tokens"].chunk(0)
    turn_offsets = tokens.offsets.to_numpy()[:-1]
    token_offsets = lengths_to_offsets(tokens.values.to_numpy())
    lengths = tokens.value_lengths().to_numpy()
    # lcp[i] is the LCP length of conversation i and its predecessor, including across both block boundaries.
    lcp = _common_prefix_lengths(
        pa.concat_arrays(
            [*neighbours["before"].chunks, paths, *neighbours["after"].chunks]
        )
    )

    def count_prefix_tokens(rows: np.ndarray, num_turns: np.ndarray) -> np.ndarray:
        return (
            token_offsets[turn_offsets[rows] + np.maximum(num_turns, 0)]
            - token_offsets[turn_offsets[rows]]
        )

    # A conversation's candidate nodes are the prefix it branches from, followed by the prefixes it introduces.
    branch_depths = np.append(0, lcp[1:size])
    rows = lengths_to_parent_indices(lengths - branch_depths + 1)
    depths = expand_ranges(branch_depths, lengths - branch_depths + 1)
    lcp_table = SparseTable(lcp[1:size])
    starts = lcp_table.reach_left(rows, depths)
    stops = lcp_table.reach_right(rows, depths) + 1
    min_ids = SparseTable(ids).minimum(starts, stops)

    # Every member after a node's first saves the tokens it shares with its predecessor, and starts a new child if the
    # two diverge directly below the node.
    successor_starts = starts + (lcp[starts] < depths)
    cumulative_saved = lengths_to_offsets(
        count_prefix_tokens(np.arange(size), lcp[:size])
    )
    branch_rows = np.flatnonzero(lcp[:size] < lengths)
    branch_keys = np.append(
        np.sort(lcp[branch_rows] * size + branch_rows), np.iinfo(np.int64).max
    )
    branch_starts, branch_stops = (
        np.searchsorted(branch_keys, depths * size + bound)
        for bound in (successor_starts, stops)
    )
    cumulative_leaves = lengths_to_offsets(lcp[1:] < lengths)
    ending_counts = np.where(
        lengths[starts] == depths,
        np.minimum(branch_keys[branch_starts] - depths * size, stops) - starts,
        0,
    )

    merge_keys = np.full(len(rows), None, object)
    for path, crosses_boundary in (
        (paths[0], successor_starts == 0),
        (paths[-1], (stops == size) & (lcp[size] >= depths)),
    ):
        merge_keys[crosses_boundary] = _prefix_hashes(path.as_py())[
            depths[crosses_boundary]
        ]

    new_nodes = np.flatnonzero(starts == rows)
    has_parent = depths[new_nodes] > 0
    stat_columns = {
        "conv_id": min_ids,
        "depth": depths,
        "n_convs": stops - starts,
        "n_children": branch_stops
        - branch_starts
        + ((successor_starts > starts) & (lengths[starts] > depths)),
        "n_leaves": cumulative_leaves[stops] - cumulative_leaves[starts],
        "saved_tokens": cumulative_saved[stops]
        - cumulative_saved[successor_starts]
        - (stops - successor_starts) * count_prefix_tokens(rows, depths - 1),
        "n_tokens": count_prefix_tokens(rows, depths)
        - count_prefix_tokens(rows, depths - 1),
        "first_rank": starts + neighbours["first_rank"][0].as_py(),
    }
    reference_columns = {
        "parent_conv_id": pa.array(min_ids[new_nodes - 1], mask=~has_parent),
        "ends": pa.ListArray.from_arrays(
            lengths_to_offsets(ending_counts[new_nodes]),
            ids[expand_ranges(starts[new_nodes], ending_counts[new_nodes])],
        ),
        "seam": pa.array(merge_keys[new_nodes], pa.binary()),
        "parent_seam": pa.array(
            np.where(has_parent, merge_keys[new_nodes - 1], None), pa.binary()
        ),
    }
    return pa.table(
        {name: values[new_nodes] for name, values in stat_columns.items()}
        | reference_columns
    )


def _common_prefix_lengths(paths: pa.Array) -> np.ndarray:
    """Return the number of leading turns each path shares with the next one, or -1 if either is null."""
    data, offsets = flatten_bytes(as_bytes(paths))
    turns = data.view(_TURN_HASH_DTYPE)
    offsets = offsets // _TURN_HASH_DTYPE.itemsize
    min_lengths = np.minimum(np.diff(offsets)[:-1], np.diff(offsets)[1:])
    is_mismatch = (
        turns[expand_ranges(offsets[:-2], min_lengths)]
        != turns[expand_ranges(offsets[1:-1], min_lengths)]
    )
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    pair_offsets = lengths_to_offsets(min_lengths)[:-1]
    lcp = np.minimum(
        mismatches[np.searchsorted(mismatches, pair_offsets)] - pair_offsets,
        min_lengths,
    )
    is_valid = paths.is_valid().to_numpy(zero_copy_only=False)
    return np.where(is_valid[:-1] & is_valid[1:], lcp, -1)


def _prefix_hashes(path: bytes) -> np.ndarray:
    """Return a hash of each prefix of a path, starting with the empty prefix."""
    hashes = [b""]
    for start in range(0, len(path), _TURN_HASH_DTYPE.itemsize):
        hashes.append(
            hashlib.blake2b(
                hashes[-1] + path[start : start + _TURN_HASH_DTYPE.itemsize],
                digest_size=16,
            ).digest()
        )
    return np.array(hashes, object)
