"""Near-duplicate document clustering using BagMinHash LSH bands and exact overlap of shingle multisets (bags).

1. Documents with identical shingle bags collapse into a single graph node, regardless of their count.
2. Each LSH bucket with multiple bags selects its most central bag as the leader. Buckets that share a leader are
   merged into one candidate group.
3. Each group is split into blocks of bounded size. Bags are compared exactly within each block and against the
   leader, producing a spanning forest instead of all pairs. Nearly all groups fit in one block and are done here.
4. Larger groups may still have edges between blocks. Bags that share too few shingles with other clusters are
   pruned by an overlap bound, and the rest are compared in tiles (pairs of blocks). No candidate match is lost.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import Lookup, SparseLookup, pack_docs, text_hash
from wickline.llm.shingle_bags import (
    SHINGLES_TYPE,
    SKETCH_TYPE,
    SimilarityConfig,
    find_spanning_edges,
)
from wickline.llm.texts import make_text_udf
from wickline.operators.components import connected_components
from wickline.session import materialize

BAGS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 1 << 20
# Prevents floating-point rounding from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-6


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bags: int = BAGS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents that are near-duplicates of each other, directly or transitively.

    ASCII case and punctuation are ignored. A text shorter than one shingle is treated as a single shingle, and a
    text with no words only matches identical texts.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in the cluster, null only if all ids
    are null), ``class_size`` and ``is_representative``. The representative is the document with the smallest id,
    with ties broken by the smallest text hash. Exact duplicates of that row are also marked as representative.
    """
    return _assign_duplicate_classes(docs, config, block_bags).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bags: int = BAGS_PER_BLOCK,
) -> DataFrame:
    """Return exactly one representative per ``find_near_duplicates`` cluster, with all of its columns."""
    duplicate_keys = (
        _assign_duplicate_classes(docs, config, block_bags)
        .filter("class_size > 1")
        .groupBy("row", "is_representative")
        .count()
        .filter(~F.col("is_representative") | (F.col("count") > 1))
    )
    packed_docs = pack_docs(docs, row=_row())
    duplicate_lookup = SparseLookup(duplicate_keys, ["row"])
    deduplicated = duplicate_lookup.join(packed_docs, "row", "left_anti").select("doc")
    repeated_representatives = SparseLookup(
        duplicate_lookup.table.filter("is_representative"), ["row"]
    )
    if repeated_representatives.entries:
        deduplicated = deduplicated.union(
            repeated_representatives.join(packed_docs, "row")
            .dropDuplicates(["row"])
            .select("doc")
        )
    return deduplicated.select("doc.*")


def _row() -> Column:
    return text_hash("doc_id").alias("row")


def _assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig, block_bags: int
) -> DataFrame:
    sketch = make_text_udf(config.sketches, SKETCH_TYPE)("text").alias("sketch")
    sketches = materialize(
        docs.select("doc_id", _row(), sketch).select("doc_id", "row", "sketch.*")
    )
    candidates = _candidates(sketches)
    components = _CandidateVerifier(docs, candidates, config, block_bags).components(
        _group_candidates(candidates)
    )
    labelled = _with_component_labels(sketches, components, "row")

    representative = F.min(
        F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "row")
    ).alias("first")
    clusters = (
        labelled.groupBy("label")
        .agg(representative, F.count("*").alias("class_size"))
        .filter("class_size > 1")
    )
    return (
        Lookup(clusters, ["label"])
        .join(labelled, "row", "left")
        .select(
            "row",
            "doc_id",
            F.coalesce("first.doc_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias(
                "is_representative"
            ),
        )
    )


def _candidates(sketches: DataFrame) -> DataFrame:
    """Return the bags that share an LSH bucket with another bag.

    Each has its shared ``buckets``, their total row count as ``centrality``, and the key of one ``row`` with that bag.
    """
    banded = sketches.select("bag", "size", "row", F.explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("rows"), _has_multiple_values("bag")
    )
    members = SparseLookup(buckets.filter("is_mixed"), ["bucket"]).join(banded, "row")
    shared_buckets = F.collect_set(F.struct("bucket", "rows"))
    centrality = F.aggregate(
        shared_buckets["rows"],
        F.lit(0).cast("long"),
        lambda acc, row_count: acc + row_count,
    )
    return materialize(
        members.groupBy("bag", "size").agg(
            F.min("row").alias("row"),
            shared_buckets["bucket"].alias("buckets"),
            centrality.alias("centrality"),
        )
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and bucket ``leader``, so candidates that share a bucket also share a group."""
    members = candidates.select(
        "bag", "size", "centrality", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "bag"))["bag"].alias("leader")
    )
    return materialize(
        Lookup(leaders, ["bucket"])
        .join(members, "bag")
        .select("leader", "bag", "size")
        .distinct()
    )


def _with_component_labels(
    df: DataFrame, components: Lookup, spread_by: str
) -> DataFrame:
    """Add each bag's connected component as ``label``. A bag with no edges is its own component."""
    joined = components.join(df, spread_by, "left")
    return joined.select(*df.columns, F.coalesce("component", "bag").alias("label"))


def _has_multiple_values(column: str) -> Column:
    return (F.min(column) != F.max(column)).alias("is_mixed")


class _CandidateVerifier:
    """Verifies candidate groups by exact comparison. Only candidate texts are re-shingled and shuffled."""

    def __init__(
        self,
        docs: DataFrame,
        candidates: DataFrame,
        config: SimilarityConfig,
        block_bags: int,
    ):
        self._threshold = config.threshold
        self._block_share = F.col("size") / SHINGLES_PER_BLOCK + 1 / block_bags
        texts = SparseLookup(candidates.select("row", "bag"), ["row"]).join(
            docs.select(_row(), "text"), "row"
        )
        shingles = make_text_udf(config.shingle_sets, SHINGLES_TYPE)("text").alias(
            "shingles"
        )
        self._shingles = Lookup(
            texts.dropDuplicates(["bag"]).select("bag", shingles),
            ["bag"],
            F.size("shingles"),
        )

    def components(self, groups: DataFrame) -> Lookup:
        """Return the connected ``component`` of each bag that matches at least one other bag."""
        block_counts = groups.groupBy("leader").agg(self._blocks(F.lit(True), "blocks"))
        large_groups = Lookup(block_counts.filter("blocks > 1"), ["leader"])
        num_blocks = F.coalesce("blocks", F.lit(1))
        own_block = F.array(F.pmod("bag", num_blocks))
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        tiles = F.when(F.col("bag") == F.col("leader"), all_blocks).otherwise(own_block)
        edges = self._links(
            large_groups.join(groups, "bag", "left").withColumn("label", F.col("bag")),
            tiles,
        )
        initial_components = Lookup(
            connected_components(edges).toDF("bag", "component"), ["bag"]
        )
        if not large_groups.entries:
            return initial_components
        members = materialize(
            _with_component_labels(
                large_groups.join(groups, "bag"), initial_components, "leader"
            )
        )
        edges = self._links_between_blocks(self._contenders(members))
        return Lookup(
            connected_components(
                initial_components.table.toDF("a", "b").union(edges)
            ).toDF("bag", "component"),
            ["bag"],
        )

    def _contenders(self, members: DataFrame) -> DataFrame:
        """Return the members that could still match another cluster. ``is_main`` marks each group's largest cluster.

        A bag's ``reach`` is the number of its shingles that also occur in another cluster. This is an upper bound on
        its overlap with any bag from another cluster.
        """
        threshold = self._threshold
        bags = self._shingles.join(members.select("bag", "label").distinct(), "label")
        shingles = bags.select("bag", "label", F.explode("shingles").alias("shingle"))
        shared_shingles = Lookup(
            shingles.groupBy("shingle")
            .agg(_has_multiple_values("label"))
            .filter("is_mixed"),
            ["shingle"],
        )
        overlap_bounds = (
            shared_shingles.join(shingles, "bag")
            .groupBy("bag")
            .agg((F.count("*") + _TOLERANCE).alias("reach"))
        )
        members = (
            Lookup(overlap_bounds, ["bag"])
            .join(members, "leader")
            .filter(F.col("reach") >= threshold * F.col("size"))
        )

        clusters = members.groupBy("leader", "label").agg(
            F.count("*").alias("bags"), F.min("size").alias("least_size")
        )
        group_stats = clusters.groupBy("leader").agg(
            F.max_by("label", "bags").alias("main"),
            F.min("least_size").alias("least_size"),
        )
        min_overlap = (
            threshold / (1 + threshold) * (F.col("size") + F.col("least_size"))
        )
        members = (
            Lookup(group_stats, ["leader"])
            .join(members, "bag")
            .filter(F.col("reach") >= min_overlap)
        )
        return members.withColumn("is_main", F.col("label") == F.col("main"))

    def _links_between_blocks(self, members: DataFrame) -> DataFrame:
        """Find cross-block edges by comparing each block outside a group's main cluster with every block.

        The main cluster is already connected, so its blocks are not compared with each other.
        """
        is_main = F.col("is_main")
        num_other_blocks = F.col("others")
        num_main_blocks = F.col("mains")
        block_counts = members.groupBy("leader").agg(
            self._blocks(~is_main, "others"),
            self._blocks(is_main, "mains"),
            _has_multiple_values("label"),
        )
        block = F.when(
            is_main, num_other_blocks + F.pmod("bag", num_main_blocks)
        ).otherwise(F.pmod("bag", num_other_blocks))
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(is_main, num_other_blocks).otherwise(
                num_other_blocks + num_main_blocks
            )
            - 1,
        )
        tiles = F.transform(
            paired_blocks,
            lambda other: F.least(block, other) * (num_other_blocks + num_main_blocks)
            + F.greatest(block, other),
        )
        return self._links(
            Lookup(block_counts.filter("is_mixed"), ["leader"]).join(members, "bag"),
            tiles,
        )

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Shuffle each member's shingles to its ``tiles`` in the group and return the spanning edges of each tile."""
        threshold = self._threshold

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            return find_spanning_edges(tile, threshold)

        assignments = members.select(
            "bag", "label", "leader", F.explode(tiles).alias("number")
        )
        assignments = assignments.select(
            "bag", "label", F.xxhash64("leader", "number").alias("tile")
        )
        return (
            self._shingles.join(assignments, "tile")
            .groupBy("tile")
            .applyInArrow(find_tile_edges, "a long, b long")
        )

    def _blocks(self, condition: Column, name: str) -> Column:
        """Return an aggregate for the number of blocks needed to hold the members that match ``condition``."""
        return F.ceil(F.sum(F.when(condition, self._block_share).otherwise(0))).alias(
            name
        )
