"""Exact substring deduplication: remove long spans that occur in an earlier document, using run-length indexes.

A corpus does not fit in one index, and streaming every document through every index would be quadratic. Documents are
therefore partitioned into blocks and split into passages (see :mod:`wickline.llm.passages`), which are shuffled into
buckets by anchor:

1. Each block counts its anchors. Buckets return those that occur more than once; no other passage can have a match.
2. Each block deduplicates these candidate passages and sends them to the buckets. Buckets index them, stream their
   matching statistics, and return the windows that also occur in an earlier document.
3. Each block removes those windows.

Hashes are used only for routing passages. All matches compare the actual bytes, so the result is exact.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm.arrays import (
    bounded_slices,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
)
from wickline.llm.frames import get_shuffle_partitions
from wickline.llm.passages import Passages
from wickline.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from wickline.llm.texts import as_bytes, split_bytes, flatten_bytes

MIN_SPAN_BYTES = 50
BLOCK_BYTES = 4 << 20
# A bucket's passages are indexed in shards of about this size so that each fits in the CPU cache.
SHARD_BYTES = 1 << 18

RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

_COUNTS_SCHEMA = "bucket int, block int, fingerprints array<int>, variants array<smallint>, counts array<int>"
_SHARED_FINGERPRINTS_SCHEMA = (
    "block int, bucket int, fingerprints array<int>, is_hot array<boolean>"
)
_CANDIDATES_SCHEMA = (
    "bucket int, block int, fingerprints array<int>, starts array<bigint>, counts array<int>, owners array<bigint>, "
    "texts binary"
)
_MATCHES_SCHEMA = "block int, starts array<bigint>, counts array<int>"
_CODEC = "zstd"
# Distinct passages per anchor are counted using 16-bit hashes, which is nearly exact up to this cardinality.
_MAX_VARIANTS = 1 << 14


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_SPAN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring of ``text`` that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed`` spans (end-exclusive), and the ``kept`` bytes. Texts are
    UTF-8, and a span boundary may split a character unless ``whole_characters`` extends the span to cover it.
    Substrings are matched against the original input and never cross document boundaries. Repeats within a document,
    or among documents with the same id, are kept. Documents with a null id are left intact and never cause removals.

    Each task holds about ``block_bytes`` of text at a time; only rows with identical id and text cannot be split
    across blocks. A substring is shuffled once per block, however often it occurs. To limit skew, an anchor with more
    than ``hot_count`` distinct passages (by default, half the capacity of an index) has its windows distributed
    individually across all buckets.
    """
    if not 0 < min_bytes <= SHARD_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {SHARD_BYTES}")
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(math.ceil(total_bytes / block_bytes), get_shuffle_partitions(docs))
    max_passages = MAX_SYMBOLS // (4 * min_bytes)
    search = _RepeatedSpanSearch(
        min_bytes,
        num_blocks,
        min(hot_count or max_passages, max_passages, _MAX_VARIANTS),
        whole_characters,
    )

    def shuffle_by(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(get_shuffle_partitions(docs), key).groupBy(key)

    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    aliases = {
        name: f"own_{i}"
        for i, name in enumerate(docs.columns)
        if name.lower() not in result_schema.names
    }
    aliases |= {
        name: name.lower() for name in aliases if name.lower() in ("doc_id", "text")
    }
    block_id = F.pmod(F.xxhash64("doc_id", "text"), num_blocks).cast("int")
    input_df = (
        docs.drop(*result_schema.names)
        .toDF(*aliases.values())
        .withColumn("block", block_id)
    )
    # Spark reuses one shuffle of the texts for all stages, unless the last stage has extra columns to pass through.
    text_blocks = shuffle_by(input_df.select("doc_id", "text", "block"), "block")

    counts_df = text_blocks.applyInArrow(
        lambda docs: search.count_anchors(docs), _COUNTS_SCHEMA
    )
    shared_df = shuffle_by(counts_df, "bucket").applyInArrow(
        lambda counts: search.shared_anchors(counts), _SHARED_FINGERPRINTS_SCHEMA
    )
    with_anchors = text_blocks.cogroup(shuffle_by(shared_df, "block"))
    candidates_df = with_anchors.applyInArrow(
        lambda docs, anchors: search.offer_passages(docs, anchors), _CANDIDATES_SCHEMA
    )
    matches_df = shuffle_by(candidates_df, "bucket").applyInArrow(
        lambda candidates: search.match_passages(candidates), _MATCHES_SCHEMA
    )
    with_matches = shuffle_by(input_df, "block").cogroup(
        shuffle_by(shared_df.unionByName(matches_df, allowMissingColumns=True), "block")
    )
    deduped_df = with_matches.applyInArrow(
        lambda docs, matches: search.cut_out(docs, matches),
        StructType([*input_df.schema, *result_schema]),
    )
    return deduped_df.select(*aliases.values(), *result_schema.names).toDF(
        *aliases, *result_schema.names
    )


def strip_repeated_spans(docs: DataFrame, min_bytes: int = MIN_SPAN_BYTES) -> DataFrame:
    """Replace each ``text`` with the bytes kept by :func:`remove_repeated_spans`, preserving the input columns.

    A character is removed if any of its bytes is, so fragments of two characters cannot merge into a third. A null
    text stays null, and a fully duplicated text becomes empty.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"own_{i}"
        for i, name in enumerate(map(str.lower, docs.columns))
    ]
    deduped_df = remove_repeated_spans(
        docs.toDF(*aliases), min_bytes, whole_characters=True
    )
    text = F.when(F.isnotnull("text"), F.col("kept").cast("string"))
    return deduped_df.withColumn("text", text).select(aliases).toDF(*docs.columns)


class _DuplicatePassages(NamedTuple):
    """Duplicate passages within a block. ``sources`` holds the start offset of each one's first occurrence."""

    passages: Passages
    sources: np.ndarray


class _DocumentBlock:
    """Some documents end to end, by id. Every step finds them in this order, so a position names a window."""

    def __init__(self, docs: pa.Table, width: int):
        self.docs = docs.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        self.number = docs["block"][0].as_py()
        self.width = width
        self.data, self.offsets = flatten_bytes(as_bytes(self.docs["text"].chunk(0)))
        self._ids = self.docs["doc_id"].drop_null().cast(pa.int64()).to_numpy()

    def passages(self) -> Passages:
        """Return the passages of the documents with a non-null id, which sort first."""
        offsets = self.offsets[: len(self._ids) + 1]
        return Passages.cut(self.data[: offsets[-1]], offsets, self.width)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte offset."""
        return self._ids[np.searchsorted(self.offsets, starts, "right") - 1]

    def by_character(self, mask: np.ndarray) -> np.ndarray:
        """Expand a byte mask to cover whole UTF-8 characters."""
        is_char_start = (self.data & 0b1100_0000) != 0b1000_0000
        is_char_start[self.offsets[self.offsets < len(is_char_start)]] = True
        starts, lengths = find_runs(is_char_start)
        return np.repeat(np.logical_or.reduceat(mask, starts), lengths)

    def distinct(self, passages: Passages) -> tuple[Passages, _DuplicatePassages]:
        """Deduplicate passages by text, returning the first occurrences and the duplicates."""
        codes = _factorize(passages.texts(self.data, self.width))
        is_first = _is_first_occurrence(codes)
        unique = passages.take(is_first)
        return unique, _DuplicatePassages(
            passages.take(~is_first), unique.starts[codes[~is_first]]
        )


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """Executor-side stages, each run on one block or bucket. A shuffle row packs arrays for one source and target."""

    width: int
    buckets: int
    hot_count: int
    whole_characters: bool

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, self.width)
        passages = block.passages()
        variants = passages.hashes(block.data, self.width).astype(np.int16)
        anchors = self._addressed(passages).anchors
        codes = _factorize(
            _factorize(anchors).astype(np.int64) << 16 | variants.view(np.uint16)
        )
        first_idx = np.flatnonzero(_is_first_occurrence(codes))
        first_idx = first_idx[_argsort_by_bucket(anchors[first_idx])]
        counts = np.bincount(codes)[codes[first_idx]].astype(np.int32)
        payload = {
            "fingerprints": anchors[first_idx].astype(np.int32),
            "variants": variants[first_idx],
            "counts": counts,
        }
        return _build_shuffle_rows(
            {"bucket": anchors[first_idx] >> 32}, {"block": block.number}, payload
        )

    def shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        fingerprints = _flatten_column(anchor_counts, "fingerprints")
        codes = _factorize(fingerprints).astype(np.int64)
        is_shared = (
            np.bincount(codes, _flatten_column(anchor_counts, "counts"))[codes] > 1
        )
        codes = codes[is_shared]
        variants = _flatten_column(anchor_counts, "variants")[is_shared].view(np.uint16)
        is_hot = (
            np.bincount(np.unique(codes << 16 | variants) >> 16)[codes] > self.hot_count
        )
        targets = {"block": _repeat_per_fingerprint(anchor_counts, "block")[is_shared]}
        source = {"bucket": anchor_counts["bucket"][0].as_py()}
        return _build_shuffle_rows(
            targets, source, {"fingerprints": fingerprints[is_shared], "is_hot": is_hot}
        )

    def offer_passages(self, docs: pa.Table, shared: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, self.width)
        passages = self._candidates(block, shared)[0]
        passages = passages.take(_argsort_by_bucket(passages.anchors))
        payload = {
            "fingerprints": passages.anchors.astype(np.int32),
            "starts": passages.starts,
            "counts": passages.counts.astype(np.int32),
            "owners": block.owners(passages.starts),
        }
        candidates = _build_shuffle_rows(
            {"bucket": passages.anchors >> 32}, {"block": block.number}, payload
        )
        data, offsets = flatten_bytes(passages.texts(block.data, self.width))
        texts = split_bytes(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(candidates["starts"]).to_numpy()
                )
            ],
        )
        compressed = [
            pa.compress(text, _CODEC, asbytes=True) for text in texts.to_pylist()
        ]
        return candidates.append_column("texts", pa.array(compressed, pa.binary()))

    def match_passages(self, candidates: pa.Table) -> pa.Table:
        counts = _flatten_column(candidates, "counts")
        doc_ids = _flatten_column(candidates, "owners")
        offsets = lengths_to_offsets(counts + self.width - 1)
        sizes = np.diff(
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(candidates["counts"]).to_numpy()
                )
            ]
        ).tolist()
        data = b"".join(
            pa.decompress(text, size, _CODEC)
            for text, size in zip(candidates["texts"].to_pylist(), sizes)
        )
        min_doc_ids = self._least_owners(
            split_bytes(data, offsets),
            doc_ids,
            _flatten_column(candidates, "fingerprints"),
        )

        window_offsets = lengths_to_offsets(counts)
        passage_idx, starts, ends = _find_true_runs(
            min_doc_ids < np.repeat(doc_ids, counts), window_offsets
        )
        payload = {
            "starts": _flatten_column(candidates, "starts")[passage_idx] + starts,
            "counts": (ends - starts).astype(np.int32),
        }
        return _build_shuffle_rows(
            {"block": _repeat_per_fingerprint(candidates, "block")[passage_idx]},
            {},
            payload,
        )

    def cut_out(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, self.width)
        is_removed = np.zeros(len(block.data), bool)
        is_removed[
            expand_ranges(
                _flatten_column(matches, "starts"), _flatten_column(matches, "counts")
            )
        ] = True
        for duplicates, sources in reversed(self._candidates(block, matches)[1]):
            is_later = np.repeat(
                block.owners(duplicates.starts) > block.owners(sources),
                duplicates.counts,
            )
            is_removed[duplicates.windows()] = (
                is_later | is_removed[expand_ranges(sources, duplicates.counts)]
            )
        # Only the first byte of each repeated window is marked so far; extend the mask to the full window width.
        covered = 1
        while step := min(covered, self.width - covered):
            is_removed[step:] |= is_removed[:-step]
            covered += step
        if self.whole_characters:
            is_removed = block.by_character(is_removed)

        doc_idx, starts, ends = _find_true_runs(is_removed, block.offsets)
        span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
        removed_before = lengths_to_offsets(ends - starts)[span_offsets]
        spans = pc.make_struct(starts, ends, field_names=["start", "end"])
        result_columns = {
            "n_bytes": np.diff(block.offsets),
            "n_removed": np.diff(removed_before),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": split_bytes(
                block.data[~is_removed], block.offsets - removed_before
            ).cast(pa.binary()),
        }
        return pa.table(
            dict(zip(block.docs.column_names, block.docs.columns)) | result_columns
        )

    def _addressed(self, passages: Passages) -> Passages:
        """Replace the high 32 bits of each anchor with its bucket id. The low 32 bits are its fingerprint."""
        high, low = np.divmod(passages.anchors, np.uint64(1 << 32))
        return passages._replace(
            anchors=((high.astype(np.int64) % self.buckets) << 32)
            | low.astype(np.int64)
        )

    def _candidates(
        self, block: _DocumentBlock, shared: pa.Table
    ) -> tuple[Passages, list[_DuplicatePassages]]:
        """Return the passages a block sends for indexing, and the local duplicates that reuse their match results."""
        passages = self._addressed(block.passages())
        anchors = _repeat_per_fingerprint(shared, "bucket").astype(
            np.int64
        ) << 32 | _flatten_column(shared, "fingerprints").view(np.uint32)
        is_shared = pc.is_in(passages.anchors, pa.array(anchors)).to_numpy(
            zero_copy_only=False
        )
        passages, duplicates = block.distinct(passages.take(is_shared))
        is_hot = np.isin(passages.anchors, anchors[_flatten_column(shared, "is_hot")])
        windows, duplicate_windows = block.distinct(
            self._addressed(passages.take(is_hot).singly(block.data, self.width))
        )
        return Passages.joined(passages.take(~is_hot), windows), [
            duplicates,
            duplicate_windows,
        ]

    def _least_owners(
        self, texts: pa.LargeBinaryArray, doc_ids: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """For each window, return the smallest doc id of any passage containing it. Duplicates are indexed once."""
        anchor_order = np.lexsort((doc_ids, anchors))
        encoded = texts.take(anchor_order).dictionary_encode()
        codes = encoded.indices.to_numpy()
        first_idx = anchor_order[_is_first_occurrence(codes)]
        sizes = np.diff(flatten_bytes(encoded.dictionary)[1])
        group_offsets = np.append(
            np.flatnonzero(run_start_mask(anchors[first_idx])), len(first_idx)
        )
        min_doc_ids = []
        for group_slice in bounded_slices(
            lengths_to_offsets(sizes + 1)[group_offsets], SHARD_BYTES
        ):
            shard = slice(
                group_offsets[group_slice.start], group_offsets[group_slice.stop]
            )
            min_doc_ids.append(
                RunLengthIndex(encoded.dictionary[shard]).least_owners(
                    doc_ids[first_idx[shard]], self.width
                )
            )
        counts = sizes - self.width + 1
        text_codes = np.empty_like(codes)
        text_codes[anchor_order] = codes
        return np.concatenate(min_doc_ids)[
            expand_ranges(lengths_to_offsets(counts)[text_codes], counts[text_codes])
        ]


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and relative start and end of each maximal true run, splitting at ``offsets``."""
    is_run_start = run_start_mask(mask)
    is_run_start[offsets[offsets < len(mask)]] = True
    starts, lengths = find_runs(is_run_start)
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    return (
        segment_idx,
        starts - offsets[segment_idx],
        starts + lengths - offsets[segment_idx],
    )


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return run_start_mask(np.maximum.accumulate(codes))


def _argsort_by_bucket(anchors: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort anchors by bucket id (the high 32 bits)."""
    return np.sort(anchors >> 32 << 32 | np.arange(len(anchors))) & 0xFFFF_FFFF


def _build_shuffle_rows(
    targets: dict[str, np.ndarray],
    source: dict[str, int],
    payload: dict[str, np.ndarray],
) -> pa.Table:
    """Build one row per run of equal target ids, with the source id and that run's slice of each payload array."""
    ((target_col, target_ids),) = targets.items()
    starts, lengths = find_runs(run_start_mask(target_ids))
    key_cols = {target_col: target_ids[starts]} | {
        column: np.full(len(starts), source_id) for column, source_id in source.items()
    }
    list_cols = {
        column: pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
        for column, values in payload.items()
    }
    return pa.table(
        {column: values.astype(np.int32) for column, values in key_cols.items()}
        | list_cols
    )


def _repeat_per_fingerprint(table: pa.Table, column: str) -> np.ndarray:
    """Repeat each row's value of ``column`` once per fingerprint in that row."""
    return table[column].take(pc.list_parent_indices(table["fingerprints"])).to_numpy()


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()
