"""Benchmark decontamination: find verbatim benchmark passages in training documents using suffix arrays."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.llm.arrays import (
    bounded_slices,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    find_runs,
)
from wickline.llm.files import open_file
from wickline.llm.frames import pack_docs, with_struct_fields
from wickline.llm.suffix_array import SuffixArray
from wickline.llm.texts import Words, as_bytes, flatten_bytes, make_text_udf
from wickline.session import materialize

WINDOW = 10
SHARD_BYTES = 4 << 20
BROADCAST_BYTES = 32 << 20

_BLOCK_SCHEMA = pa.schema(
    {
        "item_ids": pa.list_(pa.string()),
        "ids": pa.list_(pa.int32()),
        "vocabulary": pa.list_(pa.binary()),
        "counts": pa.list_(pa.int64()),
    }
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH_TYPE = pa.struct(
    [
        ("item_id", pa.string()),
        *((name, pa.int64()) for name in ("item_start", "start", "length")),
    ]
)
_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("hit_spans", pa.list_(_SPAN_TYPE)),
        ("matches", pa.list_(_MATCH_TYPE)),
    ]
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find where documents contain ``window`` or more consecutive words of a benchmark item, or all of a shorter item.

    Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every
    suffix of every item (``item_id``, ``text``). Documents are not shuffled. Matching ignores ASCII case and
    punctuation. Items without words match nothing; items with a null id are matched like any other.

    Adds ``n_words``, ``hit_spans`` (the spans of matched words), ``n_hit`` (their total length), and ``matches``:
    the longest match for each item found, with ties going to the earliest, as ``item_id``, ``item_start``,
    ``start`` and ``length``. Positions are zero-based word offsets, and ends are exclusive.
    """
    kernel = partial(
        _search_shard,
        item_blocks=_make_item_block_loader(benchmark, broadcast_bytes),
        window=window,
    )
    return with_struct_fields(
        docs, make_text_udf(kernel, _RESULT_TYPE, shard_bytes)("text")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop documents in which ``find_benchmark_matches`` finds a match, and return the rest unchanged."""
    annotated_df = find_benchmark_matches(
        pack_docs(docs, text=F.col("text")), benchmark, window
    )
    return annotated_df.where("n_hit = 0").select("doc.*")


def _make_item_block_loader(
    benchmark: DataFrame, broadcast_bytes: int
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Tokenize the benchmark items once and return a loader that tasks call to read them as single-row blocks.

    The blocks are shipped with the job if they are small enough, and are otherwise streamed from shared storage.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        "text != ''"
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    blocks = items.mapInArrow(_encode_items, from_arrow_schema(_BLOCK_SCHEMA))
    if total_bytes <= broadcast_bytes:
        return partial(
            iter, [block.take([0]) for block in blocks.toArrow().to_batches(1)]
        )
    return partial(
        _read_blocks, [unquote(file) for file in materialize(blocks).inputFiles()]
    )


def _encode_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_bytes(batch["text"])
        for row_slice in bounded_slices(flatten_bytes(texts)[1], SHARD_BYTES):
            words = Words.alphanumeric(texts[row_slice])
            columns = (
                batch["item_id"][row_slice],
                words.ids,
                words.vocabulary,
                words.counts,
            )
            yield pa.record_batch(
                [
                    pa.ListArray.from_arrays([0, len(column)], column)
                    for column in columns
                ],
                schema=_BLOCK_SCHEMA,
            )


def _read_blocks(locations: list[str]) -> Iterator[pa.RecordBatch]:
    for location in locations:
        with open_file(location) as file:
            yield from pq.ParquetFile(file).iter_batches(1, use_threads=False)


def _search_shard(
    texts: pa.Array, item_blocks: Callable[[], Iterable[pa.RecordBatch]], window: int
) -> list[tuple]:
    words = Words.alphanumeric(texts)
    suffix_array = SuffixArray(words)
    match_ends = np.zeros(len(suffix_array.order), np.int64)
    matches = [[] for _ in range(len(texts))]
    for block in item_blocks():
        item_ids, ids, vocabulary, counts = (
            column.flatten() for column in block.columns
        )
        items = Words(ids.to_numpy(), as_bytes(vocabulary), counts.to_numpy())
        for item, positions, lengths, item_starts in _iter_item_matches(
            suffix_array, _find_match_ranges(suffix_array, words, items, window)
        ):
            match_ends[positions] = np.maximum(
                match_ends[positions], positions + lengths
            )
            doc_indices = np.searchsorted(suffix_array.starts, positions, "right") - 1
            order = np.lexsort((positions, -lengths, doc_indices))
            item_id = item_ids[item].as_py()
            for index in order[run_start_mask(doc_indices[order])]:
                start = positions[index] - suffix_array.starts[doc_indices[index]]
                matches[doc_indices[index]].append(
                    (item_id, item_starts[index], start, lengths[index])
                )
    return [
        (
            count,
            sum(end - start for start, end in spans),
            spans,
            sorted(set(doc_matches), key=_match_sort_key),
        )
        for count, spans, doc_matches in zip(
            words.counts.tolist(), _merge_hit_spans(suffix_array, match_ends), matches
        )
    ]


def _find_match_ranges(
    suffix_array: SuffixArray, words: Words, items: Words, window: int
) -> np.ndarray:
    """Return a row of (item, start slot, end slot, length, start in the item) for each match that is long enough.

    Slots are suffix array indices. Rows are sorted by item and length. Identical passages within an item have the
    same slots and are deduplicated.
    """
    query = np.insert(
        items.ids_in(words.vocabulary), lengths_to_offsets(items.counts)[1:], -1
    )
    item_indices = lengths_to_parent_indices(items.counts + 1)
    item_starts = lengths_to_offsets(items.counts + 1)
    range_chunks = []
    for suffixes, lengths, low, high in suffix_array.search(
        query, np.clip(items.counts, 1, window)[item_indices]
    ):
        item = item_indices[suffixes]
        rows = np.column_stack((item, low, high, lengths, suffixes - item_starts[item]))
        range_chunks.append(rows[np.unique(rows[:, :4], axis=0, return_index=True)[1]])
    ranges = np.concatenate(range_chunks)
    return ranges[np.lexsort((ranges[:, 3], ranges[:, 0]))]


def _iter_item_matches(
    suffix_array: SuffixArray, ranges: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each item with its matched positions, and the length and start in the item of the longest match at each."""
    longest_match = np.zeros(len(suffix_array.order), np.int64)
    for run_start, run_length in zip(*find_runs(run_start_mask(ranges[:, 0]))):
        item, low, high, length, item_start = ranges[
            run_start : run_start + run_length
        ].T
        # A longer match's slot range is nested within those of its prefixes, and overwrites them.
        for index, slots in enumerate(map(slice, low.tolist(), high.tolist())):
            longest_match[slots] = index
        slot_order = np.argsort(low)
        ends = np.maximum.accumulate(high[slot_order])
        starts = np.maximum(low[slot_order], np.append(0, ends[:-1]))
        slots = expand_ranges(starts, ends - starts)
        yield item[0], suffix_array.order[slots], length[
            longest_match[slots]
        ], item_start[longest_match[slots]]


def _merge_hit_spans(
    suffix_array: SuffixArray, match_ends: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal spans of matched words, given the end of the match starting at each position."""
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
    doc_indices = np.searchsorted(suffix_array.starts, span_bounds[:, 0], "right") - 1
    spans = [[] for _ in suffix_array.starts[1:]]
    for doc_index, span in zip(
        doc_indices.tolist(),
        (span_bounds - suffix_array.starts[doc_indices, None]).tolist(),
    ):
        spans[doc_index].append(tuple(span))
    return spans


def _match_sort_key(match: tuple) -> tuple:
    item_id, item_start, start, length = match
    return start, length, item_start, item_id is None, item_id
