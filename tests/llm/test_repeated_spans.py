"""Test run-length indexes, passages and repeated span removal against brute force. All texts are synthetic."""

import os
import random
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.llm.corpora import collect_ordered_by_id, documents, create_df, random_text
from wickline.llm.passages import Passages
from wickline.llm.queries import repeated_bytes
from wickline.llm.queries_sql import REPEATED_BYTES
from wickline.llm.repeated_spans import remove_repeated_spans, strip_repeated_spans
from wickline.llm.run_length_index import RunLengthIndex
from wickline.llm.texts import flatten_bytes

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"aaab\0\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=8,
)


def build_index(strings: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex(pa.array(strings, pa.large_binary()))


def brute_force_span_removal(docs: Sequence[tuple], width: int) -> list[tuple]:
    """Compute each document's ID, removed spans and remaining bytes by enumerating every window in a dictionary."""
    docs, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in docs
    ], {}
    for doc_id, text in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(text) - width + 1):
            min_id_by_window.setdefault(text[start : start + width], doc_id)
    results = []
    for doc_id, text in docs:
        window_starts = range(len(text) - width + 1) if doc_id is not None else ()
        repeated_starts = [
            start
            for start in window_starts
            if min_id_by_window[text[start : start + width]] < doc_id
        ]
        removed = {
            start + offset for start in repeated_starts for offset in range(width)
        }
        boundaries = [
            pos
            for pos in range(len(text) + 1)
            if (pos in removed) != (pos - 1 in removed)
        ]
        results.append(
            (
                doc_id,
                boundaries[::2],
                boundaries[1::2],
                bytes(byte for pos, byte in enumerate(text) if pos not in removed),
            )
        )
    return to_sorted_rows(results)


@settings(deadline=None)
@given(BYTE_STRING_LISTS)
def test_matching_statistics_equal_lcp_of_adjacent_suffixes(strings):
    actual = sorted(
        (row, strings[string_index][-matches.size :], length)
        for matches in build_index(strings).matching_statistics()
        for string_index, row, length in zip(
            matches.strings, matches.rows, matches.lengths
        )
    )
    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string))
    )
    expected = [
        (pair[1], len(os.path.commonprefix(pair)))
        for pair in pairwise([b"", *suffixes])
    ]
    assert [entry[1:] for entry in actual] == expected


@settings(deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 9), st.randoms())
def test_each_window_maps_to_minimum_owner_containing_it(strings, width, rng):
    owners = [rng.randrange(-3, 4) for _ in strings]
    expected = [
        min(
            owner
            for owner, other in zip(owners, strings)
            if string[start : start + width] in other
        )
        for string in strings
        for start in range(len(string) - width + 1)
    ]
    assert (
        build_index(strings).least_owners(np.array(owners), width).tolist() == expected
    )


def test_duplicates_add_no_runs_to_index():
    single_index, duplicated_index = (
        build_index([random_text(1, 200).encode()] * n_copies) for n_copies in (1, 300)
    )
    assert len(duplicated_index.samples) == len(single_index.samples)


@settings(deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 24))
def test_passages_cover_each_window_once_and_equal_windows_share_anchor(strings, width):
    data, offsets = flatten_bytes(pa.array(strings * 2, pa.large_binary()))
    passages = Passages.cut(data, offsets, width)
    assert passages.windows().tolist() == [
        pos
        for bounds in zip(offsets, offsets[1:] - width + 1)
        for pos in range(*bounds)
    ]
    for segmentation in (passages, passages.singly(data, width)):
        windows = [
            data[start : start + width].tobytes() for start in segmentation.windows()
        ]
        assert len(
            set(zip(windows, np.repeat(segmentation.anchors, segmentation.counts)))
        ) == len(set(windows))
    assert all(
        len(text) < 2 * width for text in passages.texts(data, width).to_pylist()
    )


def test_report_matches_sql(spark, corpus_dir):
    assert_matches_sql(repeated_bytes(spark, corpus_dir), corpus_dir, REPEATED_BYTES)


@pytest.mark.parametrize(("width", "hot_count"), [(50, None), (50, 3), (7, 5)])
def test_spans_match_brute_force_with_many_blocks_and_hot_anchors(
    spark, width, hot_count
):
    rng = random.Random(width)
    fragments = [random_text(seed, rng.randint(2, 25)) for seed in range(25)] + [
        "é" * 70,
        "ab" * 90,
        "漢字" * 9,
    ]
    docs = [
        (rng.randrange(-50, 200), " ".join(rng.choices(fragments, k=rng.randrange(5))))
        for _ in range(200)
    ]
    docs += [(doc_id, fragments[0] * 3) for doc_id in range(300, 400)] + [
        (None, fragments[1] * 3),
        (0, None),
        docs[0],
    ]
    docs += [(1000, random_text(99, 12_000)), (1001, "x" + random_text(99, 12_000))]
    result_df = remove_repeated_spans(
        create_df(spark, docs, "doc_id bigint, text string"), width, 20_000, hot_count
    )
    assert to_sorted_rows(
        result_df.select("doc_id", "removed.start", "removed.end", "kept")
    ) == brute_force_span_removal(docs, width)


def test_removes_only_spans_of_at_least_50_bytes_from_an_earlier_document(spark):
    passage = random_text(1)[:60]
    texts = [
        passage[:30],
        passage[30:],
        f"{passage}|{passage}",
        f"[{passage[:49]}]",
        f"<{passage[:50]}>",
        passage * 2,
    ]
    assert collect_ordered_by_id(
        remove_repeated_spans(documents(spark, texts)), "kept"
    ) == [*map(str.encode, texts[:4]), b"<>", b""]


def test_extra_columns_pass_through_unless_named_like_an_output_column(spark):
    extra_columns = {
        "block": F.lit("b"),
        "own_0": F.lit([1]),
        "a.b": F.lit(2.5),
        "KEPT": F.lit(True),
    }
    result_df = remove_repeated_spans(
        documents(spark, [random_text(1)] * 2).withColumns(extra_columns)
    )
    assert (
        result_df.columns
        == "doc_id text source block own_0 a.b n_bytes n_removed removed kept".split()
    )
    expected = [("b", [1], 2.5, n_removed) for n_removed in (0, len(random_text(1)))]
    assert (
        to_sorted_rows(result_df.select("block", "own_0", "`a.b`", "n_removed"))
        == expected
    )


def test_strip_removes_whole_characters_and_preserves_other_columns(spark):
    # In UTF-8, the characters before the passage share their last byte and those after it share their first byte.
    passage = random_text(1, 20)
    texts = [f"é{passage}ä", f"one ũ{passage}ö two", passage, None, "", "日本語"]
    docs = documents(spark, texts).withColumns(
        {"kept": F.lit("own"), "own_0": F.lit(1)}
    )
    expected = [texts[0], "one  two", "", None, "", "日本語"]
    cleaned_df = strip_repeated_spans(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(cleaned_df.drop("source").collect()) == [
        (*row, "own", 1) for row in enumerate(expected)
    ]
    assert strip_repeated_spans(docs.filter("text IS NULL")).select(
        "text"
    ).collect() == [(None,)]
