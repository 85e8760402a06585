"""Tests for suffix arrays and benchmark matching against SQL and brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import documents, create_df, random_text
from wickline.llm.decontamination import drop_contaminated, find_benchmark_matches
from wickline.llm.queries import benchmark_contamination
from wickline.llm.queries_sql import BENCHMARK_CONTAMINATION
from wickline.llm.suffix_array import SuffixArray
from wickline.llm.tables import SCHEMAS
from wickline.llm.texts import Words, as_bytes


def benchmark(spark, texts):
    return create_df(spark, list(enumerate(texts)), SCHEMAS["benchmark"])


def common_prefix_length(left, right):
    return next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def test_report_matches_sql(spark, corpus_dir):
    assert_same_rows(
        benchmark_contamination(spark, corpus_dir),
        run_duckdb_query(corpus_dir, BENCHMARK_CONTAMINATION),
    )


@settings(deadline=None)
@given(st.text("ab", max_size=60))
def test_suffixes_are_sorted(letters):
    words = Words.alphanumeric(as_bytes(pa.array([" ".join(letters)])))
    symbols = [*words.ids.tolist(), len(words.vocabulary)]
    assert SuffixArray(words).order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 100, "broadcast_bytes": 0}])
def test_longest_matches_and_spans_equal_brute_force(spark, options):
    rng = random.Random(3)
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(60)]
    items = [rng.choices("abc", k=rng.randint(3, 14)) for _ in range(9)] + [
        ["c"],
        ["b", "a"],
        texts[7] * 2,
    ]
    docs = documents(spark, map(" ".join, texts))
    matches_df = find_benchmark_matches(
        docs, benchmark(spark, map(" ".join, items)), window=5, **options
    )
    for text, row in zip(texts, sorted(matches_df.collect()), strict=True):
        hit_positions, expected_matches = set(), set()
        for item_id, item in enumerate(items):
            candidates = [
                (-common_prefix_length(text[t:], item[i:]), t, i)
                for t in range(len(text))
                for i in range(len(item))
            ]
            candidates = sorted(
                candidate
                for candidate in candidates
                if -candidate[0] >= min(5, len(item))
            )
            hit_positions.update(
                pos
                for neg_length, start, _ in candidates
                for pos in range(start, start - neg_length)
            )
            expected_matches.update(
                (str(item_id), item_start, start, -neg_length)
                for neg_length, start, item_start in candidates[:1]
            )
        assert set(map(tuple, row.matches)) == expected_matches
        assert [pos for span in row.hit_spans for pos in range(*span)] == sorted(
            hit_positions
        ) and row.n_hit == len(hit_positions)


def test_searches_long_repetitive_text_without_truncation(spark):
    docs = documents(spark, ["la " * 200_000 + random_text(1, 10)])
    (row,) = (
        find_benchmark_matches(
            docs, benchmark(spark, ["la " * 300, random_text(1, 10)])
        )
        .drop("text")
        .collect()
    )
    assert row.n_hit == row.n_words == 200_010
    assert list(map(tuple, row.matches)) == [("0", 0, 0, 300), ("1", 0, 200_000, 10)]


def test_search_step_count_stays_bounded_for_long_match():
    words = Words.alphanumeric(as_bytes(pa.array([random_text(1, 50_000)] * 2)))
    query = np.append(words.ids[:50_000], -1)
    lengths_per_step = [
        lengths
        for _, lengths, _, _ in SuffixArray(words).search(
            query, np.full(len(query), 10)
        )
    ]
    assert len(lengths_per_step) <= 4 and np.concatenate(
        lengths_per_step
    ).tolist() == list(range(50_000, 9, -1))


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = random_text(1, 20).split()
    texts = [
        " ".join(item_words[3:13]),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        None,
        "; ".join(item_words).upper(),
    ]
    clean_df = drop_contaminated(
        documents(spark, texts).coalesce(1), benchmark(spark, [" ".join(item_words)])
    )
    assert_same_rows(clean_df, [(doc_id, texts[doc_id], "web") for doc_id in (1, 2, 3)])
