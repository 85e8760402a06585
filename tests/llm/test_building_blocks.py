"""Tests for word splitting, UDF batch slicing, lookup joins and pass-through of extra columns."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    TINY_BROADCAST_CONF,
    collect_ordered_by_id,
    documents,
    tokenize_words,
    random_text,
)
from tests.sessions import configured, get_physical_plan
from wickline.llm.bloom_filter import BloomFilter
from wickline.llm.curriculum import (
    assign_round_robin_schedules,
    mix_sources,
    plan_curriculum,
)
from wickline.llm.decontamination import find_benchmark_matches
from wickline.llm.frames import Lookup, SparseLookup
from wickline.llm.language_id import identify_languages
from wickline.llm.licenses import find_licenses
from wickline.llm.quality import apply_quality_rules
from wickline.llm.secret_scan import find_secrets
from wickline.llm.texts import Words, as_bytes, make_text_udf
from wickline.llm.toxicity import score_toxicity
from wickline.operators import joins

SCAN_OPERATORS = {
    "benchmark": lambda docs: find_benchmark_matches(
        docs, docs.select(F.col("doc_id").alias("item_id"), "text")
    ),
    "language": lambda docs: identify_languages(docs, {"en": ["e"]}),
    "licenses": find_licenses,
    "secrets": find_secrets,
    "toxicity": score_toxicity,
}
OPERATORS = SCAN_OPERATORS | {
    "quality": apply_quality_rules,
    "plan": lambda docs: plan_curriculum(docs, assign_round_robin_schedules(docs)),
    "mix": lambda docs: mix_sources(docs, assign_round_robin_schedules(docs)),
}


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9 \n\v\0\x1f.é😀\xa0"), min_size=2))
def test_word_splitting_matches_python_reference(texts):
    sliced_texts = as_bytes(pa.array(texts, pa.string()))[1:]
    expected_by_splitter = {
        Words.alphanumeric: [
            [word.encode() for word in tokenize_words(text)] for text in texts[1:]
        ],
        Words.between_spaces: [(text or "").encode().split() for text in texts[1:]],
    }
    for splitter, expected in expected_by_splitter.items():
        words = splitter(sliced_texts)
        assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
        assert words.vocabulary.take(words.ids).to_pylist() == [
            word for doc_words in expected for word in doc_words
        ]


def test_text_udf_limits_slice_size_without_splitting_texts(spark):
    def compute_slice_size(texts):
        return [sum(map(len, texts.to_pylist()))] * len(texts)

    docs = documents(
        spark, ["abc", None, "de", "a text beyond the limit", "f"]
    ).coalesce(1)
    result_df = docs.withColumn(
        "size", make_text_udf(compute_slice_size, pa.int64(), slice_bytes=5)("text")
    )
    assert collect_ordered_by_id(result_df, "size") == [5, 5, 5, 23, 1]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_salts_hot_key_and_matches_broadcast_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(900).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup = Lookup(
        spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    expected_df = lookup.join(skewed_df, "id", how)
    assert "BroadcastHashJoin" in get_physical_plan(expected_df)
    with configured(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        salted_df = lookup.join(skewed_df, "id", how)
        assert_same_rows(salted_df, expected_df)
        assert (
            salted_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .select("task")
            .distinct()
            .count()
            > 1
        )


@pytest.mark.parametrize("max_blocks, least_missing", [(1000, 0.99), (10, 0.6), (1, 0)])
def test_bloom_filter_has_no_false_negatives_at_any_load(
    spark, max_blocks, least_missing
):
    keys_df = spark.range(1280)
    probe_df = spark.range(11_280).selectExpr("CAST(id AS INT) AS id")
    candidates_df, rejected_df = BloomFilter(keys_df, 1280, max_blocks).split(probe_df)
    assert_same_rows(candidates_df.union(rejected_df), probe_df)
    assert (
        rejected_df.filter("id < 1280").isEmpty()
        and rejected_df.count() >= least_missing * 10_000
    )
    assert "hashpartitioning" not in get_physical_plan(rejected_df)


@pytest.mark.parametrize(
    "settings, is_filtered", [(TINY_BROADCAST_CONF, True), (NO_BROADCAST_CONF, False)]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_lookup_matches_plain_join(
    spark, monkeypatch, how, settings, is_filtered
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 4000, 10).selectExpr("id AS key", "-id AS value")
    with configured(spark, settings):
        joined_df = SparseLookup(lookup_df, ["key"]).join(skewed_df, "id", how)
        assert ("bit_get" in get_physical_plan(joined_df)) == is_filtered
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_replaced_by_outputs(spark, name):
    docs = documents(spark, [random_text(1), random_text(2)])
    expected_df = OPERATORS[name](docs)
    extra_columns = [
        "doc",
        "result",
        "row",
        "found",
        "lines",
        "host",
        "key",
        "slice",
        "draw",
        "weights",
        "a.b",
    ]
    conflicting_columns = [
        column.upper() for column in expected_df.columns if column not in docs.columns
    ]
    actual_df = OPERATORS[name](
        docs.withColumns(
            dict.fromkeys(extra_columns + conflicting_columns, F.lit("own"))
        )
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns + extra_columns)
    reordered_df = actual_df.select(
        *expected_df.columns, *(f"`{column}`" for column in extra_columns)
    )
    assert sorted(reordered_df.collect()) == [
        (*row, *["own"] * len(extra_columns)) for row in sorted(expected_df.collect())
    ]


@pytest.mark.parametrize("name", SCAN_OPERATORS)
def test_scans_avoid_shuffle_evaluate_udf_once_and_accept_invalid_utf8(spark, name):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "CAST(X'61FF20C3' AS STRING) AS text"
    )
    result_df = SCAN_OPERATORS[name](docs)
    plan = get_physical_plan(result_df.filter(F.isnotnull(result_df.columns[-1])))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert len(result_df.drop("text").collect()) == 2
