"""Tests for BagMinHash similarity estimates, and for duplicate clusters against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    TINY_BROADCAST_CONF,
    collect_ordered_by_id,
    documents,
    create_df,
    tokenize_words,
    random_text,
    read_documents,
)
from tests.sessions import configured
from wickline.llm.bag_minhash import compute_bag_signatures
from wickline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wickline.llm.queries import near_duplicate_classes
from wickline.llm.shingle_bags import SimilarityConfig


def compute_signatures(bags, signature_size):
    bag_indices, elements, weights = np.array(
        [(index, *item) for index, bag in enumerate(bags) for item in bag.items()]
    ).T
    return compute_bag_signatures(
        bag_indices, elements.astype(np.uint64), weights, len(bags), signature_size
    )


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def get_duplicate_clusters(texts):
    """Return, for each text, the indices of all texts in its duplicate cluster."""
    bags = []
    for text in texts:
        words = tokenize_words(text)
        bags.append(
            Counter(
                tuple(words[start : start + 5]) or text or ""
                for start in range(max(1, len(words) - 4))
            )
        )
    clusters = [{index} for index in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if (
            not bags[a].keys().isdisjoint(bags[b])
            and similarity(bags[a], bags[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if index in merged else cluster
                for index, cluster in enumerate(clusters)
            ]
    return clusters


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 1}, {1: 2}),
        ({1: 3}, {1: 4}),
        ({1: 1000, 2: 5}, {1: 700, 2: 90, 3: 1}),
        ({1: 10**9}, {1: 8 * 10**8}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 7}, {2: 7}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    left_signature, right_signature = compute_signatures([left, right], 8192)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        similarity(Counter(left), Counter(right)), abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {5: 1, 6: 13, 7: 2}
    batch_signatures = compute_signatures(
        [dict.fromkeys(range(20_000), 1), {}, bag], 64
    )
    assert (
        np.array_equal(batch_signatures[2], compute_signatures([bag], 64)[0])
        and not batch_signatures[1].any()
    )


def test_clusters_match_all_pairs_comparison(spark, corpus_dir):
    docs, expected = read_documents(corpus_dir), []
    for doc, members in zip(
        docs, get_duplicate_clusters([doc["text"] for doc in docs])
    ):
        doc_ids = {docs[member]["doc_id"] for member in members} - {None}
        expected.append((doc["doc_id"], min(doc_ids, default=None), len(members)))
    assert_same_rows(
        near_duplicate_classes(spark, corpus_dir).drop("is_representative"), expected
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_splitting_large_bucket_into_blocks_preserves_clusters(spark, settings):
    rng = random.Random(5)
    variants = [random_text(0, 150).split()]
    for i in range(150):
        words = list(rng.choice(variants))
        for position in rng.sample(range(150), rng.randint(1, 5)):
            words[position] = f"edit{i}"
        variants.append(words)
    texts = [" ".join(words) for words in variants + variants[:1] * 80]
    expected = [min(members) for members in get_duplicate_clusters(texts)]
    assert 10 < len(set(expected)) < 100
    with configured(spark, settings):
        assert (
            collect_ordered_by_id(
                find_near_duplicates(documents(spark, texts), block_bags=8), "class_id"
            )
            == expected
        )


def test_similarity_uses_inclusive_threshold_shingle_counts_and_full_text(spark):
    phrase = random_text(2, 10) + " "
    long_texts = [
        random_text(3, 60_000),
        random_text(3, 59_000),
        f"{random_text(3, 40_000)} {random_text(4, 20_000)}",
    ]
    texts = [
        random_text(1, 104),
        random_text(1, 84),
        random_text(5, 104),
        random_text(5, 83),
        phrase * 10,
        phrase * 9,
        phrase * 3,
        *long_texts,
    ]
    assert collect_ordered_by_id(
        find_near_duplicates(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3, 4, 4, 6, 7, 7, 9]


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (3, random_text(1)),
        (3, random_text(1)),
        (None, random_text(1)),
        (9, random_text(1, 79)),
        (3, random_text(2)),
        (None, None),
        (None, ""),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string").withColumns(
        dict.fromkeys(["row", "bag", "doc"], F.lit(1))
    )
    deduplicated_df = drop_near_duplicates(docs).fillna("", ["text"])
    assert_same_rows(
        deduplicated_df,
        [
            (3, random_text(1), 1, 1, 1),
            (3, random_text(2), 1, 1, 1),
            (None, "", 1, 1, 1),
        ],
    )


@pytest.mark.parametrize("settings", [TINY_BROADCAST_CONF, NO_BROADCAST_CONF])
def test_keeps_same_rows_when_duplicates_exceed_broadcast_limit(spark, settings):
    originals = [(i, random_text(i)) for i in range(60)]
    duplicates = [(100 + i, random_text(i, 80 - i % 2)) for i in range(16)]
    docs = create_df(
        spark,
        originals + duplicates + originals[10:20] * 2,
        "doc_id bigint, text string",
    )
    with configured(spark, settings):
        assert_same_rows(drop_near_duplicates(docs), originals)


@pytest.mark.parametrize(
    ("resemblance", "tolerated"),
    [(SimilarityConfig(), 2), (SimilarityConfig(0.7, width=3), 5)],
)
def test_detects_duplicates_with_scattered_edits_up_to_tolerated_rate(
    spark, resemblance, tolerated
):
    edit_percents, texts = [1, 2, 3, 4, 5] * 4, []
    for seed, percent in enumerate(edit_percents):
        words, step = random_text(seed, 200).split(), 100 // percent
        texts += [
            " ".join(words),
            " ".join(
                "edited" if position % step == 9 else word
                for position, word in enumerate(words)
            ),
        ]
    cluster_ids = dict(
        find_near_duplicates(documents(spark, texts), resemblance)
        .select("doc_id", "class_id")
        .collect()
    )
    for original_id, percent in zip(range(0, len(texts), 2), edit_percents):
        assert (cluster_ids[original_id], cluster_ids[original_id + 1]) == (
            original_id,
            original_id + (percent > tolerated),
        )
