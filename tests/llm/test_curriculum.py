"""Tests for curriculum targets against exact fractions, and for positions against the integral of the schedule."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from tests.llm.corpora import NO_BROADCAST_CONF, documents, random_text, read_documents
from tests.sessions import configured
from wickline.llm.curriculum import (
    assign_round_robin_schedules,
    mix_sources,
    plan_curriculum,
)
from wickline.llm.queries import curriculum_plan


def create_schedules_df(spark, **weights_by_source):
    rows = [
        (source, [float(weight) for weight in weights])
        for source, weights in weights_by_source.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(source_sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: Fraction(
                remaining_budget * weights[source], sum(map(weights.get, uncapped))
            )
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * source_sizes[source]
                for source in uncapped
                if shares[source] > 3 * source_sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_each_source_meets_target_within_half_a_document(spark, corpus_dir):
    raw_docs = read_documents(corpus_dir)
    docs = [
        (doc["doc_id"], len((doc["text"] or "").encode().split()), doc["source"])
        for doc in raw_docs
    ]
    source_sizes = Counter()
    for _, size, source in docs:
        source_sizes[source] += size
    targets = expected_targets(source_sizes)
    rows = curriculum_plan(spark, corpus_dir).collect()
    expected = [
        (doc_id, size, source_sizes[source], float(targets[source]))
        for doc_id, size, source in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = documents(
        spark,
        [random_text(1, 856), random_text(2, 134), random_text(3, 10)],
        ["a", "b", "c"],
    )
    plan_df = plan_curriculum(docs, assign_round_robin_schedules(docs))
    assert_same_rows(
        plan_df.select("source", "target", "taken"),
        [("a", 568, 856), ("b", 402, 402), ("c", 30, 30)],
    )


def test_training_order_follows_schedules(spark):
    weights = {
        "fading": [4, 0],
        "late": [0, 0, 4],
        "steady": [1],
        "paused": [3, 0, 0, 3],
    }
    docs = documents(
        spark,
        (random_text(seed, 10) for seed in range(1000)),
        [*weights, "unscheduled"],
    )
    rows = mix_sources(docs, create_schedules_df(spark, **weights)).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert Counter(row.source for row in rows) == {
        "fading": 400,
        "late": 200,
        "steady": 200,
        "paused": 200,
    }
    positions = defaultdict(list)
    grid = np.linspace(0, 1, 6001)
    for row in rows:
        positions[row.source].append(row.position)
    for source, knots in weights.items():
        cumulative_weight = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        )
        quantiles = (np.arange(len(positions[source])) + 0.5) / len(positions[source])
        assert np.interp(
            positions[source], grid, cumulative_weight / cumulative_weight[-1]
        ) == pytest.approx(quantiles, abs=1e-3)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark, (random_text(i, i % 17) for i in range(300)), ["hot", "a", "hot", None]
    )
    schedules_df = assign_round_robin_schedules(docs)
    expected = sorted(plan_curriculum(docs, schedules_df).collect())
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "13"}):
        assert (
            sorted(plan_curriculum(docs.repartition(5), schedules_df).collect())
            == expected
        )
    assert sorted(plan_curriculum(docs, schedules_df, seed=1).collect()) != expected


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="zero or more"):
        plan_curriculum(
            documents(spark, ["one"]), create_schedules_df(spark, web=[1, -1])
        )


def test_rejects_duplicate_schedule(spark):
    with pytest.raises(ValueError, match="more than one schedule"):
        plan_curriculum(
            documents(spark, ["one"]),
            create_schedules_df(spark, web=[1]).union(
                create_schedules_df(spark, web=[1])
            ),
        )


def test_mix_does_not_duplicate_text_column_in_shuffles(spark):
    def count_text_columns_per_exchange(node) -> list[int]:
        counts = (
            [node.schema().catalogString().count("text:")]
            if node.nodeName() == "Exchange"
            else []
        )
        return sum(
            (
                count_text_columns_per_exchange(node.children().apply(i))
                for i in range(node.children().size())
            ),
            counts,
        )

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        mixed_df = mix_sources(
            documents(spark, ["one", "two"]),
            create_schedules_df(spark, web=[1]),
            added=(),
        )
        assert count_text_columns_per_exchange(
            mixed_df._jdf.queryExecution().executedPlan()
        ) == [1, 1]
