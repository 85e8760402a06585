"""Test the generic operators against brute-force references on skewed inputs."""

import random
import statistics
from collections import Counter
from datetime import date
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import create_df
from tests.sessions import configured
from wickline.analytics.market import compute_daily_market_shares
from wickline.operators import joins
from wickline.operators.components import connected_components
from wickline.operators.medians import group_medians, with_median_deviation
from wickline.operators.merge import merge_upsert
from wickline.operators.similarity import find_similar_pairs, find_similarity_groups
from wickline.operators.slices import (
    RangeSlicer,
    as_of_join,
    build_change_history,
    with_position,
    with_running_total,
)

EVENT_SCHEMA = "key string, time int, id int, value double"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted rows skewed towards one hot key, with many ties on the time column."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["", "a", "z"]
    values = [1.0] * 12 + [None, -2.0, 7.5]
    rows = [
        (
            rng.choice(keys),
            rng.choice([50, rng.randrange(100)]),
            index,
            rng.choice(values),
        )
        for index in range(3000)
    ]
    return sorted(rows + [("single", 5, -1, None)])


def group_by_key(rows):
    return ((key, list(group)) for key, group in groupby(rows, lambda row: row[0]))


def test_range_slicer_splits_hot_key_and_preserves_order(spark, events):
    df = create_df(spark, EVENT_SCHEMA, events)
    slice_ids = [
        row[-1]
        for row in to_sorted_rows(RangeSlicer(df, ["key", "time", "id"]).assign(df))
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(events) / 4


def test_running_totals_and_positions(spark, events):
    df = create_df(spark, EVENT_SCHEMA, events)
    totals_df = with_running_total(df, ["key"], ["time", "id"], "time", "total")
    expected = [
        (row[2], total)
        for _, group in group_by_key(events)
        for row, total in zip(group, accumulate(row[1] for row in group))
    ]
    assert_same_rows(totals_df.select("id", "total"), expected)
    positions_df = with_position(df, [], ["key", "time", "id"])
    assert_same_rows(
        positions_df.select("position", "id"),
        enumerate((row[2] for row in events), start=1),
    )


def test_as_of_join(spark, events):
    states = [
        ("hot", 10, "first"),
        ("hot", 50, None),
        ("hot", 90, "last"),
        ("a", 40, "only"),
        ("unused", 0, "none"),
    ]
    joined_df = as_of_join(
        create_df(spark, EVENT_SCHEMA, events),
        create_df(spark, "key string, time int, state string", states),
        ["key"],
        "time",
        "id",
    )
    expected = [
        (
            row_id,
            [
                None,
                *(
                    state
                    for state_key, valid_from, state in states
                    if state_key == key and valid_from <= time
                ),
            ][-1],
        )
        for key, time, row_id, _ in events
    ]
    assert_same_rows(joined_df.select("id", "state"), expected)


@pytest.mark.parametrize("steady", [False, True])
def test_change_history(spark, events, steady):
    rows = [(*row[:3], float(row[1] > 70)) for row in events] if steady else events
    expected = []
    for key, group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (key, version, run[0][3], run[0][1], run[-1][1], end_time, len(run))
            )
    assert_same_rows(
        build_change_history(
            create_df(spark, EVENT_SCHEMA, rows), ["key"], ["time", "id"], ["value"]
        ),
        expected,
    )


def test_group_medians(spark, events):
    rows = events + [
        ("pair", 1, -2, 0.0),
        ("pair", 4, -3, 0.0),
        ("pair", None, -4, 0.0),
    ]
    expected = [
        (key, statistics.median(row[1] for row in group if row[1] is not None))
        for key, group in group_by_key(rows)
    ]
    assert_same_rows(
        group_medians(create_df(spark, EVENT_SCHEMA, rows), ["key"], "time", "median"),
        expected,
    )


@pytest.mark.parametrize("max_rows_in_memory", [500, 10_000])
def test_median_deviation_with_and_without_oversized_groups(
    spark, events, max_rows_in_memory
):
    expected = []
    for _, group in group_by_key(events):
        median = statistics.median(row[2] for row in group)
        deviation = statistics.median(abs(row[2] - median) for row in group)
        expected += [(row[2], median, deviation) for row in group]
    result_df = with_median_deviation(
        create_df(spark, EVENT_SCHEMA, events), ["key"], "id", max_rows_in_memory
    )
    assert_same_rows(result_df.select("id", "median", "median_deviation"), expected)


def test_merge_upsert_semantics(spark):
    schema = "key string, frozen int, live int, version int"
    target_df = create_df(
        spark,
        schema,
        [("kept", 1, 1, 5), ("newer", 1, 1, 5), ("older", 1, 1, 5), (None, 1, 1, 5)],
    )
    source_df = create_df(
        spark,
        schema,
        [("new", 2, 2, 1), ("newer", 2, None, 6), ("older", 2, 2, 4), (None, 2, 2, 5)],
    )
    assert to_sorted_rows(
        merge_upsert(target_df, source_df, ["key"], ["live"], "version", null_keys=True)
    ) == [
        ("kept", 1, 1, 5),
        ("new", 2, 2, 1),
        ("newer", 1, None, 6),
        ("older", 1, 1, 5),
        (None, 1, 2, 5),
    ]
    assert to_sorted_rows(
        merge_upsert(target_df, source_df, ["key"], null_keys=True)
    ) == [("kept", 1, 1, 5), *to_sorted_rows(source_df)]


def reference_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize("max_edges_in_memory", [0, 60, 10_000])
def test_connected_components_of_chain_star_and_pairs(
    spark, monkeypatch, max_edges_in_memory
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    edges = [(node, node + 1) for node in range(120)] + [
        (500, node) for node in range(501, 600)
    ]
    edges += [(node, node + 1) for node in range(700, 720, 2)] + [(1, 0), (3, 3)]
    components_df = connected_components(
        create_df(spark, "a int, b int", edges), max_edges_in_memory
    )
    labels = to_sorted_rows(components_df.select("component", "node"))
    assert {
        frozenset(node for _, node in group) for _, group in group_by_key(labels)
    } == reference_connected_components(edges)
    assert len(labels) == len({node for edge in edges for node in edge})


@pytest.mark.parametrize("key", ["id", "array(id / 2, -0.0D)"])
def test_salted_join_spreads_hot_key_across_partitions_without_aqe(
    spark, monkeypatch, key
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    skewed_df = (
        spark.range(900)
        .selectExpr("id AS row", "if(id % 3 = 0, 0, id) AS id")
        .selectExpr("row", f"{key} AS key")
    )
    lookup_df = spark.range(0, 900, 2).selectExpr(f"{key} AS key", "-id AS value")
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "row", "left")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        assert (
            len(
                {
                    partition_id
                    for value, partition_id in joined_df.select(
                        "value", F.spark_partition_id()
                    ).collect()
                    if value == 0
                }
            )
            > 1
        )


@pytest.fixture(scope="module")
def vectors() -> dict[str, np.ndarray]:
    """Return unit vectors: random directions, a dense cluster and many duplicates of one vector."""
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            rng.normal(size=(260, 6)),
            1 + 0.2 * rng.normal(size=(70, 6)),
            [[1, 0, 0, 0, 0, 0]] * 40,
        ]
    )
    return {
        f"v{index}": point / np.linalg.norm(point)
        for index, point in enumerate(rng.permutation(points))
    }


def brute_force_similar_pairs(vectors, threshold: float) -> list[tuple]:
    scored_pairs = (
        (a, b, float(vectors[a] @ vectors[b]))
        for a in vectors
        for b in vectors
        if a < b
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def create_vectors_df(spark, vectors):
    return create_df(
        spark,
        "id string, vector array<double>",
        [(name, point.tolist()) for name, point in vectors.items()],
    )


@pytest.mark.parametrize(
    ("threshold", "tile_side"), [(0.95, 16), (0.6, 40), (0.9, 2048)]
)
def test_every_similar_pair_is_found_once(spark, vectors, threshold, tile_side):
    assert_same_rows(
        find_similar_pairs(create_vectors_df(spark, vectors), threshold, tile_side),
        brute_force_similar_pairs(vectors, threshold),
    )


def test_similarity_groups(spark, vectors):
    edges = [pair[:2] for pair in brute_force_similar_pairs(vectors, 0.92)]
    degrees = Counter(name for edge in edges for name in edge)
    groups = reference_connected_components(edges + [(name, name) for name in vectors])
    expected = [
        (name, min(group), len(group), degrees[name])
        for group in groups
        for name in group
    ]
    assert_same_rows(
        find_similarity_groups(create_vectors_df(spark, vectors), 0.92, tile_side=24),
        expected,
    )


def test_duplicate_vectors_stay_in_one_group_when_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    duplicates = {f"copy{index:02}": np.array([1.0, 0.0]) for index in range(30)}
    groups_df = find_similarity_groups(
        create_vectors_df(spark, duplicates | {"lone": np.array([0.0, 1.0])}), 0.9
    )
    assert_same_rows(
        groups_df,
        [*((name, "copy00", 30, 29) for name in duplicates), ("lone", "lone", 1, 0)],
    )


def test_market_cap_rank_with_many_ties_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    day = date(2024, 3, 1)
    caps = [40.0, *[2.0] * 30, *[None] * 30, 0.0, -0.0]
    rows = [(str(index), day, cap) for index, cap in enumerate(caps)]
    rank_by_cap = {40: 1, 2: 2, 0: 32, None: None}
    ranked_df = compute_daily_market_shares(
        create_df(
            spark, "coin_id string, fetched_date date, market_cap_usd double", rows
        )
    )
    assert_same_rows(
        ranked_df,
        [(coin, day, cap, cap, rank_by_cap[cap], None) for coin, _, cap in rows],
    )
