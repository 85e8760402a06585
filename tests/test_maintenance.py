"""Tests for the table comparisons used in warehouse verification. All rows are synthetic."""

from datetime import date, timedelta

import pytest

from tests.comparing import to_sorted_rows
from tests.samples import at, bars, create_df
from tests.sessions import get_physical_plan
from wickline.sources.tables import Table
from wickline.warehouse import loads
from wickline.warehouse.verification import (
    FINDINGS,
    compare_tables,
    summarize_comparison,
)

AS_OF = at("2024-03-05")
OFFSET = timedelta(minutes=330)


def test_compares_floats_with_tolerance_and_other_types_exactly(spark):
    inf = float("inf")
    matching_pairs = [(1.0, 1 + 5e-10), (0.0, 5e-13), (None, None), (inf, inf)]
    differing_pairs = [
        (1.0, 1 + 2e-9),
        (0.0, 2e-12),
        (0.0, None),
        (inf, -inf),
        (inf, 1e308),
    ]
    pairs = dict(enumerate(matching_pairs + differing_pairs))
    stored, expected = (
        [(key, pair[side], "a") for key, pair in pairs.items()] for side in (0, 1)
    )
    stored += [(-1, 1.0, "a "), (-2, None, None), stored[0]]
    expected += [(-1, 2.0, "a"), (-3, None, None)]
    dfs = (
        create_df(spark, "key int, number double, text string", rows)
        for rows in (stored, expected)
    )
    assert to_sorted_rows(compare_tables(*dfs, ["key"])) == [
        (-3, "missing", 0, []),
        (-2, "unbacked", 1, []),
        (-1, "differing", 1, ["number", "text"]),
        *((key, "matching", 1 + (key == 0), []) for key in range(4)),
        *((key, "differing", 1, ["number"]) for key in range(4, 9)),
    ]


def test_selects_and_compares_minimum_row_per_key_in_single_pass(spark):
    stored = [
        (1, 5.0, "a"),
        (1, 2.0, "b"),
        (1, 2.0, "c"),
        (2, 2.0, "b"),
        (2, None, "z"),
    ]
    expected = [(1, 2.0, "b"), (2, 2.0, "b")]
    dfs = (
        create_df(spark, "key int, number double, text string", rows)
        for rows in (stored, expected)
    )
    comparison_df = compare_tables(*dfs, ["key"])
    plan = get_physical_plan(comparison_df)
    assert [
        plan.count(fragment) for fragment in ("- Window", "- Sort ", "lambdafunction")
    ] == [1, 2, 0]
    assert to_sorted_rows(comparison_df) == [
        (1, "matching", 3, []),
        (2, "differing", 2, ["number", "text"]),
    ]


def test_summary_counts_every_key_when_results_are_identical(spark):
    cases = (
        [("matching", 1, [])] * 3
        + [("differing", 2, ["b"])] * 2
        + [("differing", 1, ["b", "a"])]
    )
    comparison_df = spark.createDataFrame(
        [("bars", "alpha", None, *case) for case in cases], FINDINGS.schema
    )
    assert to_sorted_rows(summarize_comparison(comparison_df)) == [
        ("bars", "alpha", 3, 3, 0, 0, 2, "a,b")
    ]
