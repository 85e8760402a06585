"""Test that every query with an exact result matches its DuckDB reference SQL on sample, edge-case and empty tables."""

import importlib
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from wickline.plans.catalog import all_queries

QUERIES = all_queries()

# Columns whose values depend on streaming micro-batch boundaries.
NONDETERMINISTIC_COLUMNS = {
    "stream_refresh": ("symbol",),
    "stream_candle_revisions": ("open_price", "high_price", "low_price"),
}

# Approximate sketches, fitted models and a point-in-time replay, which are tested separately.
QUERIES_WITHOUT_SQL = {
    "active_coin_estimates",
    "candle_delay_percentiles",
    "return_percentiles",
    "point_in_time_indicators",
    "market_factor",
    "coin_segments",
    "volatility_forecast",
    "next_day_direction",
    "garch_volatility",
    "unusual_activity_scores",
}


def get_reference_sql(name: str) -> str:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(
        sql_module,
        name.upper() + ("_FIXED" if name in NONDETERMINISTIC_COLUMNS else ""),
    )


def compare(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir).drop(
        *NONDETERMINISTIC_COLUMNS.get(name, ())
    )
    assert_matches_sql(result_df, data_dir, get_reference_sql(name))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected comparisons to a thread pool. Planning dominates such small queries, so they parallelize well."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max(os.cpu_count() // 2, 1))
    yield {
        case: pool.submit(compare, spark, case[0], request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
