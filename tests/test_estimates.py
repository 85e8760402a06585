"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import to_sorted_rows, run_duckdb_query
from wickline.plans.markets import return_percentiles
from wickline.plans.monitoring import active_coin_estimates, candle_delay_percentiles
from wickline.plans.shared_sql import CANDLE_KEY, RETURNS


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimates, quantiles, sorted_values) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.01 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_return_percentiles(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"SELECT price_date, list_sort(list(daily_return)) FROM {RETURNS} GROUP BY ALL",
    )
    for row, (day, returns) in zip(
        to_sorted_rows(return_percentiles(spark, data_dir)),
        to_sorted_rows(exact),
        strict=True,
    ):
        assert row[:2] == (day, len(returns))
        assert_within_rank_error(row[2:], (0.05, 0.5, 0.95), returns)


def test_candle_delay_percentiles(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT exchange, candle_interval, list_sort(list(delay))
            FROM (SELECT {CANDLE_KEY}, (epoch_us(max(fetched_at)) - epoch_us(candle_ts)) / 1e6 AS delay
                  FROM raw_ohlcv GROUP BY {CANDLE_KEY})
            GROUP BY ALL""",
    )
    for row, (*feed_key, delays) in zip(
        to_sorted_rows(candle_delay_percentiles(spark, data_dir)),
        to_sorted_rows(exact),
        strict=True,
    ):
        assert row[:4] == (*feed_key, len(delays), delays[-1])
        assert_within_rank_error(row[4:], (0.5, 0.9, 0.99), delays)


def test_active_coin_estimates(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT fetched_at::DATE + age::INT, count(*) FILTER (age = 0) AS log_rows,
                   count(DISTINCT coin_id) FILTER (age = 0), count(DISTINCT ({CANDLE_KEY})) FILTER (age = 0),
                   count(DISTINCT coin_id), count(DISTINCT ({CANDLE_KEY}))
            FROM (SELECT *, unnest(range(7)) AS age FROM raw_ohlcv) GROUP BY 1 HAVING log_rows > 0""",
    )
    for row, exact_row in zip(
        to_sorted_rows(active_coin_estimates(spark, data_dir)),
        to_sorted_rows(exact),
        strict=True,
    ):
        assert row[:2] == exact_row[:2]
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
