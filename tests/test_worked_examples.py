"""Tests for market, signal and monitoring queries on small synthetic inputs with hand-calculated results."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.samples import at, bars, candle_row, quote, response_row, write_tables
from wickline.plans import indicators, markets, monitoring


def jan_date(day: int) -> date:
    return date(2024, 1, day)


def hour(time: str, day: int = 1):
    return at(f"{jan_date(day)} {time}")


def with_exchange(exchange: str, row: tuple, interval: str = "1h") -> tuple:
    return (*row[:2], exchange, interval, *row[4:])


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


# Two alpha quotes share a timestamp on January 1. There are no quotes on January 3.
QUOTES = [
    quote(1, "2024-01-01 23:00", 99, market_cap_usd=999),
    quote(2, "2024-01-01 23:00", 10, market_cap_usd=100, volume_24h_usd=5),
    quote(3, "2024-01-01", 20, "bitcoin", market_cap_usd=300),
    quote(4, "2024-01-02", 15, market_cap_usd=200, price_change_24h_pct=50),
    quote(5, "2024-01-02", 18, "bitcoin", market_cap_usd=200, price_change_24h_pct=-10),
    quote(6, "2024-01-04", 0, "zero"),
]
SENTIMENT_READINGS = [
    (1, 80, "Extreme Greed", hour("01:00")),
    (2, 25, "Fear", hour("01:00")),
    (3, None, None, hour("01:00", 2)),
    (4, 45, "Fear", hour("01:00", 7)),
    (5, 0, None, hour("01:00", 8)),
]


def test_resampled_buckets_are_start_inclusive_and_preserve_null_close(run):
    ohlcv_by_time = {
        "00:00": (1, 5, 1, 2, 3),
        "03:00": (2, None, 0.5, None, 4),
        "04:00": (7, 7, 7, 7, None),
    }
    candles = [
        candle_row(index, f"2024-01-01 {time}", "2024-01-02", ohlcv_by_time[time])
        for index, time in enumerate(ohlcv_by_time)
    ]
    candles.append(
        with_exchange(
            "binance", candle_row(9, "2024-01-01", "2024-01-02", [9] * 5), "4h"
        )
    )
    expected = [
        (hour("00:00"), 1, 5, 0.5, None, 7, 2),
        (hour("04:00"), 7, 7, 7, 7, None, 1),
    ]
    assert_same_rows(
        run(markets.resample_candles, raw_ohlcv=candles).drop("coin_id", "exchange"),
        expected,
    )


def test_spread_breaks_ties_by_exchange_name(run):
    close_and_volume = {
        "b": (10, 1),
        "a": (10, None),
        "d": (12, 0),
        "c": (12, 3),
        "e": (0, 9),
    }
    candles = [
        with_exchange(
            name,
            candle_row(
                ord(name),
                "2024-01-01",
                "2024-01-02",
                (1, 1, 1, *close_and_volume[name]),
            ),
        )
        for name in close_and_volume
    ]
    candles.append(candle_row(1, "2024-01-01 01:00", "2024-01-02", [1] * 5))
    expected = [("alpha", hour("00:00"), 4, 10, 12, "a", "c", 20, 11.5)]
    assert_same_rows(run(markets.cross_exchange_spread, raw_ohlcv=candles), expected)


def test_weekly_bar_can_span_month_boundary(run):
    history = [
        ("alpha", jan_date(31), 4, 9, 9, 3, None, 1),
        ("alpha", date(2024, 2, 4), 0, 5, None, 2, None, None),
    ]
    expected = [
        ("week", jan_date(29), 4, 9, 2, 5, 1, 2, 25),
        ("month", jan_date(1), 4, 9, 3, 9, 1, 1, 125),
        ("month", date(2024, 2, 1), 0, None, 2, 5, None, 1, None),
        ("year", jan_date(1), 4, 9, 2, 5, 1, 2, 25),
    ]
    assert_same_rows(
        run(markets.period_bars, bar_history=history).drop("coin_id"), expected
    )


def test_calendar_price_changes_only_forward_fill(run):
    result = run(
        markets.calendar_price_changes,
        bar_history=bars([None, 4]) + bars([6], start=jan_date(9)),
    )
    filled_rows = [(jan_date(day), 4, day - 2, None, None) for day in range(2, 9)]
    assert_same_rows(
        result.drop("coin_id"),
        [
            (jan_date(1), None, None, None, None),
            *filled_rows,
            (jan_date(9), 6, 0, 50, None),
        ],
    )


def test_enriched_bars_use_same_day_quote_and_as_of_score(run):
    candles = [
        candle_row(day, str(jan_date(day)), "2024-01-09", [day] * 5) for day in (2, 3)
    ]
    result = run(
        markets.enriched_daily_bars,
        raw_ohlcv=candles,
        raw_prices=QUOTES,
        raw_sentiment=SENTIMENT_READINGS,
    )
    assert_same_rows(
        result.drop("coin_id"),
        [(jan_date(2), 2, 2, 200, 50, 25), (jan_date(3), 3, 3, None, None, 25)],
    )


def test_tied_market_caps_share_a_rank(run):
    first_day = [
        ("alpha", jan_date(1), 100, 25, 2, None),
        ("bitcoin", jan_date(1), 300, 75, 1, None),
    ]
    second_day = [
        ("alpha", jan_date(2), 200, 50, 1, 1),
        ("bitcoin", jan_date(2), 200, 50, 1, 0),
    ]
    assert_same_rows(
        run(markets.daily_dominance, raw_prices=QUOTES),
        [*first_day, *second_day, ("zero", jan_date(4), *[None] * 4)],
    )


def test_summary_history_forward_fills_entire_quote_rows(run):
    expected = [
        (jan_date(1), 2, 400, 5, 75, 25),
        *((jan_date(day), 2 + (day == 4), 400, None, 50, None) for day in (2, 3, 4)),
    ]
    assert_same_rows(
        run(
            markets.market_summary_history,
            raw_prices=QUOTES,
            raw_sentiment=SENTIMENT_READINGS,
        ),
        expected,
    )


def test_categories_use_latest_parseable_metadata(run):
    payloads = [
        ({"categories": ["Old"]}, "alpha"),
        ({"categories": ["Money"]}, "alpha"),
        ("<html>", "alpha"),
    ]
    metadata = [
        response_row(index, *args)
        for index, args in enumerate(
            [*payloads, ({"categories": ["Money", "X"]}, "bitcoin")]
        )
    ]
    result = run(
        markets.category_performance, raw_prices=QUOTES, metadata_payloads=metadata
    )
    assert_same_rows(
        result,
        [("Money", 2, 400, None, 20, "alpha"), ("Unknown", 1, None, None, None, None)],
    )


def test_index_is_weighted_by_previous_day_market_cap(run):
    expected = [
        (jan_date(1), 0, 0, 100),
        (jan_date(2), 2, (100 * 50 - 300 * 10) / 400, 105),
        (jan_date(4), 0, 0, 105),
    ]
    assert_same_rows(run(markets.cap_weighted_index, raw_prices=QUOTES), expected)


def test_daily_sentiment_band_and_weekly_window_bounds_are_inclusive(run):
    expected = [
        (jan_date(1), 2, 25, "Fear", "Extreme Fear", True, 25),
        (jan_date(7), 1, 45, "Fear", "Fear", False, 35),
        (jan_date(8), 1, 0, None, "Extreme Fear", True, 22.5),
    ]
    assert_same_rows(
        run(markets.daily_sentiment, raw_sentiment=SENTIMENT_READINGS), expected
    )


def test_sentiment_return_profile_does_not_forward_fill_scores(run):
    quotes = [*QUOTES, quote(9, "2024-01-03", 15)]
    result = run(
        markets.sentiment_return_profile,
        raw_prices=quotes,
        raw_sentiment=SENTIMENT_READINGS,
    )
    assert_same_rows(result, [("Extreme Fear", 2, 20, 20, 0.5), ("N/A", 1, 0, 0, 0)])


def test_daily_movers_break_ties_by_id_and_exclude_unchanged_coins(run):
    history = [bar for coin in "abcdefghijk" for bar in bars([1, 2], coin=coin)]
    history += (
        bars([4, 4], coin="flat")
        + bars([4, 3], coin="loser")
        + bars([4, 0], coin="void")
    )
    expected = [
        ("gainer", rank, coin, 100) for rank, coin in enumerate("abcdefghij", 1)
    ]
    expected.append(("loser", 1, "loser", -25))
    assert_same_rows(
        run(markets.daily_top_movers, bar_history=history).drop("price_date"), expected
    )


def test_market_breadth_excludes_returns_across_date_gaps(run):
    history = (
        bars([4, 2, 1])
        + bars([3, 3, 3], coin="flat")
        + bars([1, 2, 3], coin="gapped")[::2]
    )
    expected = [
        (jan_date(1), 3, 0, 0, 0, 0, 3, 0),
        (jan_date(2), 2, 0, 1, 1, -1, 1, 1),
        (jan_date(3), 3, 0, 1, 1, -2, 2, 1),
    ]
    assert_same_rows(run(markets.market_breadth, bar_history=history), expected)


def test_max_drawdown_uses_earliest_peak_and_trough(run):
    history = (
        bars([8, 8, 0, 4, 8, 4, 6])
        + bars([1, 2], coin="rising")
        + bars([None], coin="unpriced")
    )
    expected = [
        ("alpha", 50, jan_date(1), jan_date(4), jan_date(5), 25),
        ("rising", 0, None, None, None, 0),
    ]
    assert_same_rows(run(markets.max_drawdown, bar_history=history), expected)


def alternating_price_bars(num_days: int) -> list[dict]:
    """Build bars whose daily returns alternate between +100% and -50% for bitcoin, and -75% and +300% for alpha."""
    closes = {"bitcoin": [1, 2], "alpha": [4, 1], "pegged": [1, 1]}
    return [
        bar
        for coin in closes
        for bar in bars((closes[coin] * num_days)[:num_days], coin=coin)
    ]


def test_beta_requires_ten_paired_returns(run):
    expected = [
        ("alpha", jan_date(11), 10, -2.5, -1),
        ("pegged", jan_date(11), 10, 0, None),
    ]
    assert_same_rows(
        run(markets.rolling_bitcoin_beta, bar_history=alternating_price_bars(11)),
        expected,
    )


def test_correlation_requires_twenty_overlapping_days(run):
    expected = [
        ("alpha", "bitcoin", 20, -1),
        ("alpha", "pegged", 20, None),
        ("bitcoin", "pegged", 20, None),
    ]
    history = alternating_price_bars(21) + bars([1, 3] * 10, coin="young")
    assert_same_rows(run(markets.correlation_matrix, bar_history=history), expected)


def test_rsi_episodes_start_overbought_and_may_stay_open(run):
    expected = [
        (jan_date(1), jan_date(2), "OVERBOUGHT", 2, 100, False),
        (jan_date(3), jan_date(9), "OVERSOLD", 2, 0, True),
    ]
    result = run(
        indicators.rsi_episodes,
        bar_history=bars([5, 5, 4]) + bars([3], start=jan_date(9)),
    )
    assert_same_rows(result.drop("coin_id"), expected)


def test_forward_returns_require_close_exactly_seven_days_later(run):
    history = (
        bars([4])
        + bars([5], start=jan_date(8))
        + bars([4], coin="flat")
        + bars([4, 9], coin="flat", start=jan_date(8))
    )
    labels = {"rsi_signal": "OVERBOUGHT", "volatility_level": "LOW"}
    labels |= {"volume_status": "NORMAL", "band_signal": "MID RANGE"}
    expected = [(*label, 2, 2, 12.5, 0.5) for label in labels.items()]
    assert_same_rows(
        run(indicators.signal_forward_returns, bar_history=history), expected
    )


def test_initial_moving_average_divergence_is_not_a_crossover(run):
    result = run(
        indicators.moving_average_crossovers, bar_history=bars([7] * 7 + [0, 21])
    )
    assert_same_rows(result, [("alpha", jan_date(9), "up", 8, 70 / 9)])


def test_candle_gaps_span_missing_hourly_buckets(run):
    times = ["01 00:30", "01 01:00", "01 01:00", "02 03:59", "02 05:00"]
    candles = [
        candle_row(index, f"2024-01-{time}", "2024-01-09", [None] * 5)
        for index, time in enumerate(times)
    ]
    expected = [
        (hour("02:00"), hour("02:00", 2), 25, 2),
        (hour("04:00", 2), hour("04:00", 2), 1, 1),
    ]
    assert_same_rows(
        run(monitoring.candle_gaps, raw_ohlcv=candles).drop("coin_id", "exchange"),
        expected,
    )


def test_feed_coverage_excludes_configured_coins_without_data(run):
    candles = [candle_row(1, "2024-01-01", "2024-01-02 00:30", [1] * 5)]
    candles.append(candle_row(2, "2024-01-01", "2024-01-02", [1] * 5, "xusdt"))
    symbol_map = [("A", "alpha"), ("I", "idle")]
    result = run(
        monitoring.feed_coverage,
        raw_prices=QUOTES[:3],
        raw_ohlcv=candles,
        symbol_map=symbol_map,
    )
    expected = [
        ("alpha", 2, 1, hour("23:00"), hour("00:30", 2), "both", True, 0),
        ("bitcoin", 1, 0, hour("00:00"), None, "quotes_only", False, 24.5),
        ("xusdt", 0, 1, None, hour("00:00", 2), "candles_only", False, 0.5),
    ]
    assert_same_rows(result, expected)


def test_frozen_range_uses_latest_version_from_first_hour(run):
    versions = {
        "00:05": (5, 5, 5, 5, 1),
        "00:59": (5, 6, 4, 5, 1),
        "01:00": (5, 9, 4, 8, 1),
    }
    candles = [
        candle_row(index, "2024-01-01", f"2024-01-01 {time}", versions[time])
        for index, time in enumerate(versions)
    ]
    candles.append(
        candle_row(9, "2024-01-01 01:00", "2024-01-02", (1, None, None, 1, 1))
    )
    assert_same_rows(
        run(monitoring.frozen_range_drift, raw_ohlcv=candles),
        [("alpha", jan_date(1), 2, 1, 1, 6, 4, 9, 4)],
    )


def test_run_reliability_attributes_retry_to_first_attempt_date(run):
    attempts = [
        ("a", 1, "north", hour("22:10"), None, "FAILED", 9, 9),
        *[("a", 2, "north", hour("00:10", 2), None, "SUCCESS", 3, None)] * 2,
        ("b", 1, "north", hour("02:00", 3), None, "success", 1, 1),
    ]
    expected = [
        (jan_date(1), 1, 1, 1, 3, 1),
        (jan_date(2), 0, 0, 0, 0, 24),
        (jan_date(3), 1, 0, 0, 2, 2),
    ]
    assert_same_rows(
        run(monitoring.daily_run_reliability, run_log=attempts).drop("collector"),
        expected,
    )


def test_stale_price_period_requires_six_hours_and_ignores_null_prices(run):
    prices = {
        "00:00": 1,
        "03:00": None,
        "06:00": 1,
        "07:00": 2,
        "12:59": 2,
        "13:00": 1,
        "20:00": 1,
    }
    quotes = [
        quote(index, f"2024-01-01 {time}", prices[time])
        for index, time in enumerate(prices)
    ]
    expected = [
        (1, hour("00:00"), hour("06:00"), 6, 2, False),
        (1, hour("13:00"), hour("20:00"), 7, 2, True),
    ]
    assert_same_rows(
        run(monitoring.stale_price_spells, raw_prices=quotes).drop("coin_id"), expected
    )
