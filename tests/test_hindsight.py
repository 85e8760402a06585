"""Tests for point-in-time indicators against a full recompute per hour, plus a hand-computed backtest."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import at, bars, candle_row, create_df
from wickline.analytics.bars import BAR_KEY, build_daily_bars
from wickline.analytics.candles import get_latest_candles
from wickline.analytics.hindsight import (
    SPLITS_PER_BAR,
    _aggregate_validity_intervals,
    compute_point_in_time_indicators,
    backtest_rsi_strategy,
)
from wickline.analytics.indicators import compute_daily_indicators
from wickline.analytics.signals import latest_indicators
from wickline.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from wickline.operators.merge import merge_upsert


@pytest.mark.parametrize("pace", [1, 9])
def test_point_in_time_indicators_match_full_recompute_for_each_hour(spark, pace):
    """With the larger ``pace``, the log spans enough time for epochs to resume from bars revised earlier in the log."""
    rng = random.Random(8)
    start = at("2024-02-05")
    rows = []
    history = []
    closes_by_coin = {
        "alpha": [None, 0, 3, 4, 5.5, 9],
        "quiet": [None],
        "zeros": [0, 0, 2],
    }
    for coin, closes in closes_by_coin.items():
        history += bars(
            [7, 6, *rng.choices(closes, k=38 * pace)],
            rng.choices([None, 0, 5, 40], k=40 * pace),
            coin,
        )
        for _ in range(70):
            opened_at, fetched_at = (
                start + timedelta(minutes=30 * rng.randrange(0, 480, step))
                for step in (16, 5)
            )
            opened_at, fetched_at = (
                ts + (opened_at - start) * (pace - 1) for ts in (opened_at, fetched_at)
            )
            ohlcv = (1, 1, 1, rng.choice(closes), rng.choice([None, 0, 3, 50]))
            rows.append(
                candle_row(
                    len(rows),
                    str(opened_at),
                    str(fetched_at),
                    ohlcv,
                    rng.choice([coin, f"new {coin}"]),
                )
            )
    versions_df = create_df(spark, "raw_ohlcv", rows)
    history = create_df(spark, "bar_history", history)
    actual_df = compute_point_in_time_indicators(versions_df, history)

    hours_df = versions_df.select(
        "coin_id", time_bucket_index("fetched_at", SECONDS_PER_HOUR).alias("hour")
    ).distinct()
    hours_df = hours_df.withColumns(
        {
            "as_of": time_bucket_start(F.col("hour") + 1, SECONDS_PER_HOUR),
            "case": F.concat("coin_id", "hour"),
        }
    )
    candles_df = (
        versions_df.join(hours_df, "coin_id")
        .filter("fetched_at < as_of")
        .withColumn("coin_id", F.col("case"))
    )
    prior_bars_df = history.join(hours_df, "coin_id").filter(
        F.col("price_date") < utc_date(time_bucket_start("hour", SECONDS_PER_HOUR))
    )
    prior_bars_df = prior_bars_df.withColumn("coin_id", F.col("case")).select(
        history.columns
    )
    as_of_bars_df = merge_upsert(
        prior_bars_df, build_daily_bars(get_latest_candles(candles_df)), BAR_KEY
    )
    expected_df = latest_indicators(
        compute_daily_indicators(
            as_of_bars_df, close_price=F.col("close_price"), volume=F.col("volume")
        )
    )
    assert_same_rows(
        actual_df,
        expected_df.withColumnRenamed("coin_id", "case")
        .join(hours_df, "case")
        .select(actual_df.columns),
    )


def test_candles_are_aggregated_across_exchanges_before_hourly_expansion(spark):
    fetches = [
        ("01:05", 1, float("inf")),
        ("02:05", 2, 1e300),
        ("02:30", 3, 2.0**900),
        ("04:05", 4, 0.5),
    ]
    rows = [
        candle_row(
            row_id, "2024-03-01", f"2024-03-01 {time}", [1, 1, 1, *close_and_volume]
        )
        for row_id, (time, *close_and_volume) in enumerate(fetches)
    ]
    exchange_col = F.explode(F.sequence(F.lit(1), F.lit(200)).cast("array<string>"))
    unrevised_df = create_df(
        spark,
        "raw_ohlcv",
        [candle_row(9, "2024-03-01 03:00", "2024-03-01 03:05", [1, 1, 1, None, 7])],
    )
    versions_df = create_df(spark, "raw_ohlcv", rows).withColumn(
        "exchange", exchange_col
    )
    versions_df = versions_df.union(unrevised_df.withColumn("exchange", F.lit("0")))
    assert (
        _aggregate_validity_intervals(versions_df, tasks=4).count()
        == 3 * SPLITS_PER_BAR + 1
    )
    indicators_df = compute_point_in_time_indicators(
        versions_df, create_df(spark, "bar_history", [])
    )
    assert to_sorted_rows(indicators_df.select("as_of", "close_price", "volume")) == [
        (at("2024-03-01 02:00"), 1, float("inf")),
        (at("2024-03-01 03:00"), 3, 200 * 2.0**900),
        (at("2024-03-01 04:00"), None, 200 * 2.0**900),
        (at("2024-03-01 05:00"), None, 107),
    ]


def test_backtest_trades_one_bar_after_each_signal(spark):
    # The drop to 8 signals oversold, so the strategy buys at 5. The rise to 40 signals overbought, so it sells at 20.
    history = bars([10, 8, 5, 40, 20, 30]) + bars(
        [4, 2, 0, None, 1, 0.5], coin="sinking"
    )
    history += bars([1, 2, 3], coin="rising") + bars([None, 0], coin="unpriced")
    expected = [
        ("alpha", 1, 1, False, 4, 3, 0.5),
        ("sinking", 1, 0, True, 0.5, 0.125, 0.5),
    ]
    assert_same_rows(
        backtest_rsi_strategy(create_df(spark, "bar_history", history)),
        [*expected, ("rising", 0, 0, False, 1, 3, 1)],
    )
