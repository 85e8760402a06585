"""Hand-computed test cases for gaps, backfills and double-counted volume. All candles and responses are synthetic."""

from datetime import date, timedelta

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import at, create_df, kline, response_row
from wickline.analytics.candles import map_symbols
from wickline.analytics.quality import (
    find_double_counted_volume,
    build_backfill_requests,
    missing_hours,
)
from wickline.sources.payloads import parse_klines, explode_records


def create_candles_df(spark, rows):
    columns = ("coin_id", "exchange", "candle_interval", "candle_ts", "volume")
    timestamped_rows = [(*row[:3], at(f"2024-03-01 {row[3]}"), row[4]) for row in rows]
    return create_df(
        spark, "raw_ohlcv", [dict(zip(columns, row)) for row in timestamped_rows]
    )


def test_loading_backfill_responses_fills_requested_gaps(spark):
    series_keys = [
        (coin, "binance") for coin in ("alpha", "betausdt", "alphausdt", "gamma")
    ] + [("alpha", "elsewhere")]
    candles_df = create_candles_df(
        spark,
        [(*key, "1h", time, 1) for key in series_keys for time in ("00:00", "04:00")],
    )
    symbol_map_df = create_df(
        spark,
        "symbol_map",
        [("ALPHAEUR", "alpha"), ("ALPHAUSDT", "alpha"), ("GAMMAUSDT", "gamma")],
    )
    payloads_df = create_df(
        spark,
        "kline_payloads",
        [response_row(1, [], "ALPHAUSDT"), response_row(2, "<html>", "BETAUSDT")],
    )
    requests_df = build_backfill_requests(
        missing_hours(candles_df), payloads_df, symbol_map_df, candles_per_request=2
    )
    outcomes = [
        ("ALPHAUSDT", None),
        ("BETAUSDT", None),
        (None, "awaits_remap"),
        (None, "never_polled"),
    ]
    expected = [
        (*key, pair, at(f"2024-03-01 {start}"), count, blocked_reason)
        for key, (pair, blocked_reason) in zip(
            series_keys, [*outcomes, (None, "other_exchange")]
        )
        for start, count in (("01:00", 2), ("03:00", 1))
    ]
    assert_same_rows(requests_df, expected)

    responses = [
        response_row(
            payload_id,
            [kline(str(start + timedelta(hours=hour)), 1.0) for hour in range(count)],
            pair,
        )
        for payload_id, (_, _, pair, start, count, _) in enumerate(
            to_sorted_rows(requests_df.filter("obstacle IS NULL"))
        )
    ]
    backfilled_df = map_symbols(
        explode_records(parse_klines(create_df(spark, "kline_payloads", responses))),
        symbol_map_df,
    )
    remaining_gaps_df = missing_hours(
        candles_df.unionByName(backfilled_df, allowMissingColumns=True)
    )
    assert_same_rows(remaining_gaps_df.select("coin_id", "exchange"), series_keys[2:])


def test_only_volume_overlapping_longer_candles_is_double_counted(spark):
    cases = {
        "apart": [("1h", "00:00", 10), ("4h", "12:00", 10)],
        "touching": [("1h", "11:00", 10), ("4h", "12:00", 10), ("1h", "16:00", 10)],
        "partly": [("1h", "11:45", 8), ("4h", "12:00", 22)],
        "nested": [("15m", "12:00", 1), ("1h", "12:00", 4), ("1d", "00:00", 20)],
        "unknown": [("1h", "12:00", 4), ("4h", "12:00", None), ("daily", "00:00", 9)],
    }
    rows = [
        (coin, "binance", *candle)
        for coin, candles in cases.items()
        for candle in candles
    ]
    actual_df = find_double_counted_volume(
        create_candles_df(spark, [*rows, ("apart", "elsewhere", "1d", "00:00", 5)])
    )
    assert_same_rows(
        actual_df,
        [
            ("partly", date(2024, 3, 1), 30, 6, 25),
            ("nested", date(2024, 3, 1), 25, 5, 25),
        ],
    )
