"""Test parsing of provider responses. The payloads are synthetic, and many are deliberately malformed."""

import pytest

from tests.comparing import to_sorted_rows
from tests.samples import at, create_df, kline, response_row
from wickline.analytics.candles import default_symbol_map, map_symbols
from wickline.analytics.quotes import enrich_prices, filter_coins
from wickline.sources import payloads
from wickline.sources.payloads import Landing, explode_records


def landed(spark, *bodies, key: str = "alpha"):
    return create_df(
        spark,
        "kline_payloads",
        [response_row(index, body, key) for index, body in enumerate(bodies)],
    )


def test_parse_spot_emits_one_quote_per_object_and_counts_all_entries(spark):
    body = '{"a": {"usd": 4e4, "usd_24h_change": -1.5, "extra": 1}, "b": {}, "c": null, "d": 3}'
    parsed_df = payloads.parse_spot(
        landed(spark, body, "<html>", '[{"a": {}}]', '{"a": {}} x')
    )
    assert to_sorted_rows(
        explode_records(parsed_df).select(
            "coin_id", "price_usd", "price_change_24h_pct"
        )
    ) == [
        ("a", 40000, -1.5),
        ("b", None, None),
    ]
    assert to_sorted_rows(parsed_df.select("payload_id", "offered")) == [
        (0, 4),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_metadata_defaults(spark):
    full_body = {
        "symbol": "ßx",
        "name": " Ü ",
        "categories": ["A", "B"],
        "market_cap_rank": 3,
        "id": "other",
    }
    body_with_nulls = {"categories": [None, "B"], "symbol": None}
    decoded_df = payloads.decode_coin_metadata(
        landed(spark, full_body, {}, body_with_nulls, "null")
    )
    assert to_sorted_rows(
        decoded_df.select("payload_id", "coin_id", "symbol", "name", "category", "rank")
    ) == [
        (0, "alpha", "SSX", " Ü ", "A", 3),
        (1, "alpha", "", None, "Unknown", None),
        (2, "alpha", "", None, "Unknown", None),
    ]


def test_parse_sentiment_uses_only_first_reading(spark):
    two_readings = [{"value": "40", "value_classification": "Fear"}, {"value": "90"}]
    data_arrays = [
        two_readings,
        [{"value": 71}],
        [{}],
        [],
        [{"value": "n/a"}],
        [{"value": 2**31}],
        [None, {"value": 1}],
    ]
    readings_df = explode_records(
        payloads.parse_sentiment(
            landed(spark, *({"data": data} for data in data_arrays))
        )
    )
    assert to_sorted_rows(
        readings_df.select("payload_id", "value", "value_classification")
    ) == [
        (0, 40, "Fear"),
        (1, 71, "Unknown"),
        (2, 0, "Unknown"),
    ]


def test_parse_klines_drops_invalid_records_and_preserves_positions(spark):
    valid = kline("2024-03-05 01:00", 10.0)
    invalid = [
        valid[:5],
        [*valid[:5], "NaN"],
        [*valid[:5], "1e999"],
        [valid[0] + 0.5, *valid[1:]],
        [10**17, *valid[1:]],
        None,
    ]
    mixed_types = [str(valid[0]), 1, 2, 3, 4.5, "6", "more"]
    parsed_df = payloads.parse_klines(
        landed(spark, [*invalid, mixed_types], [valid, 5], {"code": -1})
    )
    assert to_sorted_rows(
        explode_records(parsed_df).select(
            "payload_id", "position", "candle_ts", *payloads.KLINE_COLUMNS
        )
    ) == [(0, 6, at("2024-03-05 01:00"), 1, 2, 3, 4.5, 6)]


def test_parse_klines_requires_single_json_array_of_arrays(spark):
    record = '[1709600400000, "1", "1", "1", "1", "1"]'
    valid = [f"[{record}]", f" [\n {record}\n]\r\n"]
    invalid = [
        f"[{record}",
        f"[{record},",
        f"[{record},[",
        f"[{record}]]",
        f"[{record}] x",
        f"[{record}][]",
        record,
        f"[{record},]",
    ]
    invalid += [
        f"[{record}, ['1']]",
        f"[{record}, [NaN]]",
        f"[{record}, {{}}]",
        f'[{record}, ""]',
        f'{{"a": [{record}]}}',
    ]
    candles_df = explode_records(payloads.parse_klines(landed(spark, *valid, *invalid)))
    assert to_sorted_rows(candles_df.select("payload_id")) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("pair", "coin", "tracked"), [("SOLUSDT", "solana", 1), ("SolUsdt", "solusdt", 0)]
)
def test_coin_id_falls_back_to_lowercase_pair_when_unmapped(spark, pair, coin, tracked):
    candles_df = map_symbols(landed(spark, "[]", key=pair), default_symbol_map(spark))
    assert to_sorted_rows(candles_df.select("coin_id", "exchange")) == [
        (coin, "binance")
    ]
    assert filter_coins(candles_df).count() == tracked


def test_fallback_names_apply_only_when_metadata_is_missing(spark):
    quotes_df = explode_records(
        payloads.parse_spot(landed(spark, {"alpha": {}, "bitcoin": {}}))
    )
    metadata_rows = [
        response_row(1, "<html>"),
        response_row(2, {"name": None}),
        response_row(3, {"symbol": "late", "name": "Late"}),
        response_row(4, {"symbol": "btc"}, "bitcoin", run="another run"),
    ]
    enriched_df = enrich_prices(
        quotes_df,
        payloads.decode_coin_metadata(
            create_df(spark, "metadata_payloads", metadata_rows)
        ),
    )
    assert to_sorted_rows(
        enriched_df.select("coin_id", "metadata_id", "symbol", "name")
    ) == [
        ("alpha", 2, "", None),
        ("bitcoin", None, "BIT", "Bitcoin"),
    ]


def test_payload_error_classification(spark):
    bodies_by_error = {
        "blank": [None, "", " \t\n"],
        "malformed": ["{", "{}{}", "{}]", "1,2", "{'a': 1}", '{"a": NaN}', "<html>"],
        "wrong_shape": ["null", "[]", "1", '"{"'],
        None: ["{}", ' {\n "a": [] } '],
    }
    empty_df = landed(spark)
    spot_df = landed(
        spark, *(body for bodies in bodies_by_error.values() for body in bodies)
    )
    classified_df = payloads.with_payload_error(
        Landing(spot_df, empty_df, empty_df, empty_df).union()
    )
    assert dict(classified_df.select("payload", "defect").collect()) == {
        body: error for error, bodies in bodies_by_error.items() for body in bodies
    }
