"""Tests for warehouse loads and the hourly run, covering reruns, late data, interruptions and failures."""

from datetime import date

import pytest

from tests.comparing import to_sorted_rows
from tests.samples import (
    at,
    candle_row,
    create_df,
    kline,
    quote,
    response_row,
    write_tables,
)
from wickline.analytics.bars import build_daily_bars
from wickline.plans.ingestion import payload_rejects
from wickline.plans.monitoring import validate_candles
from wickline.plans.refreshing import refresh_top_movers
from wickline.sources.inputs import read_input
from wickline.warehouse import loads
from wickline.warehouse.ingest import append_quotes
from wickline.warehouse.loads import Arrivals
from wickline.warehouse.store import Warehouse

AS_OF = at("2024-03-06")


def sample_landing_tables() -> dict[str, list]:
    """Return synthetic responses for one run: two coins with quotes and one with only candles."""
    candle_times = ("2024-03-04 23:00", "2024-03-05 00:00")
    spot_body = {
        "bitcoin": {"usd": 110, "usd_market_cap": 600, "usd_24h_vol": 7},
        "alpha": {"usd_market_cap": 400},
    }
    closes = {"BTCUSDT": (100, 110), "ALPHA": (10, 9), "UNQUOTED": (1, 5)}
    return {
        "spot_payloads": [response_row(1, spot_body)],
        "metadata_payloads": [
            response_row(1, {"symbol": "btc", "name": "Bitcoin"}, "bitcoin")
        ],
        "sentiment_payloads": [
            response_row(1, {"data": [{"value": "40", "value_classification": "Fear"}]})
        ],
        "kline_payloads": [
            response_row(index, list(map(kline, candle_times, closes[pair])), pair)
            for index, pair in enumerate(closes)
        ],
        "symbol_map": [("BTCUSDT", "bitcoin")],
    }


def snapshot_tables(warehouse: Warehouse) -> dict[str, list]:
    """Return the rows of every table except ``run_audit``, whose timestamps vary between runs."""
    tables = {
        name: table for name, table in warehouse.tables.items() if name != "run_audit"
    }
    return {
        name: to_sorted_rows(table.read().drop("version"))
        for name, table in tables.items()
    }


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("landing"), **sample_landing_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


CLOSES = [
    ("alpha", 10),
    ("alpha", 9),
    ("bitcoin", 100),
    ("bitcoin", 110),
    ("unquoted", 1),
    ("unquoted", 5),
]
EXPECTED_PANEL_VALUES = {
    "overview": (
        "cap_text dominance_text refresh_text",
        [("$1.0K", "60.0%", "Mar 05, 00:05 UTC")],
    ),
    "sentiment": ("score label band source", [(40, "Fear", "Fear", "raw")]),
    "quotes": (
        "symbol price_text cap_text",
        [("ALP", "N/A", "$400.00"), ("BTC", "$110.00", "$600.00")],
    ),
    "movers": (
        "position symbol direction high_volume",
        [(1, "BTC", "positive", False), (2, "ALP", "negative", False)],
    ),
    "coins": ("position name", [(1, "Alpha"), (2, "Bitcoin")]),
    "prices": (
        "position coin_id close_price",
        [(index % 2 + 1, *row) for index, row in enumerate(CLOSES)],
    ),
    "comparison": (
        "coin_id close_price coin_position",
        [(*row, index // 2 + 1) for index, row in enumerate(CLOSES)],
    ),
    "heatmap": (
        "coin_id 2024-03-04 2024-03-05",
        [("alpha", 0, -10), ("bitcoin", 0, 10), ("unquoted", 0, 400)],
    ),
    "volumes": ("coin_id volume_24h_usd", [("bitcoin", 7)]),
    "technicals": (
        "avg_price bb_upper",
        [(10, 10), (9, 10.5), (100, 100), (110, 115), (1, 1), (5, 7)],
    ),
    "signals": (
        "coin_id rsi_14 band_position",
        [("alpha", 0, 25), ("bitcoin", 100, 75), ("unquoted", 100, 75)],
    ),
    "health": (
        "success_pct health records_text last_ok",
        [(100, "positive", "9", True)],
    ),
    "history": ("position status records_fetched", [(1, "SUCCESS", 9)]),
}


def test_raw_quotes_are_enriched_with_metadata_from_any_batch(spark, warehouse):
    def append_and_read(batch_id: str, spot_rows: list, metadata_rows: list) -> list:
        append_quotes(
            warehouse,
            batch_id,
            *(
                create_df(spark, "spot_payloads", rows)
                for rows in (spot_rows, metadata_rows)
            ),
        )
        return to_sorted_rows(
            warehouse.raw_prices.read().select(
                "coin_id", "symbol", "circulating_supply"
            )
        )

    early_metadata = response_row(
        5, {"symbol": "btc", "market_data": {"circulating_supply": 19}}, "bitcoin"
    )
    late_metadata = response_row(9, {"symbol": "late"}, fetched="2024-05-01")
    lower_id_metadata = response_row(7, {"symbol": "lower"})
    bitcoin_row = ("bitcoin", "BTC", 19)
    assert (
        append_and_read(
            "1",
            [],
            [early_metadata, response_row(6, {"symbol": "other run"}, run="run-2")],
        )
        == []
    )
    assert append_and_read(
        "2", [response_row(1, {"bitcoin": {}, "alpha": {}})], []
    ) == [("alpha", "ALP", None), bitcoin_row]
    assert append_and_read("3", [], [late_metadata]) == [
        ("alpha", "LATE", None),
        bitcoin_row,
    ]
    assert append_and_read(
        "4", [], [lower_id_metadata, response_row(8, {"symbol": "higher"}, "bitcoin")]
    ) == [("alpha", "LOWER", None), bitcoin_row]
    assert append_and_read("3", [], [late_metadata]) == [
        ("alpha", "LOWER", None),
        bitcoin_row,
    ]


@pytest.mark.parametrize(
    ("update_cols", "high", "low"),
    [(loads.CANDLE_UPDATE_COLUMNS, 101, 99), (None, 110, 95)],
)
def test_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, warehouse, update_cols, high, low
):
    versions = {
        "10:00": (100, 101, 99, 100, 5),
        "12:00": (100, 110, 95, 108, 50),
        "11:00": (100, 105, 97, 104, 20),
    }
    for row_id, (fetch_time, ohlcv) in enumerate(versions.items()):
        batch_df = create_df(
            spark,
            "raw_ohlcv",
            [candle_row(row_id, "2024-03-01 10:00", f"2024-03-01 {fetch_time}", ohlcv)],
        )
        loads.merge_stg_ohlcv(warehouse, Arrivals.of_candles(batch_df), update_cols)
    staged_df = warehouse.stg_ohlcv.read().select(
        "high_price", "low_price", "close_price", "volume"
    )
    assert to_sorted_rows(staged_df) == [(high, low, 108, 50)]


def test_late_quote_does_not_overwrite_newer_dimension_row(spark, warehouse):
    for row in (
        quote(1, "2024-03-01 10:00", 5.0, symbol="NEW"),
        quote(2, "2024-01-01 10:00", 4.0, symbol="OLD"),
    ):
        quotes = Arrivals.of_quotes(create_df(spark, "raw_prices", [row]))
        loads.merge_stg_prices(warehouse, quotes)
        loads.merge_dim_coins(warehouse, quotes)
    assert to_sorted_rows(
        warehouse.dim_coins.read().select("symbol", "last_updated")
    ) == [("NEW", at("2024-03-01 10:00"))]


def test_load_handles_extreme_candle_timestamps(spark, warehouse):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    rows = [
        candle_row(index, day, "2024-03-05", [1] * 5) for index, day in enumerate(days)
    ]
    candles = Arrivals.of_candles(create_df(spark, "raw_ohlcv", rows))
    loads.merge_stg_ohlcv(warehouse, candles)
    loads.merge_fact_prices(warehouse, candles)
    assert [
        day.isoformat()
        for (day,) in to_sorted_rows(warehouse.fact_prices.read().select("price_date"))
    ] == days


def test_interval_filter_avoids_double_counting_volume(spark):
    hourly_row = candle_row(1, "2024-03-01 00:00", "2024-03-02", (1, 1, 1, 1, 10))
    candles_df = create_df(
        spark, "raw_ohlcv", [hourly_row, (2, *hourly_row[1:3], "1d", *hourly_row[4:])]
    )
    assert [
        build_daily_bars(candles_df, interval).first().volume
        for interval in (None, "1h")
    ] == [20, 10]


def test_report_refresh_overwrites_previous_rows(spark, tmp_path, small_dir, empty_dir):
    assert refresh_top_movers(spark, small_dir, out_dir=str(tmp_path)).count() == 10
    assert refresh_top_movers(spark, empty_dir, out_dir=str(tmp_path)).count() == 0


def test_every_candle_is_either_valid_or_quarantined(spark, tmp_path, odd_dir):
    quarantined_df = validate_candles(spark, odd_dir, out_dir=str(tmp_path)).select(
        "id"
    )
    valid_df = spark.read.parquet(str(tmp_path / "valid_candles")).select("id")
    assert to_sorted_rows(valid_df.union(quarantined_df)) == to_sorted_rows(
        read_input(spark, odd_dir, "raw_ohlcv").select("id")
    )


def test_rejected_payloads_are_quarantined(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        kline_payloads=[
            response_row(1, "[]"),
            response_row(2, "{}"),
            response_row(3, "["),
        ],
    )
    payload_rejects(spark, data_dir, out_dir=str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "payload_quarantine")).select(
        "payload_id", "feed", "defect", "payload"
    )
    assert to_sorted_rows(quarantined_df) == [
        (2, "kline", "wrong_shape", "{}"),
        (3, "kline", "malformed", "["),
    ]
