"""Test that incremental indicators and alerts from per-coin ring buffers match a full recompute without reading history."""

import random
from datetime import date, timedelta

import pytest

from tests.comparing import assert_same_rows
from tests.samples import bars, candle_row, create_df, kline
from tests.storing import unreadable
from wickline.analytics.signals import volume_alerts
from wickline.sources.payloads import LANDING_TABLES, Landing
from wickline.sources.tables import Table
from wickline.streaming.candles import VOLUME_ALERTS, recompute_volume_alerts
from wickline.warehouse import loads
from wickline.warehouse.loads import Arrivals
from wickline.warehouse.rings import RING_BUFFER_SIZE
from wickline.warehouse.store import Warehouse

START, DAYS = date(2023, 5, 1), 200
NEXT_DAY = date(2024, 3, 1)


def edge_case_histories() -> dict[str, list[dict]]:
    """Return synthetic histories whose carried-forward values long predate the ring buffer, or whose length is near its capacity."""
    rng = random.Random(6)
    closes = [rng.uniform(5, 9) for _ in range(DAYS)]
    volumes = [rng.uniform(1, 50) for _ in range(DAYS)]
    series = {
        "plain": (closes, volumes),
        "holed": ([rng.choice([None, None, 0, close]) for close in closes], volumes),
        "unpriced": (closes[:60] + [None] * 140, volumes),
        "lately unpriced": (closes[:130] + [None] * 40 + closes[170:], volumes),
        "halted": (closes, volumes[:60] + [0] * 140),
        "cancelling": (closes, volumes[:60] + [2, -2] * 70),
        "dormant": (closes[:90], volumes),
        "short": (closes[:9], volumes),
        **{
            f"{size} bars": (closes[:size], volumes)
            for size in (RING_BUFFER_SIZE - 1, RING_BUFFER_SIZE, RING_BUFFER_SIZE + 1)
        },
    }
    histories = {coin: bars(*columns, coin, START) for coin, columns in series.items()}
    return histories | {"sparse": bars(closes, volumes, "sparse", START)[::3]}


def load_bars(
    warehouse: Warehouse,
    records: list[tuple[str, date, float | None, float]],
    fetch_hour: int = 0,
) -> Arrivals:
    """Merge one candle per (coin, date, close, volume) record into the staging and fact tables."""
    rows = [
        candle_row(
            row_id,
            str(day),
            f"2025-01-01 {fetch_hour:02d}:00",
            [close] * 4 + [volume],
            coin,
        )
        for row_id, (coin, day, close, volume) in enumerate(records)
    ]
    candles = Arrivals.of_candles(create_df(warehouse.spark, "raw_ohlcv", rows))
    loads.merge_stg_ohlcv(warehouse, candles)
    loads.merge_fact_prices(warehouse, candles)
    return candles


def test_alerts_for_dormant_and_halted_coins_do_not_read_historical_partitions(
    spark, tmp_path
):
    histories = edge_case_histories()
    warehouse = Warehouse(spark, str(tmp_path))
    initial_records = [
        (coin, bar["price_date"], 1, bar["volume"])
        for coin in histories
        for bar in histories[coin]
    ]
    recompute_volume_alerts(warehouse, load_bars(warehouse, initial_records))
    with unreadable(tmp_path, "*/period=2023*"):
        for fetch_hour, (day_offset, volume) in enumerate(((1, 90), (0, 900))):
            new_records = [
                (coin, NEXT_DAY + timedelta(day_offset), 1, volume)
                for coin in [*histories, "new"]
            ]
            recompute_volume_alerts(
                warehouse, load_bars(warehouse, new_records, fetch_hour)
            )
    assert_same_rows(
        Table(spark, warehouse.root, VOLUME_ALERTS).read(),
        volume_alerts(warehouse.fact_prices.read()),
    )
