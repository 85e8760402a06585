"""Tests for partition pruning in incremental loads. Files that must be skipped are corrupted so that reading them fails."""

import random
from datetime import date, timedelta

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import at, candle_row, create_df, kline, response_row, write_tables
from tests.storing import unreadable
from wickline.analytics.signals import latest_indicators, volume_alerts
from wickline.sources.inputs import read_input_stream
from wickline.sources.tables import Table
from wickline.streaming.candles import VOLUME_ALERTS, recompute_volume_alerts
from wickline.streaming.quotes import NAMED_QUOTES, start_quote_enrichment_stream
from wickline.warehouse import loads
from wickline.warehouse.loads import Arrivals
from wickline.warehouse.store import Warehouse

START_DATE = date(2023, 9, 1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load_bars(warehouse: Warehouse, rows: list[tuple]) -> Arrivals:
    new_candles = Arrivals.of_candles(create_df(warehouse.spark, "raw_ohlcv", rows))
    loads.merge_stg_ohlcv(warehouse, new_candles)
    loads.merge_fact_prices(warehouse, new_candles)
    return new_candles


def test_bar_revision_skips_unaffected_bar_and_alert_partitions(spark, warehouse):
    days = [str(START_DATE + timedelta(days=offset)) for offset in range(182)]
    rows = [
        candle_row(index, day, day, (1, 1, 1, 1, 9 if index % 5 == 0 else 1))
        for index, day in enumerate(days)
    ]
    recompute_volume_alerts(warehouse, load_bars(warehouse, rows))
    with unreadable(warehouse.root, "*/period=2023-09*", "*/period=2024-0*"):
        recompute_volume_alerts(
            warehouse,
            load_bars(
                warehouse,
                [candle_row(900, "2023-11-28", "2024-03-05", (1, 1, 1, 1, 90))],
            ),
        )
    assert_same_rows(
        Table(spark, warehouse.root, VOLUME_ALERTS).read(),
        volume_alerts(warehouse.fact_prices.read()),
    )


def test_quote_enrichment_skips_date_partitions_of_other_runs(
    spark, warehouse, tmp_path
):
    def write_and_process_payloads(payload_id: int, day: str) -> None:
        bodies_by_table = {
            "spot_payloads": {"alpha": {}},
            "metadata_payloads": {"symbol": day},
        }
        rows_by_table = {
            name: [response_row(payload_id, body, run=day, fetched=day)]
            for name, body in bodies_by_table.items()
        }
        data_dir = write_tables(tmp_path, **rows_by_table)
        start_quote_enrichment_stream(
            *(read_input_stream(spark, data_dir, name) for name in bodies_by_table),
            warehouse.root
        ).awaitTermination()

    write_and_process_payloads(1, "2024-03-04")
    with unreadable(warehouse.root, "named_quotes/*", "coin_metadata/*"):
        write_and_process_payloads(2, "2024-03-05")
    enriched_df = Table(spark, warehouse.root, NAMED_QUOTES).read()
    assert to_sorted_rows(enriched_df.select("payload_id", "symbol")) == [
        (1, "2024-03-04"),
        (2, "2024-03-05"),
    ]
