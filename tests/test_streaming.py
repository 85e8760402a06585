"""Tests for streaming jobs with late data, restarts and replayed micro-batches. All rows are synthetic."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows, run_duckdb_query
from tests.samples import at, candle_row, kline, quote, response_row, write_tables
from wickline.plans.ingestion_sql import INGEST_SPOT_PRICES
from wickline.plans.streams import stream_refresh
from wickline.sources.inputs import read_input, read_input_stream
from wickline.sources.payloads import LANDING_TABLES, Landing
from wickline.sources.tables import Table
from wickline.streaming import candles, quotes, uptime
from wickline.streaming.refresh import start_landing_stream
from wickline.warehouse.store import Warehouse


class StreamingJobHarness:
    """Runs a streaming job against input directories that a test populates incrementally."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inputs = base_dir / "input"
        self.outputs = base_dir / "output"
        self.root = str(self.outputs)
        self.warehouse = Warehouse(spark, self.root)
        self.start = None

    def stream(self, table: str):
        return read_input_stream(self.spark, str(self.inputs), table)

    def deliver(self, **tables) -> None:
        """Write input rows and run the job from its checkpoint until all available data is processed."""
        write_tables(self.inputs, **tables)
        self.start().awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash after processing it but before the checkpoint commit."""
        commit_file = max(
            self.outputs.glob("checkpoints/*/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.deliver()
        assert commit_file.exists()

    def table(self, spec):
        return Table(self.spark, self.root, spec).read()


@pytest.fixture
def job(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def test_landing_stream_updates_warehouse_idempotently(spark, job):
    job.start = lambda: start_landing_stream(
        Landing(*map(job.stream, LANDING_TABLES)),
        lambda: read_input(spark, str(job.inputs), "symbol_map"),
        job.warehouse,
    )
    for payload_id, price in ((9, 20.0), (2, 10.0)):
        job.deliver(
            spot_payloads=[response_row(payload_id, {"alpha": {"usd": price}})],
            kline_payloads=[
                response_row(payload_id, [kline("2024-03-05", price)]),
                response_row(payload_id + 1, "<html>"),
            ],
        )
    warehouse = job.warehouse
    assert (
        warehouse.stg_prices.read().first().price_usd
        == warehouse.agg_daily.read().first().sma_7
        == 20
    )
    assert (
        to_sorted_rows(warehouse.run_audit.read().select("status", "records_fetched"))
        == [("SUCCESS", 2)] * 2
    )
    assert [
        commit.dropped_payloads for commit in warehouse.raw_ohlcv.receipts().collect()
    ] == [1, 1]

    before = {
        name: sorted(table.read().collect()) for name, table in warehouse.tables.items()
    }
    job.repeat_last_batch()
    assert {
        name: sorted(table.read().collect()) for name, table in warehouse.tables.items()
    } == before


def test_streamed_quotes_match_batch_ingestion(job, small_dir):
    stream_refresh(job.spark, small_dir, out_dir=job.root)
    expected = run_duckdb_query(small_dir, INGEST_SPOT_PRICES)
    assert_same_rows(
        job.warehouse.raw_prices.read().select(expected.column_names), expected
    )


def test_revising_old_candle_recomputes_later_indicators(job):
    job.start = lambda: candles.start_candle_revisions_stream(
        job.stream("raw_ohlcv"), job.warehouse
    )
    old_day, new_day = "2023-01-01", "2024-03-01"
    job.deliver(
        raw_ohlcv=[
            candle_row(1, old_day, old_day, [10] * 5),
            candle_row(2, new_day, new_day, [30] * 5),
        ]
    )
    job.deliver(
        raw_ohlcv=[
            candle_row(3, old_day, "2024-03-02", [20] * 5),
            candle_row(4, new_day, "2024-02-01", [99] * 5),
        ]
    )
    job.repeat_last_batch()
    indicators_df = job.warehouse.agg_daily.read().select(
        "price_date", "sma_7", "price_change_1d_pct"
    )
    assert to_sorted_rows(indicators_df) == [
        (date(2023, 1, 1), 20, 0),
        (date(2024, 3, 1), 25, 50),
    ]


def test_volume_alert_is_inserted_updated_and_deleted(job):
    def ingest_and_get_alerts(row_id: int, day: str, volume: float) -> list:
        job.deliver(
            raw_ohlcv=[candle_row(row_id, day, "2024-03-04", (1, 1, 1, 1, volume))]
        )
        return to_sorted_rows(
            job.table(candles.VOLUME_ALERTS).select("price_date", "volume_status")
        )

    job.start = lambda: candles.start_volume_alerts_stream(
        job.stream("raw_ohlcv"), job.warehouse
    )
    assert ingest_and_get_alerts(1, "2024-03-01", 100) == []
    assert ingest_and_get_alerts(2, "2024-01-30", 1) == [(date(2024, 3, 1), "ELEVATED")]
    assert ingest_and_get_alerts(3, "2024-01-31", 1) == [(date(2024, 3, 1), "SPIKE!")]
    job.repeat_last_batch()
    assert job.table(candles.VOLUME_ALERTS).count() == 1
    assert ingest_and_get_alerts(4, "2024-01-30", 500) == []


def test_quotes_are_enriched_regardless_of_arrival_order(job):
    def get_enriched_quotes() -> list:
        return to_sorted_rows(
            job.table(quotes.NAMED_QUOTES).select("payload_id", "metadata_id", "symbol")
        )

    job.start = lambda: quotes.start_quote_enrichment_stream(
        *map(job.stream, ["spot_payloads", "metadata_payloads"]), job.root
    )
    job.deliver(spot_payloads=[response_row(1, {"alpha": {"usd": 1}})])
    assert get_enriched_quotes() == [(1, None, "ALP")]
    job.deliver(
        metadata_payloads=[response_row(8, {"symbol": "second"}, fetched="2024-05-01")]
    )
    assert get_enriched_quotes() == [(1, 8, "SECOND")]
    job.deliver(
        metadata_payloads=[
            response_row(7, {"symbol": "first"}),
            response_row(6, "<html>"),
        ]
    )
    job.deliver(
        spot_payloads=[response_row(2, {"alpha": {}})],
        metadata_payloads=[response_row(9, {"symbol": "third"})],
    )
    job.repeat_last_batch()
    assert get_enriched_quotes() == [(1, 7, "FIRST"), (2, 7, "FIRST")]


def test_older_quote_does_not_overwrite_latest_quote(job):
    job.start = lambda: quotes.start_latest_quotes_stream(
        job.stream("raw_prices"), job.root
    )
    job.deliver(raw_prices=[quote(1, "2024-03-02", None, market_cap_usd=30)])
    older_quote = quote(2, "2024-03-01", 9, market_cap_usd=1)
    job.deliver(
        raw_prices=[older_quote, quote(3, "2024-03-01", 2, "beta", market_cap_usd=10)]
    )
    job.repeat_last_batch()
    latest_df = job.table(quotes.QUOTE_BOARD).select(
        "coin_id", "price_usd", "quotes_seen", "dominance_pct"
    )
    assert to_sorted_rows(latest_df) == [("alpha", None, 2, 75), ("beta", 2, 1, 25)]


def test_price_ranges_count_each_quote_once(spark, job):
    job.start = lambda: quotes.start_price_panes_stream(
        job.stream("raw_prices"), job.root
    )
    job.deliver(
        raw_prices=[quote(1, "2024-03-01 05:00", 4), quote(2, "2024-03-01 06:00", 9)]
    )
    job.deliver(
        raw_prices=[quote(3, "2024-03-01 01:00", 2), quote(4, "2024-03-01 05:30", None)]
    )
    job.repeat_last_batch()
    full_windows = [
        ("alpha", at(start), 3, 2, 9, 5, 9)
        for start in ("2024-02-29 12:00", "2024-02-29 18:00", "2024-03-01")
    ]
    partial_windows = [
        ("alpha", at("2024-02-29 06:00"), 2, 2, 4, 3, 4),
        ("alpha", at("2024-03-01 06:00"), 1, 9, 9, 9, 9),
    ]
    assert_same_rows(
        quotes.price_ranges(spark, job.root), full_windows + partial_windows
    )


def test_late_attempt_merges_sessions_and_duplicate_counts_once(spark, job):
    def attempt_row(start: str, status: str | None = "SUCCESS") -> tuple:
        return (start, 1, "collector", at(start), None, status, 2, None)

    job.start = lambda: uptime.start_uptime_stream(job.stream("run_log"), job.root)
    job.deliver(
        run_log=[attempt_row("2024-02-29 22:00"), attempt_row("2024-03-01 02:00")]
    )
    assert uptime.uptime_sessions(spark, job.root).count() == 2
    job.deliver(
        run_log=[attempt_row("2024-03-01 00:00", None), attempt_row("2024-02-29 22:00")]
    )
    job.repeat_last_batch()
    merged_session = (
        "collector",
        at("2024-02-29 22:00"),
        at("2024-03-01 02:00"),
        3,
        1,
        6,
    )
    assert to_sorted_rows(uptime.uptime_sessions(spark, job.root)) == [merged_session]
