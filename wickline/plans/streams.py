"""Queries that replay entire input tables through a streaming job and return its output tables.

Jobs treat every replayed row as new, so ``out_dir`` should not contain output from an earlier run over the same rows.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.analytics.bars import BAR_KEY
from wickline.plans.defaults import REPORT_TIME, open_warehouse, resolve_output_dir
from wickline.sources.inputs import read_input
from wickline.sources.payloads import LANDING_TABLES, Landing
from wickline.sources.tables import Table
from wickline.streaming import candles, quotes, uptime
from wickline.streaming.refresh import start_landing_stream
from wickline.streaming.running import replay_inputs
from wickline.warehouse.views import get_coin_snapshot


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse from streamed payloads, and return a snapshot of each coin with quotes and candles."""
    warehouse = open_warehouse(spark, out_dir)
    read_symbol_map = partial(read_input, spark, data_dir, "symbol_map")

    def start_query(*streams: DataFrame) -> StreamingQuery:
        return start_landing_stream(
            Landing(*streams), read_symbol_map, warehouse, as_of=as_of
        )

    replay_inputs(spark, data_dir, LANDING_TABLES, start_query, deal_by="payload_id")
    closes = warehouse.fact_prices.read().select(*BAR_KEY, "close_price")
    quote_columns = ["symbol", "price_usd", "market_cap_usd"]
    bar_columns = [
        "price_date",
        "close_price",
        "rsi_14",
        "price_change_1d_pct",
        "volume_spike",
    ]
    return (
        get_coin_snapshot(warehouse)
        .join(closes, list(BAR_KEY))
        .select("coin_id", *quote_columns, *bar_columns, "mover_position")
    )


def stream_candle_revisions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream candles and return the daily bars and main indicators, updated for revised and late-arriving candles."""
    warehouse = open_warehouse(spark, out_dir)
    replay_inputs(
        spark,
        data_dir,
        ["raw_ohlcv"],
        lambda df: candles.start_candle_revisions_stream(df, warehouse),
        deal_by="id",
    )
    bars = warehouse.fact_prices.read().select(
        *BAR_KEY,
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "avg_price",
        "volume"
    )
    indicators = warehouse.agg_daily.read().select(
        *BAR_KEY,
        "sma_7",
        "ema_7",
        "rsi_14",
        "volatility",
        "volume_spike",
        "price_change_1d_pct"
    )
    return bars.join(indicators, list(BAR_KEY))


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Raise and retract volume alerts from streamed candles, and return the alerts that remain active."""
    warehouse = open_warehouse(spark, out_dir)
    replay_inputs(
        spark,
        data_dir,
        ["raw_ohlcv"],
        lambda df: candles.start_volume_alerts_stream(df, warehouse),
        deal_by="id",
    )
    return Table(spark, warehouse.root, candles.VOLUME_ALERTS).read()


def stream_enrich_prices(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Enrich streamed spot quotes with streamed metadata from the same run, regardless of arrival order."""
    root = resolve_output_dir(spark, out_dir)
    tables = ["spot_payloads", "metadata_payloads"]
    replay_inputs(
        spark,
        data_dir,
        tables,
        lambda *streams: quotes.start_quote_enrichment_stream(*streams, root),
        deal_by="payload_id",
    )
    return Table(spark, root, quotes.NAMED_QUOTES).read().drop("fetched_at")


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream quotes and return each coin's latest quote and market dominance."""
    root = resolve_output_dir(spark, out_dir)
    replay_inputs(
        spark,
        data_dir,
        ["raw_prices"],
        lambda df: quotes.start_latest_quotes_stream(df, root),
        deal_by="id",
    )
    return Table(spark, root, quotes.QUOTE_BOARD).read()


def stream_price_ranges(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream quotes and return each coin's low, high, mean and last price over sliding 24-hour windows."""
    root = resolve_output_dir(spark, out_dir)
    replay_inputs(
        spark,
        data_dir,
        ["raw_prices"],
        lambda df: quotes.start_price_panes_stream(df, root),
        deal_by="id",
    )
    return quotes.price_ranges(spark, root)


def stream_uptime_sessions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the streamed run log into periods of continuous uptime for each collector."""
    root = resolve_output_dir(spark, out_dir)
    replay_inputs(
        spark,
        data_dir,
        ["run_log"],
        lambda df: uptime.start_uptime_stream(df, root),
        deal_by="run_at",
    )
    return uptime.uptime_sessions(spark, root)
