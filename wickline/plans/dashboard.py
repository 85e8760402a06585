"""Queries for the dashboard panels, computed directly from the input tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.analytics import dashboard
from wickline.analytics.bars import BAR_KEY, build_daily_bars, filter_recent_days
from wickline.analytics.candles import (
    CANDLE_KEY,
    get_latest_candles,
    filter_recent_candles,
)
from wickline.analytics.dashboard import CHART_DAYS, INDICATOR_DAYS
from wickline.analytics.indicators import compute_daily_indicators
from wickline.analytics.market import (
    compute_market_totals,
    compute_top_movers_from_logs,
)
from wickline.analytics.quotes import (
    with_rank_position,
    get_latest_prices,
    filter_coins,
    with_category_and_rank,
)
from wickline.analytics.sentiment import get_latest_score, resolve_sentiment
from wickline.analytics.signals import SIGNAL_MEASURES
from wickline.functions.times import timestamp_lit
from wickline.operators.merge import merge_upsert
from wickline.plans.defaults import (
    LAST_BAR_DAY,
    REPORT_TIME,
    SUMMARY_TIME,
    resolve_output_dir,
)
from wickline.session import materialize
from wickline.sources.inputs import read_input
from wickline.sources.payloads import decode_coin_metadata
from wickline.warehouse.watchlist import publish


def market_overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total market cap, bitcoin dominance, total volume and the latest quote time, formatted for display."""
    return dashboard.build_overview_cards(
        compute_market_totals(
            get_latest_prices(read_input(spark, data_dir, "raw_prices"))
        )
    )


def sentiment_gauge(
    spark: SparkSession, data_dir: str, *, summary_time: datetime = SUMMARY_TIME
) -> DataFrame:
    """Return the latest sentiment reading, falling back to the summary score as of ``summary_time``."""
    sentiment_df = read_input(spark, data_dir, "raw_sentiment")
    return resolve_sentiment(
        sentiment_df,
        get_latest_score(
            sentiment_df.filter(F.col("fetched_at") < timestamp_lit(summary_time))
        ),
    )


def coin_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display card for each coin's latest quote."""
    return dashboard.build_quote_cards(
        get_latest_prices(read_input(spark, data_dir, "raw_prices"))
    )


def mover_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display cards for the top movers, flagging those with unusually high volume."""
    candles_df = read_input(spark, data_dir, "raw_ohlcv")
    quotes_df = read_input(spark, data_dir, "raw_prices")
    return dashboard.build_mover_cards(
        compute_top_movers_from_logs(candles_df, quotes_df, REPORT_TIME)
    )


def coins_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quoted coins, numbered in order of market-cap rank."""
    metadata_df = decode_coin_metadata(read_input(spark, data_dir, "metadata_payloads"))
    coins_df = with_category_and_rank(
        get_latest_prices(read_input(spark, data_dir, "raw_prices")), metadata_df
    )
    last_updated = F.col("fetched_at").alias("last_updated")
    return with_rank_position(
        coins_df.select("coin_id", "symbol", "category", "rank", last_updated)
    )


def recent_candles(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each coin's close prices and volumes for the last seven days, numbered chronologically."""
    candles_df = get_latest_candles(
        filter_recent_candles(
            read_input(spark, data_dir, "raw_ohlcv"), as_of, CHART_DAYS
        )
    )
    return dashboard.build_price_chart(
        materialize(candles_df.select(*CANDLE_KEY, "close_price", "volume"))
    )


def price_comparison(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the last seven days of close prices for the first three coins in alphabetical order."""
    raw_candles_df = filter_recent_candles(
        read_input(spark, data_dir, "raw_ohlcv"), as_of, CHART_DAYS
    )
    return dashboard.build_comparison_chart(
        get_latest_candles(dashboard.filter_first_coins(raw_candles_df))
    )


def change_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_BAR_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a coin-by-date pivot of the last 30 days' price changes to ``change_matrix`` and return it unpivoted."""
    bars_df = read_input(spark, data_dir, "bar_history")
    changes_df = filter_recent_days(
        compute_daily_indicators(bars_df, ["price_change_1d_pct"]),
        today,
        INDICATOR_DAYS,
    )
    matrix_df = dashboard.change_matrix(
        changes_df,
        dashboard.collect_distinct_dates(
            filter_recent_days(bars_df, today, INDICATOR_DAYS)
        ),
    )
    path = f"{resolve_output_dir(spark, out_dir)}/change_matrix"
    matrix_df.write.parquet(path, mode="overwrite")
    return dashboard.unpivot_change_matrix(
        spark.read.schema(matrix_df.schema).parquet(path)
    )


def volume_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest 24-hour trading volume."""
    return dashboard.build_volume_chart(
        get_latest_prices(read_input(spark, data_dir, "raw_prices"))
    )


def recent_indicators(
    spark: SparkSession, data_dir: str, *, today: date = LAST_BAR_DAY
) -> DataFrame:
    """Return all 16 indicators for the last 30 days. Earlier bars still contribute to their windows and averages."""
    return filter_recent_days(
        compute_daily_indicators(read_input(spark, data_dir, "bar_history")),
        today,
        INDICATOR_DAYS,
    )


def technical_chart_series(
    spark: SparkSession, data_dir: str, *, today: date = LAST_BAR_DAY
) -> DataFrame:
    """Return each coin's price, Bollinger Bands, RSI and volume spikes for the last 30 days."""
    indicators_df = compute_daily_indicators(
        read_input(spark, data_dir, "bar_history"), dashboard.CHART_MEASURES
    )
    return dashboard.build_technical_chart(
        filter_recent_days(indicators_df, today, INDICATOR_DAYS)
    )


def signal_summary(
    spark: SparkSession, data_dir: str, *, today: date = LAST_BAR_DAY
) -> DataFrame:
    """Return the four signals for each coin's latest bar, excluding coins with no bar in the last 30 days."""
    indicators_df = compute_daily_indicators(
        read_input(spark, data_dir, "bar_history"), SIGNAL_MEASURES
    )
    return dashboard.build_signal_cards(
        filter_recent_days(indicators_df, today, INDICATOR_DAYS)
    )


def publish_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    coins: Sequence[str] | str | None = None,
    days: int = 14,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish time series for ``coins`` (default: all configured coins) and return their performance and signals."""
    selected_coins = (
        read_input(spark, data_dir, "symbol_map") if coins is None else coins
    )
    history_df = filter_coins(
        read_input(spark, data_dir, "bar_history"), selected_coins
    )
    candles_df = get_latest_candles(
        filter_coins(read_input(spark, data_dir, "raw_ohlcv"), selected_coins)
    )
    indicators_df = compute_daily_indicators(
        merge_upsert(history_df, build_daily_bars(candles_df), BAR_KEY)
    )
    return publish(
        candles_df,
        indicators_df,
        resolve_output_dir(spark, out_dir),
        selected_coins,
        as_of,
        days,
    )
