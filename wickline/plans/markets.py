"""Market research queries: resampling, market structure, sentiment, risk and correlation."""

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import bars, candles, market, returns, sentiment
from wickline.analytics.quotes import (
    dedup_daily_prices,
    get_latest_prices,
    with_category_and_rank,
)
from wickline.sources.inputs import read_input
from wickline.sources.payloads import decode_coin_metadata


def resample_candles(
    spark: SparkSession, data_dir: str, *, hours: int = 4
) -> DataFrame:
    """Resample hourly candles to ``hours``-hour candles per coin and exchange."""
    return candles.resample(_current_candles(spark, data_dir), hours)


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of each coin's hourly close across exchanges, plus a volume-weighted close."""
    return candles.compute_exchange_spread(_current_candles(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars into a single table of weekly, monthly and yearly bars."""
    return bars.roll_up_bars(read_input(spark, data_dir, "bar_history"))


def calendar_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily closes and compute price changes over calendar days rather than bars."""
    return bars.build_calendar_closes(read_input(spark, data_dir, "bar_history"))


def enriched_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily closes and volumes with market cap, provider-reported price change and sentiment."""
    daily_bars_df = bars.build_daily_bars(_current_candles(spark, data_dir)).select(
        *bars.BAR_KEY, "close_price", "volume"
    )
    return bars.with_market_context(
        daily_bars_df,
        _daily_quotes(spark, data_dir),
        read_input(spark, data_dir, "raw_sentiment"),
    )


def daily_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily share of total market cap and its rank."""
    return market.compute_daily_market_shares(_daily_quotes(spark, data_dir))


def market_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time market summary as of the end of each day."""
    return market.build_summary_history(
        _daily_quotes(spark, data_dir), read_input(spark, data_dir, "raw_sentiment")
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market cap, volume and cap-weighted price change by coin category."""
    metadata_df = decode_coin_metadata(read_input(spark, data_dir, "metadata_payloads"))
    return market.compute_category_totals(
        with_category_and_rank(
            get_latest_prices(read_input(spark, data_dir, "raw_prices")), metadata_df
        )
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked daily market index weighted by market cap."""
    return market.compute_market_index(_daily_quotes(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sentiment score with its band and 7-day moving average."""
    return sentiment.build_sentiment_series(
        read_input(spark, data_dir, "raw_sentiment")
    )


def sentiment_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next-day returns by market sentiment band."""
    return sentiment.compute_next_day_returns_by_band(
        _daily_quotes(spark, data_dir), read_input(spark, data_dir, "raw_sentiment")
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day in the history."""
    return returns.find_extreme_movers(_daily_returns(spark, data_dir))


def return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of returns across all coins for each day."""
    return returns.estimate_return_percentiles(_daily_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining, overbought and oversold coins per day."""
    return returns.compute_market_breadth(read_input(spark, data_dir, "bar_history"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery date."""
    return returns.compute_max_drawdowns(read_input(spark, data_dir, "bar_history"))


def rolling_bitcoin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's 30-day rolling beta and correlation against bitcoin."""
    return returns.compute_rolling_beta(
        _daily_returns(spark, data_dir), market.BITCOIN_ID
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the 50 most traded coins."""
    return returns.compute_top_coin_correlations(
        read_input(spark, data_dir, "bar_history")
    )


def _current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.get_latest_candles(read_input(spark, data_dir, "raw_ohlcv"))


def _daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_daily_prices(read_input(spark, data_dir, "raw_prices"))


def _daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.compute_daily_returns(read_input(spark, data_dir, "bar_history"))
