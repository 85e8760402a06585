"""Queries for individual technical indicators and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.analytics import hindsight, signals
from wickline.analytics.bars import DAILY_SERIES
from wickline.analytics.candles import (
    HOURLY_SERIES,
    get_latest_candles,
    filter_hourly_candles,
)
from wickline.analytics.indicators import (
    compute_daily_indicators,
    ema,
    macd,
    returns,
    rsi,
    scan_indicators,
    select_indicators,
    standard_indicators,
    typical_price,
    volatility,
    vwap,
)
from wickline.operators.scans import partition_by_block
from wickline.sources.inputs import read_input


def simple_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close price with its 7-bar simple moving average (SMA)."""
    columns = {"close_price": F.col("close_price")} | standard_indicators(["sma_7"])
    return select_indicators(read_input(spark, data_dir, "bar_history"), columns)


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-bar exponential moving average (EMA) of the close price per coin and day."""
    return scan_indicators(
        read_input(spark, data_dir, "bar_history"), {"ema_7": ema(7)}
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-bar relative strength index (RSI) per coin and day."""
    return scan_indicators(
        read_input(spark, data_dir, "bar_history"),
        {"rsi_14": rsi(14, partition_by_block(DAILY_SERIES))},
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-bar SMA of the close price with bands two standard deviations above and below."""
    return compute_daily_indicators(
        read_input(spark, data_dir, "bar_history"),
        ["bb_upper", "bb_middle", "bb_lower"],
    )


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical price and its 14-bar volume-weighted average (VWAP)."""
    columns = {"typical_price": typical_price(), "vwap": vwap()}
    return select_indicators(read_input(spark, data_dir, "bar_history"), columns)


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar-to-bar returns and their 24-bar rolling standard deviation."""
    columns = {"daily_return": returns(), "volatility": volatility()}
    return select_indicators(read_input(spark, data_dir, "bar_history"), columns)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each day's volume to its 7-bar moving average, with an alert level."""
    return signals.compute_volume_levels(
        read_input(spark, data_dir, "bar_history")
    ).drop("volume")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage change in close price over 1, 7 and 30 bars."""
    indicator_names = [
        "price_change_1d_pct",
        "price_change_7d_pct",
        "price_change_30d_pct",
    ]
    return compute_daily_indicators(
        read_input(spark, data_dir, "bar_history"), indicator_names
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MACD line, signal line and histogram, skipping bars with a null close price."""
    return scan_indicators(
        read_input(spark, data_dir, "bar_history").filter(F.isnotnull("close_price")),
        macd(),
    )


def hourly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages, Bollinger Bands and RSI over hourly close prices per coin and exchange."""
    candles_df = get_latest_candles(
        filter_hourly_candles(read_input(spark, data_dir, "raw_ohlcv"))
    ).filter(F.isnotnull("close_price"))
    columns = standard_indicators(
        ["sma_7", "ema_7", "bb_upper", "bb_lower", "rsi_14"], HOURLY_SERIES
    )
    return select_indicators(candles_df, columns, HOURLY_SERIES)


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's streaks of consecutive overbought or oversold bars."""
    return signals.find_rsi_streaks(relative_strength_index(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 7-day forward returns for each label of the four signals."""
    return signals.compute_signal_outcomes(read_input(spark, data_dir, "bar_history"))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a coin's 7-bar SMA crosses its 20-bar SMA."""
    return signals.find_ma_crossovers(read_input(spark, data_dir, "bar_history"))


def point_in_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each coin's indicators as of the end of each past hour, before later runs overwrote them."""
    return hindsight.compute_point_in_time_indicators(
        *(read_input(spark, data_dir, name) for name in ("raw_ohlcv", "bar_history"))
    )


def backtest_rsi_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an RSI oversold/overbought strategy against buy-and-hold for each coin."""
    return hindsight.backtest_rsi_strategy(read_input(spark, data_dir, "bar_history"))
