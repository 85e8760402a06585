"""Build the cards, tables and chart series of the market dashboard for all coins at once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import BAR_KEY, DAILY_SERIES
from wickline.analytics.candles import CANDLE_KEY, CANDLE_ORDER
from wickline.analytics.signals import SIGNAL_COLUMNS, latest_indicators, with_signals
from wickline.functions.display import (
    REFRESH_TIME_FORMAT,
    format_large_number,
    format_metric,
    format_price,
    format_timestamp,
)
from wickline.functions.labels import (
    ELEVATED_VOLUME_THRESHOLD,
    VOLUME_SPIKE_THRESHOLD,
    change_direction,
    change_size,
)
from wickline.functions.text import capitalize
from wickline.operators.ranking import top_k
from wickline.operators.slices import with_position
from wickline.session import create_empty_df

# Lookback periods, in days, for the price charts and the indicator panels.
CHART_DAYS = 7
INDICATOR_DAYS = 30

CHART_MEASURES = (
    "avg_price",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "rsi_14",
    "volume_spike",
)


def build_overview_cards(totals: DataFrame) -> DataFrame:
    """Format the headline figures from ``compute_market_totals`` for display."""
    return totals.select(
        format_large_number("total_market_cap").alias("cap_text"),
        format_metric("btc_dominance_pct", 1, "%").alias("dominance_text"),
        format_large_number("total_volume_24h").alias("volume_text"),
        "last_refresh",
        format_timestamp("last_refresh", REFRESH_TIME_FORMAT).alias("refresh_text"),
        "coins",
    )


def build_quote_cards(latest_quotes: DataFrame) -> DataFrame:
    """Build one card per coin with its price, market cap and 24-hour change."""
    return latest_quotes.select(
        "coin_id",
        F.upper("symbol").alias("symbol"),
        "name",
        format_price("price_usd").alias("price_text"),
        format_large_number("market_cap_usd").alias("cap_text"),
        change_direction("price_change_24h_pct").alias("direction"),
        change_size("price_change_24h_pct").alias("change_size"),
    )


def build_mover_cards(movers: DataFrame) -> DataFrame:
    """Build one card per top mover, with a badge if its volume is elevated."""
    is_high_volume = F.coalesce(
        F.col("volume_spike_ratio") > ELEVATED_VOLUME_THRESHOLD, F.lit(False)
    )
    return movers.select(
        "position",
        "coin_id",
        F.upper("symbol").alias("symbol"),
        change_direction("price_change_24h_pct").alias("direction"),
        change_size("price_change_24h_pct").alias("change_size"),
        is_high_volume.alias("high_volume"),
        F.when(is_high_volume, format_metric("volume_spike_ratio", 1, "x")).alias(
            "volume_text"
        ),
    )


def build_signal_cards(indicators: DataFrame) -> DataFrame:
    """Return the four signals and their underlying indicators from each coin's latest indicator row."""
    indicator_columns = ["rsi_14", "volatility", "volume_spike", "band_position"]
    return with_signals(latest_indicators(indicators)).select(
        *BAR_KEY, *indicator_columns, *SIGNAL_COLUMNS
    )


def build_volume_chart(latest_quotes: DataFrame) -> DataFrame:
    """Return the 24-hour volume from each coin's latest quote, dropping nulls."""
    return latest_quotes.select("coin_id", "volume_24h_usd").filter(
        F.isnotnull("volume_24h_usd")
    )


def build_price_chart(candles: DataFrame) -> DataFrame:
    """Return closes and volumes with a chronological row number per coin.

    Row numbers are computed in slices to handle skew from coins listed on many exchanges.
    """
    return with_position(
        candles.select(*CANDLE_KEY, "close_price", "volume"), ["coin_id"], CANDLE_ORDER
    )


def get_distinct_coins(df: DataFrame) -> DataFrame:
    """Return the distinct coin IDs available for selection, in alphabetical order."""
    return df.select("coin_id").distinct().orderBy("coin_id")


def filter_first_coins(df: DataFrame, count: int = 3) -> DataFrame:
    """Keep the rows of the first ``count`` coins in alphabetical order, adding their ``coin_position``."""
    selected_coins = top_k(get_distinct_coins(df), ["coin_id"], count, "coin_position")
    return df.join(F.broadcast(selected_coins), "coin_id")


def build_comparison_chart(candles: DataFrame) -> DataFrame:
    """Build a labelled close price series for each coin selected by :func:`filter_first_coins`."""
    label = capitalize("coin_id").alias("label")
    return candles.select(
        "coin_position",
        "coin_id",
        label,
        "exchange",
        "candle_interval",
        "candle_ts",
        "close_price",
    )


def build_technical_chart(indicators: DataFrame) -> DataFrame:
    """Return price, Bollinger Bands, RSI and volume spikes with a chronological row number per coin."""
    position = F.row_number().over(DAILY_SERIES.ordered())
    is_spike = F.col("volume_spike") > VOLUME_SPIKE_THRESHOLD
    return indicators.select(
        *BAR_KEY,
        position.alias("position"),
        *CHART_MEASURES,
        is_spike.alias("is_spike")
    )


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates of bars or indicator rows to the driver, in ascending order.

    The result is small because it has at most one entry per calendar day.
    """
    return sorted(day for (day,) in df.select("price_date").distinct().collect())


def change_matrix(indicators: DataFrame, dates: list[date]) -> DataFrame:
    """Pivot daily changes into a heatmap with one row per coin and one column per date. Missing bars are null."""
    daily_changes = indicators.withColumn("day", F.col("price_date").cast("string"))
    return (
        daily_changes.groupBy("coin_id")
        .pivot("day", [day.isoformat() for day in dates])
        .avg("price_change_1d_pct")
    )


def unpivot_change_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a :func:`change_matrix` to long format, keeping null cells."""
    date_columns = matrix.columns[1:]
    if not date_columns:
        return create_empty_df(
            matrix.sparkSession, "coin_id string, price_date date, change_pct double"
        )
    return matrix.unpivot(
        "coin_id", date_columns, "price_date", "change_pct"
    ).withColumn("price_date", F.to_date("price_date"))
