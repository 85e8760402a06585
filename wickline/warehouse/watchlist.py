"""Publish price and technical indicator series for a watchlist of coins."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import filter_recent_days
from wickline.analytics.candles import CANDLE_KEY, filter_recent_candles
from wickline.analytics.dashboard import (
    CHART_DAYS,
    INDICATOR_DAYS,
    build_price_chart,
    build_signal_cards,
)
from wickline.analytics.quotes import filter_coins
from wickline.analytics.signals import SIGNAL_COLUMNS
from wickline.functions.numeric import zero_if_null, percent_change, positive
from wickline.functions.times import to_utc
from wickline.session import run_concurrently, materialize
from wickline.sources.tables import TableSpec, Table
from wickline.warehouse.store import AGG_DAILY

WATCHLIST_PRICES = TableSpec(
    "watchlist_prices",
    "coin_id string, exchange string, candle_interval string, candle_ts timestamp, close_price double, "
    "volume double, position bigint",
)
WATCHLIST_TECHNICALS = TableSpec("watchlist_technicals", AGG_DAILY.schema)


def publish(
    candles: DataFrame,
    indicators: DataFrame,
    root: str,
    coins: DataFrame | Sequence[str] | str,
    as_of: datetime,
    days: int = CHART_DAYS,
) -> DataFrame:
    """Overwrite the tables under ``root`` with the coins' last ``days`` days of candles and last month of indicators.

    Returns each selected coin's price change over those days and its latest bar's signals, based on the written tables.
    """
    spark = candles.sparkSession
    if not isinstance(coins, DataFrame):
        coins = spark.createDataFrame(
            [coins] if isinstance(coins, str) else coins, "string"
        ).toDF("coin_id")
    prices_table = Table(spark, root, WATCHLIST_PRICES)
    technicals_table = Table(spark, root, WATCHLIST_TECHNICALS)
    recent_candles = filter_coins(
        filter_recent_candles(candles, as_of, days), coins
    ).select(*CANDLE_KEY, "close_price", "volume")
    run_concurrently(
        spark,
        lambda: prices_table.replace(build_price_chart(materialize(recent_candles))),
        lambda: technicals_table.replace(
            filter_coins(
                filter_recent_days(indicators, to_utc(as_of).date(), INDICATOR_DAYS),
                coins,
            )
        ),
    )

    close_position = F.when(F.isnotnull("close_price"), F.col("position"))
    first_close = F.min_by("close_price", close_position).alias("first_close")
    last_close = F.max_by("close_price", close_position).alias("last_close")
    performance = (
        prices_table.read()
        .groupBy("coin_id")
        .agg(F.count("*").alias("candles"), first_close, last_close)
    )
    return (
        coins.select("coin_id")
        .distinct()
        .join(performance, "coin_id", "left")
        .withColumn("candles", zero_if_null("candles"))
        .withColumn("change_pct", percent_change("last_close", positive("first_close")))
        .join(
            build_signal_cards(technicals_table.read()).select(
                "coin_id", "price_date", "rsi_14", *SIGNAL_COLUMNS
            ),
            "coin_id",
            "left",
        )
    )
