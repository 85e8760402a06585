"""Exchange candle transforms: coin mapping, deduplication, resampling and cross-exchange comparison."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.analytics.quotes import LOG_ORDER, filter_coins
from wickline.functions.numeric import ColumnOrName, percent_change, weighted_mean
from wickline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_time,
    timestamp_lit,
)
from wickline.operators.joins import lookup_join
from wickline.operators.ranking import latest_per_key
from wickline.operators.series import Series

CANDLE_KEY = ("coin_id", "exchange", "candle_interval", "candle_ts")
# Sort order for a coin's candles across all exchanges and intervals.
CANDLE_ORDER = ("candle_ts", "exchange", "candle_interval")
OHLCV = ("open_price", "high_price", "low_price", "close_price", "volume")

# Seconds per unit suffix of a candle interval such as ``15m``.
INTERVAL_UNIT_SECONDS = {
    "s": 1,
    "m": 60,
    "h": SECONDS_PER_HOUR,
    "d": SECONDS_PER_DAY,
    "w": 7 * SECONDS_PER_DAY,
}

HOURLY_SERIES = Series(("coin_id", "exchange"), "candle_ts")

# The exchange polled by the candle feed, and its default mapping from trading pair to coin ID.
POLLED_EXCHANGE = "binance"
DEFAULT_PAIRS = {
    "BTCUSDT": "bitcoin",
    "ETHUSDT": "ethereum",
    "BNBUSDT": "binancecoin",
    "SOLUSDT": "solana",
    "XRPUSDT": "ripple",
}


def default_symbol_map(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_PAIRS`` as a lookup table."""
    return spark.createDataFrame(
        list(DEFAULT_PAIRS.items()), "pair string, coin_id string"
    )


def map_symbols(
    klines: DataFrame, symbol_map: DataFrame, exchange: str = POLLED_EXCHANGE
) -> DataFrame:
    """Add ``exchange`` and ``coin_id`` to decoded klines. Unmapped pairs use the lowercased pair as a placeholder ID."""
    lookup = symbol_map.select(F.col("pair").alias("request_key"), "coin_id")
    return lookup_join(klines, lookup, ["request_key"]).withColumns(
        {
            "coin_id": F.coalesce("coin_id", F.lower("request_key")),
            "exchange": F.lit(exchange),
        }
    )


def build_coin_remapping(symbol_map: DataFrame) -> DataFrame:
    """Map each placeholder ``coin_id`` to its ``proper_coin_id``.

    If several pairs differ only in case, the one that sorts first is used.
    """
    return symbol_map.groupBy(F.lower("pair").alias("coin_id")).agg(
        F.min_by("coin_id", "pair").alias("proper_coin_id")
    )


def get_remapped_coins(remapping: DataFrame) -> DataFrame:
    """Return the distinct source and target coin IDs of a mapping from :func:`build_coin_remapping`."""
    return remapping.select(
        F.explode(F.array("coin_id", "proper_coin_id")).alias("coin_id")
    ).distinct()


def remap_coin_ids(df: DataFrame, remapping: DataFrame) -> DataFrame:
    """Apply a mapping from :func:`build_coin_remapping`, recording the old ID in ``former_coin_id``.

    Rows that already have a ``former_coin_id`` are not remapped again.
    """
    needs_remap = F.isnotnull("proper_coin_id") & F.isnull("former_coin_id")
    source_columns = {"coin_id": "proper_coin_id", "former_coin_id": "coin_id"}
    updates = {
        name: F.when(needs_remap, F.col(source)).otherwise(F.col(name))
        for name, source in source_columns.items()
    }
    return (
        lookup_join(df, remapping, ["coin_id"])
        .withColumns(updates)
        .drop("proper_coin_id")
    )


def remap_candles(
    candles: DataFrame, remapping: DataFrame, recency: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Apply :func:`remap_coin_ids` to candles, keeping the latest version on key collisions.

    Candles of unaffected coins skip deduplication to avoid a shuffle.
    """
    affected_coins = get_remapped_coins(remapping)
    unaffected_candles = lookup_join(candles, affected_coins, ["coin_id"], "left_anti")
    return unaffected_candles.unionByName(
        get_latest_candles(
            remap_coin_ids(filter_coins(candles, affected_coins), remapping), recency
        )
    )


def find_local_time_fetches(versions: DataFrame, offset: timedelta) -> DataFrame:
    """Return the ``fetched_at`` of each fetch whose candles were timestamped in local time.

    A fetch qualifies if its latest candle opens after the fetch time, by at most ``offset``.
    """
    lead_micros = F.unix_micros(F.max("candle_ts")) - F.unix_micros("fetched_at")
    fetches = versions.groupBy("fetched_at").agg(lead_micros.alias("lead"))
    return fetches.filter(
        F.col("lead").between(1, offset // timedelta(microseconds=1))
    ).select("fetched_at")


def correct_timezone_offset(
    versions: DataFrame, fetches: DataFrame, offset: timedelta
) -> DataFrame:
    """Subtract ``offset`` from ``candle_ts`` for the given fetches, flagging corrected rows with ``is_moved``.

    ``fetches`` is the output of :func:`find_local_time_fetches`.
    """
    flagged = lookup_join(
        versions, fetches.withColumn("is_moved", F.lit(True)), ["fetched_at"]
    )
    shift_micros = F.when(
        F.col("is_moved"), offset // timedelta(microseconds=1)
    ).otherwise(0)
    corrected_ts = F.timestamp_micros(F.unix_micros("candle_ts") - shift_micros)
    return flagged.withColumns(
        {"candle_ts": corrected_ts, "is_moved": F.isnotnull("is_moved")}
    )


def get_latest_candles(
    versions: DataFrame, recency: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Deduplicate candles, keeping the entire row of the latest version per key."""
    return latest_per_key(versions, CANDLE_KEY, recency)


def summarize_candle_versions(versions: DataFrame) -> DataFrame:
    """Return all values of each candle's latest version, with its version count and first fetch time."""
    latest_version = F.max_by(
        F.struct("id", *OHLCV, "fetched_at"), F.struct(*LOG_ORDER)
    )
    return (
        versions.groupBy(*CANDLE_KEY)
        .agg(
            latest_version.alias("newest"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.count("*").alias("versions"),
        )
        .select(*CANDLE_KEY, "newest.*", "first_fetched_at", "versions")
    )


def filter_hourly_candles(candles: DataFrame) -> DataFrame:
    """Keep only the one-hour candles."""
    return candles.filter(F.col("candle_interval") == "1h")


def interval_seconds(interval: ColumnOrName) -> Column:
    """Return the length of a candle interval in seconds, or null if it cannot be parsed."""
    count, unit = (
        F.regexp_extract(interval, r"^([0-9]{1,6})([a-z])\z", group) for group in (1, 2)
    )
    seconds_per_unit = F.map_from_arrays(
        F.lit(list(INTERVAL_UNIT_SECONDS)), F.lit(list(INTERVAL_UNIT_SECONDS.values()))
    )
    return count.try_cast("bigint") * F.try_element_at(seconds_per_unit, unit)


def filter_recent_candles(candles: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Keep the candles that opened no earlier than ``days`` days before ``as_of``."""
    return candles.filter(
        F.col("candle_ts") >= timestamp_lit(as_of - timedelta(days=days))
    )


def ohlcv_aggregates(order_by: ColumnOrName) -> list[Column]:
    """Return aggregates that roll candles up to a longer interval. The first open and last close are used even if null."""
    return [
        F.min_by("open_price", order_by).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_by).alias("close_price"),
        F.sum("volume").alias("volume"),
    ]


def resample(candles: DataFrame, hours: int) -> DataFrame:
    """Aggregate deduplicated hourly candles into buckets of ``hours`` hours, per coin and exchange."""
    bucket = floor_time("candle_ts", hours * SECONDS_PER_HOUR).alias("bucket_start")
    return (
        filter_hourly_candles(candles)
        .groupBy(*HOURLY_SERIES.keys, bucket)
        .agg(*ohlcv_aggregates("candle_ts"), F.count("*").alias("candles"))
    )


def compute_exchange_spread(candles: DataFrame) -> DataFrame:
    """Compute the spread and the lowest, highest and volume-weighted close per coin and hour.

    Only hours with a positive close on more than one exchange are included.
    """
    close = F.col("close_price")
    return (
        filter_hourly_candles(candles)
        .filter(close > 0)
        .groupBy("coin_id", "candle_ts")
        .agg(
            F.count("*").alias("exchanges"),
            F.min(close).alias("low_close"),
            F.max(close).alias("high_close"),
            F.min_by("exchange", F.struct(close, "exchange")).alias("low_exchange"),
            F.min_by("exchange", F.struct(-close, "exchange")).alias("high_exchange"),
            percent_change(F.max(close), F.min(close)).alias("spread_pct"),
            weighted_mean(close, "volume").alias("weighted_close"),
        )
        .filter(F.col("exchanges") > 1)
    )
