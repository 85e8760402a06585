"""Repair candles that a collector timestamped in local time, and the data derived from them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import restore_imported_bars
from wickline.analytics.candles import (
    get_latest_candles,
    correct_timezone_offset,
    remap_coin_ids,
    find_local_time_fetches,
)
from wickline.analytics.quotes import filter_coins
from wickline.functions.times import utc_date
from wickline.operators.joins import broadcast_if_small
from wickline.session import materialize
from wickline.sources.logs import VERSION_ORDER_COLUMNS
from wickline.warehouse.loads import rebuild_coin_histories, replace_reports
from wickline.warehouse.store import VERSION_COLUMN, Warehouse


def correct_clock_shifts(
    warehouse: Warehouse, offset: timedelta, as_of: datetime
) -> DataFrame:
    """Shift the candles of :func:`find_local_time_fetches` back by ``offset`` and rebuild the affected coins.

    Those coins get all columns from the latest version of each candle, so shifted rows are deduplicated against rows at
    the corrected timestamp, and versions they had superseded become eligible again. A date left without candles falls
    back to its imported bar or is deleted. Other coins are unaffected, and only changed partitions are rewritten.

    The raw log is not modified, so the job is idempotent, is safe to restart after a failure, and should be rerun after
    a rebuild. Returns the ``moved_rows`` count per coin and corrected date.
    """
    raw_candles = warehouse.raw_ohlcv.read().withColumn(
        "former_coin_id", F.lit(None).cast("string")
    )
    local_time_fetches = broadcast_if_small(
        materialize(find_local_time_fetches(raw_candles, offset))
    )
    corrected = correct_timezone_offset(
        remap_coin_ids(
            raw_candles, broadcast_if_small(_get_past_remappings(warehouse))
        ),
        local_time_fetches,
        offset,
    )
    moved_by_day = corrected.filter("is_moved").groupBy(
        "coin_id", utc_date("candle_ts").alias("price_date")
    )
    moved_counts = materialize(moved_by_day.agg(F.count("*").alias("moved_rows")))

    affected_coins = broadcast_if_small(moved_counts.select("coin_id").distinct())
    candles = materialize(
        get_latest_candles(
            filter_coins(corrected, affected_coins), VERSION_ORDER_COLUMNS
        ).withColumn(VERSION_COLUMN, F.struct(*VERSION_ORDER_COLUMNS))
    )
    warehouse.stg_ohlcv.replace_keys(moved_counts, candles)
    rebuild_coin_histories(
        warehouse,
        moved_counts,
        candles,
        restore_imported_bars(
            warehouse.fact_prices.read_like(moved_counts, notes=True)
        ),
    )
    replace_reports(warehouse, as_of)
    return moved_counts


def _get_past_remappings(warehouse: Warehouse) -> DataFrame:
    """Return the pair-to-coin remappings that were applied to staging but are not reflected in the raw log."""
    remapped_candles = warehouse.stg_ohlcv.read().filter(F.isnotnull("former_coin_id"))
    remappings = remapped_candles.groupBy("former_coin_id").agg(
        F.min("coin_id").alias("proper_coin_id")
    )
    return materialize(remappings.withColumnRenamed("former_coin_id", "coin_id"))
