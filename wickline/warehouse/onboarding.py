"""Remap history that was stored under a trading pair's name before the pair was mapped to a coin."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import restore_imported_bars, remap_bars
from wickline.analytics.candles import (
    build_coin_remapping,
    get_remapped_coins,
    remap_candles,
    remap_coin_ids,
)
from wickline.analytics.quotes import filter_coins
from wickline.operators.joins import broadcast_if_small
from wickline.session import materialize
from wickline.warehouse.loads import rebuild_coin_histories, replace_reports
from wickline.warehouse.store import VERSION_COLUMN, Warehouse


def onboard(warehouse: Warehouse, symbol_map: DataFrame, as_of: datetime) -> DataFrame:
    """Remap candles and bars from lowercase pair names to coin IDs, then refresh indicators and reports.

    Each row is remapped at most once, so the job is idempotent and safe to restart after a failure. Only partitions
    with changes to a source or target coin are rewritten. Returns all applied remappings, including earlier ones.
    """
    fact_table = warehouse.fact_prices
    id_cols = ["coin_id", "former_coin_id"]
    stored_ids = (
        warehouse.stg_ohlcv.read()
        .select(id_cols)
        .union(fact_table.read(notes=True).select(id_cols))
    )
    remappings = _get_applicable_remappings(stored_ids, symbol_map)
    remap_staged_candles(warehouse, symbol_map)

    affected_coins = get_remapped_coins(remappings)
    imported_bars = remap_bars(
        restore_imported_bars(fact_table.read_like(affected_coins, notes=True)),
        remappings,
    )
    rebuild_coin_histories(
        warehouse,
        affected_coins,
        warehouse.stg_ohlcv.read_like(affected_coins),
        imported_bars,
    )
    replace_reports(warehouse, as_of)
    return remappings


def remap_staged_candles(warehouse: Warehouse, symbol_map: DataFrame) -> DataFrame:
    """Remap staging only, as the first step of :func:`onboard`. Rewrites the candles' source and target partitions."""
    staging_table = warehouse.stg_ohlcv
    remappings = _get_applicable_remappings(staging_table.read(), symbol_map)
    lookup = broadcast_if_small(remappings)
    candles_to_remap = filter_coins(
        staging_table.read().filter(F.isnull("former_coin_id")), lookup
    )
    dates = staging_table.dates_of(
        candles_to_remap.union(remap_coin_ids(candles_to_remap, lookup))
    )
    staging_table.rewrite_keys(
        get_remapped_coins(remappings),
        dates,
        lambda candles: remap_candles(candles, lookup, [VERSION_COLUMN]),
    )
    return remappings


def _get_applicable_remappings(df: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Return the remappings from ``symbol_map`` that match any row of ``df``, including rows already remapped."""
    original_ids = df.select(
        F.coalesce("former_coin_id", "coin_id").alias("coin_id")
    ).distinct()
    return materialize(build_coin_remapping(symbol_map).join(original_ids, "coin_id"))
