"""Incremental loads that propagate new raw rows through the warehouse layers.

Each load reads only the data that the new rows can affect and is idempotent.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import build_daily_bars, upsert_derived_bars
from wickline.analytics.candles import get_latest_candles
from wickline.analytics.market import market_summary, top_movers
from wickline.analytics.quotes import (
    build_coin_dimension,
    dedup_daily_prices,
    get_latest_prices,
)
from wickline.functions.times import utc_date
from wickline.operators.ranking import latest_row
from wickline.session import materialize
from wickline.sources.clustering import Footprint
from wickline.sources.logs import VERSION_ORDER_COLUMNS, RawLog, with_lineage_columns
from wickline.warehouse.indicators import (
    calculated,
    continue_indicators,
    last_rows,
    replace_indicators,
)
from wickline.warehouse.store import (
    RPT_MARKET_SUMMARY,
    RPT_TOP_MOVERS,
    VERSION_COLUMN,
    Warehouse,
)

# Staging columns updated by a newer version. The others keep their initial values, so the high and low of a
# candle loaded while still open are never updated; pass ``update_cols=None`` to update all columns instead.
QUOTE_UPDATE_COLUMNS = ("price_usd", "market_cap_usd", "volume_24h_usd")
CANDLE_UPDATE_COLUMNS = ("close_price", "volume")


class Arrivals:
    """Incoming raw log rows, with the dates and coins they affect."""

    def __init__(self, rows: DataFrame, dated_by: str, dates: Footprint | None = None):
        self.rows = with_lineage_columns(rows)
        self._date = utc_date(dated_by)
        self._dates = dates

    @classmethod
    def of_batches(cls, log: RawLog, batches: Collection[str]) -> "Arrivals":
        """Create from complete log batches, taking the affected dates and coins from their batch metadata."""
        return cls(log.read(batches), log.dated_by, log.footprint(batches))

    @classmethod
    def of_quotes(cls, rows: DataFrame) -> "Arrivals":
        """Create from raw price log rows."""
        return cls(rows, "fetched_at")

    @classmethod
    def of_readings(cls, rows: DataFrame) -> "Arrivals":
        """Create from raw sentiment log rows."""
        return cls(rows, "fetched_at")

    @classmethod
    def of_candles(cls, rows: DataFrame) -> "Arrivals":
        """Create from raw candle log rows."""
        return cls(rows, "candle_ts")

    @property
    def dates(self) -> Footprint:
        """The distinct affected dates, each with the slots of its coins."""
        if self._dates is None:
            self._dates = Footprint.of_rows(self.rows, self._date, "coin_id")
        return self._dates

    def touched_coins(self) -> DataFrame:
        """Return each affected coin with its earliest (``since``) and latest (``until``) date."""
        return self.rows.groupBy("coin_id").agg(
            F.min(self._date).alias("since"), F.max(self._date).alias("until")
        )


def build_staging_quotes(quotes: Arrivals) -> DataFrame:
    """Return the latest quote per coin and day in the staging schema."""
    return dedup_daily_prices(quotes.rows, VERSION_ORDER_COLUMNS).withColumn(
        VERSION_COLUMN, F.struct(*VERSION_ORDER_COLUMNS)
    )


def build_staging_candles(candles: Arrivals) -> DataFrame:
    """Return the latest version of each candle in the staging schema."""
    extra_cols = {
        "former_coin_id": F.lit(None).cast("string"),
        VERSION_COLUMN: F.struct(*VERSION_ORDER_COLUMNS),
    }
    return get_latest_candles(candles.rows, VERSION_ORDER_COLUMNS).withColumns(
        extra_cols
    )


def merge_stg_prices(
    warehouse: Warehouse,
    quotes: Arrivals,
    update_cols: Sequence[str] | None = QUOTE_UPDATE_COLUMNS,
) -> None:
    """Upsert quotes into staging, keeping one row per coin and day."""
    warehouse.stg_prices.upsert(
        build_staging_quotes(quotes), update_cols, VERSION_COLUMN, quotes.dates
    )


def merge_stg_ohlcv(
    warehouse: Warehouse,
    candles: Arrivals,
    update_cols: Sequence[str] | None = CANDLE_UPDATE_COLUMNS,
) -> None:
    """Upsert candle versions into staging, keeping one row per candle."""
    warehouse.stg_ohlcv.upsert(
        build_staging_candles(candles), update_cols, VERSION_COLUMN, candles.dates
    )


def merge_dim_coins(warehouse: Warehouse, quotes: Arrivals) -> None:
    """Upsert the coin dimension from staged quotes. Existing coins keep their original symbol and name."""
    if quotes.dates:
        coins = build_coin_dimension(warehouse.stg_prices.read(quotes.dates))
        warehouse.dim_coins.upsert(
            coins, ["last_updated"], version="last_updated", dates=quotes.dates
        )


def merge_latest_quotes(warehouse: Warehouse, quotes: Arrivals) -> None:
    """Upsert each coin's latest staged quote."""
    if quotes.dates:
        latest_quotes = get_latest_prices(
            warehouse.stg_prices.read(quotes.dates), ["fetched_date"]
        )
        warehouse.latest_quotes.upsert(
            latest_quotes, version="fetched_date", dates=quotes.dates
        )


def merge_latest_sentiment(warehouse: Warehouse, readings: Arrivals) -> None:
    """Store the latest of the existing and incoming sentiment readings."""
    existing = warehouse.latest_sentiment.read()
    warehouse.latest_sentiment.replace(
        latest_row(
            existing.union(readings.rows.select(existing.columns)),
            VERSION_ORDER_COLUMNS,
        )
    )


def merge_fact_prices(warehouse: Warehouse, candles: Arrivals) -> None:
    """Re-aggregate the staged candles of the affected dates and overwrite the measures of their daily bars."""
    bars = build_daily_bars(warehouse.stg_ohlcv.read(candles.dates))
    warehouse.fact_prices.rewrite(
        candles.dates, lambda existing: upsert_derived_bars(existing, bars)
    )


def merge_agg_daily(warehouse: Warehouse, candles: Arrivals) -> None:
    """Incrementally update the indicators of the affected coins. The initial load processes all stored bars."""
    if warehouse.latest_indicators.is_new():
        replace_indicators(warehouse, warehouse.fact_prices.read(), live=candles.dates)
    elif candles.dates:
        continue_indicators(warehouse, candles.touched_coins(), candles.dates)


def rebuild_coin_histories(
    warehouse: Warehouse, coins: DataFrame, candles: DataFrame, imported_bars: DataFrame
) -> None:
    """Rebuild the bars and indicators of the given coins from all their staged candles and imported bars."""
    fact_table = warehouse.fact_prices
    latest_table = warehouse.latest_indicators
    bars = materialize(
        upsert_derived_bars(
            fact_table.with_notes(imported_bars), build_daily_bars(candles)
        )
    )
    indicators = materialize(calculated(bars))
    warehouse.agg_daily.replace_keys(coins, indicators)
    if not latest_table.is_new():
        latest_table.replace_keys(coins, materialize(last_rows(indicators)))
    # Write the bars last, because a restarted job uses them to find its remaining work.
    fact_table.replace_keys(coins, bars)


def replace_reports(warehouse: Warehouse, as_of: datetime) -> None:
    """Publish the top movers and the market summary from the latest row per coin and the latest sentiment reading.

    Both are replaced atomically. If a calculation or a write fails, readers still see both previous reports.
    """
    quotes = warehouse.latest_quotes.read()
    readings = warehouse.latest_sentiment.read()
    with warehouse.reports.new_edition() as add_report:
        add_report(
            RPT_TOP_MOVERS.name,
            top_movers(
                warehouse.latest_indicators.read(), warehouse.dim_coins.read(), as_of
            ),
        )
        add_report(RPT_MARKET_SUMMARY.name, market_summary(quotes, readings, as_of))
