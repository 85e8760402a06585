"""Queries that load a warehouse and then look up, verify or repair its data."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.analytics.bars import BAR_KEY, BAR_MEASURES
from wickline.analytics.market import BITCOIN_ID
from wickline.functions.numeric import zero_if_null
from wickline.plans.defaults import (
    CLOCK_OFFSET,
    LOOKUP_RANGE,
    REPORT_TIME,
    open_warehouse,
)
from wickline.plans.loading import (
    calculate_indicators,
    load_coin_dimension,
    load_staging_candles,
)
from wickline.session import run_concurrently
from wickline.sources.inputs import read_input
from wickline.warehouse.lookups import get_coin_history
from wickline.warehouse.refresh import (
    HISTORY_BATCH,
    adopt_history,
    load_backlog,
    rebuild,
)
from wickline.warehouse.repairs import correct_clock_shifts
from wickline.warehouse.store import Warehouse
from wickline.warehouse.verification import verify

# Small enough that even the sample dataset triggers bucket splits.
SMALL_BUCKET_BYTES = 64 << 10


def lookup_coin_history(
    spark: SparkSession,
    data_dir: str,
    *,
    coins: Sequence[str] = (),
    between: tuple[datetime, datetime] = LOOKUP_RANGE,
    out_dir: str | None = None,
) -> DataFrame:
    """Look up coins in the warehouse's six raw, staging and daily tables, returning one metric value per row.

    ``coins`` defaults to bitcoin plus the lowest and highest coin IDs that have both quotes and candles.
    ``table_rows`` is the total row count of the source table.
    """
    warehouse = open_warehouse(spark, out_dir)
    adopt_history(warehouse, data_dir)
    load_backlog(warehouse, REPORT_TIME)
    histories = [
        get_coin_history(warehouse, coin, *between)
        for coin in set(coins) or {BITCOIN_ID, *_get_first_and_last_coins(warehouse)}
    ]

    def select_matching_rows(table_name: str) -> DataFrame:
        df = reduce(DataFrame.union, (history[table_name] for history in histories))
        defaults = {
            "id": F.lit(0).cast("bigint"),
            "exchange": F.lit(""),
            "candle_interval": F.lit(""),
        }
        return df.select(
            F.lit(table_name).alias("table_name"),
            "coin_id",
            "row_time",
            *(
                column if column in df.columns else default.alias(column)
                for column, default in defaults.items()
            ),
            _get_value_column(df).alias("value"),
            warehouse.tables[table_name]
            .read()
            .agg(F.count("*"))
            .scalar()
            .alias("table_rows"),
        )

    return reduce(DataFrame.union, map(select_matching_rows, histories[0]))


def split_table_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_bytes: int = SMALL_BUCKET_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Split oversized time partitions into more buckets and return each coin's control totals after the split.

    Each row holds a coin's row count and its minimum and maximum value in one staging or daily table.
    """
    warehouse = open_warehouse(spark, out_dir)
    adopt_history(warehouse, data_dir)
    load_backlog(warehouse, REPORT_TIME)
    warehouse.split_buckets(bucket_bytes)

    def compute_control_totals(table_name: str) -> DataFrame:
        df = warehouse.tables[table_name].read()
        return df.groupBy(F.lit(table_name).alias("table_name"), "coin_id").agg(
            F.count("*").alias("row_count"),
            F.min(_get_value_column(df)).alias("least_value"),
            F.max(_get_value_column(df)).alias("greatest_value"),
        )

    return reduce(
        DataFrame.union,
        map(
            compute_control_totals,
            ("stg_prices", "stg_ohlcv", "fact_prices", "agg_daily"),
        ),
    )


def verify_warehouse(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reconcile an incrementally loaded warehouse against a full rebuild, per table and coin."""
    warehouse = open_warehouse(spark, out_dir)
    adopt_history(warehouse, data_dir)
    run_concurrently(
        spark,
        lambda: load_coin_dimension(spark, data_dir, out_dir=warehouse.root),
        lambda: load_staging_candles(spark, data_dir, out_dir=warehouse.root),
        lambda: calculate_indicators(spark, data_dir, out_dir=warehouse.root),
    )
    return verify(warehouse, warehouse.root).drop("repeated")


def repair_clock_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: timedelta = CLOCK_OFFSET,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Convert candle timestamps recorded in local time to UTC and return the repaired history of the affected coins."""
    warehouse = open_warehouse(spark, out_dir)
    warehouse.raw_ohlcv.adopt(HISTORY_BATCH, read_input(spark, data_dir, "raw_ohlcv"))
    rebuild(
        warehouse,
        *(log.read() for log in warehouse.logs),
        as_of,
        read_input(spark, data_dir, "bar_history"),
    )
    corrections_df = correct_clock_shifts(warehouse, offset, as_of)
    indicator_columns = ["sma_7", "ema_7", "rsi_14", "volume_spike"]
    return (
        warehouse.fact_prices.read_like(corrections_df)
        .join(
            warehouse.agg_daily.read_like(corrections_df).select(
                *BAR_KEY, *indicator_columns
            ),
            list(BAR_KEY),
        )
        .join(corrections_df, list(BAR_KEY), "left")
        .select(
            *BAR_KEY,
            *BAR_MEASURES,
            zero_if_null("moved_rows").alias("moved_rows"),
            *indicator_columns,
        )
    )


def _get_value_column(rows: DataFrame) -> Column:
    return F.col(
        next(
            column
            for column in ("price_usd", "ema_7", "close_price")
            if column in rows.columns
        )
    )


def _get_first_and_last_coins(warehouse: Warehouse) -> set[str]:
    common_coins_df = (
        warehouse.raw_prices.read()
        .select("coin_id")
        .intersect(warehouse.raw_ohlcv.read().select("coin_id"))
    )
    return set(common_coins_df.agg(F.min("coin_id"), F.max("coin_id")).first()) - {None}
