"""Queries that refresh the reports or the whole warehouse and return the stored results."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.analytics.bars import BAR_KEY
from wickline.analytics.indicators import MEASURES
from wickline.analytics.market import market_summary, compute_top_movers_from_logs
from wickline.analytics.quotes import get_latest_prices, filter_coins
from wickline.functions.times import timestamp_lit
from wickline.operators.joins import broadcast_if_small
from wickline.plans.defaults import LOAD_TIMES, REPORT_TIME, open_warehouse
from wickline.sources.inputs import read_input
from wickline.sources.logs import generate_batch_name
from wickline.warehouse.onboarding import onboard
from wickline.warehouse.refresh import RunStopped, rebuild, refresh
from wickline.warehouse.store import RPT_MARKET_SUMMARY, RPT_TOP_MOVERS
from wickline.warehouse.views import get_coin_snapshot, read_report_rows


def refresh_top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the report of the ten quoted coins with the largest gain on their latest day."""
    report = open_warehouse(spark, out_dir).rpt_top_movers
    candles = read_input(spark, data_dir, "raw_ohlcv")
    quotes = read_input(spark, data_dir, "raw_prices")
    report.replace(compute_top_movers_from_logs(candles, quotes, as_of))
    return report.read()


def refresh_market_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the single-row report of total market cap, bitcoin dominance, total volume and sentiment."""
    report = open_warehouse(spark, out_dir).rpt_market_summary
    quotes = get_latest_prices(read_input(spark, data_dir, "raw_prices"))
    report.replace(
        market_summary(quotes, read_input(spark, data_dir, "raw_sentiment"), as_of)
    )
    return report.read()


def publish_reports_together(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Attempt three atomic publishes of both reports, failing the second midway, and read the reports after each."""
    warehouse = open_warehouse(spark, out_dir)
    snapshots = []
    for attempt, publish_time in enumerate((*LOAD_TIMES, as_of), start=1):
        is_fetched = (
            F.col("fetched_at") < timestamp_lit(publish_time)
            if attempt <= len(LOAD_TIMES)
            else F.lit(True)
        )
        quotes, candles, sentiment = (
            read_input(spark, data_dir, log.name).filter(is_fetched)
            for log in warehouse.logs
        )
        with suppress(RunStopped), warehouse.reports.new_edition() as write_report:
            write_report(
                RPT_TOP_MOVERS.name,
                compute_top_movers_from_logs(candles, quotes, publish_time),
            )
            if attempt == 2:
                raise RunStopped("the publication stopped after the top movers")
            write_report(
                RPT_MARKET_SUMMARY.name,
                market_summary(get_latest_prices(quotes), sentiment, publish_time),
            )
        snapshots.append(
            read_report_rows(warehouse).select(F.lit(attempt).alias("publication"), "*")
        )
    return reduce(DataFrame.union, snapshots)


def hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the hourly pipeline on top of the existing logs and bars, and return a snapshot of each coin."""
    warehouse = open_warehouse(spark, out_dir)
    refresh(warehouse, data_dir, as_of, history_dir=data_dir)
    summary = warehouse.rpt_market_summary.read()
    return get_coin_snapshot(warehouse).select(
        "coin_id",
        "symbol",
        "price_usd",
        "price_date",
        "rsi_14",
        "price_change_1d_pct",
        "volume_spike",
        "mover_position",
        *(
            summary.select(name).scalar().alias(name)
            for name in ("total_market_cap", "fear_greed_score")
        ),
    )


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild every derived table from the raw logs alone, and return the indicators with their symbols."""
    warehouse = open_warehouse(spark, out_dir)
    rebuild(
        warehouse,
        *(read_input(spark, data_dir, log.name) for log in warehouse.logs),
        as_of,
    )
    enriched_df = warehouse.agg_daily.read().join(
        warehouse.dim_coins.read(), "coin_id", "left"
    )
    return enriched_df.select(*BAR_KEY, "symbol", *MEASURES)


def resume_failed_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Stop a run after the raw appends and after the bar merge, resume it each time, and return table row counts."""
    warehouse = open_warehouse(spark, out_dir)
    run_id = generate_batch_name()
    for stage in ("raw", "bars"):
        with suppress(RunStopped):
            refresh(warehouse, data_dir, as_of, run_id, stop_after=stage)
    refresh(warehouse, data_dir, as_of, run_id)
    row_counts = (
        table.read().agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, table in warehouse.tables.items()
    )
    return reduce(DataFrame.union, row_counts)


def onboard_coins(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol_map: DataFrame | None = None,
    as_of: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Remap coin IDs across the warehouse using a symbol map, and return the merged history of each target coin."""
    warehouse = open_warehouse(spark, out_dir)
    logs = [read_input(spark, data_dir, log.name) for log in warehouse.logs]
    rebuild(
        warehouse, *logs, as_of, older_bars=read_input(spark, data_dir, "bar_history")
    )
    id_map = onboard(
        warehouse,
        read_input(spark, data_dir, "symbol_map") if symbol_map is None else symbol_map,
        as_of,
    )
    indicator_columns = [
        "sma_7",
        "ema_7",
        "rsi_14",
        "volatility",
        "volume_spike",
        "price_change_1d_pct",
    ]
    target_coins = broadcast_if_small(
        id_map.select(F.col("proper_coin_id").alias("coin_id"))
    )
    return (
        filter_coins(warehouse.fact_prices.read(), target_coins)
        .join(filter_coins(warehouse.agg_daily.read(), target_coins), list(BAR_KEY))
        .join(warehouse.dim_coins.read(), "coin_id", "left")
        .select(*BAR_KEY, "symbol", "close_price", "volume", *indicator_columns)
    )
