"""Queries that monitor collector health and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.analytics import quality, runs
from wickline.analytics.candles import get_latest_candles
from wickline.analytics.quotes import build_identity_history
from wickline.plans.defaults import resolve_output_dir
from wickline.session import run_concurrently
from wickline.sources.inputs import read_input


def run_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate, mean duration, total records and last status of each collector's 20 latest runs."""
    return runs.health_cards(
        runs.recent_runs(runs.run_outcomes(read_input(spark, data_dir, "run_log")))
    )


def overall_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``run_health_kpis`` metrics as a single row for the 20 latest runs across all collectors."""
    recent_runs_df = runs.recent_runs(
        runs.run_outcomes(read_input(spark, data_dir, "run_log")), per=()
    )
    return runs.health_cards(recent_runs_df, per=())


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's 20 latest runs, formatted for a display table and a duration trend."""
    return runs.history_table(
        runs.recent_runs(runs.run_outcomes(read_input(spark, data_dir, "run_log")))
    )


def daily_run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, successes, retried runs and hours with no run, per collector and day."""
    return runs.daily_reliability(
        runs.run_outcomes(read_input(spark, data_dir, "run_log"))
    )


def validate_candles(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split raw candles into ``valid_candles`` and ``candle_quarantine``, and return the quarantined rows."""
    output_dir = resolve_output_dir(spark, out_dir)
    checked_df = read_input(spark, data_dir, "raw_ohlcv").withColumn(
        "reasons", quality.candle_rule_violations()
    )
    is_valid = F.col("reasons") == ""
    run_concurrently(
        spark,
        lambda: checked_df.filter(is_valid)
        .drop("reasons")
        .write.parquet(f"{output_dir}/valid_candles", mode="overwrite"),
        lambda: checked_df.filter(~is_valid).write.parquet(
            f"{output_dir}/candle_quarantine", mode="overwrite"
        ),
    )
    quarantine_df = spark.read.schema(checked_df.schema).parquet(
        f"{output_dir}/candle_quarantine"
    )
    return quarantine_df.select("id", "coin_id", "candle_ts", "reasons")


def frozen_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in daily ranges caused by hourly loads, which never update an open candle's high and low."""
    return quality.compute_range_drift(read_input(spark, data_dir, "raw_ohlcv"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each hourly series and the number of backfill requests needed to fill them."""
    return quality.missing_hours(read_input(spark, data_dir, "raw_ohlcv"))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kline requests (pair, start, length) to backfill each hourly gap, or the reason it cannot be filled."""
    payloads_df, symbol_map_df = (
        read_input(spark, data_dir, name) for name in ("kline_payloads", "symbol_map")
    )
    return quality.build_backfill_requests(
        candle_gaps(spark, data_dir), payloads_df, symbol_map_df
    )


def volume_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily bars whose volume is overstated because candles of different intervals overlap."""
    return quality.find_double_counted_volume(
        get_latest_candles(read_input(spark, data_dir, "raw_ohlcv"))
    )


def stale_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six hours or more in which a coin's quoted price did not change."""
    return quality.find_stale_prices(read_input(spark, data_dir, "raw_prices"))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed coverage and staleness per coin. Coins missing quotes or candles are excluded from reports."""
    return quality.coverage(
        *(
            read_input(spark, data_dir, name)
            for name in ("raw_prices", "raw_ohlcv", "symbol_map")
        )
    )


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each coin's symbol and name, which the coin dimension does not retain."""
    return build_identity_history(read_input(spark, data_dir, "raw_prices"))


def quote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spot prices that are outliers among the same coin's quotes for the day."""
    return quality.find_price_outliers(read_input(spark, data_dir, "raw_prices"))


def spot_candle_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each spot quote with the latest closed hourly candle as of the quote's fetch time."""
    candles_df = get_latest_candles(read_input(spark, data_dir, "raw_ohlcv"))
    return quality.compute_provider_deviation(
        read_input(spark, data_dir, "raw_prices"), candles_df
    )


def candle_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay until a candle's final version is fetched, per exchange and interval."""
    return quality.estimate_final_version_delays(
        read_input(spark, data_dir, "raw_ohlcv")
    )


def active_coin_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of coins and candles fetched per day and per trailing week."""
    return quality.estimate_fetch_activity(read_input(spark, data_dir, "raw_ohlcv"))
