"""Queries that fit a model and return its results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics.candles import get_latest_candles
from wickline.analytics.returns import compute_daily_returns
from wickline.models.anomalies import compute_anomaly_scores
from wickline.models.forecasts import forecast_direction, forecast_volatility
from wickline.models.garch import fit_garch
from wickline.models.profiles import (
    factor_loadings,
    find_correlated_groups,
    find_correlated_pairs,
    build_return_profiles,
    cluster_risk_segments,
)
from wickline.plans.defaults import FIRST_FORECAST_DAY, LAST_BAR_DAY
from wickline.sources.inputs import read_input


def lookalike_coins(
    spark: SparkSession, data_dir: str, *, today: date = LAST_BAR_DAY
) -> DataFrame:
    """Find all coin pairs whose last 30 daily returns are highly correlated, such as wrapped versions of one asset."""
    return find_correlated_pairs(
        build_return_profiles(read_input(spark, data_dir, "bar_history"), today)
    )


def linked_coin_groups(
    spark: SparkSession, data_dir: str, *, today: date = LAST_BAR_DAY
) -> DataFrame:
    """Find the connected components of the graph that links coins with strongly correlated returns."""
    return find_correlated_groups(
        build_return_profiles(read_input(spark, data_dir, "bar_history"), today)
    )


def market_factor(
    spark: SparkSession, data_dir: str, *, today: date = LAST_BAR_DAY
) -> DataFrame:
    """Compute each coin's loading on the first principal component of all coins' last 30 daily returns."""
    return factor_loadings(
        build_return_profiles(read_input(spark, data_dir, "bar_history"), today)
    )


def coin_segments(
    spark: SparkSession, data_dir: str, *, today: date = LAST_BAR_DAY
) -> DataFrame:
    """Cluster coins into five segments by recent return and risk."""
    return cluster_risk_segments(
        build_return_profiles(read_input(spark, data_dir, "bar_history"), today)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return each coin's volatility forecast for the next week, alongside the realized volatility."""
    return forecast_volatility(
        compute_daily_returns(read_input(spark, data_dir, "bar_history")), first_day
    )


def next_day_direction(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return the predicted probability that each coin closes higher the next day, alongside the actual outcome."""
    return forecast_direction(
        compute_daily_returns(read_input(spark, data_dir, "bar_history")), first_day
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each coin's return history and forecast next-day volatility."""
    return fit_garch(compute_daily_returns(read_input(spark, data_dir, "bar_history")))


def unusual_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each hourly candle to detect unusual activity such as price pumps."""
    return compute_anomaly_scores(
        get_latest_candles(read_input(spark, data_dir, "raw_ohlcv"))
    )
