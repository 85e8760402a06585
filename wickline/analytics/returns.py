"""Daily returns and the risk and correlation metrics derived from them.

A return is defined only between positive closes on consecutive calendar days, unlike the bar-to-bar changes
in the indicator table, which span date gaps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.bars import BAR_KEY, DAILY_SERIES
from wickline.analytics.indicators import CLOSE_COLUMN, compute_daily_indicators
from wickline.functions.labels import rsi_signal
from wickline.functions.numeric import ColumnOrName, as_column, clamp, positive
from wickline.operators.ranking import top_k, top_k_per_key

# The rank error of an approximate percentile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000


def daily_return() -> Column:
    """Compute a bar's fractional return since the previous calendar day, or null if it is undefined."""
    return (
        F.try_divide(
            positive(CLOSE_COLUMN), DAILY_SERIES.day_before(positive(CLOSE_COLUMN))
        )
        - 1
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` per coin and date, dropping bars where it is null."""
    return bars.select(*BAR_KEY, daily_return().alias("daily_return")).filter(
        F.isnotnull("daily_return")
    )


def find_extreme_movers(returns: DataFrame, k: int = 10) -> DataFrame:
    """Find the top ``k`` gainers and top ``k`` losers for each date."""
    change = F.col("daily_return")
    movers = returns.filter(change != 0).withColumns(
        {
            "side": F.when(change > 0, "gainer").otherwise("loser"),
            "magnitude": F.abs(change),
        }
    )
    return top_k_per_key(
        movers, ["price_date", "side"], [F.desc("magnitude"), "coin_id"], k
    ).select(
        "price_date", "side", "position", "coin_id", (change * 100).alias("change_pct")
    )


def estimate_return_percentiles(returns: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each date's returns using mergeable quantile sketches."""
    percentiles = F.percentile_approx(
        "daily_return", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY
    )
    return returns.groupBy("price_date").agg(
        F.count("*").alias("coins"),
        percentiles[0].alias("p05"),
        percentiles[1].alias("p50"),
        percentiles[2].alias("p95"),
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancing, declining, unchanged, overbought and oversold coins per date, with the advance-decline line."""
    change = F.col("daily_return")
    signal = rsi_signal("rsi_14")
    daily_counts = (
        compute_daily_indicators(bars, ["rsi_14"], daily_return=daily_return())
        .groupBy("price_date")
        .agg(
            F.count("*").alias("coins"),
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.count_if(change == 0).alias("unchanged"),
            F.count_if(signal == "OVERBOUGHT").alias("overbought"),
            F.count_if(signal == "OVERSOLD").alias("oversold"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per date.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("price_date")
    )
    count_cols = ["coins", "advancers", "decliners", "unchanged"]
    return daily_counts.select(
        "price_date",
        *count_cols,
        advance_decline_line.alias("advance_decline_line"),
        "overbought",
        "oversold",
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    close = F.col(CLOSE_COLUMN)
    price_date = F.col("price_date")
    running_peak = F.max_by(F.struct(close, price_date), _earliest_max_key(close)).over(
        DAILY_SERIES.so_far()
    )
    worst_drawdown = F.max_by(
        F.struct("peak", price_date), _earliest_max_key("drawdown")
    ).over(DAILY_SERIES.whole())
    has_drawdown = F.max("drawdown") > 0
    is_recovered = (price_date > F.col("worst.price_date")) & (
        close >= F.col(f"worst.peak.{CLOSE_COLUMN}")
    )
    return (
        bars.filter(close > 0)
        .withColumn("peak", running_peak)
        .withColumn("drawdown", (1 - close / F.col(f"peak.{CLOSE_COLUMN}")) * 100)
        .withColumn("worst", worst_drawdown)
        .groupBy("coin_id")
        .agg(
            F.max("drawdown").alias("max_drawdown_pct"),
            F.when(has_drawdown, F.min("worst.peak.price_date")).alias("peak_date"),
            F.when(has_drawdown, F.min("worst.price_date")).alias("trough_date"),
            F.when(has_drawdown, F.min(F.when(is_recovered, price_date))).alias(
                "recovery_date"
            ),
            F.max_by("drawdown", price_date).alias("current_drawdown_pct"),
        )
    )


def compute_rolling_beta(
    returns: DataFrame, benchmark: str, days: int = 30, min_observations: int = 10
) -> DataFrame:
    """Compute every other coin's beta and correlation against ``benchmark`` over the trailing calendar ``days``."""
    is_benchmark = F.col("coin_id") == benchmark
    # The benchmark has at most one return per date, so it is small enough to broadcast.
    benchmark_returns = F.broadcast(
        returns.filter(is_benchmark).select(
            "price_date", F.col("daily_return").alias("market")
        )
    )
    trailing_window = DAILY_SERIES.days(1 - days, 0)
    moments = (
        returns.filter(~is_benchmark)
        .join(benchmark_returns, "price_date")
        .select(
            *BAR_KEY,
            F.count("*").over(trailing_window).alias("pairs"),
            F.covar_pop("daily_return", "market")
            .over(trailing_window)
            .alias("covariance"),
            F.var_pop("daily_return").over(trailing_window).alias("own_variance"),
            F.var_pop("market").over(trailing_window).alias("market_variance"),
        )
    )
    return moments.filter(F.col("pairs") >= min_observations).select(
        *BAR_KEY,
        "pairs",
        F.try_divide("covariance", "market_variance").alias("beta"),
        _safe_pearson_corr("covariance", "own_variance", "market_variance").alias(
            "correlation"
        ),
    )


def get_most_traded_coins(bars: DataFrame, k: int) -> DataFrame:
    """Return the ids of the top ``k`` coins by all-time dollar turnover."""
    traded_bars = bars.filter((F.col(CLOSE_COLUMN) > 0) & (F.col("volume") > 0))
    turnover = traded_bars.groupBy("coin_id").agg(
        F.sum(F.col(CLOSE_COLUMN) * F.col("volume")).alias("turnover")
    )
    return top_k(turnover, [F.desc("turnover"), "coin_id"], k).select("coin_id")


def compute_top_coin_correlations(
    bars: DataFrame, k: int = 50, min_days: int = 20
) -> DataFrame:
    """Compute pairwise return correlations for the ``k`` most traded coins, over each pair's common dates.

    The self-join is limited to those ``k`` coins, so its cost does not grow with the total number of coins.
    """
    returns = compute_daily_returns(
        bars.join(F.broadcast(get_most_traded_coins(bars, k)), "coin_id", "left_semi")
    )
    pairs = returns.toDF("coin_a", "price_date", "a").join(
        returns.toDF("coin_b", "price_date", "b"), "price_date"
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.when(
        both_vary,
        _safe_pearson_corr(F.covar_pop("a", "b"), F.var_pop("a"), F.var_pop("b")),
    )
    return (
        pairs.filter(F.col("coin_a") < F.col("coin_b"))
        .groupBy("coin_a", "coin_b")
        .agg(F.count("*").alias("common_days"), correlation.alias("correlation"))
        .filter(F.col("common_days") >= min_days)
    )


def _earliest_max_key(value: ColumnOrName) -> Column:
    return F.struct(as_column(value), -F.unix_date("price_date"))


def _safe_pearson_corr(
    covariance: ColumnOrName, variance_a: ColumnOrName, variance_b: ColumnOrName
) -> Column:
    """Return the Pearson correlation, or null for a constant series, where the built-in ``corr`` raises in ANSI mode."""
    return clamp(
        F.try_divide(covariance, F.sqrt(variance_a) * F.sqrt(variance_b)), -1.0, 1.0
    )
