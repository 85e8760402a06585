"""Trading signals derived from technical indicators, with their streaks and forward returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import BAR_KEY, DAILY_SERIES
from wickline.analytics.indicators import (
    CLOSE_COLUMN,
    avg_volume,
    compute_daily_indicators,
    select_indicators,
    sma,
    volume_spike,
)
from wickline.functions import labels
from wickline.functions.numeric import percent_change, positive
from wickline.operators.ranking import latest_per_key

SIGNAL_MEASURES = (
    "avg_price",
    "bb_upper",
    "bb_lower",
    "rsi_14",
    "volatility",
    "volume_spike",
)
SIGNAL_COLUMNS = ("rsi_signal", "volatility_level", "volume_status", "band_signal")

VOLUME_WINDOW = 7

# Moving averages within this relative tolerance are treated as equal, to ignore floating-point error.
LEVEL_TOLERANCE = 1e-9


def latest_indicators(indicators: DataFrame) -> DataFrame:
    """Return the latest indicator row for each coin, regardless of age."""
    return latest_per_key(indicators, ["coin_id"], ["price_date"])


def with_signals(indicators: DataFrame) -> DataFrame:
    """Add ``band_position`` and the ``SIGNAL_COLUMNS``. The input must contain the ``SIGNAL_MEASURES`` columns."""
    with_band_position = indicators.withColumn(
        "band_position", labels.band_position("avg_price", "bb_upper", "bb_lower")
    )
    return with_band_position.withColumns(
        {
            "rsi_signal": labels.rsi_signal("rsi_14"),
            "volatility_level": labels.volatility_level("volatility"),
            "volume_status": labels.volume_status("volume_spike"),
            "band_signal": labels.band_signal("band_position"),
        }
    )


def compute_volume_levels(bars: DataFrame, window: int = VOLUME_WINDOW) -> DataFrame:
    """Compare each bar's volume with its moving average and assign an alert level."""
    columns = {
        "volume": F.col("volume"),
        "avg_volume": avg_volume(window),
        "volume_spike": volume_spike(window),
    }
    return select_indicators(bars, columns).withColumn(
        "volume_status", labels.volume_status("volume_spike")
    )


def volume_alerts(bars: DataFrame) -> DataFrame:
    """Return the rows of :func:`compute_volume_levels` that exceed the elevated volume threshold."""
    return compute_volume_levels(bars).filter(
        F.col("volume_spike") > labels.ELEVATED_VOLUME_THRESHOLD
    )


def find_rsi_streaks(indicators: DataFrame) -> DataFrame:
    """Find streaks of consecutive overbought or oversold bars, with each one's extreme RSI and whether it is ongoing."""
    signal = F.col("rsi_signal")
    signal_changed = ~signal.eqNullSafe(F.lag(signal).over(DAILY_SERIES.ordered()))
    return (
        indicators.withColumn("rsi_signal", labels.rsi_signal("rsi_14"))
        .withColumns(
            {
                "changed": signal_changed,
                "is_last": F.lead("price_date").over(DAILY_SERIES.ordered()).isNull(),
            }
        )
        .withColumn(
            "start_date",
            F.max(F.when(F.col("changed"), F.col("price_date"))).over(
                DAILY_SERIES.so_far()
            ),
        )
        .filter(signal != "NEUTRAL")
        .groupBy("coin_id", "start_date", "rsi_signal")
        .agg(
            F.max("price_date").alias("end_date"),
            F.count("*").alias("bars"),
            F.when(signal == "OVERBOUGHT", F.max("rsi_14"))
            .otherwise(F.min("rsi_14"))
            .alias("extreme_rsi"),
            F.bool_or("is_last").alias("is_open"),
        )
        .select(
            "coin_id",
            "start_date",
            "end_date",
            "rsi_signal",
            "bars",
            "extreme_rsi",
            "is_open",
        )
    )


def forward_change(days: int) -> Column:
    """Return the percent change to the close exactly ``days`` calendar days later, or null unless both are positive."""
    return percent_change(
        F.max(positive(CLOSE_COLUMN)).over(DAILY_SERIES.days(days, days)),
        positive(CLOSE_COLUMN),
    )


def compute_signal_outcomes(bars: DataFrame, days: int = 7) -> DataFrame:
    """Aggregate forward returns over the next ``days`` by signal and label."""
    observations = compute_daily_indicators(
        bars, SIGNAL_MEASURES, change=forward_change(days)
    ).filter(F.isnotnull("change"))
    return (
        with_signals(observations)
        .unpivot(["coin_id", "change"], list(SIGNAL_COLUMNS), "signal_name", "label")
        .groupBy("signal_name", "label")
        .agg(
            F.count("*").alias("cases"),
            F.count_distinct("coin_id").alias("coins"),
            F.avg("change").alias("mean_change_pct"),
            F.avg((F.col("change") > 0).cast("int")).alias("up_share"),
        )
    )


def find_ma_crossovers(
    bars: DataFrame, fast_period: int = 7, slow_period: int = 20
) -> DataFrame:
    """Find the bars where the fast moving average crosses above or below the slow one."""
    fast_col = f"sma_{fast_period}"
    slow_col = f"sma_{slow_period}"
    spread = F.col(fast_col) - F.col(slow_col)
    direction = F.when(
        F.abs(spread) > LEVEL_TOLERANCE * F.abs(slow_col),
        F.when(spread > 0, "up").otherwise("down"),
    )
    return (
        select_indicators(
            bars, {fast_col: sma(fast_period), slow_col: sma(slow_period)}
        )
        .withColumn("direction", direction)
        .withColumn(
            "before", F.last("direction", ignorenulls=True).over(DAILY_SERIES.earlier())
        )
        .filter(F.col("direction") != F.col("before"))
        .select(*BAR_KEY, "direction", fast_col, slow_col)
    )
