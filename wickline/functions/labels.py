"""Thresholds and column expressions that map metrics to signal labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import ColumnOrName, as_column, zero_if_null

# Inclusive (lower, upper) bounds of each metric's neutral range.
RSI_THRESHOLDS = (30, 70)
VOLATILITY_THRESHOLDS = (0.02, 0.05)
BAND_THRESHOLDS = (20, 80)

# Multiples of mean volume above which daily volume is labeled as elevated or as a spike.
ELEVATED_VOLUME_THRESHOLD = 1.5
VOLUME_SPIKE_THRESHOLD = 2.0


def rsi_signal(
    rsi: ColumnOrName, limits: tuple[float, float] = RSI_THRESHOLDS
) -> Column:
    """Classify an RSI value as oversold, neutral or overbought."""
    return _label_by_thresholds(rsi, limits, "OVERSOLD", "NEUTRAL", "OVERBOUGHT")


def volatility_level(
    volatility: ColumnOrName, limits: tuple[float, float] = VOLATILITY_THRESHOLDS
) -> Column:
    """Classify the volatility of daily returns as low, moderate or high."""
    return _label_by_thresholds(volatility, limits, "LOW", "MODERATE", "HIGH")


def band_signal(
    position: ColumnOrName, limits: tuple[float, float] = BAND_THRESHOLDS
) -> Column:
    """Classify a ``band_position`` as near the lower band, mid-range or near the upper band."""
    return _label_by_thresholds(
        position, limits, "NEAR LOWER", "MID RANGE", "NEAR UPPER"
    )


def band_position(
    price: ColumnOrName, upper: ColumnOrName, lower: ColumnOrName
) -> Column:
    """Return the price's position from the lower (0) to the upper (100) band, or 50 for null or invalid bands."""
    price = as_column(price)
    upper = as_column(upper)
    lower = as_column(lower)
    has_valid_bands = (upper != 0) & (lower != 0) & (upper > lower)
    return F.when(
        has_valid_bands, F.try_divide(price - lower, upper - lower) * 100
    ).otherwise(50.0)


def volume_status(spike: ColumnOrName) -> Column:
    """Return the alert level for a ratio of daily volume to mean volume."""
    spike = as_column(spike)
    return (
        F.when(spike > VOLUME_SPIKE_THRESHOLD, "SPIKE!")
        .when(spike > ELEVATED_VOLUME_THRESHOLD, "ELEVATED")
        .otherwise("NORMAL")
    )


def sentiment_label(score: ColumnOrName) -> Column:
    """Return the label for a fear-and-greed score (0 to 100), or null if the score is null."""
    score = as_column(score)
    return (
        F.when(score <= 25, "Extreme Fear")
        .when(score <= 45, "Fear")
        .when(score <= 55, "Neutral")
        .when(score <= 75, "Greed")
        .when(score > 75, "Extreme Greed")
    )


def change_direction(change: ColumnOrName) -> Column:
    """Label a price change as positive or negative. Zero and null count as positive."""
    return F.when(as_column(change) < 0, "negative").otherwise("positive")


def change_size(change: ColumnOrName) -> Column:
    """Return the absolute price change, treating null as zero."""
    return F.abs(zero_if_null(change))


def health_tier(success_pct: ColumnOrName) -> Column:
    """Map a run success rate, in percent, to a health tier."""
    success_pct = as_column(success_pct)
    return (
        F.when(success_pct >= 80, "positive")
        .when(success_pct >= 50, "warning")
        .otherwise("negative")
    )


def _label_by_thresholds(
    value: ColumnOrName,
    limits: tuple[float, float],
    low_label: str,
    mid_label: str,
    high_label: str,
) -> Column:
    value = as_column(value)
    low, high = limits
    return (
        F.when(value < low, low_label)
        .when(value > high, high_label)
        .otherwise(mid_label)
    )
