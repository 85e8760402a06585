"""Multivariate anomaly detection on the return, range and volume of hourly candles."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.candles import HOURLY_SERIES, filter_hourly_candles
from wickline.analytics.quality import candle_rule_violations
from wickline.functions.numeric import safe_ratio
from wickline.functions.times import SECONDS_PER_HOUR, elapsed_seconds
from wickline.session import materialize

# Minimum standard deviation per feature, so that a one-tick move in a pegged coin does not trigger
# an alert and the covariance matrix is never singular.
NOISE_FLOORS = {"log_return": 1e-3, "root_range": 1e-2, "log_volume": 5e-2}
FEATURES = tuple(NOISE_FLOORS)

# 99.9th percentile of the Mahalanobis distance for three normally distributed features.
TRIM_DISTANCE = 4.03
ALERT_DISTANCE = 6.0
# Z-score that a single feature must exceed to determine the pattern label.
PATTERN_DEVIATIONS = 3.0
# Prior strength, in candles, for shrinking a coin's moments toward the market's and an exchange's toward the coin's.
PRIOR_CANDLES = 16

_FEATURE_PAIRS = tuple(combinations_with_replacement(FEATURES, 2))


def compute_anomaly_scores(candles: DataFrame) -> DataFrame:
    """Score every current hourly candle by its Mahalanobis distance from its coin's baseline.

    The baseline is a mean and covariance, fitted per exchange because exchanges differ in market depth.
    Short series are shrunk toward the coin's other exchanges and the overall market. The moments are
    fitted twice, the second time excluding outliers from the first fit, so that a pump cannot mask
    itself by inflating the variance.

    ``pattern`` is ``pump``, ``dump``, ``volume_surge``, ``wide_range`` or ``odd_mix`` for an anomalous candle
    and ``normal`` otherwise. Only ``faulty`` candles have a null score.
    """
    score = F.col("score")
    initial_scores = _fit_and_score(
        materialize(_build_features(filter_hourly_candles(candles))),
        learn_from=F.col("is_sound"),
    )

    def z_score(feature: str) -> Column:
        return _residual(feature) / F.sqrt(_covariance(feature, feature))

    pattern = (
        F.when(~F.col("is_sound"), "faulty")
        .when(score <= ALERT_DISTANCE, "normal")
        .when(z_score("log_return") > PATTERN_DEVIATIONS, "pump")
        .when(z_score("log_return") < -PATTERN_DEVIATIONS, "dump")
        .when(z_score("log_volume") > PATTERN_DEVIATIONS, "volume_surge")
        .when(z_score("root_range") > PATTERN_DEVIATIONS, "wide_range")
        .otherwise("odd_mix")
    )
    return _fit_and_score(initial_scores, learn_from=score <= TRIM_DISTANCE).select(
        *HOURLY_SERIES.keys,
        "candle_ts",
        ((F.col("growth") - 1) * 100).alias("return_pct"),
        ((F.col("span") - 1) * 100).alias("range_pct"),
        "volume_ratio",
        score,
        F.coalesce(score > ALERT_DISTANCE, F.lit(False)).alias("is_unusual"),
        pattern.alias("pattern"),
    )


def _build_features(candles: DataFrame) -> DataFrame:
    """Compute return, range and volume ratios for valid candles, and the approximately normal ``FEATURES``.

    Returns are measured from the previous valid close, or from the open for the first candle of a series.
    """
    is_valid = F.col("is_sound")

    def if_valid(name: str) -> Column:
        return F.when(is_valid, F.col(name))

    def previous_valid(name: str) -> Column:
        return F.last(if_valid(name), ignorenulls=True).over(HOURLY_SERIES.earlier())

    mean_volume = F.avg(if_valid("volume")).over(HOURLY_SERIES.whole())
    # A candle with a future timestamp caused by clock skew still has valid prices.
    passes_checks = candle_rule_violations().isin("", "future") & (
        F.col("low_price") > 0
    )
    ratios = candles.withColumn("is_sound", passes_checks).select(
        *HOURLY_SERIES.keys,
        "candle_ts",
        is_valid,
        (
            if_valid("close_price")
            / F.coalesce(previous_valid("close_price"), if_valid("open_price"))
        ).alias("growth"),
        (
            elapsed_seconds(previous_valid("candle_ts"), "candle_ts") / SECONDS_PER_HOUR
        ).alias("hours"),
        (if_valid("high_price") / if_valid("low_price")).alias("span"),
        F.when(is_valid, safe_ratio("volume", mean_volume, 1)).alias("volume_ratio"),
    )
    return ratios.withColumns(
        {
            # Rescale returns that span a gap to a one-hour horizon.
            "log_return": F.log("growth") / F.sqrt(F.greatest("hours", F.lit(1.0))),
            "root_range": F.sqrt(F.log("span")),
            "log_volume": F.log1p("volume_ratio"),
        }
    )


def _fit_and_score(features: DataFrame, learn_from: Column) -> DataFrame:
    """Fit a ``model`` per series on the rows matching ``learn_from``, and add it and a ``score`` to every row."""
    moments = {name: F.col(name) for name in FEATURES} | {
        f"{a}_by_{b}": F.col(a) * F.col(b) for a, b in _FEATURE_PAIRS
    }
    totals = (
        F.sum(F.when(learn_from, moment).otherwise(0.0)).alias(name)
        for name, moment in moments.items()
    )
    series_totals = materialize(
        features.groupBy(*HOURLY_SERIES.keys).agg(
            F.count_if(learn_from).alias("candles"), *totals
        )
    )
    market_moments = series_totals.agg(
        *(
            safe_ratio(F.sum(name), F.sum("candles"), 0.0).alias(name)
            for name in moments
        )
    ).first()

    def sum_other_exchanges(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("coin_id")) - F.col(name)

    def shrink_moment(name: str) -> Column:
        coin_prior = _shrink_to_prior(
            F.lit(market_moments[name]),
            sum_other_exchanges(name),
            sum_other_exchanges("candles"),
        )
        return _shrink_to_prior(coin_prior, F.col(name), F.col("candles")).alias(name)

    models = series_totals.select(
        *HOURLY_SERIES.keys, F.struct(*map(shrink_moment, moments)).alias("model")
    )
    return (
        features.drop("model")
        .join(models, list(HOURLY_SERIES.keys))
        .withColumn("score", _mahalanobis_distance())
    )


def _shrink_to_prior(prior: Column, total: Column, count: Column) -> Column:
    return (total + PRIOR_CANDLES * prior) / (count + PRIOR_CANDLES)


def _residual(feature: str) -> Column:
    return F.col(feature) - F.col(f"model.{feature}")


def _covariance(a: str, b: str) -> Column:
    model = F.col("model")
    return (
        model[f"{a}_by_{b}"]
        - model[a] * model[b]
        + (NOISE_FLOORS[a] ** 2 if a == b else 0)
    )


def _mahalanobis_distance() -> Column:
    """Compute the Mahalanobis distance by Gaussian elimination, conditioning each feature on the preceding ones."""
    residuals = {name: _residual(name) for name in FEATURES}
    covariances = {pair: _covariance(*pair) for pair in _FEATURE_PAIRS}
    squared_distance = F.lit(0.0)
    for index, pivot in enumerate(FEATURES):
        variance = covariances[pivot, pivot]
        remaining = FEATURES[index + 1 :]
        squared_distance += residuals[pivot] ** 2 / variance
        for name in remaining:
            residuals[name] -= residuals[pivot] * covariances[pivot, name] / variance
        for a, b in combinations_with_replacement(remaining, 2):
            covariances[a, b] -= (
                covariances[pivot, a] * covariances[pivot, b] / variance
            )
    return F.sqrt(squared_distance)
