"""Forecasting models pooled across all coins. Features use only data up to each row's date (no look-ahead)."""

from datetime import date, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import BAR_KEY, DAILY_SERIES
from wickline.functions.numeric import clamp, safe_ratio
from wickline.session import materialize

DAYS_PER_WEEK = 7

# Lookback windows, in days, for mean absolute returns, which are more robust to a single jump than squared returns.
VOLATILITY_HORIZONS = (1, 7, 30, 90)
# Ridge penalty on the swing features, equivalent to this many training rows in which they have no predictive power.
VOLATILITY_PENALTY_ROWS = 300

DIRECTION_FEATURES = ("own_move", "is_flat", "flat_share")
DIRECTION_PENALTY = 0.05
MIN_PROBABILITY = 0.001


def forecast_volatility(returns: DataFrame, first_day: date) -> DataFrame:
    """Forecast each coin's volatility over the next week, for each date from ``first_day`` onward.

    The model is a linear regression on mean absolute returns over several horizons, based on Corsi's
    heterogeneous autoregressive (HAR) model (2009). It is trained on weeks that ended before ``first_day``. A ridge
    penalty shrinks it toward a simple regression on past volatility, more strongly for smaller training sets.
    """
    swing_cols = {
        f"swing_{days}d": F.avg(F.abs("daily_return")).over(
            DAILY_SERIES.days(1 - days, 0)
        )
        for days in VOLATILITY_HORIZONS
    }
    volatility_cols = {
        "past_volatility": _week_volatility(1 - DAYS_PER_WEEK),
        "next_volatility": _week_volatility(1),
    }
    features_df = materialize(
        returns.withColumns(volatility_cols | swing_cols).filter(
            F.isnotnull("past_volatility")
        )
    )
    train_df = features_df.filter(
        F.isnotnull("next_volatility")
        & (F.col("price_date") < first_day - timedelta(days=DAYS_PER_WEEK))
    )

    forecast = F.col("past_volatility")
    if train_df.agg(F.min(forecast) < F.max(forecast)).first()[0]:
        forecast = F.greatest(
            _fit_ridge_predictor(
                train_df, "past_volatility", list(swing_cols), "next_volatility"
            ),
            F.lit(0.0),
        )
    return features_df.filter(F.col("price_date") >= first_day).select(
        *BAR_KEY, *volatility_cols, forecast.alias("forecast")
    )


def forecast_direction(returns: DataFrame, first_day: date) -> DataFrame:
    """Estimate the probability that a coin closes higher the next day, for each date from ``first_day`` onward.

    The model is a logistic regression trained on outcomes known before ``first_day``. Its features are the coin's
    idiosyncratic move (volatility-normalized return minus the market average), which tends to show momentum,
    and whether its price has been flat, as is typical of pegged and halted coins.
    """
    daily_return = F.col("daily_return")
    is_flat = (daily_return == 0).cast("double")
    volatility = F.sqrt(
        F.avg(daily_return * daily_return).over(DAILY_SERIES.days(-29, 0))
    )
    moves = materialize(
        returns.select(
            *BAR_KEY,
            clamp(safe_ratio(daily_return, volatility, 0), -3.0, 3.0).alias("move"),
            is_flat.alias("is_flat"),
            F.avg(is_flat)
            .over(DAILY_SERIES.days(1 - DAYS_PER_WEEK, 0))
            .alias("flat_share"),
            (F.max(daily_return).over(DAILY_SERIES.days(1, 1)) > 0).alias("went_up"),
        )
    )
    daily_market_moves = moves.groupBy("price_date").agg(
        F.avg("move").alias("market_move")
    )
    features_df = moves.join(F.broadcast(daily_market_moves), "price_date").withColumns(
        {
            "own_move": F.col("move") - F.col("market_move"),
            "label": F.col("went_up").cast("double"),
        }
    )
    train_df = features_df.filter(
        F.isnotnull("went_up") & (F.col("price_date") < first_day - timedelta(days=1))
    )

    probability = F.lit(0.5)
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        log_odds = _fit_linear_predictor(
            LogisticRegression(regParam=DIRECTION_PENALTY),
            train_df,
            list(DIRECTION_FEATURES),
        )
        probability = clamp(
            1 / (1 + F.exp(-log_odds)), MIN_PROBABILITY, 1 - MIN_PROBABILITY
        )
    scoring_df = features_df.filter(F.col("price_date") >= first_day)
    return scoring_df.select(*BAR_KEY, "went_up", probability.alias("up_probability"))


def _week_volatility(start_offset: int) -> Column:
    """Return the RMS daily return of the week starting ``start_offset`` days ahead, or null if any day is missing."""
    window = DAILY_SERIES.days(start_offset, start_offset + DAYS_PER_WEEK - 1)
    return F.when(
        F.count("*").over(window) == DAYS_PER_WEEK,
        F.sqrt(F.avg(F.col("daily_return") ** 2).over(window)),
    )


def _fit_ridge_predictor(
    train_df: DataFrame,
    unpenalized_col: str,
    penalized_cols: list[str],
    target_col: str,
) -> Column:
    """Fit a ridge regression and return its prediction. Spark aggregates the covariances; the driver solves the system."""
    features = [unpenalized_col, *penalized_cols]
    covariances = F.array(
        *(
            F.array(*(F.covar_pop(a, b) for b in (*features, target_col)))
            for a in features
        )
    )
    stats = train_df.agg(
        F.count("*"), F.array(*map(F.avg, features)), F.avg(target_col), covariances
    ).first()
    num_rows, means, target_mean, cov_matrix = map(np.array, stats)
    penalty = (
        np.diag(cov_matrix.diagonal() * [name != unpenalized_col for name in features])
        * VOLATILITY_PENALTY_ROWS
        / num_rows
    )
    weights = np.linalg.lstsq(
        cov_matrix[:, :-1] + penalty, cov_matrix[:, -1], rcond=None
    )[0]
    terms = (F.col(name) * float(weight) for name, weight in zip(features, weights))
    return sum(terms, F.lit(float(target_mean - weights @ means)))


def _fit_linear_predictor(
    estimator: LogisticRegression, train_df: DataFrame, features: list[str]
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression over the features."""
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
