"""Test fitted models against brute-force references and on held-out dates."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.samples import at, bars, create_df
from tests.sessions import configured
from wickline.analytics.returns import compute_daily_returns
from wickline.models.anomalies import compute_anomaly_scores
from wickline.models.forecasts import forecast_direction, forecast_volatility
from wickline.models.profiles import RISK_FEATURES, cluster_risk_segments
from wickline.plans import modelling
from wickline.plans.defaults import FIRST_FORECAST_DAY
from wickline.plans.modelling_sql import RETURN_PROFILES
from wickline.plans.shared_sql import RETURNS
from wickline.sources.inputs import read_input

KEY_COLUMNS = ["coin_id", "price_date"]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df, index_columns) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index_columns).sort_index()


def reference_return_profiles(data_dir: str) -> pd.DataFrame:
    returns = run_duckdb_query(data_dir, f"FROM {RETURN_PROFILES}").to_pandas()
    return returns.pivot(index="coin_id", columns="price_date", values="change")


def reference_samples(data_dir: str) -> pd.DataFrame:
    sql = f"""
        SELECT coin_id, price_date, max(daily_return) OVER morrow > 0 AS went_up,
               CASE WHEN count(*) OVER past = 7 THEN sqrt(avg(daily_return ^ 2) OVER past) END AS past_volatility,
               CASE WHEN count(*) OVER coming = 7 THEN sqrt(avg(daily_return ^ 2) OVER coming) END AS next_volatility
        FROM {RETURNS}
        WINDOW coin AS (PARTITION BY coin_id ORDER BY price_date - DATE '2000-01-01'),
               past AS (coin RANGE 6 PRECEDING), coming AS (coin RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING),
               morrow AS (coin RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"""
    return (
        run_duckdb_query(data_dir, sql)
        .to_pandas()
        .set_index(KEY_COLUMNS, drop=False)
        .sort_index()
    )


def test_market_factor_matches_first_principal_component(spark, data_dir):
    profiles = reference_return_profiles(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(profiles))
    loadings = (
        eigenvectors[:, -1]
        * math.sqrt(eigenvalues[-1])
        * np.sign(eigenvectors[:, -1].sum())
    )
    result = to_indexed_pandas(modelling.market_factor(spark, data_dir), "coin_id")
    assert list(result.index) == list(profiles.index)
    np.testing.assert_allclose(result.loading, loadings, atol=1e-8)
    np.testing.assert_allclose(result.explained_share, np.mean(loadings**2))


def test_segments_are_stable_clusters(spark, data_dir):
    profiles = reference_return_profiles(data_dir)
    result = to_indexed_pandas(modelling.coin_segments(spark, data_dir), "coin_id")
    features = result[list(RISK_FEATURES)]
    expected = np.c_[
        profiles.mean(axis=1), profiles.std(axis=1, ddof=0), profiles.min(axis=1)
    ]
    np.testing.assert_allclose(features, expected)

    points = features / features.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == list(range(min(5, len(points))))
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(nearest) == list(result.segment)
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_indexed_pandas(
            modelling.coin_segments(spark, data_dir), "coin_id"
        ).segment.equals(result.segment)


@pytest.mark.parametrize(
    "means", [[1] * 4, [1, 1, 2, 3], [0] * 200 + [1e-6, 1e-3, 1, 1e6]]
)
def test_few_distinct_profiles_get_one_segment_each(spark, means):
    schema = (
        "coin_id string, mean_return double, volatility double, worst_return double"
    )
    coins_df = create_df(
        spark,
        schema,
        [(str(index), mean, 0.1, -0.3) for index, mean in enumerate(means)],
    )
    segments = (
        cluster_risk_segments(coins_df)
        .select("mean_return", "segment")
        .distinct()
        .collect()
    )
    assert sorted(segment for _, segment in segments) == list(range(len(set(means))))


def test_volatility_forecast_beats_linear_baseline_on_holdout(spark, sample_dir):
    samples = reference_samples(sample_dir).dropna(subset="past_volatility")
    result = to_indexed_pandas(
        modelling.volatility_forecast(spark, sample_dir), KEY_COLUMNS
    )
    observed_columns = ["past_volatility", "next_volatility"]
    pd.testing.assert_frame_equal(
        result[observed_columns],
        samples.loc[samples.price_date >= FIRST_FORECAST_DAY, observed_columns],
    )
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()

    training = samples[samples.price_date < date(2023, 12, 25)].dropna(
        subset=observed_columns
    )
    baseline = np.polyval(
        np.polyfit(training.past_volatility, training.next_volatility, 1),
        result.past_volatility,
    )
    assert ((result.forecast - result.next_volatility) ** 2).mean() < (
        (baseline - result.next_volatility) ** 2
    ).mean()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_volatility_forecast_error_stays_near_linear_baseline_on_small_data(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    samples = reference_samples(input_dir)
    result = to_indexed_pandas(
        modelling.volatility_forecast(spark, input_dir), KEY_COLUMNS
    ).dropna()
    training = samples[samples.price_date < date(2023, 12, 25)].dropna(
        subset=["past_volatility", "next_volatility"]
    )
    baseline = np.polyval(
        np.polyfit(training.past_volatility, training.next_volatility, 1),
        result.past_volatility,
    )
    assert math.dist(result.forecast, result.next_volatility) <= 1.05 * math.dist(
        baseline, result.next_volatility
    )


def test_direction_forecast_beats_base_rate_on_holdout(spark, sample_dir):
    samples = reference_samples(sample_dir)
    result = to_indexed_pandas(
        modelling.next_day_direction(spark, sample_dir), KEY_COLUMNS
    )
    assert result.went_up.equals(
        samples.went_up[samples.price_date >= FIRST_FORECAST_DAY]
    )
    assert result.up_probability.between(0, 1, inclusive="neither").all()

    labelled = result.dropna()
    went_up = labelled.went_up.to_numpy(bool)
    up_prob = labelled.up_probability.to_numpy()
    base_rate = samples.went_up[samples.price_date < date(2023, 12, 31)].dropna().mean()
    assert (
        np.log(np.where(went_up, up_prob, 1 - up_prob)).mean()
        > np.log(np.where(went_up, base_rate, 1 - base_rate)).mean()
    )
    assert np.sign(up_prob[went_up][:, None] - up_prob[~went_up]).mean() > 0


@pytest.mark.parametrize(
    ("forecast", "column"),
    [(forecast_volatility, "forecast"), (forecast_direction, "up_probability")],
)
def test_forecasts_have_no_lookahead_bias(spark, data_dir, forecast, column):
    history_df = read_input(spark, data_dir, "bar_history")
    cutoff_filter = "price_date <= '2024-01-09'"
    full_df, truncated_df = (
        forecast(compute_daily_returns(df), FIRST_FORECAST_DAY)
        for df in (history_df, history_df.where(cutoff_filter))
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(
        full_df.where(cutoff_filter).select(*KEY_COLUMNS, column),
        truncated_df.select(*KEY_COLUMNS, column),
        absolute_error=1e-6,
    )


def test_forecasts_handle_constant_returns(spark):
    doubling_bars = bars([2.0**day for day in range(50)], start=date(2023, 11, 20))
    returns_df = compute_daily_returns(create_df(spark, "bar_history", doubling_bars))
    assert {
        row.forecast
        for row in forecast_volatility(returns_df, FIRST_FORECAST_DAY).collect()
    } == {1.0}
    assert {
        row.up_probability
        for row in forecast_direction(returns_df, FIRST_FORECAST_DAY).collect()
    } == {0.5}


def reference_garch_loss_and_volatility(
    returns, alpha: float, beta: float
) -> tuple[float, float]:
    long_run_variance = variance = sum(
        daily_return**2 for daily_return in returns
    ) / len(returns)
    loss = 0.0
    for daily_return in returns:
        loss += math.log(variance) + daily_return**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return loss, math.sqrt(variance)


def test_garch_fits_at_least_as_well_as_coarse_grid_search(spark, data_dir):
    sql = f"""
        SELECT coin_id, list(daily_return ORDER BY price_date) AS changes FROM {RETURNS}
        GROUP BY coin_id HAVING count(*) >= 30 AND bool_or(daily_return <> 0)"""
    returns_by_coin = dict(zip(*run_duckdb_query(data_dir, sql).to_pydict().values()))
    fits = modelling.garch_volatility(spark, data_dir).collect()
    assert sorted(fit.coin_id for fit in fits) == sorted(returns_by_coin)
    for fit in fits:
        returns = returns_by_coin[fit.coin_id]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.observations, fit.long_run_variance) == pytest.approx(
            (len(returns), np.square(returns).mean())
        )
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            reference_garch_loss_and_volatility(returns, fit.alpha, fit.beta)
        )
        grid_losses = (
            reference_garch_loss_and_volatility(returns, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        )
        assert fit.loss <= min(grid_losses) + 1e-6


def test_only_injected_anomalies_are_flagged(spark):
    # Inject pumps, a dump, a volume surge and an invalid candle into synthetic random walks.
    rng = np.random.default_rng(4)
    events = {
        100: (0.12, 20, "pump"),
        200: (-0.12, 15, "dump"),
        300: (0, 60, "volume_surge"),
        400: (0, -1, "faulty"),
    }
    anomalies = {("calm", hour): event for hour, event in events.items()} | {
        ("young", 6): (0.5, 20, "pump")
    }
    start, rows = at("2024-02-01"), []
    for coin, volatility, hours in (
        ("calm", 0.005, 500),
        ("wild", 0.1, 500),
        ("pegged", 0, 500),
        ("young", 0.01, 10),
    ):
        close = 50.0
        for hour in range(hours):
            jump, volume_factor, _ = anomalies.get((coin, hour), (0, 1, ""))
            open_price = close
            close = close * math.exp(rng.normal(jump, volatility))
            high = max(open_price, close) * (1 + volatility * rng.random())
            low = min(open_price, close) * (1 - volatility * rng.random())
            volume = volume_factor * rng.lognormal(5, 0.3)
            candle_ts = start + timedelta(hours=hour)
            rows.append(
                (
                    len(rows),
                    coin,
                    "binance",
                    "1h",
                    open_price,
                    high,
                    low,
                    close,
                    volume,
                    candle_ts,
                    at("2024-03-05"),
                )
            )

    scores = (
        compute_anomaly_scores(create_df(spark, "raw_ohlcv", rows))
        .toArrow()
        .to_pandas()
    )
    assert len(scores) == len(rows)
    assert scores.score[scores.coin_id == "young"].notna().all()
    flagged = scores[scores.is_unusual | (scores.pattern == "faulty")]
    expected = {
        (coin, start + timedelta(hours=hour), pattern)
        for (coin, hour), (_, _, pattern) in anomalies.items()
    }
    assert set(zip(flagged.coin_id, flagged.candle_ts, flagged.pattern)) == expected


def test_activity_scores_are_finite_and_alerts_are_rare(spark, data_dir):
    scores = modelling.unusual_activity_scores(spark, data_dir).toArrow().to_pandas()
    assert np.isfinite(scores.score.dropna()).all() and scores.is_unusual.mean() < 0.02
    assert scores.score.isna().equals(scores.pattern == "faulty")
