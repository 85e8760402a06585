"""Per-coin GARCH(1,1) models with variance targeting: the long-run variance is fixed at the mean squared return."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PERSISTENCE = 0.999
COARSE_STEP = 0.05
FINE_STEP = 0.01

FIT_COLUMNS = ("long_run_variance", "alpha", "beta", "loss", "next_volatility")


def fit_garch(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit each coin that has at least ``min_returns`` returns, not all zero, and forecast its next-day volatility.

    Each fit collects one coin's returns in date order, which is bounded at one per day. Coins are fitted in parallel.
    """
    schema = ", ".join(
        [
            "coin_id string",
            "observations bigint",
            *(f"{name} double" for name in FIT_COLUMNS),
        ]
    )
    # Fitting is CPU-heavy on little data, so set the partition count to stop AQE from coalescing by size.
    num_partitions = int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    returns_by_date = F.sort_array(
        F.collect_list(F.struct("price_date", "daily_return"))
    )["daily_return"]
    return (
        returns.groupBy("coin_id")
        .agg(F.count("*").alias("observations"), returns_by_date.alias("returns"))
        .filter(
            (F.col("observations") >= min_returns)
            & F.exists("returns", lambda daily_return: daily_return != 0)
        )
        .repartition(num_partitions, F.xxhash64("coin_id"))
        .mapInArrow(_fit_coins, schema)
    )


def _fit_coins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = np.array(
            [
                _fit_series(coin_returns.values.to_numpy() ** 2)
                for coin_returns in batch["returns"]
            ]
        )
        yield pa.record_batch(
            [batch["coin_id"], batch["observations"], *fits.T],
            ["coin_id", "observations", *FIT_COLUMNS],
        )


def _fit_series(squared_returns: np.ndarray) -> tuple[float, ...]:
    """Run a coarse-to-fine grid search. The coarse pass covers the full range because the loss may have local minima."""
    coarse_grid = np.arange(0, 1, COARSE_STEP)
    alpha, beta, _, _ = _grid_search(squared_returns, coarse_grid, coarse_grid)
    offsets = FINE_STEP * np.arange(-4, 5)
    alpha, beta, loss, variance = _grid_search(
        squared_returns, alpha + offsets, beta + offsets
    )
    return squared_returns.mean(), alpha, beta, loss, np.sqrt(variance)


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, ...]:
    """Return alpha, beta, loss and the forecast variance of the best feasible pair. Vectorized over all pairs."""
    alpha, beta = np.meshgrid(alphas.round(6), betas.round(6))
    is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
    alpha = alpha[is_feasible]
    beta = beta[is_feasible]

    variances = np.empty((len(squared_returns) + 1, len(alpha)))
    variances[0] = squared_returns.mean()
    variances[1:] = (1 - alpha - beta) * squared_returns.mean() + np.outer(
        squared_returns, alpha
    )
    for previous, current in zip(variances, variances[1:]):
        current += beta * previous
    loss = (np.log(variances[:-1]) + squared_returns[:, None] / variances[:-1]).sum(
        axis=0
    )
    best_index = loss.argmin()
    return (
        alpha[best_index],
        beta[best_index],
        loss[best_index],
        variances[-1, best_index],
    )
