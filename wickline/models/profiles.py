"""Models over coins' recent returns: correlated pairs and groups, PCA factor loadings and risk segments."""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.returns import compute_daily_returns
from wickline.operators.similarity import (
    as_matrix,
    find_similar_pairs,
    find_similarity_groups,
)
from wickline.session import cached, materialize

RISK_FEATURES = ("mean_return", "volatility", "worst_return")

COINS_PER_PARTITION = 250_000
CLUSTERING_SEEDS = range(10)


def build_return_profiles(
    bars: DataFrame, end_date: date, days: int = 30, min_returns: int = 20
) -> DataFrame:
    """Build each coin's daily return profile for the ``days`` ending on ``end_date``, filling missing returns with 0.

    Returns ``coin_id``, the ``RISK_FEATURES`` and ``vector``: the profile mean-centred and L2-normalized,
    so that the dot product of two vectors is their Pearson correlation. Coins with too few returns or a
    constant profile are excluded. The result is materialized, since every model reads it several times.
    """
    base_date = end_date - timedelta(days=days)
    return_entry = F.struct(F.datediff("price_date", F.lit(base_date)), "daily_return")
    profile = F.transform(
        F.sequence(F.lit(1), F.lit(days)),
        lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0.0)),
    )
    mean, norm = F.col("mean_return"), F.col("length")
    return materialize(
        compute_daily_returns(
            bars.filter(F.col("price_date").between(base_date, end_date))
        )
        .groupBy("coin_id")
        .agg(F.map_from_entries(F.collect_list(return_entry)).alias("by_day"))
        .filter(F.size("by_day") >= min_returns)
        .withColumn("profile", profile)
        .filter(F.size(F.array_distinct("profile")) > 1)
        .withColumn("mean_return", _total(F.col("profile")) / days)
        .withColumn(
            "length",
            F.sqrt(_total(F.transform("profile", lambda value: (value - mean) ** 2))),
        )
        .select(
            "coin_id",
            mean,
            (norm / days**0.5).alias("volatility"),
            F.array_min("profile").alias("worst_return"),
            F.transform("profile", lambda value: (value - mean) / norm).alias("vector"),
        )
    )


def find_correlated_pairs(
    profiles: DataFrame, min_correlation: float = 0.95
) -> DataFrame:
    """Return every pair of coins whose profiles have a correlation of at least ``min_correlation``."""
    pairs = find_similar_pairs(
        profiles.withColumnRenamed("coin_id", "id"), min_correlation
    )
    return pairs.toDF("coin_a", "coin_b", "correlation")


def find_correlated_groups(
    profiles: DataFrame, min_correlation: float = 0.9
) -> DataFrame:
    """Return each coin's connected component and degree in the graph of correlated pairs."""
    groups = find_similarity_groups(
        profiles.withColumnRenamed("coin_id", "id"), min_correlation
    )
    return groups.withColumnRenamed("id", "coin_id")


def factor_loadings(profiles: DataFrame) -> DataFrame:
    """Return each coin's loading on the first principal component, and that component's explained variance ratio.

    The loading is the coin's correlation with the component. Executors sum the profiles and their outer
    products; only the resulting days-by-days matrix is decomposed on the driver.
    """
    partial_sums = profiles.select("vector").mapInArrow(
        _compute_gram_matrices, "row int, column int, value double"
    )
    entries = partial_sums.groupBy("row", "column").sum("value").collect()
    if not entries:
        return profiles.select(
            "coin_id", F.lit(0.0).alias("loading"), F.lit(0.0).alias("explained_share")
        )
    row_indices, col_indices, values = zip(*entries)
    moments = np.zeros((max(row_indices) + 1, max(col_indices) + 1))
    moments[row_indices, col_indices] = values
    num_coins = moments[0, 0]
    sums = moments[0, 1:]
    gram = moments[1:, 1:]

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor = (
        eigenvectors[:, -1] if eigenvectors[:, -1] @ sums >= 0 else -eigenvectors[:, -1]
    )
    loading = _total(
        F.zip_with(
            "vector", F.lit(factor.tolist()), lambda value, weight: value * weight
        )
    )
    return profiles.select(
        "coin_id",
        loading.alias("loading"),
        F.lit(eigenvalues[-1] / num_coins).alias("explained_share"),
    )


def cluster_risk_segments(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster coins by k-means on their ``RISK_FEATURES``, each scaled to unit variance."""
    coins = profiles.select("coin_id", *RISK_FEATURES)
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in RISK_FEATURES
    )
    num_coins, *scales = coins.agg(F.count("*"), *stddev_exprs).first()
    scaled_cols = {
        f"scaled_{name}": F.col(name) / scale
        for name, scale in zip(RISK_FEATURES, scales)
        if scale
    }
    if not scaled_cols:
        return coins.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(coins.withColumns(scaled_cols))
    num_clusters = coins.select(*RISK_FEATURES).distinct().limit(num_segments).count()

    # K-means initialization samples rows by partition and position, so make both depend only on the data.
    sorted_df = features_df.repartition(
        num_coins // COINS_PER_PARTITION + 1, "coin_id"
    ).sortWithinPartitions("coin_id")
    with cached(sorted_df.select("features")) as training_df:
        for seed in CLUSTERING_SEEDS:
            model = KMeans(
                k=num_clusters,
                predictionCol="segment",
                initSteps=num_segments,
                maxIter=200,
                seed=seed,
            ).fit(training_df)
            if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
                break
    return model.transform(features_df).select(*coins.columns, "segment")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of the Gram matrix X'X for each batch, where X is the vectors with a leading column of ones."""
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), as_matrix(batch["vector"])]
        )
        gram = design_matrix.T @ design_matrix
        row_indices, col_indices = np.indices(gram.shape, dtype=np.int32)
        yield pa.record_batch(
            {
                "row": row_indices.ravel(),
                "column": col_indices.ravel(),
                "value": gram.ravel(),
            }
        )
