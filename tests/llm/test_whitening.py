"""Test embedding whitening against an in-memory singular value decomposition of the full dataset."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.llm.corpora import NO_BROADCAST_CONF
from tests.sessions import configured
from wickline.llm.queries import whitened_components
from wickline.llm.queries_sql import EMBEDDING_DEVIATIONS
from wickline.llm.whitening import Whitening, quantize_vector, whiten_embeddings
from wickline.operators import joins

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_whitening(
    vectors: np.ndarray, train_vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and explained variance ratios, with each component's largest-magnitude entry positive."""
    _, singular_values, axes = np.linalg.svd(
        train_vectors - train_vectors.mean(0), full_matrices=False
    )
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    whitened = (
        (vectors - train_vectors.mean(0))
        @ axes.T
        / singular_values
        * math.sqrt(len(train_vectors))
    )
    return (
        whitened[:, :n_components],
        (singular_values**2 / np.sum(singular_values**2))[:n_components],
    )


def test_exact_report_columns_match_sql(spark, corpus_dir):
    report = (
        whitened_components(spark, corpus_dir)
        .where("component = 8")
        .select("vec_id", "n", "deviation")
    )
    assert_matches_sql(report, corpus_dir, EMBEDDING_DEVIATIONS)


def test_report_components_match_reference_svd(spark, small_dir):
    embeddings = pq.read_table(Path(small_dir, "embeddings.parquet")).sort_by("vec_id")
    vectors = np.floor(1024 * np.array(embeddings["embedding"].to_pylist())) + 100_000
    whitened, variance_ratios = reference_whitening(vectors, vectors, 8)
    report = (
        whitened_components(spark, small_dir).orderBy("vec_id", "component").toPandas()
    )
    np.testing.assert_allclose(report["whitened"], whitened.ravel(), atol=1e-8)
    np.testing.assert_allclose(
        report["explained"], np.tile(variance_ratios, len(vectors)), rtol=1e-10
    )
    assert (
        report["identity_error"].nunique() == 1 and report["identity_error"][0] < 1e-12
    )


@pytest.mark.parametrize(
    ("weighting", "lookups"), [("count", NO_BROADCAST_CONF), ("one", {})]
)
def test_duplicate_vectors_with_large_mean_respect_weighting(
    spark, monkeypatch, weighting, lookups
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    distinct_vectors = 1e7 + np.random.default_rng(1).normal(size=(150, 6)) @ np.triu(
        np.ones((6, 6))
    )
    vectors = np.concatenate([distinct_vectors, np.tile(distinct_vectors[0], (100, 1))])
    with configured(spark, lookups):
        df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
        result = whiten_embeddings(df, components=4, weighting=weighting)
        whitened = result.rows.toArrow().sort_by("vec_id")["whitened"].to_pylist()
    expected, variance_ratios = reference_whitening(
        vectors, vectors if weighting == "count" else distinct_vectors, 4
    )
    np.testing.assert_allclose(whitened, expected, atol=1e-6)
    np.testing.assert_allclose(result.model.explained, variance_ratios, rtol=1e-9)
    assert (
        result.distinct.count() == len(distinct_vectors)
        and result.identity_error() < 1e-12
    )


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    collinear_vectors = [[0.0, 5.0], [-0.0, 5.0], [2.0, 5.0], [2.0, 5.0]]
    vectors = [
        *collinear_vectors,
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    conflicting_columns = {
        name: F.lit("own") for name in ("vector", "count", "weight", "doc", "whitened")
    }
    result = whiten_embeddings(
        spark.createDataFrame(enumerate(vectors), EMBEDDING_SCHEMA).withColumns(
            conflicting_columns
        )
    )
    expected = [
        (vec_id, "own", "own", [x - 1])
        for vec_id, (x, _) in enumerate(collinear_vectors)
    ]
    assert (
        to_sorted_rows(result.rows.select("vec_id", "vector", "weight", "whitened"))
        == expected
    )


def test_identical_vectors_produce_no_components(spark):
    result = whiten_embeddings(
        spark.createDataFrame([(1, [0.1, 0.7])] * 3, EMBEDDING_SCHEMA)
    )
    assert (
        to_sorted_rows(result.rows.select("whitened")) == [([],)] * 3
        and result.identity_error() == 0
    )
    assert Whitening.from_json(result.model.to_json()).components.shape == (2, 0)


def test_quantize_vector_rounds_down_and_returns_null_for_unrepresentable_values(spark):
    vector = F.lit([0.26, -0.01, 1e300, math.nan, None])
    assert spark.range(1).select(quantize_vector(vector, 4, 10)).first()[0] == [
        11,
        9,
        None,
        None,
        None,
    ]


def test_deserialized_model_round_trips_new_vectors_and_returns_null_for_invalid_ones(
    spark,
):
    train_vectors, new_vectors = np.split(
        np.random.default_rng(2).normal(50, [1, 2, 3], size=(44, 3)), [40]
    )
    model_json = whiten_embeddings(
        spark.createDataFrame(enumerate(train_vectors.tolist()), EMBEDDING_SCHEMA)
    ).model.to_json()
    model = Whitening.from_json(model_json)
    invalid_vectors = [None, [], [1.0], [None, 1.0, 2.0], [math.inf, 1.0, 2.0]]
    df = spark.createDataFrame(
        enumerate([*invalid_vectors, *new_vectors.tolist(), None]), EMBEDDING_SCHEMA
    )
    for input_df in (df, df.coalesce(1)):
        whitened_df = input_df.withColumn("whitened", model.transform("embedding"))
        results = (
            whitened_df.withColumn("restored", model.restore("whitened"))
            .toArrow()
            .sort_by("vec_id")
            .to_pydict()
        )
        for column, expected in (
            ("whitened", reference_whitening(new_vectors, train_vectors, 3)[0]),
            ("restored", new_vectors),
        ):
            assert [*results[column][: len(invalid_vectors)], results[column][-1]] == [
                None
            ] * (len(invalid_vectors) + 1)
            np.testing.assert_allclose(
                results[column][len(invalid_vectors) : -1], expected, atol=1e-9
            )
