"""PCA whitening of embeddings, computed once per distinct vector.

Vectors are deduplicated and counted with map-side aggregation. The distinct vectors, weighted by count or uniformly,
give the mean and then the covariance, which is accumulated from matrix products of centered batches. Each distinct
vector is whitened once and joined back to the input. Only covariance-sized aggregates are collected to the driver.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import all_finite
from wickline.llm.frames import Lookup, pack_docs, unpack_docs
from wickline.session import materialize

# Relative tolerance. A variance below this fraction of the largest variance, or a standard deviation below this
# fraction of the mean's norm, is rounding error that whitening would amplify.
NOISE_LEVEL = 1e-12


@dataclass(frozen=True)
class Moments:
    """Total ``weight``, weighted ``sums`` and population ``covariance`` of a set of vectors."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, dimensions: int) -> "Moments":
        """Compute moments from ``vector`` and ``weight``, in two passes to avoid precision loss with a large mean."""
        if not dimensions:
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        weight, sums = vectors.agg(
            F.sum("weight"), _elementwise_sum("weight * vector", dimensions)
        ).first()
        mean = np.array(sums) / weight

        def compute_scatter_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = np.zeros((dimensions, dimensions))
            for batch in batches:
                centered = _to_matrix(batch["vector"], dimensions) - mean
                products += (centered.T * batch["weight"].to_numpy()) @ centered
            yield pa.record_batch(
                {"row": np.arange(dimensions), "products": _to_list_array(products)}
            )

        partial_sums = vectors.select("vector", "weight").mapInArrow(
            compute_scatter_matrix, "row bigint, products array<double>"
        )
        rows = (
            partial_sums.groupBy("row")
            .agg(_elementwise_sum("products", dimensions).alias("products"))
            .toArrow()
            .sort_by("row")
        )
        return cls(
            weight,
            np.array(sums),
            _to_matrix(rows["products"].combine_chunks(), dimensions) / weight,
        )

    @property
    def mean(self) -> np.ndarray:
        """The weighted mean."""
        return self.sums / max(self.weight, 1)

    def scaled_deviation(self, vector: Column | str) -> Column:
        """Return an integer vector's squared distance from the mean, scaled by ``weight ** 2`` to keep it exact.

        Returns null on 64-bit overflow.
        """
        weight, sums = self.weight, self.sums

        def squared_distance(vectors: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, len(sums))
            distances = ((weight * matrix - sums.astype(np.int64)) ** 2).sum(axis=1)
            return pa.array(
                distances,
                mask=(distances < 0)
                | (((float(weight) * matrix - sums) ** 2).sum(axis=1) > 2.0**63),
            )

        return F.arrow_udf(squared_distance, "bigint")(vector)


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model. The columns of ``components`` are unit eigenvectors, sorted by descending ``variances``."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None = None) -> "Whitening":
        """Fit up to ``components`` principal components, dropping those with negligible variance.

        Signs are normalized so that the largest-magnitude element of each component is positive.
        """
        variances, eigenvectors = np.linalg.eigh(moments.covariance)
        tolerance = max(
            NOISE_LEVEL * variances.max(initial=0),
            (NOISE_LEVEL * np.linalg.norm(moments.mean)) ** 2,
        )
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
        signs = [
            np.sign(eigenvector[np.abs(eigenvector).argmax()])
            for eigenvector in eigenvectors.T[top_indices]
        ]
        return cls(
            moments, eigenvectors[:, top_indices] * signs, variances[top_indices]
        )

    @classmethod
    def from_json(cls, text: str) -> "Whitening":
        """Deserialize a model written by :meth:`to_json`. The round trip is lossless."""
        payload = json.loads(text)
        weight, sums, covariance = (
            payload["moments"][name] for name in ("weight", "sums", "covariance")
        )
        moments = Moments(
            weight, np.array(sums), np.reshape(covariance, (len(sums), len(sums)))
        )
        variances = np.array(payload["variances"])
        return cls(
            moments,
            np.reshape(payload["components"], (len(sums), len(variances))),
            variances,
        )

    def to_json(self) -> str:
        """Serialize the model so that a later job can project new embeddings into the same space."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, vector: Column | str) -> Column:
        """Center vectors, project them onto the components and scale to unit variance.

        Returns null for a vector that is null, has the wrong dimension, or contains a null or non-finite element.
        """
        mean = self.moments.mean
        projection = self.components / np.sqrt(self.variances)
        return _transform_vectors(
            vector, len(mean), lambda vectors: (vectors - mean) @ projection
        )

    def restore(self, whitened: Column | str) -> Column:
        """Invert :meth:`transform`, with the same null handling. Dropped components cannot be recovered."""
        mean = self.moments.mean
        inverse_projection = (self.components * np.sqrt(self.variances)).T
        return _transform_vectors(
            whitened,
            len(inverse_projection),
            lambda vectors: vectors @ inverse_projection + mean,
        )


@dataclass(frozen=True)
class WhiteningResult:
    """The ``rows`` with a ``whitened`` column, the fitted ``model``, and the ``distinct`` results with their weights."""

    rows: DataFrame
    model: Whitening
    distinct: DataFrame

    def identity_error(self) -> float:
        """Recompute the covariance of the whitened vectors and return its max absolute difference from the identity."""
        num_components = len(self.model.variances)
        covariance = Moments.of(
            self.distinct.withColumnRenamed("whitened", "vector"), num_components
        ).covariance
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def whiten_embeddings(
    df: DataFrame,
    vector_col: str = "embedding",
    components: int | None = None,
    weighting: Literal["count", "one"] = "count",
) -> WhiteningResult:
    """Fit a whitening model on a vector column and apply it to that column.

    ``weighting="count"`` weights every row equally; ``"one"`` weights every distinct vector equally, so duplicates
    cannot skew the components. Rows are dropped if their vector is null, empty, has a null or non-finite element, or
    does not have the most common length (ties go to the longer). The number of components is capped at the rank of the
    centered data, which is zero if all vectors are equal. Other columns pass through.
    """
    if weighting not in ("count", "one"):
        raise ValueError("weighting must be 'count' or 'one'")
    valid_df = pack_docs(df, vector=F.col(vector_col).cast("array<double>")).filter(
        _is_valid_vector("vector")
    )
    vector_counts = materialize(valid_df.groupBy("vector").count())
    length_counts = vector_counts.groupBy(F.size("vector").alias("length")).agg(
        F.sum("count").alias("rows")
    )
    dimensions = (
        length_counts.agg(F.max_by("length", F.struct("rows", "length"))).first()[0]
        or 0
    )

    weight = F.col("count") if weighting == "count" else F.lit(1)
    distinct_df = vector_counts.filter(F.size("vector") == dimensions).withColumn(
        "weight", weight
    )
    model = Whitening.of(Moments.of(distinct_df, dimensions), components)

    # Join on a 128-bit hash of the vector, so vectors that the caller does not select are not shuffled again.
    join_keys = {
        "key_high": F.xxhash64("vector"),
        "key_low": F.xxhash64(F.size("vector"), "vector"),
    }
    whitened_df = distinct_df.withColumns(join_keys).select(
        *join_keys, "weight", model.transform("vector").alias("whitened")
    )
    lookup = Lookup(whitened_df, list(join_keys), entries=F.size("whitened") + 1)
    joined_df = lookup.join(
        valid_df.withColumns(join_keys | {"spread": F.xxhash64(F.to_json("doc"))}),
        spread_by="spread",
    )
    return WhiteningResult(
        unpack_docs(joined_df, {"whitened": F.col("whitened")}), model, lookup.table
    )


def quantize_vector(vector: Column | str, scale: int, zero_point: int = 0) -> Column:
    """Quantize to fixed point so vectors that differ only by noise compare equal. Elements over 64 bits become null."""

    def quantize(vectors: pa.Array) -> pa.Array:
        scaled = np.floor(
            vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False) * scale
        )
        in_range = np.abs(scaled) + abs(zero_point) < 2.0**63
        quantized = pa.array(
            np.where(in_range, scaled, 0).astype(np.int64) + zero_point, mask=~in_range
        )
        return pa.ListArray.from_arrays(
            vectors.offsets, quantized, mask=vectors.is_null()
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(quantize, "array<bigint>").asNondeterministic()(vector)


def _is_valid_vector(vector_col: str) -> Column:
    """Check that an array is non-empty and all finite. ``array_contains`` gives null on a miss if any element is null."""
    return all_finite(vector_col) & ~F.array_contains(vector_col, math.inf)


def _transform_vectors(
    vector: Column | str,
    dimensions: int,
    transform_fn: Callable[[np.ndarray], np.ndarray],
) -> Column:
    """Apply a matrix function to batches of finite vectors of the given dimension. Other vectors map to null."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == dimensions
        matrix = _to_matrix(vectors.filter(is_valid), dimensions)
        is_finite = np.isfinite(matrix).all(axis=1)
        is_valid[np.flatnonzero(is_valid)] = is_finite
        return _to_list_array(transform_fn(matrix[is_finite])).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return F.arrow_udf(transform_batch, "array<double>")(vector)


def _elementwise_sum(array_expr: str, length: int) -> Column:
    """Build an element-wise sum aggregate. ``array_expr`` is a SQL expression whose last operand is an array."""
    return F.expr(
        f"array({', '.join(f'sum({array_expr}[{index}])' for index in range(length))})"
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), dimensions)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
