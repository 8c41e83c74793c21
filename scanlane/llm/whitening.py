"""PCA whitening: project embeddings onto their principal components and scale them to unit variance.

The first pass computes the mean and the second the covariance. Vectors are centred before multiplication, so a
large common offset causes no loss of precision. Each task emits the lower triangle of its partial matrix and
Spark sums them, so the data collected to the driver is O(dimensions^2) regardless of row count. The
components are computed on the driver (see `eigen`) and broadcast, so projection needs no shuffle.

A row is excluded if its vector is null or empty, contains a null or non-finite element, or does not have
the most common length. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, posexplode
from pyspark.sql.types import IntegralType

from scanlane.llm.batches import Batches, with_arrow_columns
from scanlane.llm.eigen import leading_eigenpairs
from scanlane.llm.vectors import (
    as_lists,
    as_matrix,
    iter_valid_matrices,
    filter_valid_vectors,
    write_model,
)

# Caps the per-task matrix, the driver matrix and the broadcast at 128 MB each.
MAX_DIMENSIONS = 4096
# Variances below this fraction of the largest are treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Vector count, per-dimension sums (exact for integers) and population covariance."""

    count: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components, stored as unit-length matrix rows in descending order of variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def fit_whitening(
    df: DataFrame, components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components of all valid vectors.

    Zero-variance directions cannot be whitened, so rank-deficient data may yield fewer components than
    requested, and an empty table or identical vectors yield none. Components with equal variance form an
    arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("components must be positive")
    moments = compute_centred_moments(df, column)
    variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
    has_variance = variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    return WhiteningModel(moments, variances[has_variance], eigenvectors[has_variance])


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Keep valid rows and add `whitened`, the vector's projection onto each component in standard deviations."""
    dim = len(model.moments.sums)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.components.T / model.variances**0.5)
    )

    def project(batches: Batches) -> Iterator[dict]:
        mean, weights = broadcast_params.value
        for batch in batches:
            yield {
                "whitened": as_lists((as_matrix(batch["vector"], dim) - mean) @ weights)
            }

    vector = col(column).cast("array<double>")
    return with_arrow_columns(
        filter_valid_vectors(df, column, dim),
        project,
        "whitened array<double>",
        vector=vector,
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model as a new table with one row per dimension, so that later jobs can apply the same transform."""
    moments = model.moments
    dim = len(model.moments.sums)
    is_integral = all(isinstance(total, int) for total in moments.sums)
    parameters = {
        "dimension": np.arange(dim),
        "count": np.full(dim, moments.count),
        "total": pa.array(
            moments.sums, pa.decimal128(38) if is_integral else pa.float64()
        ),
        "covariance": as_lists(moments.covariance),
        "loadings": as_lists(model.components.T),
        "variances": as_lists(np.tile(model.variances, (dim, 1))),
    }
    write_model(spark, pa.table(parameters), path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by `save_whitening`. The round trip is bit-exact."""
    table = spark.read.parquet(path).toArrow().sort_by("dimension")
    if not table.num_rows:
        return WhiteningModel(
            Moments(0, [], np.zeros((0, 0))), np.zeros(0), np.zeros((0, 0))
        )
    covariance, loadings, variances = (
        as_matrix(table[name].combine_chunks(), len(table[name][0]))
        for name in ("covariance", "loadings", "variances")
    )
    sum_type = int if pa.types.is_decimal(table["total"].type) else float
    moments = Moments(
        table["count"][0].as_py(),
        list(map(sum_type, table["total"].to_pylist())),
        covariance,
    )
    return WhiteningModel(moments, variances[0], np.ascontiguousarray(loadings.T))


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute deviation of the covariance from the identity matrix, or 0 for empty input."""
    covariance = compute_centred_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_centred_moments(df: DataFrame, column: str) -> Moments:
    """Compute the moments of all valid vectors in two passes."""
    vectors = df.select(col(column).alias("vector"))
    count, sums = _count_and_sums(vectors)
    if not count:
        return Moments(0, [], np.zeros((0, 0)))
    products = (
        _sum_centred_outer_products(
            vectors, np.array([total / count for total in sums])
        )
        / count
    )
    # The last row holds the residual mean left after centring due to rounding error; correct for it.
    residual_mean = products[-1, :-1]
    return Moments(
        count, sums, products[:-1, :-1] - np.outer(residual_mean, residual_mean)
    )


def _count_and_sums(vectors: DataFrame) -> tuple[int, list]:
    """Aggregate valid vectors by length and return the count and per-dimension sums for the most common length."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    element_type, sum_type = (
        ("bigint", "decimal(38, 0)") if is_integral else ("double", "double")
    )

    def sum_partition(batches: Batches) -> Batches:
        stats_by_dim = {}
        for matrix in (
            matrix
            for batch in batches
            for matrix in iter_valid_matrices(batch["vector"])
        ):
            dim = matrix.shape[1]
            count, sums = stats_by_dim.get(dim, (0, 0))
            # Only the count is needed for vectors longer than MAX_DIMENSIONS.
            stats_by_dim[dim] = count + len(matrix), sums + _column_sums(
                matrix if dim <= MAX_DIMENSIONS else matrix[:, :1]
            )
        for dim, (count, sums) in stats_by_dim.items():
            totals = pa.array(
                [sums.tolist()],
                pa.list_(pa.decimal128(38) if is_integral else pa.float64()),
            )
            yield pa.record_batch({"length": [dim], "n": [count], "sums": totals})

    cast_vectors = vectors.select(col("vector").cast(f"array<{element_type}>"))
    sum_rows = (
        cast_vectors.mapInArrow(
            sum_partition, f"length bigint, n bigint, sums array<{sum_type}>"
        )
        .select("length", "n", posexplode("sums").alias("place", "total"))
        .groupBy("length", "place")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .orderBy(desc("n"), desc("length"), "place")
        .take(MAX_DIMENSIONS)
    )
    count, dim = (sum_rows[0].n, sum_rows[0].length) if sum_rows else (0, 0)
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {dim} entries are longer than the {MAX_DIMENSIONS} that can be whitened"
        )
    return count, [
        int(row.total) if is_integral else row.total for row in sum_rows[:dim]
    ]


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each column. To avoid overflow, integers are summed as 32-bit halves and recombined as Python ints."""
    if matrix.dtype.kind == "f":
        return matrix.sum(axis=0)
    high, low = (
        half.sum(axis=0).astype(object) for half in (matrix >> 32, matrix & (2**32 - 1))
    )
    return high * 2**32 + low


def _sum_centred_outer_products(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred valid vectors, each augmented with a trailing 1."""
    size = len(mean) + 1

    def sum_partition_products(batches: Batches) -> Batches:
        products = np.zeros((size, size))
        for matrix in (
            matrix
            for batch in batches
            for matrix in iter_valid_matrices(batch["vector"])
        ):
            centred = np.ones((len(matrix), size))
            centred[:, :-1] = matrix - mean
            products += centred.T @ centred
        if products[-1, -1]:
            lower_indices = np.flatnonzero(np.tri(size, dtype=bool))
            yield pa.record_batch(
                {
                    "cell": lower_indices.astype(np.int32),
                    "product": products.ravel()[lower_indices],
                }
            )

    cast_vectors = vectors.filter(F.size("vector") == len(mean)).select(
        col("vector").cast("array<double>")
    )
    partial_sums = cast_vectors.mapInArrow(
        sum_partition_products, "cell int, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    lower = np.zeros((size, size))
    lower.ravel()[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return lower + np.tril(lower, -1).T
