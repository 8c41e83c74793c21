"""Shared helpers for embedding operators: vector validation, NumPy conversion and model persistence."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, size, struct, transform, when

from scanlane.sources.folders import Folder

# Above this value, a double cannot represent every integer exactly.
_MAX_EXACT_INTEGER = 2**53


def to_fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Convert each element x to the integer floor(scale * x) + offset, or null if it is non-finite or too large."""

    def convert(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < _MAX_EXACT_INTEGER, floor(scaled) + offset)

    return transform(vector, convert)


def is_valid_vector(column: str, limit: float = inf) -> Column:
    """Check that a vector is non-empty and every element is a number with absolute value below `limit`."""
    return (size(column) > 0) & forall(
        column, lambda element: F.abs(element.cast("double")) < limit
    )


def most_common_length(df: DataFrame, column: str, limit: float = inf) -> int:
    """Return the most common length among valid vectors (the largest on a tie), or 0 if there are none."""
    length_counts_df = (
        df.filter(is_valid_vector(column, limit))
        .groupBy(size(column).alias("length"))
        .count()
    )
    return (
        length_counts_df.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )


def filter_valid_vectors(
    df: DataFrame, column: str, length: int, limit: float = inf
) -> DataFrame:
    """Keep the rows whose vector is valid and has the given length."""
    return df.filter(is_valid_vector(column, limit) & (size(column) == length))


def as_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), length)


def iter_valid_matrices(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Group the valid vectors by length and yield one matrix per group, with one row per vector."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        values = vectors.filter(pa.array(lengths == length)).flatten()
        is_finite = pc.is_finite(values).fill_null(False).to_numpy(zero_copy_only=False)
        if (is_valid := is_finite.reshape(-1, length).all(axis=1)).any():
            yield values.fill_null(0).to_numpy().reshape(-1, length)[is_valid]


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def write_model(spark: SparkSession, parameters: pa.Table, path: str) -> None:
    """Atomically write a fitted model to a new Parquet directory.

    An existing model is never overwritten, as that would invalidate any results computed with it.
    """
    if (target := Folder(spark, path)).exists():
        raise FileExistsError(f"{path} exists already")
    with target.drafted() as staging_dir:
        spark.createDataFrame(parameters).write.parquet(staging_dir.path)
