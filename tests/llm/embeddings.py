"""Small tables of vectors with the rows that break numeric code. All numbers are made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def _to_arrow_table(rows: Iterable[tuple], element_type: pa.DataType) -> pa.Table:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.float64()
) -> DataFrame:
    """Create a DataFrame with three partitions from (vec_id, embedding) rows with an optional label."""
    return spark.createDataFrame(_to_arrow_table(rows, element_type)).repartition(3)


def write_embeddings_dir(data_dir: object, rows: Iterable[tuple]) -> str:
    """Write the rows as the embeddings table in `data_dir` and return the directory path."""
    pq.write_table(
        _to_arrow_table(rows, pa.float32()), f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


def make_invalid_rows(dim: int) -> list[tuple]:
    """Return rows with negative IDs and invalid vectors, which every operator must filter out."""
    non_finite_vectors = [
        [0.5] * (dim - 1) + [value] for value in (None, nan, inf, -inf)
    ]
    return [
        (-1 - n, vector, 1)
        for n, vector in enumerate([None, [], [0.5] * (dim + 1), *non_finite_vectors])
    ]
