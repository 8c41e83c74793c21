"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scanlane.queries.dataset import INPUT_TABLES, get_input_path
from scanlane.schemas import TableSpec

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_json_body(**overrides: object) -> str:
    """Return a valid synthetic record as JSON with overrides applied. Keys set to ABSENT are omitted."""
    record = {
        "patient_id": "P1",
        "modality": "CT",
        "study_date": "2024-01-01",
        "slice_thickness": 1.25,
        "device_id": "D1",
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in record.items() if value is not ABSENT}
    )


def make_payload(**overrides: object) -> bytes:
    return make_json_body(**overrides).encode()


def _to_arrow_table(spec: TableSpec, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in spec.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(spec, rows))


def write_table(path: Path, spec: TableSpec, rows: Iterable[tuple]) -> str:
    """Write a Parquet file atomically, as streaming file sources require."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(spec, rows), temp_path)
    return str(temp_path.rename(path))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_input_path(data_dir, table)).to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(get_input_path(data_dir, table)).create_view(table)
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC and NaN as the string "NaN"."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    rows = (tuple(map(_normalize_value, row)) for row in zip(*column_values))
    return sorted(
        rows, key=lambda row: [(type(value).__name__, value) for value in row]
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match. Doubles are compared with a tolerance because sums depend on order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
