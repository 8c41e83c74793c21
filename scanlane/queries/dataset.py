"""Helpers for locating and loading the input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane import schemas
from scanlane.sources.scratch import create_scratch_folder
from scanlane.sources.tables import read_table

INPUT_TABLES = {
    "requests": schemas.REQUESTS,
    "request_history": schemas.REQUESTS,
    "messages": schemas.MESSAGES,
    "deliveries": schemas.DELIVERIES,
    "ledger": schemas.LEDGER,
    "imaging_records": schemas.RECORDS,
    "log_lines": schemas.LOG_LINES,
    "thickness_model": schemas.THICKNESS_MODEL,
}


def get_input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(spark, get_input_path(data_dir, table), INPUT_TABLES[table])


def create_temp_output(spark: SparkSession) -> str:
    """Create a temporary output location that lasts until the application ends."""
    return create_scratch_folder(spark, "output").path
