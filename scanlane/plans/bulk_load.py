"""Bulk loading of JSON-lines files through intake validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    make_valid_utf8,
    when,
)

from scanlane.functions.json_fields import decode_utf8
from scanlane.operators.validation import validate_requests
from scanlane.schemas import ERRORS_TYPE, RECORD_COLUMNS, TableSpec
from scanlane.sources.folders import Folder
from scanlane.sources.json_lines import read_json_lines
from scanlane.sources.scratch import write_each
from scanlane.sources.tables import Table, conform_to_schema
from scanlane.sources.warehouse import Warehouse

_SOURCE_COLUMNS = {"file": "string", "received_day": "date"}
LOADED_RECORDS = TableSpec({**_SOURCE_COLUMNS, **RECORD_COLUMNS}, key=("file",))
REJECTED_LINES = TableSpec(
    {**_SOURCE_COLUMNS, "line": "string", "errors": ERRORS_TYPE}, key=("file",)
)


def load_json_lines(spark: SparkSession, folder: str, output: str) -> Warehouse:
    """Validate dated directories of JSON-lines files and load them into `loaded_records` and `rejected_lines`.

    Lines have no unique key, so duplicates are kept. The load is idempotent per file: a rerun
    skips files that were already loaded.

    Args:
        folder: Parent of the dated directories.
        output: Root directory for the output tables.
    """
    warehouse = Warehouse(spark, output)
    lines = read_json_lines(spark, folder).withColumn("body", decode_utf8(col("line")))
    rejected_text = when(~col("valid"), make_valid_utf8("line"))
    validated = (
        validate_requests(lines)
        .withColumn("line", rejected_text)
        .drop("body", "caller_id")
    )
    loaded_table, rejected_table = _get_tables(warehouse)
    write_each(
        validated,
        lambda df: _append_new_files(loaded_table, df.filter("valid")),
        lambda df: _append_new_files(rejected_table, df.filter("not valid")),
    )
    return warehouse


def count_loaded_lines(warehouse: Warehouse) -> DataFrame:
    """Count the total, accepted, malformed and otherwise invalid lines per day."""
    loaded, rejected = (table.read() for table in _get_tables(warehouse))
    is_malformed = array_contains("errors.code", "malformed")
    lines = loaded.select("received_day").unionByName(
        rejected.select("received_day", is_malformed.alias("malformed")),
        allowMissingColumns=True,
    )
    return lines.groupBy("received_day").agg(
        count("*").alias("line_count"),
        count_if(col("malformed").isNull()).alias("accepted"),
        count_if("malformed").alias("malformed"),
        count_if(~col("malformed")).alias("invalid"),
    )


def _get_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    return (
        warehouse.table("loaded_records", LOADED_RECORDS),
        warehouse.table("rejected_lines", REJECTED_LINES),
    )


def _append_new_files(table: Table, df: DataFrame) -> None:
    """Atomically append the rows of files not yet in the table, so that no file is partially loaded."""
    new_rows = df.join(table.read().select("file").distinct(), "file", "left_anti")
    folder = Folder(table.spark, table.path)
    folder.publish(
        f"load={len(folder.children())}", conform_to_schema(new_rows, table.layout)
    )
