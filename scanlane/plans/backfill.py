"""Backfill the audit table for the period before the jobs wrote to it directly."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from scanlane.operators.audit import audit_intake
from scanlane.operators.log_entries import parse_entries
from scanlane.operators.receipts import build_publish_receipts
from scanlane.operators.validation import split_valid, validate_requests
from scanlane.schemas import LOG_LINES, MESSAGES, REQUESTS
from scanlane.sources.scratch import write_each
from scanlane.sources.tables import read_table
from scanlane.sources.warehouse import Warehouse


def backfill_intake(
    spark: SparkSession, requests: str, topic: str, output: str
) -> Warehouse:
    """Backfill the intake entries in `audit` from historical requests and published messages.

    Args:
        requests: Path to the Parquet table of requests that intake has handled.
        topic: Path to the Parquet table of messages.
        output: Root directory for the output tables.
    """
    warehouse = Warehouse(spark, output)
    accepted, _ = split_valid(validate_requests(read_table(spark, requests, REQUESTS)))
    receipts = build_publish_receipts(accepted, read_table(spark, topic, MESSAGES))
    warehouse.audit.written_by("intake").append(audit_intake(receipts))
    return warehouse


def backfill_logs(spark: SparkSession, log_lines: str, output: str) -> Warehouse:
    """Parse console log entries into `audit`, and write all other lines to `unparsed_lines`.

    Args:
        log_lines: Path to the Parquet table of numbered log lines.
        output: Root directory for the output tables.
    """
    warehouse = Warehouse(spark, output)
    parsed = parse_entries(read_table(spark, log_lines, LOG_LINES).distinct())
    write_each(
        parsed.withColumn("line", when(~col("is_entry"), col("line"))),
        lambda df: warehouse.audit.written_by("logs").append(df.filter("is_entry")),
        lambda df: warehouse.unparsed_lines.append(df.filter("not is_entry")),
    )
    return warehouse
