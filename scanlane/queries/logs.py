"""Queries on the intake and worker console logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.plans.backfill import backfill_logs
from scanlane.queries.dataset import load, get_input_path, create_temp_output
from scanlane.reports import logs as reports


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log entries into typed rows, as written to the audit table."""
    warehouse = backfill_logs(
        spark, get_input_path(data_dir, "log_lines"), create_temp_output(spark)
    )
    value_columns = ["event_id", "patient_id", "modality", "message_id", "error"]
    return warehouse.audit.read().select(
        "log_file", "line_no", "ts", "level", "action", *value_columns
    )


def log_error_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each logged failure with its full stack trace and underlying exception."""
    return reports.extract_error_traces(load(spark, data_dir, "log_lines"))


def worker_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each worker processed, skipped and failed between restarts."""
    return reports.summarize_worker_runs(load(spark, data_dir, "log_lines"))


def reconcile_logs_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose processed count in the logs differs from their row count in the store."""
    return reports.find_store_mismatches(
        load(spark, data_dir, "log_lines"), load(spark, data_dir, "imaging_records")
    )
