"""Monitoring tables updated incrementally from a stream. Late rows update the results and are never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from scanlane.functions.rules import has_value
from scanlane.operators.records import latest_per_patient
from scanlane.operators.sessions import SESSION_GAP_SECONDS, merge_sessions
from scanlane.reports.intake import count_hourly_requests
from scanlane.schemas import DELIVERIES, RECORDS, REQUESTS, TableSpec
from scanlane.sources.tables import stream_table
from scanlane.sources.versions import UpsertTable
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.runner import (
    create_dedup_writer,
    create_versioned_writer,
    start,
)

_SEEN_DELIVERIES = TableSpec(
    {
        "message_id": "string",
        "attempt": "int",
        "delivered_at": "timestamp",
        "batch_id": "bigint",
    },
    key=DELIVERIES.key,
    time="delivered_at",
    day="delivered_day",
)
_SEEN_RECORDS = TableSpec(
    {"event_id": "string", "processed_at": "timestamp", "batch_id": "bigint"},
    key=RECORDS.key,
    time=RECORDS.time,
    day=RECORDS.day,
)


def start_intake_rates(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    drain: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of accepted and rejected requests in `intake_rates`.

    Args:
        requests: Landing folder of Parquet files with raw requests.
        output: Root folder of the output tables.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per micro-batch.
    """
    warehouse = Warehouse(spark, output)
    rates_df = count_hourly_requests(stream_table(spark, requests, REQUESTS, max_files))
    writer = create_versioned_writer(
        rates_df, warehouse.versioned("intake_rates")
    ).outputMode("complete")
    return start(writer, warehouse, "intake_rates", drain)


def start_redelivery_alerts(
    spark: SparkSession,
    deliveries: str,
    output: str,
    *,
    threshold: float = 0.25,
    drain: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain the one-hour sliding windows with a high redelivery rate in `redelivery_alerts`.

    Args:
        deliveries: Landing folder of Parquet files with deliveries.
        output: Root folder of the output tables.
        threshold: Redelivery rate above which a window raises an alert.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per micro-batch.
    """
    warehouse = Warehouse(spark, output)
    counts = UpsertTable(spark, warehouse.path("redelivery_counts"), _sum_window_counts)
    alerts = warehouse.versioned("redelivery_alerts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_df = batch_df.select(
            window("delivered_at", "60 minutes", "15 minutes"), "attempt"
        ).selectExpr(
            "window.start as window_start",
            "window.end as window_end",
            "1L as deliveries",
            "bigint(attempt > 1) as redeliveries",
        )
        counts.write(windows_df, batch_id)
        alerts_df = counts.read().filter(
            col("redeliveries") > threshold * col("deliveries")
        )
        alerts.write(
            alerts_df.withColumn("redelivery_rate", expr("redeliveries / deliveries")),
            batch_id,
        )
        counts.retire()
        alerts.retire()

    stream_df = stream_table(spark, deliveries, DELIVERIES, max_files).drop("data")
    writer = create_dedup_writer(
        stream_df,
        warehouse.table("counted_deliveries", _SEEN_DELIVERIES),
        process_batch,
        counts,
    )
    return start(writer, warehouse, "redelivery_alerts", drain)


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("deliveries", "redeliveries"))
    return counts.groupBy("window_start", "window_end").agg(*sums)


def get_patient_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of each patient's most recently processed record."""
    return UpsertTable(warehouse.spark, warehouse.path("patients"), latest_per_patient)


def start_patient_latest(
    spark: SparkSession,
    records: str,
    output: str,
    *,
    drain: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Upsert each patient's most recently processed record into `patients`.

    Args:
        records: Folder of Parquet files with stored records.
        output: Root folder of the output tables.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per micro-batch.
    """
    warehouse = Warehouse(spark, output)
    changes_df = (
        stream_table(spark, records, RECORDS, max_files)
        .filter(has_value("patient_id"))
        .withColumn("first_processed_at", col("processed_at"))
    )
    return start(
        create_versioned_writer(changes_df, get_patient_table(warehouse)),
        warehouse,
        "patients",
        drain,
    )


def get_session_table(
    warehouse: Warehouse, gap_seconds: int = SESSION_GAP_SECONDS
) -> UpsertTable:
    """Return the table of device sessions, including open sessions."""
    merge = partial(merge_sessions, gap_seconds=gap_seconds)
    return UpsertTable(warehouse.spark, warehouse.path("device_sessions"), merge)


def start_device_sessions(
    spark: SparkSession,
    records: str,
    output: str,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    drain: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Sessionize records by device into `device_sessions`. A late record can merge two sessions.

    Args:
        records: Folder of Parquet files with stored records.
        output: Root folder of the output tables.
        gap_seconds: An inactivity gap longer than this starts a new session.
        drain: Stop after processing all available data.
        max_files: Maximum number of files per micro-batch.
    """
    warehouse = Warehouse(spark, output)
    sessions = get_session_table(warehouse, gap_seconds)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        session_exprs = (
            "device_id",
            "processed_at as started_at",
            "processed_at as ended_at",
            "1L as records",
        )
        sessions.write(batch_df.selectExpr(*session_exprs), batch_id)
        sessions.retire()

    stream_df = stream_table(spark, records, RECORDS, max_files).filter(
        has_value("device_id")
    )
    dedup_table = warehouse.table("session_records", _SEEN_RECORDS)
    writer = create_dedup_writer(
        stream_df.select(*RECORDS.key, "device_id"),
        dedup_table,
        upsert_sessions,
        sessions,
    )
    return start(writer, warehouse, "device_sessions", drain)
