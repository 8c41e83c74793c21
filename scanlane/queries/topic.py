"""Queries for publish receipts, topic recovery and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.operators import receipts
from scanlane.operators.codec import decode_messages as decode
from scanlane.operators.records import drop_exact_duplicates
from scanlane.operators.validation import split_valid, validate_requests
from scanlane.plans.backfill import backfill_intake
from scanlane.plans.intake import republish_missing
from scanlane.queries.dataset import load, get_input_path, create_temp_output
from scanlane.reports import topic as reports
from scanlane.schemas import RECORD_FIELDS
from scanlane.sources.warehouse import Warehouse


def publish_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt for each valid historical request, with its message ID or a publish failure."""
    accepted, _ = split_valid(
        validate_requests(load(spark, data_dir, "request_history"))
    )
    receipts_df = receipts.build_publish_receipts(
        accepted, load(spark, data_dir, "messages")
    )
    return receipts_df.select("request_id", "status", "message_id", "message")


def republish_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish missing requests to a copy of the topic and return the appended messages."""
    warehouse = Warehouse(spark, create_temp_output(spark))
    messages = load(spark, data_dir, "messages")
    warehouse.topic.append(messages)
    republish_missing(
        spark,
        get_input_path(data_dir, "request_history"),
        warehouse.root,
        source="recovery",
    )
    existing_request_ids = messages.select("request_id").distinct()
    appended = (
        warehouse.topic.read()
        .dropna()
        .join(existing_request_ids, "request_id", "left_anti")
    )
    return decode(appended).select("request_id", "message_id", *RECORD_FIELDS)


def audit_intake_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill intake and return the audit entries for each accepted historical request."""
    warehouse = backfill_intake(
        spark,
        get_input_path(data_dir, "request_history"),
        get_input_path(data_dir, "messages"),
        create_temp_output(spark),
    )
    return warehouse.audit.read().select(
        "request_id",
        "action",
        "level",
        "ts",
        "patient_id",
        "modality",
        "message_id",
        "error",
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload into typed columns, flagging malformed payloads, invalid IDs and missing keys."""
    decoded = decode(load(spark, data_dir, "messages"))
    return drop_exact_duplicates(
        decoded.select("message_id", "id_kind", "event_id", "complete", *RECORD_FIELDS)
    )


def reconcile_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between the valid requests and the topic's messages."""
    return reports.find_discrepancies(
        load(spark, data_dir, "request_history"), load(spark, data_dir, "messages")
    )


def publish_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which no valid request was published to the topic."""
    return reports.find_outages(
        load(spark, data_dir, "request_history"), load(spark, data_dir, "messages")
    )


def trace_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each historical request from intake to the worker, with the stage reached and the latency."""
    tables = ("request_history", "messages", "deliveries")
    return reports.request_traces(*(load(spark, data_dir, table) for table in tables))


def subscription_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly consumer lag as the number of messages awaiting their first delivery."""
    return reports.compute_hourly_backlog(
        load(spark, data_dir, "messages"), load(spark, data_dir, "deliveries")
    )


def redelivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker's delays between delivery attempts and how often they exceed the ledger TTL."""
    return reports.compute_attempt_gaps(load(spark, data_dir, "deliveries"))


def duplicate_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster messages that are versions of the same event, linked by shared IDs or identical records."""
    return reports.cluster_messages(load(spark, data_dir, "messages"))
