"""Build the audit trail, with one row per processing step of each record.

The audit trail contains plaintext patient ids, so it is as sensitive as the record store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from scanlane.schemas import AUDIT
from scanlane.sources.tables import conform_to_schema


def audit_intake(receipts: DataFrame) -> DataFrame:
    """Return two audit events per accepted request's receipt: received, then published or failed."""
    is_received = col("step") == "received"
    is_published = ~is_received & (col("status") == "published")
    is_failed = ~is_received & ~is_published
    action = (
        when(is_received, "received_event")
        .when(is_published, "published_event")
        .otherwise("failed_to_publish_event")
    )
    events = receipts.withColumn("step", explode(lit(["received", "answered"]))).select(
        "request_id",
        action.alias("action"),
        when(is_failed, "ERROR").otherwise("INFO").alias("level"),
        when(is_published, col("published_at"))
        .otherwise(col("received_at"))
        .alias("ts"),
        when(~is_failed, col("patient_id")).alias("patient_id"),
        when(is_received, col("modality")).alias("modality"),
        when(is_published, col("message_id")).alias("message_id"),
        when(is_failed, col("message")).alias("error"),
    )
    return conform_to_schema(events, AUDIT)


def audit_worker(outcomes: DataFrame) -> DataFrame:
    """Return one audit event per delivery: processed, skipped as a duplicate, or failed with its outcome."""
    is_processed = col("outcome") == "processed"
    is_acked = col("ack")
    action = (
        when(is_processed, "processing_event")
        .when(is_acked, "duplicate_event_skipped")
        .otherwise("failed_to_process")
    )
    events = outcomes.withColumns(
        {
            "action": action,
            "level": when(is_processed, "INFO")
            .when(is_acked, "WARNING")
            .otherwise("ERROR"),
            "ts": col("delivered_at"),
            "event_id": when(is_acked, col("event_id")),
            "id_generated": when(is_acked, col("id_generated")),
            "patient_id": when(is_processed, col("patient_id")),
            "modality": when(is_processed, col("modality")),
            "error": when(~is_acked, col("outcome")),
        }
    )
    return conform_to_schema(events, AUDIT)


def audit_events(receipts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the union of the intake and worker audit events."""
    return audit_intake(receipts).unionByName(audit_worker(outcomes))
