"""Deduplication and version resolution for records in the analytic store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct, when

from scanlane.schemas import RECORD_FIELDS, RECORDS

_VERSION_ORDER = ("processed_at", "message_id", "attempt")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing all columns.

    Unlike `distinct`, this preserves values exactly: grouping alone would normalize -0.0 to 0.0.
    """
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    if not double_cols:
        return df.distinct()
    grouped = df.groupBy(*df.columns).agg(
        *(first(name).alias(f"_{name}") for name in double_cols)
    )
    return grouped.withColumns({name: col(f"_{name}") for name in double_cols}).select(
        *df.columns
    )


def deduplicate_records(records: DataFrame, *fields: str) -> DataFrame:
    """Select the record key (id and timestamp) and the given fields, and drop duplicates."""
    return records.select(*RECORDS.key, *fields).distinct()


def to_processed_records(outcomes: DataFrame) -> DataFrame:
    """Convert the deliveries that the worker processed into records."""
    processed = outcomes.filter(col("outcome") == "processed")
    return processed.withColumnRenamed("delivered_at", "processed_at")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the most recently processed row per `event_id`. On ties, prefer a version that came from a delivery."""
    value_cols = [
        name for name in records.columns if name not in ("event_id", *_VERSION_ORDER)
    ]
    latest_version = F.max(struct(*_VERSION_ORDER, *value_cols)).alias("version")
    return (
        records.groupBy("event_id").agg(latest_version).select("event_id", "version.*")
    )


def compute_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming records that are newer than every stored version of their id.

    `incoming` must have one row per id. `merge_action` is `inserted` for a new id and `updated` otherwise.
    The store is pruned to the version columns of the incoming ids right after the scan. Stage `incoming`
    first so that Spark has size statistics for it.
    """
    matched = stored.select("event_id", *_VERSION_ORDER).join(
        incoming.select("event_id"), "event_id", "left_semi"
    )
    latest_stored = matched.groupBy("event_id").agg(
        F.max(struct(*_VERSION_ORDER)).alias("known")
    )
    is_new = col("known").isNull()
    upserts = incoming.join(latest_stored, "event_id", "left").filter(
        is_new | (struct(*_VERSION_ORDER) > col("known"))
    )
    return upserts.withColumn(
        "merge_action", when(is_new, "inserted").otherwise("updated")
    ).drop("known")


def latest_per_patient(records: DataFrame) -> DataFrame:
    """Return each patient's latest record and earliest `first_processed_at`. Ties go to the highest `event_id`."""
    fields = [field for field in RECORD_FIELDS if field != "patient_id"]
    return (
        records.groupBy("patient_id")
        .agg(
            F.max(struct("processed_at", "event_id", *fields)).alias("newest"),
            F.min("first_processed_at").alias("first_processed_at"),
        )
        .select("patient_id", "newest.*", "first_processed_at")
        .select("patient_id", *RECORDS.key, *fields, "first_processed_at")
    )
