"""Maintenance jobs for the analytic store. The source store is never modified; results go to new tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, when

from scanlane.functions.hashing import hmac_sha256
from scanlane.functions.rules import has_value
from scanlane.functions.times import EARLIEST_US, SECOND_US, get_time_range, utc_day
from scanlane.operators.codec import decode_messages, encode_records
from scanlane.operators.ledger import marks_from_store
from scanlane.operators.outcomes import classify_deliveries
from scanlane.operators.records import (
    drop_exact_duplicates,
    get_latest_versions,
    compute_upserts,
    to_processed_records,
)
from scanlane.operators.validation import validate_records
from scanlane.plans.worker import Sinks, Worker
from scanlane.schemas import (
    DELIVERIES,
    MERGED_STORE,
    RECORD_FIELDS,
    RECORDS,
    TTL_SECONDS,
)
from scanlane.sources.histories import MarkHistory
from scanlane.sources.scratch import stage, stage_with_metrics, staging_scope
from scanlane.sources.tables import by_day, conform_to_schema, read_table
from scanlane.sources.versions import KeyedTable
from scanlane.sources.warehouse import Warehouse


@staging_scope()
def reload_day(
    spark: SparkSession,
    output: str,
    day: date,
    *,
    deliveries: str | None = None,
    ledger: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
) -> Warehouse:
    """Backfill one day's missing processed records into `store`. No other partition is written.

    Args:
        output: Root folder of the store.
        day: Processing date in UTC.
        deliveries: Parquet table of deliveries to reclassify. If omitted, the output must contain `outcomes`.
        ledger: Marks to deduplicate those deliveries against (read-only). Defaults to `ledger` under the output folder.
        ttl_seconds: Deduplication window for a processed event id.
    """
    warehouse = Warehouse(spark, output)
    delivered_day = utc_day("delivered_at")
    if deliveries:
        deliveries_df = read_table(spark, deliveries, DELIVERIES).filter(
            delivered_day <= day
        )
        time_range = get_time_range(deliveries_df, "delivered_at")
        dedup_ledger = warehouse.ledger(ledger)
        with dedup_ledger.pinned() as versions:
            classified_df = classify_deliveries(
                deliveries_df,
                ttl_seconds,
                dedup_ledger.blocking(time_range, versions, deliveries_df),
                ["data", *RECORD_FIELDS],
            )
        records_df = to_processed_records(classified_df.filter(delivered_day == day))
    elif warehouse.outcomes.exists():
        outcomes_df = warehouse.outcomes.read().filter(col("delivered_day") == day)
        processed_df = to_processed_records(outcomes_df).withColumnRenamed(
            "event_id", "assigned_id"
        )
        records_df = decode_messages(processed_df).withColumn(
            "event_id", col("assigned_id")
        )
    else:
        raise ValueError(
            f"{output} has no outcomes to reload from; name the deliveries"
        )
    warehouse.store.append(stage(records_df))
    return warehouse


def get_merged_store(warehouse: Warehouse) -> KeyedTable:
    """Return the table that holds the latest version of each event."""
    return KeyedTable(warehouse.spark, warehouse.path("merged_store"), "event_id")


@staging_scope()
def merge_deliveries(
    spark: SparkSession,
    deliveries: str,
    records: str,
    output: str,
    *,
    ledger: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
) -> Warehouse:
    """Upsert processed deliveries into `merged_store`, writing only new or changed records.

    Args:
        deliveries: Parquet table of deliveries.
        records: Parquet store. The first merge copies the latest version of each event from it.
        output: Root folder of the output tables.
        ledger: A shared ledger, or a table of marks to seed from. Defaults to `ledger` under the output folder.
        ttl_seconds: Deduplication window for a processed event id.
    """
    warehouse = Warehouse(spark, output)
    worker = Worker(
        warehouse, warehouse.ledger(ledger), Sinks(outcomes=False), ttl_seconds
    )
    table = get_merged_store(warehouse)
    deliveries_df = read_table(spark, deliveries, DELIVERIES)
    if not table.versions():
        initial_df = get_latest_versions(read_table(spark, records, MERGED_STORE))
        table.write(
            conform_to_schema(
                initial_df.withColumn("merge_action", lit("kept")), MERGED_STORE
            )
        )
    classified_df = worker.settle(worker.prepare(deliveries_df, *RECORD_FIELDS))
    incoming_df = stage(
        get_latest_versions(
            conform_to_schema(to_processed_records(classified_df), MERGED_STORE)
        )
    )
    all_versions_df = spark.read.schema(MERGED_STORE.ddl).parquet(*table.paths())
    table.amend(
        conform_to_schema(compute_upserts(all_versions_df, incoming_df), MERGED_STORE)
    )
    return warehouse


def compact_merged_store(spark: SparkSession, output: str) -> Warehouse:
    """Compact the accumulated merges into a single snapshot of `merged_store` to make reads cheaper.

    Args:
        output: Root folder containing the table.
    """
    warehouse = Warehouse(spark, output)
    get_merged_store(warehouse).compact()
    return warehouse


def compact_records(spark: SparkSession, records: str, output: str) -> Warehouse:
    """Write a snapshot of `compacted_store`, partitioned by day and with exact duplicates removed.

    Args:
        records: Parquet store. Columns outside the record schema are preserved.
        output: Root folder of the output tables.
    """
    warehouse = Warehouse(spark, output)
    deduplicated_df = drop_exact_duplicates(
        spark.read.parquet(records).drop(RECORDS.day)
    )
    warehouse.versioned("compacted_store").write(
        by_day(deduplicated_df, RECORDS), None, RECORDS.day
    )
    return warehouse


def quarantine_records(spark: SparkSession, records: str, output: str) -> Warehouse:
    """Copy the stored records that fail intake validation to `store_quarantine`, with their errors.

    The worker does not validate, so producers that write directly to the topic can store invalid records.

    Args:
        records: Parquet store.
        output: Root folder of the output tables.
    """
    warehouse = Warehouse(spark, output)
    invalid_df = validate_records(read_table(spark, records, RECORDS)).filter(
        "not valid"
    )
    warehouse.store_quarantine.append(
        drop_exact_duplicates(invalid_df.select(*RECORDS.columns, "errors"))
    )
    return warehouse


def export_pseudonymized(
    spark: SparkSession, records: str, output: str, secret: bytes
) -> Warehouse:
    """Write a snapshot of `pseudonymized_store`, with `patient_token` in place of the patient id.

    The token is an HMAC, so a patient's studies stay linked across exports that use the same
    secret. Raw payloads are never exported.

    Args:
        records: Parquet store.
        output: Root folder of the output tables.
        secret: The HMAC key; on the command line, a file containing it.
    """
    warehouse = Warehouse(spark, output)
    patient_token = when(
        has_value("patient_id"), hmac_sha256(spark, col("patient_id"), secret)
    )
    export_df = drop_exact_duplicates(read_table(spark, records, RECORDS)).withColumn(
        "patient_id", patient_token
    )
    warehouse.versioned("pseudonymized_store").write(
        export_df.withColumnRenamed("patient_id", "patient_token")
    )
    return warehouse


def publish_store(spark: SparkSession, records: str, output: str) -> Warehouse:
    """Publish every stored record with its event id to a new `topic`, to backfill a consumer.

    Args:
        records: Parquet store.
        output: Root folder of the new topic.
    """
    warehouse = Warehouse(spark, output)
    warehouse.topic.append(
        encode_records(drop_exact_duplicates(read_table(spark, records, RECORDS)))
    )
    return warehouse


@staging_scope()
def restore_ledger(
    spark: SparkSession, records: str, output: str, *, ttl_seconds: int = TTL_SECONDS
) -> Warehouse:
    """Rebuild a lost `ledger` from the store, as of the store's latest record.

    Marks that had expired by then are treated as evicted, so late deliveries are checked against the store itself.

    Args:
        records: Parquet store.
        output: Root folder of the output tables.
        ttl_seconds: Deduplication window for a processed event id.
    """
    warehouse = Warehouse(spark, output)
    ledger = warehouse.ledger()
    marks_df = marks_from_store(read_table(spark, records, RECORDS), ttl_seconds)
    marks_df, metrics = stage_with_metrics(
        marks_df, "count(*) as n", "unix_micros(max(processed_at)) as newest"
    )
    latest_us = metrics["newest"] if metrics["n"] else EARLIEST_US
    with ledger.turn():
        if metrics["n"]:
            last_expiry_us = latest_us + ttl_seconds * SECOND_US
            ledger.histories.enter(
                MarkHistory(
                    "store", records, ttl_seconds, last_expiry_us=last_expiry_us
                )
            )
        ledger.add(
            marks_df.withColumn("holder", lit("store")),
            expected=metrics["n"],
            released_us=latest_us,
        )
    return warehouse
