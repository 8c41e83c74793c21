"""Maintenance, export and profiling queries for the analytics store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, size

from scanlane.functions.rules import format_errors, has_value
from scanlane.functions.times import max_subquery, utc_day
from scanlane.operators.codec import inspect_messages
from scanlane.operators.ledger import get_live_ids
from scanlane.operators.outcomes import sender_event_id
from scanlane.plans import erasure
from scanlane.plans import store as jobs
from scanlane.queries.dataset import load, get_input_path, create_temp_output
from scanlane.reports import store as reports
from scanlane.schemas import RECORD_FIELDS

# This secret is public, so use it only for trial exports. The export job itself has no default.
SAMPLE_SECRET = b"sample secret for trial runs"


def upsert_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert processed deliveries into a copy of the store and return the latest version of each event."""
    warehouse = jobs.merge_deliveries(
        spark,
        get_input_path(data_dir, "deliveries"),
        get_input_path(data_dir, "imaging_records"),
        create_temp_output(spark),
    )
    return (
        jobs.get_merged_store(warehouse)
        .read()
        .select(
            sender_event_id(),
            "message_id",
            "attempt",
            "merge_action",
            "processed_at",
            *RECORD_FIELDS,
        )
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store into daily partitions and compare each day's row counts before and after."""
    warehouse = jobs.compact_records(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    stats_before = (
        load(spark, data_dir, "imaging_records")
        .groupBy(utc_day("processed_at").alias("processed_day"))
        .agg(count("*").alias("rows_before"))
    )
    compacted = warehouse.versioned("compacted_store").read()
    stats_after = compacted.groupBy("processed_day").agg(
        count("*").alias("rows_after"),
        count_distinct("event_id").alias("event_ids"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    return stats_before.join(stats_after, "processed_day")


def revalidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored records that fail intake validation and return the quarantined rows."""
    warehouse = jobs.quarantine_records(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    return warehouse.store_quarantine.read().select(
        "event_id",
        "processed_at",
        format_errors().alias("errors"),
        size("errors").alias("error_count"),
    )


def pseudonymize_records(
    spark: SparkSession, data_dir: str, secret: bytes = SAMPLE_SECRET
) -> DataFrame:
    """Return the analyst export of the store, with patient IDs replaced by deterministic tokens."""
    records_path = get_input_path(data_dir, "imaging_records")
    warehouse = jobs.export_pseudonymized(
        spark, records_path, create_temp_output(spark), secret
    )
    return warehouse.versioned("pseudonymized_store").read()


def erase_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase patients seen on the store's first day from copies of all tables and return the erasure report."""
    records = load(spark, data_dir, "imaging_records")
    patients_path = create_temp_output(spark)
    day = utc_day("processed_at")
    first_day_records = records.filter(
        has_value("patient_id") & (day == records.agg(F.min(day)).scalar())
    )
    first_day_records.select("patient_id").write.parquet(patients_path)
    return erasure.read_erasure_report(
        erasure.erase_patients(
            spark, data_dir, patients_path, create_temp_output(spark)
        )
    )


def encode_store_for_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store to a new topic and return each payload with its decoded fields."""
    warehouse = jobs.publish_store(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    return inspect_messages(warehouse.topic.read()).selectExpr(
        "event_id",
        "published_at as processed_at",
        "string(data) as payload",
        "payload_keys",
        *RECORD_FIELDS,
    )


def rebuild_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the store and flag the IDs that are also live in the saved ledger."""
    warehouse = jobs.restore_ledger(
        spark, get_input_path(data_dir, "imaging_records"), create_temp_output(spark)
    )
    restored_at = max_subquery(load(spark, data_dir, "imaging_records"), "processed_at")
    saved_ids = get_live_ids(load(spark, data_dir, "ledger"), restored_at).withColumn(
        "in_ledger", lit(True)
    )
    return (
        warehouse.ledger()
        .read()
        .drop("holder")
        .join(saved_ids, "event_id", "left")
        .fillna(False)
    )


def profile_store_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the store's text columns for missing values, placeholders and oversized IDs."""
    return reports.profile_text_columns(load(spark, data_dir, "imaging_records"))


def study_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and patients by study month, modality and device, with subtotals."""
    return reports.compute_volume_rollup(load(spark, data_dir, "imaging_records"))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of five records per device and modality for manual quality checks."""
    return reports.draw_stratified_sample(
        load(spark, data_dir, "imaging_records"), seed=seed
    )
