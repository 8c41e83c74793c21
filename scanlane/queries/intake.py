"""Queries for intake, the end-to-end flow, and reports on raw requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scanlane.functions.rules import format_errors
from scanlane.operators.codec import decode_messages, inspect_messages
from scanlane.operators.outcomes import sender_event_id
from scanlane.operators.validation import validate_requests
from scanlane.plans.flow import run_flow
from scanlane.plans.intake import preview_date_rule, repair_quarantine, run_intake
from scanlane.queries.dataset import load, get_input_path, create_temp_output
from scanlane.reports import intake as reports
from scanlane.schemas import RECORD_FIELDS


def request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status, with the errors for rejected requests."""
    return validate_requests(load(spark, data_dir, "requests")).select(
        "request_id",
        when(col("valid"), "accepted").otherwise("rejected").alias("status"),
        format_errors().alias("errors"),
    )


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake and return each request as rejected, or as published with its message read back from the topic."""
    warehouse = run_intake(
        spark, get_input_path(data_dir, "requests"), create_temp_output(spark)
    )
    published = inspect_messages(warehouse.topic.read()).select(
        "request_id",
        lit("published").alias("status"),
        "message_id",
        "payload_keys",
        *RECORD_FIELDS,
    )
    rejected = warehouse.quarantine.read().select(
        "request_id", lit("rejected").alias("status")
    )
    return published.unionByName(rejected, allowMissingColumns=True)


def ingest_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end flow and return the stored records. Caller ids are dropped, so nothing is deduplicated."""
    warehouse = run_flow(
        spark,
        get_input_path(data_dir, "requests"),
        create_temp_output(spark),
        outcomes=False,
    )
    return warehouse.store.read().select(
        "request_id", "event_id", "processed_at", "processed_day", *RECORD_FIELDS
    )


def ingest_to_store_keep_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end flow with the callers' event ids, and return each request's outcome."""
    warehouse = run_flow(
        spark,
        get_input_path(data_dir, "requests"),
        create_temp_output(spark),
        keep_event_id=True,
        audit=False,
    )
    delivered = warehouse.outcomes.read().select(
        "request_id", "outcome", sender_event_id()
    )
    rejected = warehouse.quarantine.read().select(
        "request_id", lit("rejected").alias("outcome")
    )
    return delivered.unionByName(rejected, allowMissingColumns=True)


def check_study_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of intake's optional date rule on otherwise valid requests."""
    warehouse = preview_date_rule(
        spark, get_input_path(data_dir, "requests"), create_temp_output(spark)
    )
    return warehouse.versioned("study_dates").read()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize malformed modalities in intake's quarantine, and return the records as published."""
    output = create_temp_output(spark)
    run_intake(spark, get_input_path(data_dir, "requests"), output)
    warehouse = repair_quarantine(spark, output)
    recovered = decode_messages(
        warehouse.topic.read().join(warehouse.repairs.read(), "request_id")
    )
    return recovered.select("request_id", "sent_modality", *RECORD_FIELDS)


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid field of every rejected request, as it would be reported to the caller."""
    return reports.list_violations(load(spark, data_dir, "requests"))


def rejection_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per day and rule, with the share of traffic that each rule rejects."""
    return reports.count_daily_rejections(load(spark, data_dir, "requests"))


def device_rejection_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by rejected requests to find the integrations that need fixing."""
    return reports.build_device_scorecard(load(spark, data_dir, "requests"))


def resubmitted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that were sent more than once, which the worker cannot deduplicate without caller ids."""
    return reports.find_resubmissions(load(spark, data_dir, "requests"))


def body_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in request bodies to detect schema drift and data that intake drops."""
    return reports.profile_body_keys(load(spark, data_dir, "requests"))
