"""Intake: validate requests, quarantine the invalid ones and publish the rest to the topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import array_remove, col, get, size

from scanlane.operators.codec import DEFAULT_SOURCE, encode_messages
from scanlane.operators.validation import (
    split_valid,
    validate_requests,
    validate_with_repaired_modality,
)
from scanlane.plans.publishing import (
    Publisher,
    build_success_receipts,
    get_unpublished_requests,
    drop_valid_bodies,
)
from scanlane.schemas import QUARANTINE, REQUESTS
from scanlane.session import run_concurrently
from scanlane.sources.scratch import stage, staging_scope, write_each
from scanlane.sources.tables import conform_to_schema, read_table
from scanlane.sources.warehouse import Warehouse


def run_intake(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    source: str = DEFAULT_SOURCE,
    strict_dates: bool = False,
    keep_event_id: bool = False,
    audit: bool = False,
) -> Warehouse:
    """Validate a table of requests and write the results to `topic`, `receipts` and `quarantine`.

    If publishing fails, the valid requests get `error` receipts. A rerun publishes only what is still missing.

    Args:
        requests: Parquet table of raw requests.
        output: Root folder of the output tables.
        source: Message id prefix.
        strict_dates: Also reject study dates that are not valid YYYY-MM-DD dates.
        keep_event_id: Publish the caller's event id, so that the worker can deduplicate resubmissions.
        audit: Also write the processing steps to `audit`.
    """
    warehouse = Warehouse(spark, output)
    validated_df = validate_requests(
        read_table(spark, requests, REQUESTS), strict_dates
    )
    Publisher(warehouse, source, keep_event_id, audit).admit(validated_df)
    return warehouse


def republish_missing(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    source: str = DEFAULT_SOURCE,
    strict_dates: bool = False,
    keep_event_id: bool = False,
) -> Warehouse:
    """Publish the valid requests that have no message in the existing `topic`, and write their receipts.

    Only the bodies of the missing requests are parsed.

    Args:
        requests: Parquet table of requests that intake has already handled.
        output: Root folder containing the topic.
        source: Message id prefix.
        strict_dates: Also reject study dates that are not valid YYYY-MM-DD dates.
        keep_event_id: Publish the caller's event id.
    """
    warehouse = Warehouse(spark, output)
    published_ids_df = warehouse.topic.read().select("request_id").distinct()
    missing_df = get_unpublished_requests(
        read_table(spark, requests, REQUESTS), warehouse
    ).join(published_ids_df, "request_id", "left_anti")
    valid_df = validate_requests(missing_df, strict_dates).filter("valid")
    Publisher(warehouse, source, keep_event_id, quarantine=False).admit(
        valid_df, known_new=True
    )
    return warehouse


@staging_scope()
def repair_quarantine(
    spark: SparkSession,
    output: str,
    *,
    source: str = DEFAULT_SOURCE,
    strict_dates: bool = False,
    keep_event_id: bool = False,
) -> Warehouse:
    """Publish the quarantined requests whose only error is the case or padding of the modality.

    `quarantine` retains the full history of rejections. `repairs` lists the recovered requests, and a
    new snapshot of `open_quarantine` holds the rest with the errors that remain after the repair.

    Args:
        output: Root folder containing the quarantine and the topic.
        source: Message id prefix.
        strict_dates: Also reject study dates that are not valid YYYY-MM-DD dates.
        keep_event_id: Publish the caller's event id.
    """
    warehouse = Warehouse(spark, output)
    quarantined_df = warehouse.quarantine.read().drop("errors")
    validated_df = stage(validate_with_repaired_modality(quarantined_df, strict_dates))
    valid_df, invalid_df = split_valid(validated_df)
    warehouse.topic.append(encode_messages(valid_df, source, keep_event_id))
    run_concurrently(
        spark,
        partial(warehouse.receipts.append, build_success_receipts(valid_df, source)),
        partial(warehouse.repairs.append, valid_df),
        partial(
            warehouse.versioned("open_quarantine").write,
            conform_to_schema(invalid_df, QUARANTINE),
        ),
    )
    return warehouse


def preview_date_rule(spark: SparkSession, requests: str, output: str) -> Warehouse:
    """Dry-run validation with `strict_dates` enabled, without publishing anything.

    `quarantine` receives the requests that intake would reject. `study_dates` lists the requests
    that pass every other rule, each with its `study_day` or the error `code` for its invalid date.

    Args:
        requests: Parquet table of raw requests.
        output: Root folder of the output tables; must differ from that of the real intake.
    """
    warehouse = Warehouse(spark, output)
    validated_df = validate_requests(
        read_table(spark, requests, REQUESTS), strict_dates=True
    )
    error_codes = col("errors.code")
    date_columns = [
        "request_id",
        "study_date",
        "study_day",
        get(error_codes, 0).alias("code"),
    ]
    otherwise_valid = size(array_remove(error_codes, "bad_date")) == 0
    write_each(
        drop_valid_bodies(validated_df).select(
            *QUARANTINE.columns, "study_date", "study_day"
        ),
        lambda df: warehouse.quarantine.append(df.filter(size(error_codes) > 0)),
        lambda df: warehouse.save(
            "study_dates", df.filter(otherwise_valid).select(*date_columns)
        ),
    )
    return warehouse
