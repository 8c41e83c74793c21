"""Receipts: the intake service's response to each valid request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

# The fixed error message returned to callers when their record could not be published.
PUBLISH_FAILED_MESSAGE = "failed to publish event"


def build_publish_receipts(
    accepted_requests: DataFrame, messages: DataFrame
) -> DataFrame:
    """Build a receipt for each accepted request from its earliest message in the topic, if any."""
    earliest_messages = (
        messages.filter("request_id is not null")
        .groupBy("request_id")
        .agg(F.min(struct("published_at", "message_id")).alias("first"))
        .select("request_id", "first.*")
    )
    return with_status(accepted_requests.join(earliest_messages, "request_id", "left"))


def with_status(requests: DataFrame) -> DataFrame:
    """Add `status` (`published` if there is a `message_id`, else `error`) and the error `message`."""
    failed = col("message_id").isNull()
    return requests.withColumns(
        {
            "status": when(failed, "error").otherwise("published"),
            "message": when(failed, PUBLISH_FAILED_MESSAGE),
        }
    )


def get_current_receipts(receipts: DataFrame) -> DataFrame:
    """Return the current receipts for each request: a `published` receipt supersedes any `error` receipts."""
    published, errors = (
        receipts.filter(col("status") == status) for status in ("published", "error")
    )
    return published.unionByName(
        errors.join(published.select("request_id"), "request_id", "left_anti")
    )
