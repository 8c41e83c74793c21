"""Publish a batch of validated requests so that each gets an accurate receipt, even if the topic fails.

The batch is first persisted as a write-ahead *intent*. Then its messages are committed, its receipts are written,
and the intent is removed. A failed write may still have committed, so after a failure the receipts are reconciled
against the topic's contents. A killed run leaves its intent behind, and the next run reconciles it the same way.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scanlane.operators.audit import audit_intake
from scanlane.operators.codec import DEFAULT_SOURCE, encode_messages, message_id_for
from scanlane.operators.receipts import build_publish_receipts, with_status
from scanlane.operators.validation import split_valid
from scanlane.schemas import MESSAGES
from scanlane.session import run_concurrently
from scanlane.sources.folders import Folder
from scanlane.sources.scratch import stage, staging_scope
from scanlane.sources.tables import empty_table
from scanlane.sources.warehouse import Warehouse

# Commits messages to the topic, or raises on failure. Accepts `known_new` like `Topic.append`.
PublishFn = Callable[..., object]

_log = logging.getLogger(__name__)

# Matches Spark's interruption and cancellation errors. These are not topic failures, and the batch must be retried.
_JOB_STOPPED_PATTERN = re.compile(
    r"Interrupted(IO)?Exception|ClosedByInterrupt|SPARK_JOB_CANCELLED|Job \d+ cancelled"
)
_ANSWERED = "_answered"


@dataclass(frozen=True)
class Publisher:
    """Writes `topic`, `receipts` and `quarantine`. Failed publishes go to `audit` even when auditing is disabled."""

    warehouse: Warehouse
    source: str = DEFAULT_SOURCE
    keep_event_id: bool = False
    audit: bool = False
    publish: PublishFn | None = None
    quarantine: bool = True

    @staging_scope()
    def admit(self, validated_df: DataFrame, known_new: bool = False) -> None:
        """Write a batch of validated requests, parsing each body only once for all output tables.

        If publishing fails, the valid requests get `error` receipts and are not retried. Resubmitting them
        publishes those that are still missing and supersedes their receipts.
        """
        if not known_new:
            self.answer_open_intents()
        intent_df = drop_valid_bodies(
            validated_df if self.keep_event_id else validated_df.drop("caller_id")
        )
        intent = self._intents.publish(f"intent-{uuid4().hex}", intent_df)
        valid_df, invalid_df = split_valid(
            self.warehouse.spark.read.schema(intent_df.schema).parquet(intent.path)
        )
        if not known_new:
            valid_df = get_unpublished_requests(valid_df, self.warehouse)
        publish = self.publish or self.warehouse.topic.append
        try:
            publish(
                encode_messages(valid_df, self.source, self.keep_event_id),
                known_new=known_new,
            )
        except Exception as exc:
            self._answer_from_topic(
                intent, valid_df, invalid_df, _handle_publish_failure(exc), known_new
            )
        else:
            receipts_df = build_success_receipts(valid_df, self.source)
            self._write(
                receipts_df,
                invalid_df,
                audit_intake(receipts_df) if self.audit else None,
                known_new,
            )
            intent.remove()

    @staging_scope()
    def answer_open_intents(self) -> None:
        """Write receipts for the batches that an earlier run left unresolved, without publishing anything."""
        for intent in self._stored_intents(answered=False):
            valid_df, invalid_df = split_valid(
                self.warehouse.spark.read.parquet(intent.path)
            )
            self._answer_from_topic(
                intent,
                valid_df,
                invalid_df,
                "intake stopped before the topic took the batch",
            )

    def superseded(self) -> list[Folder]:
        """Return the intents from earlier runs that have since been resolved."""
        return self._stored_intents(answered=True)

    @property
    def _intents(self) -> Folder:
        return Folder(self.warehouse.spark, self.warehouse.path("intents"))

    def _stored_intents(self, answered: bool) -> list[Folder]:
        intents = (self._intents / name for name in self._intents.children())
        return [
            intent for intent in intents if (intent / _ANSWERED).exists() == answered
        ]

    def _answer_from_topic(
        self,
        intent: Folder,
        valid_df: DataFrame,
        invalid_df: DataFrame,
        error: str,
        known_new: bool = False,
    ) -> None:
        """Reconcile receipts against the topic. If it is unreadable, leave the intent open for a later run to fix."""
        messages_df = empty_table(self.warehouse.spark, MESSAGES).drop("data")
        topic_readable = True
        try:
            if (
                topic_df := self.warehouse.topic.around(valid_df, "received_at")
            ) is not None:
                messages_df = stage(topic_df.drop("data"))
        except Exception as exc:
            error, topic_readable = (
                f"{error}; the topic is unreadable too: {_handle_publish_failure(exc)}",
                False,
            )
        if (
            not known_new
            and (published_df := _read_published_receipts(valid_df, self.warehouse))
            is not None
        ):
            messages_df = messages_df.unionByName(
                published_df.selectExpr(
                    "message_id", "request_id", "received_at published_at"
                )
            )
        receipts_df = stage(build_publish_receipts(valid_df, messages_df))
        is_error = col("level") == "ERROR"
        error_columns = {
            "error": when(is_error, error),
            "position": when(is_error, intent.path.rpartition("/")[2]),
        }
        audit_df = audit_intake(receipts_df).withColumns(error_columns)
        self._write(
            receipts_df,
            invalid_df,
            audit_df if self.audit else audit_df.filter(is_error),
            known_new,
        )
        if topic_readable:
            intent.write_note(_ANSWERED, "")
            intent.discard()

    def _write(
        self,
        receipts_df: DataFrame,
        invalid_df: DataFrame,
        audit_df: DataFrame | None,
        known_new: bool,
    ) -> None:
        warehouse = self.warehouse
        writes = [(warehouse.receipts, receipts_df)]
        if self.quarantine:
            writes.append((warehouse.quarantine, invalid_df))
        if audit_df is not None:
            writes.append((warehouse.audit.written_by("intake"), audit_df))
        run_concurrently(
            warehouse.spark,
            *(partial(table.append, df, known_new=known_new) for table, df in writes),
        )


def drop_valid_bodies(validated_df: DataFrame) -> DataFrame:
    """Set `body` to null for valid requests, since only the quarantine needs it."""
    return validated_df.withColumn("body", when(~col("valid"), col("body")))


def build_success_receipts(valid_df: DataFrame, source: str) -> DataFrame:
    """Build `published` receipts. Message ids are derived from request ids, so no join with the topic is needed."""
    message_columns = {
        "message_id": message_id_for(source),
        "published_at": col("received_at"),
    }
    return with_status(valid_df.withColumns(message_columns))


def get_unpublished_requests(requests_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the requests without a `published` receipt. Receipts are used because the topic may have been trimmed."""
    published_df = _read_published_receipts(requests_df, warehouse)
    return (
        requests_df
        if published_df is None
        else requests_df.join(published_df, "request_id", "left_anti")
    )


def _read_published_receipts(
    requests_df: DataFrame, warehouse: Warehouse
) -> DataFrame | None:
    receipts_df = warehouse.receipts.around(requests_df)
    return None if receipts_df is None else receipts_df.filter("status = 'published'")


def _handle_publish_failure(exc: Exception) -> str:
    """Log a topic failure and return its summary. Re-raise if the job was interrupted or cancelled."""
    if _JOB_STOPPED_PATTERN.search(message := str(exc)):
        raise exc
    error = f"{type(exc).__name__}: {' '.join(message.splitlines()[:2])}"
    _log.error("the topic failed: %s", error)
    return error
