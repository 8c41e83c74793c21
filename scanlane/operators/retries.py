"""Retry and dead-letter handling for rejected deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    when,
)

from scanlane.functions.times import SECOND_US, add_seconds
from scanlane.operators.dedup import dedup_ttl
from scanlane.operators.ledger import get_blocking_marks
from scanlane.operators.outcomes import (
    to_first_deliveries,
    classify_prepared,
    prepare_deliveries,
)
from scanlane.schemas import TTL_SECONDS

MAX_ATTEMPTS = 5
RETRY_DELAY_SECONDS = 600


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff that starts at `first_seconds`, grows by `factor` and is capped at `longest_seconds`."""

    first_seconds: float = 10.0
    factor: float = 2.0
    longest_seconds: float = 3600.0

    def __post_init__(self) -> None:
        if not (0 <= self.first_seconds <= self.longest_seconds and self.factor >= 1):
            raise ValueError(
                "waits must not be negative or shrink, and the first must not exceed the longest"
            )

    def wait_us(self, attempt: Column) -> Column:
        """Return the delay in microseconds between a failed attempt and its retry."""
        delay_seconds = (
            self.first_seconds * F.pow(lit(self.factor), attempt - 1)
            if self.first_seconds
            else lit(0)
        )
        return F.round(
            least(delay_seconds, lit(self.longest_seconds)).cast("double") * SECOND_US
        ).cast("bigint")


def get_unacknowledged_messages(outcomes: DataFrame) -> DataFrame:
    """Return one row per message that was never acknowledged, in the dead-letter schema.

    `reason` and `data` come from the last attempt. The payloads of acknowledged deliveries
    are dropped before the shuffle.
    """
    pruned = outcomes.withColumn("data", when(~col("ack"), col("data")))
    messages = pruned.groupBy("message_id").agg(
        F.max("ack").alias("settled"),
        F.max("attempt").alias("last_attempt"),
        max_by("outcome", "attempt").alias("reason"),
        count("*").alias("failures"),
        F.min("delivered_at").alias("first_failed_at"),
        F.max("delivered_at").alias("last_failed_at"),
        F.sum(octet_length("data")).alias("wasted_bytes"),
        max_by("data", "attempt").alias("data"),
    )
    return messages.filter("not settled").drop("settled")


def pending_retries(failing: DataFrame, as_of: Column) -> DataFrame:
    """Build the next delivery attempt for each message from `get_unacknowledged_messages`."""
    next_attempt = (col("last_attempt") + 1).alias("attempt")
    return failing.select(
        "message_id", next_attempt, as_of.alias("delivered_at"), "data"
    )


def build_candidate_attempts(
    messages: DataFrame,
    max_attempts: int,
    delay_seconds: int,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Generate decoded candidate deliveries: one per eligible message and `max_attempts` per ineligible message."""
    if max_attempts < 1 or delay_seconds < 0:
        raise ValueError("max_attempts must be at least 1 and delay_seconds at least 0")
    attempts = sequence(lit(1), when(col("eligible"), 1).otherwise(max_attempts))
    offset_seconds = (col("attempt") - 1).cast("bigint") * delay_seconds
    return (
        prepare_deliveries(to_first_deliveries(messages), keep_cols)
        .withColumn("attempt", explode(attempts))
        .withColumn("delivered_at", add_seconds("delivered_at", offset_seconds))
        .withColumn("may_fail", ~col("eligible"))
    )


def classify_attempts(
    candidates: DataFrame, ttl_seconds: int, ledger: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Classify the staged output of `build_candidate_attempts`, assuming rejected messages are redelivered.

    Returns the outcomes of eligible messages, which are acknowledged immediately, and those of ineligible ones.
    No loop is needed: ineligible messages never set a dedup mark, so their attempts affect no other rows. All
    candidates are classified in one pass, and attempts that follow an acknowledgement are then dropped.
    """
    dedup = partial(
        dedup_ttl,
        ttl_seconds=ttl_seconds,
        ledger=get_blocking_marks(candidates, ledger),
    )
    classified = classify_prepared(candidates, dedup)
    window = Window.partitionBy("message_id").orderBy("attempt")
    already_acked = F.max("ack").over(window.rowsBetween(Window.unboundedPreceding, -1))
    retried = (
        classified.filter("may_fail")
        .withColumn("settled", already_acked)
        .filter("settled is not true")
    )
    return classified.filter("not may_fail"), retried.drop("settled")
