"""Classify deliveries as the worker does: decode each one, assign its event id, and acknowledge or reject it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    first,
    left,
    lit,
    md5,
    when,
    xxhash64,
)

from scanlane.operators.codec import decode_messages
from scanlane.operators.dedup import dedup_ttl
from scanlane.operators.ledger import delivery_key, get_blocking_marks
from scanlane.operators.steps import Dedup, Step, run_step
from scanlane.schemas import RECORD_FIELDS, TTL_SECONDS
from scanlane.sources.scratch import stage

ACKNOWLEDGED_OUTCOMES = ("processed", "duplicate")
REJECTED_OUTCOMES = ("missing_field", "bad_id", "undecodable")

_CLASSIFICATION_COLUMNS = (
    "message_id",
    "attempt",
    "delivered_at",
    "id_kind",
    "event_id",
    "complete",
    "eligible",
)

_DEDUP_COLUMNS = (
    "message_id",
    "attempt",
    "delivered_at",
    "published_at",
    "event_id",
    "eligible",
)

_PASSED_CONDITION = "eligible and step_error is null"


def to_first_deliveries(messages: DataFrame) -> DataFrame:
    """Convert each message to a delivery with `attempt` 1, delivered at its publish time."""
    return messages.withColumnRenamed("published_at", "delivered_at").withColumn(
        "attempt", lit(1)
    )


def prepare_deliveries(deliveries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode deliveries and select the columns needed for classification, plus those in `keep`.

    A delivery is `eligible` if it would be processed unless it is a duplicate. Only ineligible deliveries
    can be rejected, so if only their payloads are needed, keep `unfit_data` instead of `data`.
    """
    eligible = col("complete") & (col("id_kind") != "bad")
    flagged = decode_messages(deliveries).withColumns(
        {"eligible": eligible, "unfit_data": when(~eligible, col("data"))}
    )
    return flagged.select(*dict.fromkeys([*_CLASSIFICATION_COLUMNS, *keep]))


def assign_event_id(deliveries: DataFrame) -> DataFrame:
    """Generate an `event_id` for each delivery without a sender-provided one, and flag it as `id_generated`.

    The id is derived from the delivery key, so it is stable across task retries and reruns, while a
    redelivery gets a different one. A hash suffix prevents accidental collisions with sender-provided ids.
    """
    key_str = concat_ws(":", *delivery_key(deliveries))
    is_generated = col("id_kind") == "generated"
    generated_id = concat_ws(
        ":", lit("generated"), key_str, left(md5(key_str), lit(16))
    )
    event_id = when(is_generated, generated_id).otherwise(col("event_id"))
    return deliveries.withColumns({"event_id": event_id, "id_generated": is_generated})


def sender_event_id() -> Column:
    """Return the sender-provided `event_id`, or null where the worker generated one."""
    return when(~col("id_generated").eqNullSafe(True), col("event_id")).alias(
        "event_id"
    )


def assign_outcomes(deliveries: DataFrame) -> DataFrame:
    """Replace the classification flags with `outcome` and `ack`.

    The id is checked before the fields, so an incomplete duplicate is acknowledged.
    """
    outcome = (
        when(col("id_kind") == "undecodable", "undecodable")
        .when(col("id_kind") == "bad", "bad_id")
        .when(col("duplicate"), "duplicate")
        .when(~col("complete"), "missing_field")
        .when(~col("eligible"), "step_failed")
        .otherwise("processed")
    )
    classified = deliveries.withColumn("outcome", outcome).drop(
        "id_kind", "complete", "eligible", "duplicate"
    )
    return classified.withColumn("ack", col("outcome").isin(*ACKNOWLEDGED_OUTCOMES))


def classify_deliveries(
    deliveries: DataFrame,
    ttl_seconds: int = TTL_SECONDS,
    ledger: DataFrame | None = None,
    keep: Sequence[str] = (),
    step: Step | None = None,
) -> DataFrame:
    """Return one row per distinct delivery with its `event_id`, `id_generated`, `outcome` and `ack`.

    Payloads are parsed once, and only the input or record columns named in `keep` are passed through.
    See `steps` for when `step` runs, and `get_blocking_marks` for how the marks in `ledger` are applied.
    """
    prepared = stage(
        prepare_deliveries(deliveries, [*keep, *(RECORD_FIELDS if step else ())])
    )
    dedup = partial(
        dedup_ttl, ttl_seconds=ttl_seconds, ledger=get_blocking_marks(prepared, ledger)
    )
    return classify_prepared(
        prepared, dedup, run_step(prepared, dedup, step, ttl_seconds) if step else None
    )


def classify_prepared(
    prepared: DataFrame, dedup: Dedup, step_results: DataFrame | None = None
) -> DataFrame:
    """Classify staged deliveries, using the `step_results` of their processing step if there is one.

    A delivery on which the step failed is rejected as `step_failed` and sets no mark. If recorded deliveries
    have more columns than classification needs, `dedup` receives only their ids and timestamps, and its output
    is also staged. The result is therefore cheap to re-read, and each consumer reads only the columns it needs.
    """
    if step_results is None and set(prepared.columns) == set(_CLASSIFICATION_COLUMNS):
        return assign_outcomes(assign_event_id(dedup(prepared)))
    key_columns = delivery_key(prepared)
    passed = expr(_PASSED_CONDITION)
    if "position" in key_columns:
        flagged = _classify_live(prepared, dedup, step_results).withColumn(
            "given_id", col("event_id")
        )
        return assign_outcomes(assign_event_id(flagged))
    keyed = prepared.filter("event_id is not null").select(
        *(c for c in _DEDUP_COLUMNS if c in prepared.columns)
    )
    if step_results is None:
        flagged = _join_verdicts(
            prepared, dedup(keyed).filter("duplicate").select(*key_columns, "duplicate")
        )
    else:
        step_columns = [
            name
            for name in step_results.columns
            if name not in (*key_columns, "event_id")
        ]
        keyed_verdicts = dedup(
            keyed.join(step_results.drop("event_id"), key_columns, "left").withColumn(
                "eligible", passed
            )
        )
        verdicts = keyed_verdicts.unionByName(
            step_results.filter("event_id is null"), allowMissingColumns=True
        )
        flagged = _join_verdicts(
            prepared, verdicts.select(*key_columns, "duplicate", *step_columns)
        ).withColumn("eligible", passed)
    return assign_outcomes(assign_event_id(flagged))


def _classify_live(
    prepared: DataFrame, dedup: Dedup, step_results: DataFrame | None
) -> DataFrame:
    """Add `duplicate` and the step's columns to live deliveries, which contain no exact duplicates.

    A micro-batch's dedup results compress so well that Spark would broadcast them, via the driver, for each
    output table. Keyed deliveries are therefore flagged as full rows and staged, so consumers only scan and
    never join. If the step results are already full rows with `duplicate`, deduplication is skipped.
    """
    union = partial(DataFrame.unionByName, allowMissingColumns=True)

    def flag_duplicates(df: DataFrame) -> DataFrame:
        return union(
            stage(dedup(df.filter("event_id is not null"))),
            df.filter("event_id is null"),
        )

    if step_results is None:
        return flag_duplicates(prepared)
    if set(prepared.columns) <= set(step_results.columns):
        with_eligibility = step_results.withColumn("eligible", expr(_PASSED_CONDITION))
        return (
            with_eligibility
            if "duplicate" in with_eligibility.columns
            else flag_duplicates(with_eligibility)
        )
    key_columns = delivery_key(prepared)
    step_columns = [
        name for name in step_results.columns if name not in prepared.columns
    ]

    def join_step_results(
        df: DataFrame, results: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return df.join(
            results.select(*join_keys, *step_columns).hint("merge"), join_keys, "left"
        ).withColumn("eligible", expr(_PASSED_CONDITION))

    flagged = dedup(
        join_step_results(
            prepared.filter("event_id is not null"),
            step_results,
            [*key_columns, "event_id"],
        )
    )
    unkeyed = join_step_results(
        prepared.filter("event_id is null"),
        step_results.filter("event_id is null"),
        key_columns,
    )
    return stage(union(flagged, unkeyed))


def _join_verdicts(staged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per delivery key, left-joined to its dedup and step results (`verdicts`).

    Repeated rows are detected from the key columns alone, and the staged lookup records which one to keep. Payloads
    thus go through one join and no aggregation, and are shuffled only if the lookup is too large to broadcast.
    """
    key_columns = delivery_key(staged)
    with_row_id = staged.withColumn(
        "place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    verdict_aggs = (
        first(name, ignorenulls=True).alias(name)
        for name in verdicts.columns
        if name not in key_columns
    )
    lookup = (
        with_row_id.select(*key_columns, "place")
        .unionByName(verdicts, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("entries"),
            expr("if(count(place) > 1, min(place), null) as kept"),
            *verdict_aggs,
        )
        .filter("entries > 1")
    )
    joined = with_row_id.join(stage(lookup.drop("entries")), key_columns, "left")
    return joined.filter("kept is null or kept = place").drop("place", "kept")
