"""The deduplication ledger. Each row (a *mark*) records the interval in which an event id counts as processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from scanlane.functions.times import max_subquery, micros_between, add_seconds
from scanlane.operators.skew import HotKeys, with_running_aggregates
from scanlane.schemas import TTL_SECONDS
from scanlane.sources.scratch import stage, stage_with_metrics

# Larger batches use a sort-merge join with the marks, since a broadcast would collect all their ids on the driver.
_MAX_BROADCAST_IDS = 10_000


def flag_seen(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `seen`, whether a mark for `event_id` is live at `delivered_at`, and that mark's `expires_at`.

    If marks overlap, the one with the latest expiry is used.
    """
    unkeyed = deliveries.filter("event_id is null").withColumn("seen", lit(False))
    flagged = flag_seen_keyed(
        deliveries.filter("event_id is not null"), ledger.distinct()
    )
    return flagged.unionByName(unkeyed, allowMissingColumns=True)


def flag_seen_keyed(
    keyed: DataFrame,
    ledger: DataFrame,
    hot: HotKeys | None = None,
    repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add the same columns as `flag_seen` to deliveries that all have a non-null id.

    A join would pair every delivery of an id with each of its marks. Instead the two are unioned and
    ordered by time: a delivery is covered if the running maximum expiry is after its delivery time.
    `repartition` may shuffle the union by id to control the number of partitions.
    """
    marks = ledger.selectExpr("event_id", "processed_at as delivered_at", "expires_at")
    with_max_expiry = with_running_aggregates(
        repartition(keyed.unionByName(marks, allowMissingColumns=True)),
        ["event_id"],
        ["delivered_at", asc_nulls_first("message_id"), "attempt"],
        hot=hot,
        expires_at=(F.max, col("expires_at")),
    )
    live_expiry = when(col("expires_at") > col("delivered_at"), col("expires_at"))
    return with_max_expiry.filter("message_id is not null").withColumns(
        {"expires_at": live_expiry, "seen": live_expiry.isNotNull()}
    )


def delivery_key(deliveries: DataFrame) -> list[str]:
    """Return the key columns of a delivery. Only deliveries from a live topic have a `position`."""
    return [
        name
        for name in ("message_id", "attempt", "position")
        if name in deliveries.columns
    ]


def build_new_marks(outcomes: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Build a mark for each processed delivery. Generated ids never recur, so they are skipped."""
    if "given_id" in outcomes.columns:
        # Live deliveries without an id are staged in separate files, so this filter lets the scan skip them.
        outcomes = outcomes.filter("given_id is not null")
    return outcomes.filter("outcome = 'processed' and not id_generated").select(
        "event_id",
        col("delivered_at").alias("processed_at"),
        add_seconds("delivered_at", ttl_seconds).alias("expires_at"),
        _holder_column(outcomes),
    )


def get_blocking_marks(
    deliveries: DataFrame,
    marks: DataFrame | None,
    known_new: bool = False,
    n_keyed: int = 0,
) -> DataFrame | None:
    """Return the intervals in which these deliveries' ids are blocked, as marks without a `holder` column.

    A mark with a `holder` (the delivery that set it) is also extended backwards by its TTL, so that a late
    delivery cannot succeed just before it. A mark is ignored if its holder is among the deliveries, since
    that delivery is being reprocessed; `known_new` skips this check. The ledger can be far larger than the
    batch, so it is first filtered to the batch's ids, which does not shuffle a bucketed ledger. `n_keyed`
    is the number of deliveries with an id, if known.
    """
    if marks is None or "holder" not in marks.columns:
        return marks
    keyed = deliveries.filter("event_id is not null")
    ids = keyed.select("event_id").distinct()
    holders = keyed.select("event_id", _holder_column(keyed))
    if n_keyed > _MAX_BROADCAST_IDS:
        ids = ids.hint("merge")
        holders = holders.hint("merge")
    matching_marks = marks.join(ids, "event_id", "left_semi")
    if not known_new:
        matching_marks = matching_marks.join(
            holders, ["event_id", "holder"], "left_anti"
        )
    return stage(_to_blocked_periods(matching_marks))


def clear_errors_for_mark_holders(results: DataFrame, marks: DataFrame) -> DataFrame:
    """Clear `step_error` for deliveries that hold a mark, since an interrupted run already processed them.

    If such a delivery were rejected now, its own mark would make the retry a duplicate and the record would be lost.
    Any `duplicate` column in the results depends on those errors, so it is dropped if an error is cleared.
    """
    with_holder = results.select("*", _holder_column(results))
    failed = with_holder.filter("step_error is not null and event_id is not null")
    if failed.isEmpty():
        return results
    failed_holders = (
        marks.join(failed, ["event_id", "holder"], "left_semi")
        .selectExpr("holder", "true as held")
        .distinct()
    )
    failed_holders, metrics = stage_with_metrics(failed_holders, "count(*) as n")
    if not metrics["n"]:
        return results
    error = when(isnull("held"), col("step_error"))
    cleared = with_holder.join(failed_holders, "holder", "left").withColumn(
        "step_error", error
    )
    return cleared.select(*results.columns).drop("duplicate")


def find_conflicting_ids(
    new_marks: DataFrame, concurrent_marks: DataFrame
) -> DataFrame:
    """Return the ids in `new_marks` that `concurrent_marks` might have blocked, had they been visible."""
    time_ranges = new_marks.groupBy("event_id").agg(
        F.min("processed_at").alias("first"), F.max("processed_at").alias("last")
    )
    blocking = (
        _to_blocked_periods(concurrent_marks)
        .join(time_ranges, "event_id")
        .filter("processed_at <= last and first < expires_at")
    )
    return blocking.select("event_id").distinct()


def _to_blocked_periods(marks: DataFrame) -> DataFrame:
    lookback_us = when(col("holder").isNull(), 0).otherwise(
        micros_between("processed_at", "expires_at") - 1
    )
    start = timestamp_micros(unix_micros("processed_at") - lookback_us)
    return marks.select("event_id", start.alias("processed_at"), "expires_at")


def _holder_column(deliveries: DataFrame) -> Column:
    return concat_ws(":", *delivery_key(deliveries)).alias("holder")


def live_marks(marks: DataFrame, as_of: Column) -> DataFrame:
    """Return one mark per id that expires after `as_of`, preferring the latest expiry, then the latest `processed_at`."""
    return (
        marks.filter(col("expires_at") > as_of)
        .groupBy("event_id")
        .agg(F.max(struct("expires_at", "processed_at")).alias("mark"))
        .select("event_id", "mark.processed_at", "mark.expires_at")
    )


def marks_from_store(records: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Rebuild the marks that were live when the store's latest record was processed."""
    cutoff = add_seconds(max_subquery(records, "processed_at"), -ttl_seconds)
    return (
        records.filter(col("processed_at") > cutoff)
        .groupBy("event_id")
        .agg(F.max("processed_at").alias("processed_at"))
        .withColumn("expires_at", add_seconds("processed_at", ttl_seconds))
    )


def get_live_ids(ledger: DataFrame, at: Column) -> DataFrame:
    """Return the distinct ids that have a live mark at the given time."""
    is_live = (col("processed_at") <= at) & (col("expires_at") > at)
    return ledger.filter(is_live).select("event_id").distinct()
