"""TTL-based deduplication: a successful delivery (a *winner*) marks its id as processed until the TTL expires.

Duplicates do not extend a mark, so each winner depends on the previous one. Deliveries at hours
0, 20, 30, 50 and 55 give winners at 0, 30 and 55, which no window or session can express. Non-hot
ids are shuffled once. Most do not recur after their first mark expires, so a window function resolves
them; only the rest are sorted and scanned.

A hot id may account for a third of the traffic, so its scan is parallelised without changing the result:

1. Each TTL-long period is split into *cells*. The cells at the same offset in every period form a
   *band*, so a mark always expires in the band in which it was set.
2. A winner is therefore either the first eligible delivery of its cell, or the first one after the
   expiry of a winner in the same band. Each band is independently pruned to these candidates
   (*contenders*). In the n-th period there are at most n per cell, regardless of the cell's row count.
3. The periods are grouped into *blocks*, with about as many blocks as periods per block. A block's first
   winner is one of its earliest contenders, and each block independently maps each of those to the last
   winner it would lead to. One short scan over these few mappings (*routes*) selects each block's
   actual last winner.
4. Each block is scanned starting from the previous block's last winner. This finds the one or two
   marks that overlap each cell.
5. The deliveries are joined to those marks by id and cell, which distributes the id across its cells.

Bands help most when there are few periods, and blocks when there are many.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sqrt,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from scanlane.functions.times import SECOND_US, floor_div, get_time_range
from scanlane.operators import expiry_scans
from scanlane.operators.ledger import flag_seen_keyed
from scanlane.operators.records import drop_exact_duplicates
from scanlane.operators.skew import (
    HotKeys,
    get_fan_out,
    estimate_hot_keys,
    with_running_aggregates,
)
from scanlane.schemas import TTL_SECONDS
from scanlane.sources.scratch import stage

# Pickle the scan functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(expiry_scans)

_TIMELINE_KEYS = ("event_id", "ttl_seconds")
_BLOCK_KEYS = (*_TIMELINE_KEYS, "block")
_DELIVERY_ORDER = ("at", "message_id", "attempt")

# Sort order for deliveries with the same delivery time.
LIVE_DELIVERY_ORDER = ("published_at", "message_id", "position")

# Approximate maximum number of result rows (one per delivery and TTL) that a task has to sort.
_VERDICTS_PER_TASK = 500_000


def dedup_ttl(
    deliveries: DataFrame,
    ttl_seconds: int | Sequence[int] = TTL_SECONDS,
    ledger: DataFrame | None = None,
    holder_columns: Sequence[str] = (),
) -> DataFrame:
    """Return distinct deliveries with a `duplicate` flag, evaluated in (delivered_at, message_id, attempt) order.

    Args:
        deliveries: Rows with those three columns, `event_id` and `eligible`. Only an eligible
            delivery sets a mark; one without an id is never a duplicate. The input is read more
            than once, so stage it first if it is expensive to compute.
        ttl_seconds: How long a mark lasts. If a sequence is given, the deliveries are evaluated once
            per TTL, and a `ttl_seconds` column distinguishes the results.
        ledger: Existing marks, which also make a delivery a duplicate.
        holder_columns: Columns to copy, as `holder_<name>`, from the delivery whose mark covers
            this one (its holder). A winner is its own holder, and ledger marks have no holder.
    """
    has_multiple_ttls = not isinstance(ttl_seconds, int)
    ttls = sorted(set(ttl_seconds)) if has_multiple_ttls else [ttl_seconds]
    if ttls[0] <= 0:
        raise ValueError("ttl_seconds must be positive")

    keyed = deliveries.filter("event_id is not null")
    keyed_and_marks = (
        keyed if ledger is None else keyed.unionByName(ledger, allowMissingColumns=True)
    )
    hot = estimate_hot_keys(keyed_and_marks, ["event_id"])
    is_hot = hot.contain("event_id")

    # The ledger window, exact-duplicate removal and the scan all share one shuffle by id.
    repartition = partial(
        _repartition_by_event_id,
        verdicts=keyed_and_marks.filter(~is_hot).count() * len(ttls),
    )
    flagged = _resolve_duplicates(
        drop_exact_duplicates(
            _with_seen_flag(keyed, ledger, ~is_hot, HotKeys(), repartition)
        ),
        ttls,
        holder_columns,
    )
    if hot:
        # A hot id's rows may be mostly exact duplicates, so drop those first on this path.
        marks = None if ledger is None else ledger.distinct()
        hot_deliveries = stage(
            _with_seen_flag(drop_exact_duplicates(keyed), marks, is_hot, hot)
        )
        flagged = flagged.unionByName(
            _resolve_duplicates_by_block(
                _expand_by_ttl(_with_event_time(hot_deliveries), ttls), holder_columns
            )
        )

    unkeyed = drop_exact_duplicates(deliveries.filter("event_id is null"))
    return (
        flagged.withColumn("duplicate", col("duplicate") | col("seen"))
        .drop("seen", "at", "until")
        .unionByName(
            unkeyed.select("*", _explode_ttls(ttls), lit(False).alias("duplicate")),
            allowMissingColumns=True,
        )
        .drop(*([] if has_multiple_ttls else ["ttl_seconds"]))
    )


def _repartition_by_event_id(rows: DataFrame, verdicts: int) -> DataFrame:
    """Repartition by id into partitions of bounded size, given the expected result row count (`verdicts`).

    Spark would size partitions by shuffle bytes, but these rows compress well and are later exploded by TTL.
    """
    if verdicts <= _VERDICTS_PER_TASK:
        return rows.repartition("event_id")
    num_partitions = max(
        -(-verdicts // _VERDICTS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, "event_id")


def _with_seen_flag(
    keyed: DataFrame,
    ledger: DataFrame | None,
    id_filter: Column,
    hot: HotKeys,
    repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return the deliveries matching `id_filter`, with `seen` set to whether a ledger mark covers them."""
    if ledger is None:
        return repartition(keyed.filter(id_filter)).withColumn("seen", lit(False))
    return flag_seen_keyed(
        keyed.filter(id_filter), ledger.filter(id_filter), hot, repartition
    ).drop("expires_at")


def _explode_ttls(ttls: Sequence[int]) -> Column:
    return (explode(lit(ttls)) if len(ttls) > 1 else lit(ttls[0])).alias("ttl_seconds")


def _with_event_time(rows: DataFrame) -> DataFrame:
    """Add `at`, the delivery time in epoch microseconds, and make deliveries covered by the ledger ineligible."""
    return rows.withColumns(
        {"at": unix_micros("delivered_at"), "eligible": col("eligible") & ~col("seen")}
    )


def _expiry_time(event_time: Column) -> Column:
    return event_time + col("ttl_seconds").cast("bigint") * SECOND_US


def _expand_by_ttl(rows: DataFrame, ttls: Sequence[int]) -> DataFrame:
    """Repeat each row once per TTL and add `until`, the expiry time that the scans read."""
    return rows.select("*", _explode_ttls(ttls)).withColumn(
        "until", _expiry_time(col("at"))
    )


def _candidate_mark(copied: Sequence[str]) -> Column:
    """Return the mark a delivery would set, as a struct that sorts in delivery order; null if it is ineligible."""
    return when(
        col("eligible"), struct(struct(*_DELIVERY_ORDER).alias("turn"), *copied)
    )


def _verdict_columns(holder: Column, copied: Sequence[str]) -> list[Column]:
    """Return the `duplicate` and `holder_<name>` columns, given the mark that covers a delivery (null if none)."""
    duplicate = coalesce(holder["turn"] != struct(*_DELIVERY_ORDER), lit(False)).alias(
        "duplicate"
    )
    return [duplicate, *(holder[name].alias(f"holder_{name}") for name in copied)]


def _resolve_duplicates(
    rows: DataFrame, ttls: Sequence[int], copied: Sequence[str]
) -> DataFrame:
    """Add `duplicate` and the holder's `copied` columns for each TTL.

    An id's first winner is the same for every TTL, so it is computed once. Only ids that recur after
    their first mark expires go through the Python scan.
    """
    id_window = Window.partitionBy("event_id")
    first_mark = col("first_claim")
    window_columns = {
        "first_claim": F.min(_candidate_mark(copied)).over(id_window),
        "last_at": F.max("at").over(id_window),
    }
    expanded = _expand_by_ttl(_with_event_time(rows).withColumns(window_columns), ttls)
    base_columns = [name for name in expanded.columns if name not in window_columns]
    recurs_after_expiry = coalesce(
        col("last_at") >= _expiry_time(first_mark["turn"]["at"]), lit(False)
    )
    holder = when(first_mark["turn"] <= struct(*_DELIVERY_ORDER), first_mark)
    within_ttl = expanded.filter(~recurs_after_expiry).select(
        *base_columns, *_verdict_columns(holder, copied)
    )
    return within_ttl.unionByName(
        _scan(
            expanded.filter(recurs_after_expiry).select(*base_columns),
            _TIMELINE_KEYS,
            _DELIVERY_ORDER,
            copied,
        )
    )


def _scan(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    copied: Sequence[str],
) -> DataFrame:
    """Add `duplicate` and the holder's `copied` columns to rows already partitioned by `group`."""
    added_fields = [StructField("duplicate", BooleanType())]
    added_fields += [
        StructField(f"holder_{name}", rows.schema[name].dataType) for name in copied
    ]
    scan = partial(expiry_scans.mark_duplicates, group=group, copied=copied)
    return rows.sortWithinPartitions(*group, *order_by).mapInArrow(
        scan, StructType([*rows.schema, *added_fields])
    )


def _resolve_duplicates_by_block(rows: DataFrame, copied: Sequence[str]) -> DataFrame:
    """Compute the same result as `_resolve_duplicates` for hot ids, using the five steps in the module docstring."""
    event_time = col("at")
    ttl = col("until") - col("at")
    order_key = struct(*_DELIVERY_ORDER)
    cell_width = greatest(floor_div(ttl, get_fan_out(rows)), lit(SECOND_US))
    cell = event_time - pmod(event_time, ttl) % cell_width
    min_time, max_time = get_time_range(rows, "delivered_at") or (0, 0)
    block_index = floor_div(
        event_time, ttl * ceil(sqrt((max_time - min_time + 1) / ttl))
    )

    # Among deliveries with the same timestamp, only the first eligible one can win.
    first_per_timestamp = (
        rows.groupBy(*_TIMELINE_KEYS, "at", "until")
        .agg(F.min(_candidate_mark(["until", *copied])).alias("claim"))
        .withColumns({"cell": cell, "band": pmod(cell, ttl), "block": block_index})
        .withColumn("eligible", isnotnull("claim"))
    )
    band_keys = [*_TIMELINE_KEYS, "band"]
    contenders = stage(
        first_per_timestamp.repartition(*band_keys)
        .sortWithinPartitions(*band_keys, "at")
        .mapInArrow(
            partial(expiry_scans.keep_contenders, group=band_keys),
            first_per_timestamp.schema,
        )
    )
    previous_winners = _get_last_winner_per_block(contenders).withColumns(
        {"block": col("block") + 1, "cell": lit(None)}
    )
    marks = (
        _scan(
            contenders.unionByName(previous_winners).repartition(*_BLOCK_KEYS),
            _BLOCK_KEYS,
            ["at"],
            ["claim"],
        )
        .filter("holder_claim is not null and cell is not null")
        .select(
            *(col(key).alias(f"_{key}") for key in (*_TIMELINE_KEYS, "cell")),
            "holder_claim",
        )
        .distinct()
    )

    holder = col("holder_claim")
    join_conditions = [col(key) == col(f"_{key}") for key in _TIMELINE_KEYS]
    join_conditions += [
        cell == col("_cell"),
        holder["turn"] <= order_key,
        event_time < holder["until"],
    ]
    # Staging gives the marks a known size, so Spark broadcasts them unless they are too large.
    return rows.join(stage(marks), join_conditions, "left").select(
        *rows.columns, *_verdict_columns(holder, copied)
    )


def _get_last_winner_per_block(contenders: DataFrame) -> DataFrame:
    """Return the contenders that are the last winner of their block."""
    eligible_contenders = contenders.filter("eligible").select(
        *_BLOCK_KEYS, "eligible", "at", "until"
    )
    routes = (
        eligible_contenders.repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "at")
        .mapInArrow(
            partial(expiry_scans.trace_routes, group=_BLOCK_KEYS),
            eligible_contenders.schema,
        )
    )
    selected_routes = _scan(
        routes.repartition(*_TIMELINE_KEYS), _TIMELINE_KEYS, ["at"], ()
    ).filter("not duplicate")
    return contenders.join(
        selected_routes.select(*_TIMELINE_KEYS, "until"),
        [*_TIMELINE_KEYS, "until"],
        "left_semi",
    )


def dedup_at(
    deliveries: DataFrame,
    hot: HotKeys,
    held: DataFrame | None = None,
    all_hot: bool = False,
) -> DataFrame:
    """Add `duplicate` to keyed deliveries that share one delivery time, such as a live micro-batch.

    No mark can expire within the batch, so a delivery is a duplicate if its id is in `held` (the ids with a
    live mark) or an eligible delivery precedes it in publish order. Deliveries of hot ids are not shuffled;
    instead, the first eligible sort key of each hot id is broadcast. Set `all_hot` if every id is hot.
    """
    if held is not None:
        marks = held.selectExpr("event_id", "true as eligible")
        deliveries = deliveries.unionByName(marks, allowMissingColumns=True)
    is_hot = hot.contain("event_id")
    any_eligible = (F.max, col("eligible"))
    parts = []
    if not all_hot:
        non_hot_deliveries = deliveries.filter(~is_hot)
        parts.append(
            with_running_aggregates(
                non_hot_deliveries,
                ["event_id"],
                LIVE_DELIVERY_ORDER,
                inclusive=False,
                hot=HotKeys(),
                duplicate=any_eligible,
            )
        )
    if hot:
        # A mark's sort key is all nulls, so it sorts before every delivery.
        hot_deliveries = deliveries.filter(is_hot)
        parts.append(
            flag_preceded_by_claim(
                hot_deliveries, hot_deliveries.filter("eligible"), "duplicate"
            )
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .filter("position is not null")
        .fillna({"duplicate": False})
    )


def flag_preceded_by_claim(
    hot_deliveries: DataFrame, claims: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` to live deliveries of hot ids: true if a row of `claims` with the same id sorts earlier."""
    order_key = struct(*LIVE_DELIVERY_ORDER)
    first_claims = claims.groupBy("event_id").agg(F.min(order_key).alias("first_turn"))
    joined = hot_deliveries.join(broadcast(first_claims), "event_id", "left")
    return joined.withColumn(output_column, order_key > col("first_turn")).drop(
        "first_turn"
    )
