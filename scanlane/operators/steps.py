"""Run a user-defined processing step strictly after deduplication, so that it never receives a duplicate.

Whether a delivery is a duplicate depends on the step's results for earlier deliveries with the same id. Each
id's deliveries are therefore attempted in order: after a failure the next one is tried, and a success skips
all those covered by its dedup mark. Different ids run in parallel. There are three kinds of step:

- A `RecordStep` is a Python function, so one task can scan an id's deliveries sequentially. This takes a
  single pass regardless of the number of failures. Hot ids are processed in batches of 1,000 deliveries,
  and the remaining deliveries that a success covers never reach that task.
- Any other DataFrame function takes as many passes as the maximum number of attempts for any id.
- A step that returns no `step_error` cannot fail, so it runs once on all non-duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    pandas_udf,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from scanlane.functions.times import SECOND_US
from scanlane.operators import expiry_scans
from scanlane.operators.dedup import LIVE_DELIVERY_ORDER, flag_preceded_by_claim
from scanlane.operators.ledger import delivery_key
from scanlane.operators.skew import HotKeys, estimate_hot_keys, salted_join
from scanlane.schemas import RECORD_FIELDS
from scanlane.sources.scratch import stage, stage_with_metrics

# Pickle the scan module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(expiry_scans)

# A user-defined processing step. It takes decoded deliveries and returns each one with `step_error`,
# which is null unless the step failed for that row, and an optional `score`.
Step = Callable[[DataFrame], DataFrame]

# Adds a `duplicate` flag to deliveries that have ids. Only `eligible` deliveries set a dedup mark.
Dedup = Callable[[DataFrame], DataFrame]

# Up to this rank, Spark applies the window group limit before the shuffle.
_HOT_TRIES = 1000
_ORDER_COLUMNS = ("at", "published_at", "message_id", "position", "attempt")


@dataclass(frozen=True)
class RecordStep:
    """A row-wise Python step. `apply` maps a pandas DataFrame of the `reads` columns to one with the `adds` schema."""

    apply: Callable[[pd.DataFrame], pd.DataFrame]
    reads: Sequence[str] = RECORD_FIELDS
    adds: str = "step_error string"

    @cached_property
    def schema(self) -> StructType:
        """The output schema, parsed from `adds`."""
        return StructType.fromDDL(self.adds)

    def __call__(self, due: DataFrame) -> DataFrame:
        return _with_result_columns(
            due,
            pandas_udf(self.apply, self.schema)(struct(*self.reads)),
            self.schema.names,
        )


def make_rule_step(
    fails: Callable[[pd.DataFrame], pd.Series], error: str
) -> RecordStep:
    """Create a step that rejects a delivery with `error` when `fails` is true for its record fields and `attempt`."""

    def apply(due: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"step_error": [error if failed else None for failed in fails(due)]}
        )

    return RecordStep(apply, (*RECORD_FIELDS, "attempt"))


def run_step(
    prepared: DataFrame,
    dedup: Dedup,
    step: Step,
    ttl_seconds: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run the step on eligible, non-duplicate deliveries and return their key, `event_id` and the step's output.

    The results are staged, so reading them does not rerun the step. For a live micro-batch, the caller supplies
    the `hot` ids and a `dedup_at` column. A `RecordStep` then returns every delivery with all of its columns and
    a `duplicate` flag, which avoids rereading the deliveries, joining the results and deduplicating again.
    """
    key_cols = delivery_key(prepared)
    eligible = prepared.where("eligible")
    if isinstance(step, RecordStep) and "position" in key_cols and hot is not None:
        return _run_step_live(
            prepared, dedup, _ensure_error_column(step), ttl_seconds, hot
        )
    if isinstance(step, RecordStep):
        eligible = _select_step_inputs(eligible, step)
    keyed = eligible.where("event_id is not null")
    unkeyed = eligible.where("event_id is null")
    results = _apply_step(
        step,
        _with_ttl_bounds(
            unkeyed if "position" in key_cols else unkeyed.dropDuplicates(key_cols),
            ttl_seconds,
        ),
    )
    if "step_error" not in results.columns:
        deduplicated = _with_ttl_bounds(
            stage(dedup(keyed).where("not duplicate").drop("duplicate")), ttl_seconds
        )
        results = stage(
            results.unionByName(
                _apply_step(step, deduplicated), allowMissingColumns=True
            )
        )
        results = results.withColumn("step_error", lit(None).cast("string"))
    else:
        waiting = _with_ttl_bounds(
            _dedup_against_ledger(keyed, dedup)
            .where("not duplicate")
            .drop("duplicate"),
            ttl_seconds,
        )
        hot = estimate_hot_keys(keyed, ["event_id"]) if hot is None else hot
        if isinstance(step, RecordStep):
            is_hot = hot.contain("event_id")
            results = stage(
                results.unionByName(
                    _attempt_uncovered(step, waiting.where(~is_hot)),
                    allowMissingColumns=True,
                )
            )
            pass_results = (
                _run_in_passes(
                    waiting.where(is_hot),
                    partial(_attempt_uncovered, step),
                    _HOT_TRIES,
                    hot,
                )
                if hot
                else []
            )
        else:
            results = stage(results)
            pass_results = _run_in_passes(waiting, partial(_apply_step, step), 1, hot)
        results = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            pass_results,
            results,
        )
    return results.drop("at", "until", "published_at")


def _run_step_live(
    prepared: DataFrame, dedup: Dedup, step: RecordStep, ttl_seconds: int, hot: HotKeys
) -> DataFrame:
    """Run the step on a live micro-batch.

    No mark expires within a micro-batch, so the duplicates are the deliveries covered by the ledger or a success.
    """
    keyed = prepared.where("event_id is not null")
    is_hot = hot.contain("event_id")
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    due_condition = "eligible and not duplicate"

    def finalize_duplicate_flag(df: DataFrame) -> DataFrame:
        return df.withColumn("duplicate", expr("duplicate or covered is true")).drop(
            "covered", "at", "until"
        )

    non_hot_df = _with_ttl_bounds(
        _dedup_against_ledger(keyed.where(~is_hot), partial(dedup, hot=HotKeys())),
        ttl_seconds,
    )
    unkeyed = _skip_ineligible(step)(prepared.where("event_id is null"))
    results = union(
        finalize_duplicate_flag(
            _scan_in_order(step, non_hot_df, LIVE_DELIVERY_ORDER, expr(due_condition))
        ),
        unkeyed,
    )
    if not hot:
        return stage(results)
    hot_df = _dedup_against_ledger(keyed.where(is_hot), partial(dedup, all_hot=True))
    hot_df, metrics = stage_with_metrics(hot_df, f"count_if({due_condition}) as due")
    # From a hot id's first success until that mark expires, the ledger alone is enough to deduplicate it.
    if not metrics["due"]:
        # Stage as one table so that write tasks are balanced by size. Two tables would be divided by split count.
        return stage(union(results, hot_df))
    waiting = _with_ttl_bounds(
        _select_step_inputs(hot_df.where(due_condition), step), ttl_seconds
    )
    key_cols = ["position", "attempt"]
    attempted = reduce(
        DataFrame.unionByName,
        _run_in_passes(waiting, partial(_attempt_uncovered, step), _HOT_TRIES, hot),
    )
    added_cols = [name for name in step.schema.names if name not in prepared.columns]
    hot_df = hot_df.join(
        attempted.select(*key_cols, *added_cols).hint("merge"), key_cols, "left"
    )
    return stage(
        union(
            results,
            finalize_duplicate_flag(
                flag_preceded_by_claim(
                    hot_df, attempted.where("step_error is null"), "covered"
                )
            ),
        )
    )


def _ensure_error_column(step: RecordStep) -> RecordStep:
    """Return a step that always outputs `step_error`, adding a null column if the original cannot fail."""
    if "step_error" in step.schema.names:
        return step
    apply = step.apply
    output_ddl = f"{step.schema.toDDL()}, step_error string"
    return RecordStep(
        lambda pdf: apply(pdf).assign(step_error=None), step.reads, output_ddl
    )


def _skip_ineligible(step: RecordStep) -> RecordStep:
    """Wrap the step so that it accepts any deliveries but runs only on the eligible ones."""
    apply = partial(
        expiry_scans.try_eligible,
        apply=step.apply,
        reads=list(step.reads),
        adds=step.schema.names,
    )
    return RecordStep(
        lambda pdf: apply(pdf),
        list(dict.fromkeys([*step.reads, "eligible"])),
        step.adds,
    )


def _dedup_against_ledger(keyed: DataFrame, dedup: Dedup) -> DataFrame:
    """Flag duplicates against the ledger only, by temporarily making every row ineligible to set a mark."""
    flagged = dedup(
        keyed.withColumnRenamed("eligible", "fit").withColumn("eligible", lit(False))
    )
    return flagged.drop("eligible").withColumnRenamed("fit", "eligible")


def _select_step_inputs(df: DataFrame, step: RecordStep) -> DataFrame:
    timestamp_cols = [
        name for name in ("delivered_at", "published_at") if name in df.columns
    ]
    return df.select(
        *dict.fromkeys(
            [*delivery_key(df), *timestamp_cols, "event_id", "eligible", *step.reads]
        )
    )


def _with_result_columns(
    df: DataFrame, result: Column, names: Sequence[str]
) -> DataFrame:
    added_cols = (
        col("result")[name].alias(name) for name in names if name not in df.columns
    )
    return df.withColumn("result", result).select(*df.columns, *added_cols)


def _with_ttl_bounds(df: DataFrame, ttl_seconds: int) -> DataFrame:
    delivered_us = unix_micros("delivered_at")
    return df.withColumns(
        {"at": delivered_us, "until": delivered_us + ttl_seconds * SECOND_US}
    )


def _get_order_columns(df: DataFrame) -> list[str]:
    return [name for name in _ORDER_COLUMNS if name in df.columns]


def _apply_step(step: Step, due: DataFrame) -> DataFrame:
    output = step(due)
    return output.select(
        "event_id",
        *_get_order_columns(due),
        "until",
        *(name for name in output.columns if name not in due.columns),
    )


def _scan_in_order(
    step: RecordStep, df: DataFrame, order_by: Sequence[str], due: Column
) -> DataFrame:
    """Attempt each id's `due` deliveries in order within one task, flagging those `covered` by an earlier success.

    Only the columns that the scan and the step read are serialized to Python.
    """
    scan = partial(
        expiry_scans.try_in_order,
        apply=step.apply,
        reads=list(step.reads),
        adds=step.schema.names,
    )

    def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return scan(batches)

    schema = StructType([*step.schema]).add("covered", "boolean")
    input_cols = [
        name
        for name in dict.fromkeys(["event_id", "at", "until", *step.reads])
        if name != "eligible"
    ]
    # The UDF is nondeterministic because each row's result depends on the preceding rows.
    result = pandas_udf(scan_batches, schema).asNondeterministic()(
        struct(due.alias("eligible"), *input_cols)
    )
    return _with_result_columns(
        df.repartition("event_id").sortWithinPartitions("event_id", *order_by),
        result,
        schema.names,
    )


def _attempt_uncovered(step: RecordStep, waiting: DataFrame) -> DataFrame:
    """Return the step's results for the waiting deliveries that are not covered by an earlier success."""
    keep_cols = ["event_id", *_get_order_columns(waiting), "until"]
    input_df = waiting.select(*dict.fromkeys([*keep_cols, *step.reads]))
    attempted = _scan_in_order(
        step, input_df, _get_order_columns(input_df), lit(True)
    ).where("not covered")
    return attempted.select(*dict.fromkeys([*keep_cols, *step.schema.names]))


def _run_in_passes(
    waiting: DataFrame, attempt: Step, batch_size: int, hot: HotKeys
) -> list[DataFrame]:
    """Run `attempt` on each id's next `batch_size` deliveries until none remain, and return the staged results."""
    sort_key = struct(*_get_order_columns(waiting))
    rank = row_number().over(
        Window.partitionBy("event_id").orderBy(*_get_order_columns(waiting))
    )
    next_allowed_at = when(isnull("step_error"), col("until")).otherwise(col("at"))
    remaining = waiting = stage(waiting)
    pass_results = []
    for pass_number in count(1):
        # If the remaining rows were just staged, checking for emptiness is cheaper than running an empty pass.
        if remaining is waiting and remaining.isEmpty():
            break
        attempted = stage(
            attempt(
                remaining.withColumn("rank", rank)
                .where(col("rank") <= batch_size)
                .drop("rank")
            )
        )
        if remaining is not waiting and attempted.isEmpty():
            break
        progress = attempted.groupBy("event_id").agg(
            F.max(sort_key).alias("last_turn"), F.max(next_allowed_at).alias("free_at")
        )
        remaining = salted_join(waiting, progress, ["event_id"], hot)
        remaining = remaining.where(
            (sort_key > col("last_turn")) & (col("at") >= col("free_at"))
        ).select(*waiting.columns)
        pass_results.append(attempted)
        # Most ids finish early, so the remaining rows and the results are restaged only after passes 1, 2, 4, 8, etc.
        if pass_number.bit_count() == 1:
            remaining = waiting = stage(remaining)
            pass_results = (
                [stage(reduce(DataFrame.unionByName, pass_results))]
                if pass_number > 1
                else pass_results
            )
    return pass_results
