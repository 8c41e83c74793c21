"""Sequential scans for TTL-based deduplication, used with `mapInArrow`. See `dedup` for the algorithm.

Each scan streams through a partition sorted by group and time, and keeps state for at most one
TTL of it. The scans read three columns: `eligible`, whether the row could set a mark; `at`,
its event time; and `until`, when that mark would expire.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa

RecordBatches = Iterator[pa.RecordBatch]


def mark_duplicates(
    batches: RecordBatches, group: Sequence[str], copied: Sequence[str]
) -> RecordBatches:
    """Append `duplicate` and, as `holder_<name>`, the `copied` columns of the winner whose mark covers the row."""
    expires_at, last_holder_values = 0, {}
    for batch, rows in _rows(batches, group):
        # Holder indices are 1-based within a batch; 0 refers to the last winner of the previous batches.
        duplicate_flags = []
        holder_indices = []
        holder_idx = 0
        for row_idx, (eligible, at, until, is_new_group) in enumerate(rows, start=1):
            is_duplicate = at < expires_at and not is_new_group
            if not is_duplicate:
                holder_idx, expires_at = (row_idx, until) if eligible else (None, at)
            duplicate_flags.append(is_duplicate)
            holder_indices.append(holder_idx)
        result = batch.append_column("duplicate", pa.array(duplicate_flags))
        for name in copied:
            values = pa.concat_arrays(
                [last_holder_values.get(name, batch[name][:1]), batch[name]]
            )
            holder_values = values.take(pa.array(holder_indices, pa.int64()))
            result, last_holder_values[name] = (
                result.append_column(f"holder_{name}", holder_values),
                holder_values[-1:],
            )
        yield result


def try_in_order(
    frames: Iterator[pd.DataFrame], apply: Callable, reads: list[str], adds: list[str]
) -> Iterator[pd.DataFrame]:
    """Apply a step to each id's eligible rows in order, skipping rows within the TTL of an earlier success.

    Yields a `covered` flag for every row, plus the step's output columns (`adds`) where it ran. Each call to
    `apply` receives the next pending row of every id. This scan is used in a pandas UDF.
    """
    marked_id, expires_at = None, 0
    for frame in filter(len, frames):
        ids = frame["event_id"].to_numpy()
        at = frame["at"].tolist()
        until = frame["until"].tolist()
        group_bounds = [
            0,
            *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(),
            len(frame),
        ]
        if ids[0] == marked_id:
            group_bounds[0] = bisect_left(at, expires_at, 0, group_bounds[1])
        records, eligible = frame[reads], frame["eligible"].tolist()
        pending_ranges, covered, results = (
            list(zip(group_bounds, group_bounds[1:])),
            [True] * len(frame),
            [],
        )
        while pending_ranges := [
            (row_idx, end) for row_idx, end in pending_ranges if row_idx < end
        ]:
            succeeded = set()
            if eligible_indices := [
                row_idx for row_idx, _ in pending_ranges if eligible[row_idx]
            ]:
                results.append(_apply_to_rows(records, eligible_indices, apply))
                succeeded = set(
                    compress(eligible_indices, results[-1]["step_error"].isna())
                )
            for range_idx, (row_idx, end) in enumerate(pending_ranges):
                covered[row_idx] = False
                pending_ranges[range_idx] = (
                    bisect_left(at, until[row_idx], row_idx, end)
                    if row_idx in succeeded
                    else row_idx + 1
                ), end
                if row_idx in succeeded and end == len(frame):
                    marked_id = ids[row_idx]
                    expires_at = until[row_idx]
        yield _pad_with_nulls(results, len(frame), adds).assign(covered=covered)


def try_eligible(
    frame: pd.DataFrame, apply: Callable, reads: list[str], adds: list[str]
) -> pd.DataFrame:
    """Apply a step to the eligible rows and return its output columns (`adds`), with nulls for the other rows."""
    eligible_indices = np.flatnonzero(frame["eligible"]).tolist()
    return _pad_with_nulls(
        (
            [_apply_to_rows(frame[reads], eligible_indices, apply)]
            if eligible_indices
            else []
        ),
        len(frame),
        adds,
    )


def _apply_to_rows(
    records: pd.DataFrame, row_indices: list[int], apply: Callable
) -> pd.DataFrame:
    return apply(records.iloc[row_indices].reset_index(drop=True)).set_axis(row_indices)


def _pad_with_nulls(
    results: list[pd.DataFrame], n_rows: int, adds: list[str]
) -> pd.DataFrame:
    """Reindex the results to `n_rows` rows, filling with nulls without coercing integers to floats or None to NaN."""
    combined = pd.concat(results)[adds] if results else pd.DataFrame(columns=adds)
    padded = combined.astype(
        dict.fromkeys(combined.select_dtypes("integer"), object)
    ).reindex(range(n_rows))
    object_columns = padded.select_dtypes(object)
    return padded.assign(**object_columns.where(object_columns.notna(), None))


def keep_contenders(batches: RecordBatches, group: Sequence[str]) -> RecordBatches:
    """Filter each band of an id to the first row of each `cell` and the rows that could be winners."""
    expiries: deque[int] = deque()
    needs_contender = True
    for batch, rows in _rows(batches, group, [*group, "cell"]):
        keep_mask = []
        for eligible, at, until, is_new_group, is_new_cell in rows:
            if is_new_group:
                expiries.clear()
            needs_contender = needs_contender or is_new_cell
            while expiries and expiries[0] <= at:
                expiries.popleft()
                needs_contender = True
            is_contender = needs_contender and eligible
            if is_contender:
                needs_contender = False
                expiries.append(until)
            keep_mask.append(is_contender or is_new_cell)
        yield batch.filter(pa.array(keep_mask))


def trace_routes(batches: RecordBatches, group: Sequence[str]) -> RecordBatches:
    """Yield each possible first winner of a block, with `until` set to the expiry of the resulting last winner.

    Any earlier mark has expired one TTL after the block's first row, so only rows up to that point can
    be the first winner. Converging routes are merged. Of consecutive routes with the same end, only the
    last is kept: a scan that would have selected one of the others selects that one instead.
    """
    routes: deque[tuple[int, list[int]]] = deque()
    first_row, start_cutoff = None, 0
    for batch, rows in _rows(batches, group):
        for row_idx, (_, at, until, is_new_group) in enumerate(rows):
            if is_new_group:
                if routes:
                    yield _build_route_rows(first_row, routes)
                routes = deque()
                first_row = batch.slice(row_idx, 1)
                start_cutoff = until
            starts = [at] if start_cutoff is not None else []
            if starts and at >= start_cutoff:
                start_cutoff = None
            while routes and routes[0][0] <= at:
                shorter, starts = sorted((starts, routes.popleft()[1]), key=len)
                starts += shorter
            if starts:
                routes.append((until, starts))
    if routes:
        yield _build_route_rows(first_row, routes)


def _build_route_rows(
    first_row: pa.RecordBatch, routes: Sequence[tuple[int, list[int]]]
) -> pa.RecordBatch:
    """Return copies of a block's first row, with `at` and `until` set to each route's start and end."""
    starts, ends = np.array(
        sorted((start, end) for end, starts in routes for start in starts)
    ).T
    keep_mask = np.append(ends[:-1] != ends[1:], True)
    copies = first_row.take(np.zeros(keep_mask.sum(), int))
    columns = {
        **dict(zip(copies.column_names, copies.columns)),
        "at": starts[keep_mask],
        "until": ends[keep_mask],
    }
    return pa.RecordBatch.from_pydict(columns, copies.schema)


def _rows(
    batches: RecordBatches, *groupings: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    """Yield each non-empty batch with its rows as (eligible, at, until) plus one new-group flag per grouping."""
    previous_values = {}
    for batch in filter(len, batches):
        changed = {}
        for name in set().union(*groupings):
            values = batch[name].to_numpy(zero_copy_only=False)
            changed[name] = np.append(
                values[0] != previous_values.get(name), values[1:] != values[:-1]
            )
            previous_values[name] = values[-1]
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("eligible", "at", "until")
        ]
        columns += [
            np.any([changed[name] for name in names], axis=0) for names in groupings
        ]
        yield batch, zip(*(column.tolist() for column in columns))
