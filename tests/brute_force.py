"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import timedelta

from scanlane.schemas import MODALITIES, RECORD_FIELDS


def parse_json_object(text: str | bytes | None) -> dict | None:
    try:
        value = json.loads(text.decode() if isinstance(text, bytes) else text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_number(value: object) -> float | None:
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"
    is_numeric = type(value) in (int, float, str) and re.fullmatch(
        pattern, str(value), re.I | re.ASCII
    )
    return float(str(value)) if is_numeric else None


def get_request_errors(text: str | None) -> list[tuple[str, str]]:
    record = parse_json_object(text)
    if record is None:
        return [("body", "malformed")]
    field_errors = ((field, _get_field_error(field, record)) for field in RECORD_FIELDS)
    return [(field, code) for field, code in field_errors if code]


def _get_field_error(field: str, record: dict) -> str | None:
    if field not in record:
        return "missing"
    value = record[field]
    if field == "modality":
        return None if value in MODALITIES else "not_allowed"
    if field != "slice_thickness":
        return None if isinstance(value, str) else "wrong_type"
    number = float(value) if isinstance(value, bool) else parse_number(value)
    return "wrong_type" if number is None else "not_positive" if number <= 0 else None


def extract_sender_id(data: bytes) -> str | None:
    value = (parse_json_object(data) or {}).get("event_id")
    return str(value) if value and type(value) in (str, int, float) else None


def outcomes(
    deliveries: Iterable[tuple], ttl_seconds: int, ledger: Iterable[tuple] = ()
) -> list[tuple]:
    """Return (message_id, attempt, outcome) for each distinct (message_id, attempt, delivered_at, data)."""
    dedup_windows = defaultdict(list)
    for event_id, start, end in ledger:
        dedup_windows[event_id].append((start, end))
    results = []
    for message_id, attempt, now, data in sorted(
        set(deliveries), key=lambda d: (d[2], d[0], d[1])
    ):
        event_id = extract_sender_id(data)
        outcome = _get_outcome(
            data, any(start <= now < end for start, end in dedup_windows[event_id])
        )
        if outcome == "processed" and event_id:
            dedup_windows[event_id].append((now, now + timedelta(seconds=ttl_seconds)))
        results.append((message_id, attempt, outcome))
    return sorted(results)


def simulate_runs(
    runs: Iterable[Iterable[tuple]],
    ttl_seconds: int,
    step_succeeds: Callable[[dict], bool] = bool,
) -> list[tuple]:
    """Return (message_id, attempt, outcome) for runs that share a ledger and a processing step.

    A delivery is a duplicate if its ID was processed less than the TTL before or after it.
    """
    processed_times = defaultdict(list)
    results = []
    ttl = timedelta(seconds=ttl_seconds)
    for run in runs:
        for message_id, attempt, now, data in sorted(
            set(run), key=lambda d: (d[2], d[0], d[1])
        ):
            event_id = extract_sender_id(data)
            outcome = _get_outcome(
                data,
                any(abs(now - ts) < ttl for ts in processed_times[event_id]),
                step_succeeds,
            )
            if outcome == "processed" and event_id:
                processed_times[event_id].append(now)
            results.append((message_id, attempt, outcome))
    return sorted(results)


def simulate_live_attempts(
    batches: list[list[tuple]], max_attempts: int, step_succeeds: Callable
) -> list[tuple]:
    """Return (message_id, attempt, outcome) for batches of (published_at, message_id, data).

    Rejected messages are retried in the next batch, up to `max_attempts` attempts.
    """
    processed_ids, results, retry_queue, batches = set(), [], [], list(batches)
    while batches or retry_queue:
        deliveries = retry_queue + [
            (*message, 1) for message in (batches.pop(0) if batches else [])
        ]
        retry_queue = []
        for published_at, message_id, data, attempt in sorted(deliveries):
            outcome = _get_outcome(
                data,
                extract_sender_id(data) in processed_ids,
                lambda record: step_succeeds(record, attempt),
            )
            if outcome == "processed":
                processed_ids.add(extract_sender_id(data))
            elif outcome != "duplicate" and attempt < max_attempts:
                retry_queue.append((published_at, message_id, data, attempt + 1))
            results.append((message_id, attempt, outcome))
    return sorted(results)


def simulate_attempts_with_backoff(
    batches: Iterable[Iterable[tuple]], step_succeeds: Callable
) -> list[tuple]:
    """Return (message_id, attempts, last outcome, next due time) for each message.

    The retry delay starts at one hour and doubles on each attempt. Ledger entries have a one-day TTL.
    """
    expiry_by_id, retry_queue, latest_results = {}, [], {}
    for batch in batches:
        now = max(batch)[0]
        deliveries = [(*message, 1) for message in batch] + [
            retry for due_at, retry in retry_queue if due_at <= now
        ]
        retry_queue = [(due_at, retry) for due_at, retry in retry_queue if due_at > now]
        for published_at, message_id, data, attempt in sorted(deliveries):
            already_processed, due_at = (
                expiry_by_id.get(extract_sender_id(data), now) > now,
                None,
            )
            outcome = _get_outcome(
                data, already_processed, lambda record: step_succeeds(record, attempt)
            )
            if outcome == "processed":
                expiry_by_id[extract_sender_id(data)] = now + timedelta(days=1)
            elif outcome != "duplicate":
                due_at = now + timedelta(hours=2 ** (attempt - 1))
                retry_queue.append(
                    (due_at, (published_at, message_id, data, attempt + 1))
                )
            latest_results[message_id] = message_id, attempt, outcome, due_at
    return sorted(latest_results.values())


def _get_outcome(
    data: bytes, already_processed: bool, step_succeeds: Callable[[dict], bool] = bool
) -> str:
    record = parse_json_object(data)
    event_id = extract_sender_id(data)
    if record is None:
        return "undecodable"
    if record.get("event_id") and event_id is None:
        return "bad_id"
    if event_id and already_processed:
        return "duplicate"
    if not {"patient_id", "modality"} <= record.keys():
        return "missing_field"
    return "processed" if step_succeeds(record) else "step_failed"


def groups(edges: Iterable[tuple[str, Hashable]]) -> list[tuple[str, str, int]]:
    """Find the connected components of (member, link) edges and return (member, min member, member count) rows."""
    neighbours = defaultdict(set)
    for member, link in edges:
        neighbours["member", member].add(("link", link))
        neighbours["link", link].add(("member", member))
    result, visited = [], set()
    for start in neighbours:
        frontier, members = {start} - visited, []
        while frontier:
            visited |= frontier
            members += [name for node_type, name in frontier if node_type == "member"]
            frontier = {
                neighbour
                for node in frontier
                for neighbour in neighbours[node]
                if neighbour not in visited
            }
        component_id = min(members, default=None)
        result += [(member, component_id, len(members)) for member in members]
    return sorted(result)
