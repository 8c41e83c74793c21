"""Tests that rejected messages are retried with exponential backoff until acknowledged."""

import time
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from scanlane.functions.times import HOUR_US, SECOND_US, timestamp_literal
from scanlane.operators.retries import Backoff
from scanlane.operators.steps import make_rule_step
from scanlane.queries.drills import consume_until_acknowledged
from scanlane.schemas import MESSAGES, WAITING_RETRIES
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.retries import RetryQueue
from scanlane.streaming.worker import start_live_worker
from tests import brute_force
from tests.support import (
    make_timestamp,
    create_df,
    make_payload,
    read_rows,
    collect_sorted_rows,
    write_table,
)


@pytest.mark.parametrize(
    ("backoff", "seconds"),
    [
        (Backoff(), [10, 20, 2560, 3600, 3600]),
        (Backoff(0), [0] * 5),
        (Backoff(5, 1, 5), [5] * 5),
    ],
)
def test_backoff_grows_and_is_capped_for_any_attempt_count(spark, backoff, seconds):
    delays = [
        backoff.wait_us(lit(attempt)) / SECOND_US
        for attempt in (1, 2, 9, 10, 2**31 - 1)
    ]
    assert list(spark.range(1).select(*delays).first()) == seconds


def test_message_is_retried_twenty_times_without_touching_other_partitions(
    spark, output
):
    def make_queue():
        return RetryQueue(Warehouse(spark, output), Backoff(3600, 2, float("inf")))

    def mark_failed(df):
        return df.withColumns(
            {"outcome": lit("step_failed"), "delivered_at": timestamp_literal(0)}
        )

    initial_rows = [
        ("soon", None, make_timestamp(), b"\xff", "0", 1),
        ("late", None, make_timestamp(), b"", "1", 25),
    ]
    for _ in range(2):
        make_queue().settle(
            mark_failed(create_df(spark, WAITING_RETRIES, initial_rows)), 0, 0
        )
    assert make_queue().due(1, HOUR_US - 1).isEmpty()
    [untouched_file] = Path(output).glob(
        f"waiting_retries/due_hour={2**24}/*/*.parquet"
    )
    for attempt in range(2, 21):
        batch_args = attempt - 1, (2 ** (attempt - 1) - 1) * HOUR_US
        due_df = make_queue().due(*batch_args)
        assert (
            len(due_df.inputFiles()) == 1
            and str(untouched_file) not in due_df.inputFiles()[0]
        )
        make_queue().settle(mark_failed(due_df), *batch_args)
    assert collect_sorted_rows(
        make_queue().due(20, 2**20 * HOUR_US), "message_id", "attempt", "data"
    ) == [("soon", 21, b"\xff")]
    make_queue().settle(None, 20, 2**20 * HOUR_US)
    assert make_queue().due(21, 0).isEmpty() and collect_sorted_rows(
        make_queue().read(), "message_id", "attempt"
    ) == [("late", 26)]
    assert list(Path(output).glob("waiting_retries/due_hour=*/**/*.parquet")) == [
        untouched_file
    ]
    assert len(make_queue().folder.children()) == 1


def test_retry_survives_crash_and_fires_on_wall_clock_while_topic_is_idle(
    spark, tmp_path, monkeypatch
):
    write_table(
        tmp_path / "topic" / "0.parquet",
        MESSAGES,
        [("M", None, make_timestamp(), make_payload(event_id="A"))],
    )
    warehouse = Warehouse(spark, str(tmp_path / "output"))
    options = {
        "step": make_rule_step(lambda batch: batch["attempt"] < 3, "not yet"),
        "first_wait_seconds": 3,
    }
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(RetryQueue, "settle", lambda *_: 1 / 0)
        start_live_worker(
            spark, str(tmp_path / "topic"), warehouse.root, **options
        ).awaitTermination()
    query = start_live_worker(spark, str(tmp_path / "topic"), warehouse.root, **options)
    try:
        deadline = time.monotonic() + 120
        while (
            sum(progress.numInputRows > 0 for progress in query.recentProgress) < 3
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    _, outcomes, delivery_times = zip(
        *collect_sorted_rows(
            warehouse.outcomes.read(), "attempt", "outcome", "delivered_at"
        )
    )
    assert outcomes == ("step_failed", "step_failed", "processed")
    assert delivery_times[1] - delivery_times[0] >= timedelta(
        seconds=3
    ) and delivery_times[2] - delivery_times[1] >= timedelta(seconds=6)
    assert (
        RetryQueue(warehouse).read().isEmpty() and not warehouse.dead_letters.exists()
    )


def test_unlimited_retries_match_sequential_reference(spark, awkward_dir, tmp_path):
    # Remap the edge-case messages onto an eight-day range, which is long enough for the step to recover.
    rows, messages_by_day = [], defaultdict(set)
    for message_id, request_id, published_at, data in (
        row.values() for row in read_rows(awkward_dir, "messages")
    ):
        remapped_at = make_timestamp() + (published_at - make_timestamp()) % timedelta(
            days=8
        )
        rows.append((message_id, request_id, remapped_at, data))
        messages_by_day[remapped_at.date()].add((remapped_at, message_id, data))
    write_table(tmp_path / "messages.parquet", MESSAGES, rows)
    expected = brute_force.simulate_attempts_with_backoff(
        [messages_by_day[day] for day in sorted(messages_by_day)],
        lambda record, attempt: record["modality"] != "MRI" or attempt > 6,
    )
    assert (
        collect_sorted_rows(consume_until_acknowledged(spark, str(tmp_path)))
        == expected
    )
    assert {(7, "processed"), (7, "undecodable")} <= {row[1:3] for row in expected}
