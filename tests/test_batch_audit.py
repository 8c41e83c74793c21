"""Test the worker's audit log of runs and batches."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from scanlane.plans.increments import run_increment
from scanlane.plans.worker import run_worker
from scanlane.queries.drills import audit_worker_batches
from scanlane.schemas import DELIVERIES, OUTCOME_NAMES
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.worker import start_replay_worker
from tests import brute_force
from tests.support import make_timestamp, read_rows, collect_sorted_rows, write_table
from tests.test_ledger import make_delivery
from tests.test_streaming import delete_checkpoint_commit


def read_audit_rows(warehouse):
    return collect_sorted_rows(
        warehouse.batch_audit.read(),
        "worker",
        "batch_no",
        "run_no",
        "deliveries",
        "processed",
        "duplicate",
    )


def test_weekly_batches_match_brute_force_counts_and_record_wall_clock_time(
    spark, sample_dir
):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "deliveries")]
    week_by_delivery = {row[:2]: row[2].isocalendar()[:2] for row in rows}
    counts = Counter(
        (week_by_delivery[name, n], outcome)
        for name, n, outcome in brute_force.outcomes(rows, 86_400)
    )
    earliest_start = datetime.now(timezone.utc)
    weeks = sorted(set(week_by_delivery.values()))
    batches = collect_sorted_rows(audit_worker_batches(spark, sample_dir))
    for batch_no, (week, (*actual, started_at, duration_ms)) in enumerate(
        zip(weeks, batches, strict=True), 1
    ):
        expected = [counts[week, outcome] for outcome in OUTCOME_NAMES[:5]]
        assert actual == [batch_no, 1 + (batch_no > 2), sum(expected), *expected]
        assert started_at >= earliest_start and duration_ms > 0
        earliest_start = started_at + timedelta(milliseconds=duration_ms)


def test_retried_batch_has_one_audit_row_matching_written_outcomes(
    spark, tmp_path, output, fail_once
):
    def run_replay_worker(*rows):
        if rows:
            write_table(tmp_path / "landing" / rows[0][0], DELIVERIES, rows)
        start_replay_worker(
            spark, str(tmp_path / "landing"), output, audit_batches=True, drain=True
        ).awaitTermination()

    fail_once("origin=replay")
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_replay_worker(make_delivery("A", 0), make_delivery("A", 1))
    run_replay_worker()
    delete_checkpoint_commit(Warehouse(spark, output), "replay_worker", 0)
    run_replay_worker(make_delivery("B", 2), make_delivery("A", 1))
    assert read_audit_rows(Warehouse(spark, output)) == [
        ("replay", 1, 2, 2, 1, 1),
        ("replay", 2, 3, 1, 1, 0),
    ]


def test_batch_and_scheduled_runs_share_audit_table_and_auditing_adds_one_job(
    spark, tmp_path, output
):
    def run_and_count_jobs(root, **options):
        spark.sparkContext.setJobGroup(root, "counting jobs")
        run_worker(spark, first_path, root, **options)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))

    first_path, second_path = (
        write_table(
            tmp_path / f"{hour}.parquet", DELIVERIES, [make_delivery("A", hour)]
        )
        for hour in (0, 1)
    )
    assert (
        run_and_count_jobs(output, audit_batches=True)
        == run_and_count_jobs(str(tmp_path / "plain")) + 1
    )
    run_worker(spark, first_path, output, audit_batches=True)
    warehouse = run_increment(
        spark, second_path, output, make_timestamp(days=1), audit_batches=True
    )
    assert read_audit_rows(warehouse) == [
        ("batch", 1, 1, 1, 1, 0),
        ("batch", 2, 2, 0, 0, 0),
        ("scheduled", 1, 1, 1, 0, 1),
    ]
