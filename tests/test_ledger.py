"""Tests for the shared ledger: cross-worker deduplication, late deliveries, reruns and maintenance."""

from pathlib import Path

import pytest

from scanlane.plans import store, upkeep, worker
from scanlane.plans.increments import run_increment
from scanlane.queries.streams import consume_shared_ledger
from scanlane.schemas import DELIVERIES, LEDGER, MESSAGES, RECORDS
from scanlane.sources.ledger import Ledger
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.worker import start_replay_worker
from tests import brute_force
from tests.support import (
    ABSENT,
    make_timestamp,
    make_payload,
    read_rows,
    collect_sorted_rows,
    write_table,
)


def make_delivery(event_id, hour, **overrides):
    return (
        f"{event_id}{hour}",
        1,
        make_timestamp(hours=hour),
        make_payload(event_id=event_id, **overrides),
    )


def read_outcomes(warehouse):
    return collect_sorted_rows(
        warehouse.outcomes.read(), "message_id", "attempt", "outcome"
    )


def replay(spark, deliveries, output, **options):
    start_replay_worker(
        spark, deliveries, output, drain=True, **options
    ).awaitTermination()


def increment(spark, deliveries, output, **options):
    file_count = len(list(Path(deliveries).glob("*.parquet")))
    run_increment(
        spark, deliveries, output, make_timestamp(days=40 + file_count), **options
    )


def test_three_consecutive_workers_match_sequential_reference(spark, data_dir):
    rows = [tuple(row.values()) for row in read_rows(data_dir, "deliveries")]
    runs = [
        [row for row in rows if row[2].hour % 3 == run_index] for run_index in range(3)
    ]
    result = consume_shared_ledger(spark, data_dir).toArrow()
    assert collect_sorted_rows(
        result, "message_id", "attempt", "outcome"
    ) == brute_force.simulate_runs(runs, 86_400)
    expected = {(*row[:2], row[2].hour % 3 + 1) for row in rows}
    assert collect_sorted_rows(result, "message_id", "attempt", "run_no") == sorted(
        expected
    )


@pytest.mark.parametrize("job", [worker.run_worker, increment, replay])
def test_month_late_delivery_gets_one_outcome_and_is_deduplicated(
    spark, tmp_path, output, job
):
    initial_rows = [
        make_delivery("A", 0),
        make_delivery("B", 5),
        make_delivery("C", 24),
        make_delivery("Z", 720),
    ]
    late_rows = [
        make_delivery("A", 1),
        make_delivery("B", 4),
        make_delivery("C", 0),
        make_delivery("D", 2),
    ]
    for file_index, rows in enumerate([initial_rows, late_rows + initial_rows[:1]]):
        write_table(tmp_path / "landing" / f"{file_index}.parquet", DELIVERIES, rows)
        job(spark, str(tmp_path / "landing"), output)
    expected = brute_force.simulate_runs([initial_rows, late_rows], 86_400)
    assert read_outcomes(Warehouse(spark, output)) == expected
    assert [
        message_id for message_id, _, outcome in expected if outcome == "duplicate"
    ] == ["A1", "B4"]


def test_incremental_runs_match_full_run_when_interrupted_or_repeated(
    spark, tmp_path, output, fail_once
):
    rows = [make_delivery("E", hour) for hour in range(0, 120, 6)]
    ledger_rows = [
        ("E", make_timestamp(hours=-20), make_timestamp(hours=4)),
        ("E", make_timestamp(hours=70), make_timestamp(hours=94)),
    ]
    deliveries = write_table(tmp_path / "deliveries.parquet", DELIVERIES, rows)
    ledger = write_table(tmp_path / "ledger.parquet", LEDGER, ledger_rows)

    def run_until(hours):
        return run_increment(
            spark,
            deliveries,
            output,
            make_timestamp(hours=hours),
            ledger=ledger,
            store=True,
        )

    run_until(36)
    for table, hours in (("store", 80), ("outcomes", 100)):
        fail_once(table)
        with pytest.raises(OSError, match="disk full"):
            run_until(hours)
    run_until(115)
    warehouse = run_until(36)
    assert read_outcomes(warehouse) == brute_force.outcomes(rows, 86_400, ledger_rows)
    assert collect_sorted_rows(warehouse.store.read(), "message_id") == [
        ("E30",),
        ("E54",),
        ("E6",),
        ("E96",),
    ]
    processed_times = collect_sorted_rows(warehouse.ledger().read(), "processed_at")
    assert processed_times == [
        (make_timestamp(hours=hour),) for hour in (-20, 6, 30, 54, 70, 96)
    ]


def test_incremental_run_reads_only_new_time_range_from_known_files(
    spark, tmp_path, output, monkeypatch
):
    consumed_batches = []
    monkeypatch.setattr(
        worker.Worker,
        "consume",
        lambda _, df: consumed_batches.append(collect_sorted_rows(df, "message_id")),
    )
    write_table(
        tmp_path / "landing" / "0.parquet",
        DELIVERIES,
        [make_delivery("A", hour) for hour in (1, 11, 21)],
    )
    run_increment(spark, str(tmp_path / "landing"), output, make_timestamp(hours=10))
    write_table(
        tmp_path / "landing" / "1.parquet",
        DELIVERIES,
        [make_delivery("B", hour) for hour in (2, 12, 22)],
    )
    for hours in (20, 30):
        run_increment(
            spark, str(tmp_path / "landing"), output, make_timestamp(hours=hours)
        )
    assert consumed_batches == [
        [("A1",)],
        [("A11",), ("B12",), ("B2",)],
        [("A21",), ("B22",)],
    ]


@pytest.mark.parametrize("outcomes", [True, False])
def test_rerun_after_ledger_write_is_idempotent(
    spark, tmp_path, output, monkeypatch, outcomes
):
    rows = [
        make_delivery("A", 0, modality=ABSENT),
        make_delivery("A", 1),
        make_delivery("A", 2),
    ]
    deliveries = write_table(tmp_path / "deliveries.parquet", DELIVERIES, rows)
    original_add = Ledger.add
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Ledger,
            "add",
            lambda *args, **kwargs: original_add(*args, **kwargs) or 1 / 0,
        )
        worker.run_worker(spark, deliveries, output, outcomes=outcomes, audit=True)
    warehouse = worker.run_worker(
        spark, deliveries, output, outcomes=outcomes, audit=True
    )
    assert read_outcomes(warehouse) == brute_force.outcomes(rows, 86_400) * outcomes
    assert (warehouse.audit.read().count(), warehouse.ledger().read().count()) == (3, 1)


def test_all_worker_jobs_deduplicate_against_shared_ledger(spark, tmp_path, output):
    first_warehouse = worker.run_worker(
        spark,
        write_table(tmp_path / "0.parquet", DELIVERIES, [make_delivery("A", 0)]),
        output,
    )
    ledger_options = {"ledger": first_warehouse.path("ledger")}
    valid_deliveries = write_table(
        tmp_path / "1.parquet", DELIVERIES, [make_delivery("A", 1)]
    )
    invalid_deliveries = write_table(
        tmp_path / "2.parquet", DELIVERIES, [make_delivery("A", 2, modality=ABSENT)]
    )
    topic = write_table(
        tmp_path / "3.parquet", MESSAGES, [("A3", None, *make_delivery("A", 3)[2:])]
    )
    records = write_table(tmp_path / "records.parquet", RECORDS, [])
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    worker.score_deliveries(
        spark,
        valid_deliveries,
        other_warehouse.root,
        lambda batch: batch["slice_thickness"],
        **ledger_options,
    )
    worker.drain_topic(spark, topic, other_warehouse.root, **ledger_options)
    worker.triage_rejections(
        spark, invalid_deliveries, other_warehouse.root, **ledger_options
    )
    store.merge_deliveries(
        spark, valid_deliveries, records, other_warehouse.root, **ledger_options
    )
    assert read_outcomes(other_warehouse) == [
        ("A1", 1, "duplicate"),
        ("A3", 1, "duplicate"),
    ]
    assert (
        other_warehouse.retries.read().isEmpty()
        and store.get_merged_store(other_warehouse).read().isEmpty()
    )


@pytest.mark.parametrize("location", ["absent", "empty", "deliveries.parquet"])
def test_ledger_path_without_readable_entries_raises(spark, tmp_path, output, location):
    deliveries = write_table(
        tmp_path / "deliveries.parquet", DELIVERIES, [make_delivery("A", 0)]
    )
    (tmp_path / "empty").mkdir()
    with pytest.raises(ValueError, match="no readable marks"):
        worker.run_worker(spark, deliveries, output, ledger=str(tmp_path / location))


def test_worker_starts_from_restored_ledger_or_snapshot(spark, tmp_path, output):
    stored_rows = [
        (event_id, make_timestamp(hours=hour), "P", "CT", "", 1.0, "D")
        for event_id, hour in (("a", 0), ("b", 24))
    ]
    deliveries = write_table(
        tmp_path / "deliveries.parquet",
        DELIVERIES,
        [make_delivery(event_id, 25) for event_id in "ab"],
    )
    restored = store.restore_ledger(
        spark, write_table(tmp_path / "records.parquet", RECORDS, stored_rows), output
    )
    upkeep.snapshot_ledger(spark, output, make_timestamp(hours=24))
    for table in ("live_marks", "ledger"):
        warehouse = worker.run_worker(
            spark, deliveries, str(tmp_path / table), ledger=restored.path(table)
        )
        assert read_outcomes(warehouse) == [
            ("a25", 1, "processed"),
            ("b25", 1, "duplicate"),
        ]
    assert collect_sorted_rows(restored.ledger().read(), "event_id") == [("a",), ("b",)]
    assert collect_sorted_rows(restored.versioned("live_marks").read(), "event_id") == [
        ("b",)
    ]


def test_superseded_paths_are_listed_for_retention_but_not_deleted(
    spark, tmp_path, output, new_run
):
    deliveries = write_table(
        tmp_path / "deliveries.parquet",
        DELIVERIES,
        [make_delivery("A", 0), make_delivery("A", 60)],
    )
    for hours in (50, 100):
        warehouse = run_increment(
            spark, deliveries, output, make_timestamp(hours=hours)
        )
    assert collect_sorted_rows(
        warehouse.versioned("live_marks").history(), "processed_at"
    ) == [(make_timestamp(),), (make_timestamp(hours=60),)]
    assert upkeep.list_superseded(spark, output) == []
    new_run()
    upkeep.compact_ledger(spark, warehouse.path("ledger"))
    superseded_paths = upkeep.list_superseded(spark, output, keep_snapshots=1)
    assert [Path(path).parent.name for path in superseded_paths] == [
        "consumed_files",
        "live_marks",
        "ledger",
        "ledger",
    ]
    assert all(map(Path.exists, map(Path, superseded_paths)))
    assert collect_sorted_rows(warehouse.ledger().read(), "processed_at") == [
        (make_timestamp(hours=60),)
    ]
