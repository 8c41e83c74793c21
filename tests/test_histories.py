"""Tests that evicted marks from any source still deduplicate late deliveries, and that missing history is detected."""

from pathlib import Path

import pytest

from scanlane.plans import store, upkeep, worker
from scanlane.schemas import DELIVERIES, LEDGER, MESSAGES, RECORDS
from scanlane.sources.histories import MissingHistoryError
from scanlane.sources.ledger import BUCKET_SETTING, Ledger
from scanlane.sources.warehouse import Warehouse
from tests.support import make_timestamp, make_payload, collect_sorted_rows, write_table
from tests.test_ledger import make_delivery, read_outcomes


@pytest.fixture
def ids(spark, tmp_path):
    return upkeep.create_ledger(spark, str(tmp_path / "ids")).folder.path


@pytest.fixture
def processed(spark, tmp_path):
    """Provide a function that runs a batch worker into a named output and returns the processed message IDs."""

    def run_batch_worker(output_name, ledger, *rows, **options):
        deliveries_path = write_table(
            tmp_path / "inputs" / f"{output_name}.parquet", DELIVERIES, rows
        )
        warehouse = worker.run_worker(
            spark,
            deliveries_path,
            str(tmp_path / output_name),
            ledger=ledger,
            **options,
        )
        return [
            message_id
            for message_id, _, outcome in read_outcomes(warehouse)
            if outcome == "processed"
        ]

    return run_batch_worker


def make_record(event_id, hour):
    return (event_id, make_timestamp(hours=hour), "P1", "CT", "2024-01-01", 1.0, "D1")


def get_event_ids_after_compaction(spark, ledger):
    upkeep.compact_ledger(spark, ledger)
    return [
        event_id
        for event_id, in collect_sorted_rows(
            Ledger.open(spark, ledger).read(), "event_id"
        )
    ]


def test_imported_marks_deduplicate_after_eviction_and_are_required_only_in_their_time_range(
    spark, tmp_path, processed
):
    marks = [
        (event_id, make_timestamp(hours=10), make_timestamp(hours=50))
        for event_id in "ABC"
    ]
    marks_path = write_table(tmp_path / "given.parquet", LEDGER, marks)
    ledger_path = str(tmp_path / "first" / "ledger")
    processed("first", marks_path, make_delivery("Z", 200))
    assert get_event_ids_after_compaction(spark, ledger_path) == ["Z"]
    assert processed(
        "late",
        ledger_path,
        make_delivery("A", 9),
        make_delivery("B", 49),
        make_delivery("C", 50),
    ) == ["A9", "C50"]

    Path(marks_path).rename(tmp_path / "elsewhere.parquet")
    assert processed("later", ledger_path, make_delivery("B", 80)) == ["B80"]
    with pytest.raises(MissingHistoryError, match="given.parquet"):
        processed("earlier", ledger_path, make_delivery("B", 20))
    assert [
        Path(path).name for path in upkeep.forget_lost_history(spark, ledger_path)
    ] == ["given.parquet"]
    assert not any(
        "kind=given_marks" in line for line in upkeep.list_histories(spark, ledger_path)
    )


def test_restored_ledger_checks_late_deliveries_against_full_store(
    spark, tmp_path, output, processed
):
    rows = [
        make_record("A", 30),
        make_record("A", 30),
        make_record("B", 30),
        make_record("C", 176),
        make_record("Z", 200),
    ]
    ledger = store.restore_ledger(
        spark, write_table(tmp_path / "records.parquet", RECORDS, rows), output
    ).ledger()
    assert collect_sorted_rows(ledger.read(), "event_id") == [("Z",)]
    late_deliveries = (
        make_delivery("A", 7),
        make_delivery("A", 53),
        make_delivery("B", 6),
        make_delivery("B", 54),
        make_delivery("C", 199),
    )
    assert processed(
        "late", ledger.folder.path, *late_deliveries, make_delivery("Z", 201)
    ) == ["B54", "B6"]


def test_empty_store_restores_empty_ledger(spark, tmp_path, output):
    ledger = store.restore_ledger(
        spark, write_table(tmp_path / "records.parquet", RECORDS, []), output
    ).ledger()
    assert (
        ledger.read().isEmpty()
        and upkeep.list_histories(spark, ledger.folder.path) == []
    )


def test_marks_from_interrupted_merge_deduplicate_after_eviction(
    spark, tmp_path, output, ids, processed, fail_once
):
    deliveries_path = write_table(
        tmp_path / "new.parquet",
        DELIVERIES,
        [make_delivery("A", 0), make_delivery("A", 200)],
    )
    merge_args = (
        spark,
        deliveries_path,
        write_table(tmp_path / "records.parquet", RECORDS, [make_record("Z", -99)]),
        output,
    )
    fail_once("past_marks")
    with pytest.raises(OSError, match="disk full"):
        store.merge_deliveries(*merge_args, ledger=ids)
    assert (
        store.merge_deliveries(*merge_args, ledger=ids).past_marks.read().count() == 2
    )
    assert get_event_ids_after_compaction(spark, ids) == ["A"]
    assert processed("late", ids, make_delivery("A", 23), make_delivery("A", 24)) == [
        "A24"
    ]


def test_missing_partition_fails_only_dependent_deliveries_until_deregistered(
    spark, tmp_path, ids, processed
):
    processed(
        "punctual",
        ids,
        make_delivery("A", 12),
        make_delivery("B", 108),
        make_delivery("Z", 300),
    )
    assert get_event_ids_after_compaction(spark, ids) == ["Z"]
    partition_dir = tmp_path / "punctual" / "outcomes" / "delivered_day=2024-01-01"
    partition_dir.rename(tmp_path / "archived")
    assert processed("unconcerned", ids, make_delivery("B", 109)) == []
    late_deliveries = make_delivery("A", 13), make_delivery("B", 110)
    with pytest.raises(MissingHistoryError) as exc_info:
        processed("late", ids, *late_deliveries)
    assert (
        exc_info.value.paths == [f"file:{partition_dir}"]
        and not Warehouse(spark, tmp_path / "late").outcomes.exists()
    )
    assert (
        f"file:{partition_dir.parent} kind=outcomes worker=batch lost=1"
        in upkeep.list_histories(spark, ids)
    )
    assert (
        upkeep.forget_lost_history(spark, ids) == [f"file:{partition_dir}"]
        and upkeep.forget_lost_history(spark, ids) == []
    )
    assert processed("late", ids, *late_deliveries) == ["A13"]


def test_moved_output_is_used_again_after_history_path_is_updated(
    spark, tmp_path, ids, processed
):
    processed("old", ids, make_delivery("A", 0), make_delivery("Z", 200))
    assert get_event_ids_after_compaction(spark, ids) == ["Z"]
    old_path = str(tmp_path / "old")
    new_path = str((tmp_path / "old").rename(tmp_path / "new"))
    late_deliveries = make_delivery("A", 1), make_delivery("B", 1)
    with pytest.raises(MissingHistoryError, match="move-history"):
        processed("late", ids, *late_deliveries)
    with pytest.raises(ValueError, match="no history"):
        upkeep.move_history(spark, ids, old_path[:-1], new_path)
    with pytest.raises(ValueError, match="does not exist"):
        upkeep.move_history(spark, ids, old_path, f"{new_path}-mistyped")
    upkeep.move_history(spark, ids, old_path, new_path)
    upkeep.move_history(spark, ids, new_path, new_path)
    assert processed("late", ids, *late_deliveries) == ["B1"]


def test_output_can_be_moved_with_its_own_ledger(spark, tmp_path, processed):
    processed("old", None, make_delivery("A", 0), make_delivery("Z", 200))
    assert get_event_ids_after_compaction(spark, str(tmp_path / "old" / "ledger")) == [
        "Z"
    ]
    (tmp_path / "old").rename(tmp_path / "new")
    assert processed("new", None, make_delivery("A", 1), make_delivery("B", 1)) == [
        "A0",
        "B1",
        "Z200",
    ]


@pytest.mark.parametrize("job", ["given", "restore", "merge", "drain"])
def test_large_ledger_versions_are_bucketed_by_every_job(
    spark, tmp_path, output, setting, job
):
    setting(BUCKET_SETTING, 10)
    event_ids = [f"E{n:02}" for n in range(30)]
    records_path = write_table(
        tmp_path / "records.parquet",
        RECORDS,
        [make_record(event_id, 0) for event_id in event_ids],
    )
    if job == "given":
        marks_path = write_table(
            tmp_path / "given.parquet",
            LEDGER,
            [
                (event_id, make_timestamp(), make_timestamp(days=1))
                for event_id in event_ids
            ],
        )
        worker.run_worker(
            spark,
            write_table(tmp_path / "none.parquet", DELIVERIES, []),
            output,
            ledger=marks_path,
        )
    elif job == "restore":
        store.restore_ledger(spark, records_path, output)
    elif job == "merge":
        deliveries_path = write_table(
            tmp_path / "new.parquet",
            DELIVERIES,
            [make_delivery(event_id, 1) for event_id in event_ids],
        )
        store.merge_deliveries(spark, deliveries_path, records_path, output)
    else:
        messages = [
            (event_id, None, make_timestamp(), make_payload(event_id=event_id))
            for event_id in event_ids
        ]
        worker.drain_topic(
            spark, write_table(tmp_path / "topic.parquet", MESSAGES, messages), output
        )
    ledger = Warehouse(spark, output).ledger()
    assert [(version.marks, version.buckets) for version in ledger.versions()] == [
        (30, 3)
    ]
    assert collect_sorted_rows(ledger.read(), "event_id") == [
        (event_id,) for event_id in event_ids
    ]
