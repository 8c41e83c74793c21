"""Tests for deliveries that arrive after their deduplication marks were evicted, and for read-only ledger access."""

from pathlib import Path

import pytest

from scanlane.functions.times import to_micros
from scanlane.plans import store, upkeep, worker
from scanlane.plans.increments import run_increment
from scanlane.schemas import DELIVERIES, MESSAGES
from scanlane.sources import ledger as ledgers
from scanlane.sources.folders import Folder
from scanlane.sources.ledger import Ledger, released_through
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.worker import start_live_worker
from tests.support import (
    ABSENT,
    make_timestamp,
    create_df,
    make_payload,
    collect_sorted_rows,
    write_table,
)
from tests.test_ledger import make_delivery, read_outcomes, replay
from tests.test_models import make_logging_model
from tests.test_shared_ledger import add_ledger_entries, read_event_ids_on_disk


@pytest.fixture
def ledger(spark, tmp_path):
    return upkeep.create_ledger(spark, str(tmp_path / "ids"))


@pytest.fixture
def run(spark, tmp_path, ledger):
    """Provide a function that runs a job on the given deliveries, using its own output and the shared ledger."""

    def run_job(output_name, rows, *args, job=worker.run_worker, **options):
        landing_dir = tmp_path / f"{output_name}-deliveries"
        output = str(tmp_path / output_name)
        write_table(landing_dir / "0.parquet", DELIVERIES, rows)
        job(
            spark, str(landing_dir), output, *args, ledger=ledger.folder.path, **options
        )
        return Warehouse(spark, output)

    return run_job


def compact(ledger):
    upkeep.compact_ledger(ledger.spark, ledger.folder.path)


@pytest.mark.parametrize(
    ("job", "arguments"),
    [(worker.run_worker, ()), (run_increment, (make_timestamp(days=9),)), (replay, ())],
)
def test_evicted_mark_still_deduplicates_late_deliveries(ledger, run, job, arguments):
    run(
        "punctual",
        [
            make_delivery("A", 30),
            make_delivery("B", 30, modality=ABSENT),
            make_delivery("Z", 200),
        ],
    )
    compact(ledger)
    assert read_event_ids_on_disk(ledger) == ["Z"]
    rows = [
        *(make_delivery("A", hour) for hour in (6, 31, 53, 54)),
        make_delivery("B", 31),
        make_delivery("Z", 199),
    ]
    outcomes = read_outcomes(run("late", rows, *arguments, job=job))
    assert [
        message_id for message_id, _, outcome in outcomes if outcome == "processed"
    ] == ["A54", "A6", "B31"]
    assert [
        message_id for message_id, _, outcome in outcomes if outcome == "duplicate"
    ] == ["A31", "A53", "Z199"]


def test_scoring_skips_duplicate_of_event_evicted_by_live_worker(
    spark, tmp_path, ledger, run
):
    for run_index, event_id in enumerate("AZ"):
        write_table(
            tmp_path / "topic" / event_id,
            MESSAGES,
            [("M", None, make_timestamp(), make_payload(event_id=event_id))],
        )
        paths = (str(tmp_path / "topic"), str(tmp_path / "live"))
        options = {"ledger": ledger.folder.path}
        start_live_worker(
            spark,
            *paths,
            clock=lambda _: make_timestamp(days=9 * run_index),
            drain=True,
            **options,
        ).awaitTermination()
    assert read_event_ids_on_disk(ledger) == ["Z"]
    rows = [make_delivery(event_id, 1, patient_id=event_id) for event_id in "AB"]
    call_log = tmp_path / "calls"
    late_warehouse = run(
        "late", rows, make_logging_model(call_log), job=worker.score_deliveries
    )
    assert read_outcomes(late_warehouse) == [
        ("A1", 1, "duplicate"),
        ("B1", 1, "processed"),
    ] and call_log.read_text().split() == ["B"]


def test_marks_recovered_from_store_keep_their_ttl_and_do_not_block_original_delivery(
    ledger, run
):
    rows = [make_delivery("A", 0), make_delivery("B", 0), make_delivery("Z", 99)]
    options = {"outcomes": False, "store": True}
    run("brief", rows, ttl_seconds=7200, **options)
    compact(ledger)
    rerun_warehouse = run("brief", rows, ttl_seconds=7200, store=True)
    assert {outcome for *_, outcome in read_outcomes(rerun_warehouse)} == {
        "processed"
    } and rerun_warehouse.store.read().count() == 3
    run(
        "stored",
        [make_delivery("C", 0), make_delivery("Y", 99)],
        ttl_seconds=7200,
        **options,
    )
    compact(ledger)
    late_warehouse = run(
        "late", [make_delivery("A", 1), make_delivery("B", 2), make_delivery("C", 1)]
    )
    assert read_outcomes(late_warehouse) == [
        ("A1", 1, "duplicate"),
        ("B2", 1, "processed"),
        ("C1", 1, "duplicate"),
    ]


def test_read_only_jobs_deduplicate_against_evicted_marks(
    spark, tmp_path, output, ledger, run
):
    run("punctual", [make_delivery("A", 0), make_delivery("Z", 99)])
    compact(ledger)
    versions_before = ledger.versions()
    rows = [make_delivery("A", 1), make_delivery("B", 1)]
    assert read_outcomes(run("trial", rows, save_marks=False)) == [
        ("A1", 1, "duplicate"),
        ("B1", 1, "processed"),
    ]
    triage_warehouse = run(
        "triage",
        [make_delivery(event_id, 1, modality=ABSENT) for event_id in "AB"],
        job=worker.triage_rejections,
    )
    deliveries_path = write_table(tmp_path / "day.parquet", DELIVERIES, rows)
    reloaded_warehouse = store.reload_day(
        spark,
        output,
        make_timestamp().date(),
        deliveries=deliveries_path,
        ledger=ledger.folder.path,
    )
    assert (
        collect_sorted_rows(triage_warehouse.retries.read(), "message_id")
        == collect_sorted_rows(reloaded_warehouse.store.read(), "message_id")
        == [("B1",)]
    )
    assert ledger.versions() == versions_before and len(ledger.positions()) == 1


def test_history_partitions_are_pruned_to_days_around_late_deliveries(
    spark, ledger, run
):
    run("punctual", [make_delivery(f"E{day}-", 24 * day + 12) for day in range(12)])
    compact(ledger)

    def get_scanned_days(*hours):
        deliveries_df = create_df(
            spark, DELIVERIES, [make_delivery("X", hour) for hour in hours]
        )
        time_range = to_micros(make_timestamp(hours=min(hours))), to_micros(
            make_timestamp(hours=max(hours))
        )
        files = ledger.blocking(
            time_range, ledger.versions(), deliveries_df
        ).inputFiles()
        return sorted(
            int(Path(file).parent.name[-2:]) for file in files if "/outcomes/" in file
        )

    assert get_scanned_days(24 * 2 + 5, 24 * 12) == [2, 3, 4]
    assert get_scanned_days(24 * 12) == []


def test_ledger_tracks_eviction_watermark(ledger):
    def get_eviction_watermark():
        return released_through(ledger.versions())

    add_ledger_entries(ledger, ("A", 0))
    add_ledger_entries(ledger, ("B", 10), ("C", 50))
    ledger.register("live", to_micros(make_timestamp(hours=23)))
    ledger.merge_small(release=True)
    assert get_eviction_watermark() < 0
    ledger.register("live", to_micros(make_timestamp(hours=40)))
    ledger.merge_small(release=True)
    assert get_eviction_watermark() == to_micros(make_timestamp(hours=24))
    compact(ledger)
    ledger.register("backfill", to_micros(make_timestamp()))
    add_ledger_entries(ledger, ("D", 0))
    compact(ledger)
    assert get_eviction_watermark() == to_micros(
        make_timestamp(hours=40)
    ) and read_event_ids_on_disk(ledger) == ["C", "D"]


def test_snapshot_is_unaffected_by_concurrent_compaction(
    spark, output, ledger, monkeypatch
):
    add_ledger_entries(ledger, ("A", 0))
    add_ledger_entries(ledger, ("B", 0))
    original_save = Warehouse.save
    monkeypatch.setattr(
        Warehouse, "save", lambda *args: (compact(ledger), original_save(*args))
    )
    snapshot = upkeep.snapshot_ledger(
        spark, output, make_timestamp(), ledger=ledger.folder.path
    ).versioned("live_marks")
    assert collect_sorted_rows(snapshot.read(), "event_id") == [
        ("A",),
        ("B",),
    ] and read_event_ids_on_disk(ledger) == ["A", "B"]


def test_stale_reader_pin_retains_only_pinned_versions_until_it_expires(
    ledger, monkeypatch
):
    add_ledger_entries(ledger, ("A", 0))
    with ledger.pinned():
        add_ledger_entries(ledger, ("B", 0))
        compact(ledger)
        assert read_event_ids_on_disk(ledger) == ["A", "A", "B"]
        monkeypatch.setattr(ledgers, "time", lambda: float("inf"))
        compact(ledger)
        assert read_event_ids_on_disk(ledger) == ["A", "B"]


def test_ledger_is_readable_without_write_permission(spark, ledger, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    add_ledger_entries(ledger, ("A", 0))
    monkeypatch.setattr(Folder, "write_note", raise_permission_error)
    with Ledger.open(spark, ledger.folder.path).pinned() as versions:
        assert collect_sorted_rows(ledger.read(versions), "event_id") == [("A",)]
