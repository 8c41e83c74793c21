"""Tests for concurrent workers sharing a ledger: commit conflicts, positions, expiry, compaction and bucketing."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from scanlane.functions.times import to_micros
from scanlane.operators import ledger as lookups
from scanlane.plans import upkeep
from scanlane.plans.worker import run_worker, score_deliveries
from scanlane.schemas import DELIVERIES, LEDGER, MESSAGES
from scanlane.sources.folders import Folder
from scanlane.sources.ledger import (
    BUCKET_SETTING,
    Ledger,
    LedgerVersion,
    find_full_tier,
)
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.worker import start_live_worker
from tests.support import (
    make_timestamp,
    create_df,
    make_payload,
    collect_sorted_rows,
    write_table,
)
from tests.test_ledger import make_delivery, read_outcomes
from tests.test_models import make_logging_model


@pytest.fixture
def ledger(spark, tmp_path):
    return upkeep.create_ledger(spark, str(tmp_path / "ids"))


@pytest.fixture
def work(spark, tmp_path, ledger):
    """Return a function that runs a named batch worker on the shared ledger, with its own output directory."""

    def run(name, *rows):
        deliveries = write_table(tmp_path / f"{name}.parquet", DELIVERIES, rows)
        return run_worker(
            spark,
            deliveries,
            str(tmp_path / name),
            ledger=ledger.folder.path,
            name=name,
            store=True,
        )

    return run


@pytest.fixture
def before_next_commit(monkeypatch):
    """Return a function that registers a callback to run between a worker's duplicate check and its commit."""
    original_add, callbacks = Ledger.add, []

    def add_with_callback(*args, **kwargs):
        if callbacks:
            callbacks.pop()()
        original_add(*args, **kwargs)

    monkeypatch.setattr(Ledger, "add", add_with_callback)
    return callbacks.append


def add_ledger_entries(ledger, *entries):
    rows = [
        (event_id, make_timestamp(hours=hour), make_timestamp(hours=hour + 24))
        for event_id, hour in entries
    ]
    ledger.add(create_df(ledger.spark, LEDGER, rows), after_us=None)


def read_event_ids_on_disk(ledger):
    files = [str(file) for file in Path(ledger.folder.path).rglob("*.parquet")]
    return sorted(row.event_id for row in ledger.spark.read.parquet(*files).collect())


def test_exactly_one_concurrent_folder_claim_succeeds(spark, tmp_path, monkeypatch):
    root = Folder(spark, str(tmp_path))
    original_exists = Folder.exists
    barrier = Barrier(6)

    def exists_with_barrier(folder):
        found = original_exists(folder)
        if folder.path.endswith("/next") and not found:
            barrier.wait()
        return found

    def claim(writer_id):
        staging_dir = root.new_child("_draft")
        staging_dir.write_note(f"from-{writer_id}", "")
        return (root / "next").claim(staging_dir) or staging_dir.children()

    monkeypatch.setattr(Folder, "exists", exists_with_barrier)
    with ThreadPoolExecutor(6) as pool:
        results = list(pool.map(claim, range(6)))
    winner = results.index(True)
    assert results == [
        writer_id == winner or [f"from-{writer_id}"] for writer_id in range(6)
    ]
    assert [path.name for path in (tmp_path / "next").glob("[!.]*")] == [
        f"from-{winner}"
    ]


def test_commit_conflict_discards_duplicate_results_without_rerunning_step(
    spark, tmp_path, ledger, work, before_next_commit
):
    rows = [
        make_delivery(event_id, hour, patient_id=f"{event_id}{hour}")
        for event_id, hour in [("A", 10), ("A", 30), ("B", 1)]
    ]
    before_next_commit(
        lambda: work("quick", make_delivery("A", 0), make_delivery("C", 0))
    )
    deliveries = write_table(tmp_path / "slow.parquet", DELIVERIES, rows)
    log_path = tmp_path / "calls"
    warehouse = score_deliveries(
        spark,
        deliveries,
        str(tmp_path / "slow"),
        make_logging_model(log_path),
        ledger=ledger.folder.path,
    )
    assert read_outcomes(warehouse) == [
        ("A10", 1, "duplicate"),
        ("A30", 1, "processed"),
        ("B1", 1, "processed"),
    ]
    assert collect_sorted_rows(warehouse.scores.read(), "message_id") == [
        ("A30",),
        ("B1",),
    ]
    assert sorted(log_path.read_text().split()) == ["A10", "A30", "B1"]
    assert read_event_ids_on_disk(ledger) == ["A", "A", "B", "C"]


def test_live_workers_sharding_a_topic_store_each_id_once(spark, output, ledger):
    warehouse = Warehouse(spark, output)
    for batch in range(3):
        rows = [
            (
                f"M{batch}.{n}",
                None,
                make_timestamp(),
                make_payload(event_id=f"E{5 * batch + n % 10}"),
            )
            for n in range(30)
        ]
        warehouse.topic.append(create_df(spark, MESSAGES, rows), known_new=True)
    options = {
        "ledger": ledger.folder.path,
        "store": True,
        "audit_batches": True,
        "follow_commits": True,
    }
    start_worker = partial(
        start_live_worker,
        spark,
        warehouse.topic.path,
        output,
        max_files=1,
        drain=True,
        **options,
    )
    for query in [
        start_worker(name=f"w{shard}", share=f"{shard}/3") for shard in (1, 2, 3)
    ]:
        query.awaitTermination()
    stored_ids = [
        event_id
        for (event_id,) in collect_sorted_rows(warehouse.store.read(), "event_id")
    ]
    assert (
        stored_ids
        == sorted(f"E{n}" for n in range(20))
        == read_event_ids_on_disk(ledger)
    )
    assert collect_sorted_rows(
        warehouse.outcomes.read(), "message_id"
    ) == collect_sorted_rows(warehouse.topic.read(), "message_id")
    batch_counts = collect_sorted_rows(
        warehouse.outcomes.read().groupBy("worker", "batch_no").count()
    )
    assert (
        batch_counts
        == collect_sorted_rows(
            warehouse.batch_audit.read(), "worker", "batch_no", "deliveries"
        )
        and len(batch_counts) == 9
    )
    assert warehouse.topic.offsets() == {"w1": 2, "w2": 2, "w3": 2}


def test_crashed_worker_does_not_block_others_and_rerun_is_idempotent(
    ledger, work, fail_once, before_next_commit
):
    rows = make_delivery("A", 1), make_delivery("B", 1)
    before_next_commit(
        lambda: (work("early", make_delivery("C", 0)), fail_once("store"))
    )
    with pytest.raises(OSError, match="disk full"):
        work("mortal", *rows)
    # Simulate a killed process, which never gets to clear its active reader state.
    ledger.workers["mortal"].write({"position_us": 0, "reading": [0]})
    assert read_outcomes(work("other", make_delivery("A", 0))) == [
        ("A0", 1, "duplicate")
    ]
    rerun = work("mortal", *rows)
    assert (
        collect_sorted_rows(rerun.outcomes.read(), "worker", "outcome")
        == [("mortal", "processed")] * 2
    )
    assert rerun.store.read().count() == 2 and read_event_ids_on_disk(ledger) == [
        "A",
        "B",
        "C",
    ]


def test_delivery_committed_before_crash_stays_processed_when_step_fails_on_rerun(
    spark, tmp_path, output, ledger, fail_once
):
    deliveries = write_table(
        tmp_path / "0.parquet", DELIVERIES, [make_delivery("A", 0)]
    )
    log_path = tmp_path / "calls"
    fail_once("scores")
    with pytest.raises(OSError, match="disk full"):
        score_deliveries(
            spark,
            deliveries,
            output,
            make_logging_model(log_path),
            ledger=ledger.folder.path,
        )
    write_table(
        tmp_path / "0.parquet",
        DELIVERIES,
        [make_delivery("A", 0), make_delivery("B", 0)],
    )
    rerun = score_deliveries(
        spark,
        deliveries,
        output,
        make_logging_model(log_path, fails="D1"),
        ledger=ledger.folder.path,
    )
    assert read_outcomes(rerun) == [("A0", 1, "processed"), ("B0", 1, "step_failed")]
    assert collect_sorted_rows(rerun.scores.read(), "event_id") == [("A",)]


def test_live_worker_retains_entries_until_lagging_worker_deregisters(
    spark, tmp_path, ledger, work
):
    def run_live_worker(event_id):
        write_table(
            tmp_path / "topic" / event_id,
            MESSAGES,
            [("M", None, make_timestamp(), make_payload(event_id=event_id))],
        )
        paths = str(tmp_path / "topic"), str(tmp_path / "live")
        start_live_worker(
            spark, *paths, ledger=ledger.folder.path, name="live", drain=True
        ).awaitTermination()

    work("backfill", make_delivery("A", 0))
    run_live_worker("X")
    assert read_outcomes(work("backfill", make_delivery("A", 2))) == [
        ("A0", 1, "processed"),
        ("A2", 1, "duplicate"),
    ]
    assert (
        upkeep.list_workers(spark, ledger.folder.path)[0]
        == f"backfill {make_timestamp(hours=2).isoformat()}"
    )
    upkeep.sign_off_worker(spark, ledger.folder.path, "backfill")
    run_live_worker("Y")
    assert read_event_ids_on_disk(ledger) == ["X", "Y"]
    work("latecomer", make_delivery("B", 0))
    assert read_outcomes(work("latecomer", make_delivery("B", 1))) == [
        ("B0", 1, "processed"),
        ("B1", 1, "duplicate"),
    ]


def test_compaction_is_crash_safe_and_idempotent(spark, ledger, monkeypatch):
    add_ledger_entries(ledger, ("old", 0), ("kept", 1))
    add_ledger_entries(ledger, ("kept", 2))
    assert upkeep.compact_ledger(spark, ledger.folder.path) is None
    upkeep.register_worker(spark, ledger.folder.path, "live", make_timestamp(hours=24))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "claim", lambda *_: 1 / 0)
        upkeep.compact_ledger(spark, ledger.folder.path)
    assert ledger.read().count() == 3 and read_event_ids_on_disk(ledger) == [
        "kept",
        "kept",
        "old",
    ]
    assert upkeep.compact_ledger(spark, ledger.folder.path) == make_timestamp(hours=24)
    versions = ledger.versions()
    upkeep.compact_ledger(spark, ledger.folder.path)
    assert ledger.versions() == versions and read_event_ids_on_disk(ledger) == [
        "kept",
        "kept",
    ]


def test_compaction_retains_folders_with_active_readers(spark, ledger):
    add_ledger_entries(ledger, ("A", 0))
    with ledger.turn("reader", (to_micros(make_timestamp()),) * 2):
        entries_df = ledger.read()
        add_ledger_entries(ledger, ("B", 0))
        upkeep.compact_ledger(spark, ledger.folder.path)
        assert collect_sorted_rows(entries_df, "event_id") == [
            ("A",)
        ] and read_event_ids_on_disk(ledger) == ["A", "A", "B", "B"]
    assert read_event_ids_on_disk(ledger) == ["A", "B"]


def test_merging_small_commits_preserves_entries(ledger):
    for i in range(17):
        with ledger.turn():
            add_ledger_entries(ledger, (f"E{i:02}", i))
            ledger.merge_small()
    assert [version.marks for version in ledger.versions()] == [8, 8, 1]
    assert collect_sorted_rows(ledger.read(), "event_id", "processed_at") == [
        (f"E{n:02}", make_timestamp(hours=n)) for n in range(17)
    ]
    assert len(ledger.folder.children()) == 3


def test_tiered_compaction_bounds_version_count_and_write_amplification():
    versions, max_versions, rewritten = [], 0, 0
    for batch in range(20_000):
        versions.append(LedgerVersion(batch, 1 + batch % 100))
        while tier := find_full_tier(versions):
            merged = LedgerVersion(batch, sum(version.marks for version in tier))
            versions, rewritten = [
                *(version for version in versions if version not in tier),
                merged,
            ], rewritten + merged.marks
        max_versions = max(max_versions, len(versions))
    assert max_versions < 48 and rewritten < 6 * sum(
        version.marks for version in versions
    )


def test_lookup_does_not_shuffle_bucketed_ledger(
    spark, ledger, work, setting, monkeypatch, capsys
):
    setting(BUCKET_SETTING, 10)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    for id_range in (range(50), range(50, 100)):
        add_ledger_entries(ledger, *((f"E{n}", 0) for n in id_range))
    upkeep.compact_ledger(spark, ledger.folder.path)
    warehouse = work("worker", *(make_delivery(f"E{n}", 1) for n in range(40, 110)))
    assert collect_sorted_rows(
        warehouse.outcomes.read().groupBy("outcome").count()
    ) == [("duplicate", 60), ("processed", 10)]

    monkeypatch.setattr(lookups, "stage", lambda df: df)
    lookups.get_blocking_marks(
        warehouse.outcomes.read(), ledger.read(), known_new=True
    ).explain()
    plan_parts = capsys.readouterr().out.partition("Bucketed: true")
    assert (
        plan_parts[1]
        and "Exchange" not in re.split("SortMergeJoin.*LeftSemi", plan_parts[0])[-1]
    )
    assert not spark.catalog.listTables()


def test_large_batch_bucketing_handles_commit_conflict_and_no_new_entries(
    ledger, work, setting, before_next_commit
):
    setting(BUCKET_SETTING, 10)
    rows = [make_delivery(f"E{n:02}", 1) for n in range(40)]
    before_next_commit(lambda: work("rival", make_delivery("E00", 0)))
    assert work("large", *rows).store.read().count() == 39
    assert [(version.marks, version.buckets) for version in ledger.versions()] == [
        (1, 1),
        (39, 4),
    ]
    assert (
        work("again", *(make_delivery(f"E{n:02}", 2) for n in range(40)))
        .store.read()
        .isEmpty()
    )
    assert (
        read_event_ids_on_disk(ledger) == [f"E{n:02}" for n in range(40)]
        and len(ledger.versions()) == 2
    )
