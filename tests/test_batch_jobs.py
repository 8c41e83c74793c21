"""Tests for batch job outputs, recovery from failures and idempotent reruns.

The malformed bodies and the secrets are synthetic test data.
"""

import hashlib
import hmac
import math
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from scanlane.functions.hashing import hmac_sha256
from scanlane.plans import backfill, bulk_load, erasure, intake, store, worker
from scanlane.plans.flow import run_flow
from scanlane.queries.dataset import get_input_path
from scanlane.queries.store import pseudonymize_records
from scanlane.schemas import DELIVERIES, LOG_LINES, MESSAGES, RECORDS, REQUESTS
from scanlane.sources.tables import Table
from scanlane.sources.versions import KeyedTable
from scanlane.sources.warehouse import Warehouse
from tests.support import (
    ABSENT,
    make_timestamp,
    make_json_body,
    create_df,
    make_payload,
    read_rows,
    collect_sorted_rows,
    write_table,
)


def read_all_tables(warehouse):
    tables = {
        name: table
        for name, table in vars(warehouse).items()
        if isinstance(table, Table)
    }
    return {
        name: collect_sorted_rows(table.read())
        for name, table in tables.items()
        if table.exists()
    }


@pytest.fixture
def requests(tmp_path):
    rows = [
        (1, make_timestamp(hours=1), make_json_body(event_id="E1")),
        (2, make_timestamp(hours=2), make_json_body(event_id="E1", study_date="soon")),
        (3, make_timestamp(hours=3), make_json_body(modality=" ct")),
        (4, make_timestamp(hours=4), make_json_body(modality="us", slice_thickness=0)),
        (5, make_timestamp(hours=5), None),
    ]
    return write_table(tmp_path / "requests.parquet", REQUESTS, rows)


def test_intake_publishes_or_quarantines_each_request(spark, requests, output):
    warehouse = intake.run_intake(spark, requests, output, strict_dates=True)
    [(message_id, request_id)] = collect_sorted_rows(
        warehouse.topic.read(), "message_id", "request_id"
    )
    assert collect_sorted_rows(warehouse.receipts.read()) == [
        (request_id, make_timestamp(hours=1), "published", message_id, None)
    ]
    assert collect_sorted_rows(
        warehouse.quarantine.read(), "request_id", "body", "errors"
    )[::3] == [
        (
            2,
            make_json_body(event_id="E1", study_date="soon"),
            (("study_date", "bad_date"),),
        ),
        (5, None, (("body", "malformed"),)),
    ]


@pytest.mark.parametrize(
    ("keep_event_id", "second"), [(False, "processed"), (True, "duplicate")]
)
def test_resubmissions_are_deduplicated_only_with_caller_ids(
    spark, requests, output, keep_event_id, second
):
    warehouse = run_flow(spark, requests, output, keep_event_id=keep_event_id)
    assert collect_sorted_rows(warehouse.outcomes.read(), "request_id", "outcome") == [
        (1, "processed"),
        (2, second),
    ]
    assert warehouse.store.read().count() == 1 + (second == "processed")
    audit_actions = collect_sorted_rows(
        warehouse.audit.read().filter("request_id != 2"), "action"
    )
    assert audit_actions == [
        ("processing_event",),
        ("published_event",),
        ("received_event",),
    ]


@pytest.mark.parametrize("failing", ["receipts", "store"])
def test_rerun_completes_interrupted_flow(
    spark, requests, tmp_path, fail_once, failing
):
    expected = read_all_tables(run_flow(spark, requests, str(tmp_path / "clean")))
    fail_once(failing)
    with pytest.raises(OSError, match="disk full"):
        run_flow(spark, requests, str(tmp_path / "broken"))
    assert (
        read_all_tables(run_flow(spark, requests, str(tmp_path / "broken"))) == expected
    )


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (run_flow, ["requests"]),
        (intake.republish_missing, ["request_history"]),
        (worker.run_worker, ["deliveries"]),
        (worker.drain_topic, ["messages"]),
        (partial(worker.triage_rejections, max_attempts=5), ["deliveries"]),
        (store.publish_store, ["imaging_records"]),
        (store.quarantine_records, ["imaging_records"]),
        (backfill.backfill_intake, ["request_history", "messages"]),
        (backfill.backfill_logs, ["log_lines"]),
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, output, job, inputs):
    paths = [get_input_path(awkward_dir, table) for table in inputs]
    first_run = read_all_tables(job(spark, *paths, output))
    assert first_run and all(first_run.values())
    assert read_all_tables(job(spark, *paths, output)) == first_run


def test_republish_appends_missing_messages_and_preserves_existing_ones(
    spark, requests, output
):
    existing = [("7", 1, make_timestamp(), b"altered")] * 2 + [
        ("8", None, make_timestamp(), b"{}")
    ]
    Warehouse(spark, output).topic.append(create_df(spark, MESSAGES, existing))
    *preserved_rows, appended_row = collect_sorted_rows(
        intake.republish_missing(spark, requests, output).topic.read()
    )
    assert preserved_rows == existing and appended_row[1] == 2


def test_repair_publishes_fixed_requests_once_and_keeps_unresolved_errors(
    spark, requests, output
):
    intake.run_intake(spark, requests, output)
    for _ in range(2):
        warehouse = intake.repair_quarantine(spark, output)
        assert collect_sorted_rows(warehouse.topic.read(), "request_id") == [
            (1,),
            (2,),
            (3,),
        ]
        assert collect_sorted_rows(
            warehouse.versioned("open_quarantine").read(), "request_id", "errors"
        ) == [
            (4, (("slice_thickness", "not_positive"),)),
            (5, (("body", "malformed"),)),
        ]


def test_bulk_load_counts_every_line_and_loads_each_file_once(spark, tmp_path, output):
    day_dir = tmp_path / "lines" / "2024-01-01"
    day_dir.mkdir(parents=True)
    lines = [
        make_payload(),
        b'{"patient_id": "',
        make_payload(),
        b" \t",
        b"",
        make_payload(modality="XR"),
    ]
    (day_dir / "a.jsonl").write_bytes(
        b"\r\n".join([*lines, make_payload().replace(b"P1", b"\xff")])
    )
    warehouse = bulk_load.load_json_lines(spark, str(day_dir.parent), output)
    assert collect_sorted_rows(bulk_load.count_loaded_lines(warehouse)) == [
        (make_timestamp().date(), 5, 2, 2, 1)
    ]
    (day_dir / "b.jsonl").write_bytes(make_payload())
    bulk_load.load_json_lines(spark, str(day_dir.parent), output)
    assert collect_sorted_rows(bulk_load.count_loaded_lines(warehouse)) == [
        (make_timestamp().date(), 6, 3, 2, 1)
    ]


def test_subsequent_flow_reads_only_its_own_messages(
    spark, requests, tmp_path, output, monkeypatch
):
    run_flow(spark, requests, output, keep_event_id=True)
    original_consume = worker.Worker.consume
    consumed_dfs = []
    monkeypatch.setattr(
        worker.Worker,
        "consume",
        lambda self, df: consumed_dfs.append(df) or original_consume(self, df),
    )
    second_path = write_table(
        tmp_path / "later.parquet",
        REQUESTS,
        [(6, make_timestamp(hours=6), make_json_body(event_id="E1"))],
    )
    run_flow(spark, second_path, output, keep_event_id=True)
    third_path = write_table(
        tmp_path / "last.parquet",
        REQUESTS,
        [
            (7, make_timestamp(), make_json_body()),
            (8, make_timestamp(hours=9), make_json_body()),
        ],
    )
    warehouse = run_flow(spark, third_path, output)
    assert [collect_sorted_rows(df, "request_id") for df in consumed_dfs] == [[(6,)]]
    expected_outcomes = [
        "processed",
        "duplicate",
        "duplicate",
        "processed",
        "processed",
    ]
    assert collect_sorted_rows(
        warehouse.outcomes.read(), "request_id", "outcome"
    ) == list(zip((1, 2, 6, 7, 8), expected_outcomes))


def test_date_rule_preview_quarantines_all_invalid_requests_without_publishing(
    spark, requests, output
):
    warehouse = intake.preview_date_rule(spark, requests, output)
    assert collect_sorted_rows(warehouse.quarantine.read(), "request_id", "errors") == [
        (2, (("study_date", "bad_date"),)),
        (3, (("modality", "not_allowed"),)),
        (4, (("modality", "not_allowed"), ("slice_thickness", "not_positive"))),
        (5, (("body", "malformed"),)),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "request_id", "body")[
        1
    ] == (3, make_json_body(modality=" ct"))
    assert not warehouse.topic.exists()


def test_unparsed_log_lines_are_stored_unchanged(spark, tmp_path, output):
    entry = "2024-01-01 00:00:00,000 INFO received_event patient_id=P1 modality=CT"
    rows = [
        ("a.log", line_number, line)
        for line_number, line in enumerate([entry, "", "  File x.py", entry[:12]])
    ]
    warehouse = backfill.backfill_logs(
        spark, write_table(tmp_path / "logs.parquet", LOG_LINES, rows * 2), output
    )
    assert collect_sorted_rows(warehouse.unparsed_lines.read()) == rows[1:]


def test_retries_end_in_ack_or_dead_letter(spark, tmp_path, output):
    messages = [
        (
            "early",
            None,
            make_timestamp(seconds=0),
            make_payload(event_id="E", modality=ABSENT),
        ),
        ("sound", None, make_timestamp(seconds=15), make_payload(event_id="E")),
        ("poison", None, make_timestamp(seconds=0), b"\xff"),
    ]
    topic_path = write_table(tmp_path / "messages.parquet", MESSAGES, messages)
    warehouse = worker.drain_topic(
        spark, topic_path, output, max_attempts=4, delay_seconds=10
    )
    assert collect_sorted_rows(
        warehouse.outcomes.read(), "message_id", "attempt", "outcome"
    ) == [
        ("early", 1, "missing_field"),
        ("early", 2, "missing_field"),
        ("early", 3, "duplicate"),
        *(("poison", attempt, "undecodable") for attempt in (1, 2, 3, 4)),
        ("sound", 1, "processed"),
    ]
    assert collect_sorted_rows(warehouse.dead_letters.read()) == [
        (
            "poison",
            4,
            "undecodable",
            4,
            make_timestamp(),
            make_timestamp(seconds=30),
            4,
            b"\xff",
        )
    ]


def test_triage_retries_or_dead_letters_unacknowledged_messages(
    spark, tmp_path, output
):
    rows = [
        ("young", 2, make_timestamp(hours=1), b"["),
        ("old", 3, make_timestamp(hours=2), b"]"),
        ("recovered", 1, make_timestamp(hours=3), b""),
        ("recovered", 2, make_timestamp(hours=4), make_payload()),
    ]
    deliveries_path = write_table(tmp_path / "deliveries.parquet", DELIVERIES, rows)
    warehouse = worker.triage_rejections(spark, deliveries_path, output, max_attempts=3)
    assert collect_sorted_rows(warehouse.retries.read()) == [
        ("young", 3, make_timestamp(hours=4), b"[")
    ]
    failing_messages = collect_sorted_rows(
        warehouse.versioned("failing_messages").read(), "message_id", "reason"
    )
    assert failing_messages == [("old", "undecodable"), ("young", "undecodable")]
    assert collect_sorted_rows(warehouse.dead_letters.read(), "message_id", "data") == [
        ("old", b"]")
    ]


def test_reload_day_rebuilds_store_partition_from_outcomes(
    spark, awkward_dir, tmp_path, output
):
    deliveries_path = get_input_path(awkward_dir, "deliveries")
    day = make_timestamp(days=2).date()
    full_store_df = worker.run_worker(
        spark, deliveries_path, str(tmp_path / "whole"), store=True
    ).store.read()
    worker.run_worker(spark, deliveries_path, output)
    for _ in range(2):
        reloaded_df = store.reload_day(spark, output, day).store.read()
        assert (
            collect_sorted_rows(reloaded_df)
            == collect_sorted_rows(full_store_df.filter(col("processed_day") == day))
            != []
        )


def test_reload_day_uses_deliveries_when_outcomes_are_missing(
    spark, awkward_dir, tmp_path, output
):
    deliveries_path = get_input_path(awkward_dir, "deliveries")
    day = make_timestamp(days=2).date()
    full_warehouse = worker.run_worker(
        spark, deliveries_path, str(tmp_path / "whole"), outcomes=False, store=True
    )
    with pytest.raises(ValueError, match="no outcomes"):
        store.reload_day(spark, full_warehouse.root, day)
    reloaded_warehouse = store.reload_day(
        spark,
        output,
        day,
        deliveries=deliveries_path,
        ledger=full_warehouse.path("ledger"),
    )
    assert (
        collect_sorted_rows(reloaded_warehouse.store.read())
        == collect_sorted_rows(
            full_warehouse.store.read().filter(col("processed_day") == day)
        )
        != []
    )


def test_merge_is_idempotent(spark, awkward_dir, output):
    input_paths = (
        get_input_path(awkward_dir, "deliveries"),
        get_input_path(awkward_dir, "imaging_records"),
    )
    first_run, second_run = (
        collect_sorted_rows(
            store.get_merged_store(
                store.merge_deliveries(spark, *input_paths, output)
            ).read()
        )
        for _ in range(2)
    )
    assert first_run == second_run


def test_merge_writes_only_changed_rows_and_recovers_from_failure(
    spark, tmp_path, output, monkeypatch
):
    existing_rows = [
        (f"E{n}", make_timestamp(days=n), "old", "CT", "", 1.0, "D") for n in range(50)
    ]
    records_path = write_table(tmp_path / "records.parquet", RECORDS, existing_rows)
    table = store.get_merged_store(Warehouse(spark, output))

    def run_merge(day, *event_ids):
        rows = [
            (
                f"{day} {event_id}",
                1,
                make_timestamp(days=day),
                make_payload(event_id=event_id, patient_id=day),
            )
            for event_id in event_ids
        ]
        store.merge_deliveries(
            spark,
            write_table(tmp_path / f"{day}.parquet", DELIVERIES, rows),
            records_path,
            output,
        )
        return collect_sorted_rows(
            spark.read.parquet(table.paths()[-1]),
            "event_id",
            "patient_id",
            "merge_action",
        )

    assert run_merge(10, "E1", "E20", "new") == [
        ("E1", "10", "updated"),
        ("new", "10", "inserted"),
    ]
    rows_before = collect_sorted_rows(table.read())
    original_amend = KeyedTable.amend
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        failing_predicate = "if(event_id = 'E2', raise_error('disk full'), true)"
        patch.setattr(
            KeyedTable,
            "amend",
            lambda self, df: original_amend(self, df.filter(failing_predicate)),
        )
        run_merge(12, "E1", "E2")
    assert collect_sorted_rows(table.read()) == rows_before
    assert run_merge(12, "E1", "E2") == [
        ("E1", "12", "updated"),
        ("E2", "12", "updated"),
    ]
    merged_rows = collect_sorted_rows(table.read())
    assert (
        len(merged_rows) == 51
        and merged_rows[1][:3] == ("E1", make_timestamp(days=12), "12")
        and len(table.paths()) == 3
    )
    store.compact_merged_store(spark, output)
    assert collect_sorted_rows(table.read()) == merged_rows and len(table.paths()) == 1


def test_sender_id_does_not_collide_with_generated_id(spark, tmp_path, output):
    rows = [
        ("m", 1, make_timestamp(), make_payload()),
        (
            "n",
            1,
            make_timestamp(hours=1),
            make_payload(event_id="generated:m:1", patient_id="P2"),
        ),
    ]
    input_paths = write_table(tmp_path / "d.parquet", DELIVERIES, rows), write_table(
        tmp_path / "r.parquet", RECORDS, []
    )
    merged_df = store.get_merged_store(
        store.merge_deliveries(spark, *input_paths, output)
    ).read()
    assert collect_sorted_rows(merged_df, "patient_id") == [("P1",), ("P2",)]


def test_erasure_preserves_schemas_reports_unreadable_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path, output
):
    patients_path = str(tmp_path / "patients")
    spark.createDataFrame(
        [("P1",), ("É1",), ("P1",), (None,)], "patient_id string"
    ).write.parquet(patients_path)
    warehouse = erasure.erase_patients(spark, awkward_dir, patients_path, output)
    [snapshot_dir], first_report = warehouse.versioned(
        "erased"
    ).paths(), collect_sorted_rows(erasure.read_erasure_report(warehouse))
    for name, _, erased_count, _, _, unreadable_count in first_report:
        assert (
            spark.read.parquet(get_input_path(snapshot_dir, name)).schema
            == spark.read.parquet(get_input_path(awkward_dir, name)).schema
        )
        assert (
            erased_count > 0
            and spark.read.parquet(f"{snapshot_dir}/review/{name}").count()
            == unreadable_count
        )
    remaining_ids = {
        row["patient_id"] for row in read_rows(snapshot_dir, "imaging_records")
    }
    assert {"p1", "P1 ", "E\u03011"} <= remaining_ids and not {
        "P1",
        "É1",
    } & remaining_ids

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        erasure.erase_patients(spark, str(tmp_path), patients_path, output)
    assert [path.name for path in Path(snapshot_dir).parent.iterdir()] == ["snapshot-0"]
    second_report = collect_sorted_rows(
        erasure.read_erasure_report(
            erasure.erase_patients(spark, snapshot_dir, patients_path, output)
        )
    )
    assert second_report == [
        (name, remaining_count, 0, 0, remaining_count, unreadable_count)
        for name, *_, remaining_count, unreadable_count in first_report
    ]


def test_compaction_preserves_values_and_is_idempotent(spark, tmp_path, output):
    rows = [
        (event_id, make_timestamp(), None, "CT", "", thickness, "D")
        for event_id, thickness in (("a", -0.0), ("b", math.nan))
    ]
    records_path = write_table(tmp_path / "records.parquet", RECORDS, rows * 3)
    table = store.compact_records(spark, records_path, output).versioned(
        "compacted_store"
    )
    store.compact_records(spark, table.paths()[0], output)
    assert str(
        collect_sorted_rows(table.history(), "event_id", "version", "slice_thickness")
    ) == str([("a", 0, -0.0), ("a", 1, -0.0), ("b", 0, "NaN"), ("b", 1, "NaN")])


def test_empty_store_compacts_to_readable_table(spark, tmp_path, output):
    records_path = write_table(tmp_path / "records.parquet", RECORDS, [])
    compacted_df = (
        store.compact_records(spark, records_path, output)
        .versioned("compacted_store")
        .read()
    )
    assert (
        compacted_df.columns == [*RECORDS.columns, "processed_day"]
        and compacted_df.isEmpty()
    )


@pytest.mark.parametrize("secret", [b"made-up secret", b"long" * 40])
def test_export_replaces_patient_ids_with_hmac(spark, awkward_dir, secret):
    def compute_token(patient_id):
        return (
            hmac.new(secret, patient_id.encode(), hashlib.sha256).hexdigest()
            if patient_id
            else None
        )

    records = read_rows(awkward_dir, "imaging_records")
    expected = {
        (row["event_id"], row["processed_at"], compute_token(row["patient_id"]))
        for row in records
    }
    export_df = pseudonymize_records(spark, awkward_dir, secret)
    assert export_df.columns == [
        name.replace("patient_id", "patient_token") for name in RECORDS.columns
    ]
    assert collect_sorted_rows(
        export_df, "event_id", "processed_at", "patient_token"
    ) == sorted(expected)


def test_secret_is_not_exposed_in_query_plan(spark, capsys):
    spark.range(1).select(
        hmac_sha256(spark, col("id").cast("string"), b"\0" * 8)
    ).explain(True)
    assert "36363636" not in capsys.readouterr().out
