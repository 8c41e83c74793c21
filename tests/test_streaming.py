"""Tests for streaming jobs under restarts, crashes, late data and TTL expiry."""

import time
from collections import defaultdict
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from scanlane.queries import sql
from scanlane.queries.streams import (
    consume_live_with_retries,
    expire_marks_live,
    ingest_to_store_stream,
)
from scanlane.schemas import DELIVERIES, MESSAGES, RECORD_FIELDS, RECORDS, REQUESTS
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming import deadlines, monitors
from scanlane.streaming.intake import start_intake
from scanlane.streaming.replay import caught_up
from scanlane.streaming.worker import start_live_worker, start_replay_worker
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_json_body,
    connect_duckdb,
    create_df,
    make_payload,
    read_rows,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture
def warehouse(spark, output, setting):
    setting("spark.sql.shuffle.partitions", 2)
    return Warehouse(spark, output)


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a function that writes rows to the landing directory and runs a job on all available input."""

    def run(start_job, schema, rows=None, **options):
        landing_dir = tmp_path / "landing"
        if rows is not None:
            write_table(landing_dir / f"{time.monotonic_ns()}.parquet", schema, rows)
        start_job(
            spark, str(landing_dir), output, drain=True, **options
        ).awaitTermination()

    return run


def delete_checkpoint_commit(warehouse, job_name, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between writing the batch and committing it."""
    for file in Path(warehouse.checkpoint(job_name), "commits").iterdir():
        if file.name.lstrip(".").split(".")[0] == str(batch_id):
            file.unlink()


def test_intake_resumes_partially_written_batch_without_duplicates(
    feed, warehouse, fail_once
):
    feed(start_intake, REQUESTS, [(1, make_timestamp(days=9), make_json_body())])
    fail_once("quarantine")
    with pytest.raises(StreamingQueryException, match="disk full"):
        feed(
            start_intake,
            REQUESTS,
            [(2, make_timestamp(), make_json_body()), (3, make_timestamp(), None)],
        )
    feed(start_intake, REQUESTS, [(4, make_timestamp(), make_json_body())])
    assert collect_sorted_rows(warehouse.topic.read(), "request_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(warehouse.receipts.read(), "request_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "request_id") == [(3,)]


def test_replay_worker_matches_batch_outcomes_after_crash(feed, warehouse, fail_once):
    rows = [
        (f"M{hour}", 1, make_timestamp(hours=hour), make_payload(event_id="A"))
        for hour in (0, 20, 30, 50, 55, 60)
    ]
    feed(start_replay_worker, DELIVERIES, rows[:3], store=True)
    fail_once("store")
    with pytest.raises(StreamingQueryException, match="disk full"):
        feed(start_replay_worker, DELIVERIES, rows[1:5], store=True)
    feed(start_replay_worker, DELIVERIES, rows[4:], store=True)
    outcomes = collect_sorted_rows(
        warehouse.outcomes.read(), "message_id", "attempt", "outcome"
    )
    assert outcomes == brute_force.outcomes(rows, 86_400)
    assert collect_sorted_rows(warehouse.store.read(), "message_id") == [
        ("M0",),
        ("M30",),
        ("M55",),
    ]


def test_live_worker_writes_one_outcome_per_row_when_batch_is_replayed(feed, warehouse):
    rows = [
        ("with id", None, make_timestamp(), make_payload(event_id="A")),
        ("without", None, make_timestamp(), make_payload()),
    ] * 2
    feed(start_live_worker, MESSAGES, rows, store=True, audit=True)
    delete_checkpoint_commit(warehouse, "worker", 0)
    feed(start_live_worker, MESSAGES, rows[:1], store=True, audit=True)
    assert collect_sorted_rows(
        warehouse.outcomes.read(), "batch_id", "message_id", "outcome"
    ) == [
        (0, "with id", "duplicate"),
        (0, "with id", "processed"),
        (0, "without", "processed"),
        (0, "without", "processed"),
        (1, "with id", "duplicate"),
    ]
    assert (warehouse.store.read().count(), warehouse.audit.read().count()) == (3, 5)


def test_live_worker_expires_ids_by_processing_time(feed, warehouse):
    first, second = (
        (event_id, None, make_timestamp(), make_payload(event_id=event_id))
        for event_id in "AB"
    )
    feed(start_live_worker, MESSAGES, [first, second], ttl_seconds=1)
    time.sleep(1)
    feed(start_live_worker, MESSAGES, [first], ttl_seconds=1)
    assert (
        collect_sorted_rows(warehouse.outcomes.read(), "outcome")
        == [("processed",)] * 3
    )
    assert collect_sorted_rows(warehouse.ledger().read(), "event_id") == [("A",)]


def test_ledger_entries_are_evicted_by_first_batch_after_ttl(spark, sample_dir):
    columns = ("elapsed_hours", "marks_set", "marks_released", "live_marks")
    hours, added, evicted, active = zip(
        *collect_sorted_rows(expire_marks_live(spark, sample_dir), *columns)
    )
    assert hours == (0, 16, 32, 48) and min(added) > 0
    assert evicted == (0, 0, *added[:2])
    assert active[-1] == sum(added[-2:])


def test_expired_ledger_versions_are_removed_without_rewrite(
    spark, tmp_path, warehouse
):
    for i in range(4):
        message = ("M", None, make_timestamp(), make_payload(event_id=i + 1))
        write_table(tmp_path / "topic" / f"{i}.parquet", MESSAGES, [message])
    options = {
        "drain": True,
        "max_files": 1,
        "clock": lambda batch_id: make_timestamp(hours=16 * batch_id),
    }
    start_live_worker(
        spark, str(tmp_path / "topic"), warehouse.root, **options
    ).awaitTermination()
    ledger = warehouse.ledger()
    assert [version.number for version in ledger.versions()] == [2, 3]
    assert spark.read.parquet(ledger.folder.path).count() == ledger.read().count() == 2


def test_idle_worker_evicts_expired_entries_once(spark, tmp_path, warehouse):
    write_table(
        tmp_path / "topic" / "0.parquet",
        MESSAGES,
        [("M", None, make_timestamp(), make_payload(event_id="A"))],
    )
    options = {
        "release_when_idle": True,
        "max_attempts": 2,
        "clock": lambda batch_id: make_timestamp(hours=16 * batch_id),
    }
    query = start_live_worker(spark, str(tmp_path / "topic"), warehouse.root, **options)
    try:
        deadline = time.monotonic() + 300
        while len(query.recentProgress) < 4 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    ledger = warehouse.ledger()
    assert [version.number for version in ledger.versions()] == [
        1
    ] and ledger.read().isEmpty()
    assert collect_sorted_rows(warehouse.outcomes.read(), "event_id", "outcome") == [
        ("A", "processed")
    ]


def test_retries_survive_crash_and_continue_without_new_messages(
    feed, warehouse, fail_once
):
    def step(df):
        return df.withColumn(
            "step_error", expr("if(modality = 'MRI' and attempt = 1, 'not yet', null)")
        )

    rows = [
        ("slow", None, make_timestamp(), make_payload(event_id="A", modality="MRI")),
        ("poison", None, make_timestamp(), b"\xff"),
    ]
    options = {"step": step, "max_attempts": 3, "store": True}
    for failing_table, input_rows in (("outcomes", rows), ("dead_letters", None)):
        fail_once(failing_table)
        with pytest.raises(StreamingQueryException, match="disk full"):
            feed(start_live_worker, MESSAGES, input_rows, **options)
    feed(start_live_worker, MESSAGES, **options)
    assert collect_sorted_rows(
        warehouse.outcomes.read(), "message_id", "attempt", "outcome", "step_error"
    ) == [
        *(("poison", attempt, "undecodable", None) for attempt in (1, 2, 3)),
        ("slow", 1, "step_failed", "not yet"),
        ("slow", 2, "processed", None),
    ]
    dead_letters = collect_sorted_rows(
        warehouse.dead_letters.read(), "message_id", "last_attempt", "reason", "data"
    )
    assert dead_letters == [("poison", 3, "undecodable", b"\xff")]
    assert (
        collect_sorted_rows(warehouse.store.read(), "event_id")
        == collect_sorted_rows(warehouse.ledger().read(), "event_id")
        == [("A",)]
    )


def test_live_retries_match_sequential_processing(spark, data_dir):
    def step_succeeds(record, attempt):
        return record["modality"] in ("CT", "US") or (
            record["modality"] == "MRI" and attempt >= 2
        )

    messages_by_week = defaultdict(set)
    for row in read_rows(data_dir, "messages"):
        messages_by_week[row["published_at"].isocalendar()[:2]].add(
            (row["published_at"], row["message_id"], row["data"])
        )
    attempts = brute_force.simulate_live_attempts(
        [messages_by_week[week] for week in sorted(messages_by_week)], 5, step_succeeds
    )
    last_attempts = {
        message_id: (message_id, n, outcome, outcome not in ("processed", "duplicate"))
        for message_id, n, outcome in attempts
    }
    assert collect_sorted_rows(consume_live_with_retries(spark, data_dir)) == sorted(
        last_attempts.values()
    )


def test_follow_commits_does_not_list_or_read_old_commits(spark, feed, warehouse):
    def drain_topic():
        options = {"follow_commits": True, "retry": False, "drain": True}
        query = start_live_worker(
            spark, warehouse.topic.path, warehouse.root, **options
        )
        query.awaitTermination()
        return [source.description for source in query.lastProgress.sources]

    feed(start_intake, REQUESTS, [(1, make_timestamp(), make_json_body())])
    drain_topic()
    for file in Path(warehouse.topic.path).rglob("*.parquet"):
        file.with_name("unreadable.parquet").write_text("made up for the test")
    warehouse.topic.append(
        create_df(
            spark, MESSAGES, [("M", 2, make_timestamp(days=-300), make_payload())]
        ),
        known_new=True,
    )
    assert all(source.endswith("topic.commits]") for source in drain_topic())
    assert collect_sorted_rows(warehouse.outcomes.read(), "request_id") == [(1,), (2,)]


def test_chained_streams_store_each_valid_request_once(spark, awkward_dir):
    stored_df = ingest_to_store_stream(spark, awkward_dir)
    columns = ["request_id", *RECORD_FIELDS]
    expected = (
        connect_duckdb(awkward_dir)
        .sql(sql.load_statement("ingest_to_store"))
        .to_arrow_table()
    )
    assert_same_rows(stored_df.select(*columns), expected.select(columns))
    non_null_df = stored_df.dropna(subset=["event_id", "processed_at"])
    assert non_null_df.select("event_id").distinct().count() == expected.num_rows


def test_intake_and_worker_write_audit_table_concurrently(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    for request_id in range(3):
        write_table(
            landing_dir / f"{request_id}.parquet",
            REQUESTS,
            [(request_id, make_timestamp(), make_json_body())],
        )
    with caught_up(
        start_live_worker(spark, warehouse.topic.path, warehouse.root, audit=True)
    ) as worker:
        with caught_up(
            start_intake(
                spark, str(landing_dir), warehouse.root, audit=True, max_files=1
            )
        ):
            worker.processAllAvailable()
    actions = ("processing_event", "published_event", "received_event")
    assert collect_sorted_rows(warehouse.audit.read(), "request_id", "action") == list(
        product(range(3), actions)
    )


def test_late_record_merges_sessions_without_double_counting(feed, warehouse):
    def make_record(seconds):
        return (f"E{seconds}", make_timestamp(seconds=seconds), "P", "CT", "", 1.0, "D")

    feed(
        monitors.start_device_sessions,
        RECORDS,
        [make_record(0), make_record(3600), make_record(5401)],
    )
    assert monitors.get_session_table(warehouse).read().count() == 3
    delete_checkpoint_commit(warehouse, "device_sessions", 0)
    feed(monitors.start_device_sessions, RECORDS, [make_record(1800), make_record(0)])
    assert collect_sorted_rows(monitors.get_session_table(warehouse).read()) == [
        ("D", make_timestamp(), make_timestamp(seconds=3600), 3),
        ("D", make_timestamp(seconds=5401), make_timestamp(seconds=5401), 1),
    ]


def test_very_late_duplicate_is_counted_once_without_streaming_state(
    spark, tmp_path, warehouse
):
    for i, days in enumerate((0, 200, 0)):
        write_table(
            tmp_path / "landing" / f"{i}.parquet",
            DELIVERIES,
            [(f"M{days}", 2, make_timestamp(days=days), b"")],
        )
        query = monitors.start_redelivery_alerts(
            spark, str(tmp_path / "landing"), warehouse.root, drain=True
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    assert (
        collect_sorted_rows(
            warehouse.versioned("redelivery_alerts").read(), "deliveries"
        )
        == [(1,)] * 8
    )


def test_late_record_updates_only_patient_first_seen_time(feed, warehouse):
    feed(
        monitors.start_patient_latest,
        RECORDS,
        [("new", make_timestamp(days=5), "P", None, None, None, None)],
    )
    feed(
        monitors.start_patient_latest,
        RECORDS,
        [("old", make_timestamp(), "P", "CT", "", 1.0, "D")],
    )
    delete_checkpoint_commit(warehouse, "patients", 1)
    feed(monitors.start_patient_latest, RECORDS)
    expected = (
        "P",
        "new",
        make_timestamp(days=5),
        None,
        None,
        None,
        None,
        make_timestamp(),
    )
    assert collect_sorted_rows(monitors.get_patient_table(warehouse).read()) == [
        expected
    ]


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, feed, warehouse):
    warehouse.versioned("patients").write(spark.range(1), version=7)
    with pytest.raises(StreamingQueryException, match="ahead of the job's checkpoint"):
        feed(
            monitors.start_patient_latest,
            RECORDS,
            [("E", make_timestamp(), "P", "CT", "", 1.0, "D")],
        )


def test_hourly_rates_include_late_rows_and_count_replayed_batch_once(feed, warehouse):
    feed(
        monitors.start_intake_rates,
        REQUESTS,
        [(1, make_timestamp(), make_json_body()), (2, make_timestamp(days=400), None)],
    )
    delete_checkpoint_commit(warehouse, "intake_rates", 0)
    feed(
        monitors.start_intake_rates,
        REQUESTS,
        [(3, make_timestamp(minutes=59), make_json_body(modality="US"))],
    )
    rates = collect_sorted_rows(warehouse.versioned("intake_rates").read())
    assert rates == [
        (make_timestamp(), 2, 1, 0, 1, 0),
        (make_timestamp(days=400), 1, 0, 0, 0, 1),
    ]


def test_late_deliveries_retract_redelivery_alert(feed, warehouse):
    feed(
        monitors.start_redelivery_alerts, DELIVERIES, [("M", 2, make_timestamp(), b"")]
    )
    assert warehouse.versioned("redelivery_alerts").read().count() == 4
    late_rows = [
        ("M", 2, make_timestamp(), b""),
        *((message_id, 1, make_timestamp(), b"") for message_id in "ABC"),
    ]
    feed(monitors.start_redelivery_alerts, DELIVERIES, late_rows)
    assert warehouse.versioned("redelivery_alerts").read().count() == 0


def test_deadline_alerts_wait_for_slower_stream_and_heartbeat(
    spark, tmp_path, warehouse
):
    topic_dir = tmp_path / "topic"
    deliveries_dir = tmp_path / "deliveries"
    start_query = partial(
        deadlines.start_deadline_watch,
        spark,
        str(topic_dir),
        str(deliveries_dir),
        warehouse.root,
    )

    def read_alerted_ids():
        return [
            message_id
            for (message_id,) in collect_sorted_rows(
                deadlines.get_alert_table(warehouse).read(), "message_id"
            )
        ]

    publish_times = {"early": 0, "just in time": 0, "too late": 0, "last": 86_400}
    delivery_times = {
        "early": -600,
        "just in time": 600,
        "too late": 600.000001,
        "unknown": 7_200,
    }
    messages = [
        (message_id, None, make_timestamp(seconds=seconds), b"")
        for message_id, seconds in publish_times.items()
    ]
    deliveries = [
        (message_id, 1, make_timestamp(seconds=seconds), b"")
        for message_id, seconds in delivery_times.items()
    ]
    write_table(topic_dir / "0.parquet", MESSAGES, messages * 2)
    with caught_up(start_query()) as query:
        assert read_alerted_ids() == []
        write_table(deliveries_dir / "0.parquet", DELIVERIES, deliveries)
        query.processAllAvailable()
        assert read_alerted_ids() == ["too late"]
    deadlines.send_heartbeat(spark, warehouse.root, make_timestamp(days=2))
    with caught_up(start_query()):
        assert read_alerted_ids() == ["last", "too late"]


def test_heartbeat_does_not_advance_event_time_past_backlog(spark, tmp_path, warehouse):
    topic_dir = tmp_path / "topic"
    deliveries_dir = tmp_path / "deliveries"
    for day in range(5):
        message_ids = (f"lost {day}", f"on time {day}")
        write_table(
            topic_dir / f"{day}.parquet",
            MESSAGES,
            [
                (message_id, None, make_timestamp(days=day), b"")
                for message_id in message_ids
            ],
        )
        write_table(
            deliveries_dir / f"{day}.parquet",
            DELIVERIES,
            [(f"on time {4 - day}", 1, make_timestamp(days=4 - day), b"")],
        )
    deadlines.send_heartbeat(spark, warehouse.root, make_timestamp(days=9))
    query = deadlines.start_deadline_watch(
        spark,
        str(topic_dir),
        str(deliveries_dir),
        warehouse.root,
        max_files=1,
        drain=True,
    )
    query.awaitTermination()
    assert collect_sorted_rows(
        deadlines.get_alert_table(warehouse).read(), "message_id"
    ) == [(f"lost {day}",) for day in range(5)]


def test_late_message_alerts_once_and_late_delivery_retracts_alert(
    spark, tmp_path, warehouse
):
    def run_batch(index, message_ids, deliveries):
        write_table(
            tmp_path / "topic" / f"{index}.parquet",
            MESSAGES,
            [(message_id, None, make_timestamp(), b"") for message_id in message_ids],
        )
        write_table(
            tmp_path / "deliveries" / f"{index}.parquet", DELIVERIES, deliveries
        )
        source_paths = (str(tmp_path / name) for name in ("topic", "deliveries"))
        deadlines.start_deadline_watch(
            spark, *source_paths, warehouse.root, drain=True
        ).awaitTermination()

    run_batch(
        0,
        ["slow log"],
        [
            ("late but delivered", 1, make_timestamp(seconds=-5), b""),
            ("other", 1, make_timestamp(days=30), b""),
        ],
    )
    run_batch(
        1,
        ["late", "late but delivered"],
        [
            ("slow log", 1, make_timestamp(seconds=600), b""),
            ("late", 1, make_timestamp(hours=1), b""),
        ],
    )
    run_batch(
        2, ["late", "slow log"], [("slow log", 2, make_timestamp(seconds=600), b"")]
    )
    assert collect_sorted_rows(
        deadlines.get_alert_table(warehouse).read(), "message_id"
    ) == [("late",), ("slow log",)]
    retractions = collect_sorted_rows(
        deadlines.get_withdrawal_table(warehouse).read(), "message_id", "delivered_at"
    )
    assert retractions == [("slow log", make_timestamp(seconds=600))]
    assert collect_sorted_rows(
        deadlines.get_active_alerts(warehouse), "message_id"
    ) == [("late",)]
