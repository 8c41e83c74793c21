"""Tests for the cost of live worker micro-batches and the correctness of their optimized code paths."""

import random
import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from scanlane.operators.skew import HOT_KEY_SETTING
from scanlane.operators.steps import RecordStep, make_rule_step
from scanlane.queries.drills import consume_until_acknowledged
from scanlane.schemas import LEDGER, MESSAGES
from scanlane.sources.ledger import Ledger
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.worker import start_live_worker
from tests import brute_force
from tests.support import (
    ABSENT,
    make_timestamp,
    create_df,
    make_payload,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture
def writes(monkeypatch, capsys):
    """Capture the path and physical plan of each Parquet write."""
    captured = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        writer._df.explain()
        captured.append((path, capsys.readouterr().out))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured


def test_large_batch_does_not_broadcast_outcomes_or_ids(
    spark, tmp_path, output, writes
):
    daily_batches = [
        [
            (
                make_timestamp(hours=hour),
                f"M{hour}-{n}",
                make_payload(event_id=n, modality=("MRI", "CT")[n % 2]),
            )
            for n in range(10_100)
        ]
        for hour in (12, 24)
    ]
    rows = [
        (message_id, None, published_at, data)
        for batch in daily_batches
        for published_at, message_id, data in batch
    ]
    write_table(tmp_path / "messages.parquet", MESSAGES, rows)
    consume_until_acknowledged(spark, str(tmp_path)).write.parquet(output)
    expected = brute_force.simulate_attempts_with_backoff(
        list(map(set, daily_batches)), lambda record, _: record["modality"] != "MRI"
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == expected
    broadcast_join_keys = {
        keys
        for _, plan in writes
        for keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
    }
    assert not [keys for keys in broadcast_join_keys if "message_id" in keys]
    [lookup_plan] = [
        plan for _, plan in writes if re.search(r"holder#\d+\], LeftAnti", plan)
    ]
    assert "Broadcast" not in lookup_plan


@pytest.mark.parametrize("on_frames", [False, True])
def test_hot_regular_and_null_ids_are_classified_consistently(
    spark, tmp_path, output, setting, on_frames
):
    setting(HOT_KEY_SETTING, 8)
    modalities = [ABSENT, "MRI", "CT", ABSENT, "MRI", "CT"]
    for day in (0, 1):
        rows = [
            (
                f"{day} {event_id} {n:02}",
                None,
                make_timestamp(seconds=n // 2),
                make_payload(event_id=event_id, modality=modality),
            )
            for event_id, repeats in (("hot", 2), ("rare", 1), (None, 1))
            for n, modality in enumerate(modalities * repeats)
        ]
        write_table(tmp_path / "topic" / f"{day}.parquet", MESSAGES, rows)
        rule_step = make_rule_step(
            lambda batch: batch["modality"] == "MRI", "no reader"
        )
        options = {
            "step": rule_step.__call__ if on_frames else rule_step,
            "retry": False,
            "clock": lambda n: make_timestamp(hours=n),
        }
        start_live_worker(
            spark, str(tmp_path / "topic"), output, drain=True, **options
        ).awaitTermination()
    attempt_outcomes = ["missing_field", "step_failed", "processed"]
    first_day_outcomes = (
        2 * attempt_outcomes
        + attempt_outcomes
        + 9 * ["duplicate"]
        + attempt_outcomes
        + 3 * ["duplicate"]
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            Warehouse(spark, output).outcomes.read(), "message_id", "outcome"
        )
    ]
    assert outcomes == first_day_outcomes + 2 * attempt_outcomes + 18 * ["duplicate"]


def test_hot_key_avoids_payload_rewrites_and_single_task_bottleneck(
    spark, tmp_path, output, setting, writes
):
    setting(HOT_KEY_SETTING, 100)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rng = random.Random(0)
    rows = [
        (
            f"M{n}",
            None,
            make_timestamp(),
            make_payload(event_id=rng.choice(["hot", None, n])),
        )
        for n in range(900)
    ]
    write_table(tmp_path / "topic" / "0.parquet", MESSAGES, rows)
    options = {
        "step": make_rule_step(lambda batch: batch["attempt"] == 1, "not yet"),
        "clock": lambda _: make_timestamp(),
    }
    start_live_worker(
        spark, str(tmp_path / "topic"), output, drain=True, **options
    ).awaitTermination()
    assert (
        collect_sorted_rows(Warehouse(spark, output).outcomes.read(), "outcome")
        == [("step_failed",)] * 900
    )
    [outcomes_plan] = [plan for path, plan in writes if path.endswith("outcomes")]
    assert (
        "Exchange" not in outcomes_plan
        and len(list(Path(output).glob("outcomes/*/*.parquet"))) == 1
    )
    assert len(list(Path(output).glob("waiting_retries/due_hour=*/*/*.parquet"))) > 1
    # Payloads are read three times: to decode them, to run the step on rows without an ID, and to classify the rest.
    assert sum("/stage-" in path and "data#" in plan for path, plan in writes) == 3


def run_live_worker(spark, tmp_path, rows, **options):
    """Add the rows to the topic as a new file, run the live worker and return its warehouse."""
    topic = tmp_path / "topic"
    output = str(tmp_path / "output")
    write_table(topic / f"{len(list(topic.glob('*.parquet')))}.parquet", MESSAGES, rows)
    start_live_worker(
        spark,
        str(topic),
        output,
        drain=True,
        clock=lambda _: make_timestamp(),
        **options,
    ).awaitTermination()
    return Warehouse(spark, output)


def test_record_step_classifies_batch_in_one_pass_with_one_shuffle(
    spark, tmp_path, writes
):
    rows = [
        (
            f"M{n}",
            None,
            make_timestamp(),
            make_payload(event_id=n % 3, modality=("MRI", "CT")[n > 2]),
        )
        for n in range(9)
    ]
    warehouse = run_live_worker(
        spark,
        tmp_path,
        rows,
        step=make_rule_step(lambda batch: batch["modality"] == "MRI", "no reader"),
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            warehouse.outcomes.read(), "message_id", "outcome"
        )
    ]
    assert outcomes == 3 * ["step_failed"] + 4 * ["processed"] + 2 * ["duplicate"]
    _decode_plan, classify_plan = (plan for path, plan in writes if "/stage-" in path)
    assert (
        classify_plan.count("FileScan"),
        classify_plan.count("Exchange"),
        classify_plan.count("Join"),
    ) == (2, 1, 0)


@pytest.mark.parametrize("hot_rows", [3, 10_000])
def test_step_receives_only_valid_non_duplicate_rows(
    spark, tmp_path, setting, hot_rows
):
    setting(HOT_KEY_SETTING, hot_rows)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    log_path = tmp_path / "shown"

    def log_and_reject_mri(records):
        with open(log_path, "a") as file:
            file.write(" ".join(records["patient_id"]) + "\n")
        return pd.DataFrame(
            {
                "step_error": [
                    "no reader" if modality == "MRI" else None
                    for modality in records["modality"]
                ]
            }
        )

    # The corrupt payloads are synthetic test data.
    cases = [
        ("a1", None, {"event_id": "A", "modality": ABSENT}, "missing_field"),
        ("a2", None, {"event_id": "A", "modality": "MRI"}, "step_failed"),
        ("a3", make_timestamp(), {"event_id": "A", "modality": None}, "processed"),
        ("a3", make_timestamp(), {"event_id": "A", "modality": None}, "duplicate"),
        ("a4", make_timestamp(), {"event_id": "A", "modality": ABSENT}, "duplicate"),
        ("a0", make_timestamp(hours=1), {"event_id": "A"}, "duplicate"),
        (
            "b1",
            make_timestamp(),
            {"event_id": "B", "modality": ABSENT},
            "missing_field",
        ),
        ("h1", None, {"event_id": "held"}, "duplicate"),
        ("h2", make_timestamp(), {"event_id": "held", "modality": ABSENT}, "duplicate"),
        ("h3", make_timestamp(), {"event_id": "held", "modality": "MRI"}, "duplicate"),
        ("n1", None, {"event_id": ""}, "processed"),
        ("n2", make_timestamp(), {"modality": "MRI"}, "step_failed"),
        ("n3", make_timestamp(), {"modality": ABSENT}, "missing_field"),
        ("n4", make_timestamp(), {"event_id": True}, "bad_id"),
        *(
            (f"u{n}", make_timestamp(), data, "undecodable")
            for n, data in enumerate([None, b"", b"\xff"])
        ),
    ]
    rows = [
        (
            message_id,
            2**62 + 1,
            published_at,
            (
                make_payload(patient_id=message_id, **data)
                if isinstance(data, dict)
                else data
            ),
        )
        for message_id, published_at, data, _ in cases
    ]
    ledger = write_table(
        tmp_path / "marks.parquet",
        LEDGER,
        [("held", make_timestamp(hours=-1), make_timestamp(hours=23))],
    )
    outcomes = run_live_worker(
        spark, tmp_path, rows, step=RecordStep(log_and_reject_mri), ledger=ledger
    ).outcomes.read()
    assert collect_sorted_rows(outcomes, "message_id", "outcome") == sorted(
        (message_id, outcome) for message_id, *_, outcome in cases
    )
    assert sorted(log_path.read_text().split()) == ["a2", "a3", "n1", "n2"]
    assert collect_sorted_rows(outcomes.select("request_id").distinct()) == [
        (2**62 + 1,)
    ]
    assert collect_sorted_rows(
        outcomes.where("step_error is not null"), "message_id"
    ) == [("a2",), ("n2",)]


def test_record_step_without_error_column_scores_each_id_once(spark, tmp_path):
    step = RecordStep(
        lambda batch: pd.DataFrame({"score": batch["slice_thickness"]}),
        adds="score double",
    )
    rows = [
        (
            f"M{n}",
            None,
            make_timestamp(),
            make_payload(event_id=n % 2, slice_thickness=n),
        )
        for n in range(4)
    ]
    assert collect_sorted_rows(
        run_live_worker(spark, tmp_path, rows, step=step).scores.read(), "score"
    ) == [(0,), (1,), (2,)]


def test_concurrent_ledger_write_also_deduplicates_rejected_deliveries(
    spark, tmp_path, monkeypatch
):
    original_add = Ledger.add
    concurrent_writes = [
        [(event_id, make_timestamp(), make_timestamp(hours=24)) for event_id in "AB"]
    ]

    def add_after_concurrent_write(ledger, *args, **kwargs):
        if concurrent_writes:
            original_add(ledger, create_df(spark, LEDGER, concurrent_writes.pop()))
        original_add(ledger, *args, **kwargs)

    monkeypatch.setattr(Ledger, "add", add_after_concurrent_write)
    modality_by_id = {"A": "CT", "B": "MRI", "C": "CT", None: "MRI"}
    rows = [
        (
            f"M{event_id}",
            None,
            make_timestamp(),
            make_payload(event_id=event_id, modality=modality),
        )
        for event_id, modality in modality_by_id.items()
    ]
    warehouse = run_live_worker(
        spark,
        tmp_path,
        rows,
        step=make_rule_step(lambda batch: batch["modality"] == "MRI", "no reader"),
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            warehouse.outcomes.read(), "message_id", "outcome"
        )
    ]
    assert outcomes == ["duplicate", "duplicate", "processed", "step_failed"]


def test_restart_with_hot_key_in_ledger_classifies_each_delivery_once(
    spark, tmp_path, setting, writes
):
    setting(HOT_KEY_SETTING, 5)
    step = make_rule_step(lambda batch: batch["modality"] == "MRI", "no reader")
    run_live_worker(
        spark,
        tmp_path,
        [("first", None, make_timestamp(), make_payload(event_id="hot"))],
        step=step,
    )
    writes.clear()
    event_ids = [*["hot"] * 6, "rare", None]
    rows = [
        (
            f"M{n}",
            None,
            make_timestamp(),
            make_payload(event_id=event_id, modality="MRI"),
        )
        for n, event_id in enumerate(event_ids)
    ]
    outcomes = (
        run_live_worker(spark, tmp_path, rows, step=step)
        .outcomes.read()
        .where("batch_id = 1")
    )
    assert collect_sorted_rows(outcomes, "outcome") == 6 * [("duplicate",)] + 2 * [
        ("step_failed",)
    ]
    assert sum("Window" in plan for _, plan in writes) == 1
    assert sum("first_turn" in plan for _, plan in writes) == 1
    assert not any("Join" in plan for path, plan in writes if path.endswith("outcomes"))


@pytest.mark.parametrize("hot_rows", [2, 10_000])
def test_success_before_crash_is_preserved_when_step_fails_on_restart(
    spark, tmp_path, setting, fail_once, hot_rows
):
    setting(HOT_KEY_SETTING, hot_rows)
    rows = [
        (f"M{n}", None, make_timestamp(), make_payload(event_id="A")) for n in range(3)
    ]
    fail_once("outcomes")
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_live_worker(
            spark,
            tmp_path,
            rows,
            step=make_rule_step(lambda batch: batch["attempt"] < 1, "down"),
        )
    warehouse = run_live_worker(
        spark,
        tmp_path,
        [],
        step=make_rule_step(lambda batch: batch["attempt"] >= 1, "down"),
    )
    outcomes = collect_sorted_rows(warehouse.outcomes.read(), "message_id", "outcome")
    assert outcomes == [("M0", "processed"), ("M1", "duplicate"), ("M2", "duplicate")]
