"""Tests that a processing step receives exactly the deliveries it would under sequential processing."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from scanlane.operators import steps
from scanlane.operators.outcomes import classify_deliveries
from scanlane.operators.skew import HOT_KEY_SETTING
from scanlane.operators.steps import RecordStep
from scanlane.schemas import DELIVERIES, LEDGER
from tests import brute_force
from tests.support import make_timestamp, create_df, make_payload, collect_sorted_rows


def make_logging_step(log_path):
    """Return a step that logs each record's patient ID and fails the record unless its device is D1."""

    def apply(records):
        with open(log_path, "a") as file:
            file.write(" ".join(records["patient_id"]) + "\n")
        return pd.DataFrame(
            {
                "step_error": [
                    None if device == "D1" else device
                    for device in records["device_id"]
                ]
            }
        )

    return RecordStep(apply)


def make_delivery(index, hours, event_id, device_id):
    return (
        f"M{index}",
        1,
        make_timestamp(hours=hours),
        make_payload(event_id=event_id, patient_id=f"M{index}", device_id=device_id),
    )


def assert_matches_sequential_processing(spark, rows, step, log_path):
    outcomes_df = classify_deliveries(
        create_df(spark, DELIVERIES, rows + rows[:20]), step=step
    )
    expected = brute_force.simulate_runs(
        [rows], 86_400, lambda record: record["device_id"] == "D1"
    )
    assert (
        collect_sorted_rows(outcomes_df, "message_id", "attempt", "outcome") == expected
    )
    assert sorted(log_path.read_text().split()) == [
        message_id for message_id, _, outcome in expected if outcome != "duplicate"
    ]


@pytest.mark.parametrize(
    ("failures", "on_frames"), [(3, False), (50, False), (999, False), (3, True)]
)
def test_step_stops_at_first_success_regardless_of_failure_count(
    spark, tmp_path, failures, on_frames
):
    rows = [
        make_delivery(n, n / 100, "A", "faulty" if n < failures else "D1")
        for n in range(1_000)
    ]
    step = make_logging_step(log_path := tmp_path / "saved")
    assert_matches_sequential_processing(
        spark, rows, (lambda df: step(df)) if on_frames else step, log_path
    )
    assert len(log_path.read_text().split()) == failures + 1


def test_hot_key_is_processed_in_chunks_across_arrow_batches_and_ttl_expiries(
    spark, tmp_path, setting, monkeypatch
):
    setting(HOT_KEY_SETTING, 200)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(steps, "_HOT_TRIES", 10)
    rng = random.Random(1)
    event_ids = ["hot"] * 12 + [None, *"abcdefg"]
    device_ids = ["D1"] + ["faulty"] * 7
    rows = [
        make_delivery(
            n, rng.randrange(80), rng.choice(event_ids), rng.choice(device_ids)
        )
        for n in range(900)
    ]
    assert_matches_sequential_processing(
        spark, rows, make_logging_step(tmp_path / "saved"), tmp_path / "saved"
    )


def test_infallible_step_runs_once_and_skips_ledger_duplicates(spark):
    input_counts = []
    rows = [make_delivery(n, 12 * n, "A", "D1") for n in range(40)]
    ledger_df = create_df(
        spark, LEDGER, [("A", make_timestamp(), make_timestamp(hours=12))]
    )

    def step(df):
        input_counts.append(df.count())
        return df.withColumn("score", lit(1.0))

    outcomes_df = classify_deliveries(
        create_df(spark, DELIVERIES, rows), ledger=ledger_df, step=step
    )
    scored_rows = collect_sorted_rows(
        outcomes_df.where("score = 1"), "message_id", "outcome"
    )
    assert scored_rows == sorted(
        (message_id, "processed") for message_id, *_ in rows[1::2]
    )
    assert input_counts == [0, 20]
