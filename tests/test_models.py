"""Tests for the models on holdout data and for user-supplied models as the worker's processing step."""

import random
from collections import Counter, defaultdict
from statistics import geometric_mean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from scanlane.models import modality, peers, traffic
from scanlane.models.scoring import scoring_step
from scanlane.operators.outcomes import classify_deliveries
from scanlane.plans import analytics
from scanlane.plans.worker import score_deliveries
from scanlane.queries import models as queries
from scanlane.queries.dataset import load, get_input_path
from scanlane.schemas import DELIVERIES, MODALITIES, RECORDS, REQUESTS
from tests import brute_force
from tests.support import (
    ABSENT,
    make_timestamp,
    connect_duckdb,
    create_df,
    make_payload,
    read_rows,
    collect_sorted_rows,
    write_table,
)


def test_predicts_modality_for_all_unlabelled_and_holdout_records(spark, data_dir):
    expected_sql = """
        SELECT DISTINCT event_id, processed_at,
            if(modality IN ('CT', 'MRI', 'US'), 'holdout', 'unlabelled') AS role
        FROM imaging_records
        WHERE role = 'unlabelled'
            OR processed_at >= (SELECT max(processed_at) - to_hours(14 * 24) FROM imaging_records)
    """
    result = collect_sorted_rows(queries.impute_modality(spark, data_dir))
    assert [row[:3] for row in result] == collect_sorted_rows(
        connect_duckdb(data_dir).sql(expected_sql).to_arrow_table()
    )
    assert all(
        predicted in MODALITIES and 1 / 3 <= confidence <= 1
        for *_, predicted, confidence in result
    )


def test_modality_model_is_at_least_as_accurate_as_baseline(spark, sample_dir, output):
    warehouse = analytics.train_modality_model(
        spark, get_input_path(sample_dir, "imaging_records"), output
    )
    [(holdout_count, model_accuracy, baseline_accuracy)] = collect_sorted_rows(
        warehouse.versioned("modality_accuracy").read()
    )
    assert holdout_count > 500 and model_accuracy >= baseline_accuracy > 0.5


def test_modality_model_falls_back_and_ignores_holdout_labels(spark):
    history = (
        [("mixed", 1.0, "CT")] * 30
        + [("mixed", 5.0, "MRI")] * 20
        + [("probe", 0.2, "US")] * 10
    )
    expected = {
        ("mixed", 5.0): "MRI",
        ("mixed", 99.0): "CT",
        ("probe", 5.0): "US",
        ("new", 0.2): "US",
        (None, None): "CT",
    }
    rows = [
        (f"E{n}", make_timestamp(), "P", label, "", thickness, device)
        for n, (device, thickness, label) in enumerate(history)
    ]
    rows += [
        (f"{n}{key}", make_timestamp(days=15), "P", "MRI", "", *key[::-1])
        for key in expected
        for n in range(99)
    ]
    train_df, holdout_df = modality.split_by_time(create_df(spark, RECORDS, rows))
    predictions = modality.predict(holdout_df, modality.fit(train_df))
    result = collect_sorted_rows(
        predictions, "device_id", "slice_thickness", "predicted_modality"
    )
    assert {row[:2]: row[2] for row in result} == expected


def test_forecast_beats_constant_baseline_on_holdout_week(spark, sample_dir, output):
    warehouse = analytics.forecast_traffic(
        spark, get_input_path(sample_dir, "requests"), output
    )
    [(holdout_hours, model_error, baseline_error)] = collect_sorted_rows(
        warehouse.versioned("traffic_error").read()
    )
    assert holdout_hours == 168 and model_error < 0.8 * baseline_error
    timestamps = (row["received_at"] for row in read_rows(sample_dir, "requests"))
    hourly_counts = Counter(
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    )
    result = collect_sorted_rows(queries.forecast_request_volume(spark, sample_dir))
    assert all(
        actual == hourly_counts[hour] and forecast >= 0
        for hour, actual, forecast in result
    )


def test_holdout_counts_do_not_leak_into_forecast(spark):
    hours = [24 * day + 9 for day in range(14)] + [24 * 13 + 3] * 50
    requests = create_df(
        spark,
        REQUESTS,
        [(n, make_timestamp(hours=hour), None) for n, hour in enumerate(hours)],
    )
    result = collect_sorted_rows(
        traffic.forecast_hours(requests, hours_ahead=24), "hour_start", "forecast"
    )
    assert result == [
        (make_timestamp(hours=h), pytest.approx(float(h % 24 == 9)))
        for h in range(168, 360)
    ]
    assert (
        collect_sorted_rows(
            traffic.forecast_hours(requests.filter(col("request_id") < 7))
        )
        == []
    )


def test_device_clusters_are_compact_and_converged(spark, sample_dir):
    rows = collect_sorted_rows(queries.cluster_devices(spark, sample_dir))
    points = np.array([[*row[1:4], np.log(row[4])] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == {0, 1, 2, 3} and np.allclose(points[:, :3].sum(axis=1), 1)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() < ((points - points.mean(axis=0)) ** 2).sum() / 4


def test_device_features_match_python_reference(spark, data_dir):
    records_by_device = defaultdict(dict)
    for row in read_rows(data_dir, "imaging_records"):
        if (
            row["device_id"]
            and row["modality"] in MODALITIES
            and 0 < (row["slice_thickness"] or 0) < np.inf
        ):
            records_by_device[row["device_id"]][
                row["event_id"], row["processed_at"]
            ] = row
    features = {
        row[0]: row[1:5]
        for row in collect_sorted_rows(
            peers.device_features(load(spark, data_dir, "imaging_records"))
        )
    }
    assert features.keys() == records_by_device.keys()
    for device, records in records_by_device.items():
        modality_shares = [
            np.mean([row["modality"] == name for row in records.values()])
            for name in MODALITIES
        ]
        geomean_thickness = geometric_mean(
            row["slice_thickness"] for row in records.values()
        )
        assert features[device] == pytest.approx((*modality_shares, geomean_thickness))


@pytest.mark.parametrize(
    "thicknesses", [[], [1.0] * 9, [1.0] * 500 + [1.001, 2.0, 1000.0]]
)
def test_cluster_count_matches_distinct_point_count(spark, thicknesses):
    rows = [
        (f"E{n}", make_timestamp(), "P", "CT", "", thickness, f"D{n}")
        for n, thickness in enumerate(thicknesses)
    ]
    features = peers.device_features(create_df(spark, RECORDS, rows))
    clusters = collect_sorted_rows(
        peers.assign_clusters(features, peers.fit_centres(features)), "cluster_no"
    )
    assert set(clusters) == {
        (cluster_no,) for cluster_no in range(len(set(thicknesses)))
    }


def test_model_failure_rejects_record_without_marking_it_processed(spark):
    def model(records):
        if (records["device_id"] == "faulty").any():
            raise ValueError("cannot score")
        return records["slice_thickness"] * 2

    payloads = [
        make_payload(event_id="A", device_id="faulty"),
        make_payload(event_id="A"),
        make_payload(event_id="A", device_id="faulty"),
        make_payload(modality=ABSENT, device_id="faulty"),
        b"",
    ]
    deliveries = create_df(
        spark,
        DELIVERIES,
        [("M", n, make_timestamp(hours=n), data) for n, data in enumerate(payloads)],
    )
    classified_df = classify_deliveries(deliveries, step=scoring_step(model))
    assert collect_sorted_rows(
        classified_df, "attempt", "outcome", "ack", "score", "step_error"
    ) == [
        (0, "step_failed", False, None, "ValueError: cannot score"),
        (1, "processed", True, 2.5, None),
        (2, "duplicate", True, None, None),
        (3, "missing_field", False, None, None),
        (4, "undecodable", False, None, None),
    ]


def test_processed_records_are_scored_when_features_are_valid(spark, data_dir):
    deliveries = [tuple(row.values()) for row in read_rows(data_dir, "deliveries")]
    processed = [
        row for row in brute_force.outcomes(deliveries, 86_400) if row[2] == "processed"
    ]
    columns = ("message_id", "attempt", "modality", "slice_thickness", "score")
    result = collect_sorted_rows(
        queries.score_processed_records(spark, data_dir), *columns
    )
    assert [(*row[:2], "processed") for row in result] == processed
    for *_, modality_name, thickness, score in result:
        assert (score is not None) == (
            modality_name in MODALITIES
            and isinstance(thickness, float)
            and 0 < thickness < np.inf
        )


def make_logging_model(log_path, fails=None):
    """Return a model that logs its input patient IDs, one line per call, and raises on device ID `fails`."""

    def model(records):
        with open(log_path, "a") as file:
            file.write(" ".join(records["patient_id"]) + "\n")
        if (records["device_id"] == fails).any():
            raise ValueError("cannot score")
        return records["slice_thickness"]

    return model


def test_scoring_skips_duplicates_and_rerun_with_fixed_model_stores_score(
    spark, tmp_path, output
):
    rows = [
        (
            f"M{n}",
            1,
            make_timestamp(hours=n),
            make_payload(event_id="A", patient_id=f"P{n}"),
        )
        for n in range(3)
    ]
    rows += [
        (
            "B",
            1,
            make_timestamp(),
            make_payload(event_id="B", patient_id="PB", device_id="faulty"),
        )
    ]
    deliveries = write_table(tmp_path / "deliveries.parquet", DELIVERIES, rows)
    log_path = tmp_path / "calls"
    warehouse = score_deliveries(
        spark, deliveries, output, make_logging_model(log_path, fails="faulty")
    )
    assert (
        collect_sorted_rows(warehouse.ledger().read(), "event_id")
        == collect_sorted_rows(warehouse.scores.read(), "event_id")
        == [("A",)]
    )
    score_deliveries(spark, deliveries, output, make_logging_model(log_path))
    assert set(log_path.read_text().split()) == {"P0", "PB"}
    assert collect_sorted_rows(warehouse.scores.read(), "event_id", "score") == [
        ("A", 1.25),
        ("B", 1.25),
    ]
    assert collect_sorted_rows(warehouse.ledger().read(), "event_id") == [
        ("A",),
        ("B",),
    ]
    outcomes = collect_sorted_rows(
        warehouse.outcomes.read().filter("message_id = 'B'"), "outcome", "step_error"
    )
    assert outcomes == [
        ("processed", None),
        ("step_failed", "ValueError: cannot score"),
    ]


def test_repeatedly_failing_ids_match_sequential_reference(spark):
    rng = random.Random(0)
    rows = [
        (
            f"M{n}",
            1,
            make_timestamp(hours=rng.randrange(200)),
            make_payload(event_id=n % 9, device_id=rng.choice(["D1", "x", "x"])),
        )
        for n in range(400)
    ]

    def step(df):
        return df.withColumn("step_error", expr("nullif(device_id, 'D1')"))

    classified_df = classify_deliveries(
        create_df(spark, DELIVERIES, rows + rows[:50]), step=step
    )
    expected = brute_force.simulate_runs(
        [rows], 86_400, lambda record: record["device_id"] == "D1"
    )
    assert (
        collect_sorted_rows(classified_df, "message_id", "attempt", "outcome")
        == expected
    )


def test_broken_model_is_called_about_once_per_record_and_does_not_fail_job(
    spark, tmp_path
):
    records = create_df(
        spark,
        RECORDS,
        [(f"E{n}", make_timestamp(), "P", "CT", "", 1.0, "D") for n in range(300)],
    ).coalesce(1)
    for model in (
        make_logging_model(tmp_path / "calls", fails="D"),
        lambda batch: batch["slice_thickness"][1:],
    ):
        assert all(
            error
            for (error,) in collect_sorted_rows(
                scoring_step(model)(records), "step_error"
            )
        )
    assert len((tmp_path / "calls").read_text().splitlines()) < 330
