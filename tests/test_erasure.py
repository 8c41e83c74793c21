"""Tests for patient erasure: I/O overhead, and report counts with empty, null and duplicate rows."""

import pytest
from pyspark.sql import DataFrameWriter

from scanlane.operators.skew import HOT_KEY_SETTING
from scanlane.plans.erasure import erase_patients, read_erasure_report
from scanlane.queries.dataset import INPUT_TABLES
from tests.support import (
    make_timestamp,
    make_json_body,
    make_payload,
    collect_sorted_rows,
    write_table,
)

# All rows, including the corrupt ones, are synthetic test data.
TABLES = {
    "requests": [
        (n, make_timestamp(), body)
        for n, body in enumerate(
            [make_json_body(), make_json_body(patient_id=None), "{", "", None]
        )
    ],
    "request_history": [],
    "messages": 2
    * [
        ("a", None, make_timestamp(), make_payload()),
        ("b", None, make_timestamp(), make_payload(patient_id="P2")),
    ],
    "deliveries": 2
    * [
        ("a", 1, make_timestamp(), b"\xff"),
        ("b", 1, make_timestamp(), make_payload(patient_id="P3")),
        ("c", 1, make_timestamp(), None),
    ],
    "imaging_records": [
        ("e", make_timestamp(), patient_id, "CT", "", 1.0, "D")
        for patient_id in ("P1", "P1", "P2", "", None)
    ],
    "log_lines": [
        ("f", n, line)
        for n, line in enumerate(["x patient_id=P1 modality=CT", "", None])
    ],
}


@pytest.fixture
def erase(spark, tmp_path, output):
    """Provide a function that erases the given patients from TABLES and returns the erasure report."""
    for name, rows in TABLES.items():
        write_table(tmp_path / f"{name}.parquet", INPUT_TABLES[name], rows)

    def run_erasure(*patient_ids):
        patients_path = str(tmp_path / "patients")
        spark.createDataFrame(
            [(patient_id,) for patient_id in patient_ids], "patient_id string"
        ).write.parquet(patients_path)
        return collect_sorted_rows(
            read_erasure_report(
                erase_patients(spark, str(tmp_path), patients_path, output)
            )
        )

    return run_erasure


@pytest.mark.parametrize(("hot_rows", "broadcast_bytes"), [(10_000, 2**20), (2, -1)])
def test_report_counts_null_empty_and_duplicate_rows(
    erase, setting, hot_rows, broadcast_bytes
):
    setting(HOT_KEY_SETTING, hot_rows)
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    assert erase("P1", "P1", "P2", "unknown", None) == [
        ("deliveries", 6, 0, 0, 6, 2),
        ("imaging_records", 5, 3, 2, 2, 0),
        ("log_lines", 3, 1, 1, 2, 0),
        ("messages", 4, 4, 2, 0, 0),
        ("request_history", 0, 0, 0, 0, 0),
        ("requests", 5, 1, 1, 4, 2),
    ]


def test_empty_patient_list_erases_nothing(erase):
    assert [row[:5] for row in erase()] == sorted(
        (name, len(rows), 0, 0, len(rows)) for name, rows in TABLES.items()
    )


def test_erasure_avoids_count_actions_and_does_not_stage_records(
    spark, erase, monkeypatch
):
    count_calls = []
    staged_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        staged_columns.extend(writer._df.columns if "/stage-" in path else ())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: count_calls.append(df) or 0
    )
    erase("P1")
    assert (
        not count_calls
        and "body" in staged_columns
        and "device_id" not in staged_columns
    )
