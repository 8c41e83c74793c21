"""Intake's rules, case by case. The broken bodies are made up for the test."""

import random

import pytest

from scanlane.functions.rules import format_errors
from scanlane.operators.validation import (
    split_valid,
    validate_requests,
    validate_with_repaired_modality,
)
from scanlane.schemas import REQUESTS
from tests import awkward_data, brute_force
from tests.support import (
    ABSENT,
    START_TIME,
    make_json_body,
    create_df,
    collect_sorted_rows,
)

NAN, INFINITY = float("nan"), float("inf")

VALIDATION_CASES = {
    make_json_body(): "",
    make_json_body(
        patient_id="", device_id="MRI_001", event_id=True, other={"modality": "XR"}
    ): "",
    make_json_body(modality="XR")[:-1] + ',"modality":"CT"}': "",
    make_json_body(study_date="2024-02-30"): "",
    **{
        make_json_body(slice_thickness=value): ""
        for value in (2, "1.5", True, NAN, INFINITY, "-nan", "1E-3")
    },
    **{
        make_json_body(modality=value): "modality:not_allowed"
        for value in ("XR", "ct", " CT", 1, None)
    },
    **{
        make_json_body(slice_thickness=value): "slice_thickness:not_positive"
        for value in (0, -0.0, -1, -INFINITY, False, "-inf")
    },
    **{
        make_json_body(slice_thickness=value): "slice_thickness:wrong_type"
        for value in ("thin", "1.5d", "0x1p3", " 1", "1\n", "true", "", [], None)
    },
    **{
        make_json_body(patient_id=value): "patient_id:wrong_type"
        for value in (123, None, ["P1"])
    },
    make_json_body(device_id=ABSENT, Device_ID="D1"): "device_id:missing",
    make_json_body(
        modality="XR", slice_thickness=0
    ): "modality:not_allowed,slice_thickness:not_positive",
    **dict.fromkeys(
        (
            None,
            "",
            make_json_body()[:-1],
            make_json_body().replace('"', "'"),
            f"[{make_json_body()}]",
            make_json_body() + " end",
        ),
        "body:malformed",
    ),
}


def create_requests_df(spark, bodies):
    return create_df(
        spark,
        REQUESTS,
        [(request_id, START_TIME, body) for request_id, body in enumerate(bodies)],
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_reports_expected_errors_for_each_case(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    validated_df = validate_requests(create_requests_df(spark, VALIDATION_CASES))
    assert (
        dict(validated_df.select("body", format_errors()).collect()) == VALIDATION_CASES
    )


def test_errors_match_python_reference_for_random_bodies(spark):
    rng = random.Random(2)
    bodies = [awkward_data.generate_json_record(rng) for _ in range(10_000)]
    expected = [
        (request_id, tuple(brute_force.get_request_errors(body)))
        for request_id, body in enumerate(bodies)
    ]
    assert (
        collect_sorted_rows(
            validate_requests(create_requests_df(spark, bodies)), "request_id", "errors"
        )
        == expected
    )


def test_slice_thickness_is_coerced_to_a_number(spark):
    bodies = [
        make_json_body(slice_thickness=value)
        for value in (2, "1.5", True, "5e-1", "Infinity", NAN)
    ]
    valid_df, _ = split_valid(validate_requests(create_requests_df(spark, bodies)))
    expected = [2.0, 1.5, 1.0, 0.5, INFINITY, "NaN"]
    assert collect_sorted_rows(valid_df, "request_id", "slice_thickness") == list(
        enumerate(expected)
    )


def test_strict_dates_requires_valid_calendar_date_in_iso_format(spark):
    valid_dates = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid_dates = [
        "2023-02-29",
        "0000-01-01",
        "2024/01/01",
        "2024-1-1",
        "2024-01-01\n",
        "２０２４-01-01",
        "",
    ]
    requests_df = create_requests_df(
        spark,
        [
            make_json_body(study_date=study_date)
            for study_date in valid_dates + invalid_dates
        ],
    )
    validated_df = validate_requests(requests_df, strict_dates=True)
    expected = dict.fromkeys(valid_dates, "") | dict.fromkeys(
        invalid_dates, "study_date:bad_date"
    )
    assert (
        dict(validated_df.select("study_date", format_errors()).collect()) == expected
    )


def test_modality_repair_only_trims_spaces_and_normalizes_ascii_case(spark):
    expected_validity = {
        " ct": True,
        "Mri  ": True,
        "mrı": False,
        "uſ": False,
        "\tCT": False,
        "C T": False,
    }
    requests_df = create_requests_df(
        spark, [make_json_body(modality=modality) for modality in expected_validity]
    )
    assert (
        dict(
            collect_sorted_rows(
                validate_with_repaired_modality(requests_df), "sent_modality", "valid"
            )
        )
        == expected_validity
    )
