"""Encoding and decoding of payloads. The broken payloads are made up for the test."""

import json

from scanlane.operators.codec import decode_messages, encode_messages
from scanlane.operators.validation import split_valid, validate_requests
from scanlane.queries.store import encode_store_for_replay
from scanlane.schemas import MESSAGES, RECORD_FIELDS, RECORDS, REQUESTS
from tests.support import (
    ABSENT,
    START_TIME,
    assert_same_rows,
    make_json_body,
    connect_duckdb,
    create_df,
    make_payload,
    collect_sorted_rows,
)


def encode_requests(spark, requests, **options):
    valid_df, _ = split_valid(validate_requests(create_df(spark, REQUESTS, requests)))
    return encode_messages(valid_df, **options)


def test_only_record_fields_are_published_by_default(spark):
    [(data,)] = collect_sorted_rows(
        encode_requests(
            spark, [(1, START_TIME, make_json_body(event_id="E1", note="x"))]
        ),
        "data",
    )
    assert list(json.loads(data).items()) == list(json.loads(make_json_body()).items())


def test_keep_event_id_publishes_caller_id_unchanged(spark):
    event_ids = [
        "E1",
        "",
        '["\\]',
        7,
        7.5,
        10**30,
        None,
        True,
        [],
        [" a", None],
        {"seq": {"n": None}},
        ABSENT,
    ]
    requests = [
        (request_id, START_TIME, make_json_body(event_id=event_id))
        for request_id, event_id in enumerate(event_ids)
    ]
    messages = collect_sorted_rows(
        encode_requests(spark, requests, keep_event_id=True), "request_id", "data"
    )
    assert [json.loads(data) for _, data in messages] == [
        json.loads(body) for *_, body in requests
    ]


def test_message_ids_are_unique_and_preserve_request_id_order(spark):
    request_ids = [-(2**63), -10, -9, 0, 9, 10, 2**63 - 1]
    messages = collect_sorted_rows(
        encode_requests(
            spark, [(n, START_TIME, make_json_body()) for n in request_ids]
        ),
        "message_id",
        "request_id",
    )
    assert list(dict(messages).values()) == request_ids


def test_event_ids_are_classified_by_json_value(spark):
    cases = {
        **dict.fromkeys(
            (b"\xff{", b"", b"[]", b"null", make_json_body().encode("utf-16-le")),
            ("undecodable", None),
        ),
        **{
            make_payload(event_id=v): ("generated", None)
            for v in (ABSENT, None, "", 0, 0.0, False, [], {})
        },
        **{
            make_payload(event_id=v): ("bad", None)
            for v in (True, [0], [[]], {"a": None})
        },
        **{
            make_payload(event_id=v): ("given", str(v))
            for v in ("0", " ", "true", "[1]", 7, -7, 7.5, 10**40)
        },
    }
    decoded_df = decode_messages(
        create_df(spark, MESSAGES, [("M", None, START_TIME, data) for data in cases])
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(decoded_df, "data", "id_kind", "event_id")
    } == cases


def test_fields_are_coerced_to_column_type_or_null(spark):
    data = make_payload(
        patient_id=12,
        modality=None,
        study_date=1.0,
        slice_thickness="-2",
        device_id=" d",
    )
    decoded_df = decode_messages(
        create_df(spark, MESSAGES, [("M", None, START_TIME, data)])
    )
    assert collect_sorted_rows(decoded_df, "complete", *RECORD_FIELDS) == [
        (True, "12", None, None, -2.0, " d")
    ]


def test_store_round_trips_through_payloads(spark, data_dir):
    replayed_df = encode_store_for_replay(spark, data_dir)
    expected = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT * FROM imaging_records")
        .to_arrow_table()
    )
    assert_same_rows(replayed_df.select(*RECORDS.columns), expected)
    for payload, keys, patient_id in collect_sorted_rows(
        replayed_df, "payload", "payload_keys", "patient_id"
    ):
        assert (
            keys.split(",") == list(json.loads(payload)) == ["event_id", *RECORD_FIELDS]
        )
        assert json.loads(payload)["patient_id"] == patient_id
