"""Tests that intake receipts stay accurate during topic outages and after a mid-run crash."""

from pathlib import Path

import pytest

from scanlane.operators.receipts import PUBLISH_FAILED_MESSAGE, get_current_receipts
from scanlane.plans import upkeep
from scanlane.plans.intake import republish_missing, run_intake
from scanlane.plans.publishing import Publisher
from scanlane.schemas import REQUESTS
from scanlane.sources.topic import Topic
from scanlane.sources.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    make_json_body,
    collect_sorted_rows,
    write_table,
)

PUBLISHED_RECEIPTS = [(1, "published", None), (2, "published", None)]
FAILED_RECEIPTS = [
    (1, "error", PUBLISH_FAILED_MESSAGE),
    (2, "error", PUBLISH_FAILED_MESSAGE),
]


@pytest.fixture
def requests(tmp_path):
    return write_table(
        tmp_path / "requests.parquet",
        REQUESTS,
        [
            (1, make_timestamp(), make_json_body()),
            (2, make_timestamp(), make_json_body()),
            (3, make_timestamp(), None),
        ],
    )


@pytest.fixture
def intake(spark, requests, output, monkeypatch):
    """Return a function that runs intake with the given Topic methods patched."""

    def run(**overrides):
        with monkeypatch.context() as patch:
            for name, method in overrides.items():
                patch.setattr(Topic, name, method)
            return run_intake(spark, requests, output)

    return run


def down(*_, **__):
    raise OSError("connection refused")


def read_current_receipts(warehouse):
    return collect_sorted_rows(
        get_current_receipts(warehouse.receipts.read()),
        "request_id",
        "status",
        "message",
    )


def test_unwritable_topic_produces_error_receipts_until_fixed(
    spark, requests, output, intake
):
    blocking_file = Path(output, "topic")
    blocking_file.parent.mkdir()
    blocking_file.write_text(
        "a file where the topic's folder belongs, made up for the test"
    )
    intake()
    warehouse = intake()
    assert read_current_receipts(warehouse) == FAILED_RECEIPTS
    audit_rows = collect_sorted_rows(
        warehouse.audit.read(), "request_id", "action", "error"
    )
    assert [row[:2] for row in audit_rows] == [
        (n, "failed_to_publish_event") for n in (1, 1, 2, 2)
    ]
    assert all("topic" in error for *_, error in audit_rows)
    blocking_file.unlink()
    assert (
        read_current_receipts(republish_missing(spark, requests, output))
        == PUBLISHED_RECEIPTS
        == read_current_receipts(intake())
    )
    assert collect_sorted_rows(warehouse.topic.read(), "request_id") == [(1,), (2,)]
    assert collect_sorted_rows(warehouse.quarantine.read(), "request_id") == [(3,)]
    assert not list(Path(output, "intents").iterdir())


def test_write_that_fails_after_commit_is_reported_as_published(intake):
    original_append = Topic.append
    warehouse = intake(
        append=lambda *args, **kwargs: original_append(*args, **kwargs) or down()
    )
    assert (
        collect_sorted_rows(
            warehouse.receipts.read(), "request_id", "status", "message"
        )
        == PUBLISHED_RECEIPTS
    )
    assert (
        read_current_receipts(intake(append=down, around=down)) == PUBLISHED_RECEIPTS
        and warehouse.audit.read().isEmpty()
    )


def test_open_intent_from_crashed_run_is_resolved_without_original_requests(
    spark, output, intake, fail_once, new_run
):
    fail_once("receipts")
    with pytest.raises(OSError, match="disk full"):
        intake()
    new_run()
    warehouse = Warehouse(spark, output)
    Publisher(warehouse, publish=down).answer_open_intents()
    assert (
        read_current_receipts(warehouse) == PUBLISHED_RECEIPTS
        and warehouse.topic.read().count() == 2
    )
    assert (
        upkeep.list_superseded(spark, output)
        == [str(path) for path in Path(output, "intents").iterdir()]
        != []
    )


def test_job_cancellation_is_not_treated_as_outage(spark, output, intake):
    def raise_cancelled(*_, **__):
        raise RuntimeError(
            "[SPARK_JOB_CANCELLED] Job 7 cancelled because the query was stopped"
        )

    with pytest.raises(RuntimeError, match="cancelled"):
        intake(append=raise_cancelled)
    assert (
        read_current_receipts(Warehouse(spark, output)) == []
        and read_current_receipts(intake()) == PUBLISHED_RECEIPTS
    )


def test_rerun_does_not_republish_consumed_and_trimmed_messages(intake):
    topic = intake().topic
    topic.advance("store", 1)
    topic.trim()
    assert intake().topic.read().isEmpty()
