"""Tests for per-subscription offsets and trimming of commits that every subscription has consumed."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scanlane.plans import upkeep
from scanlane.schemas import MESSAGES
from scanlane.session import run_concurrently
from scanlane.sources.topic import Topic
from scanlane.sources.warehouse import Warehouse
from scanlane.streaming.replay import caught_up
from scanlane.streaming.subscriptions import (
    get_inbox_table,
    start_consumer,
    start_subscription,
)
from tests.support import make_timestamp, create_df, collect_sorted_rows


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


def publish(topic, *message_ids):
    for message_id in message_ids:
        topic.append(
            create_df(
                topic.spark, MESSAGES, [(message_id, None, make_timestamp(), b"")]
            ),
            known_new=True,
        )


def concat_message_ids(table):
    return "".join(
        message_id for (message_id,) in collect_sorted_rows(table.read(), "message_id")
    )


def test_interrupted_poll_resumes_exactly_once_without_rereading_old_commits(
    spark, warehouse, monkeypatch
):
    topic = warehouse.topic
    topic.subscribe("store")
    publish(topic, "A", "A")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Topic, "advance", lambda *_: 1 / 0)
        start_subscription(
            spark, topic.path, warehouse.root, "store", drain=True
        ).awaitTermination()
    for file in Path(topic.path).rglob("*.parquet"):
        file.write_text("damaged, made up for the test")
    publish(topic, "B", "C", "D")
    with caught_up(
        start_subscription(spark, topic.path, warehouse.root, "store", max_commits=2)
    ) as query:
        publish(topic, "E")
        query.processAllAvailable()
    assert concat_message_ids(
        get_inbox_table(warehouse, "store")
    ) == "AABCDE" and topic.offsets() == {"store": 6}
    partitions = sorted(
        path.name for path in Path(get_inbox_table(warehouse, "store").path).iterdir()
    )
    assert partitions == ["after=0", "after=2", "after=4", "after=5"]
    assert len(topic.subscriptions["store"].folder.children()) == 2


def test_trim_removes_only_fully_consumed_commits_and_never_resets_offsets(
    spark, warehouse
):
    topic = warehouse.topic
    publish(topic, "A", "B", "C")
    topic.trim()
    upkeep.subscribe(spark, warehouse.root, "archive")
    topic.advance("store", 3)
    topic.trim()
    assert concat_message_ids(topic) == "ABC"
    topic.advance("archive", 1)
    topic.trim()
    assert concat_message_ids(topic) == "BC"
    assert upkeep.list_subscriptions(spark, warehouse.root) == [
        "archive offset=1 behind=2",
        "store offset=3 behind=0",
    ]
    upkeep.unsubscribe(spark, warehouse.root, "archive")
    topic.trim()
    publish(topic, "D")
    assert (
        concat_message_ids(topic),
        topic.last_offset(),
        topic.subscribe("newcomer"),
    ) == ("D", 4, 3)


def test_out_of_order_manifest_entries_advance_offset_only_to_first_gap(warehouse):
    topic, offsets = warehouse.topic, []
    for batch in ([2], [3], [1], [1], [4], []):
        assert len(topic.take("worker", batch)) == len(batch)
        offsets.append(topic.offsets()["worker"])
    assert offsets == [0, 0, 0, 0, 3, 4] and topic.take("worker", [4]) == []


def test_trimmed_commits_from_earlier_run_are_listed_but_not_deleted(
    spark, warehouse, new_run
):
    publish(warehouse.topic, "A", "B")
    warehouse.topic.advance("store", 1)
    new_run()
    upkeep.trim_topic(spark, warehouse.root)
    superseded_paths = [
        Path(path) for path in upkeep.list_superseded(spark, warehouse.root)
    ]
    assert [path.name for path in superseded_paths] == ["commit=1"] * 2 and all(
        map(Path.exists, superseded_paths)
    )
    assert list(warehouse.topic.commits()) == ["commit=2"]


def test_concurrent_publishers_write_contiguous_offsets_readable_by_file_consumer(
    spark, warehouse
):
    run_concurrently(
        spark,
        *(
            lambda message_id=message_id: publish(warehouse.topic, message_id)
            for message_id in "ABCDEF"
        )
    )
    start_consumer(
        spark, warehouse.topic.path, warehouse.root, "files", drain=True
    ).awaitTermination()
    assert (
        warehouse.topic.last_offset() == 6
        and concat_message_ids(get_inbox_table(warehouse, "files")) == "ABCDEF"
    )
