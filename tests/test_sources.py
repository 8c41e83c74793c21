"""Tests for sink idempotency, crash recovery and staging data in the configured shared directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from scanlane.schemas import LOG_LINES, MESSAGES, RECORDS
from scanlane.sources.folders import Folder
from scanlane.sources.scratch import (
    get_shared_folder,
    stage,
    staged_result,
    staging_scope,
)
from scanlane.sources.tables import Table, arrival_partition
from scanlane.sources.topic import Topic
from scanlane.sources.versions import UpsertTable, VersionedTable
from tests.support import make_timestamp, create_df, collect_sorted_rows


def make_record(event_id, **offset):
    return (event_id, make_timestamp(**offset), "P1", "CT", None, 1.0, "D1")


def test_append_inserts_only_new_keys_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "records"), RECORDS)
    assert collect_sorted_rows(table.read()) == []
    table.append(
        create_df(spark, RECORDS, [make_record("a", days=0), make_record("b", days=1)])
    )
    first_day_files = set((tmp_path / "records" / "processed_day=2024-01-01").iterdir())
    table.append(
        create_df(
            spark,
            RECORDS,
            [make_record("b", days=1), make_record("b", days=1, hours=23)],
        )
    )
    assert collect_sorted_rows(table.read(), "event_id", "processed_day") == [
        ("a", make_timestamp().date()),
        ("b", make_timestamp(days=1).date()),
        ("b", make_timestamp(days=1).date()),
    ]
    assert (
        set((tmp_path / "records" / "processed_day=2024-01-01").iterdir())
        == first_day_files
    )


def test_append_ignores_uncommitted_files_from_killed_write(spark, tmp_path):
    lines_df = create_df(spark, LOG_LINES, [("a.log", 1, "text")])
    lines_df.write.parquet(str(tmp_path / "done"))
    pending_dir = (
        tmp_path
        / "lines"
        / arrival_partition()
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
    )
    shutil.copytree(tmp_path / "done", pending_dir)
    table = Table(spark, str(tmp_path / "lines"), LOG_LINES)
    table.append(lines_df)
    assert collect_sorted_rows(table.read()) == [("a.log", 1, "text")]


def test_late_row_does_not_scan_intermediate_partitions(spark, output):
    table = Table(spark, output, RECORDS)
    table.append(
        create_df(spark, RECORDS, [make_record("a", days=day) for day in range(9)])
    )
    pruned_df = table.around(
        create_df(spark, RECORDS, [make_record("b", days=0), make_record("b", days=8)])
    )
    assert len(pruned_df.inputFiles()) == 2


def test_next_append_restores_missing_manifest_entry(spark, output, monkeypatch):
    topic = Topic(spark, output)
    messages_df = create_df(spark, MESSAGES, [("M", 1, make_timestamp(), b"{}")])
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_note", lambda *_: None)
        topic.append(messages_df)
    topic.append(messages_df)
    commit_paths = [row.value for row in spark.read.text(topic.manifest.path).collect()]
    assert (
        collect_sorted_rows(topic.read_commits(commit_paths))
        == collect_sorted_rows(topic.read())
        == collect_sorted_rows(messages_df)
    )


def test_failed_snapshot_write_keeps_previous_version_current(spark, output):
    table = VersionedTable(spark, output)
    assert table.read() is None
    table.write(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.write(
            spark.range(100).filter("if(id = 99, raise_error('disk full'), true)")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert table.write(spark.range(1))
    assert not table.write(spark.range(5), version=1)
    assert collect_sorted_rows(table.history(), "version", "id") == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_retire_removes_only_own_superseded_snapshots(spark, output):
    VersionedTable(spark, output).write(spark.range(1))
    table = VersionedTable(spark, output)
    for _ in range(3):
        table.write(spark.range(1))
        table.retire(keep=2)
    assert list(table.versions()) == [0, 2, 3]


def test_large_upsert_table_accumulates_changes_before_compaction(spark, output):
    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, output, merge, rewrite_bytes=0, max_changes=2)
    for version in (0, 1, 1, 2, 3, 3, 4):
        table.write(spark.range(2).selectExpr("id", "1L as n"), version)
        assert collect_sorted_rows(table.read()) == [(0, version + 1), (1, version + 1)]
    assert list(table.versions().values()) == [
        "snapshot",
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]


def test_staged_tables_persist_in_shared_folder_until_scope_exits(spark):
    shared_dir = Path(
        urlparse(spark.conf.get("spark.checkpoint.dir", get_shared_folder(spark))).path
    )
    outer_df = stage(spark.range(1))
    with staging_scope():
        file = Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)
        assert file.exists() and shared_dir in file.parents
    assert not file.exists()
    assert outer_df.count() == 1


def test_staged_result_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @staged_result
    def step(df):
        staged_df = stage(df)
        intermediate_files.extend(
            Path(urlparse(file).path) for file in staged_df.inputFiles()
        )
        return staged_df.filter("id > 0")

    assert collect_sorted_rows(step(spark.range(2))) == [(1,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
