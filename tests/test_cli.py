"""Tests for the command-line interface."""

import signal
import threading
import time

import pytest

from scanlane import cli
from scanlane.queries.catalog import all_queries
from scanlane.schemas import REQUESTS
from scanlane.sources.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    make_json_body,
    collect_sorted_rows,
    write_table,
)


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "output" in capsys.readouterr().out


@pytest.mark.parametrize("command", [["intake"], ["stream-intake", "--drain"]])
def test_options_are_passed_to_job(spark, tmp_path, output, command):
    rows = [
        (1, make_timestamp(), make_json_body()),
        (2, make_timestamp(), make_json_body(study_date="soon")),
    ]
    write_table(tmp_path / "landing" / "0.parquet", REQUESTS, rows)
    cli.main(
        [
            *command,
            str(tmp_path / "landing"),
            output,
            "--strict-dates",
            "--source",
            "ward",
        ]
    )
    assert collect_sorted_rows(Warehouse(spark, output).topic.read(), "message_id") == [
        ("ward-8000000000000001",)
    ]


def test_streaming_job_stops_gracefully_on_sigint(spark, tmp_path, output):
    original_handler = signal.getsignal(signal.SIGINT)

    def send_sigint_when_handler_installed():
        while signal.getsignal(signal.SIGINT) is original_handler:
            time.sleep(0.05)
        signal.raise_signal(signal.SIGINT)

    threading.Thread(target=send_sigint_when_handler_installed, daemon=True).start()
    cli.main(["stream-consumer", str(tmp_path / "topic"), output, "archive"])
    assert spark.streams.active == []


def test_secret_is_read_from_file(tmp_path):
    # Dummy secret used only in this test.
    (tmp_path / "key").write_bytes(b"made up\n")
    args = cli.build_parser().parse_args(["export", "in", "out", str(tmp_path / "key")])
    assert args.secret == b"made up"


def test_lists_queries_and_writes_query_results(spark, awkward_dir, output, capsys):
    cli.main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    cli.main(["query", "profile_store_columns", awkward_dir, "--output", output])
    assert spark.read.parquet(output).count() == 5
