"""Command-line interface. Each job's arguments and help text are generated from its signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import re
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanlane.plans import (
    analytics,
    backfill,
    bulk_load,
    erasure,
    flow,
    increments,
    intake,
    store,
    upkeep,
    worker,
)
from scanlane.queries.catalog import all_queries
from scanlane.session import build_session
from scanlane.streaming import deadlines, monitors, subscriptions
from scanlane.streaming.intake import start_intake
from scanlane.streaming.worker import start_live_worker, start_replay_worker


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run one of the built-in queries.

    Args:
        name: Query name; see `list-queries` for the available queries.
        data_dir: Directory containing the input tables as `<table>.parquet`.
        output: New directory to write the result to as Parquet. If omitted, the first rows are printed.
    """
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; see list-queries")
    result = queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


JOBS: dict[str, Callable] = {
    "intake": intake.run_intake,
    "preview-date-rule": intake.preview_date_rule,
    "republish": intake.republish_missing,
    "repair-quarantine": intake.repair_quarantine,
    "load-json-lines": bulk_load.load_json_lines,
    "worker": worker.run_worker,
    "increment": increments.run_increment,
    "drain-topic": worker.drain_topic,
    "triage": worker.triage_rejections,
    "score": worker.score_deliveries,
    "score-by-table": worker.score_by_table,
    "flow": flow.run_flow,
    "reload-day": store.reload_day,
    "merge": store.merge_deliveries,
    "compact-merged": store.compact_merged_store,
    "compact": store.compact_records,
    "revalidate": store.quarantine_records,
    "export": store.export_pseudonymized,
    "publish-store": store.publish_store,
    "erase": erasure.erase_patients,
    "create-ledger": upkeep.create_ledger,
    "compact-ledger": upkeep.compact_ledger,
    "register-worker": upkeep.register_worker,
    "sign-off-worker": upkeep.sign_off_worker,
    "list-workers": upkeep.list_workers,
    "list-histories": upkeep.list_histories,
    "move-history": upkeep.move_history,
    "forget-lost-history": upkeep.forget_lost_history,
    "snapshot-ledger": upkeep.snapshot_ledger,
    "advance-snapshot": upkeep.advance_snapshot,
    "restore-ledger": store.restore_ledger,
    "subscribe": upkeep.subscribe,
    "unsubscribe": upkeep.unsubscribe,
    "list-subscriptions": upkeep.list_subscriptions,
    "trim-topic": upkeep.trim_topic,
    "list-superseded": upkeep.list_superseded,
    "backfill-intake": backfill.backfill_intake,
    "backfill-logs": backfill.backfill_logs,
    "sketch-patients": analytics.save_patient_sketches,
    "build-id-filter": analytics.save_id_filter,
    "train-modality": analytics.train_modality_model,
    "forecast": analytics.forecast_traffic,
    "group-devices": analytics.group_devices,
    "stream-intake": start_intake,
    "stream-worker": start_live_worker,
    "stream-replay-worker": start_replay_worker,
    "stream-subscription": subscriptions.start_subscription,
    "stream-consumer": subscriptions.start_consumer,
    "stream-intake-rates": monitors.start_intake_rates,
    "stream-redelivery-alerts": monitors.start_redelivery_alerts,
    "stream-patients": monitors.start_patient_latest,
    "stream-sessions": monitors.start_device_sessions,
    "stream-deadlines": deadlines.start_deadline_watch,
    "heartbeat": deadlines.send_heartbeat,
    "query": run_query,
}

# Argument parsers keyed by type annotation. Parameters of other types,
# such as the SparkSession, are not exposed on the command line.
_ARG_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "bytes": lambda path: Path(path).read_bytes().rstrip(b"\r\n"),
    "Model": pkgutil.resolve_name,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scanlane")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).partition("\nArgs:")[0]
        _add_arguments(
            subparsers.add_parser(
                name, help=_docstring_summary(job), description=description
            ),
            job,
        )
    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    param_docs = dict(
        re.findall(r"^    (\w+): (.*)", inspect.getdoc(job), re.MULTILINE)
    )
    for name, parameter in inspect.signature(job).parameters.items():
        type_name = parameter.annotation.removesuffix(" | None")
        default = parameter.default
        if type_name == "bool":
            arg_options = {"action": argparse.BooleanOptionalAction}
        elif type_name in _ARG_PARSERS:
            arg_options = {"type": _ARG_PARSERS[type_name]}
        else:
            continue
        if default is parameter.empty:
            parser.add_argument(name, help=param_docs[name], **arg_options)
        else:
            help_text = (
                param_docs[name]
                if default is None
                else f"{param_docs[name]} Default: {default}."
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help=help_text,
                **arg_options,
            )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    if command == "list-queries":
        for name, query in all_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return
    result = JOBS[command](
        SparkSession.getActiveSession() or build_session(master), **args
    )
    if isinstance(result, StreamingQuery):
        _run_until_stopped(result)
    elif isinstance(result, list):
        for line in result:
            print(line)


def _run_until_stopped(query: StreamingQuery) -> None:
    """Block until the streaming query terminates, stopping it cleanly on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
