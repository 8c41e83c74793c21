"""End-to-end pipeline in a single job: requests -> intake -> topic -> worker -> store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scanlane.operators.audit import audit_worker
from scanlane.operators.codec import decode_messages
from scanlane.operators.outcomes import assign_event_id, to_first_deliveries
from scanlane.plans.intake import run_intake
from scanlane.plans.worker import Sinks, Worker
from scanlane.schemas import TTL_SECONDS
from scanlane.sources.folders import Folder
from scanlane.sources.warehouse import Warehouse


def run_flow(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    strict_dates: bool = False,
    keep_event_id: bool = False,
    ledger: str | None = None,
    ttl_seconds: int = TTL_SECONDS,
    outcomes: bool = True,
    audit: bool = True,
) -> Warehouse:
    """Run intake, then deliver each topic message once and write the records to `store`.

    The worker reads only the topic commits that no earlier run has checkpointed.

    Args:
        requests: Parquet table of raw requests.
        output: Root folder of the output tables.
        strict_dates: Also reject study dates that are not valid YYYY-MM-DD dates.
        keep_event_id: Publish the caller's event id. Without it, no record is treated as a duplicate.
        ledger: A shared ledger, or a table of marks to seed from. Defaults to `ledger` under the output folder.
        ttl_seconds: Deduplication window for a processed event id.
        outcomes: Write every delivery with its payload and outcome to `outcomes`.
        audit: Write the intake and worker steps to `audit`.
    """
    warehouse = Warehouse(spark, output)
    worker = Worker(
        warehouse,
        warehouse.ledger(ledger),
        Sinks(outcomes, store=True, audit=audit),
        ttl_seconds,
    )
    topic = warehouse.topic
    checkpoint = Folder(spark, warehouse.checkpoint("flow"))
    processed_commits = set(checkpoint.children())
    caught_up = processed_commits >= topic.commits().keys()
    run_intake(
        spark,
        requests,
        output,
        strict_dates=strict_dates,
        keep_event_id=keep_event_id,
        audit=audit,
    )
    pending_commits = {
        name: location
        for name, location in topic.commits().items()
        if name not in processed_commits
    }
    deliveries_df = to_first_deliveries(
        topic.read_commits(list(pending_commits.values()))
    )
    if caught_up and not keep_event_id:
        _process_without_dedup(deliveries_df, worker)
    else:
        worker.consume(deliveries_df)
    for name, location in pending_commits.items():
        checkpoint.write_note(name, location)
    return warehouse


def _process_without_dedup(deliveries_df: DataFrame, worker: Worker) -> None:
    """Store messages that intake has just published without event ids, which are all new, unique and valid.

    They need no classification, so staging and deduplication are skipped. The other tables are derived from the store.
    """
    warehouse = worker.warehouse
    store_existed = worker.warehouse.store.exists()
    records_df = assign_event_id(decode_messages(deliveries_df)).withColumnRenamed(
        "delivered_at", "processed_at"
    )
    warehouse.store.append(records_df, known_new=True)
    stored_df = (
        warehouse.store.around(deliveries_df, "delivered_at")
        if store_existed
        else warehouse.store.read()
    )
    if stored_df is None:
        return
    if store_existed:
        stored_df = stored_df.join(
            deliveries_df.select("message_id"), "message_id", "left_semi"
        )
    outcomes_df = stored_df.selectExpr(
        "*", "processed_at as delivered_at", "'processed' as outcome", "true as ack"
    )
    if worker.sinks.audit:
        warehouse.audit.written_by("worker").append(
            audit_worker(outcomes_df), known_new=True
        )
    if worker.sinks.outcomes:
        warehouse.outcomes.append(
            outcomes_df.withColumn("worker", lit(worker.label)), known_new=True
        )
