"""The jobs' output location: a root folder with a fixed path for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane import schemas
from scanlane.schemas import TableSpec
from scanlane.sources.ledger import Ledger
from scanlane.sources.tables import Table
from scanlane.sources.topic import Topic
from scanlane.sources.versions import VersionedTable


class Warehouse:
    """The tables under one root folder. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.topic = Topic(spark, self.path("topic"))
        self.quarantine = self.table("quarantine", schemas.QUARANTINE)
        self.receipts = self.table("receipts", schemas.RECEIPTS)
        self.repairs = self.table("repairs", schemas.REPAIRS)
        self.outcomes = self.table("outcomes", schemas.OUTCOMES)
        self.past_marks = self.table("past_marks", schemas.PAST_MARKS)
        self.scores = self.table("scores", schemas.SCORES)
        self.retries = self.table("retries", schemas.DELIVERIES)
        self.dead_letters = self.table("dead_letters", schemas.DEAD_LETTERS)
        self.store = self.table("store", schemas.STORE)
        self.store_quarantine = self.table("store_quarantine", schemas.STORE_QUARANTINE)
        self.audit = self.table("audit", schemas.AUDIT)
        self.batch_audit = self.table("batch_audit", schemas.BATCH_AUDIT)
        self.unparsed_lines = self.table("unparsed_lines", schemas.LOG_LINES)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(name), spec)

    def versioned(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def ledger(self, location: str | None = None) -> Ledger:
        """Open the shared ledger at `location`, or this warehouse's own; see `Ledger.open`."""
        return Ledger.open(self.spark, location, self.path("ledger"))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the next snapshot of a versioned table and read it back."""
        table = self.versioned(name)
        table.write(df)
        return self.spark.read.schema(df.schema).parquet(*table.paths())

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self.path(f"checkpoints/{job_name}")
