"""History tables used to reconstruct the marks that a ledger has released.

The ledger retains only the marks that its workers are expected to need. A delivery can still arrive later than
expected, and a new worker can start far behind the others. However, every mark can be derived from a row in
another table: either its worker's day-partitioned table, or the input used to bootstrap or restore the ledger.
A late delivery therefore costs a scan of a few narrow columns in the surrounding day partitions.

The ledger also tracks the partitions seen in those tables. If a late delivery needs a partition that has since
been moved or deleted, the job fails, because it could otherwise silently process an id twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from scanlane.functions.times import SECOND_US, timestamp_literal
from scanlane.operators.ledger import build_new_marks
from scanlane.schemas import LEDGER, MARKS, OUTCOMES, PAST_MARKS, STORE
from scanlane.sources.folders import Folder
from scanlane.sources.progress import ConsumerRegistry
from scanlane.sources.tables import (
    Table,
    conform_to_schema,
    get_daily_time_ranges,
    prune_day_partitions,
    read_table,
)

_TABLE_SPECS = {
    "outcomes": OUTCOMES,
    "store": STORE,
    "past_marks": PAST_MARKS,
    "given_marks": LEDGER,
}
_OPEN_ENDED = 2**63 - 1


class MarkHistory(NamedTuple):
    """A table from which some of a ledger's marks can be reconstructed.

    Attributes:
        kind: The table type: `outcomes`, `store`, `past_marks` or `given_marks`.
        ttl_seconds: The TTL of its marks. If the TTL changed between runs, the shortest is used,
            so that no record that should have been stored is skipped.
        worker: For an outcomes table, the worker whose rows are used.
        last_expiry_us: For an input used to bootstrap or restore the ledger, the expiry time of its last mark.
        days: The day partitions seen in the table so far.
    """

    kind: str
    path: str
    ttl_seconds: int = 0
    worker: str | None = None
    last_expiry_us: int = _OPEN_ENDED
    days: Sequence[str] = ()

    @property
    def is_one_piece(self) -> bool:
        """Whether this is an unpartitioned input. A worker's table with no partitions is just not written yet."""
        return not self.days and self.last_expiry_us != _OPEN_ENDED


class MissingHistoryError(Exception):
    """Raised when late deliveries cannot be deduplicated because the history `paths` they need are missing."""

    def __init__(self, paths: list[str]):
        super().__init__(
            f"late deliveries have to be checked against {', '.join(paths)}, which cannot be found; run move-history "
            "if that was moved, or forget-lost-history to go on at the risk of processing its ids again"
        )
        self.paths = paths


class HistoryRegistry:
    """Metadata about a ledger's history tables. Entries are retained when a worker deregisters."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self._notes = ConsumerRegistry(folder)

    def all(self) -> list[MarkHistory]:
        return [self._from_note(entry) for entry in self._notes.members().values()]

    def enter(self, history: MarkHistory) -> None:
        """Register a history and its current partitions. Call before committing a mark and after writing its row."""
        folder = Folder(self.spark, history.path)
        history = history._replace(path=folder.qualified)
        checkpoint = self._notes[self._name(history)]
        day_col = _TABLE_SPECS[history.kind].day
        registered = self._from_note(entry) if (entry := checkpoint.read()) else history
        partitions = (
            [name for name in folder.children() if name.startswith(f"{day_col}=")]
            if day_col
            else []
        )
        history = history._replace(
            ttl_seconds=min(history.ttl_seconds, registered.ttl_seconds),
            last_expiry_us=max(history.last_expiry_us, registered.last_expiry_us),
            days=sorted({*history.days, *registered.days, *partitions}),
        )
        if self._as_note(history) != entry:
            checkpoint.write(self._as_note(history))

    def lost(
        self, history: MarkHistory, time_ranges: Sequence[tuple[int, int]] | None = None
    ) -> list[str]:
        """Return the registered paths of a history that no longer exist, optionally limited to `time_ranges`."""
        folder = Folder(self.spark, history.path)
        if history.is_one_piece:
            return [] if folder.exists() else [history.path]
        days = (
            history.days
            if time_ranges is None
            else prune_day_partitions(
                _TABLE_SPECS[history.kind], time_ranges, history.days
            )
        )
        return [
            f"{history.path}/{day}"
            for day in sorted(set(days) - set(folder.children()))
        ]

    def move(self, old_path: str, new_path: str) -> None:
        """Repoint the histories at or under `old_path` to `new_path`. No files are moved."""
        old_path, new_path = (
            Folder(self.spark, path).qualified for path in (old_path, new_path)
        )
        sources = [
            history
            for history in self.all()
            if f"{history.path}/".startswith(f"{old_path}/")
        ]
        targets = [
            history._replace(path=new_path + history.path.removeprefix(old_path))
            for history in sources
        ]
        if not sources:
            raise ValueError(f"the ledger has no history under {old_path}")
        for history in targets:
            if self.lost(history) and not Folder(self.spark, history.path).exists():
                raise ValueError(f"{history.path} does not exist")
        for source, target in zip(sources, targets):
            self.enter(target)
            if source != target:
                self._notes.sign_off(self._name(source))

    def forget_lost(self) -> list[str]:
        """Deregister missing partitions and tables, and return their paths."""
        removed_paths = []
        for history in self.all():
            if missing_paths := self.lost(history):
                updated = history._replace(
                    days=[
                        day
                        for day in history.days
                        if f"{history.path}/{day}" not in missing_paths
                    ]
                )
                self._notes[self._name(history)].write(
                    None if updated.is_one_piece else self._as_note(updated)
                )
                removed_paths += missing_paths
        return sorted(set(removed_paths))

    def superseded(self) -> list[Folder]:
        return self._notes.superseded()

    def released_marks(
        self,
        time_range: tuple[int, int],
        released_us: int,
        deliveries: DataFrame | None = None,
    ) -> Iterator[DataFrame]:
        """Yield each history's marks that expired by `released_us` and can block a delivery in `time_range`.

        If `deliveries` is provided, only the partitions around the late ones are read, rather than the full range.
        Raises `MissingHistoryError` if a required partition is missing.
        """
        start_us, end_us = time_range
        late_ranges = [(start_us, min(end_us, released_us))]
        if deliveries is not None:
            late_ranges = get_daily_time_ranges(
                deliveries.filter(col("delivered_at") < timestamp_literal(released_us)),
                "delivered_at",
            )
        expiry_filter = col("expires_at").between(
            timestamp_literal(start_us + 1), timestamp_literal(released_us)
        )
        for history in self.all():
            ttl_us = history.ttl_seconds * SECOND_US
            scan_ranges = [
                (start - ttl_us, end + ttl_us)
                for start, end in late_ranges
                if start < history.last_expiry_us
            ]
            if scan_ranges and (missing_paths := self.lost(history, scan_ranges)):
                raise MissingHistoryError(missing_paths)
            if scan_ranges and (marks := self._marks(history, scan_ranges)) is not None:
                yield marks.filter(expiry_filter)

    def _marks(
        self, history: MarkHistory, time_ranges: list[tuple[int, int]]
    ) -> DataFrame | None:
        starts, ends = zip(*time_ranges)
        spec = _TABLE_SPECS[history.kind]
        start_ts = timestamp_literal(min(starts))
        end_ts = timestamp_literal(max(ends))
        if spec is LEDGER:
            seed_df = self.spark.read.parquet(history.path).select(*LEDGER.columns)
            return conform_to_schema(seed_df, MARKS).filter(
                col("processed_at") <= end_ts
            )
        if history.is_one_piece:
            df = read_table(self.spark, history.path, spec).filter(
                col(spec.time).between(start_ts, end_ts)
            )
        else:
            df = Table(self.spark, history.path, spec).within(time_ranges)
        if df is None or spec is PAST_MARKS:
            return df
        outcomes = (
            _records_to_outcomes(df)
            if spec is STORE
            else df.filter(col("worker") == history.worker)
        )
        return build_new_marks(outcomes, history.ttl_seconds)

    @cached_property
    def _output(self) -> str:
        """The ledger's parent folder. Its tables are registered by relative path, so it can be moved as a whole."""
        return self._notes.folder.parent.parent.qualified

    def _as_note(self, history: MarkHistory) -> dict:
        parent, _, name = history.path.rpartition("/")
        return history._replace(
            path=name if parent == self._output else history.path
        )._asdict()

    def _from_note(self, entry: dict) -> MarkHistory:
        history = MarkHistory(**entry)
        return (
            history
            if "/" in history.path
            else history._replace(path=f"{self._output}/{history.path}")
        )

    def _name(self, history: MarkHistory) -> str:
        identity = json.dumps(
            [history.kind, self._as_note(history)["path"], history.worker]
        )
        return sha256(identity.encode()).hexdigest()[:32]


def _records_to_outcomes(records: DataFrame) -> DataFrame:
    """Convert store records to outcomes. Externally written stores do not flag generated ids, so all ids count."""
    id_generated = coalesce("id_generated", lit(False))
    return records.withColumns(
        {
            "delivered_at": col("processed_at"),
            "outcome": lit("processed"),
            "id_generated": id_generated,
        }
    )
