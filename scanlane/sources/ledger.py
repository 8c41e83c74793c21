"""The deduplication store shared by all workers: processed-id marks in numbered, immutable Parquet folders.

- **Commits use optimistic concurrency.** Only one writer can claim the next version number. A worker that finds
  commits newer than its snapshot compares their marks with its own, and loses only the conflicting ids.
- **Small commits are merged** by size-tiered compaction, eight at a time, so a lookup opens a few dozen folders
  regardless of the number of batches. Each commit includes a manifest of the folders that make up the ledger.
- **Large commits and merges are bucketed by id**, so a lookup shuffles only its own ids and not the stored marks.
- **Marks are released (evicted) only by omitting them from a merge**, and only once every registered worker has
  passed their expiry. One worker's progress never hides a mark from another.
- **Releasing marks does not change outcomes.** Each commit records a release watermark. Deliveries older than
  the watermark are also checked against the source tables of the released marks; see `histories`.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from time import time
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from scanlane.functions.times import EARLIEST_US, timestamp_literal, utc_day
from scanlane.operators.ledger import find_conflicting_ids
from scanlane.schemas import LEDGER, MARKS
from scanlane.session import run_with_metrics
from scanlane.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from scanlane.sources.folders import Folder
from scanlane.sources.histories import HistoryRegistry, MarkHistory
from scanlane.sources.progress import ConsumerRegistry
from scanlane.sources.scratch import stage
from scanlane.sources.tables import by_day, conform_to_schema, empty_table
from scanlane.sources.versions import VersionedTable

# Target number of marks per bucket. Versions that fit in one bucket are not bucketed.
BUCKET_SETTING = "spark.scanlane.marksPerBucket"
_DEFAULT_MARKS_PER_BUCKET = 2_000_000

# Pins expire after this long, on the assumption that the job holding them was killed.
_PIN_SECONDS = 7 * 86_400
_TIER_BITS = 3
_STORED_DDL = f"{MARKS.ddl}, {MARKS.day} date"
_VERSION_PATTERN = re.compile(r"version=(\d+)")


class LedgerVersion(NamedTuple):
    """Metadata for one commit: its mark count, expiry range and bucket count.

    `released_us` is the release watermark: no mark released by this or an earlier commit expires after it.
    """

    number: int
    marks: int = 0
    first_expiry_us: int = EARLIEST_US
    last_expiry_us: int = EARLIEST_US
    buckets: int = 1
    released_us: int = EARLIEST_US


def released_through(versions: Sequence[LedgerVersion]) -> int:
    """Return the release watermark, from which point these versions hold every mark that can block a delivery."""
    return versions[-1].released_us if versions else EARLIEST_US


def find_full_tier(versions: Sequence[LedgerVersion]) -> list[LedgerVersion]:
    """Return the first size tier with at least eight versions, or an empty list. Tiers span a factor of eight."""
    tiers = defaultdict(list)
    for version in versions:
        tiers[(version.marks.bit_length() - 1) // _TIER_BITS].append(version)
    return next((tier for tier in tiers.values() if len(tier) >= 2**_TIER_BITS), [])


class CommitConflictError(Exception):
    """Raised when other workers marked some of the same `ids` first. `versions` includes their commits."""

    def __init__(self, versions: list[LedgerVersion], ids: DataFrame):
        super().__init__("other workers marked some of these ids first")
        self.versions, self.ids = versions, ids


class Ledger:
    """A folder of versions that any number of workers can read and append to concurrently, each within a `turn`.

    `given` lists the paths of an external table of seed marks, which are treated as stored marks and
    included in the first version.
    """

    def __init__(self, spark: SparkSession, path: str, given: Sequence[str] = ()):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.given = (
            conform_to_schema(spark.read.parquet(*given).select(*LEDGER.columns), MARKS)
            if given
            else None
        )
        self._given_paths = given
        self.workers = ConsumerRegistry(self.folder / "_workers")
        self.histories = HistoryRegistry(self.folder / "_histories")
        self._pins = self.folder / "_pins"

    @classmethod
    def open(
        cls, spark: SparkSession, location: str | None, default: str | None = None
    ) -> Ledger:
        """Open the ledger at `location`, or if that is None, the one at `default`, which need not exist yet.

        If `location` is a plain or versioned table of marks instead, it is used as a read-only seed for the
        ledger at `default`. Any other location is an error: treating it as an empty ledger would allow
        every id to be processed again.
        """
        if location is None:
            return cls(spark, default)
        if any(map(_VERSION_PATTERN.fullmatch, Folder(spark, location).children())):
            return cls(spark, location)
        if default is None:
            raise ValueError(f"{location} is not a ledger")
        try:
            return cls(
                spark, default, VersionedTable(spark, location).paths() or [location]
            )
        except AnalysisException as exc:
            raise ValueError(f"{location} holds no readable marks") from exc

    def versions(self) -> list[LedgerVersion]:
        """Return the versions that currently make up the ledger, oldest first."""
        while numbers := self._numbers():
            if manifest := self._version(numbers[-1]).read_note(
                f"_contents-{numbers[-1]}"
            ):
                return [LedgerVersion(*fields) for fields in json.loads(manifest)]
            if numbers == self._numbers():
                raise ValueError(
                    f"version {numbers[-1]} of {self.folder.path} is damaged"
                )
        return []

    def read(self, versions: Sequence[LedgerVersion] | None = None) -> DataFrame:
        """Return all unreleased marks in `versions`, which defaults to the current snapshot."""
        marks = self.outlasting(EARLIEST_US, versions)
        return empty_table(self.spark, MARKS) if marks is None else marks

    def outlasting(
        self, cutoff_us: int, versions: Sequence[LedgerVersion] | None = None
    ) -> DataFrame | None:
        """Return the marks in `versions` (default: current) expiring after `cutoff_us`, or None if none can exist."""
        marks = self._scan(self.versions() if versions is None else versions, cutoff_us)
        if self.given is None:
            return marks
        seed_marks = self.given.filter(col("expires_at") > timestamp_literal(cutoff_us))
        return seed_marks if marks is None else marks.unionByName(seed_marks)

    def blocking(
        self,
        time_range: tuple[int, int] | None,
        versions: Sequence[LedgerVersion],
        deliveries: DataFrame | None = None,
    ) -> DataFrame | None:
        """Return the marks, released or not, that can block a delivery in `time_range`, or None if none can exist.

        Released marks are looked up only if the range starts before the release watermark, and only around the
        timestamps of `deliveries`, if provided. Raises `MissingHistoryError` if they cannot be reconstructed.
        """
        if time_range is None:
            return None
        retained_marks = self.outlasting(time_range[0], versions)
        released_us = released_through(versions)
        mark_dfs = [] if retained_marks is None else [retained_marks]
        if time_range[0] < released_us:
            mark_dfs += self.histories.released_marks(
                time_range, released_us, deliveries
            )
        return reduce(DataFrame.unionByName, mark_dfs) if mark_dfs else None

    def positions(self) -> dict[str, int]:
        """Return the time up to which each registered worker has processed deliveries."""
        return {
            name: state["position_us"]
            for name, state in self.workers.members().items()
            if "position_us" in state
        }

    def horizon(self) -> int:
        """Return the earliest worker position. Marks expiring by then can be released; without workers, none can."""
        return min(self.positions().values(), default=EARLIEST_US)

    def register(self, worker: str, position_us: int) -> None:
        """Record a worker's position. Marks that expire after it are retained until it advances or deregisters."""
        self.workers[worker].write({"position_us": position_us})

    @contextmanager
    def turn(
        self, worker: str = "upkeep", time_range: tuple[int, int] | None = None
    ) -> Iterator[None]:
        """Prevent other jobs from deleting any folder that the block may read.

        The worker's position is set to the start of `time_range`, and advances to its end if the block succeeds.
        Without a time range, the position is unchanged.
        """
        positions = (
            time_range or [(self.workers[worker].read() or {}).get("position_us")] * 2
        )
        start_state, end_state = (
            {} if position is None else {"position_us": position}
            for position in positions
        )
        self.workers[worker].write(
            {**start_state, "reading": [version.number for version in self.versions()]}
        )
        try:
            yield
        except Exception:
            self.workers[worker].write(start_state)
            raise
        self.workers[worker].write(end_state)
        self._discard_superseded()

    @contextmanager
    def pinned(self) -> Iterator[list[LedgerVersion]]:
        """Yield the current versions and retain their folders during the block, even if merged. For read-only jobs.

        A reader is not a worker and does not delay the release of marks. Without write access, it reads unprotected.
        """
        while versions := self.versions():
            pin_id = uuid4().hex
            pin = {
                "numbers": [version.number for version in versions],
                "until": time() + _PIN_SECONDS,
            }
            with suppress(OSError, Py4JJavaError):
                self._pins.write_note(pin_id, json.dumps(pin))
            try:
                # From this point, any job that sees these versions as superseded also sees the pin.
                if set(versions) <= set(self.versions()):
                    yield versions
                    return
            finally:
                (self._pins / pin_id).discard()
                self._discard_superseded()
        yield []

    def add(
        self,
        marks: DataFrame,
        basis: Sequence[LedgerVersion] | None = None,
        *,
        after_us: int | None = EARLIEST_US,
        release: bool = False,
        expected: int = 0,
        released_us: int = EARLIEST_US,
    ) -> None:
        """Commit the marks that are not already stored. An empty commit creates a version only in a new ledger.

        Deduplicates against stored marks that expire after `after_us`; pass None if there are no duplicates.
        Raises `CommitConflictError`, and commits nothing, if a mark conflicts with one not in the `basis` snapshot.
        With `release`, the same commit drops the versions that have fully expired for every worker.
        If the `expected` mark count is large, the marks are bucketed on write instead of at the next merge.
        `released_us` indicates that marks expiring by then were omitted and can be found in a history table.
        """
        versions = self.versions() if basis is None else basis
        marks = conform_to_schema(marks, MARKS)
        if (
            after_us is not None
            and (stored_marks := self._scan(versions, after_us)) is not None
        ):
            marks = stage(marks)
            marks = marks.join(
                stored_marks.join(marks, "event_id", "left_semi"),
                list(MARKS.key),
                "left_anti",
            )
        if not versions and self.given is not None:
            marks = marks.unionByName(self.given.distinct())
            expected = expected + self._enter_given()
        self._commit(
            marks,
            self._buckets_for(expected),
            released_us=released_us,
            basis=basis,
            release=release,
        )

    def merge_small(self, release: bool = False) -> None:
        """Merge each size tier with at least eight versions. With `release`, also drop fully expired versions."""
        while True:
            versions = self.versions()
            horizon = self.horizon() if release else EARLIEST_US
            expired = [
                version
                for version in versions
                if version.marks and version.last_expiry_us <= horizon
            ]
            if not (to_merge := expired or find_full_tier(versions)):
                return
            self._merge(to_merge, horizon)

    def compact(self) -> int:
        """Merge all versions into one, dropping marks that have expired for every worker, and return that horizon."""
        while True:
            # Read the versions first, so that a worker that registers in between cannot have marks in them.
            versions, horizon = self.versions(), self.horizon()
            has_expired_marks = any(
                version.marks and version.first_expiry_us <= horizon
                for version in versions
            )
            is_compacted = not has_expired_marks and [
                version.buckets for version in versions
            ] == [self._buckets(versions, horizon)]
            if is_compacted or self._merge(versions, horizon):
                return horizon

    def superseded(self) -> list[Folder]:
        """Return the merged or released version folders that no running job can still need."""
        # List the folders first, so that a version committed in between is not mistaken for a superseded one.
        obsolete = set(self._numbers()) - {
            version.number for version in self.versions()
        }
        for state in self.workers.members().values() if obsolete else ():
            if (in_use := state.get("reading")) is not None:
                obsolete = {
                    number
                    for number in obsolete - set(in_use)
                    if number < max(in_use, default=0)
                }
        for pin_json in map(
            self._pins.read_note, self._pins.children() if obsolete else ()
        ):
            if pin_json and (pin := json.loads(pin_json))["until"] > time():
                obsolete -= set(pin["numbers"])
        return [self._version(number) for number in sorted(obsolete)]

    def _enter_given(self) -> int:
        """Register the seed table as a history and return its mark count."""
        count, last_expiry_us = self.given.agg(
            F.count("expires_at"), unix_micros(F.max("expires_at"))
        ).first()
        for path in self._given_paths if count else ():
            self.histories.enter(
                MarkHistory("given_marks", path, last_expiry_us=last_expiry_us)
            )
        return count

    def _discard_superseded(self) -> None:
        for folder in self.superseded():
            folder.discard()

    def _numbers(self) -> list[int]:
        matches = [_VERSION_PATTERN.fullmatch(name) for name in self.folder.children()]
        if not all(matches):
            raise ValueError(
                f"{self.folder.path} holds something other than ledger versions"
            )
        return sorted(int(match[1]) for match in matches)

    def _version(self, number: int) -> Folder:
        return self.folder / f"version={number}"

    def _scan(
        self, versions: Collection[LedgerVersion], cutoff_us: int = EARLIEST_US
    ) -> DataFrame | None:
        live_versions = [
            version for version in versions if version.last_expiry_us > cutoff_us
        ]
        marks = None
        if unbucketed_paths := [
            f"{self.folder.path}/version={version.number}"
            for version in live_versions
            if version.buckets == 1
        ]:
            marks = (
                self.spark.read.schema(_STORED_DDL)
                .parquet(*unbucketed_paths)
                .select(*MARKS.columns, MARKS.day)
            )
        for version in live_versions:
            if version.buckets > 1:
                folder = self._version(version.number)
                bucketed_df = read_bucketed(
                    folder, _STORED_DDL, "event_id", version.buckets, [MARKS.day]
                )
                marks = bucketed_df if marks is None else marks.unionByName(bucketed_df)
        # Marks are clustered by day, so that column's statistics allow data skipping with any timestamp encoding.
        is_unexpired = (col(MARKS.day) >= utc_day(timestamp_literal(cutoff_us))) & (
            col("expires_at") > timestamp_literal(cutoff_us)
        )
        return None if marks is None else marks.filter(is_unexpired).drop(MARKS.day)

    def _buckets(self, versions: Sequence[LedgerVersion], horizon_us: int) -> int:
        return self._buckets_for(
            sum(
                version.marks
                for version in versions
                if version.last_expiry_us > horizon_us
            )
        )

    def _buckets_for(self, num_marks: int) -> int:
        marks_per_bucket = int(
            self.spark.conf.get(BUCKET_SETTING, str(_DEFAULT_MARKS_PER_BUCKET))
        )
        return min(max(-(-num_marks // marks_per_bucket), 1), MAX_BUCKETS)

    def _merge(self, versions: Sequence[LedgerVersion], horizon_us: int) -> bool:
        marks = self._scan(versions, horizon_us)
        num_buckets = self._buckets(versions, horizon_us)
        return self._commit(
            marks,
            num_buckets,
            replaces=versions,
            released_us=_get_release_watermark(versions, horizon_us),
        )

    def _commit(
        self,
        marks: DataFrame | None,
        num_buckets: int = 1,
        *,
        replaces: Collection[LedgerVersion] = (),
        released_us: int = EARLIEST_US,
        basis: Sequence[LedgerVersion] | None = None,
        release: bool = False,
    ) -> bool:
        """Commit the marks as the next version. Return False if another job already replaced any of `replaces`."""
        staging_dir = self.folder.new_child("_draft")
        try:
            staged_version = (
                LedgerVersion(0)
                if marks is None
                else _write(marks, staging_dir, num_buckets)
            )
            while True:
                current = self.versions()
                if not set(replaces) <= set(current) or (
                    current and not staged_version.marks and not replaces
                ):
                    return not replaces
                if basis is not None:
                    self._check(staging_dir, current, basis)
                    basis = current
                number, horizon = current[-1].number + 1 if current else 0, (
                    self.horizon() if release else EARLIEST_US
                )
                retained = [
                    version
                    for version in current
                    if version.last_expiry_us > horizon and version not in replaces
                ]
                watermark_us = _get_release_watermark(
                    set(current) - {*retained, *replaces}, horizon
                )
                new_version = staged_version._replace(
                    number=number,
                    released_us=max(
                        released_through(current), released_us, watermark_us
                    ),
                )
                staging_dir.write_note(
                    f"_contents-{number}", json.dumps([*retained, new_version])
                )
                if self._version(number).claim(staging_dir):
                    return True
        finally:
            staging_dir.remove()

    def _check(
        self,
        staging_dir: Folder,
        current: list[LedgerVersion],
        basis: Sequence[LedgerVersion],
    ) -> None:
        if (concurrent_marks := self._scan(set(current) - set(basis))) is not None:
            staged_marks = self.spark.read.schema(MARKS.ddl).parquet(staging_dir.path)
            if not (
                conflicting_ids := stage(
                    find_conflicting_ids(staged_marks, concurrent_marks)
                )
            ).isEmpty():
                raise CommitConflictError(current, conflicting_ids)


def _get_release_watermark(versions: Collection[LedgerVersion], horizon_us: int) -> int:
    """Return an upper bound on the expiry times of the marks in `versions` that expire by the horizon."""
    affected = (
        version for version in versions if version.first_expiry_us <= horizon_us
    )
    return max(
        (min(version.last_expiry_us, horizon_us) for version in affected),
        default=EARLIEST_US,
    )


def _write(marks: DataFrame, folder: Folder, num_buckets: int) -> LedgerVersion:
    """Write the marks to a folder and return version metadata built from metrics observed during the write."""
    metrics = (
        "count(*) as n",
        "unix_micros(min(expires_at)) as first",
        "unix_micros(max(expires_at)) as last",
    )
    if num_buckets > 1:
        marks_with_day = marks.withColumn(MARKS.day, utc_day(MARKS.time))
        stats = write_bucketed(
            marks_with_day, folder, "event_id", num_buckets, [MARKS.day], metrics
        )
    else:
        stats = run_with_metrics(
            by_day(marks, MARKS), metrics, lambda df: df.write.parquet(folder.path)
        )
    return (
        LedgerVersion(0, stats["n"], stats["first"], stats["last"], num_buckets)
        if stats["n"]
        else LedgerVersion(0)
    )
