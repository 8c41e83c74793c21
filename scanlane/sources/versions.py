"""Versioned tables. Every write adds a numbered version, so it cannot corrupt the current one."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, regexp_extract, struct

from scanlane.sources.folders import Folder, OwnedFolder

SNAPSHOT = "snapshot"
CHANGES = "changes"

REWRITE_THRESHOLD_BYTES = 256 * 2**20
MAX_CHANGESETS = 32


class VersionedTable:
    """A folder of immutable Parquet snapshots named `snapshot-N`. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._written: dict[int, OwnedFolder] = {}

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version to its kind (snapshot or changes), oldest first."""
        kind_by_version = {}
        for name in self.folder.children():
            kind, _, version = name.partition("-")
            if kind in (SNAPSHOT, CHANGES) and (
                before is None or int(version) < before
            ):
                kind_by_version[int(version)] = kind
        return dict(sorted(kind_by_version.items()))

    def paths(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and any subsequent changesets."""
        paths: list[str] = []
        for version, kind in self.versions(before).items():
            if kind == SNAPSHOT:
                paths.clear()
            paths.append(f"{self.folder.path}/{kind}-{version}")
        return paths

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state before a version. Return None if nothing was written by then."""
        paths = self.paths(before)
        return self.spark.read.parquet(*paths) if paths else None

    def history(self) -> DataFrame | None:
        """Return the union of the table's state at every retained version, with a `version` column."""
        version_dfs = [
            self.read(before=version + 1).withColumn(
                "version", lit(version).cast("bigint")
            )
            for version in self.versions()
        ]
        return reduce(DataFrame.unionByName, version_dfs) if version_dfs else None

    def write(
        self, df: DataFrame, version: int | None = None, *partition_by: str
    ) -> bool:
        """Write a snapshot, by default as the next version. Return False if the version already exists."""
        return self._add(SNAPSHOT, df, version, *partition_by)

    def drafted(self) -> AbstractContextManager[OwnedFolder]:
        """Return a context manager for a staging folder that is committed as the next snapshot on success."""
        return (
            self.folder / f"{SNAPSHOT}-{max(self.versions(), default=-1) + 1}"
        ).drafted()

    def superseded(self, keep: int = 3) -> dict[int, str]:
        """Map each version older than the last `keep` snapshots to its path. At least one snapshot is retained."""
        versions = self.versions()
        retained = [version for version, kind in versions.items() if kind == SNAPSHOT][
            -max(keep, 1) :
        ]
        expired = (
            version for version in versions if retained and version < retained[0]
        )
        return {
            version: f"{self.folder.path}/{versions[version]}-{version}"
            for version in expired
        }

    def retire(self, keep: int = 3) -> None:
        """Delete the superseded versions that this instance wrote."""
        for version in self.superseded(keep).keys() & self._written.keys():
            self._written.pop(version).remove()

    def _add(
        self, kind: str, df: DataFrame, version: int | None, *partition_by: str
    ) -> bool:
        versions = self.versions()
        if version is None:
            version = max(versions, default=-1) + 1
        if version in versions:
            return False
        self._written[version] = self.folder.publish(
            f"{kind}-{version}", df, *partition_by
        )
        return True


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per `key`, where rows in `changes-N` replace earlier ones.

    An upsert writes only the changed rows. Reads slow down as changesets accumulate, until `compact` is run.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def read(self, before: int | None = None) -> DataFrame | None:
        paths = self.paths(before)
        if not paths:
            return None
        base_df = self.spark.read.parquet(paths[0])
        if len(paths) == 1:
            return base_df
        changes_df = latest_df = self.spark.read.schema(base_df.schema).parquet(
            *paths[1:]
        )
        if len(paths) > 2:
            version = regexp_extract(
                "_metadata.file_path", rf".*/{CHANGES}-(\d+)/", 1
            ).cast("bigint")
            latest_row = max_by(struct("*"), version).alias("row")
            latest_df = changes_df.groupBy(self.key).agg(latest_row).select("row.*")
        return base_df.join(
            changes_df.select(self.key), self.key, "left_anti"
        ).unionByName(latest_df)

    def amend(self, df: DataFrame) -> None:
        """Upsert rows as the next version. `df` must have one row per key."""
        self._add(CHANGES, df, None)

    def compact(self) -> None:
        """Merge any outstanding changesets into a new snapshot."""
        if len(self.paths()) > 1:
            self.write(self.read())


class UpsertTable(VersionedTable):
    """A versioned table that upserts batches of changes.

    `merge` reduces stored rows and changes, which share a schema, to the current rows; its result must
    not depend on batch boundaries. A table smaller than `rewrite_bytes` is rewritten on each
    write. A larger one stores batches next to its snapshot as `changes-N`, merges them on read,
    and is compacted once `max_changes` of them have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        rewrite_bytes: int = REWRITE_THRESHOLD_BYTES,
        max_changes: int = MAX_CHANGESETS,
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.rewrite_bytes = rewrite_bytes
        self.max_changes = max_changes

    def read(self, before: int | None = None) -> DataFrame | None:
        paths = self.paths(before)
        if not paths:
            return None
        df = self.spark.read.parquet(*paths)
        return self.merge(df) if len(paths) > 1 else df

    def write(
        self, df: DataFrame, version: int | None = None, *partition_by: str
    ) -> bool:
        """Upsert a batch, by default as the next version. Return False if the version already exists."""
        paths = self.paths(before=version)
        if paths:
            is_large = Folder(self.spark, paths[0]).size_bytes() >= self.rewrite_bytes
            if is_large and len(paths) <= self.max_changes:
                return self._add(CHANGES, self.merge(df), version, *partition_by)
            df = self.spark.read.schema(df.schema).parquet(*paths).unionByName(df)
        return self._add(SNAPSHOT, self.merge(df), version, *partition_by)
