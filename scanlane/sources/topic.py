"""A topic stored as a log of numbered commits, so consumers can find new data without listing old files."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from scanlane.schemas import MESSAGES
from scanlane.sources.commit_source import place_of
from scanlane.sources.folders import Folder
from scanlane.sources.progress import ProgressCheckpoint, ConsumerRegistry
from scanlane.sources.tables import Table, empty_table


class Topic(Table):
    """A message table stored in `block=<n>/commit=<offset>` folders, each committed atomically.

    Offsets start at 1 and are contiguous. The sibling manifest folder `<topic>.commits` holds a marker file
    with the relative path of each commit, and the offset of each subscription.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, str(path).rstrip("/"), MESSAGES)

    @property
    def manifest(self) -> Folder:
        return Folder(self.spark, f"{self.path}.commits")

    @property
    def subscriptions(self) -> ConsumerRegistry:
        return ConsumerRegistry(self.manifest / "_subscriptions")

    @property
    def _trimming(self) -> ProgressCheckpoint:
        return ProgressCheckpoint(self.manifest / "_trimmed")

    def trimmed_through(self) -> int:
        """Return the highest trimmed offset, or 0 if nothing has been trimmed."""
        return (self._trimming.read() or {"offset": 0})["offset"]

    def last_offset(self) -> int:
        """Return the offset of the latest commit, or 0. Lists only the last non-empty block's commits."""
        root = Folder(self.spark, self.path)
        blocks = sorted(_numbers(root, "block"), reverse=True)
        offsets = next(
            filter(
                None, (_numbers(root / f"block={block}", "commit") for block in blocks)
            ),
            [],
        )
        return max([*offsets, self.trimmed_through()])

    def commits(self) -> dict[str, str]:
        """Map the name of each untrimmed commit to its path relative to the topic."""
        offsets = range(self.trimmed_through() + 1, self.last_offset() + 1)
        return {f"commit={offset}": place_of(offset) for offset in offsets}

    def read_commits(self, relative_paths: Iterable[str]) -> DataFrame:
        """Read the messages in the given commits."""
        if not (
            paths := [
                f"{self.path}/{relative_path}" for relative_path in relative_paths
            ]
        ):
            return empty_table(self.spark, MESSAGES)
        return self.spark.read.schema(MESSAGES.ddl).parquet(*paths)

    def offsets(self) -> dict[str, int]:
        """Return the last consumed offset of each subscription."""
        return {
            name: state["offset"]
            for name, state in self.subscriptions.members().items()
        }

    def subscribe(self, name: str) -> int:
        """Return a subscription's offset, creating the subscription if needed.

        A new subscription starts before the oldest commit and prevents trimming of any it has not consumed.
        """
        if state := self.subscriptions[name].read():
            return state["offset"]
        self.advance(name, offset := self.trimmed_through())
        return offset

    def advance(self, name: str, offset: int) -> None:
        """Commit a subscription's offset. It will never reread commits up to and including that offset."""
        self.subscriptions[name].write({"offset": offset})

    def take(self, name: str, offsets: Collection[int]) -> list[str]:
        """Return the relative paths of the commits in a batch that a subscription has not consumed.

        Intended for consumers that stream the marker files, which may arrive out of order. The committed offset
        advances over contiguous offsets from earlier batches. The current batch is excluded, as it may be retried.
        """
        offset = self.subscribe(name)
        consumed = set(self.subscriptions[name].read().get("ahead", ())) - set(offsets)
        while offset + 1 in consumed:
            offset += 1
        self.subscriptions[name].write(
            {
                "offset": offset,
                "ahead": [n for n in (*consumed, *offsets) if n > offset],
            }
        )
        return [place_of(n) for n in offsets if n > offset]

    def trim(self) -> None:
        """Mark commits consumed by every subscription as trimmed, and delete those that this run published."""
        trimmed_offset = self.trimmed_through()
        min_offset = min(self.offsets().values(), default=0)
        if min_offset > trimmed_offset:
            self._trimming.write({"offset": min_offset}, min_offset)
            for offset in range(trimmed_offset + 1, min_offset + 1):
                (self.manifest / f"commit={offset}").discard()
                self._commit(offset).discard()

    def superseded(self) -> list[Folder]:
        """Return the trimmed commits, marker files and obsolete checkpoints left by earlier runs."""
        root = Folder(self.spark, self.path)
        cutoff = self.trimmed_through()
        parents = [
            *(root / f"block={block}" for block in _numbers(root, "block")),
            self.manifest,
        ]
        trimmed = [
            parent / f"commit={n}"
            for parent in parents
            for n in _numbers(parent, "commit")
            if n <= cutoff
        ]
        return trimmed + self._trimming.superseded() + self.subscriptions.superseded()

    def _commit(self, offset: int) -> Folder:
        return Folder(self.spark, f"{self.path}/{place_of(offset)}")

    def _write(self, df: DataFrame) -> None:
        staging_dir = Folder(self.spark, self.path).new_child("_draft")
        try:
            df.write.parquet(staging_dir.path)
            while True:
                offset = self.last_offset()
                # An interrupted run may have committed without writing its marker file.
                self._announce(offset)
                if self._commit(offset + 1).claim(staging_dir):
                    break
        finally:
            staging_dir.remove()
        self._announce(offset + 1)

    def _announce(self, offset: int) -> None:
        if self._commit(offset).exists():
            self.manifest.write_note(f"commit={offset}", place_of(offset))


def _numbers(folder: Folder, key: str) -> list[int]:
    return sorted(
        int(name.removeprefix(f"{key}="))
        for name in folder.children()
        if name.startswith(f"{key}=")
    )
