"""Folder operations used by the sinks, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Paths of the metadata files and folders created by this process. `discard` deletes only these.
_made: set[str] = set()


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The absolute URI, including the scheme, for tasks that open files directly."""
        return self._fs.makeQualified(self._handle).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, as required by Spark's catalog."""
        return self._fs.makeQualified(self._handle).toString()

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._fs.makeQualified(self._handle).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def create(self) -> Folder:
        self._fs.mkdirs(self._handle)
        return self

    def children(self) -> list[str]:
        """List the names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._handle).getLength()

    def file_count(self) -> int:
        return self._fs.getContentSummary(self._handle).getFileCount()

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def claim(self, staging_dir: Folder) -> bool:
        """Rename `staging_dir` to this path unless it exists. Exactly one concurrent writer succeeds."""
        if self.exists():
            return False
        if not (parent := self.parent).exists():
            _made.add(parent.create().qualified)
        if not self._fs.rename(staging_dir._handle, self._handle):
            if self.exists():
                return False
            raise OSError(f"cannot move {staging_dir.path} to {self.path}")
        # If another writer just created the target, the rename nests the staging folder inside it.
        if (nested_dir := self / staging_dir._handle.getName()).exists():
            nested_dir.move_to(staging_dir)
            return False
        _made.add(self.qualified)
        return True

    def absorb(self, staging_dir: Folder) -> None:
        """Move staged files into their partitions in this folder. Safe with concurrent writers."""
        self.create()
        for name in staging_dir.children():
            if "=" not in name:
                (staging_dir / name).move_to(self / name)
            elif not (self / name).claim(staging_dir / name):
                (self / name).absorb(staging_dir / name)

    def discard(self) -> None:
        """Delete this path if the current run created it. Output of earlier runs is left for the user to delete."""
        if (qualified_path := self.qualified) in _made:
            OwnedFolder(self.spark, qualified_path).remove()

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file_path = self / name
        try:
            stream = self._fs.open(file_path._handle)
        except Py4JJavaError:
            if file_path.exists():
                raise
            return None
        with closing(stream):
            return stream.readAllBytes().decode()

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file. An existing file with that name is left unchanged."""
        file_path = self / name
        if file_path.exists():
            return
        try:
            with file_path.drafted() as staging_file, closing(
                self._fs.create(staging_file._handle)
            ) as stream:
                stream.write(bytearray(text.encode()))
        except OSError:
            # A concurrent writer may have created the file first.
            if not file_path.exists():
                raise

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder path, without creating it."""
        return OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")

    @contextmanager
    def drafted(self) -> Iterator[OwnedFolder]:
        """Yield a hidden staging path that is renamed to this path on success and deleted on failure.

        Like streaming checkpoints, this requires an atomic folder rename.
        """
        staging_path = self.parent.new_child("_draft")
        try:
            yield staging_path
            staging_path.move_to(self)
        except Exception:
            staging_path.remove()
            raise
        _made.add(self.qualified)

    def publish(self, name: str, df: DataFrame, *partition_by: str) -> OwnedFolder:
        """Atomically write `df` as Parquet to a new subfolder."""
        target = OwnedFolder(self.spark, f"{self.path}/{name}")
        with target.drafted() as staging_dir:
            df.write.parquet(staging_dir.path, partitionBy=list(partition_by) or None)
            if partition_by and not staging_dir.children():
                # An empty DataFrame writes no partitions, but readers still need the schema.
                self.spark.createDataFrame([], df.schema).write.mode("append").parquet(
                    staging_dir.path
                )
        return target


class OwnedFolder(Folder):
    """A folder created by this process. Only these folders can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._handle, True)
        _made.discard(self.qualified)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)
