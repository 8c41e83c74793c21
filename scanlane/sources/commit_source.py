"""A streaming source that tracks a topic using only commit offsets.

Spark's file source lists a folder on every trigger and tracks each file. This source only checks whether the
next commit exists. Each micro-batch is a single row holding its offset range, so the messages themselves
are read by Spark's Parquet reader and never pass through Python.
"""

from collections.abc import Iterator, Mapping

from pyarrow.fs import FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

_COMMITS_PER_BLOCK = 256


def place_of(offset: int) -> str:
    """Return a commit's partition path, relative to the topic root."""
    return f"block={offset // _COMMITS_PER_BLOCK}/commit={offset}"


def parse_offset(place: str) -> int:
    return int(place.rpartition("=")[2])


class CommitSource(DataSource):
    """Streams ranges of commit offsets, starting after the offset in the `after` option.

    The other options are `uri`, the topic's location; `last`, an end offset, which avoids polling
    the topic; and `most`, the maximum number of commits per micro-batch.
    """

    @classmethod
    def name(cls) -> str:
        return "scanlane_commits"

    def schema(self) -> str:
        return "after bigint, through bigint"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _CommitReader(self.options)


class _CommitReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self.uri = options["uri"]
        self.after = self.offered = int(options["after"])
        self.last = int(options["last"]) if "last" in options else None
        self.most = float(options.get("most", "inf"))

    def initialOffset(self) -> dict:
        return {"offset": self.after}

    def latestOffset(self) -> dict:
        max_offset = self.offered + self.most
        while self.offered < max_offset and self._is_committed(self.offered + 1):
            self.offered += 1
        return {"offset": self.offered}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["offset"], end["offset"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value

    def _is_committed(self, offset: int) -> bool:
        if self.last is not None:
            return offset <= self.last
        filesystem, root = FileSystem.from_uri(self.uri)
        return (
            filesystem.get_file_info(f"{root}/{place_of(offset)}").type
            != FileType.NotFound
        )
