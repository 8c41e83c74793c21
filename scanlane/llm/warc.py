"""A deterministic, sharded WARC writer and the matching archive reader.

Pages are range-partitioned and sorted by id, and each range is written as files that roll over at a compressed
size limit. Range bounds come from a hash-based sample of the pages and every header is regenerated, so the same
pages and options produce byte-identical files on any cluster and after any retry.

An archive is committed in three steps: a task renames each file to its final name once it is complete, a
manifest lists the files from successful task attempts, and a single rename publishes the directory.
In-progress files live in a staging directory that is deleted before that rename, so a killed attempt leaves
no partial files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanlane.llm.batches import SLICE_BYTES, Batches, slice_batches
from scanlane.llm.columns import bisect_right
from scanlane.llm.warc_records import OriginalRecord, RecordEncoder, read_pages
from scanlane.operators.skew import join_groups
from scanlane.sources.folders import Folder, OwnedFolder
from scanlane.sources.scratch import stage, staging_scope

MANIFEST = "file string, n_records bigint, n_bytes bigint, sha256 string, first_id bigint, last_id bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, file string"
)

# Together, these limit the number of sampled ids collected to the driver.
_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 2**15

_STAGING_DIR = "_unfinished"


@staging_scope()
def write_archive(
    pages: DataFrame,
    path: str,
    *,
    file_bytes: int = 2**30,
    range_bytes: int = 2**32,
    min_ranges: int = 48,
    revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new directory and return its manifest.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads are deduplicated: the
    page with the lowest id is written as a response and the others as revisits. A row with a null `page_id` is
    always a response, and duplicate rows produce records that differ only in record id. Other columns are
    not stored. Each page is held fully in memory, which takes a few times its size. If the write fails,
    nothing is created at `path`.

    Args:
        path: Output directory. Must not exist yet, and must be accessible to both Spark and PyArrow.
        file_bytes: Maximum compressed file size, exceeded only by a file with a single oversized page.
        range_bytes: Approximate bytes of html written per task.
        min_ranges: Minimum number of ranges to aim for, so that small inputs are still written in parallel.
        revisit_bytes: Minimum payload size for a duplicate to be written as a revisit.
        date: Capture timestamp written to every record.
        level: Gzip compression level.
    """
    spark = pages.sparkSession
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already")
    payloads = pages.selectExpr(
        "bigint(page_id) as page_id", "url", "binary(coalesce(html, '')) as payload"
    )
    index = stage(
        payloads.select(
            "page_id", "url", _payload_digest(), length("payload").alias("size")
        )
    )
    bounds = _range_bounds(index, range_bytes, min_ranges)

    # Union in a marker row per revisit, sorted just before its page, so that payloads are shuffled only once.
    df = payloads.withColumn("digest", _payload_digest())
    df = df.unionByName(_find_revisits(index, revisit_bytes), allowMissingColumns=True)
    sorted_df = (
        df.withColumn("range", bisect_right(bounds, col("page_id")))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("page_id", "digest", col("original").isNull(), "url")
    )
    with target.drafted() as temp_dir:
        uri = temp_dir.create().uri
        encoder = RecordEncoder(date, level)
        schema = _arrow_schema(MANIFEST)
        (staging_dir := OwnedFolder(spark, f"{temp_dir.path}/{_STAGING_DIR}")).create()

        def write_partition(batches: Batches) -> Batches:
            rows = (
                row
                for batch in slice_batches(batches, "payload")
                for row in batch.to_pylist()
            )
            for range_id, group in groupby(rows, itemgetter("range")):
                entries = _write_range(
                    _open_filesystem(uri),
                    range_id,
                    _members(group, encoder),
                    encoder,
                    file_bytes,
                )
                yield pa.RecordBatch.from_pylist(list(entries), schema)

        sorted_df.mapInArrow(write_partition, MANIFEST).hint("rebalance").write.json(
            (temp_dir / "manifest").path
        )
        staging_dir.remove()
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive file, with its size, checksum, page count and id range."""
    return (
        spark.read.schema(MANIFEST).option("mode", "failfast").json(f"{path}/manifest")
    )


def read_archive(
    spark: SparkSession, path: str, *, with_payload: bool = True
) -> DataFrame:
    """Return one row per page record in the files listed in the manifest; see `RECORD_SCHEMA`.

    A revisit has a null `payload` but reports the size and digest of the original payload. Files are
    streamed, and the read fails on a corrupt record, a record count mismatch or a checksum mismatch.
    """
    spark_schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD_SCHEMA)
            if with_payload or field.name != "payload"
        ]
    )
    uri = Folder(spark, path).uri
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for page in _read_file(_open_filesystem(uri), entry):
                buffer.append(page)
                buffered_bytes += page["payload_bytes"] + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    manifest = read_manifest(spark, path)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(num_partitions).mapInArrow(read_partition, spark_schema)


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256)).alias("digest")


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` and `digest` of each page that duplicates the payload of a lower-id `original`."""
    eligible = index.where(col("page_id").isNotNull() & (col("size") >= min_bytes))
    originals = eligible.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    duplicates = join_groups(
        eligible.select("page_id", "digest"),
        originals.where("copies > 1"),
        ["digest"],
        "copies",
    )
    return duplicates.where("page_id != original.page_id").drop("copies")


def _range_bounds(index: DataFrame, range_bytes: int, min_ranges: int) -> list[int]:
    """Return the boundary ids of ranges of roughly equal byte size, as quantiles of a size-weighted hash sample."""
    total_bytes = index.agg(F.sum("size")).first()[0] or 0
    num_ranges = min(max(min_ranges, -(-total_bytes // range_bytes)), _MAX_RANGES)
    sample_key = shiftrightunsigned(xxhash64("page_id"), 1) / (col("size") + 512)
    sample = (
        index.where("page_id is not null")
        .orderBy(sample_key, "page_id")
        .limit(num_ranges * _SAMPLES_PER_RANGE)
    )
    ids = sorted(page_id for page_id, in sample.select("page_id").collect())
    return sorted(set(ids[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _open_filesystem(uri: str) -> FileSystem:
    fs, base_path = FileSystem.from_uri(uri)
    return SubTreeFileSystem(base_path, fs)


def _members(
    rows: Iterable[dict], encoder: RecordEncoder
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the id and gzip member of each page, given sorted page rows and revisit markers."""
    for (page_id, _), group in groupby(rows, itemgetter("page_id", "digest")):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = OriginalRecord(**row["original"])
            else:
                yield page_id, encoder.page(
                    page_id, row["url"], row["payload"], duplicate_index, original
                )
                duplicate_index += 1


def _write_range(
    fs: FileSystem,
    number: int,
    members: Iterator[tuple],
    encoder: RecordEncoder,
    file_bytes: int,
) -> Iterator[dict]:
    """Write the files of one range and yield their manifest entries."""
    file_index, pending = 0, next(members, None)
    while pending:
        file_name = f"pages-{number:05}-{file_index:05}.warc.gz"
        temp_path = f"{_STAGING_DIR}/{file_name}.{uuid4().hex}.open"
        warcinfo = encoder.info(file_name)
        checksum = hashlib.sha256(warcinfo)
        entry = {
            "file": file_name,
            "n_records": 0,
            "n_bytes": len(warcinfo),
            "first_id": pending[0],
        }
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            file.write(warcinfo)
            while pending and (
                not entry["n_records"]
                or entry["n_bytes"] + len(pending[1]) <= file_bytes
            ):
                entry["last_id"], member = pending
                file.write(member)
                checksum.update(member)
                entry["n_records"] += 1
                entry["n_bytes"] += len(member)
                pending = next(members, None)
        # Another attempt of this task may have already committed an identical file.
        if fs.get_file_info(file_name).is_file:
            fs.delete_file(temp_path)
        else:
            fs.move(temp_path, file_name)
        yield {**entry, "sha256": checksum.hexdigest()}
        file_index += 1


def _read_file(fs: FileSystem, entry: dict) -> Iterator[dict]:
    record_count = 0
    with fs.open_input_stream(
        entry["file"], compression=None, buffer_size=2**20
    ) as file:
        for record_count, page in enumerate(
            read_pages(reader := _ChecksumReader(file)), 1
        ):
            yield {**page, "file": entry["file"]}
    if record_count != entry["n_records"]:
        raise ValueError(
            f"{entry['file']} has {record_count} records, but its manifest says {entry['n_records']}"
        )
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not have the checksum in its manifest")


class _ChecksumReader:
    """File wrapper that computes a running SHA-256 checksum of the bytes read."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.checksum = file, hashlib.sha256()

    def read(self, size: int) -> bytes:
        self.checksum.update(content := self._file.read(size))
        return content
