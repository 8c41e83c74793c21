"""Parquet tables with declared schemas: readers for the inputs and an append-only sink."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from scanlane.functions.joins import null_safe_join
from scanlane.functions.times import SECOND_US, from_micros, timestamp_literal, utc_day
from scanlane.schemas import TableSpec
from scanlane.session import run_with_metrics
from scanlane.sources.folders import Folder


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or folder with its declared schema."""
    reader = spark.read.schema(spec.ddl).option("recursiveFileLookup", spec.day is None)
    return reader.parquet(path).select(*spec.columns)


def stream_table(
    spark: SparkSession, path: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under a folder, at most `max_files` per micro-batch."""
    Folder(spark, path).create()
    # By default, Spark skips files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.schema(spec.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_marker_files(
    folder: Folder, column: str, max_files: int | None = None
) -> DataFrame:
    """Stream the marker files that arrive in a folder, oldest first. Spark stops tracking each after a week."""
    reader = folder.spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder.create().path).toDF(column)


def arrival_partition() -> str:
    """Return the partition folder name for data written today (UTC)."""
    return f"arrived={datetime.now(timezone.utc).date()}"


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast exactly the columns in `spec`, filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({name if name in existing_columns else 'null'} as {data_type}) as {name}"
            for name, data_type in spec.columns.items()
        )
    )


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    return conform_to_schema(spark.range(1).limit(0), spec)


def by_day(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the day partition column and rebalance the rows into well-sized files, splitting skewed days."""
    return df.withColumn(spec.day, utc_day(spec.time)).hint("rebalance", spec.day)


def get_daily_time_ranges(df: DataFrame, time_col: str) -> list[tuple[int, int]]:
    """Return the minimum and maximum of `time_col`, in microseconds, for each UTC day that has rows."""
    daily_bounds = df.groupBy(utc_day(time_col)).agg(
        F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
    )
    return [
        (start_us, end_us) for day, start_us, end_us in daily_bounds.collect() if day
    ]


def prune_day_partitions(
    spec: TableSpec, time_ranges: Sequence[tuple[int, int]], partitions: Sequence[str]
) -> list[str]:
    """Return the day partitions that overlap any of the time ranges."""
    bounds = [
        [f"{spec.day}={from_micros(us).date()}" for us in time_range]
        for time_range in time_ranges
    ]
    return [
        partition
        for partition in partitions
        if any(start <= partition <= end for start, end in bounds)
    ]


class Table:
    """An append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = spec

    def written_by(self, origin: str) -> Table:
        """Return one writer's partition of a table that several jobs write to concurrently."""
        return Table(self.spark, f"{self.path}/origin={origin}", self.layout)

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read all rows, including the partition column, if any. A table that does not exist yet reads as empty."""
        spec = self.layout
        if spec.day:
            spec = TableSpec({**spec.columns, spec.day: "date"}, spec.key, day=spec.day)
        if not self.exists():
            return empty_table(self.spark, spec)
        return read_table(self.spark, self.path, spec)

    def read_between(self, start_us: int, end_us: int) -> DataFrame:
        """Read the rows in an inclusive time range, without listing the files of other day partitions."""
        df = self.within([(start_us, end_us)])
        return empty_table(self.spark, self.layout) if df is None else df

    def around(
        self, df: DataFrame, time_col: str | None = None, margin_seconds: int = 0
    ) -> DataFrame | None:
        """Return a superset of the stored rows within `margin_seconds` of `df`'s times, or None if there are none.

        Only the matching day partitions are read, so a row that is months late does not cause a scan of the
        months in between.
        """
        if not self.exists():
            return None
        time_ranges = get_daily_time_ranges(df, time_col or self.layout.time)
        margin_us = margin_seconds * SECOND_US
        return self.within(
            [
                (start_us - margin_us, end_us + margin_us)
                for start_us, end_us in time_ranges
            ]
        )

    def append(
        self,
        df: DataFrame,
        *,
        known_new: bool = False,
        beside_others: bool = False,
        one_day: bool = False,
        metrics: Sequence[str] = (),
    ) -> dict:
        """Idempotently append the rows whose key is not stored yet, so that a rerun completes an interrupted write.

        `known_new` skips the check for existing keys. Writers with disjoint keys can append concurrently if they
        all set `beside_others`. `one_day` skips the rebalance when all rows belong to a single day partition.
        Returns the values of `metrics`, which are SQL aggregates over the appended rows.
        """
        spec = self.layout
        df = conform_to_schema(df, spec)
        if not known_new and self.exists():
            existing_df = self.around(df) if spec.time else self.read()
            if existing_df is not None:
                df = null_safe_join(
                    df, existing_df.select(*spec.key), spec.key, "left_anti"
                )
        if spec.day:
            df = (
                df.withColumn(spec.day, utc_day(spec.time))
                if one_day
                else by_day(df, spec)
            )
        write_fn = self._write_aside if beside_others else self._write
        if metrics:
            return run_with_metrics(df, metrics, write_fn)
        write_fn(df)
        return {}

    def within(self, time_ranges: Sequence[tuple[int, int]]) -> DataFrame | None:
        """Read a superset of the rows in `time_ranges` from the matching partitions, or None if there are none."""
        spec = self.layout
        paths = [self.path] if time_ranges and self.exists() else []
        if spec.day:
            partitions = prune_day_partitions(
                spec, time_ranges, Folder(self.spark, self.path).children()
            )
            paths = [f"{self.path}/{partition}" for partition in partitions]
        if not paths:
            return None
        df = (
            self.spark.read.schema(spec.ddl)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        starts, ends = zip(*time_ranges)
        return df.filter(
            col(spec.time).between(
                timestamp_literal(min(starts)), timestamp_literal(max(ends))
            )
        )

    def _write_aside(self, df: DataFrame) -> None:
        """Write via a private staging folder, since a job commit deletes all writers' pending files in its folder."""
        folder = Folder(self.spark, self.path)
        staging_dir = folder.new_child("_draft")
        try:
            Table(self.spark, staging_dir.path, self.layout)._write(df)
            folder.absorb(staging_dir)
        finally:
            staging_dir.remove()

    def _write(self, df: DataFrame) -> None:
        day_col = self.layout.day
        writer = df.write.partitionBy(day_col) if day_col else df.write
        # Use a unique attempt id so that this write cannot commit pending files left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.mode("append").parquet(
            self.path if day_col else f"{self.path}/{arrival_partition()}"
        )
