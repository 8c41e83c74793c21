"""Parquet folders bucketed by a key, so that a join on that key shuffles only the other side.

Spark reads bucketing metadata from its catalog. Each folder is registered as an external table only
while a write runs or a scan is set up, so no catalog entries are left behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scanlane.session import run_with_metrics
from scanlane.sources.folders import Folder

# Spark's default limit.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame,
    folder: Folder,
    key: str,
    num_buckets: int,
    sort_prefix: Sequence[str] = (),
    metrics: Sequence[str] = (),
) -> dict:
    """Write `df` to a new folder with one file per bucket, sorted by the `sort_prefix` columns and then by `key`.

    Returns the values of `metrics`, which are SQL aggregates over the rows.
    """

    def write(output_df: DataFrame) -> None:
        with _temp_table_name(df.sparkSession) as table_name:
            writer = (
                output_df.write.format("parquet")
                .bucketBy(num_buckets, key)
                .sortBy(*sort_prefix, key)
            )
            writer.option("path", folder.qualified).saveAsTable(table_name)

    # Observe metrics after the shuffle: if the shuffle is empty, Spark prunes everything upstream from the plan.
    repartitioned_df = df.repartition(num_buckets, key)
    if metrics:
        return run_with_metrics(repartitioned_df, metrics, write)
    write(repartitioned_df)
    return {}


def read_bucketed(
    folder: Folder,
    ddl: str,
    key: str,
    num_buckets: int,
    sort_prefix: Sequence[str] = (),
) -> DataFrame:
    """Read a folder written by `write_bucketed`. The key, bucket count and sort order must match the write."""
    spark = folder.spark
    location = folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
    bucket_clause = f"clustered by ({key}) sorted by ({', '.join([*sort_prefix, key])}) into {num_buckets} buckets"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({ddl}) using parquet {bucket_clause} location '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"scanlane_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
