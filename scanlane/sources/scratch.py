"""Intermediate results, materialized in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from scanlane.session import apply_defaults, run_concurrently, run_with_metrics
from scanlane.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from scanlane.sources.folders import Folder, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a finished query's shuffle files stay on disk until its plan is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}
_staged_in_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "staged", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scanlane-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Return a new location in the shared folder. It is deleted when the application exits."""
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        folder = Folder(spark, parent).new_child("scanlane")
        folder.create()
        folder.remove_on_exit()
        _application_folders[parent] = folder.path
    return Folder(spark, _application_folders[parent]).new_child(label)


def stage(df: DataFrame) -> DataFrame:
    """Write `df` as a scratch table and return a scan of it.

    Use this for expensive results, such as parsed JSON, that several branches of a plan need. Each branch
    then reads only the columns and rows it needs, and the planner has accurate size statistics.
    """
    return _write(df, _create_stage_folder(df.sparkSession))


def stage_with_metrics(df: DataFrame, *metrics: str) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return named SQL aggregates of the rows, computed without an extra pass."""
    staged_dfs = []
    metric_values = run_with_metrics(
        df, metrics, lambda observed_df: staged_dfs.append(stage(observed_df))
    )
    return staged_dfs[0], metric_values


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `stage`, but bucket by `key`, so that wide rows are shuffled once instead of in every join on it."""
    spark = df.sparkSession
    folder = _create_stage_folder(spark)
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    # Use positional names, because the catalog rejects some valid DataFrame column names.
    renamed_df = df.toDF(
        *(name if name == key else f"_{index}" for index, name in enumerate(df.columns))
    )
    with _shuffle_cleanup_enabled(spark):
        write_bucketed(renamed_df, folder, key, num_buckets)
    return read_bucketed(
        folder, renamed_df.schema.toNullable().toDDL(), key, num_buckets
    ).toDF(*df.columns)


def staged_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-job step so that only its staged result remains on disk when it returns.

    Each job's shuffle files are deleted as soon as that job ends, and intermediate staged tables are
    deleted when the step ends. The step's first argument must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = _create_stage_folder(df.sparkSession)
        with _shuffle_cleanup_enabled(df.sparkSession), staging_scope():
            return _write(step(df, *args, **kwargs), folder)

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    applied_keys = apply_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _create_stage_folder(spark: SparkSession) -> OwnedFolder:
    folder = create_scratch_folder(spark, "stage")
    if (staged_folders := _staged_in_scope.get()) is not None:
        staged_folders.append(folder)
    return folder


def _write(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that they do not accumulate in long runs."""
    staged_folders: list[OwnedFolder] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.remove()


@staging_scope()
def write_each(df: DataFrame, *writers: Callable[[DataFrame], object]) -> None:
    """Run independent writers concurrently on `df`, computing it only once."""
    shared_df = stage(df) if len(writers) > 1 else df
    run_concurrently(
        df.sparkSession, *(partial(writer, shared_df) for writer in writers)
    )
