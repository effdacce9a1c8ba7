"""Spark session setup and runtime utilities for jobs."""

import sys
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ruckmart.sources.files import ManagedFolder, unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Recommended tuning for large or skewed inputs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_SETTING: "true",
    # A build runs hundreds of stages, many of them similar. Let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Folders created by `materialize` within the current `transient_results` block.
_transient_folders: ContextVar[list[ManagedFolder]] = ContextVar("transient_folders")
# Maps each materialized DataFrame to its backing folder.
_result_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("ruckmart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a downstream shuffle, unless already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")


def use_small_splits(spark: SparkSession) -> None:
    """Limit input splits to 16 MB per task, unless a size is already configured.

    Partial aggregation holds one entry in memory per group. When the grouping key is nearly unique, that takes many
    times the size of the Parquet input, which defaults to 128 MB per task.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_SETTING, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_SETTING, "16m")


def use_small_shuffle_reads(spark: SparkSession) -> None:
    """Coalesce shuffle partitions to 16 MB instead of 64 MB, unless a size is already configured.

    Use this when a join and several aggregations follow one shuffle, as each buffers its own copy of the task's rows.
    """
    if spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None) is None:
        spark.conf.set(_ADVISORY_PARTITION_SIZE_SETTING, "16m")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ruckmart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return unique_path(shared_folder(spark))


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, so that it is cheap to reuse and survives executor loss.

    Parquet is used instead of a checkpoint so that downstream steps benefit from column pruning, and Spark bases
    broadcast decisions on the actual size instead of an estimate inherited from the upstream plan.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, shared_folder(spark))
    if (tracked_folders := _transient_folders.get(None)) is not None:
        tracked_folders.append(folder)
    df.write.partitionBy(*partition_by).parquet(folder.location)
    materialized_df = spark.read.schema(df.schema).parquet(folder.location)
    _result_folders[materialized_df] = folder
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to the shared folder for reuse by a few branches of one query.

    This avoids the Parquet encoding cost of `materialize`, but every branch reads all columns, and the files can't be
    released early.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _result_folders.pop(df, None):
            folder.remove()


def materialize_iteration(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration and release the previous one to keep disk usage bounded."""
    materialized_df = materialize(next_df)
    release_materialized(previous_df)
    return materialized_df


@contextmanager
def transient_results() -> Iterator[None]:
    """On exit, delete data this thread materialized in the block, so long-running streams don't fill the disk."""
    tracked_folders: list[ManagedFolder] = []
    token = _transient_folders.set(tracked_folders)
    try:
        yield
    finally:
        _transient_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle.

    Results are returned in input order. The first failure is raised once all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
