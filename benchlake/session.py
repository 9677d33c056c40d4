"""Spark session setup, plus checkpointing and staging of intermediate results on shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid repeatedly compiling the same generated code in jobs with many short stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_PARALLEL_STEPS = 8

_STAGED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_STAGES: ContextVar[list[DataFrame]] = ContextVar("stages_of_build")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results don't depend on these settings."""
    builder = SparkSession.builder.appName("benchlake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces or splits them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors and survives executor loss.

    It is located under `spark.checkpoint.dir`. Only a local session may leave that unset, in which case it uses
    a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="benchlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet, so later reads benefit from pruning and accurate size statistics.

    Use this instead of `materialize` in loops: a checkpoint keeps its plan's size estimate, which each
    subsequent join multiplies.
    """
    staging_dir = new_work_folder(df.sparkSession, "stage")
    df.write.parquet(staging_dir, partitionBy=partition_by)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_dir)
    _STAGED_FOLDERS[staged_df] = staging_dir
    _SCOPED_STAGES.get([]).append(staged_df)
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the staging directories of `dfs`. Call this only once they are no longer being read.

    DataFrames that were not returned directly by `stage` are ignored.
    """
    for df in dfs:
        if staging_dir := _STAGED_FOLDERS.pop(df, None):
            fs, path = get_fs_and_path(df.sparkSession, staging_dir)
            fs.delete(path, True)


def stage_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_fn` and release the intermediate DataFrames it staged, even on failure.

    DataFrames staged earlier or in other threads are not affected.
    """
    intermediate_dfs: list[DataFrame] = []
    context = copy_context()
    context.run(_SCOPED_STAGES.set, intermediate_dfs)
    try:
        return stage(context.run(build_fn))
    finally:
        release(*intermediate_dfs)


def stage_and_observe(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `df` and collect `aggregates` during the write, which saves an extra pass in loops."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return staged_df, observation.get


def stage_and_count(df: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Stage `df` and count the rows that match `condition`."""
    staged_df, metrics = stage_and_observe(df, rows_found=count_if(F.expr(condition)))
    return staged_df, metrics["rows_found"]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that one step's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
