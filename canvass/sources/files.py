"""Hadoop file system helpers, and materialized intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canvass.session import configured, is_local

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps each DataFrame returned by `materialize` to its folder. Only these folders are ever deleted.
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames returned by `materialize` during the current `materialize_with_cleanup` build.
_intermediate_results: ContextVar[list[DataFrame]] = ContextVar("by_products")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the entry names in `folder` that match a glob pattern, filtering them in the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path, glob_filter)
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def count_files(rows: DataFrame) -> int:
    """Count the input files of `rows` without fetching each name from the JVM."""
    return len(rows._jdf.inputFiles())


def _is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    return path.startswith(qualify_path(spark, folder).rstrip("/") + "/")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if current_dir and (
        not configured_dir or _is_subpath(spark, current_dir, configured_dir)
    ):
        return current_dir
    if not configured_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="canvass-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a unique path under the shared folder."""
    return (
        str(output)
        if output
        else f"{get_shared_folder(spark)}/canvass-{uuid.uuid4().hex}"
    )


def get_run_folder(output: str, run_id: str) -> str:
    """Return the folder that holds a run's tables."""
    if not run_id[:1].isalnum():
        raise ValueError(f"a run id starts with a letter or digit, unlike {run_id!r}")
    return f"{output}/runs/{quote(run_id, safe='')}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write `rows` to Parquet and read it back, so downstream plans have accurate size statistics.

    Use this instead of `checkpoint_dataframe` in loops: a checkpoint keeps the planner's size
    estimate, and each self-join squares it. Shuffle files are removed as soon as the write ends.
    """
    spark = rows.sparkSession
    folder = resolve_output_folder(spark)
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _scratch_paths[materialized_df] = folder
    _intermediate_results.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then delete any intermediates it materialized."""
    token = _intermediate_results.set(intermediate_dfs := [])
    try:
        rows = build_fn()
    finally:
        _intermediate_results.reset(token)
    materialized_df = materialize(rows)
    delete_materialized(*intermediate_dfs)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the SQL `aggregates` observed during the write."""
    observation = Observation()
    metrics = (F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing results of `materialize`. They must not be read afterwards."""
    for rows in dfs:
        if folder := _scratch_paths.pop(rows, None):
            file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
            file_system.delete(hadoop_path, True)
