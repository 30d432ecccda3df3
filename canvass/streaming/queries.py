"""Helpers for starting streaming queries and reading folders and stored tables as streams."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from canvass.session import is_local
from canvass.sources.files import count_files, touch
from canvass.sources.schemas import SCHEMAS
from canvass.sources.store import StoredTable
from canvass.sources.tables import Tables

# Late rows must not be dropped, so state is never evicted. RocksDB keeps it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MAX_FILES_PER_BATCH = 1_000

# How often a downstream query polls for output while its upstream query is catching up.
_CATCH_UP_TRIGGER_INTERVAL = "200 milliseconds"


def read_parquet_stream(
    spark: SparkSession,
    schema: StructType | str,
    folder: str,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    return spark.readStream.load(
        folder, "parquet", schema, maxFilesPerTrigger=files_per_batch
    )


def replay_as_stream(
    tables: Tables, table: str, output: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table in at least `min_batches` micro-batches to backfill a job's tables.

    The rows are written to files under `output` only once, so an interrupted replay can resume.
    """
    landing_table = StoredTable(
        tables.spark, f"{output}/landing/{table}", SCHEMAS[table]
    )
    if not landing_table.exists():
        df = tables.read(table)
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        )
        landing_table.replace_with(writer.parquet)
    files_per_batch = min(
        count_files(landing_table.read()) // min_batches, _MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(
        tables.spark, SCHEMAS[table], landing_table.last_full(), files_per_batch or 1
    )


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query clones the session."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _build_stream_writer(
    stream: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_merge_query(
    stream: DataFrame,
    checkpoint_dir: str,
    merge_fn: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `merge_fn`, checkpointing to `checkpoint_dir`.

    The last batch is replayed after a crash, so `merge_fn` must be idempotent. The query polls for
    input every `trigger_interval`, such as "1 minute". By default it processes all available data
    and stops.
    """
    writer = _build_stream_writer(stream, checkpoint_dir, trigger_interval).outputMode(
        "update"
    )
    with _apply_state_store_settings(stream.sparkSession):
        return writer.foreachBatch(lambda batch_df, _: merge_fn(batch_df)).start()


def start_append_query(
    stream: DataFrame,
    checkpoint_dir: str,
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    with _apply_state_store_settings(stream.sparkSession):
        return _build_stream_writer(stream, checkpoint_dir, trigger_interval).start(
            path, "parquet"
        )


def start_staging_query(
    stream: DataFrame,
    batch_transform: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, DataFrame]:
    """Stage transformed micro-batches in `<output>/<name>`; return the query and staged stream.

    A batch may be written twice after a crash, so consumers must tolerate duplicate rows.
    """
    spark = stream.sparkSession
    staging_dir = f"{output}/{name}"
    schema = batch_transform(spark.createDataFrame([], stream.schema)).schema
    touch(spark, f"{staging_dir}/_started")

    def append_batch(batch_df: DataFrame) -> None:
        batch_transform(batch_df).write.parquet(staging_dir, mode="append")

    query = start_merge_query(
        stream, f"{output}/progress/{name}", append_batch, trigger_interval
    )
    return query, read_parquet_stream(spark, schema, staging_dir)


def start_two_stage_pipeline(
    stream: DataFrame,
    batch_transform: Callable[[DataFrame], DataFrame],
    stateful_transform: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame], None],
    output: str,
    name: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Run `batch_transform`, then `stateful_transform`, and pass changed rows to `merge_fn`.

    A stateful query cannot rank rows or split a hot key, so `batch_transform` reduces each batch
    first. As with `start_staging_query`, `stateful_transform` must tolerate duplicate rows. Without
    `trigger_interval`, this blocks until both queries have processed all available data and
    stopped.
    """
    staging_query, staged_df = start_staging_query(
        stream, batch_transform, output, f"{name}_arrivals", trigger_interval
    )
    checkpoint_dir = f"{output}/progress/{name}"
    stateful_query = start_merge_query(
        stateful_transform(staged_df),
        checkpoint_dir,
        merge_fn,
        trigger_interval or _CATCH_UP_TRIGGER_INTERVAL,
    )
    if trigger_interval is None:
        try:
            await_queries(staging_query)
            stateful_query.processAllAvailable()
        finally:
            stateful_query.stop()
    return [staging_query, stateful_query]


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
