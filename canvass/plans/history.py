"""Spark jobs that record, sync, rebuild, compact and export the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL
from canvass.functions.statuses import ACCEPTED_SQL
from canvass.operators.history import (
    HISTORY_COLUMNS,
    build_history_from_receipts,
    to_warehouse_format,
)
from canvass.operators.skew import bloom_semi_join
from canvass.session import run_concurrently
from canvass.sources.files import checkpoint_dataframe, resolve_output_folder
from canvass.sources.history import History
from canvass.sources.store import KeyedTable, StoredTable
from canvass.sources.tables import Inputs, open_tables


def record_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Backfill a copy of the history with missing sends that got a response, and return the copy.

    This repairs the history after runs that crashed between sending and recording. A second pass
    reconciles the send log with what was actually stored, and should be a no-op.
    """
    tables = open_tables(spark, inputs)
    history, receipt_history = run_concurrently(
        spark,
        lambda: History.copy_of(
            tables, f"{resolve_output_folder(spark, output)}/rec_history.parquet"
        ),
        lambda: checkpoint_dataframe(
            build_history_from_receipts(tables.read("receipts")).drop("run_id", "pos")
        ),
    )
    history.top_up(receipt_history)
    history.top_up(receipt_history)
    return history.read()


def sync_history_copy(warehouse: History, working_copy: History) -> DataFrame:
    """Sync the warehouse history and a run's working copy by appending missing rows to each.

    Returns each row whose counts differed, with both counts, the side it was `appended_to` and its
    count on that side after the sync (`n_after`). A second sync verifies the result. It is a no-op
    unless either side was written to concurrently, in which case a RuntimeError is raised.
    """
    row_struct = F.struct(*HISTORY_COLUMNS).alias("row")
    differences = warehouse.sync_with(working_copy).select(
        row_struct,
        F.xxhash64(*HISTORY_COLUMNS).alias("digest"),
        F.col("n_one").alias("n_warehouse"),
        F.col("n_other").alias("n_copy"),
        F.expr("IF(n_one < n_other, 'warehouse', 'copy') AS appended_to"),
    )
    if not warehouse.sync_with(working_copy).isEmpty():
        raise RuntimeError("a history was written to while it was being synced")

    def add_post_sync_counts(side: str, history: History) -> DataFrame:
        stored = history.read().select(
            row_struct, F.xxhash64(*HISTORY_COLUMNS).alias("digest")
        )
        appended = differences.filter(F.col("appended_to") == side)
        counts = bloom_semi_join(stored, appended, "digest").groupBy("row").count()
        return appended.join(counts, "row", "left")

    sync_report = add_post_sync_counts("warehouse", warehouse).union(
        add_post_sync_counts("copy", working_copy)
    )
    return sync_report.selectExpr(
        "row.*", "n_warehouse", "n_copy", "appended_to", "count AS n_after"
    )


def replay_run(history_table: KeyedTable, receipts: DataFrame, run_id: str) -> None:
    """Overwrite one run's rows in a rebuilt history with rows derived from its current receipts."""
    run_receipts = receipts.filter(F.col("run_id") == run_id)
    history_table.upsert(
        build_history_from_receipts(run_receipts, recorded=ACCEPTED_SQL),
        cleared=run_receipts.select("run_id").distinct(),
    )


def history_rebuild_accepted(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Rebuild the history from the send log, including only sends that the webhook accepted.

    The latest run may still have been sending during the rebuild, so it is replayed afterwards.
    """
    path = f"{resolve_output_folder(spark, output)}/accepted_history"
    history_table = KeyedTable(spark, path, ["run_id"])
    history_table.replace(
        build_history_from_receipts(
            open_tables(spark, inputs).read("receipts"), recorded=ACCEPTED_SQL
        )
    )

    receipts = open_tables(spark, inputs).read("receipts")
    latest_receipt = (
        receipts.select("sent_at", "run_id")
        .orderBy(F.desc("sent_at"), "run_id")
        .first()
    )
    if latest_receipt:
        replay_run(history_table, receipts, latest_receipt.run_id)
    return history_table.read()


def history_compaction(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the history as one row per pair, which yields the same exclusions and is faster to read."""
    compacted = (
        open_tables(spark, inputs)
        .read("rec_history")
        .filter("candidate_id IS NOT NULL")
        .groupBy("job_id", CANDIDATE_ID_COL)
        .agg(
            F.expr("min(recommend_at) AS first_on"),
            F.expr("max(recommend_at) AS last_on"),
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT recommend_at) AS n_days"),
        )
    )
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/compact_history"
    ).replace(compacted)


def history_variant_ids(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the history in the warehouse format, and read each candidate id back as a string and as JSON."""
    history = open_tables(spark, inputs).read("rec_history")
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/warehouse_history"
    )
    return table.replace(to_warehouse_format(history)).selectExpr(
        "job_id",
        "recommend_on",
        "CAST(candidate_id AS string) AS candidate_id",
        "to_json(candidate_id) AS candidate_json",
    )
