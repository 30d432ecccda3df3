"""Full-table copy jobs: snapshot the warehouse for runs to read, and purge deleted accounts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL
from canvass.operators.exclusions import get_user_ids
from canvass.operators.skew import salted_anti_join
from canvass.session import run_concurrently
from canvass.sources.files import resolve_output_folder
from canvass.sources.schemas import SCHEMAS
from canvass.sources.store import StoredBundle, StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables

# Columns of each warehouse table that must be non-null for a row to be usable for exclusions.
_REQUIRED_COLUMNS = {
    "jobs": ["global_id"],
    "users": ["global_id"],
    "job_applications": ["job_id", "user_id"],
    "rec_history": ["candidate_id"],
    "staff": ["user_global_id"],
}

# Maps each table that references candidates to the output column for its purged row count.
_PURGE_COUNT_COLUMNS = {
    "rec_history": "n_history",
    "receipts": "n_receipts",
    "scores": "n_scores",
}


def _build_validated_writer(tables: Tables, table: str) -> DataFrameWriter:
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is null'"
        for name in _REQUIRED_COLUMNS[table]
    )
    validated_df = tables.read(table).selectExpr(
        "*", f"CASE {null_checks} END AS reason"
    )
    verdict_expr = "nvl2(reason, 'rejected', 'stored') AS verdict"
    return validated_df.selectExpr("*", verdict_expr).write.partitionBy("verdict")


def _read_snapshot_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    schemas = {
        table: f"{SCHEMAS[table]}, reason string, verdict string"
        for table in _REQUIRED_COLUMNS
    }
    return StoredBundle(spark, f"{output}/snapshot").read(schemas)


def _count_rows(table: str, df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*df.columns)
        .count()
        .selectExpr(
            f"'{table}' AS table_name",
            "nvl(sum(count), 0) AS n_read",
            "nvl(sum(count) FILTER (WHERE verdict = 'rejected'), 0) AS n_rejected",
            "nvl(sum(count) FILTER (WHERE verdict = 'stored'), 0) AS n_stored",
            "count_if(verdict = 'stored') AS n_distinct",
        )
    )


def warehouse_snapshot_load(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Copy the five warehouse tables into a snapshot and return its row counts.

    Each source is read once. Rows with a null in a required column are written to the
    `verdict=rejected` partition with the reason. The previous snapshot is replaced only after all
    five tables are written, so `open_snapshot` never reads a mix of versions.
    """
    tables, output = open_tables(spark, inputs), resolve_output_folder(spark, output)
    writers = {
        table: _build_validated_writer(tables, table) for table in _REQUIRED_COLUMNS
    }
    StoredBundle(spark, f"{output}/snapshot").replace(**writers)
    count_dfs = (
        _count_rows(table, df)
        for table, df in _read_snapshot_tables(spark, output).items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def open_snapshot(
    spark: SparkSession, output: str, others: Inputs | None = None
) -> Tables:
    """Open the warehouse tables from the latest snapshot, and any remaining tables from `others`."""
    snapshot_dfs = _read_snapshot_tables(spark, output)
    valid_dfs = {
        table: df.filter("verdict = 'stored'") for table, df in snapshot_dfs.items()
    }
    return open_tables(spark, others or Tables(spark)).replacing(**valid_dfs)


def purge_deleted_users(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write copies of the history, send log and scores with deleted users removed.

    All other rows are preserved, including any columns outside the declared schema.

    Returns the deleted users, with the number of rows removed from each table.
    """
    tables, output = open_tables(spark, inputs), resolve_output_folder(spark, output)
    references_df = reduce(
        DataFrame.unionByName,
        (
            tables.read(name, CANDIDATE_ID_COL).selectExpr("*", f"'{name}' AS source")
            for name in _PURGE_COUNT_COLUMNS
        ),
    )
    counts_df = (
        references_df.filter("candidate_id IS NOT NULL")
        .groupBy(CANDIDATE_ID_COL)
        .agg(
            *(
                F.expr(f"count_if(source = '{name}') AS {count_col}")
                for name, count_col in _PURGE_COUNT_COLUMNS.items()
            )
        )
    )
    deleted_users_df = StoredTable(spark, f"{output}/purged_candidates").replace(
        counts_df.join(get_user_ids(tables), CANDIDATE_ID_COL, "left_anti")
    )

    def purge_table(table: str) -> None:
        retained_df = salted_anti_join(
            tables.as_stored(table), deleted_users_df, CANDIDATE_ID_COL
        )
        StoredTable(spark, f"{output}/{table}").replace(retained_df)

    run_concurrently(
        spark, *(partial(purge_table, table) for table in _PURGE_COUNT_COLUMNS)
    )
    return deleted_users_df
