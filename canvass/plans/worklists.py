"""Jobs that validate sheet exports, load them as worklists and track worklist changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, ROUTING_COLS
from canvass.operators import sheets
from canvass.operators.ordered import add_running_aggregates, top_k
from canvass.operators.worklist import (
    WorklistError,
    get_latest_per_job,
    get_pending_worklist,
)
from canvass.session import run_concurrently
from canvass.sources.exports import archive_exports, read_archive
from canvass.sources.files import checkpoint_dataframe, resolve_output_folder
from canvass.sources.store import KeyedTable, StoredTable
from canvass.sources.tables import Inputs, open_tables


def sheet_validation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate each export, returning row and job counts if it is valid and the error if not."""
    exports_df = open_tables(spark, inputs).read("sheet_exports", "export_id", "body")
    job_ids_expr = "array_compact(array_distinct(transform(rows, row -> get(row, offsets.global_id))))"
    return sheets.validate_exports(exports_df).selectExpr(
        "export_id",
        "status",
        "missing_columns",
        "IF(status = 'short_row', first_short_row, NULL) AS first_short_row",
        "IF(status = 'ok', bigint(size(rows)), NULL) AS n_rows",
        f"IF(status = 'ok', bigint(size({job_ids_expr})), NULL) AS n_jobs",
    )


def sheet_to_worklist(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Archive the exports as JSON files and load them as one worklist per export.

    Valid exports are written to the `worklists` table, which is returned. Invalid exports are
    quarantined in `rejected_exports` in full, with their raw body and the rejection reason.
    """
    output = resolve_output_folder(spark, output)
    archive_exports(
        open_tables(spark, inputs).read("sheet_exports"), f"{output}/exports"
    )
    exports_df = read_archive(spark, f"{output}/exports").selectExpr(
        "*", "body AS raw_body"
    )
    validated_df = checkpoint_dataframe(
        sheets.validate_exports(exports_df).selectExpr(
            "* EXCEPT (raw_body)", "IF(status = 'ok', NULL, raw_body) AS body"
        )
    )
    worklists = StoredTable(spark, f"{output}/worklists")
    quarantine = StoredTable(spark, f"{output}/rejected_exports")
    run_concurrently(
        spark,
        lambda: worklists.replace(
            sheets.build_sheet_worklists(sheets.filter_accepted_exports(validated_df))
        ),
        lambda: quarantine.replace(sheets.filter_rejected_exports(validated_df)),
    )
    return worklists.read()


def worklist_latest(
    spark: SparkSession, inputs: Inputs, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Deduplicate `worklist_rows` to one entry per job and flag the jobs that a run would skip.

    Rows without a job id are quarantined in `rejected_rows`. With `strict`, any such row raises
    `WorklistError`.
    """
    tables = open_tables(spark, inputs)
    missing_id_df = tables.read("worklist_rows").filter("global_id IS NULL")
    quarantine = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/rejected_rows"
    )
    rejected_df = quarantine.replace(
        missing_id_df.selectExpr("*", "'the row has no job id' AS reason")
    )
    if (
        strict
        and (first_row_no := rejected_df.agg(F.min("row_no")).first()[0]) is not None
    ):
        raise WorklistError(
            f"worklist row {first_row_no} has no job id; see {quarantine.path}"
        )
    return get_pending_worklist(tables)


def worklist_upsert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert each sheet's latest valid export into the `worklist` table.

    The table is initialized from `worklist_rows`. If several sheets list a job, the most recently
    fetched one takes precedence. Only new and changed entries are written. Returns every entry with
    the `action` taken: 'inserted', 'updated', 'unchanged', or 'kept' if no sheet lists it.
    """
    tables = open_tables(spark, inputs)
    target = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/worklist", [JOB_ID_COL]
    )
    if not target.exists():
        target.replace(
            get_latest_per_job(tables.read("worklist_rows")).select(
                JOB_ID_COL, *ROUTING_COLS
            )
        )

    latest_df = sheets.get_latest_per_sheet(sheets.read_valid_exports(tables))
    entries_df = sheets.build_sheet_worklists(latest_df, ["export_id", "fetched_at"])
    source_df = top_k(
        entries_df, [JOB_ID_COL], [F.desc("fetched_at"), F.desc("export_id")], 1
    )

    routing_struct = f"struct({', '.join(ROUTING_COLS)})"
    target_df = target.read().selectExpr(JOB_ID_COL, f"{routing_struct} AS stored")
    merged_df = checkpoint_dataframe(
        target_df.join(
            source_df.selectExpr(JOB_ID_COL, f"{routing_struct} AS listed"),
            JOB_ID_COL,
            "full",
        ).selectExpr(
            JOB_ID_COL,
            *(f"coalesce(listed, stored).{name} AS {name}" for name in ROUTING_COLS),
            """CASE WHEN stored IS NULL THEN 'inserted' WHEN listed IS NULL THEN 'kept'
                    WHEN listed = stored THEN 'unchanged' ELSE 'updated' END AS action""",
        )
    )
    target.upsert(merged_df.filter("action IN ('inserted', 'updated')").drop("action"))
    return merged_df


def routing_versions(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of the routing columns for each sheet and job.

    Uses gaps-and-islands: a sheet's exports are numbered from newest to oldest, as are the exports
    containing a given entry. The difference between the two numbers is constant within an unbroken
    sequence of exports containing the entry, and changes after each gap.
    """
    exports_df = add_running_aggregates(
        checkpoint_dataframe(sheets.read_valid_exports(open_tables(spark, inputs))),
        ["sheet_id"],
        [F.desc("fetched_at"), F.desc("export_id")],
        sums={"n_newer": "1"},
        lasts={"replaced_at": "fetched_at"},
    )
    export_cols = ["sheet_id", "export_id", "fetched_at", "replaced_at", "n_newer"]
    entry_key_cols = ["sheet_id", JOB_ID_COL, *ROUTING_COLS]
    entries_df = sheets.build_sheet_worklists(exports_df, export_cols).drop("job_pos")
    versions_df = (
        add_running_aggregates(
            entries_df, entry_key_cols, ["n_newer"], sums={"n_newer_alike": "1"}
        )
        .groupBy(*entry_key_cols, F.expr("n_newer - n_newer_alike"))
        .agg(
            F.expr("max_by(export_id, n_newer) AS first_export_id"),
            F.expr("min(fetched_at) AS valid_from"),
            F.expr("min_by(replaced_at, n_newer) AS valid_to"),
        )
        .select(
            "sheet_id",
            JOB_ID_COL,
            "first_export_id",
            *ROUTING_COLS,
            "valid_from",
            "valid_to",
        )
    )
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/routing_versions"
    ).replace(versions_df)
