"""Worklist operators: the jobs that a run processes, their order and their sender details."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL
from canvass.operators.skew import bloom_semi_join, skew_join
from canvass.sources.files import checkpoint_dataframe
from canvass.sources.tables import Tables

# Source tables of the pending worklist.
WORKLIST_TABLES = ("worklist_rows", "jobs")


class WorklistError(ValueError):
    """Raised when a worklist fails validation in strict mode."""


def get_latest_per_job(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate numbered rows to one entry per job in each `within` group.

    A duplicated job keeps its first row number as `job_pos` but takes all sender details from its
    last row, including blanks. Null details become ''. Rows without a job id are dropped.
    """
    return (
        df.filter("global_id IS NOT NULL")
        .groupBy(*within, "global_id")
        .agg(
            F.expr("min(row_no) AS job_pos"),
            F.expr("count(*) AS n_rows"),
            F.expr("max_by(struct(sent_by, name, additional_cc), row_no) AS last_row"),
        )
        .selectExpr(
            *within,
            f"global_id AS {JOB_ID_COL}",
            "job_pos",
            "n_rows",
            "coalesce(last_row.sent_by, '') AS sent_by",
            "coalesce(last_row.name, '') AS name",
            "coalesce(last_row.additional_cc, '') AS cc",
        )
    )


def _read_global_ids(tables: Tables, table_name: str) -> DataFrame:
    return (
        tables.read(table_name, "global_id")
        .filter("global_id IS NOT NULL")
        .toDF(JOB_ID_COL)
        .distinct()
    )


def get_all_jobs(tables: Tables) -> DataFrame:
    """Return the global ids of all jobs, deduplicated because reposts can share an id."""
    return _read_global_ids(tables, "jobs")


def listed_jobs(tables: Tables) -> DataFrame:
    """Checkpoint and return the distinct global ids on the pending worklist that exist in `jobs`."""
    worklist_ids = _read_global_ids(tables.open(*WORKLIST_TABLES), "worklist_rows")
    return checkpoint_dataframe(
        worklist_ids.join(get_all_jobs(tables), JOB_ID_COL, "left_semi")
    )


def filter_by_jobs(df: DataFrame, jobs: DataFrame | None) -> DataFrame:
    """Return the rows that belong to one of `jobs`, or all rows if `jobs` is None.

    If `df` may contain many duplicates, use `filter_and_merge_by_jobs`.
    """
    return (
        df
        if jobs is None
        else skew_join(df, jobs.select(JOB_ID_COL), JOB_ID_COL, "left_semi")
    )


def filter_and_merge_by_jobs(
    df: DataFrame, jobs: DataFrame | None, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter `df` to `jobs` and deduplicate the rows with `merge`.

    A Bloom filter drops nearly all other jobs at scan time, regardless of the size of `jobs`. The
    exact semi-join may require a shuffle by job, so it runs after deduplication.
    """
    return (
        merge(df)
        if jobs is None
        else filter_by_jobs(merge(bloom_semi_join(df, jobs, JOB_ID_COL)), jobs)
    )


def flag_known_jobs(worklist: DataFrame, tables: Tables) -> DataFrame:
    """Add a `known` column, which is false for entries that a run skips because the job does not exist."""
    joined = skew_join(
        worklist,
        get_all_jobs(tables).selectExpr("*", "true AS known"),
        JOB_ID_COL,
        "left",
    )
    return joined.selectExpr(*worklist.columns, "known IS NOT NULL AS known")


def get_pending_worklist(tables: Tables) -> DataFrame:
    """Return one entry per job in `worklist_rows`, with the `known` flag."""
    return flag_known_jobs(
        get_latest_per_job(tables.open(*WORKLIST_TABLES).read("worklist_rows")), tables
    )
