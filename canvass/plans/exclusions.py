"""Spark jobs that compute and incrementally refresh the excluded candidates for each job posting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, PAIR_KEY_COLS
from canvass.functions.times import utc_midnight
from canvass.operators.exclusions import (
    read_applications,
    build_exclusion_pairs,
    build_exclusion_sets,
    paginate_candidates,
    read_recommendations,
)
from canvass.operators.worklist import get_all_jobs, listed_jobs
from canvass.settings import PAGE_SIZE
from canvass.sources.buckets import BucketedHistory
from canvass.sources.files import checkpoint_dataframe, resolve_output_folder
from canvass.sources.history import History
from canvass.sources.store import KeyedTable, StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables


def exclusion_sets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return, for each listed job, the sorted ids of its applicants, history candidates and all staff."""
    tables = open_tables(spark, inputs)
    exclusions = build_exclusion_sets(tables, listed_jobs(tables))
    return exclusions.selectExpr("*", "bigint(size(exclude_global_ids)) AS n_excluded")


def exclusion_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per listed job and excluded candidate, with the exclusion reasons."""
    tables = open_tables(spark, inputs)
    return build_exclusion_pairs(tables, listed_jobs(tables))


def bucketed_exclusions(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain a bucketed history, and return the excluded pairs without shuffling it.

    The first call writes the history to `<output>/history_buckets`; later calls append missing rows
    and compact it. Runs and other jobs can then read that folder through `BucketedHistory`.
    """
    tables = open_tables(spark, inputs)
    path = f"{resolve_output_folder(spark, output)}/history_buckets"
    if StoredTable(spark, path).exists():
        History(spark, BucketedHistory(path)).catch_up(tables.read("rec_history"))
        BucketedHistory(path).tidy(spark)
    else:
        BucketedHistory.create(tables.read("rec_history"), path, buckets)
    return exclusion_pairs(spark, tables.replacing(rec_history=BucketedHistory(path)))


def exclusion_pages(
    spark: SparkSession, inputs: Inputs, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each listed job's exclusions, for uploading lists that are too long for one request."""
    tables = open_tables(spark, inputs)
    return paginate_candidates(
        build_exclusion_pairs(tables, listed_jobs(tables)),
        page_size,
        "exclude_global_ids",
    )


def find_busiest_job(tables: Tables) -> str | None:
    """Return the global id with the most application rows (lowest id on ties), or None if there are no jobs."""
    application_counts = (
        tables.read("job_applications", "job_id").groupBy("job_id").count()
    )
    top_job = (
        tables.read("jobs", "id", "global_id")
        .filter("global_id IS NOT NULL")
        .join(application_counts, F.expr("id = job_id"), "left")
        .groupBy("global_id")
        .agg(F.expr("sum(count) AS n_rows"))
        .orderBy(F.desc_nulls_last("n_rows"), "global_id")
        .first()
    )
    return top_job and top_job.global_id


def single_job_exclusions(
    spark: SparkSession, inputs: Inputs, job_global_id: str | None = None
) -> DataFrame:
    """Return the exclusions of one job, by default the one with the most applications.

    An unknown id returns no rows. The id is passed as a literal and never interpolated into SQL.
    It is pushed down to the scans as a predicate, as is the range of its postings' integer ids, by
    which applications are stored.
    """
    tables = open_tables(spark, inputs)
    target_id = F.lit(
        find_busiest_job(tables) if job_global_id is None else job_global_id
    ).cast("string")
    postings = tables.read("jobs", "id", "global_id").filter(
        F.col("global_id") == target_id
    )
    min_id, max_id = postings.agg(F.min("id"), F.max("id")).first()
    applications = tables.read("job_applications", "job_id", "user_id")
    history = tables.read("rec_history", "job_id", CANDIDATE_ID_COL)
    filtered_tables = tables.replacing(
        jobs=postings,
        job_applications=applications.filter(F.col("job_id").between(min_id, max_id)),
        rec_history=history.filter(F.col("job_id") == target_id),
    )
    return build_exclusion_pairs(filtered_tables, get_all_jobs(filtered_tables)).select(
        *PAIR_KEY_COLS
    )


def _aggregate_earliest_exclusions(tables: Tables) -> DataFrame:
    applications = read_applications(tables, "applied_at").selectExpr(
        "*", "true AS applied"
    )
    return (
        applications.unionByName(
            read_recommendations(tables, "recommend_at"), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("any(applied IS TRUE) AS applied"),
            F.expr("min(applied_at) AS first_applied_at"),
            F.expr("min(recommend_at) AS first_recommended_on"),
        )
    )


def merge_exclusions(store: KeyedTable, incremental_tables: Tables) -> DataFrame:
    """Upsert applications and history rows into a store of excluded pairs.

    The stored values are a flag and two minima, so late-arriving and duplicate rows need no special
    handling. Only changed pairs are written and returned, with `action` 'inserted' or 'updated'.
    """
    values_sql = "struct(applied, first_applied_at, first_recommended_on)"
    merged = (
        _aggregate_earliest_exclusions(incremental_tables)
        .join(
            store.read().selectExpr(*PAIR_KEY_COLS, f"{values_sql} AS stored"),
            PAIR_KEY_COLS,
            "left",
        )
        .selectExpr(
            *PAIR_KEY_COLS,
            "applied OR stored.applied IS TRUE AS applied",
            "least(first_applied_at, stored.first_applied_at) AS first_applied_at",
            "least(first_recommended_on, stored.first_recommended_on) AS first_recommended_on",
            "stored",
        )
    )
    changes = checkpoint_dataframe(
        merged.filter(f"NOT stored <=> {values_sql}").selectExpr(
            "* EXCEPT (stored)", "nvl2(stored, 'updated', 'inserted') AS action"
        )
    )
    store.upsert(changes.drop("action"))
    return changes


def exclusion_store_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    since: date = date(2024, 6, 1),
) -> DataFrame:
    """Incrementally refresh the `exclusion_store` table with rows that arrived on or after `since`.

    Applications are filtered by load time, so late arrivals are not missed. If the store does not
    exist, it is first backfilled from the older rows. Returns the store with each pair's `action`.
    """
    tables = open_tables(spark, inputs)
    applications = tables.read("job_applications")
    history = tables.read("rec_history")
    is_new_application = F.col("loaded_at") >= utc_midnight(since)
    is_new_recommendation = F.col("recommend_at") >= F.lit(since)

    store = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/exclusion_store", PAIR_KEY_COLS
    )
    if not store.exists():
        backfill_tables = tables.replacing(
            job_applications=applications.filter(~is_new_application),
            rec_history=history.filter(~is_new_recommendation),
        )
        store.replace(_aggregate_earliest_exclusions(backfill_tables))
    incremental_tables = tables.replacing(
        job_applications=applications.filter(is_new_application),
        rec_history=history.filter(is_new_recommendation),
    )
    actions = merge_exclusions(store, incremental_tables).select(
        *PAIR_KEY_COLS, "action"
    )
    return (
        store.read()
        .join(actions, PAIR_KEY_COLS, "left")
        .fillna({"action": "unchanged"})
    )
