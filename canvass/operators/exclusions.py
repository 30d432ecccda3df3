"""Build and apply each job's exclusions: applicants, previously recommended candidates and staff.

Functions that take `jobs`, a table of distinct job ids, filter the applications and history to
those jobs before the first shuffle. Exclusions are represented as (job, candidate) rows, so popular
jobs do not cause skew. They are collected into one array per job only to build a request.

History stored as `BucketedHistory` is not shuffled; other pairs are shuffled to match its buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.jsontext import decode_ids, with_column_computed_once
from canvass.operators.ordered import add_running_aggregates
from canvass.operators.skew import broadcast_if_small, bloom_semi_join, skew_join
from canvass.operators.worklist import filter_and_merge_by_jobs, filter_by_jobs
from canvass.sources.buckets import BucketedHistory, pair_key
from canvass.sources.tables import Tables

# Source tables for the exclusions.
WAREHOUSE_TABLES = ("jobs", "users", "job_applications", "rec_history", "staff")

# Maximum number of staff rows that can be replicated for every job.
MAX_STAFF = 100_000


def read_applications(
    tables: Tables, *time_cols: str, jobs: DataFrame | None = None
) -> DataFrame:
    """Read applications keyed by global ids, with `time_cols`. Duplicate pairs may remain.

    Applications whose job or user is missing or has no global id exclude nobody and are dropped.
    Exact duplicates are removed before the joins.
    """
    applications = tables.read("job_applications", "job_id", "user_id", *time_cols)
    valid_jobs = tables.read("jobs", "id", "global_id").filter("global_id IS NOT NULL")
    selected_jobs = filter_by_jobs(valid_jobs.toDF("job_id", JOB_ID_COL), jobs)
    users = tables.read("users", "id", "global_id").filter("global_id IS NOT NULL")
    deduped_df = (
        applications
        if jobs is None
        else bloom_semi_join(applications, selected_jobs, "job_id")
    ).distinct()
    joined_df = deduped_df.join(selected_jobs, "job_id")
    return joined_df.join(users.toDF("user_id", CANDIDATE_ID_COL), "user_id").select(
        *PAIR_KEY_COLS, *time_cols
    )


def applicants(tables: Tables) -> DataFrame:
    """Return the distinct (job, applicant) pairs."""
    return read_applications(tables).distinct()


def read_recommendations(tables: Tables, *date_cols: str) -> DataFrame:
    """Read history rows with a non-null candidate, plus `recommend_at` if requested. Keeps duplicates."""
    history = tables.read("rec_history", "job_id", CANDIDATE_ID_COL, *date_cols)
    return history.filter("candidate_id IS NOT NULL").toDF(*PAIR_KEY_COLS, *date_cols)


def split_bucketed_history(tables: Tables) -> tuple[Tables, BucketedHistory | None]:
    """Return the tables with history emptied and its buckets, or `(tables, None)` if not bucketed."""
    if isinstance(buckets := tables.source("rec_history"), BucketedHistory):
        return (
            tables.replacing(rec_history=tables.read("rec_history").limit(0)),
            buckets,
        )
    return tables, None


def _read_bucketed_pairs(
    tables: Tables, buckets: BucketedHistory, jobs: DataFrame | None
) -> DataFrame:
    """Read the distinct history pairs for `jobs`. Shuffles only if `jobs` is too large to broadcast."""
    pairs = buckets.pairs(tables.spark)
    if jobs is None:
        return pairs
    return filter_by_jobs(
        bloom_semi_join(pairs, jobs, JOB_ID_COL), broadcast_if_small(jobs, JOB_ID_COL)
    )


def recommended(tables: Tables, jobs: DataFrame | None = None) -> DataFrame:
    """Return the distinct (job, candidate) pairs in the recommendation history."""
    tables, buckets = split_bucketed_history(tables)
    if buckets:
        return _read_bucketed_pairs(tables, buckets, jobs).select(*PAIR_KEY_COLS)
    return filter_and_merge_by_jobs(
        read_recommendations(tables), jobs, lambda rows: rows.distinct()
    )


def staff_ids(tables: Tables) -> DataFrame:
    """Return the distinct ids of staff, who are excluded from every job."""
    return (
        tables.read("staff")
        .filter("user_global_id IS NOT NULL")
        .toDF(CANDIDATE_ID_COL)
        .distinct()
    )


def get_user_ids(tables: Tables) -> DataFrame:
    """Return the distinct global ids of all users."""
    users = tables.read("users", "global_id").filter("global_id IS NOT NULL")
    return users.toDF(CANDIDATE_ID_COL).distinct()


def exclude_staff(rows: DataFrame, tables: Tables) -> DataFrame:
    """Drop rows whose candidate is in the staff table."""
    staff = tables.read("staff").toDF(CANDIDATE_ID_COL)
    return skew_join(rows, staff, CANDIDATE_ID_COL, "left_anti").select(*rows.columns)


def flag_candidates(rows: DataFrame, candidates: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, true where the row's candidate is in `candidates`, which must be distinct."""
    joined_df = skew_join(
        rows,
        candidates.selectExpr("*", f"true AS {flag_col}"),
        CANDIDATE_ID_COL,
        "left",
    )
    return joined_df.selectExpr(*rows.columns, f"{flag_col} IS NOT NULL AS {flag_col}")


def collect_staff_ids(tables: Tables) -> Column:
    """Return the distinct staff ids as one array. The query fails above `MAX_STAFF` rows."""
    error_message = f"staff has over {MAX_STAFF} rows, too many to list for every job"
    staff_ids_sql = f"IF(count(*) > {MAX_STAFF}, raise_error('{error_message}'), collect_set(user_global_id))"
    return tables.read("staff").limit(MAX_STAFF + 1).selectExpr(staff_ids_sql).scalar()


def build_staff_pairs(tables: Tables, jobs: DataFrame) -> DataFrame:
    """Return one row per job and staff member, for outputs that must list staff explicitly."""
    jobs_with_staff = jobs.withColumn("ids", collect_staff_ids(tables))
    return jobs_with_staff.selectExpr(
        *jobs.columns, "explode_outer(ids) AS candidate_id"
    ).dropna()


def _union_with_source_flags(
    applied_df: DataFrame, recommended_df: DataFrame
) -> DataFrame:
    return applied_df.selectExpr(
        "*", "true AS applied", "false AS recommended"
    ).unionByName(
        recommended_df.selectExpr("*", "false AS applied", "true AS recommended")
    )


def get_job_exclusions(tables: Tables, jobs: DataFrame | None = None) -> DataFrame:
    """Return applicant and history pairs, flagged `applied` or `recommended`. May contain duplicates."""
    return _union_with_source_flags(
        read_applications(tables, jobs=jobs), recommended(tables, jobs)
    )


def get_raw_exclusions(tables: Tables, jobs: DataFrame | None) -> DataFrame:
    """Like `get_job_exclusions`, but history keeps duplicates and Bloom filter false positives.

    This saves a shuffle for callers that deduplicate pairs and filter by job anyway.
    """
    history = read_recommendations(tables)
    recommended_df = (
        history if jobs is None else bloom_semi_join(history, jobs, JOB_ID_COL)
    )
    return _union_with_source_flags(
        read_applications(tables, jobs=jobs), recommended_df
    )


def build_exclusion_pairs(tables: Tables, jobs: DataFrame) -> DataFrame:
    """Return one row per job and excluded candidate, flagged `applied`, `recommended` and `is_staff`."""
    tables, buckets = split_bucketed_history(tables.open(*WAREHOUSE_TABLES))
    staff = build_staff_pairs(tables, jobs.select(JOB_ID_COL)).selectExpr(
        "*", "true AS is_staff"
    )
    flags = ("applied", "recommended", "is_staff")
    merged = (
        get_raw_exclusions(tables, jobs)
        .unionByName(staff, allowMissingColumns=True)
        .groupBy(*PAIR_KEY_COLS)
        .agg(*(F.expr(f"any({flag} IS TRUE) AS {flag}") for flag in flags))
    )
    if not buckets:
        return filter_by_jobs(merged, jobs)
    non_history_df = filter_by_jobs(merged, jobs).select(
        pair_key(F.col(JOB_ID_COL), F.col(CANDIDATE_ID_COL)), *flags
    )
    history = _read_bucketed_pairs(tables, buckets, jobs).selectExpr(
        "pair", "true AS recommended"
    )
    joined_df = history.hint("merge").join(
        non_history_df.drop("recommended"), "pair", "full"
    )
    return joined_df.selectExpr(
        "pair.*", *(f"{flag} IS TRUE AS {flag}" for flag in flags)
    )


def _get_distinct_exclusions(tables: Tables, jobs: DataFrame) -> DataFrame:
    """Return the distinct pairs from `get_raw_exclusions`."""
    tables, buckets = split_bucketed_history(tables)
    pairs = get_raw_exclusions(tables, jobs).select(*PAIR_KEY_COLS)
    if not buckets:
        return pairs.distinct()
    # Deduplicating on `pair` itself could make Spark shuffle the history to match this side.
    applied_df = pairs.distinct().select(
        pair_key(F.col(JOB_ID_COL), F.col(CANDIDATE_ID_COL))
    )
    history = bloom_semi_join(buckets.pairs(tables.spark), jobs, JOB_ID_COL).select(
        "pair"
    )
    return history.hint("merge").join(applied_df, "pair", "full").select("pair.*")


def build_exclusion_sets(tables: Tables, jobs: DataFrame) -> DataFrame:
    """Return one row per job with a sorted, possibly empty, `exclude_global_ids` array.

    Pairs are deduplicated across the cluster first, so the task that builds a job's array receives
    only its distinct ids. These must fit in one row, just as they must fit in one request;
    `paginate_candidates` has no such limit. Staff ids are added to each array after the shuffles.

    Bucketed history is joined in place, so only one list per bucket and job is shuffled from it.
    """
    job_exclusions = (
        _get_distinct_exclusions(tables.open(*WAREHOUSE_TABLES), jobs)
        .unionByName(jobs.select(JOB_ID_COL), allowMissingColumns=True)
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("collect_list(candidate_id) AS ids"),
            F.expr("any(candidate_id IS NULL) AS wanted"),
        )
        .filter("wanted")
    )
    excluded_ids = F.sort_array(F.array_union("ids", collect_staff_ids(tables)))
    return job_exclusions.select(JOB_ID_COL, excluded_ids.alias("exclude_global_ids"))


def paginate_candidates(pairs: DataFrame, page_size: int, output_col: str) -> DataFrame:
    """Split each job's candidates into sorted arrays of at most `page_size`, numbered by `page_no`."""
    return (
        add_running_aggregates(
            pairs.select(*PAIR_KEY_COLS),
            [JOB_ID_COL],
            [CANDIDATE_ID_COL],
            sums={"n_before": "1"},
        )
        .groupBy(JOB_ID_COL, F.expr(f"n_before DIV {page_size:d} + 1 AS page_no"))
        .agg(F.expr(f"sort_array(collect_list(candidate_id)) AS {output_col}"))
    )


def parse_id_lists(rows: DataFrame, text_col: str) -> DataFrame:
    """Replace `text_col`, an id list serialized by a warehouse client, with `ids` and `n_ids`."""
    decoded_df = with_column_computed_once(rows, "_ids", decode_ids(text_col)).drop(
        text_col
    )
    return decoded_df.selectExpr(
        "* EXCEPT (_ids)", "_ids AS ids", "bigint(size(_ids)) AS n_ids"
    )


def drop_excluded(
    rows: DataFrame, tables: Tables, own: DataFrame, **merged: str
) -> DataFrame:
    """Deduplicate `rows` by (job, candidate), dropping staff and the per-job exclusions in `own`.

    `merged` maps output columns to the SQL aggregates that combine duplicate pairs. Deduplication
    and exclusion share one aggregation, so duplicates on either side collapse before the shuffle.
    """
    eligible_df = (
        rows.unionByName(
            own.selectExpr(*PAIR_KEY_COLS, "true AS barred"), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("any(barred) AS barred"),
            *(F.expr(f"{expr} AS {name}") for name, expr in merged.items()),
        )
        .filter("barred IS NULL")
        .drop("barred")
    )
    return exclude_staff(eligible_df, tables)


def screen(
    rows: DataFrame, tables: Tables, jobs: DataFrame, **merged: str
) -> DataFrame:
    """Apply `drop_excluded` with the warehouse exclusions for `jobs`. Bucketed history is not shuffled."""
    tables, buckets = split_bucketed_history(tables.open(*WAREHOUSE_TABLES))
    eligible_df = drop_excluded(
        rows, tables, get_raw_exclusions(tables, jobs), **merged
    )
    return buckets.drop_recorded(eligible_df) if buckets else eligible_df
