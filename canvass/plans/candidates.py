"""Spark jobs that retrieve candidates from the recommender or from a score table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators import sheets
from canvass.operators.exclusions import build_exclusion_sets
from canvass.operators.ordered import add_running_aggregates
from canvass.operators.recommender import (
    REQUEST_SCHEMA,
    Client,
    ask_each,
    build_requests,
)
from canvass.operators.responses import (
    enforce_request_constraints,
    parse_responses,
    get_valid_candidate_lists,
)
from canvass.operators.selection import (
    collect_candidate_lists,
    build_ranking_order,
    select_top_per_job,
    get_contactable_pairs,
)
from canvass.operators.worklist import get_all_jobs, listed_jobs, filter_by_jobs
from canvass.settings import LIMIT, NATIONALITIES, RequestOptions
from canvass.sources.files import checkpoint_dataframe, resolve_output_folder
from canvass.sources.store import StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables


def _build_listed_job_requests(tables: Tables, options: RequestOptions) -> DataFrame:
    return build_requests(build_exclusion_sets(tables, listed_jobs(tables)), options)


def recommender_requests(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    options: RequestOptions = RequestOptions(),
) -> DataFrame:
    """Write one request per listed job as JSON Lines, and return the stored requests."""
    path = f"{resolve_output_folder(spark, output)}/requests"
    requests = _build_listed_job_requests(open_tables(spark, inputs), options)
    return StoredTable(spark, path, REQUEST_SCHEMA, "json").replace(requests)


def call_recommender(
    spark: SparkSession,
    inputs: Inputs,
    client: Client,
    output: str | None = None,
    options: RequestOptions = RequestOptions(),
    callers: int | None = None,
) -> DataFrame:
    """Call `client` once per listed job, and return the stored responses and errors.

    If `output` already contains the responses, they are returned without calling `client`.
    """
    tables = open_tables(spark, inputs)
    responses_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/responses"
    )
    return responses_table.write_once(
        lambda: ask_each(_build_listed_job_requests(tables, options), client, callers)
    )


def response_validation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each response's ordered candidates, or a status that explains why it has none."""
    return parse_responses(open_tables(spark, inputs).read("responses")).selectExpr(
        JOB_ID_COL,
        "status",
        "candidate_ids",
        "bigint(array_size(candidate_ids)) AS n_candidates",
        "n_dropped",
    )


def enforce_response_rules(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT
) -> DataFrame:
    """Remove excluded, duplicate and over-limit candidates from the responses of all known jobs."""
    tables = open_tables(spark, inputs)
    candidate_lists = get_valid_candidate_lists(tables.read("responses"))
    jobs_with_responses = tables.read("responses", JOB_ID_COL).join(
        get_all_jobs(tables), JOB_ID_COL, "left_semi"
    )
    return enforce_request_constraints(
        candidate_lists, tables, jobs_with_responses, limit
    )


def suppress_scores(
    spark: SparkSession, inputs: Inputs, nationalities: Sequence[str] = NATIONALITIES
) -> DataFrame:
    """Filter the score table to the candidates that each listed job may contact."""
    tables = open_tables(spark, inputs)
    return get_contactable_pairs(tables, listed_jobs(tables), nationalities)


def top_candidates(
    spark: SparkSession,
    inputs: Inputs,
    limit: int = LIMIT,
    nationalities: Sequence[str] = NATIONALITIES,
) -> DataFrame:
    """Return the top `limit` candidates and the cutoff score for every job, listed or not."""
    tables = open_tables(spark, inputs)
    top_pairs = select_top_per_job(
        get_contactable_pairs(tables, None, nationalities), limit
    )
    candidate_lists = collect_candidate_lists(
        top_pairs, get_all_jobs(tables), F.expr("min(score) AS cutoff_score")
    )
    return candidate_lists.selectExpr(
        JOB_ID_COL,
        "candidate_ids",
        "size(candidate_ids) AS n_candidates",
        "cutoff_score",
    )


def replay_sheet_runs(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT
) -> DataFrame:
    """Replay all valid exports in order as score-based runs, each excluding earlier selections.

    The runs need not execute sequentially. A job's ranking is the same in every run, so the nth
    export that lists the job selects the nth batch of `limit` candidates from that ranking.
    """
    tables = open_tables(spark, inputs)
    export_cols = ["fetched_at", "export_id"]
    entries = sheets.build_sheet_worklists(
        sheets.read_valid_exports(tables), export_cols
    ).select(JOB_ID_COL, *export_cols)
    known_entries = checkpoint_dataframe(filter_by_jobs(entries, get_all_jobs(tables)))
    numbered_entries = add_running_aggregates(
        known_entries, [JOB_ID_COL], export_cols, sums={"turn": "1"}
    )

    pairs = get_contactable_pairs(tables, known_entries.select(JOB_ID_COL).distinct())
    batches = add_running_aggregates(
        pairs, [JOB_ID_COL], build_ranking_order(), sums={"n_better": "1"}
    ).selectExpr(
        *PAIR_KEY_COLS,
        f"n_better DIV {limit:d} AS turn",
        f"int(n_better % {limit:d}) + 1 AS pos",
    )
    return batches.join(numbered_entries, [JOB_ID_COL, "turn"]).select(
        "export_id", JOB_ID_COL, "pos", CANDIDATE_ID_COL
    )
