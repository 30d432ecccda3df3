"""Intermediate results of a run, for debugging why a candidate was or was not contacted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL
from canvass.operators import sheets
from canvass.operators.exclusions import (
    applicants,
    read_applications,
    build_exclusion_sets,
    paginate_candidates,
    recommended,
)
from canvass.operators.history import build_history_from_receipts
from canvass.operators.outbox import attach_routing, notifications
from canvass.operators.recommender import build_requests, encode_requests
from canvass.operators.responses import explode_lists, get_valid_candidate_lists
from canvass.operators.selection import (
    select_top_per_job,
    get_contactable_pairs,
    filter_eligible_scores,
    highest_per_pair,
)
from canvass.operators.worklist import listed_jobs, get_pending_worklist
from canvass.settings import LIMIT, NATIONALITIES, PAGE_SIZE, RequestOptions
from canvass.sources.tables import Inputs, open_tables


def grid_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all rows of every export that parses as a grid, valid or not. Row 0 is the header."""
    grids_df = sheets.parse_grids(
        open_tables(spark, inputs).read("sheet_exports", "export_id", "body")
    )
    return grids_df.selectExpr("export_id", "posexplode(grid) AS (row_no, cells)")


def named_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the rows of valid exports with cells resolved by header name, null where missing."""
    return sheets.explode_sheet_rows(
        sheets.read_valid_exports(open_tables(spark, inputs))
    )


def known_jobs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the pending worklist's jobs that exist. A run makes one request for each."""
    return listed_jobs(open_tables(spark, inputs))


def resolved_applications(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the applications used for exclusions, with global ids and no exact duplicates."""
    return read_applications(open_tables(spark, inputs), "applied_at", "loaded_at")


def applicants_per_job(
    spark: SparkSession, inputs: Inputs, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each job's applicants as sorted arrays, paginated to limit row size for popular jobs."""
    return paginate_candidates(
        applicants(open_tables(spark, inputs)), page_size, "candidate_ids"
    )


def history_per_job(
    spark: SparkSession, inputs: Inputs, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each job's previously recommended candidates as sorted, paginated arrays."""
    return paginate_candidates(
        recommended(open_tables(spark, inputs)), page_size, "candidate_ids"
    )


def request_bodies(
    spark: SparkSession, inputs: Inputs, options: RequestOptions = RequestOptions()
) -> DataFrame:
    """Return the exact request body sent to the recommender for each listed job."""
    tables = open_tables(spark, inputs)
    return encode_requests(
        build_requests(build_exclusion_sets(tables, listed_jobs(tables)), options)
    )


def response_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explode each valid response into one row per candidate, with its list position."""
    return explode_lists(
        get_valid_candidate_lists(open_tables(spark, inputs).read("responses"))
    )


def eligible_pairs(
    spark: SparkSession, inputs: Inputs, nationalities: Sequence[str] = NATIONALITIES
) -> DataFrame:
    """Return the scored pairs that pass the nationality filter, before exclusions are applied."""
    scores_df = open_tables(spark, inputs).read("scores")
    return highest_per_pair(filter_eligible_scores(scores_df, nationalities))


def chosen_by_score(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT
) -> DataFrame:
    """Return the candidates a score-based run would notify per listed job, ranked by score."""
    tables = open_tables(spark, inputs)
    top_df = select_top_per_job(
        get_contactable_pairs(tables, listed_jobs(tables)), limit
    )
    return top_df.select(JOB_ID_COL, "pos", CANDIDATE_ID_COL, "score")


def notification_bodies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the exact payload sent to the webhook for each candidate in the pending run."""
    tables = open_tables(spark, inputs)
    routed_df = attach_routing(
        get_valid_candidate_lists(tables.read("responses")),
        get_pending_worklist(tables),
    )
    return notifications(routed_df).select(JOB_ID_COL, "pos", "body")


def history_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a history row for each logged send that received a response, dated by its run."""
    return build_history_from_receipts(open_tables(spark, inputs).read("receipts"))
