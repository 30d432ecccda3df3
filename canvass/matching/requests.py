"""Serve recommender requests from score tables within the cluster."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.exclusions import applicants, get_job_exclusions, exclude_staff
from canvass.operators.ordered import top_k
from canvass.operators.overlaps import OTHER_JOB, ApplicantGraph
from canvass.operators.pools import select_pool_candidates
from canvass.operators.selection import (
    build_ranking_order,
    select_top_per_job,
    get_contactable_pairs,
    filter_eligible_scores,
    highest_per_pair,
)
from canvass.operators.skew import bloom_semi_join, bloom_anti_join
from canvass.operators.worklist import listed_jobs, filter_and_merge_by_jobs
from canvass.settings import RequestOptions
from canvass.sources.files import materialize
from canvass.sources.tables import Inputs, Location, Tables, open_tables


def _get_candidates_from_similar_jobs(
    tables: Tables, jobs: DataFrame, options: RequestOptions, k: int
) -> DataFrame:
    """Return each job's top contactable candidates among those scored for its `k` nearest jobs."""
    nearest = ApplicantGraph(applicants(tables)).nearest(k, jobs=jobs)
    members = materialize(
        nearest.selectExpr(JOB_ID_COL, f"{OTHER_JOB} AS pool", "similarity")
    )
    source_jobs = members.selectExpr(f"pool AS {JOB_ID_COL}").distinct()
    eligible = filter_eligible_scores(tables.read("scores"), options.nationality)
    scores = filter_and_merge_by_jobs(eligible, source_jobs, highest_per_pair)
    pools = exclude_staff(scores, tables).withColumnRenamed(JOB_ID_COL, "pool")
    exclusions = get_job_exclusions(tables, jobs).select(*PAIR_KEY_COLS).distinct()
    selected = select_pool_candidates(
        members, pools, exclusions, options.limit, "score"
    )
    return highest_per_pair(
        selected.selectExpr(*PAIR_KEY_COLS, "score * similarity AS score")
    )


def recommender_option_ranking(
    spark: SparkSession,
    inputs: Inputs,
    options: RequestOptions = RequestOptions(),
    versions: Mapping[str, Location | DataFrame] | None = None,
    neighbours: int = 10,
) -> DataFrame:
    """Rank candidates for every listed job within the cluster, applying each request option.

    `version` selects the scores: the matching entry in `versions` if there is one, otherwise
    `scores` for the default version, otherwise the matching rows of `versioned_scores`.

    `nationality` and `limit` work as in any score-based run. A job with fewer than `minimum_topk`
    contactable candidates is padded to that size with candidates scored for its nearest jobs. These
    rank after its own, are flagged `borrowed`, and have their score discounted by job similarity.
    With `similar`, this applies to every job, and each candidate ranks by the higher of both scores.
    """
    tables = open_tables(spark, inputs)
    if versions and options.version in versions:
        tables = tables.replacing(scores=versions[options.version])
    elif options.version != RequestOptions.version:
        scores = tables.read("versioned_scores").filter(
            F.col("version") == options.version
        )
        if scores.isEmpty():
            raise LookupError(f"there are no scores of version {options.version}")
        tables = tables.replacing(scores=scores)

    jobs, limit = listed_jobs(tables), options.limit
    direct_matches = materialize(
        select_top_per_job(
            get_contactable_pairs(tables, jobs, options.nationality), limit
        )
    )
    direct_matches = direct_matches.selectExpr(
        JOB_ID_COL, "pos", CANDIDATE_ID_COL, "score", "false AS borrowed"
    )
    min_size = limit if options.similar else min(options.minimum_topk, limit)
    jobs_to_fill = (
        jobs
        if options.similar
        else jobs.join(
            direct_matches.filter(f"pos = {min_size:d}"), JOB_ID_COL, "left_anti"
        )
    )
    jobs_to_fill = materialize(jobs_to_fill)
    borrowed = _get_candidates_from_similar_jobs(
        tables, jobs_to_fill, options, neighbours
    ).withColumnRenamed("score", "offered")

    # Borrowed rows are already partitioned by pair key. Jobs that borrow nothing need no reranking.
    joined = borrowed.join(
        bloom_semi_join(direct_matches, jobs_to_fill, JOB_ID_COL).select(
            *PAIR_KEY_COLS, "score"
        ),
        PAIR_KEY_COLS,
        "full",
    )
    is_borrowed = "score IS NULL" + (
        " OR (offered > score) IS TRUE" if options.similar else ""
    )
    merged = joined.selectExpr(
        *PAIR_KEY_COLS,
        f"IF({is_borrowed}, offered, score) AS score",
        f"{is_borrowed} AS borrowed",
    )
    order = (
        build_ranking_order()
        if options.similar
        else ["borrowed", *build_ranking_order()]
    )
    filled = top_k(merged, [JOB_ID_COL], order, limit).filter(
        f"NOT borrowed OR pos <= {min_size:d}"
    )
    return bloom_anti_join(direct_matches, jobs_to_fill, JOB_ID_COL).unionByName(filled)
