"""Fallback shortlists from other jobs' applicants, for when the recommender fails or lacks data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.text import normalize_title
from canvass.operators.exclusions import (
    applicants,
    drop_excluded,
    recommended,
    exclude_staff,
)
from canvass.operators.overlaps import OTHER_JOB, ApplicantGraph, OverlapThreshold
from canvass.operators.pools import select_pool_candidates
from canvass.operators.selection import select_top_per_job
from canvass.operators.skew import skew_join
from canvass.operators.worklist import listed_jobs, filter_by_jobs
from canvass.settings import LIMIT
from canvass.sources.files import checkpoint_dataframe, materialize
from canvass.sources.tables import Inputs, open_tables

_NEIGHBOUR_THRESHOLD = OverlapThreshold(2, Fraction(1, 10))


def _select_top_by_support(pairs: DataFrame, limit: int) -> DataFrame:
    return select_top_per_job(pairs, limit, "support").select(
        JOB_ID_COL, "pos", CANDIDATE_ID_COL, "support"
    )


def _compute_pooled_support(
    pairs: DataFrame, lookalikes: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Compute, per pool of lookalike jobs, the support from shared high-degree applicants alone."""
    pools = lookalikes.filter(f"{JOB_ID_COL} = pool")
    inter_pool_links = filter_by_jobs(neighbours.filter("pooled > 0"), pools)
    inter_pool_links = skew_join(
        inter_pool_links,
        pools.selectExpr(f"pool AS {OTHER_JOB}"),
        OTHER_JOB,
        "left_semi",
    )
    intra_pool_links = pools.filter(
        _NEIGHBOUR_THRESHOLD.met_by("n_busy", other_size="size")
    )
    links = inter_pool_links.select(JOB_ID_COL, OTHER_JOB, "pooled").union(
        intra_pool_links.select(JOB_ID_COL, "pool", "n_busy")
    )
    application_counts = (
        skew_join(pairs, lookalikes, JOB_ID_COL)
        .groupBy(F.col("pool").alias(OTHER_JOB), CANDIDATE_ID_COL)
        .count()
    )
    return (
        skew_join(links, application_counts, OTHER_JOB)
        .groupBy(F.col(JOB_ID_COL).alias("pool"), CANDIDATE_ID_COL)
        .agg(F.expr("sum(pooled * count) AS support"))
    )


def coapplicant_candidates(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT
) -> DataFrame:
    """Build a shortlist for each listed job from the applicants of its neighbouring jobs.

    Neighbours share at least two applicants and a tenth of their combined applicants. A candidate's
    `support` sums, over the neighbours they applied to, the applicants shared with the listed job.

    Two high-degree applicants are enough to make all small jobs neighbours. That part of the
    support is identical for all lookalike jobs, so it is computed once per pool. Only the extra
    support from a neighbour's other shared applicants is computed per job.
    """
    tables = open_tables(spark, inputs)
    graph = ApplicantGraph(applicants(tables))
    listed = listed_jobs(tables)
    lookalikes = materialize(graph.lookalikes(_NEIGHBOUR_THRESHOLD))
    members = materialize(
        listed.join(lookalikes.select(JOB_ID_COL, "pool"), JOB_ID_COL, "left")
    )
    pooled_jobs = members.filter("pool IS NOT NULL")

    query_jobs = checkpoint_dataframe(
        members.select(JOB_ID_COL).union(pooled_jobs.select("pool")).distinct()
    )
    neighbours = checkpoint_dataframe(
        graph.overlaps(
            _NEIGHBOUR_THRESHOLD,
            query_jobs,
            suspects=lookalikes.filter(f"{JOB_ID_COL} = pool"),
        ).selectExpr(
            JOB_ID_COL,
            OTHER_JOB,
            "n_shared",
            f"IF({_NEIGHBOUR_THRESHOLD.met_by('n_busy_shared')}, n_busy_shared, 0) AS pooled",
        )
    )
    pools = materialize(
        exclude_staff(
            _compute_pooled_support(graph.pairs, lookalikes, neighbours), tables
        )
    )

    extra_overlaps = skew_join(
        neighbours.filter("n_shared > pooled"), members, JOB_ID_COL
    )
    extra_support = (
        skew_join(
            extra_overlaps, graph.pairs.toDF(OTHER_JOB, CANDIDATE_ID_COL), OTHER_JOB
        )
        .groupBy(*PAIR_KEY_COLS, "pool")
        .agg(F.expr("sum(n_shared - pooled) AS added"))
    )
    total_support = skew_join(
        extra_support, pools, ["pool", CANDIDATE_ID_COL], "left"
    ).selectExpr(*PAIR_KEY_COLS, "added + nvl(support, 0) AS support")

    exclusions = filter_by_jobs(graph.pairs.unionByName(recommended(tables)), members)
    pool_candidates = select_pool_candidates(
        pooled_jobs,
        pools,
        filter_by_jobs(exclusions, pooled_jobs).distinct(),
        limit,
        "support",
    )
    candidates = total_support.unionByName(pool_candidates.drop("pool"))
    return _select_top_by_support(
        drop_excluded(candidates, tables, exclusions, support="max(support)"), limit
    )


def cold_start_candidates(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT
) -> DataFrame:
    """Shortlist applicants of jobs with the same title for each listed job without applicants.

    A candidate's `support` is the number of such jobs they applied to. Reposts that share a global
    id use the title of the first posting.
    """
    tables = open_tables(spark, inputs)
    pairs = materialize(applicants(tables))
    titles = (
        tables.read("jobs")
        .filter("global_id IS NOT NULL")
        .groupBy(F.col("global_id").alias(JOB_ID_COL))
        .agg(F.min_by(normalize_title("title"), "id").alias("title"))
        .filter("title != ''")
        # Hash titles to avoid shuffling very long strings.
        .selectExpr(JOB_ID_COL, "unhex(sha2(title, 256)) AS pool")
    )
    cold_start_jobs = listed_jobs(tables).join(
        pairs.select(JOB_ID_COL).distinct(), JOB_ID_COL, "left_anti"
    )
    members = checkpoint_dataframe(
        titles.join(cold_start_jobs, JOB_ID_COL, "left_semi")
    )
    source_jobs = skew_join(
        titles, members.select("pool").distinct(), "pool", "left_semi"
    )
    source_pairs = skew_join(pairs, source_jobs, JOB_ID_COL)
    pools = source_pairs.groupBy("pool", CANDIDATE_ID_COL).agg(
        F.expr("count(*) AS support")
    )
    exclusions = recommended(tables, members)
    pool_candidates = select_pool_candidates(
        members, exclude_staff(pools, tables), exclusions, limit, "support"
    )
    return _select_top_by_support(pool_candidates, limit)
