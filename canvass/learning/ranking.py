"""A built-in recommender, trained on application history, for users without their own.

It is an item-based nearest-neighbour model (Deshpande and Karypis, 2004). For each job it learns a
few neighbouring jobs, each weighted by the smoothed share of its applicants who also applied to the
job. A candidate's score is the sum of the weights of the neighbours they applied to, plus a small
activity prior that ranks the candidates who applied to none of the neighbours.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.times import utc_midnight
from canvass.operators.conversions import first_applications
from canvass.operators.exclusions import read_recommendations, exclude_staff
from canvass.operators.ordered import top_k
from canvass.operators.overlaps import OTHER_JOB, ApplicantGraph, OverlapThreshold
from canvass.operators.pools import select_pool_candidates
from canvass.operators.selection import build_ranking_order, select_top_per_job
from canvass.operators.skew import broadcast_if_small, bloom_semi_join, skew_join
from canvass.operators.worklist import listed_jobs, filter_by_jobs
from canvass.settings import LIMIT
from canvass.sources.files import (
    checkpoint_dataframe,
    resolve_output_folder,
    materialize,
)
from canvass.sources.store import StoredBundle, StoredTable
from canvass.sources.tables import Inputs, open_tables

MODEL_TABLE_SCHEMAS = {
    "weights": "job_global_id string, other_job_id string, weight double",
    "priors": "candidate_id string, prior double",
}

DEFAULT_NUM_NEIGHBOURS = 30
# An overlap below this threshold reflects the other job's size more than its similarity.
MIN_OVERLAP = OverlapThreshold(2, Fraction(1, 100))
# Pseudo-count added to a neighbour's applicant count so that very small jobs are not overweighted.
SMOOTHING = 20
PRIOR_SCALE = 1e-6

# A block of jobs with more votes (score contributions) than this is salted by candidate id. This
# does not affect the results.
VOTES_PER_PART = 500_000


def fit(
    applications_df: DataFrame,
    jobs: DataFrame,
    model: StoredBundle,
    neighbours: int = DEFAULT_NUM_NEIGHBOURS,
    min_overlap: OverlapThreshold = MIN_OVERLAP,
) -> None:
    """Fit and save neighbour weights for `jobs` and priors from distinct (job, applicant) pairs."""
    neighbours_df = ApplicantGraph(applications_df).nearest(
        neighbours, min_overlap, jobs
    )
    model.replace(
        weights=neighbours_df.selectExpr(
            JOB_ID_COL, OTHER_JOB, f"n_shared / (other_size + {SMOOTHING}) AS weight"
        ),
        priors=applications_df.groupBy(CANDIDATE_ID_COL).agg(
            F.expr(f"{PRIOR_SCALE}D * log1p(count(*)) AS prior")
        ),
    )


def get_most_active_candidates(
    priors: DataFrame, jobs: DataFrame, barred: DataFrame, limit: int
) -> DataFrame:
    """Return each job's top `limit` candidates by `prior`, excluding `barred` pairs.

    Most jobs are served from a short global top-N list. Only jobs with too many exclusions in that
    list fall back to the full candidate pool.
    """
    global_top_df = materialize(
        priors.orderBy(*build_ranking_order("prior")).limit(2 * limit)
    )
    excluded_top_df = barred.join(
        F.broadcast(global_top_df), CANDIDATE_ID_COL, "left_semi"
    )
    exclusions_by_job = excluded_top_df.unionByName(
        jobs.select(JOB_ID_COL), allowMissingColumns=True
    ).groupBy(JOB_ID_COL)
    exclusions_by_job = materialize(
        exclusions_by_job.agg(F.collect_list(CANDIDATE_ID_COL).alias("lost"))
    )

    sorted_top_df = global_top_df.selectExpr(
        f"sort_array(collect_list(struct(-prior, {CANDIDATE_ID_COL}, prior)))"
    )
    eligible_sql = f"filter(leaders, leader -> NOT array_contains(lost, leader.{CANDIDATE_ID_COL}))"
    fast_path_df = (
        exclusions_by_job.filter(F.size("lost") <= limit)
        .withColumn("leaders", sorted_top_df.scalar())
        .selectExpr(JOB_ID_COL, f"inline(slice({eligible_sql}, 1, {limit:d}))")
    )
    fallback_jobs_df = exclusions_by_job.filter(F.size("lost") > limit).select(
        JOB_ID_COL
    )
    pool_exprs = ("*", "true AS pool")
    pool_jobs_df = fallback_jobs_df.selectExpr(*pool_exprs)
    pool_df = priors.selectExpr(*pool_exprs)
    candidates_df = select_pool_candidates(
        pool_jobs_df,
        pool_df,
        bloom_semi_join(barred, fallback_jobs_df, JOB_ID_COL),
        limit,
        "prior",
    )
    fallback_df = select_top_per_job(candidates_df, limit, "prior")
    return fast_path_df.select(*PAIR_KEY_COLS, "prior").union(
        fallback_df.select(*PAIR_KEY_COLS, "prior")
    )


def _assign_job_blocks(
    weights: DataFrame, neighbour_applicants_df: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Assign each job a `block`, keyed by its largest neighbour, and its salt count, `parts`."""
    neighbour_sizes_df = skew_join(
        weights, neighbour_applicants_df.groupBy(OTHER_JOB).count(), OTHER_JOB
    )
    job_blocks_df = (
        neighbour_sizes_df.unionByName(
            jobs.select(JOB_ID_COL), allowMissingColumns=True
        )
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr(
                f"hash(nvl(max(struct(count, {OTHER_JOB})).{OTHER_JOB}, {JOB_ID_COL})) AS block"
            ),
            F.expr("nvl(sum(count), 0) AS n_votes"),
        )
    )
    salt_counts_df = job_blocks_df.groupBy("block").agg(
        F.expr(f"sum(n_votes) DIV {VOTES_PER_PART} + 1 AS parts")
    )
    return skew_join(job_blocks_df, salt_counts_df, "block").select(
        JOB_ID_COL, "block", "parts"
    )


def score_top_candidates(
    weights: DataFrame,
    priors: DataFrame,
    applications_df: DataFrame,
    jobs: DataFrame,
    most_active_df: DataFrame,
    barred: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each job's top `limit` candidates with their `score`, per salt if its block is salted.

    Only the applicants of a job's neighbours and its candidates from `get_most_active_candidates`
    are scored, excluding `barred` pairs. Any other candidate would score only their prior, and so
    rank below all of the most active ones.

    Jobs with the same largest neighbour share most of their other neighbours too. A neighbour's
    applicants are therefore shuffled once to each such block of jobs, where their score
    contributions are generated, summed and ranked.
    """
    neighbour_applicants_df = bloom_semi_join(
        applications_df.withColumnRenamed(JOB_ID_COL, OTHER_JOB), weights, OTHER_JOB
    )
    blocks_df = broadcast_if_small(
        materialize(_assign_job_blocks(weights, neighbour_applicants_df, jobs)),
        JOB_ID_COL,
        "block",
        "parts",
    )
    edges_df = skew_join(weights, blocks_df, JOB_ID_COL)
    neighbour_blocks_df = edges_df.select(OTHER_JOB, "block", "parts").distinct()
    block_applicants_df = skew_join(
        skew_join(neighbour_applicants_df, priors, CANDIDATE_ID_COL),
        neighbour_blocks_df,
        OTHER_JOB,
    )

    # Treat a job's most active and barred candidates as applicants of a zero-weight neighbour.
    # Barred candidates are identified by their null prior.
    job_candidates_df = skew_join(
        most_active_df.unionByName(barred, allowMissingColumns=True),
        blocks_df,
        JOB_ID_COL,
    )
    candidates_df = block_applicants_df.unionByName(
        job_candidates_df.withColumnRenamed(JOB_ID_COL, "own"), allowMissingColumns=True
    )
    edges_df = edges_df.unionByName(
        blocks_df.selectExpr("*", f"{JOB_ID_COL} AS own", "0D AS weight"), True
    )
    # These rows fan out after the shuffle, so set the partition count explicitly to stop AQE from
    # coalescing partitions based on input size.
    num_partitions = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_cols = ["block", "part"]
    cogrouped_df = (
        candidates_df.withColumn(
            "part", F.expr(f"pmod(xxhash64({CANDIDATE_ID_COL}), parts)")
        )
        .unionByName(
            edges_df.selectExpr("*", "explode(sequence(0, parts - 1)) AS part"), True
        )
        .repartition(num_partitions, *partition_cols)
        .groupBy(*partition_cols, OTHER_JOB, "own")
        .agg(
            F.expr(
                f"collect_list(IF({JOB_ID_COL} IS NULL, struct({CANDIDATE_ID_COL}, prior), NULL)) AS people"
            ),
            F.expr(
                f"collect_list(IF({JOB_ID_COL} IS NULL, NULL, struct({JOB_ID_COL}, weight))) AS takers"
            ),
        )
    )
    scored_df = (
        cogrouped_df.selectExpr(*partition_cols, "people", "inline(takers)")
        .selectExpr(*partition_cols, JOB_ID_COL, "weight", "inline(people)")
        .groupBy(*partition_cols, *PAIR_KEY_COLS)
        .agg(
            F.expr("sum(weight) + max(prior) AS score"),
            F.expr("any(prior IS NULL) AS barred"),
        )
        .filter("NOT barred")
    )
    return top_k(
        scored_df, [*partition_cols, JOB_ID_COL], build_ranking_order(), limit
    ).select(*PAIR_KEY_COLS, "score")


def _count_hits(
    shortlists_df: DataFrame, test_df: DataFrame, ranking_name: str
) -> DataFrame:
    hits_df = shortlists_df.join(test_df, PAIR_KEY_COLS, "left_semi")
    return hits_df.selectExpr(f"'{ranking_name}' AS ranking", "count(*) AS n_hits")


def learned_candidate_ranking(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    train_before: date = date(2024, 6, 1),
    limit: int = LIMIT,
    neighbours: int = DEFAULT_NUM_NEIGHBOURS,
    min_overlap: OverlapThreshold = MIN_OVERLAP,
) -> DataFrame:
    """Shortlist candidates for every listed job that had applicants before `train_before`.

    The model is saved as `ranking_model` and reloaded for scoring. Later applications are held out:
    `ranking_quality` stores how many of them appear in the shortlists, alongside the hit count of
    an activity-only baseline.

    Each job uses its `neighbours` most similar jobs among those that meet `min_overlap`.
    """
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    first_applications_df = materialize(first_applications(tables))
    is_train = F.col("applied_at") < utc_midnight(train_before)
    train_df = first_applications_df.filter(is_train).select(*PAIR_KEY_COLS)
    test_df = first_applications_df.filter(~is_train).select(*PAIR_KEY_COLS)
    jobs_df = checkpoint_dataframe(
        listed_jobs(tables).join(
            train_df.select(JOB_ID_COL).distinct(), JOB_ID_COL, "left_semi"
        )
    )
    model = StoredBundle(spark, f"{output}/ranking_model")
    fit(train_df, jobs_df, model, neighbours, min_overlap)

    contacted_df = read_recommendations(tables, "recommend_at")
    contacted_df = contacted_df.filter(
        F.col("recommend_at") < F.lit(train_before)
    ).select(*PAIR_KEY_COLS)
    job_filter_df = broadcast_if_small(jobs_df, JOB_ID_COL)
    excluded_df = materialize(
        filter_by_jobs(train_df.unionByName(contacted_df), job_filter_df).distinct()
    )
    model_tables = model.read(MODEL_TABLE_SCHEMAS)
    priors_df = exclude_staff(model_tables["priors"], tables)
    baseline_df = materialize(
        get_most_active_candidates(priors_df, jobs_df, excluded_df, limit)
    )
    scored_df = score_top_candidates(
        model_tables["weights"],
        priors_df,
        train_df,
        jobs_df,
        baseline_df,
        excluded_df,
        limit,
    )

    top_candidates_df = select_top_per_job(scored_df, limit)
    shortlists_df = checkpoint_dataframe(
        top_candidates_df.select(JOB_ID_COL, "pos", CANDIDATE_ID_COL, "score")
    )
    metrics_df = _count_hits(shortlists_df, test_df, "model").union(
        _count_hits(baseline_df, test_df, "activity")
    )
    StoredTable(spark, f"{output}/ranking_quality").replace(metrics_df)
    return shortlists_df
