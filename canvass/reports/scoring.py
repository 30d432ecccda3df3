"""Score evaluation reports: ranking quality, model comparison and nationality filter impact."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.exclusions import read_applications, screen
from canvass.operators.ordered import add_row_numbers, top_k
from canvass.operators.responses import explode_lists, get_valid_candidate_lists
from canvass.operators.selection import (
    build_ranking_order,
    select_top_per_job,
    best_scores,
    filter_eligible_scores,
    is_allowed_nationality,
    filter_valid_scores,
)
from canvass.operators.skew import skew_join
from canvass.operators.worklist import (
    listed_jobs,
    filter_and_merge_by_jobs,
    filter_by_jobs,
)
from canvass.settings import LIMIT, NATIONALITIES, RequestOptions
from canvass.sources.files import checkpoint_dataframe
from canvass.sources.tables import Inputs, open_tables


def nationality_filter_impact(
    spark: SparkSession,
    inputs: Inputs,
    limit: int = LIMIT,
    nationalities: Sequence[str] = NATIONALITIES,
) -> DataFrame:
    """Count scored pairs and unfiltered top-`limit` positions for each raw nationality value."""
    tables = open_tables(spark, inputs)
    top_pairs_df = select_top_per_job(best_scores(tables), limit).select(
        *PAIR_KEY_COLS, "pos"
    )
    pair_nationalities_df = (
        filter_valid_scores(tables.read("scores"))
        .select(*PAIR_KEY_COLS, "nationality")
        .distinct()
    )
    return (
        skew_join(pair_nationalities_df, top_pairs_df, PAIR_KEY_COLS, "left")
        .groupBy(
            "nationality",
            is_allowed_nationality(nationalities).eqNullSafe(True).alias("allowed"),
        )
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("count(DISTINCT candidate_id) AS n_candidates"),
            F.expr("count(pos) AS n_top"),
        )
    )


def score_ranking_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure how highly each job's scores rank the candidates who applied.

    ROC AUC is computed from the applicants' rank sum (Mann and Whitney, 1947), using the mean rank
    for tied scores. This avoids a pairwise join of applicants and non-applicants.
    """
    tables = open_tables(spark, inputs)
    labeled_scores_df = (
        filter_valid_scores(tables.read("scores", *PAIR_KEY_COLS, "score"))
        .unionByName(read_applications(tables), allowMissingColumns=True)
        .groupBy(*PAIR_KEY_COLS)
        .agg(F.expr("max(score) AS score"), F.expr("any(score IS NULL) AS applied"))
        .filter("score IS NOT NULL")
    )
    score_groups_df = (
        add_row_numbers(labeled_scores_df, [JOB_ID_COL], build_ranking_order(), "rank")
        .groupBy(JOB_ID_COL, "score")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("count_if(applied) AS n_applied"),
            F.expr("count_if(applied AND rank <= 100) AS hits"),
            F.expr("min(IF(applied, rank, NULL)) AS first_hit"),
            F.expr("(min(rank) + max(rank)) / 2 AS mean_rank"),
        )
    )
    n_comparisons_sql = "(double(n_applied) * (n_scored - n_applied))"
    n_misranked_sql = "(rank_sum - double(n_applied) * (n_applied + 1) / 2)"
    return (
        score_groups_df.groupBy(JOB_ID_COL)
        .agg(
            F.expr("sum(n_scored) AS n_scored"),
            F.expr("sum(n_applied) AS n_applied"),
            F.expr("sum(hits) AS hits_at_100"),
            F.expr("min(first_hit) AS first_hit"),
            F.expr("sum(n_applied * mean_rank) AS rank_sum"),
        )
        .selectExpr(
            "* EXCEPT (rank_sum)",
            f"try_divide({n_comparisons_sql} - {n_misranked_sql}, {n_comparisons_sql}) AS auc",
        )
    )


def _count_inversions(scored_df: DataFrame) -> DataFrame:
    """Count inversions per job: pairs in which the earlier candidate has the lower score.

    As in merge sort, two positions fall in opposite halves of the same block at exactly one `level`,
    their highest differing bit. Scanning each block in score order counts each inversion once.
    """
    levels_df = scored_df.selectExpr(
        "*", f"length(bin(max(pos) OVER (PARTITION BY {JOB_ID_COL}))) AS digits"
    ).selectExpr(
        JOB_ID_COL, "pos", "score", "explode(sequence(0, digits - 1)) AS level"
    )
    block_window_sql = (
        f"PARTITION BY {JOB_ID_COL}, level, block ORDER BY score, is_later DESC"
    )
    return (
        levels_df.selectExpr(
            "*", "pos >> (level + 1) AS block", "getbit(pos, level) AS is_later"
        )
        .selectExpr(
            JOB_ID_COL,
            f"is_later * sum(1 - is_later) OVER ({block_window_sql}) AS n_lower",
        )
        .groupBy(JOB_ID_COL)
        .agg(F.expr("sum(n_lower) AS n_discordant"))
    )


def response_score_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the rank correlation (Goodman and Kruskal's gamma) of response order and scores.

    The cost per job is O(n log n) in the list length, which is bounded by a single response.
    """
    tables = open_tables(spark, inputs)
    scores_df = filter_by_jobs(
        best_scores(tables), tables.read("responses", JOB_ID_COL)
    )
    listed_df = checkpoint_dataframe(
        explode_lists(
            get_valid_candidate_lists(tables.read("responses")), keep_empty=True
        )
        .selectExpr("*", "true AS listed")
        .unionByName(scores_df, allowMissingColumns=True)
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("min(pos) AS pos"),
            F.expr("max(score) AS score"),
            F.expr("any(listed) AS listed"),
        )
        .filter("listed")
    )
    counts_df = (
        listed_df.groupBy(JOB_ID_COL, "score")
        .agg(F.expr("count(candidate_id) AS n"), F.expr("count(score) AS n_equal"))
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("sum(n) AS n_candidates"),
            F.expr("sum(n_equal) AS n_scored"),
            F.expr(
                "(sum(n_equal) * sum(n_equal) - sum(n_equal * n_equal)) DIV 2 AS n_unequal"
            ),
        )
    )
    return (
        counts_df.join(
            _count_inversions(listed_df.filter("score IS NOT NULL")), JOB_ID_COL, "left"
        )
        .fillna(0)
        .selectExpr(
            JOB_ID_COL,
            "n_candidates",
            "n_scored",
            "n_unequal - n_discordant AS n_concordant",
            "n_discordant",
            "try_divide(n_unequal - 2 * n_discordant, n_unequal) AS agreement",
        )
    )


def score_version_comparison(
    spark: SparkSession,
    inputs: Inputs,
    current_version: str = RequestOptions.version,
    next_version: str = "v1.3",
    limit: int = LIMIT,
    nationalities: Sequence[str] = NATIONALITIES,
) -> DataFrame:
    """Compare each worklist job's shortlist between two model versions.

    `overlap` is the Jaccard similarity of the two lists, and `mean_shift` is the mean absolute rank
    change of candidates on both. Only ranks are compared, since score scales differ by version.
    """
    tables = open_tables(spark, inputs)
    jobs_df = listed_jobs(tables)
    version_col = F.col("version")
    scores_df = filter_eligible_scores(tables.read("versioned_scores"), nationalities)
    version_scores_df = scores_df.filter(
        version_col.isin(current_version, next_version)
    ).select(
        *PAIR_KEY_COLS,
        F.when(version_col == current_version, F.col("score")).alias("old"),
        F.when(version_col == next_version, F.col("score")).alias("new"),
    )
    apply_exclusions = partial(
        screen, tables=tables, jobs=jobs_df, old="max(old)", new="max(new)"
    )
    eligible_df = filter_and_merge_by_jobs(
        version_scores_df, jobs_df, apply_exclusions
    ).selectExpr(*PAIR_KEY_COLS, "stack(2, false, old, true, new) AS (is_next, score)")
    metrics_df = (
        top_k(
            eligible_df.dropna(), [JOB_ID_COL, "is_next"], build_ranking_order(), limit
        )
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("max(pos) FILTER (WHERE NOT is_next) AS old"),
            F.expr("max(pos) FILTER (WHERE is_next) AS new"),
        )
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("count(old) AS n_current"),
            F.expr("count(new) AS n_next"),
            F.expr("count(old + new) AS n_shared"),
            F.expr("count(old + new) / count(*) AS overlap"),
            F.expr("avg(abs(old - new)) AS mean_shift"),
        )
    )
    return jobs_df.join(metrics_df, JOB_ID_COL, "left").fillna(
        0, ["n_current", "n_next", "n_shared"]
    )
