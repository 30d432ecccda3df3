"""Select candidates from a score table by filtering first, then ranking."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.exclusions import (
    WAREHOUSE_TABLES,
    drop_excluded,
    split_bucketed_history,
    get_raw_exclusions,
)
from canvass.operators.ordered import top_k
from canvass.operators.worklist import filter_and_merge_by_jobs
from canvass.settings import LIMIT, NATIONALITIES
from canvass.sources.tables import Tables

# Spark orders NaN above infinity, so this also rules out NaN.
FINITE_SCORE = "score > double('-inf') AND score < double('inf')"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with non-null job and candidate ids and a finite score."""
    return scores.filter(
        f"{JOB_ID_COL} IS NOT NULL AND {CANDIDATE_ID_COL} IS NOT NULL AND {FINITE_SCORE}"
    )


def is_allowed_nationality(nationalities: Sequence[str]) -> Column:
    """Return whether `nationality` exactly matches an allowed value, or null if it is null."""
    return F.col("nationality").isin(list(nationalities))


def filter_eligible_scores(
    scores: DataFrame, nationalities: Sequence[str] = NATIONALITIES
) -> DataFrame:
    """Keep valid rows with an allowed nationality. Pairs are not deduplicated."""
    return (
        filter_valid_scores(scores)
        .filter(is_allowed_nationality(nationalities))
        .drop("nationality")
    )


def highest_per_pair(scores: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the highest score for each."""
    return scores.groupBy(*PAIR_KEY_COLS).agg(F.expr("max(score) AS score"))


def best_scores(tables: Tables) -> DataFrame:
    """Return the highest finite score for each pair, regardless of nationality."""
    return highest_per_pair(
        filter_valid_scores(tables.read("scores", *PAIR_KEY_COLS, "score"))
    )


def get_contactable_pairs(
    tables: Tables, jobs: DataFrame | None, nationalities: Sequence[str] = NATIONALITIES
) -> DataFrame:
    """Return the eligible, non-excluded pairs of `jobs`, each with its highest eligible score."""
    tables, bucketed_history = split_bucketed_history(
        tables.open("scores", *WAREHOUSE_TABLES)
    )
    scores = filter_eligible_scores(tables.read("scores"), nationalities)
    job_exclusions = get_raw_exclusions(tables, jobs)
    apply_exclusions = partial(
        drop_excluded, tables=tables, own=job_exclusions, score="max(score)"
    )
    allowed = filter_and_merge_by_jobs(scores, jobs, apply_exclusions)
    return bucketed_history.drop_recorded(allowed) if bucketed_history else allowed


def build_ranking_order(by: str = "score") -> list[Column | str]:
    """Return the sort order for a job's candidates: `by` descending, then id ascending."""
    return [F.desc(by), CANDIDATE_ID_COL]


def select_top_per_job(
    pairs: DataFrame, limit: int = LIMIT, by: str = "score"
) -> DataFrame:
    """Return the top `limit` candidates per job, with their rank as `pos`."""
    return top_k(pairs, [JOB_ID_COL], build_ranking_order(by), limit)


def collect_candidate_lists(
    selected: DataFrame, jobs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per job with `candidate_ids` ordered by `pos`, empty if none were selected.

    `selected` must already be limited per job. `extra_aggs` are additional aggregates over it.
    """
    sorted_ids = F.expr(
        "sort_array(collect_list(struct(pos, candidate_id))).candidate_id AS ids"
    )
    candidate_lists = selected.groupBy(JOB_ID_COL).agg(sorted_ids, *extra_aggs)
    return jobs.join(candidate_lists, JOB_ID_COL, "left").selectExpr(
        "* EXCEPT (ids)", "coalesce(ids, array()) AS candidate_ids"
    )
