"""Select candidates from shared ranked pools without replicating a whole pool for each job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.ordered import add_running_aggregates
from canvass.operators.selection import build_ranking_order
from canvass.operators.skew import skew_join


def select_pool_candidates(
    job_pools: DataFrame,
    pool_candidates: DataFrame,
    excluded_pairs: DataFrame,
    limit: int,
    by: str,
) -> DataFrame:
    """Return enough top candidates from each job's pools to cover its best `limit` non-excluded.

    For a job with n exclusions, the best candidates are within the first `limit` + n of a pool.
    Each pool is therefore ranked once and split into pages that double in size, and a job is joined
    only to the few pages it may need.

    Args:
        job_pools: Rows of a job and a `pool` that it selects from. Other columns are preserved.
        pool_candidates: Rows of a `pool` and a candidate, ranked by the column `by`, descending.
        excluded_pairs: The distinct (job, candidate) pairs to exclude.
    """

    def build_page_expr(rank_expr: str) -> str:
        return f"ceil(log2(({rank_expr}) DIV {limit:d} + 1))"

    paged_candidates = add_running_aggregates(
        pool_candidates, ["pool"], build_ranking_order(by), sums={"n_better": "1"}
    ).selectExpr(*pool_candidates.columns, f"{build_page_expr('n_better')} AS page")
    exclusion_counts = excluded_pairs.groupBy(JOB_ID_COL).agg(
        F.expr("count(*) AS n_barred")
    )
    last_page = build_page_expr(f"nvl(n_barred, 0) + {limit - 1:d}")
    required_pages = skew_join(
        job_pools, exclusion_counts, JOB_ID_COL, "left"
    ).selectExpr(*job_pools.columns, f"explode(sequence(0L, {last_page})) AS page")
    return (
        skew_join(required_pages, paged_candidates, ["pool", "page"])
        .drop("page")
        .join(excluded_pairs, PAIR_KEY_COLS, "left_anti")
    )
