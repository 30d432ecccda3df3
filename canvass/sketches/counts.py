"""Approximate distinct counts, quantiles and frequent items using mergeable per-task sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL
from canvass.operators.exclusions import (
    get_job_exclusions,
    read_recommendations,
    staff_ids,
)
from canvass.operators.selection import FINITE_SCORE
from canvass.operators.worklist import listed_jobs
from canvass.sources.files import resolve_output_folder
from canvass.sources.store import StoredTable
from canvass.sources.tables import Inputs, open_tables

# 2^14 registers: at most 8 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14

# Number of per-task frequent-item sketches in each partial merge before the final merge.
_MERGE_FAN_IN = 256


def _build_candidate_sketch() -> Column:
    # Hash the ids first: the sketch skips empty strings, but '' is a valid id.
    hash_sql = "nvl2(candidate_id, xxhash64(candidate_id), NULL)"
    return F.expr(f"hll_sketch_agg({hash_sql}, {_HLL_PRECISION}) AS people")


def estimate_reach_between(
    daily_reach_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct candidates contacted in an inclusive date range from `daily_reach`."""
    in_range_df = daily_reach_df.filter(
        F.col("recommend_at").between(start_date, end_date)
    )
    return in_range_df.selectExpr("hll_sketch_estimate(hll_union_agg(people)) AS reach")


def approx_reach(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Estimate daily, rolling 28-day and cumulative counts of distinct candidates reached.

    One HyperLogLog sketch per calendar day is stored as `daily_reach`. The history is scanned only
    to build that table; the window counts are computed by merging the daily sketches.
    """
    recommendations_df = read_recommendations(
        open_tables(spark, inputs), "recommend_at"
    )
    daily_df = recommendations_df.groupBy("recommend_at").agg(
        F.expr("count(*) AS n_rows"), _build_candidate_sketch()
    )
    daily_reach_df = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/daily_reach"
    ).replace(daily_df)

    def build_reach_sql(lookback_days: str) -> str:
        window_sql = f"ORDER BY unix_date(recommend_at) RANGE {lookback_days} PRECEDING"
        return f"hll_sketch_estimate(hll_union_agg(people) OVER ({window_sql}))"

    return daily_reach_df.selectExpr(
        "recommend_at",
        "n_rows",
        "hll_sketch_estimate(people) AS reach_day",
        f"{build_reach_sql('27')} AS reach_28d",
        f"{build_reach_sql('UNBOUNDED')} AS reach_total",
    )


def approx_exclusion_sizes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate how many ids each worklist job's request will exclude, without building the sets."""
    tables = open_tables(spark, inputs)
    jobs_df = listed_jobs(tables)
    staff_sketch = staff_ids(tables).agg(_build_candidate_sketch()).scalar()
    return (
        get_job_exclusions(tables, jobs_df)
        .unionByName(jobs_df, allowMissingColumns=True)
        .groupBy(JOB_ID_COL)
        .agg(_build_candidate_sketch())
        .select(
            JOB_ID_COL,
            F.hll_sketch_estimate(F.hll_union("people", staff_sketch)).alias(
                "n_excluded"
            ),
        )
    )


def approx_score_quantiles(
    spark: SparkSession, inputs: Inputs, accuracy: int = 1000
) -> DataFrame:
    """Estimate each job's p50, p90 and p99 score, with a relative rank error of 1 / `accuracy`."""
    return (
        open_tables(spark, inputs)
        .read("scores", JOB_ID_COL, "score")
        .filter(f"{JOB_ID_COL} IS NOT NULL AND {FINITE_SCORE}")
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("count(*) AS n_scores"),
            F.expr(
                f"percentile_approx(score, array(0.5D, 0.9D, 0.99D), {accuracy:d}) AS found"
            ),
        )
        .selectExpr(
            JOB_ID_COL,
            "n_scores",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_most_recommended(
    spark: SparkSession, inputs: Inputs, share: float = 0.001
) -> DataFrame:
    """Find candidates that account for at least `share` of history rows, without exact counts.

    A frequent-items sketch that tracks m ids never undercounts, and overcounts by at most 2.7 / m
    of all rows. It is sized to keep this error below about a sixth of `share`.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    merged_sketch_df = (
        read_recommendations(open_tables(spark, inputs))
        .withColumn("branch", F.expr(f"spark_partition_id() DIV {_MERGE_FAN_IN}"))
        .groupBy("branch")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(
                f"approx_top_k_accumulate(candidate_id, {max_items_tracked}) AS sketch"
            ),
        )
        # Group by a constant so an empty history yields no rows; Spark cannot merge zero sketches.
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(total) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        merged_sketch_df.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count / total >= {share}D")
        .selectExpr("item AS candidate_id", "count AS n_rows")
    )
