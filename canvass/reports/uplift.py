"""Estimate the incremental applications generated by outreach, using matched controls."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.times import utc_date
from canvass.operators.conversions import RESPONSE_DAYS
from canvass.operators.exclusions import (
    read_applications,
    read_recommendations,
    exclude_staff,
)
from canvass.operators.nearest_scores import match_nearest_controls
from canvass.operators.selection import filter_valid_scores
from canvass.operators.skew import bloom_semi_join
from canvass.settings import PENDING_DATE
from canvass.sources.files import (
    resolve_output_folder,
    delete_materialized,
    materialize,
)
from canvass.sources.store import StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables


def _get_jobs_with_history(tables: Tables, cutoff_date: Column) -> DataFrame:
    history_df = read_recommendations(tables, "recommend_at")
    return (
        history_df.filter(F.col("recommend_at") <= cutoff_date)
        .select(JOB_ID_COL)
        .distinct()
    )


def _build_matching_pool(tables: Tables, jobs: DataFrame) -> DataFrame:
    """Return scored non-staff pairs for `jobs`, with first recommendation `day` and `applied_on`.

    Bloom filter false positives let through a few pairs from other jobs, without their applications.
    """
    combined_df = (
        bloom_semi_join(
            filter_valid_scores(tables.read("scores", *PAIR_KEY_COLS, "score")),
            jobs,
            JOB_ID_COL,
        )
        .unionByName(
            read_recommendations(tables, "recommend_at"), allowMissingColumns=True
        )
        .unionByName(
            read_applications(tables, "applied_at", jobs=jobs), allowMissingColumns=True
        )
    )
    pairs_df = combined_df.groupBy(*PAIR_KEY_COLS).agg(
        F.max("score").alias("score"),
        F.min("recommend_at").alias("day"),
        F.min(utc_date("applied_at")).alias("applied_on"),
    )
    return exclude_staff(pairs_df.filter("score IS NOT NULL"), tables)


def uplift_summary(matched_df: DataFrame) -> DataFrame:
    """Compute the notified and control conversion rates and uplift over rows with a control."""
    rates_df = matched_df.filter("control_id IS NOT NULL").selectExpr(
        "count(*) AS n_pairs",
        "avg(int(converted)) AS notified_rate",
        "avg(int(control_converted)) AS control_rate",
    )
    return rates_df.selectExpr("*", "notified_rate - control_rate AS uplift")


def outreach_uplift(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    today: date = PENDING_DATE,
    days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Match each notified candidate to the nearest-scoring control never contacted for that job.

    Neither may have applied before the notification date. Both are observed for `days` days from
    that date, so notifications with an incomplete observation window are excluded. Controls are
    matched with replacement. Writes the pairs to `uplift_pairs` and the rates to `uplift_summary`.
    """
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    cutoff_date = F.lit(today - timedelta(days))
    jobs_df = materialize(_get_jobs_with_history(tables, cutoff_date))
    pool_df = materialize(_build_matching_pool(tables, jobs_df))
    notified_df = pool_df.filter(F.col("day") <= cutoff_date).filter(
        "(applied_on < day) IS NOT TRUE"
    )
    controls_df = pool_df.filter("day IS NULL").selectExpr(
        JOB_ID_COL,
        "score",
        "applied_on AS until",
        "struct(candidate_id, applied_on) AS control",
    )

    def build_converted_sql(applied_on_col: str) -> str:
        return f"(datediff({applied_on_col}, day) < {days:d}) IS TRUE"

    matched_df = match_nearest_controls(
        notified_df, controls_df, [JOB_ID_COL]
    ).selectExpr(
        *PAIR_KEY_COLS,
        "day AS recommended_on",
        f"{build_converted_sql('applied_on')} AS converted",
        "control.candidate_id AS control_id",
        "gap AS score_gap",
        f"nvl2(gap, {build_converted_sql('control.applied_on')}, NULL) AS control_converted",
    )
    matched_df = StoredTable(spark, f"{output}/uplift_pairs").replace(matched_df)
    StoredTable(spark, f"{output}/uplift_summary").replace(uplift_summary(matched_df))
    delete_materialized(jobs_df, pool_df)
    return matched_df
