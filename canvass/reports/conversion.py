"""Outreach conversion reports: application rates, time to apply and attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.statuses import ACCEPTED_SQL
from canvass.functions.times import get_period_index
from canvass.operators.conversions import (
    RESPONSE_US,
    answers,
    first_applications,
    recommendation_lags,
)
from canvass.operators.exclusions import read_applications
from canvass.operators.history import deduplicate_receipts
from canvass.operators.ordered import add_running_aggregates
from canvass.operators.skew import skew_join
from canvass.sources.files import checkpoint_dataframe
from canvass.sources.tables import Inputs, open_tables


def recommendation_conversion(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each job's conversion rate and median days to apply, excluding prior applicants.

    The exact median is cheap because Spark keeps one counter per distinct lag value.
    """
    return (
        recommendation_lags(open_tables(spark, inputs))
        .groupBy(F.col(JOB_ID_COL).alias("job_id"))
        .agg(
            F.expr("count(*) AS n_recommended"),
            F.expr("count_if(lag < 0) AS n_prior"),
            F.expr("count_if(lag >= 0) AS n_converted"),
            F.expr(
                "try_divide(count_if(lag >= 0), count_if(nvl(lag, 0) >= 0)) AS conversion_rate"
            ),
            F.expr("median(IF(lag >= 0, lag, NULL)) AS median_lag"),
        )
    )


def conversion_cohorts(
    spark: SparkSession, inputs: Inputs, weeks: int = 8
) -> DataFrame:
    """Compute cumulative conversion over `weeks` weeks for each weekly recommendation cohort."""
    weekly_counts_sql = ", ".join(
        f"count_if(lag DIV 7 = {week})" for week in range(weeks)
    )
    return (
        recommendation_lags(open_tables(spark, inputs))
        .filter("lag IS NULL OR lag >= 0")
        .groupBy(F.expr("trunc(recommended_on, 'week') AS cohort_week"))
        .agg(
            F.expr("count(*) AS cohort_size"),
            F.expr(f"array({weekly_counts_sql}) AS by_week"),
        )
        .selectExpr("*", "posexplode(by_week) AS (week_no, n_applied)")
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "n_applied",
            """sum(n_applied) OVER (PARTITION BY cohort_week ORDER BY week_no) / cohort_size
               AS cumulative_rate""",
        )
    )


def conversion_by_position(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the conversion rate and cumulative share of conversions by list position.

    The cumulative share shows how many conversions a lower limit would retain. Timestamps are
    bucketed into periods the length of the response window. Only the last application in a send's
    period and the first in the next need checking, so each send joins to at most one row no matter
    how many applications its job-candidate pair has.
    """
    tables = open_tables(spark, inputs)
    bucketed_applications_df = (
        read_applications(tables, "applied_at")
        .filter("applied_at IS NOT NULL")
        .withColumn(
            "own_period", get_period_index("unix_micros(applied_at)", RESPONSE_US)
        )
        .selectExpr("*", "explode(array(own_period - 1, own_period)) AS period")
        .groupBy(*PAIR_KEY_COLS, "period")
        .agg(
            F.expr("max(IF(period = own_period, applied_at, NULL)) AS last_of_period"),
            F.expr("min(IF(period < own_period, applied_at, NULL)) AS first_of_next"),
        )
    )
    accepted_df = deduplicate_receipts(
        tables.read("receipts").filter(ACCEPTED_SQL), CANDIDATE_ID_COL, "sent_at"
    )
    accepted_df = accepted_df.withColumn(
        "period", get_period_index("unix_micros(sent_at)", RESPONSE_US)
    )
    is_converted_sql = f"{answers('last_of_period')} OR {answers('first_of_next')}"
    # The unpartitioned windows process only one row per list position.
    return (
        skew_join(
            accepted_df, bucketed_applications_df, [*PAIR_KEY_COLS, "period"], "left"
        )
        .groupBy("pos")
        .agg(
            F.expr("count(*) AS n_sends"),
            F.expr(f"count_if({is_converted_sql}) AS n_converted"),
        )
        .selectExpr(
            "*",
            "n_converted / n_sends AS conversion_rate",
            """try_divide(sum(n_converted) OVER (ORDER BY pos), sum(n_converted) OVER ())
               AS captured_share""",
        )
    )


def application_attribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply last-touch attribution to each first application, within the response window.

    The channel is 'direct' if there was a notification for the same job, which takes precedence,
    'indirect' if there was one for another job, and 'organic' otherwise. Indirect touches come from
    a single timeline of each candidate's notifications and applications, avoiding a pairwise join.
    """
    tables = open_tables(spark, inputs)
    first_applications_df = checkpoint_dataframe(first_applications(tables))
    touches_df = (
        tables.read("receipts")
        .filter(ACCEPTED_SQL)
        .select(*PAIR_KEY_COLS, "run_id", "sent_at")
        .distinct()
    )
    touch_sql = f"struct(run_id, {JOB_ID_COL} AS touch_job_id, sent_at)"

    direct_df = (
        skew_join(touches_df, first_applications_df, PAIR_KEY_COLS)
        .filter(answers())
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr(
                f"min_by({touch_sql}, struct(-unix_micros(sent_at), run_id)) AS direct"
            )
        )
    )
    timeline_df = first_applications_df.unionByName(
        touches_df, allowMissingColumns=True
    )
    # On timestamp ties, sort applications first and the preferred notification last.
    sort_cols = [
        F.coalesce("applied_at", "sent_at"),
        F.desc_nulls_first("run_id"),
        F.desc(JOB_ID_COL),
    ]
    indirect_df = (
        add_running_aggregates(
            timeline_df,
            [CANDIDATE_ID_COL],
            sort_cols,
            lasts={"latest": f"nvl2(run_id, {touch_sql}, NULL)"},
        )
        .filter("applied_at IS NOT NULL")
        .selectExpr(
            *first_applications_df.columns,
            f"IF({answers(sent_at='latest.sent_at')}, latest, NULL) AS indirect",
        )
    )
    return indirect_df.join(direct_df, PAIR_KEY_COLS, "left").selectExpr(
        *first_applications_df.columns,
        "nvl2(direct, 'direct', nvl2(indirect, 'indirect', 'organic')) AS channel",
        "nvl(direct, indirect).run_id AS run_id",
        "nvl(direct, indirect).touch_job_id AS touch_job_id",
        "nvl(direct, indirect).sent_at AS sent_at",
    )
