"""Reach reports: contact frequency, candidate coverage and totals by sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.text import mailbox
from canvass.functions.times import utc_date
from canvass.operators import sheets
from canvass.operators.exclusions import (
    read_recommendations,
    recommended,
    get_user_ids,
    exclude_staff,
)
from canvass.operators.skew import skew_join
from canvass.sources.files import materialize
from canvass.sources.tables import Inputs, open_tables


def candidate_contact_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each candidate's contacts across all jobs and find their peak rolling 7-day total.

    Contacts are pre-aggregated by day, so each window partition has one row per calendar day.
    """
    daily_counts_df = (
        read_recommendations(open_tables(spark, inputs), "recommend_at")
        .groupBy(*PAIR_KEY_COLS)
        .agg(F.expr("collect_set(recommend_at) AS days"))
        .selectExpr(CANDIDATE_ID_COL, "posexplode(days) AS (index, day)")
        .groupBy(CANDIDATE_ID_COL, "day")
        .agg(F.expr("count(*) AS n_contacts"), F.expr("count_if(index = 0) AS n_jobs"))
    )
    window_7d_sql = (
        "OVER (PARTITION BY candidate_id ORDER BY unix_date(day) RANGE 6 PRECEDING)"
    )
    return (
        daily_counts_df.selectExpr("*", f"sum(n_contacts) {window_7d_sql} AS in_week")
        .groupBy(CANDIDATE_ID_COL)
        .agg(
            F.expr("sum(n_contacts) AS n_contacts"),
            F.expr("sum(n_jobs) AS n_jobs"),
            F.expr("min(day) AS first_on"),
            F.expr("max(day) AS last_on"),
            F.expr("max(in_week) AS peak_7d"),
            F.expr("min_by(day, struct(-in_week, day)) AS peak_on"),
        )
    )


def outreach_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the Lorenz curve of recommended jobs per user, excluding staff."""
    tables = open_tables(spark, inputs)
    job_counts_df = recommended(tables).groupBy(CANDIDATE_ID_COL).count()
    # The unpartitioned windows process one row per distinct count: at most about sqrt(2 N) rows
    # for N contacts.
    return (
        exclude_staff(
            get_user_ids(tables).join(job_counts_df, CANDIDATE_ID_COL, "left"), tables
        )
        .groupBy(F.expr("nvl(count, 0) AS n_jobs"))
        .agg(F.expr("count(*) AS n_people"))
        .selectExpr(
            "*",
            "sum(n_people) OVER (ORDER BY n_jobs) / sum(n_people) OVER () AS people_share",
            """try_divide(sum(n_jobs * n_people) OVER (ORDER BY n_jobs),
                          sum(n_jobs * n_people) OVER ()) AS contact_share""",
        )
    )


def _count_distinct_per_level(
    attributed_df: DataFrame, ids_df: DataFrame, count_col: str
) -> DataFrame:
    """Count distinct values of `ids_df`'s only column by sender and month, by sender and overall.

    Months are collected per sender and ID before counting, so no task holds a copy of each row for
    every rollup level.
    """
    id_col = ids_df.columns[0]
    by_sender_df = (
        attributed_df.groupBy("sender", id_col)
        .agg(F.expr("collect_set(month_start) AS months"))
        .selectExpr(
            "sender", "explode(array_append(months, date(NULL))) AS month_start"
        )
        .groupBy("sender", "month_start")
        .agg(F.count("*").alias(count_col))
    )
    total_df = ids_df.distinct().agg(F.count("*").alias(count_col))
    return by_sender_df.unionByName(total_df, allowMissingColumns=True)


def sender_history_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up recommendations by sender and month, by sender and overall.

    The sender comes from the latest valid export listing the job as of the recommendation date, or
    is '' if there is none. It is resolved once per job and calendar day, then joined to the history.
    """
    tables = open_tables(spark, inputs)
    contacts_df = read_recommendations(tables, "recommend_at").dropna().distinct()
    worklists_df = sheets.build_sheet_worklists(
        sheets.read_valid_exports(tables), ["export_id", "fetched_at"]
    )
    listings_df = worklists_df.select(
        JOB_ID_COL,
        utc_date("fetched_at").alias("recommend_at"),
        F.struct("fetched_at", "export_id", mailbox("sent_by").alias("sender")).alias(
            "listing"
        ),
    )
    as_of_window_sql = f"OVER (PARTITION BY {JOB_ID_COL} ORDER BY recommend_at)"
    daily_counts_df = contacts_df.groupBy(JOB_ID_COL, "recommend_at").count()
    senders_df = materialize(
        listings_df.unionByName(daily_counts_df, allowMissingColumns=True)
        .groupBy(JOB_ID_COL, "recommend_at")
        .agg(F.expr("max(listing).sender AS sender"), F.expr("sum(count) AS n_sends"))
        .withColumn("sender", F.expr(f"nvl(last(sender, true) {as_of_window_sql}, '')"))
        .filter("n_sends > 0")
        .withColumn("month_start", F.trunc("recommend_at", "month"))
    )
    attributed_df = skew_join(contacts_df, senders_df, [JOB_ID_COL, "recommend_at"])
    send_counts_df = senders_df.rollup("sender", "month_start").agg(
        F.expr("sum(n_sends) AS n_sends")
    )
    job_counts_df = _count_distinct_per_level(
        senders_df, senders_df.select(JOB_ID_COL), "n_jobs"
    )
    candidate_counts_df = _count_distinct_per_level(
        attributed_df, contacts_df.select(CANDIDATE_ID_COL), "n_candidates"
    )
    level_sql = (
        "nvl2(month_start, 'sender_month', nvl2(sender, 'sender', 'total')) AS level"
    )
    count_cols = ("n_sends", "n_jobs", "n_candidates")
    return (
        send_counts_df.unionByName(job_counts_df, allowMissingColumns=True)
        .unionByName(candidate_counts_df, allowMissingColumns=True)
        .groupBy("sender", "month_start")
        .agg(
            *(
                F.expr(f"nvl(sum({count_col}), 0) AS {count_col}")
                for count_col in count_cols
            )
        )
        .selectExpr(level_sql, "*")
    )
