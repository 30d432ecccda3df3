"""Compliance audits for recommender responses and past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.times import utc_date
from canvass.operators.exclusions import (
    read_applications,
    flag_candidates,
    get_job_exclusions,
    read_recommendations,
    staff_ids,
    get_user_ids,
)
from canvass.operators.history import HISTORY_COLUMNS, build_history_from_receipts
from canvass.operators.responses import get_valid_candidate_lists
from canvass.settings import LIMIT
from canvass.sources.tables import Inputs, open_tables


def response_compliance_audit(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT
) -> DataFrame:
    """Count the candidates in each valid response that should have been excluded."""
    tables = open_tables(spark, inputs)
    listed_df = get_valid_candidate_lists(tables.read("responses")).selectExpr(
        JOB_ID_COL, "explode_outer(candidate_ids) AS candidate_id", "true AS listed"
    )
    candidates_df = (
        get_job_exclusions(tables, tables.read("responses", JOB_ID_COL))
        .unionByName(listed_df, allowMissingColumns=True)
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("count(listed) AS n_listed"),
            F.expr("any(applied) AS applied"),
            F.expr("any(recommended) AS recommended"),
        )
        .filter("n_listed > 0")
    )
    candidates_df = flag_candidates(candidates_df, staff_ids(tables), "is_staff")
    candidates_df = flag_candidates(candidates_df, get_user_ids(tables), "is_user")
    n_candidates_sql = "sum(nvl2(candidate_id, n_listed, 0))"
    return candidates_df.groupBy(JOB_ID_COL).agg(
        F.expr(f"{n_candidates_sql} AS n_candidates"),
        F.expr("count(candidate_id) AS n_distinct"),
        F.expr(f"{n_candidates_sql} > {limit:d} AS over_limit"),
        F.expr("count_if(applied) AS n_applicants"),
        F.expr("count_if(recommended) AS n_recommended"),
        F.expr("count_if(is_staff) AS n_staff"),
        F.expr("count_if(candidate_id IS NOT NULL AND NOT is_user) AS n_unknown"),
    )


def history_violation_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List past recommendations of staff, previously recommended candidates and prior applicants.

    `loaded_late` marks applicant violations caused by late-arriving data: the application existed
    but had not been loaded into the warehouse by the start of the run date.
    """
    tables = open_tables(spark, inputs)
    applications_df = read_applications(tables, "applied_at", "loaded_at").filter(
        "applied_at IS NOT NULL"
    )
    pairs_df = (
        read_recommendations(tables, "recommend_at")
        .unionByName(applications_df, allowMissingColumns=True)
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("collect_set(recommend_at) AS days"),
            F.expr("min(recommend_at) AS first_on"),
            F.min(utc_date("applied_at")).alias("applied_on"),
            F.min(utc_date("greatest(applied_at, loaded_at)")).alias("known_on"),
        )
        .selectExpr("* EXCEPT (days)", "explode(days) AS recommend_at")
    )
    return (
        flag_candidates(pairs_df, staff_ids(tables), "is_staff")
        .selectExpr(
            f"{JOB_ID_COL} AS job_id",
            "recommend_at",
            CANDIDATE_ID_COL,
            "is_staff",
            "first_on < recommend_at AS recommended_before",
            "(applied_on < recommend_at) IS TRUE AS applied_before",
            "(applied_on < recommend_at AND known_on >= recommend_at) IS TRUE AS loaded_late",
        )
        .filter("is_staff OR recommended_before OR applied_before")
    )


def receipt_history_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile sends that got a response with the history, returning mismatches on either side.

    History that predates the send log cannot be verified and is ignored.
    """
    tables = open_tables(spark, inputs)
    receipts_df = tables.read("receipts")
    log_start_date = receipts_df.agg(F.min(utc_date("sent_at"))).scalar()
    history_df = (
        tables.read("rec_history")
        .filter("candidate_id IS NOT NULL")
        .filter(F.col("recommend_at") >= log_start_date)
    )
    return (
        build_history_from_receipts(receipts_df)
        .selectExpr(*HISTORY_COLUMNS, "true AS sent")
        .unionByName(history_df.selectExpr("*", "false AS sent"))
        .groupBy(*HISTORY_COLUMNS)
        .agg(
            F.expr("count_if(sent) AS n_sent"),
            F.expr("count_if(NOT sent) AS n_recorded"),
        )
        .filter("n_sent != n_recorded")
        .selectExpr("*", "IF(n_sent > n_recorded, 'unrecorded', 'unsent') AS finding")
    )


def exclusions_as_of(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the expected exclusions for each past run of a job, as of the start of the run date.

    Each candidate is counted on the date they were first excluded, so the running totals process
    only one row per job and calendar day.
    """
    tables = open_tables(spark, inputs)
    staff_df = staff_ids(tables)
    first_dates_df = (
        read_applications(tables, "loaded_at")
        .unionByName(
            read_recommendations(tables, "recommend_at"), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.min(utc_date("loaded_at")).alias("loaded_on"),
            F.expr("min(recommend_at) AS first_on"),
        )
    )
    exclusion_events_df = flag_candidates(
        first_dates_df, staff_df, "is_staff"
    ).selectExpr(
        f"{JOB_ID_COL} AS job_id",
        """stack(3, 'applicant', loaded_on, 'recommended', first_on,
                    'outsider', IF(is_staff, NULL, least(loaded_on, first_on)))
           AS (kind, recommend_at)""",
    )
    run_events_df = tables.read("rec_history").selectExpr(
        "job_id", "'run' AS kind", "recommend_at"
    )
    event_types = ("applicant", "recommended", "outsider", "run")
    daily_counts_df = (
        exclusion_events_df.filter("recommend_at IS NOT NULL")
        .unionByName(run_events_df)
        .groupBy("job_id", "recommend_at")
        .agg(
            *(
                F.expr(f"count_if(kind = '{event_type}') AS {event_type}")
                for event_type in event_types
            )
        )
    )

    def build_prior_total_sql(count_col: str) -> str:
        return f"sum({count_col}) OVER (PARTITION BY job_id ORDER BY recommend_at) - {count_col}"

    return (
        daily_counts_df.selectExpr(
            "job_id",
            "recommend_at",
            "run",
            f"{build_prior_total_sql('applicant')} AS n_applicants",
            f"{build_prior_total_sql('recommended')} AS n_recommended",
            f"{build_prior_total_sql('outsider')} AS n_outsiders",
        )
        .filter("run > 0")
        .withColumn(
            "n_excluded",
            F.col("n_outsiders") + staff_df.selectExpr("count(*)").scalar(),
        )
        .drop("run", "n_outsiders")
    )
