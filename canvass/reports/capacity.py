"""Capacity reports for the pending run: request sizes, candidate pools, mail volume and duration."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.text import mailbox, mailboxes
from canvass.functions.times import DAY_US, SECOND_US, get_period_index
from canvass.operators import sheets
from canvass.operators.exclusions import flag_candidates, get_job_exclusions, staff_ids
from canvass.operators.ordered import add_running_aggregates
from canvass.operators.responses import get_valid_candidate_lists
from canvass.operators.selection import is_allowed_nationality, filter_valid_scores
from canvass.operators.worklist import (
    get_all_jobs,
    listed_jobs,
    filter_and_merge_by_jobs,
    get_pending_worklist,
)
from canvass.settings import GAP_SECONDS, LIMIT, NATIONALITIES, PENDING_START
from canvass.sources.files import checkpoint_dataframe
from canvass.sources.tables import Inputs, Tables, open_tables


def exclusion_breakdown(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each job's exclusion set size by source and in bytes, to detect oversized requests.

    Staff are not cross joined with jobs. Their totals are added instead, minus the staff already
    counted for the job.
    """
    tables = open_tables(spark, inputs)
    staff_df = staff_ids(tables)
    exclusions_df = (
        get_job_exclusions(tables)
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("any(applied) AS applied"), F.expr("any(recommended) AS recommended")
        )
    )
    sizes_df = (
        flag_candidates(exclusions_df, staff_df, "is_staff")
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("count_if(applied) AS n_applicants"),
            F.expr("count_if(recommended) AS n_recommended"),
            F.expr("count_if(applied AND recommended) AS n_both"),
            F.expr("count_if(is_staff) AS n_own_staff"),
            F.expr(
                "sum(IF(is_staff, 0, octet_length(candidate_id))) AS outsider_bytes"
            ),
        )
    )
    staff_totals_df = staff_df.selectExpr(
        "struct(count(*) AS n, sum(octet_length(candidate_id)) AS bytes)"
    )
    return (
        get_all_jobs(tables)
        .join(sizes_df, JOB_ID_COL, "left")
        .fillna(0)
        .withColumn("staff", staff_totals_df.scalar())
        .selectExpr(
            JOB_ID_COL,
            "n_applicants",
            "n_recommended",
            "n_both",
            "staff.n - n_own_staff AS n_staff_only",
            "n_applicants + n_recommended - n_both + staff.n - n_own_staff AS n_excluded",
            "outsider_bytes + nvl(staff.bytes, 0) AS id_bytes",
        )
    )


def selection_funnel(
    spark: SparkSession,
    inputs: Inputs,
    limit: int = LIMIT,
    nationalities: Sequence[str] = NATIONALITIES,
) -> DataFrame:
    """Count each listed job's scored candidates after each filter, and the runs until none remain."""
    tables = open_tables(spark, inputs)
    jobs_df = listed_jobs(tables)
    scores_df = filter_valid_scores(tables.read("scores"))
    scores_df = scores_df.select(
        *PAIR_KEY_COLS,
        is_allowed_nationality(nationalities).eqNullSafe(True).alias("allowed"),
    )

    def aggregate_pair_flags(df: DataFrame) -> DataFrame:
        return (
            df.unionByName(
                get_job_exclusions(tables, jobs_df), allowMissingColumns=True
            )
            .groupBy(*PAIR_KEY_COLS)
            .agg(
                F.expr("any(allowed) AS eligible"),
                F.expr("count(applied) > 0 AS barred"),
            )
            .filter("eligible IS NOT NULL")
        )

    counts_df = (
        flag_candidates(
            filter_and_merge_by_jobs(scores_df, jobs_df, aggregate_pair_flags),
            staff_ids(tables),
            "is_staff",
        )
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("count_if(eligible) AS n_eligible"),
            F.expr("count_if(eligible AND NOT barred AND NOT is_staff) AS n_available"),
        )
    )
    return (
        jobs_df.join(counts_df, JOB_ID_COL, "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"least(n_available, {limit:d}) AS n_selected",
            f"(n_available + {limit - 1:d}) DIV {limit:d} AS runs_left",
        )
    )


def _count_pending_sends(tables: Tables) -> DataFrame:
    """Return each listed job's worklist entry with its notification count as `n_sends`."""
    send_counts_df = get_valid_candidate_lists(tables.read("responses")).selectExpr(
        JOB_ID_COL, "size(candidate_ids) AS n_sends"
    )
    return (
        get_pending_worklist(tables)
        .filter("known")
        .join(send_counts_df, JOB_ID_COL, "left")
        .fillna({"n_sends": 0})
    )


def mailbox_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the pending run's jobs and notifications per sender and CC mailbox."""
    jobs_df = _count_pending_sends(open_tables(spark, inputs))
    sender_mailboxes = F.array(mailbox("sent_by"))
    cc_mailboxes = mailboxes("cc")
    mailboxes_by_kind = F.create_map(
        F.lit("sender"), sender_mailboxes, F.lit("cc"), cc_mailboxes
    )
    return (
        jobs_df.select(
            "n_sends", F.explode(mailboxes_by_kind).alias("kind", "mailboxes")
        )
        .selectExpr("explode(mailboxes) AS mailbox", "kind", "n_sends")
        .filter("mailbox != ''")
        .groupBy("mailbox", "kind")
        .agg(F.expr("count(*) AS n_jobs"), F.expr("sum(n_sends) AS n_notifications"))
    )


def shared_sheet_jobs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find jobs listed in more than one sheet, whose candidates would get duplicate notifications.

    Each sheet is an independent run, so it does not exclude another sheet's pending sends.
    """
    tables = open_tables(spark, inputs)
    latest_df = sheets.validate_exports(
        sheets.get_latest_per_sheet(tables.read("sheet_exports"))
    )
    shared_jobs_df = (
        sheets.build_sheet_worklists(
            sheets.filter_accepted_exports(latest_df), ["sheet_id"]
        )
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("count(*) AS n_sheets"),
            F.count_distinct(mailbox("sent_by")).alias("n_senders"),
            F.expr("min(sheet_id) AS first_sheet_id"),
        )
        .filter("n_sheets > 1")
    )
    return shared_jobs_df.join(get_all_jobs(tables), JOB_ID_COL, "left_semi")


def send_backlog_by_day(
    spark: SparkSession,
    inputs: Inputs,
    start: datetime = PENDING_START,
    gap_seconds: float = GAP_SECONDS,
) -> DataFrame:
    """Forecast the pending outbox's send count and remaining backlog for each UTC day.

    Jobs and days each cover a contiguous range of time slots, so counts are computed from those
    ranges without exploding to one row per send.
    """
    start_us = round(start.timestamp() * SECOND_US)
    gap_us = round(gap_seconds * SECOND_US)
    jobs_df = _count_pending_sends(open_tables(spark, inputs))
    send_counts_df = checkpoint_dataframe(
        jobs_df.filter("n_sends > 0").select("job_pos", "n_sends")
    )
    first_day = get_period_index(f"{start_us} + first_seq * {gap_us}", DAY_US)
    last_day = get_period_index(
        f"{start_us} + (first_seq + n_sends - 1) * {gap_us}", DAY_US
    )
    daily_df = (
        add_running_aggregates(
            send_counts_df, [], ["job_pos"], sums={"first_seq": "n_sends"}
        )
        .select(
            F.explode(F.sequence(first_day, last_day)).alias("day"),
            last_day.alias("last_day"),
        )
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n_jobs"),
            F.expr("count_if(day = last_day) AS n_jobs_finished"),
        )
        .withColumn("total", send_counts_df.agg(F.sum("n_sends")).scalar())
    )

    def count_sends_before(day_expr: str) -> str:
        slots_expr = (
            f"(({day_expr}) * {DAY_US} - {start_us} + {gap_us - 1}) DIV {gap_us}"
        )
        return f"least(total, greatest(0, {slots_expr}))"

    return daily_df.selectExpr(
        "date_from_unix_date(int(day)) AS send_date",
        f"{count_sends_before('day + 1')} - {count_sends_before('day')} AS n_sends",
        "n_jobs",
        "n_jobs_finished",
        f"total - {count_sends_before('day + 1')} AS n_left",
    ).filter("n_sends > 0")
