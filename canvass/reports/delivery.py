"""Delivery reports built from the send log: run volume, pacing and webhook outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, SEND_KEY_COLS
from canvass.functions.statuses import (
    ACCEPTED_SQL,
    HAS_RESPONSE_SQL,
    NO_RESPONSE_SQL,
    REJECTED_SQL,
)
from canvass.functions.times import SECOND_US
from canvass.operators.history import deduplicate_receipts
from canvass.operators.ordered import add_running_aggregates, add_row_numbers
from canvass.settings import GAP_SECONDS
from canvass.sources.tables import Inputs, open_tables

_SENDING_ORDER = ["sent_at", JOB_ID_COL, "pos"]


def run_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each run's time range, send counts by outcome and number of overlapping runs.

    Overlaps are counted with a sweep line instead of a self-join: the other runs that started by
    this run's end, minus those that ended before its start.
    """
    receipts_df = open_tables(spark, inputs).read("receipts")
    attempts_df = deduplicate_receipts(
        receipts_df, CANDIDATE_ID_COL, "http_status", "sent_at"
    )
    runs_df = attempts_df.groupBy("run_id").agg(
        F.expr("min(sent_at) AS started_at"),
        F.expr("max(sent_at) AS ended_at"),
        F.expr(f"count(DISTINCT {JOB_ID_COL}) AS n_jobs"),
        F.expr("count(DISTINCT candidate_id) AS n_candidates"),
        F.expr("count(*) AS n_sends"),
        F.expr(f"count_if({ACCEPTED_SQL}) AS n_accepted"),
        F.expr(f"count_if({REJECTED_SQL}) AS n_rejected"),
        F.expr(f"count_if({NO_RESPONSE_SQL}) AS n_lost"),
    )
    boundaries_df = runs_df.selectExpr(
        "*", "stack(2, started_at, false, ended_at, true) AS (moment, is_end)"
    )
    count_exprs = {"n_started": "int(NOT is_end)", "n_ended": "int(is_end)"}
    return (
        add_running_aggregates(
            boundaries_df, [], ["moment", "is_end", "run_id"], sums=count_exprs
        )
        .groupBy(*runs_df.columns)
        .agg(F.expr("sum(IF(is_end, n_started, -n_ended)) - 1 AS n_overlapping"))
    )


def pacing_violations(
    spark: SparkSession, inputs: Inputs, gap_seconds: float = GAP_SECONDS
) -> DataFrame:
    """List sends made less than `gap_seconds` after the run's previous send, if it got a response."""
    attempts_df = deduplicate_receipts(
        open_tables(spark, inputs).read("receipts"), "http_status", "sent_at"
    )
    lag_exprs = {"previous": f"struct(sent_at, {HAS_RESPONSE_SQL} AS answered)"}
    return (
        add_running_aggregates(attempts_df, ["run_id"], _SENDING_ORDER, lasts=lag_exprs)
        .filter("previous.answered")
        .withColumn(
            "gap_us", F.expr("unix_micros(sent_at) - unix_micros(previous.sent_at)")
        )
        .select(*SEND_KEY_COLS, "sent_at", "gap_us")
        .filter(f"gap_us < {round(gap_seconds * SECOND_US)}")
    )


def webhook_outages(
    spark: SparkSession, inputs: Inputs, min_failures: int = 3
) -> DataFrame:
    """List outages, defined as at least `min_failures` consecutive failed sends within a run.

    Uses gaps-and-islands grouping: an outage's failures and the accepted send that ends it all
    have the same number of preceding accepted sends.
    """
    attempts_df = deduplicate_receipts(
        open_tables(spark, inputs).read("receipts"), "http_status", "sent_at"
    )
    flagged_df = attempts_df.selectExpr(
        *SEND_KEY_COLS, "sent_at", f"NOT {ACCEPTED_SQL} AS failed"
    )
    outages_df = (
        add_running_aggregates(
            flagged_df, ["run_id"], _SENDING_ORDER, sums={"stretch": "int(NOT failed)"}
        )
        .groupBy("run_id", "stretch")
        .agg(
            F.expr("min(IF(failed, sent_at, NULL)) AS started_at"),
            F.expr("max(IF(failed, sent_at, NULL)) AS ended_at"),
            F.expr("count_if(failed) AS n_sends"),
            F.expr(f"count(DISTINCT IF(failed, {JOB_ID_COL}, NULL)) AS n_jobs"),
            F.expr("max(IF(failed, NULL, sent_at)) AS recovered_at"),
        )
        .filter(f"n_sends >= {min_failures:d}")
    )
    return add_row_numbers(outages_df, ["run_id"], ["stretch"], "outage_no").selectExpr(
        "run_id", "int(outage_no) AS outage_no", "* EXCEPT (run_id, stretch, outage_no)"
    )
