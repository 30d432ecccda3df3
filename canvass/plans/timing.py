"""Jobs that simulate send times for pending notifications and schedule them for faster delivery."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL
from canvass.functions.text import ascii_lower
from canvass.operators.colouring import colour_edges
from canvass.operators.outbox import attach_routing, build_outbox
from canvass.operators.responses import explode_lists, get_valid_candidate_lists
from canvass.operators.timeline import build_timeline
from canvass.operators.worklist import get_pending_worklist
from canvass.plans.outreach import open_run
from canvass.plans.run import OutreachRun
from canvass.settings import (
    GAP_SECONDS,
    PENDING_DATE,
    PENDING_RUN,
    PENDING_START,
    RunSettings,
    format_run_id,
)
from canvass.sources.files import materialize
from canvass.sources.rehearsal import recorded_recommender, timed_webhook
from canvass.sources.tables import Inputs, Tables, open_tables


def _build_routed_lists(tables: Tables) -> DataFrame:
    worklist_df = get_pending_worklist(tables).withColumn("run_id", F.lit(PENDING_RUN))
    return materialize(
        attach_routing(get_valid_candidate_lists(tables.read("responses")), worklist_df)
    )


def send_timeline(
    spark: SparkSession,
    inputs: Inputs,
    start: datetime = PENDING_START,
    gap_seconds: float = GAP_SECONDS,
    keep_slots: bool = True,
    lanes: Sequence[str] = (),
) -> DataFrame:
    """Compute the actual send time of each pending notification from the `webhook_hops` table.

    Returns one row per notification, as described in `operators.timeline`, plus `delay_ms`, the lag
    behind its scheduled slot. Without `keep_slots` every send is due at `start`, so the sender never
    waits for the slots of aborted sends. With `lanes=["sent_by"]` each mailbox sends independently.
    """
    tables = open_tables(spark, inputs)
    outbox_df = build_outbox(
        _build_routed_lists(tables), start, gap_seconds if keep_slots else 0
    )
    schedule_cols = [JOB_ID_COL, "pos", CANDIDATE_ID_COL, "seq", "not_before"]
    sends_df = outbox_df.select(*dict.fromkeys(["run_id", *schedule_cols, *lanes]))
    return build_timeline(
        sends_df, tables.read("webhook_hops"), gap_seconds, lanes
    ).selectExpr(
        *schedule_cols,
        "outcome",
        "nvl(n_posts, 0) AS n_posts",
        "http_status",
        "error",
        "started_at",
        "ended_at",
        "(unix_micros(started_at) - unix_micros(not_before)) DIV 1000 AS delay_ms",
    )


def timed_outreach_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_date: date = PENDING_DATE,
) -> DataFrame:
    """Simulate the full pending run against a webhook with latency, redirects and failures.

    Exclusions and the limit are enforced on the responses. The stored receipts contain the
    simulated start times. Returns each worklist job's outcome with its first and last send times.
    """
    settings = RunSettings(format_run_id(run_date), run_date, enforce_exclusions=True)
    run = open_run(spark, inputs, output, settings, take=OutreachRun.take_worklist)
    run.ask(recorded_recommender(run.tables.read("responses")))
    run.send(timed_webhook(run.tables.read("webhook_hops"), settings.gap_seconds))
    receipts_by_job = run.stage("receipts").read().groupBy(JOB_ID_COL)
    send_times_df = receipts_by_job.agg(
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")
    )
    return (
        run.stage("outcomes")
        .read()
        .join(send_times_df, JOB_ID_COL, "left")
        .drop("run_id", "error")
    )


def send_rounds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group the pending notifications into a small number of rounds of concurrent sends.

    Each sender `mailbox` and each candidate appears at most once per `round_no`. Mailboxes are
    trimmed and ASCII-lowercased before comparison, and all blank values count as one mailbox. See
    `colour_edges` for the upper bound on round numbers.
    """
    mailbox = ascii_lower(F.trim("sent_by")).alias("mailbox")
    sends_df = explode_lists(_build_routed_lists(open_tables(spark, inputs)))
    edges_df = sends_df.select(JOB_ID_COL, "pos", CANDIDATE_ID_COL, mailbox)
    return colour_edges(
        edges_df, [JOB_ID_COL, "pos"], "mailbox", CANDIDATE_ID_COL, "round_no"
    )
