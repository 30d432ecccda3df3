"""Spark jobs that deliver the pending worklist's responses to the webhook without updating the history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS, ROUTING_COLS
from canvass.functions.statuses import ACCEPTED_SQL
from canvass.operators.delivery import Webhook, outcomes, summarize_faults
from canvass.operators.exclusions import read_applications, recommended, exclude_staff
from canvass.operators.history import deduplicate_receipts
from canvass.operators.outbox import attach_routing, build_outbox, notifications
from canvass.operators.responses import parse_responses, get_valid_candidate_lists
from canvass.operators.worklist import WORKLIST_TABLES, get_pending_worklist
from canvass.session import run_concurrently
from canvass.settings import GAP_SECONDS, PENDING_RUN, PENDING_START
from canvass.sources.files import (
    checkpoint_dataframe,
    resolve_output_folder,
    get_run_folder,
)
from canvass.sources.rehearsal import scripted_webhook
from canvass.sources.store import StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables


def _open_dispatch_tables(spark: SparkSession, inputs: Inputs) -> Tables:
    return open_tables(spark, inputs).open("responses", *WORKLIST_TABLES)


def _get_run_worklist(tables: Tables, run_id: str) -> DataFrame:
    return get_pending_worklist(tables).withColumn("run_id", F.lit(run_id))


def notification_outbox(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_id: str = PENDING_RUN,
    start: datetime = PENDING_START,
    gap_seconds: float = GAP_SECONDS,
) -> DataFrame:
    """Write the run's `outbox`: each notification with its JSON body, sequence number and send time.

    Responses that cause their job to fail are written to `rejected_responses` with the reason.
    """
    tables = _open_dispatch_tables(spark, inputs)
    run_folder = get_run_folder(resolve_output_folder(spark, output), run_id)
    parsed = checkpoint_dataframe(
        parse_responses(tables.read("responses")).withColumn(
            "body", F.expr("IF(status = 'ok', NULL, body)")
        )
    )
    routed = attach_routing(parsed, _get_run_worklist(tables, run_id))
    rejected = parsed.filter("status != 'ok'").drop("candidate_ids", "n_dropped")
    outbox = StoredTable(spark, f"{run_folder}/outbox")
    run_concurrently(
        spark,
        lambda: outbox.replace(build_outbox(routed, start, gap_seconds)),
        lambda: StoredTable(spark, f"{run_folder}/rejected_responses").replace(
            rejected
        ),
    )
    return outbox.read().selectExpr(
        JOB_ID_COL,
        "pos",
        "job_pos",
        "candidate_id AS candidate_ids",
        *ROUTING_COLS,
        "seq",
        "not_before",
    )


def deliver_notifications(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_id: str = PENDING_RUN,
    webhook: Webhook | None = None,
) -> DataFrame:
    """Store the notifications, post them immediately, and return the stored receipt of each attempt.

    Without a `webhook`, delivery is simulated using the `webhook_faults` table.
    """
    tables = _open_dispatch_tables(spark, inputs)
    run_folder = get_run_folder(resolve_output_folder(spark, output), run_id)
    webhook = webhook or scripted_webhook(tables.read("webhook_faults"))
    routed = attach_routing(
        get_valid_candidate_lists(tables.read("responses")),
        _get_run_worklist(tables, run_id),
    )
    outbox = StoredTable(spark, f"{run_folder}/outbox").write_once(
        lambda: notifications(routed)
    )
    receipts = StoredTable(spark, f"{run_folder}/receipts").write_once(
        lambda: webhook(outbox)
    )
    return receipts.select(JOB_ID_COL, "pos", CANDIDATE_ID_COL, "http_status", "error")


def job_outcomes(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write each job's outcome in the pending run, given the known webhook faults."""
    tables = _open_dispatch_tables(spark, inputs)
    worklist = _get_run_worklist(tables, PENDING_RUN)
    parsed = parse_responses(tables.read("responses"))
    candidate_lists = checkpoint_dataframe(
        parsed.select(JOB_ID_COL, "reason", "candidate_ids")
    )
    faults = tables.read("webhook_faults")
    delivery_summary = summarize_faults(candidate_lists, faults).withColumn(
        "run_id", F.lit(PENDING_RUN)
    )
    outcomes_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/outcomes"
    )
    return outcomes_table.replace(
        outcomes(worklist, candidate_lists, delivery_summary).drop("run_id")
    )


def redelivery_queue(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the pairs whose notification was never accepted and is still eligible for a retry.

    Staff and candidates who have already applied are excluded. `in_history` flags the pairs that a
    regular run will not retry, because error responses are recorded in the history like any other.
    """
    tables = open_tables(spark, inputs)
    attempts = deduplicate_receipts(
        tables.read("receipts"), CANDIDATE_ID_COL, "http_status", "sent_at"
    )
    failed_pairs = (
        attempts.filter(f"NOT {ACCEPTED_SQL}")
        .groupBy(*PAIR_KEY_COLS)
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("max(struct(sent_at, run_id, pos, http_status)) AS latest"),
        )
    )
    accepted_pairs = tables.read("receipts").filter(ACCEPTED_SQL).select(*PAIR_KEY_COLS)
    resolved_pairs = accepted_pairs.unionByName(read_applications(tables)).distinct()
    history_pairs = recommended(tables).selectExpr("*", "true AS in_history")
    unresolved_pairs = failed_pairs.join(
        resolved_pairs, PAIR_KEY_COLS, "left_anti"
    ).join(history_pairs, PAIR_KEY_COLS, "left")
    queue = exclude_staff(unresolved_pairs, tables).selectExpr(
        *PAIR_KEY_COLS,
        "n_attempts",
        "latest.sent_at AS last_sent_at",
        "latest.http_status AS last_status",
        "in_history IS NOT NULL AS in_history",
    )
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/redelivery_queue"
    ).replace(queue)
