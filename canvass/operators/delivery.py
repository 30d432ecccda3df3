"""Deliver the outbox to the webhook, and derive pending sends and outcomes from the receipts."""

import json
import time
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS, SEND_KEY_COLS
from canvass.functions.statuses import HAS_RESPONSE_SQL, NO_RESPONSE_SQL
from canvass.functions.times import SECOND_US
from canvass.operators.calls import ServiceResponse, try_call, map_calls
from canvass.operators.journal import Journal
from canvass.operators.pacing import RateLimiter
from canvass.operators.responses import explode_lists
from canvass.operators.skew import skew_join
from canvass.sources.files import qualify_path

_NO_RESPONSE_ERROR = "no reply from the webhook"
_RAW_RECEIPT_SCHEMA = (
    "run_id string, job_global_id string, pos int, candidate_id string, http_status int, "
    "response string, error string, sent_at bigint"
)


class Notification(NamedTuple):
    """A notification passed to a sender. `context` holds the optional outbox column of that name."""

    run_id: str
    job_global_id: str
    pos: int
    candidate_id: str
    body: str
    context: Any = None

    @property
    def key(self) -> str:
        """Idempotency key: run, job and position as ASCII text, stable across attempts."""
        return json.dumps(
            [self.run_id, self.job_global_id, self.pos], separators=(",", ":")
        )


# Posts one notification.
Sender = Callable[[Notification], ServiceResponse]

# Delivers outbox rows and returns their receipts.
Webhook = Callable[[DataFrame], DataFrame]


def _partition_by_active_lane(outbox: DataFrame, lanes: int) -> tuple[DataFrame, int]:
    """Return the outbox with one partition per non-empty lane, and the partition count."""
    lane = F.pmod(
        "lane" if "lane" in outbox.columns else F.hash("run_id", JOB_ID_COL),
        F.lit(lanes),
    )
    active_lanes = sorted(
        row[0] for row in outbox.select(lane).distinct().collect()
    ) or [0]
    partition_id = (
        F.array_position(F.lit(active_lanes).cast("array<long>"), lane.cast("long")) - 1
    )
    return outbox.repartitionById(len(active_lanes), partition_id.cast("int")), len(
        active_lanes
    )


def deliver(
    outbox: DataFrame,
    sender: Sender,
    lanes: int | None = None,
    pace: RateLimiter | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Send each notification through `sender` and return one receipt per attempt.

    Jobs are distributed across `lanes` tasks, by default one per cluster core; a single lane sends
    in exact outbox order. Each job's list is sent sequentially by one lane, because a transport
    error aborts the rest of the list. The work per job is bounded: a list either came from a single
    response or was truncated to a limit. HTTP error statuses do not abort, and nothing is retried.

    If `pace` is set, its time slots are shared among the non-empty lanes. An optional `lane` column
    in the outbox assigns each job to a lane.

    Delivery is at-least-once. Receivers can deduplicate on `Notification.key`. If `journal` is set
    to a directory shared by all workers, a crash repeats at most one send per lane.
    """
    lanes = lanes or outbox.sparkSession.sparkContext.defaultParallelism
    journal = journal and qualify_path(outbox.sparkSession, journal)
    if pace:
        partitioned_df, lanes = _partition_by_active_lane(
            outbox, 1 if pace.after_reply else lanes
        )
    else:
        partitioned_df = outbox.repartition(lanes, "run_id", JOB_ID_COL)

    def send_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        lane = TaskContext.get().partitionId()
        task_journal = journal and Journal(journal)
        for job_key, job_rows in groupby(rows, key=lambda row: row[1:3]):
            job_journal = task_journal and task_journal.of_job(*job_key)
            for not_before, *fields in job_rows:
                notification = Notification(*fields)
                if journal_entry := job_journal and job_journal.earlier.get(
                    notification.pos
                ):
                    response, sent_at = journal_entry
                else:
                    sent_at = (
                        pace.wait_for_turn(lane, lanes, not_before)
                        if pace
                        else time.time()
                    )
                    response = try_call(sender, notification)
                    if job_journal:
                        job_journal.note(notification.pos, response, sent_at)
                yield *notification[:4], *response, round(sent_at * SECOND_US)
                if response.status is None:
                    break

    sorted_df = partitioned_df.sortWithinPartitions(
        "run_id", "job_pos", JOB_ID_COL, "pos"
    ).selectExpr(
        "double(not_before)" if "not_before" in outbox.columns else "0D AS not_before",
        *SEND_KEY_COLS,
        CANDIDATE_ID_COL,
        "body",
        *(["context"] if "context" in outbox.columns else []),
    )
    receipts = map_calls(sorted_df, send_partition, _RAW_RECEIPT_SCHEMA)
    return receipts.withColumn("sent_at", F.timestamp_micros("sent_at"))


def get_pending_sends(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return outbox rows with no receipt, excluding jobs aborted by a transport error."""
    aborted_jobs = (
        receipts.filter(NO_RESPONSE_SQL).select("run_id", JOB_ID_COL).distinct()
    )
    unsent_df = outbox.join(
        receipts.select(*SEND_KEY_COLS).distinct(), SEND_KEY_COLS, "left_anti"
    )
    return skew_join(unsent_df, aborted_jobs, ["run_id", JOB_ID_COL], "left_anti")


def summarize_receipts(
    receipts: DataFrame, recorded_condition: str = HAS_RESPONSE_SQL
) -> DataFrame:
    """Count receipts matching `recorded_condition` per run and job. `lost` holds any transport error."""
    return receipts.groupBy("run_id", JOB_ID_COL).agg(
        F.expr(f"count_if({recorded_condition}) AS n_recorded"),
        F.expr(
            f"max(concat_ws(': ', '{_NO_RESPONSE_ERROR}', error)) FILTER (WHERE {NO_RESPONSE_SQL}) AS lost"
        ),
    )


def summarize_faults(candidate_lists: DataFrame, faults: DataFrame) -> DataFrame:
    """Simulate `summarize_receipts` per job for lists sent to a webhook with known `faults`."""
    first_failures = (
        explode_lists(candidate_lists.select(JOB_ID_COL, "candidate_ids"))
        .join(faults.filter(NO_RESPONSE_SQL), PAIR_KEY_COLS)
        .groupBy(JOB_ID_COL)
        .agg(
            F.expr("min(pos) - 1 AS n_before"),
            F.expr(
                f"min_by(concat_ws(': ', '{_NO_RESPONSE_ERROR}', error), pos) AS lost"
            ),
        )
    )
    list_sizes = candidate_lists.selectExpr(
        JOB_ID_COL, "array_size(candidate_ids) AS n_listed"
    )
    summary_df = list_sizes.join(first_failures, JOB_ID_COL, "left")
    return summary_df.selectExpr(
        JOB_ID_COL, "bigint(nvl(n_before, n_listed)) AS n_recorded", "lost"
    )


def outcomes(
    worklist: DataFrame, candidate_lists: DataFrame, send_summary: DataFrame
) -> DataFrame:
    """Return the status of each worklist entry: 'ok', 'failed' or 'unknown_job'.

    `candidate_lists` holds each job's `candidate_ids`, or the `reason` they are missing.
    `send_summary` has the schema returned by `summarize_receipts`.
    """
    list_sizes = candidate_lists.selectExpr(
        JOB_ID_COL, "bigint(array_size(candidate_ids)) AS n_listed", "reason"
    )
    joined_df = skew_join(
        worklist.join(send_summary, ["run_id", JOB_ID_COL], "left"),
        list_sizes,
        JOB_ID_COL,
        "left",
    )
    return joined_df.selectExpr(
        "*",
        """CASE WHEN NOT known THEN NULL
                WHEN n_listed IS NULL THEN coalesce(reason, 'no response from the recommender')
                ELSE lost END AS error""",
    ).selectExpr(
        "run_id",
        JOB_ID_COL,
        "CASE WHEN NOT known THEN 'unknown_job' ELSE nvl2(error, 'failed', 'ok') END AS status",
        "IF(known, n_listed, NULL) AS n_recommended",
        "IF(known, coalesce(n_recorded, 0), 0) AS n_recorded",
        "error",
    )
