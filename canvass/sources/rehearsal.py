"""Table-backed service stubs for dry runs that make no external calls."""

from functools import partial

from pyspark.sql import DataFrame

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS, SEND_KEY_COLS
from canvass.operators.calls import ServiceResponse
from canvass.operators.delivery import Notification, Webhook, deliver
from canvass.operators.recommender import Recommender
from canvass.operators.timeline import build_timeline
from canvass.settings import GAP_SECONDS


def recorded_recommender(responses_df: DataFrame) -> Recommender:
    """Return a stub recommender that replays each requested job's row in `responses_df`, if any."""
    return lambda requests_df: responses_df.join(
        requests_df.selectExpr(f"global_id AS {JOB_ID_COL}"), JOB_ID_COL, "left_semi"
    )


def scripted_sender(send: Notification) -> ServiceResponse:
    """Return the fault injected in the notification's context, or HTTP 200 if there is none."""
    fault = send.context
    return (
        ServiceResponse(fault["http_status"], error=fault["error"])
        if fault
        else ServiceResponse(200)
    )


def scripted_webhook(faults_df: DataFrame | None = None) -> Webhook:
    """Return a stub webhook that injects the faults in `faults_df` and accepts all other pairs."""
    if faults_df is None:
        return partial(deliver, sender=scripted_sender)
    fault_context_df = faults_df.selectExpr(
        *PAIR_KEY_COLS, "struct(http_status, error) AS context"
    )
    return lambda outbox_df: deliver(
        outbox_df.join(fault_context_df, PAIR_KEY_COLS, "left"), scripted_sender
    )


def timed_webhook(hops_df: DataFrame, gap_seconds: float = GAP_SECONDS) -> Webhook:
    """Return a stub webhook that simulates each request using the hops in `hops_df`.

    Its receipts report each request's simulated start time as `sent_at`.
    """

    def simulate_delivery(outbox_df: DataFrame) -> DataFrame:
        timeline_df = build_timeline(
            outbox_df.select(*SEND_KEY_COLS, CANDIDATE_ID_COL, "seq", "not_before"),
            hops_df,
            gap_seconds,
        )
        response_cols = ["http_status", "string(NULL) AS response", "error"]
        attempts_df = timeline_df.filter("outcome != 'abandoned'")
        return attempts_df.selectExpr(
            *SEND_KEY_COLS, CANDIDATE_ID_COL, *response_cols, "started_at AS sent_at"
        )

    return simulate_delivery
