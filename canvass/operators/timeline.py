"""Compute the actual start and end time of each send from webhook latency and redirects.

The outbox schedules one send per gap. A sender that waits for the gap after each response falls
behind schedule with every slow response, and catches up only where an abandoned job leaves slots
unused.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.statuses import (
    HAS_RESPONSE_SQL,
    NO_RESPONSE_SQL,
    MAX_REDIRECTS,
    REDIRECT_STATUS_CODES,
)
from canvass.functions.times import SECOND_US
from canvass.operators.ordered import add_queue_start_times
from canvass.operators.skew import skew_join
from canvass.settings import GAP_SECONDS
from canvass.sources.files import materialize


def follow_redirects(hops: DataFrame) -> DataFrame:
    """Resolve each pair's redirect chain to `n_posts`, `took_ms`, `http_status` and `error`.

    Redirects are followed until a non-redirect result. A POST missing from `hops` is treated as an
    immediate 200, so a chain ends at its first missing row. Exceeding `MAX_REDIRECTS` is a
    transport error.
    """
    sorted_posts = F.expr(
        "sort_array(collect_set(struct(hop, http_status, took_ms))) AS posts"
    )
    valid_hops = hops.filter(f"hop BETWEEN 1 AND {MAX_REDIRECTS + 1}")
    redirect_count_sql = f"""aggregate(posts, 0, (n, post) ->
        IF(post.hop = n + 1 AND post.http_status IN {REDIRECT_STATUS_CODES}, n + 1, n))"""
    return (
        valid_hops.groupBy(*PAIR_KEY_COLS)
        .agg(sorted_posts)
        .selectExpr("*", f"{redirect_count_sql} AS n_redirects")
        .selectExpr("*", "filter(posts, post -> post.hop <= n_redirects + 1) AS made")
        .selectExpr(
            "*",
            "get(made, n_redirects) AS last",
            f"n_redirects > {MAX_REDIRECTS} AS endless",
        )
        .selectExpr(
            *PAIR_KEY_COLS,
            "IF(endless, n_redirects, n_redirects + 1) AS n_posts",
            "aggregate(made, 0L, (total, post) -> total + post.took_ms) AS took_ms",
            "IF(endless, NULL, nvl2(last, last.http_status, 200)) AS http_status",
            f"""CASE WHEN endless THEN 'redirected more than {MAX_REDIRECTS} times'
                     WHEN last IS NOT NULL AND last.http_status IS NULL THEN 'transport error'
                END AS error""",
        )
    )


def _add_outcomes(outbox: DataFrame, hops: DataFrame) -> DataFrame:
    responses = skew_join(
        outbox, follow_redirects(hops), PAIR_KEY_COLS, "left"
    ).selectExpr(
        *outbox.columns,
        "nvl(n_posts, 1) AS n_posts",
        "nvl(took_ms, 0) AS took_ms",
        "nvl2(n_posts, http_status, 200) AS http_status",
        "error",
    )
    first_failures = (
        responses.filter(NO_RESPONSE_SQL)
        .groupBy("run_id", JOB_ID_COL)
        .agg(F.min("pos").alias("lost_at"))
    )
    outcome_sql = (
        "CASE WHEN pos > lost_at THEN 'abandoned' WHEN pos = lost_at THEN 'lost'"
    )
    joined = skew_join(responses, first_failures, ["run_id", JOB_ID_COL], "left")
    return joined.selectExpr(
        *responses.columns, f"{outcome_sql} ELSE 'answered' END AS outcome"
    )


def build_timeline(
    outbox: DataFrame,
    hops: DataFrame,
    gap_seconds: float = GAP_SECONDS,
    lanes: Sequence[str] = (),
) -> DataFrame:
    """Add `outcome`, the response columns, `started_at` and `ended_at` to each outbox row.

    A send starts at its `not_before` or when the sender becomes available, whichever is later. The
    sender is available `gap_seconds` after a response, or immediately after a transport error. A
    send with a transport error is 'lost' rather than 'answered', and the job's remaining sends are
    'abandoned': their response columns and timestamps are null.

    Args:
        outbox: Output of `build_outbox`.
        hops: The webhook's result for each individual POST, as in the `webhook_hops` table.
        gap_seconds: The cooldown after a response.
        lanes: Partition columns, with one sender per distinct value. Defaults to a single sender.
    """
    sends = materialize(_add_outcomes(outbox, hops))
    service_time_sql = (
        f"took_ms * 1000 + IF({HAS_RESPONSE_SQL}, {round(gap_seconds * SECOND_US)}L, 0)"
    )
    attempts = sends.filter("outcome != 'abandoned'")
    scheduled = add_queue_start_times(
        attempts, lanes, ["seq"], "unix_micros(not_before)", service_time_sql, "start"
    )
    with_timestamps = scheduled.selectExpr(
        *sends.columns,
        "timestamp_micros(start) AS started_at",
        "timestamp_micros(start + took_ms * 1000) AS ended_at",
    )
    abandoned = sends.filter("outcome = 'abandoned'").select(*outbox.columns, "outcome")
    return with_timestamps.unionByName(abandoned, allowMissingColumns=True)
