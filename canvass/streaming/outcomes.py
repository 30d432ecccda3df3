"""Track each job's outcome during a run, including jobs that stop producing receipts.

The first query deduplicates receipts and aggregates each job's sends into windows the length of
the pause threshold. The second query therefore receives one row per window regardless of send
volume, and keeps those rows as the job's state. Jobs that sent within the pause threshold are
re-evaluated in every batch until they time out.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canvass.columns import JOB_ID_COL
from canvass.functions.times import SECOND_US
from canvass.operators.ordered import top_k
from canvass.operators.responses import get_valid_candidate_lists
from canvass.operators.skew import skew_join
from canvass.settings import PENDING_RUN
from canvass.sources.files import (
    materialize_with_metrics,
    resolve_output_folder,
    delete_materialized,
    materialize,
)
from canvass.sources.store import KeyedTable, StoredTable
from canvass.sources.tables import Inputs, open_tables
from canvass.streaming.queries import (
    await_queries,
    replay_as_stream,
    start_two_stage_pipeline,
)
from canvass.streaming.receipts import PAUSE_SECONDS, send_spans

_KEY_COLUMNS = ["run_id", JOB_ID_COL]

_METRIC_COLUMNS = ["n_sends", "n_owed", "n_pauses", "last_sent_at"]

_STATUS_SQL = """CASE WHEN failed THEN 'failed'
                  WHEN n_owed <= 0 THEN 'ok'
                  WHEN silent THEN 'stalled'
                  ELSE 'sending' END"""


def _aggregate_job_spans(spans: DataFrame, pause_us: int) -> DataFrame:
    """Aggregate spans per job. A span's latest version has the most sends, so it sorts last."""
    jobs = spans.groupBy(*_KEY_COLUMNS).agg(
        F.expr(
            "sort_array(collect_set(struct(period, n_sends, start, end))) AS versions"
        ),
        F.expr("max(n_lost) > 0 AS failed"),
        F.expr("max(length) AS length"),
        F.expr("timestamp_micros(max(end)) AS last_sent_at"),
    )
    is_latest = "i + 1 = size(versions) OR NOT span.period <=> versions[i + 1].period"
    follows_pause = f"span.start - get(spans, i - 1).end > {pause_us:d}"
    return (
        jobs.withColumn("spans", F.expr(f"filter(versions, (span, i) -> {is_latest})"))
        .selectExpr(
            "*",
            "aggregate(spans, 0L, (n, span) -> n + span.n_sends) AS n_sends",
            f"bigint(size(filter(spans, (span, i) -> {follows_pause}))) AS n_pauses",
        )
        .withColumn("n_owed", F.expr("length - n_sends"))
        .select(*_KEY_COLUMNS, "failed", *_METRIC_COLUMNS)
    )


def _add_job_status(jobs: DataFrame, now_ms: int | None, pause_us: int) -> DataFrame:
    """Flag jobs that timed out as of event time `now_ms` as `silent`, and derive `status`."""
    deadline_ms = F.unix_millis("last_sent_at") + pause_us // 1000
    flagged_df = jobs.withColumn("silent", deadline_ms < F.lit(now_ms))
    return flagged_df.withColumn("status", F.expr(_STATUS_SQL))


def open_outcomes_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of current outcomes for each run and job with at least one send."""
    return KeyedTable(spark, f"{output}/outcomes", _KEY_COLUMNS)


def start_outcome_updates(
    receipts: DataFrame,
    planned_df: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    pause_seconds: int = PAUSE_SECONDS,
) -> list[StreamingQuery]:
    """Maintain each job's `status` and its counts of sends, outstanding positions and pauses.

    A job is 'failed' after a transport error, and otherwise 'ok' if nothing is outstanding. An
    unfinished job is 'sending' until the stream's latest send is more than `pause_seconds` after
    its own, at millisecond precision. It then becomes 'stalled'. Late receipts always correct the
    outcome, regardless of their delay.

    Args:
        receipts: The send log as a stream.
        planned_df: `n_listed` for each run and job with a known candidate list. Any other list is
            assumed to end at its highest observed position.
        output: The directory for the table and checkpoints.
        trigger_interval: See `start_merge_query`.
        pause_seconds: The longest gap between sends that does not count as a pause.
    """
    pause_us, planned_df = pause_seconds * SECOND_US, materialize(
        planned_df.select(*_KEY_COLUMNS, "n_listed")
    )
    outcomes_table = open_outcomes_table(receipts.sparkSession, output)
    recent_jobs = StoredTable(receipts.sparkSession, f"{output}/recent_jobs")

    def add_list_lengths(spans: DataFrame) -> DataFrame:
        return skew_join(spans, planned_df, _KEY_COLUMNS, "left").selectExpr(
            *_KEY_COLUMNS,
            "period",
            "n_sends",
            "n_lost",
            "bigint(greatest(last_pos, n_listed)) AS length",
            "unix_micros(started_at) AS start",
            "unix_micros(ended_at) AS end",
        )

    def upsert_outcomes(batch_df: DataFrame) -> None:
        jobs = batch_df.withColumn("changed", F.lit(True))
        if recent_jobs.exists():
            combined_df = jobs.unionByName(
                recent_jobs.read().withColumn("changed", F.lit(False))
            )
            jobs = top_k(combined_df, _KEY_COLUMNS, [F.desc("changed")], 1).drop("pos")
        # The job with the latest send never times out, so `recent_jobs` retains the max event time.
        jobs, metrics = materialize_with_metrics(
            jobs, now_ms="max(unix_millis(last_sent_at))"
        )
        status_df = _add_job_status(jobs, metrics["now_ms"], pause_us)
        updates_df = status_df.filter("changed OR status = 'stalled'")
        outcomes_table.upsert(
            updates_df.select(*_KEY_COLUMNS, "status", *_METRIC_COLUMNS)
        )
        # Write this last so that a batch retried after a crash still sees the jobs that timed out.
        recent_jobs.replace(status_df.filter("NOT silent").select(*batch_df.columns))
        delete_materialized(jobs)

    spans = send_spans(receipts, pause_us)
    aggregate_spans = partial(_aggregate_job_spans, pause_us=pause_us)
    return start_two_stage_pipeline(
        spans,
        add_list_lengths,
        aggregate_spans,
        upsert_outcomes,
        output,
        "outcomes",
        trigger_interval,
    )


def finalize_outcomes(spark: SparkSession, output: str) -> None:
    """Mark jobs that are still 'sending' as 'stalled' once the stream has ended."""
    outcomes_table = open_outcomes_table(spark, output)
    outcomes_table.upsert(
        outcomes_table.read()
        .filter("status = 'sending'")
        .withColumn("status", F.lit("stalled"))
    )


def stream_job_outcomes(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_id: str = PENDING_RUN,
) -> DataFrame:
    """Replay all receipts and return whether each job in each run finished, failed or stalled.

    The `responses` table holds the candidate lists for the run `run_id`.
    """
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    planned_df = get_valid_candidate_lists(tables.read("responses")).select(
        F.lit(run_id).alias("run_id"),
        JOB_ID_COL,
        F.size("candidate_ids").alias("n_listed"),
    )
    await_queries(
        *start_outcome_updates(
            replay_as_stream(tables, "receipts", output), planned_df, output
        )
    )
    finalize_outcomes(spark, output)
    return open_outcomes_table(spark, output).read()
