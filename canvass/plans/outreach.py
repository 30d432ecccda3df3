"""End-to-end outreach pipelines.

Given a `History`, a run reads its exclusions from it and records its sends in it. Otherwise the
inputs are left unmodified and sends are recorded in `<output>/rec_history.parquet`, a copy of the
input history that is refreshed at the start of each new run.

Unless live services are passed in, a job is a dry run: it simulates the pending run, on that run's
date, using the `responses` and `webhook_faults` tables. A run with a live service is dated today.
A dry run contacts nobody, so it rejects a `History`. Calling a job again with the same `output`
resumes it, so never reuse a dry run's output folder for a live run.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, ROUTING_COLS
from canvass.operators.delivery import Sender, Webhook, deliver
from canvass.operators.pacing import Clock, RateLimiter
from canvass.operators.recommender import Recommender
from canvass.operators.skew import skew_join
from canvass.plans.run import OutreachRun
from canvass.session import run_concurrently
from canvass.settings import (
    LIMIT,
    NATIONALITIES,
    PENDING_DATE,
    WAVE_SIZE,
    RequestOptions,
    RunSettings,
    format_run_id,
)
from canvass.sources.files import resolve_output_folder
from canvass.sources.history import History
from canvass.sources.rehearsal import recorded_recommender, scripted_webhook
from canvass.sources.tables import Inputs, Location, open_tables


def open_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None,
    settings: RunSettings,
    history: History | None = None,
    take: Callable[[OutreachRun], None] = lambda run: None,
    kind: Callable[..., OutreachRun] = OutreachRun,
) -> OutreachRun:
    """Create a run that records sends in `history`, or by default in a copy under `output`.

    `take` loads the run's worklist, concurrently with copying the history. `kind` is the factory
    used to construct the run.
    """
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    history_copy_path = f"{output}/rec_history.parquet"
    run = kind(
        tables, history or History(spark, Location(history_copy_path)), output, settings
    )
    if history or run.has_begun_sending():
        take(run)
    else:
        run_concurrently(
            spark,
            partial(History.copy_of, tables, history_copy_path),
            partial(take, run),
        )
    return run


def resolve_run_date(
    run_date: date | None,
    webhook: Webhook | None,
    history: History | None,
    recommender: Recommender | None = None,
) -> date:
    """Return `run_date`, defaulting to today with a live service and `PENDING_DATE` otherwise.

    Raises `ValueError` if `history` is given without a webhook, since simulated sends must not be
    recorded in it.
    """
    if history and not webhook:
        raise ValueError(
            "a history needs a webhook: rehearsed sends would exclude people for good"
        )
    return run_date or (date.today() if webhook or recommender else PENDING_DATE)


def _get_recorded_with_details(run: OutreachRun, *detail_cols: str) -> DataFrame:
    worklist_df = (
        run.stage("worklist")
        .read()
        .selectExpr("run_id", f"{JOB_ID_COL} AS job_id", *detail_cols)
    )
    return skew_join(run.recorded(), worklist_df, ["run_id", "job_id"])


def _execute_score_based_run(
    run: OutreachRun, webhook: Webhook | None = None
) -> OutreachRun:
    run.choose_by_score()
    run.send(webhook or scripted_webhook(run.tables.read("webhook_faults")))
    return run


def outreach_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_date: date | None = None,
    recommender: Recommender | None = None,
    webhook: Webhook | None = None,
    history: History | None = None,
) -> DataFrame:
    """Process every sheet: request non-excluded candidates per job, notify them and record the sends.

    Returns one row per recorded send.
    """
    run_date = resolve_run_date(run_date, webhook, history, recommender)
    settings = RunSettings(format_run_id(run_date), run_date)
    run = open_run(spark, inputs, output, settings, history, OutreachRun.take_sheets)
    run.ask(recommender or recorded_recommender(run.tables.read("responses")))
    run.send(webhook or scripted_webhook(run.tables.read("webhook_faults")))
    recorded_df = _get_recorded_with_details(run, "sheet_id")
    return recorded_df.select(
        "sheet_id", "job_id", "pos", CANDIDATE_ID_COL, "recommend_at"
    )


def outreach_run_from_scores(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_id: str | None = None,
    run_date: date | None = None,
    limit: int = LIMIT,
    nationalities: Sequence[str] = NATIONALITIES,
    webhook: Webhook | None = None,
    history: History | None = None,
) -> DataFrame:
    """Process the pending worklist using the `scores` table instead of the recommender.

    Returns one row per recorded send, including the routing columns it was sent with.
    """
    run_date = resolve_run_date(run_date, webhook, history)
    options = RequestOptions(limit=limit, nationality=tuple(nationalities))
    settings = RunSettings(run_id or format_run_id(run_date), run_date, options)
    run = open_run(spark, inputs, output, settings, history, OutreachRun.take_worklist)
    recorded_df = _get_recorded_with_details(
        _execute_score_based_run(run, webhook), *ROUTING_COLS
    )
    return recorded_df.select(
        "job_id", "pos", CANDIDATE_ID_COL, "recommend_at", *ROUTING_COLS
    )


def outreach_next_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_date: date = PENDING_DATE,
) -> DataFrame:
    """Simulate score-based runs on two consecutive days, with webhook faults on the first only.

    The persisted history is the only state the runs share. The second run therefore skips
    candidates already recorded and picks up those missed because of a transport error.
    """
    tables, output = open_tables(spark, inputs), resolve_output_folder(spark, output)

    def run_for_date(day: date, webhook: Webhook) -> DataFrame:
        settings = RunSettings(format_run_id(day), day)
        run = open_run(spark, tables, output, settings, take=OutreachRun.take_worklist)
        return _execute_score_based_run(run, webhook).recorded()

    first_run_df = run_for_date(
        run_date, scripted_webhook(tables.read("webhook_faults"))
    )
    second_run_df = run_for_date(run_date + timedelta(days=1), scripted_webhook())
    return first_run_df.unionByName(second_run_df).select(
        "recommend_at", "job_id", "pos", CANDIDATE_ID_COL
    )


def resume_stopped_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_id: str | None = None,
    run_date: date | None = None,
    webhook: Webhook | None = None,
    history: History | None = None,
) -> DataFrame:
    """Resume an interrupted run from only its recommender responses and send log rows.

    Sends the pending notifications and records every send that received a response, including
    those made before the interruption. Returns the sends that were pending, so a second call with
    the same `output` returns an empty DataFrame.
    """
    run_date = resolve_run_date(run_date, webhook, history)
    settings = RunSettings(run_id or format_run_id(run_date), run_date)
    run = open_run(spark, inputs, output, settings, history, OutreachRun.take_worklist)
    run.take_responses(run.tables.read("responses"))
    run.take_receipts(run.tables.read("receipts"))
    pending_df = run.owed()
    run.send(webhook or scripted_webhook())
    return pending_df.select(JOB_ID_COL, "pos", CANDIDATE_ID_COL, *ROUTING_COLS)


def live_paced_outreach(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    settings: RunSettings,
    recommender: Recommender,
    sender: Sender,
    history: History | None = None,
    after_reply: bool = False,
    clock: Clock = Clock(),
) -> DataFrame:
    """Process the pending worklist against live services, with one rate limit across all lanes.

    Use `endpoints.live_recommender` and `Endpoint.notify` to call the services over HTTP. Each
    send is journalled before the next begins, and each wave is recorded before the next. A restart
    therefore loses no data and retries only the in-flight request, with the same idempotency key.
    `after_reply` measures the gap from each response; see `RateLimiter`. Returns the receipts.
    """
    rate_limiter = RateLimiter(
        settings.gap_seconds, clock=clock, after_reply=after_reply
    )
    settings = replace(settings, wave_size=settings.wave_size or WAVE_SIZE)
    run = open_run(spark, inputs, output, settings, history, OutreachRun.take_worklist)
    run.ask(recommender)
    run.send(
        partial(
            deliver,
            sender=sender,
            lanes=settings.lanes,
            pace=rate_limiter,
            journal=run.journal,
        )
    )
    return run.stage("receipts").read()
