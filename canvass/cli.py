"""The command line: list the jobs, run one of them, or carry out an outreach run."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from canvass.catalog import find_jobs
from canvass.operators.pacing import RateLimiter
from canvass.plans.gate import QualityGate, GatedRun
from canvass.plans.outreach import open_run
from canvass.plans.run import OutreachRun
from canvass.session import build_session
from canvass.settings import (
    GAP_SECONDS,
    LIMIT,
    NATIONALITIES,
    WAVE_SIZE,
    RequestOptions,
    RunSettings,
    format_run_id,
)
from canvass.sources.buckets import BucketedHistory
from canvass.sources.endpoints import Endpoint, live_recommender, live_webhook
from canvass.sources.exports import read_export_files
from canvass.sources.history import History
from canvass.sources.rehearsal import recorded_recommender, scripted_webhook
from canvass.sources.store import StoredTable
from canvass.sources.tables import Location, Tables


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("canvass", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input", required=True, help="folder with one <table>.parquet per table"
    )
    io_parser.add_argument(
        "--output", required=True, help="folder for everything that is written"
    )

    job_parser = subparsers.add_parser(
        "job", parents=[io_parser], help="run a job and store its result"
    )
    job_parser.add_argument("name", choices=find_jobs(), metavar="name")

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="carry out or resume an outreach run"
    )
    run_parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    run_parser.add_argument(
        "--run-id", help="default: run-<date>; give the same id again to resume"
    )
    run_parser.add_argument(
        "--history", help="Parquet folder to record into, not a copy in --output"
    )
    run_parser.add_argument(
        "--bucketed", action="store_true", help="--history is stored in buckets"
    )
    worklist_group = run_parser.add_mutually_exclusive_group()
    worklist_group.add_argument(
        "--sheets", action="store_true", help="use the table sheet_exports"
    )
    worklist_group.add_argument(
        "--sheet-files", help="use the exports saved as <folder>/<sheet>/*.json"
    )
    candidate_group = run_parser.add_mutually_exclusive_group(required=True)
    candidate_group.add_argument("--recommender-url")
    candidate_group.add_argument(
        "--recorded-responses", action="store_true", help="use responses"
    )
    candidate_group.add_argument(
        "--scores", action="store_true", help="choose by the table scores"
    )
    webhook_group = run_parser.add_mutually_exclusive_group(required=True)
    webhook_group.add_argument("--webhook-url")
    webhook_group.add_argument(
        "--rehearse", action="store_true", help="send nothing; use webhook_faults"
    )
    run_parser.add_argument(
        "--limit", type=int, default=LIMIT, help="candidates per job"
    )
    run_parser.add_argument("--nationalities", nargs="+", default=NATIONALITIES)
    run_parser.add_argument("--gap-seconds", type=float, default=GAP_SECONDS)
    run_parser.add_argument(
        "--after-reply", action="store_true", help="count the gap from each answer"
    )
    run_parser.add_argument(
        "--lanes", type=int, default=1, help="tasks that share the live sending"
    )
    run_parser.add_argument(
        "--wave-size", type=int, default=WAVE_SIZE, help="live sends between saves"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop if any sheet is invalid"
    )
    run_parser.add_argument(
        "--dedupe", action="store_true", help="send once to somebody listed twice"
    )
    run_parser.add_argument(
        "--enforce-exclusions", action="store_true", help="recheck the responses"
    )
    run_parser.add_argument(
        "--accepted-only", action="store_true", help="record only 2xx answers"
    )
    run_parser.add_argument(
        "--gate", action="store_true", help="hold sheets that list an excluded person"
    )
    run_parser.add_argument(
        "--max-sends", type=int, help="like --gate, but send nothing if more are due"
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = find_jobs()[args.name]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.input, output=args.output)
        if accepts_output
        else job(spark, args.input)
    )
    table = StoredTable(spark, f"{args.output}/results/{args.name}")
    print(f"{table.replace(result_df).count()} rows in {table.last_full()}")


def _open_run_from_args(spark: SparkSession, args: argparse.Namespace) -> OutreachRun:
    settings = RunSettings(
        run_id=args.run_id or format_run_id(args.run_date),
        run_date=args.run_date,
        options=RequestOptions(limit=args.limit, nationality=tuple(args.nationalities)),
        start=None if args.rehearse else datetime.now(UTC),
        gap_seconds=args.gap_seconds,
        dedupe=args.dedupe,
        enforce_exclusions=args.enforce_exclusions,
        accepted_only=args.accepted_only,
        wave_size=None if args.rehearse else args.wave_size,
        lanes=args.lanes,
    )
    tables = Tables.in_folder(spark, args.input)
    if args.sheet_files:
        tables = tables.replacing(
            sheet_exports=read_export_files(spark, args.sheet_files)
        )
    history_location = (BucketedHistory if args.bucketed else Location)(args.history)
    if args.history:
        tables = tables.replacing(rec_history=history_location)
    is_gated = args.gate or args.max_sends is not None
    run_factory = (
        partial(GatedRun, gate=QualityGate(max_sends=args.max_sends))
        if is_gated
        else OutreachRun
    )
    if args.rehearse:
        # Isolate dry-run output so that a live run never mistakes simulated sends for its own.
        return open_run(
            spark, tables, f"{args.output}/rehearsal", settings, kind=run_factory
        )
    history = History(spark, history_location) if args.history else None
    return open_run(spark, tables, args.output, settings, history, kind=run_factory)


def _run_outreach(spark: SparkSession, args: argparse.Namespace) -> None:
    run = _open_run_from_args(spark, args)
    if args.sheets or args.sheet_files:
        run.take_sheets(args.strict)
        print(f"{run.stage('rejected_sheets').read().count()} sheets rejected")
    else:
        run.take_worklist()

    if args.scores:
        run.choose_by_score()
    elif args.recorded_responses:
        run.ask(recorded_recommender(run.tables.read("responses")))
    else:
        run.ask(live_recommender(Endpoint(args.recommender_url)))

    if args.rehearse:
        run.send(scripted_webhook(run.tables.read("webhook_faults")))
    else:
        rate_limiter = RateLimiter(args.gap_seconds, after_reply=args.after_reply)
        run.send(
            live_webhook(
                Endpoint(args.webhook_url), rate_limiter, args.lanes, run.journal
            )
        )
        if isinstance(run.history.location, BucketedHistory):
            run.history.location.tidy(spark)

    by_status = run.stage("outcomes").read().groupBy("status")
    by_status.agg(
        F.expr("count(*) AS jobs"), F.expr("sum(n_recorded) AS recorded")
    ).show()
    print(f"The run's tables are in {run.folder}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    (_run_job if args.command == "job" else _run_outreach)(spark, args)
