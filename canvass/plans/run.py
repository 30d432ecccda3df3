"""Orchestration of a single outreach run, from worklist to history.

    worklist -> requests -> responses -> lists -> outbox -> receipts -> history, outcomes
             \\-> best contactable scores -/

Each stage is persisted under the run id before the next stage reads it. As a result, recommender
requests and sends execute once, appending to the history cannot change the run's selection, and a
restarted run resumes after the last persisted stage.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, SEND_KEY_COLS
from canvass.functions.statuses import ACCEPTED_SQL, HAS_RESPONSE_SQL, NO_RESPONSE_SQL
from canvass.operators import sheets
from canvass.operators.delivery import (
    Webhook,
    outcomes,
    get_pending_sends,
    summarize_receipts,
)
from canvass.operators.exclusions import build_exclusion_sets
from canvass.operators.history import (
    HISTORY_COLUMNS,
    to_history_rows,
    build_history_from_receipts,
)
from canvass.operators.outbox import attach_routing, build_outbox, assign_waves
from canvass.operators.recommender import REQUEST_SCHEMA, Recommender, build_requests
from canvass.operators.responses import enforce_request_constraints, parse_responses
from canvass.operators.selection import (
    collect_candidate_lists,
    select_top_per_job,
    get_contactable_pairs,
)
from canvass.operators.worklist import (
    WorklistError,
    flag_known_jobs,
    get_pending_worklist,
)
from canvass.session import run_concurrently
from canvass.settings import RunSettings
from canvass.sources import files
from canvass.sources.history import History
from canvass.sources.store import StoredTable
from canvass.sources.tables import Tables

_DATE_MARKER_PREFIX = "_dated-"


class OutreachRun:
    """A run that persists its stages in `<output>/runs/<run id>` and records sends in `history`.

    Exclusions are also read from `history`, not from the `rec_history` in `tables`.
    """

    def __init__(
        self, tables: Tables, history: History, output: str, settings: RunSettings
    ):
        self.spark = tables.spark
        self.tables = tables.replacing(rec_history=history.location)
        self.history = history
        self.folder = files.get_run_folder(output, settings.run_id)
        self.journal = files.qualify_path(self.spark, f"{self.folder}/journal")
        self.settings = replace(settings, run_date=self._first_date(settings.run_date))
        self._recorded = ACCEPTED_SQL if settings.accepted_only else HAS_RESPONSE_SQL
        self._stages = {
            "requests": StoredTable(
                self.spark, f"{self.folder}/requests", REQUEST_SCHEMA, "json"
            )
        }

    def stage(self, name: str) -> StoredTable:
        """Return the table that stores the named stage."""
        return self._stages.setdefault(
            name, StoredTable(self.spark, f"{self.folder}/{name}")
        )

    def take_sheets(self, strict: bool = False) -> None:
        """Load each sheet's latest export as a separate worklist.

        A sheet whose latest export is invalid is written to `rejected_sheets` with the reason and
        skipped; with `strict`, it fails the run until it is fixed. Each valid sheet is processed
        under the id `<run id>/<sheet id>`, regardless of which jobs the other sheets list.
        """
        if self.stage("worklist").exists():
            return
        latest_df = sheets.get_latest_per_sheet(self.tables.read("sheet_exports"))
        validated_df = files.checkpoint_dataframe(sheets.validate_exports(latest_df))
        rejected_df = self.stage("rejected_sheets").replace(
            sheets.filter_rejected_exports(validated_df)
        )
        if strict and (rejected_row := rejected_df.first()):
            raise WorklistError(f"sheet {rejected_row.sheet_id}: {rejected_row.reason}")

        entries_df = sheets.build_sheet_worklists(
            sheets.filter_accepted_exports(validated_df), ["sheet_id"]
        )
        run_id = F.concat(F.lit(f"{self.settings.run_id}/"), "sheet_id")
        worklist_df = flag_known_jobs(entries_df, self.tables).withColumn(
            "run_id", run_id
        )
        accepted_df = sheets.filter_accepted_exports(validated_df).select(
            run_id.alias("run_id"), "sheet_id"
        )
        self.stage("sheets").replace(accepted_df)
        self.stage("worklist").replace(worklist_df)

    def take_worklist(self) -> None:
        """Load the worklist from the `worklist_rows` table."""
        run_id = F.lit(self.settings.run_id)
        self.stage("worklist").write_once(
            lambda: get_pending_worklist(self.tables).withColumn("run_id", run_id)
        )

    def ask(self, recommender: Recommender) -> None:
        """Fetch each known job's candidates from the recommender, with one request per job."""

        def build_job_requests() -> DataFrame:
            return build_requests(
                build_exclusion_sets(self.tables, self._jobs()), self.settings.options
            )

        requests_df = self.stage("requests").write_once(build_job_requests)
        self.take_responses(
            self.stage("responses").write_once(lambda: recommender(requests_df))
        )

    def take_responses(self, responses_df: DataFrame) -> None:
        """Build the candidate lists from existing recommender responses."""

        def build_lists() -> DataFrame:
            parsed_df = parse_responses(responses_df).select(
                JOB_ID_COL, "reason", "candidate_ids"
            )
            if self.settings.enforce_exclusions:
                return self._enforced(files.checkpoint_dataframe(parsed_df))
            if self.settings.dedupe:
                return parsed_df.withColumn(
                    "candidate_ids", F.array_distinct("candidate_ids")
                )
            return parsed_df

        self.stage("lists").write_once(build_lists)

    def choose_by_score(self) -> None:
        """Select each known job's top candidates from the `scores` table."""

        def build_lists() -> DataFrame:
            jobs_df = self._jobs()
            options = self.settings.options
            top_df = select_top_per_job(
                get_contactable_pairs(self.tables, jobs_df, options.nationality),
                options.limit,
            )
            return collect_candidate_lists(top_df, jobs_df).selectExpr(
                JOB_ID_COL, "string(NULL) AS reason", "candidate_ids"
            )

        self.stage("lists").write_once(build_lists)

    def take_receipts(self, send_log_df: DataFrame) -> None:
        """Import this run's rows from a send log as attempts already made."""
        is_current_run = F.col("run_id") == self.settings.run_id
        run_date = F.lit(self.settings.run_date)
        other_runs_df = build_history_from_receipts(
            send_log_df.filter(~is_current_run), self._recorded
        ).select(*HISTORY_COLUMNS)
        self.stage("sent_by_others").replace(
            other_runs_df.filter(F.col("recommend_at") == run_date)
        )
        current_run_df = send_log_df.filter(is_current_run).distinct()
        receipts = self.stage("receipts")
        receipts.append(
            current_run_df.join(receipts.read(), SEND_KEY_COLS, "left_anti")
            if receipts.exists()
            else current_run_df
        )

    def outbox(self) -> DataFrame:
        """Return the run's notifications, building and persisting them on first use."""

        def build() -> DataFrame:
            routed_df = attach_routing(
                self.stage("lists").read(), self.stage("worklist").read()
            )
            return build_outbox(
                routed_df, self.settings.first_slot, self.settings.gap_seconds
            )

        return self.stage("outbox").write_once(build)

    def owed(self) -> DataFrame:
        """Return the notifications that are pending at the time of the call."""
        receipts = self.stage("receipts")
        return (
            get_pending_sends(self.outbox(), receipts.read())
            if receipts.exists()
            else self.outbox()
        )

    def send(self, webhook: Webhook) -> None:
        """Send pending notifications, record the sends in the history and store job outcomes."""
        pending_df, baseline_df = run_concurrently(
            self.spark, self.owed, self._history_before
        )

        def update_history() -> None:
            expected_df = baseline_df.unionByName(
                self.recorded().select(*HISTORY_COLUMNS)
            )
            self.history.top_up(expected_df, self.settings.run_date)

        if self.settings.wave_size:
            if self.stage("receipts").exists():
                update_history()
            self._send_in_waves(pending_df, webhook)
        else:
            self.stage("receipts").append(webhook(pending_df))
        run_concurrently(
            self.spark,
            update_history,
            lambda: self.stage("outcomes").replace(self._outcomes()),
        )

    def has_begun_sending(self) -> bool:
        """Return whether the run has finalized its recipients and its history baseline."""
        return self.stage("history_before").exists()

    def recorded(self) -> DataFrame:
        """Return the sends that belong in the history, with their run id and `pos`."""
        receipts_df = self.stage("receipts").read()
        return to_history_rows(
            receipts_df.filter(self._recorded), self.settings.run_date
        )

    def _history_before(self) -> DataFrame:
        """Return the history baseline: other runs' rows for the run date, as of the first send.

        This run's rows are counted on top of the baseline, so an identical row from another run is
        not mistaken for one of them. Sends imported from a log may already have been recorded by
        the original sender, but are matched only to rows that the log's other runs do not account
        for.
        """

        def build() -> DataFrame:
            history_df = self.history.read(self.settings.run_date)
            other_sends = self.stage("sent_by_others")
            if not self.stage("receipts").exists():
                return history_df
            unmatched_df = (
                history_df.exceptAll(other_sends.read())
                if other_sends.exists()
                else history_df
            )
            current_run_df = self.recorded().select(*HISTORY_COLUMNS)
            return history_df.exceptAll(unmatched_df.intersectAll(current_run_df))

        return self.stage("history_before").write_once(build)

    def _send_in_waves(self, pending_df: DataFrame, webhook: Webhook) -> None:
        """Send in waves, persisting and recording each wave's receipts before starting the next.

        Receipts from earlier waves are not re-read.
        """
        settings = self.settings
        receipts = self.stage("receipts")
        append_receipts = receipts.appender()
        waves_df = assign_waves(pending_df, settings.wave_size, settings.lanes)
        queue_df = files.materialize(waves_df.sortWithinPartitions("wave", "seq"))
        # A lane processes jobs sequentially, so only its last aborted job can have sends remaining.
        aborted_job_by_lane: dict[int, int] = {}
        for wave_no in range(queue_df.selectExpr("nvl(max(wave) + 1, 0)").first()[0]):
            is_active = ~F.col("first_seq").isin(list(aborted_job_by_lane.values()))
            wave_df = queue_df.filter((F.col("wave") == wave_no) & is_active)
            wave_receipts_df = append_receipts(webhook(wave_df))
            self.history.append(
                to_history_rows(
                    wave_receipts_df.filter(self._recorded), settings.run_date
                )
            )
            no_response_df = wave_df.join(
                wave_receipts_df.filter(NO_RESPONSE_SQL), SEND_KEY_COLS, "left_semi"
            )
            aborted_job_by_lane.update(
                sorted(no_response_df.select("lane", "first_seq").collect())
            )
        if not receipts.exists():
            receipts.append(webhook(queue_df))
        files.delete_materialized(queue_df)

    def _outcomes(self) -> DataFrame:
        worklist_df = self.stage("worklist").read()
        lists_df = self.stage("lists").read()
        send_summary_df = summarize_receipts(
            self.stage("receipts").read(), self._recorded
        )
        return outcomes(worklist_df, lists_df, send_summary_df)

    def _jobs(self) -> DataFrame:
        return (
            self.stage("worklist").read().filter("known").select(JOB_ID_COL).distinct()
        )

    def _enforced(self, lists_df: DataFrame) -> DataFrame:
        allowed_df = enforce_request_constraints(
            lists_df, self.tables, self._jobs(), self.settings.options.limit
        )
        renumbered_df = allowed_df.selectExpr(
            JOB_ID_COL, "new_pos AS pos", CANDIDATE_ID_COL
        )
        return collect_candidate_lists(
            renumbered_df, lists_df.select(JOB_ID_COL, "reason")
        ).selectExpr(
            JOB_ID_COL,
            "reason",
            "IF(reason IS NULL, candidate_ids, NULL) AS candidate_ids",
        )

    def _first_date(self, run_date: date) -> date:
        """Return the run's original date, stored in a marker file so later restarts reuse it."""
        for name in files.list_names(self.spark, self.folder):
            if name.startswith(_DATE_MARKER_PREFIX):
                return date.fromisoformat(name.removeprefix(_DATE_MARKER_PREFIX))
        files.touch(self.spark, f"{self.folder}/{_DATE_MARKER_PREFIX}{run_date}")
        return run_date
