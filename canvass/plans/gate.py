"""A run that stages and audits its notifications, and sends only those that pass a quality gate.

Expected counts per sheet are aggregated from one row per job. A Spark `Observation` collects the
actual totals while the outbox is written, with no extra scan. Nothing is sent unless they reconcile.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.delivery import Webhook
from canvass.operators.exclusions import screen
from canvass.operators.outbox import attach_routing, build_outbox, notifications
from canvass.operators.recommender import Recommender
from canvass.operators.responses import explode_lists
from canvass.operators.skew import skew_join
from canvass.operators.worklist import filter_by_jobs
from canvass.plans.outreach import resolve_run_date, open_run
from canvass.plans.run import OutreachRun
from canvass.settings import RunSettings, format_run_id
from canvass.sources.files import materialize
from canvass.sources.history import History
from canvass.sources.rehearsal import scripted_webhook
from canvass.sources.tables import Inputs, Tables

# Summed over all notifications, this hash verifies each sheet's barred and non-barred counts.
_CHECKSUM_TERM_SQL = "(xxhash64(run_id, {}) & 1048575)"


class QualityGateError(RuntimeError):
    """Raised when a run-level check fails and none of the staged notifications may be sent."""


@dataclass(frozen=True)
class QualityGate:
    """Thresholds that staged notifications must meet before they are sent.

    Attributes:
        max_barred: A sheet is held if its notifications to excluded candidates exceed this count.
        max_failed_share: A sheet is held if its share of jobs with recommender failures exceeds this.
        max_sends: The run is aborted if the total notifications of all released sheets exceed this.
    """

    max_barred: int = 0
    max_failed_share: float = 1.0
    max_sends: int | None = None


class GatedRun(OutreachRun):
    """An `OutreachRun` in which a `QualityGate` releases or holds each sheet, or the single worklist.

    It also stores `counts`, with one row per sheet, and `observed`, the totals of its `outbox`. Held
    notifications stay in the outbox unscheduled, and `barred` flags those to excluded candidates for
    review. A resumed run reuses the staged data; only `max_sends` is checked again.
    """

    def __init__(
        self,
        tables: Tables,
        history: History,
        output: str,
        settings: RunSettings,
        gate: QualityGate = QualityGate(),
    ):
        super().__init__(tables, history, output, settings)
        self.gate = gate

    def outbox(self) -> DataFrame:
        """Return the stored notifications of the released sheets."""
        observed = self.stage("observed").write_once(self._stage_and_count).first()
        if (
            self.gate.max_sends is not None
            and observed.n_released > self.gate.max_sends
        ):
            raise QualityGateError(
                f"{observed.n_released} notifications are over {self.gate.max_sends}"
            )
        return self.stage("outbox").read().filter("released")

    def _stage_and_count(self) -> DataFrame:
        candidate_lists = self.stage("lists").read()
        worklist = self.stage("worklist").read()
        excluded_pairs = materialize(self._barred_pairs(candidate_lists))
        expected = self._store_observing(
            "counts",
            self._counts(worklist, candidate_lists, excluded_pairs),
            n_staged="n_staged",
            n_barred="n_barred",
            n_released="IF(released, n_staged, 0)",
            checksum=f"n_barred * {_CHECKSUM_TERM_SQL.format('true')} "
            f"+ (n_staged - n_barred) * {_CHECKSUM_TERM_SQL.format('false')}",
        )
        observed = self._store_observing(
            "outbox",
            self._staged(worklist, candidate_lists, excluded_pairs),
            n_staged="1",
            n_barred="int(barred)",
            n_released="int(released)",
            checksum=_CHECKSUM_TERM_SQL.format("barred"),
        )
        if observed != expected:
            raise QualityGateError(
                f"the outbox holds {observed}, but the lists call for {expected}"
            )
        total_cols = (
            F.lit(total).cast("long").alias(name) for name, total in observed.items()
        )
        return self.spark.range(1, numPartitions=1).select(*total_cols)

    def _store_observing(
        self, stage_name: str, df: DataFrame, **sum_exprs: str
    ) -> dict[str, int]:
        observation = Observation()
        metrics = (
            F.expr(f"nvl(sum({expr}), 0)").alias(name)
            for name, expr in sum_exprs.items()
        )
        self.stage(stage_name).replace(df.observe(observation, *metrics))
        return observation.get

    def _barred_pairs(self, candidate_lists: DataFrame) -> DataFrame:
        """Return the excluded pairs that appear in `candidate_lists`, with their occurrence counts."""
        jobs = self._jobs()
        pair_counts = (
            explode_lists(filter_by_jobs(candidate_lists, jobs))
            .groupBy(*PAIR_KEY_COLS)
            .count()
        )
        return pair_counts.join(
            screen(pair_counts, self.tables, jobs), PAIR_KEY_COLS, "left_anti"
        )

    def _counts(
        self, worklist: DataFrame, candidate_lists: DataFrame, excluded_pairs: DataFrame
    ) -> DataFrame:
        list_sizes = candidate_lists.selectExpr(
            JOB_ID_COL, "array_size(candidate_ids) AS n_listed"
        )
        job_counts = list_sizes.join(
            excluded_pairs.groupBy(JOB_ID_COL).agg(F.sum("count").alias("barred")),
            JOB_ID_COL,
            "left",
        )
        run_counts = (
            skew_join(worklist.filter("known"), job_counts, JOB_ID_COL, "left")
            .groupBy("run_id")
            .agg(
                F.expr("count(*) AS n_jobs"),
                F.expr("count_if(n_listed IS NULL) AS n_failed"),
                F.expr("sum(n_listed) AS n_staged"),
                F.expr("sum(barred) AS n_barred"),
            )
        )
        within_barred_limit = F.col("n_barred") <= self.gate.max_barred
        within_failure_limit = (
            F.col("n_failed") <= F.col("n_jobs") * self.gate.max_failed_share
        )
        sheets = self.stage("sheets")
        runs = (
            sheets.read() if sheets.exists() else worklist.select("run_id").distinct()
        )
        counts = runs.join(run_counts, "run_id", "left").fillna(0)
        return counts.withColumn("released", within_barred_limit & within_failure_limit)

    def _staged(
        self, worklist: DataFrame, candidate_lists: DataFrame, excluded_pairs: DataFrame
    ) -> DataFrame:
        settings = self.settings
        release_flags = self.stage("counts").read().select("run_id", "released")
        routed = attach_routing(
            candidate_lists, skew_join(worklist, release_flags, "run_id")
        )
        scheduled = build_outbox(
            routed.filter("released"), settings.first_slot, settings.gap_seconds
        )
        held = notifications(routed.filter("NOT released"))
        staged = scheduled.unionByName(held, allowMissingColumns=True)
        joined = skew_join(staged, excluded_pairs, PAIR_KEY_COLS, "left")
        return joined.selectExpr(*staged.columns, "count IS NOT NULL AS barred")

    def _outcomes(self) -> DataFrame:
        release_flags = self.stage("counts").read().select("run_id", "released")
        status = F.expr("IF(status = 'ok' AND NOT released, 'held', status)")
        flagged_outcomes = skew_join(super()._outcomes(), release_flags, "run_id")
        return flagged_outcomes.withColumn("status", status).drop("released")


def gated_outreach_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_date: date | None = None,
    gate: QualityGate = QualityGate(),
    recommender: Recommender | None = None,
    webhook: Webhook | None = None,
    history: History | None = None,
) -> DataFrame:
    """Process every sheet, by default holding back any that would notify an excluded candidate.

    Without a `recommender`, responses are read from the `responses` table. Returns one row per valid
    sheet, with its release flag and its counts of known and failed jobs and of staged, barred and
    sent notifications.
    """
    run_date = resolve_run_date(run_date, webhook, history, recommender)
    settings = RunSettings(format_run_id(run_date), run_date)
    run_factory = partial(GatedRun, gate=gate)
    run = open_run(
        spark, inputs, output, settings, history, OutreachRun.take_sheets, run_factory
    )
    if recommender:
        run.ask(recommender)
    else:
        run.take_responses(run.tables.read("responses"))
    run.send(webhook or scripted_webhook())
    sent_counts = (
        run.stage("receipts").read().groupBy("run_id").agg(F.count("*").alias("n_sent"))
    )
    return (
        run.stage("counts")
        .read()
        .join(sent_counts, "run_id", "left")
        .fillna(0)
        .drop("run_id")
    )
