"""Tests that a gated run stages and validates the outbox, then sends each sheet all-or-nothing."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from canvass.operators.calls import ServiceResponse
from canvass.operators.delivery import deliver
from canvass.plans.gate import (
    QualityGate,
    GatedRun,
    QualityGateError,
    gated_outreach_run,
)
from canvass.sources.store import StoredTable
from tests.cluster import CallLog
from tests.compare import to_sorted_tuples
from tests.samples import at, graph, listing, sheet

RUN_DATE = date(2024, 7, 1)
SHEETS = {
    "clean": sheet(["J1"], ["unknown"]),
    "half failed": sheet(["J1"], ["J3"]),
    "barred": sheet(["J1"], ["J2"]),
    "lone header": sheet(),
    "invalid": "{}",
}


@pytest.fixture
def posts(tmp_path):
    return CallLog(tmp_path / "posts")


@pytest.fixture
def run(spark, make_tables, output, posts):
    """Return a callable that starts or resumes a gated run, logging every webhook request."""

    def fake_sender(request):
        posts.note(request.key)
        return ServiceResponse(200)

    input_dir = make_tables(
        **graph({"J1": ["applicant"], "J2": ["applicant"], "J3": []}),
        staff=[("staff",)],
        sheet_exports=[
            (i, name, at("2024-06-30"), SHEETS[name]) for i, name in enumerate(SHEETS)
        ],
        responses=[
            ("J1", 200, listing("a", "b"), None),
            ("J2", 200, listing("applicant", "c", "staff", "applicant"), None),
        ],
    )
    webhook = partial(deliver, sender=fake_sender)
    return partial(
        gated_outreach_run, spark, input_dir, output, RUN_DATE, webhook=webhook
    )


@pytest.fixture
def stage(spark, output):
    return lambda name: StoredTable(spark, f"{output}/runs/run-20240701/{name}")


def test_holds_failing_sheet_for_review_and_sends_the_rest(
    spark, run, posts, stage, output
):
    expected = [
        ("barred", 2, 0, 6, 3, False, 0),
        ("clean", 1, 0, 2, 0, True, 2),
        ("half failed", 2, 1, 2, 0, True, 2),
        ("lone header", 0, 0, 0, 0, True, 0),
    ]
    for _ in range(2):
        assert to_sorted_tuples(run()) == expected and len(posts.calls()) == 4
    history = to_sorted_tuples(spark.read.parquet(f"{output}/rec_history.parquet"))
    assert history == [("J1", RUN_DATE, candidate) for candidate in "aabb"]

    outbox_df = stage("outbox").read()
    held_df = outbox_df.filter("NOT released AND not_before IS NULL").select(
        "candidate_id", "barred"
    )
    assert dict(to_sorted_tuples(held_df)) == dict.fromkeys("abc", False) | {
        "applicant": True,
        "staff": True,
    }
    counts_df = outbox_df.selectExpr(
        "count(*)", "count_if(barred)", "count_if(released)"
    )
    assert (
        to_sorted_tuples(stage("observed").read().drop("checksum"))
        == to_sorted_tuples(counts_df)
        == [(10, 3, 4)]
    )
    assert stage("outcomes").read().filter("status = 'held'").count() == 2
    rejected_df = stage("rejected_sheets").read().select("sheet_id", "reason")
    assert to_sorted_tuples(rejected_df) == [("invalid", "the sheet is empty")]


def test_run_over_max_sends_is_blocked_until_limit_is_raised(run, posts, stage):
    with pytest.raises(QualityGateError, match="8 notifications are over 7"):
        run(gate=QualityGate(max_barred=3, max_failed_share=0.4, max_sends=7))
    assert posts.calls() == [] and not stage("receipts").exists()
    sent_df = (
        run(gate=QualityGate(max_sends=8))
        .filter("n_sent > 0")
        .select("sheet_id", "n_sent")
    )
    assert to_sorted_tuples(sent_df) == [("barred", 6), ("clean", 2)]


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("candidate_id != 'b'"),
        lambda df: df.withColumn(
            "run_id", F.expr("replace(run_id, 'clean', 'half failed')")
        ),
    ],
)
def test_sends_nothing_when_outbox_fails_reconciliation(
    run, posts, stage, monkeypatch, damage
):
    original_staged = GatedRun._staged
    monkeypatch.setattr(
        GatedRun, "_staged", lambda *args: damage(original_staged(*args))
    )
    with pytest.raises(QualityGateError, match="the lists call for"):
        run()
    assert posts.calls() == [] and not stage("observed").exists()


def test_outbox_metrics_are_collected_in_a_single_pass(spark, run, monkeypatch):
    original_staged = GatedRun._staged
    original_load = StoredTable.load
    row_counter = spark.sparkContext.accumulator(0)
    count_row = F.udf(
        lambda: row_counter.add(1) is None, "boolean"
    ).asNondeterministic()

    def counting_load(table, paths):
        return original_load(table, paths).filter(
            count_row() if table.path.endswith("/outbox") else "true"
        )

    monkeypatch.setattr(
        GatedRun, "_staged", lambda *args: original_staged(*args).filter(count_row())
    )
    monkeypatch.setattr(StoredTable, "load", counting_load)
    with pytest.raises(QualityGateError, match="4 notifications"):
        run(gate=QualityGate(max_sends=0))
    assert row_counter.value == 10
