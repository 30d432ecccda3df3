"""End-to-end tests on a small dataset, covering service failures, crashes and restarts."""

import json
import os
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from canvass.operators.calls import ServiceResponse
from canvass.operators.delivery import deliver
from canvass.operators.journal import Journal
from canvass.operators.recommender import ask_each
from canvass.operators.worklist import WorklistError
from canvass.plans.gate import gated_outreach_run
from canvass.plans.history import history_variant_ids
from canvass.plans.outreach import (
    open_run,
    outreach_run,
    outreach_run_from_scores,
    resume_stopped_run,
)
from canvass.settings import RunSettings
from canvass.sources.history import History
from canvass.sources.rehearsal import recorded_recommender, scripted_webhook
from canvass.sources.store import StoredTable
from canvass.sources.tables import Location
from tests.cluster import CallLog
from tests.compare import to_sorted_tuples
from tests.samples import at, listing, sheet

RUN_DATE = date(2024, 7, 1)
SETTINGS = RunSettings("run-20240701", RUN_DATE)

# All email addresses and names in this module are synthetic test data.
SHEET = sheet(
    ["Old", "J1", "", "old@example.com", "old-cc@example.com"],
    ["Bo", "J2"],
    ["Ana", "J1", "", "ana@example.com"],
    ["Gus", "J404", "", "gus@example.com", ""],
    ["Cy", "J3", "", "cy@example.com", "x@example.com,y@example.com", "surplus"],
    ["Di", "J4", "", "di@example.com", ""],
    ["Ed", "J5", "", "ed@example.com", ""],
    header=["name", "global_id", "notes", "sent_by", "additional_cc"],
)
APPLICATIONS = [
    (1, 1),
    (1, 1),
    (1, 2),
    (1, 4),
    (1, 99),
    (3, 1),
    (30, 3),
    (6, 2),
    (77, 1),
]
EXAMPLE_TABLES = {
    "sheet_exports": [
        (1, "main", at("2024-06-30"), SHEET),
        (2, "broken", at("2024-06-29"), SHEET),
        (
            3,
            "broken",
            at("2024-06-30"),
            sheet(["J1"], header=["Global_ID", "sent_by", "name"]),
        ),
    ],
    "worklist_rows": [
        (row_no, job_id, "ana@example.com", "Ana", None)
        for row_no, job_id in enumerate(["J1", "J2", "J404", "J3", "J4", "J5"])
    ],
    "jobs": [(i, f"J{str(i)[0]}", "") for i in (1, 2, 3, 30, 4, 5, 6)],
    "users": [(1, "U1"), (2, "U2"), (3, "U3"), (4, None)],
    "job_applications": [(*ids, None, at("2024-01-01")) for ids in APPLICATIONS],
    "rec_history": [
        ("J1", date(2020, 1, 1), "U3"),
        ("J1", date(2024, 1, 31), "U2"),
        ("J6", date(2024, 1, 31), "U5"),
    ],
    "staff": [("U9",), ("U9",), (None,)],
    "scores": [("J1", f"U{i}", "", 1 / i) for i in range(1, 10)],
    "responses": [
        ("J1", 200, listing("U5", "", None, "U6", "U5"), None),
        ("J2", 200, listing("U9"), None),
        ("J3", 200, listing("U5", "U7", "U8"), None),
        ("J4", 500, "{}", None),
        ("J5", 200, "{}", None),
    ],
    "webhook_faults": [("J1", "U6", 500, None), ("J3", "U7", None, "connection error")],
}
EXPECTED_HISTORY_PAIRS = [
    ("J1", "U5"),
    ("J1", "U5"),
    ("J1", "U6"),
    ("J2", "U9"),
    ("J3", "U5"),
]


@pytest.fixture
def example(make_tables):
    return make_tables(**EXAMPLE_TABLES)


def stage(spark, output, name, *columns):
    table = StoredTable(spark, f"{output}/runs/run-20240701/{name}")
    return to_sorted_tuples(table.read().select(*columns))


def get_appended_pairs(spark, output, before=EXAMPLE_TABLES["rec_history"]):
    """Return new (job, candidate) history pairs, asserting that existing rows are preserved."""
    row_counts = Counter(
        to_sorted_tuples(spark.read.parquet(f"{output}/rec_history.parquet"))
    )
    assert Counter(before) <= row_counts
    new_rows = list((row_counts - Counter(before)).elements())
    assert all(day == RUN_DATE for _, day, _ in new_rows)
    return sorted((job_id, candidate_id) for job_id, _, candidate_id in new_rows)


def run_worklist(spark, input_dir, output, settings, webhook=None):
    run = open_run(spark, input_dir, output, settings)
    run.take_worklist()
    run.ask(recorded_recommender(run.tables.read("responses")))
    run.send(webhook or scripted_webhook(run.tables.read("webhook_faults")))


def make_logging_webhook(call_log):
    def sender(notification):
        call_log.note(
            notification.job_global_id,
            notification.pos,
            notification.key,
            notification.body,
        )
        if notification.candidate_id == "U7":
            raise ConnectionError("connection error")
        return ServiceResponse(
            500 if notification.candidate_id == "U6" else 200, "thanks"
        )

    return partial(deliver, sender=sender, lanes=2)


def test_outreach_run_is_idempotent(spark, example, output, tmp_path):
    request_log = CallLog(tmp_path / "asked")
    webhook_log = CallLog(tmp_path / "sent")
    responses = {
        job_id: ServiceResponse(status, body)
        for job_id, status, body, _ in EXAMPLE_TABLES["responses"]
    }

    def client(request):
        request_log.note(request)
        return responses[json.loads(request)["global_id"]]

    for _ in range(2):
        services = partial(ask_each, client=client, callers=2), make_logging_webhook(
            webhook_log
        )
        result_df = outreach_run(spark, example, output, RUN_DATE, *services)
        assert (
            to_sorted_tuples(result_df.select("job_id", "candidate_id"))
            == EXPECTED_HISTORY_PAIRS
        )
        assert get_appended_pairs(spark, output) == EXPECTED_HISTORY_PAIRS

    options = {"limit": 100, "similar": False, "version": "v1.2", "minimum_topk": 100}
    exclusions = {"J1": ["U1", "U2", "U3", "U9"], "J3": ["U1", "U3", "U9"]}
    assert [json.loads(request) for (request,) in request_log.calls()] == [
        {
            "global_id": job_id,
            "exclude_global_ids": exclusions.get(job_id, ["U9"]),
            **options,
        }
        | {"nationality": ["Malaysian", ""]}
        for job_id in ("J1", "J2", "J3", "J4", "J5")
    ]

    calls = webhook_log.calls()
    expected_attempts = [
        ("J1", 1),
        ("J1", 2),
        ("J1", 3),
        ("J2", 1),
        ("J3", 1),
        ("J3", 2),
    ]
    assert [call[:2] for call in calls] == expected_attempts
    assert json.loads(calls[0][2]) == ["run-20240701/main", "J1", 1]
    assert json.loads(calls[0][3]) == {
        "candidate_ids": "U5",
        "job_global_id": "J1",
        "sent_by": "ana@example.com",
        "name": "Ana",
        "cc": "",
    }
    assert stage(spark, output, "outbox", "seq", "job_global_id", "not_before") == [
        (seq, job_id, at("2024-07-01 09:00") + timedelta(seconds=10 * seq))
        for seq, job_id in enumerate(["J1", "J1", "J1", "J2", "J3", "J3", "J3"])
    ]
    assert stage(spark, output, "rejected_sheets", "sheet_id", "reason") == [
        ("broken", "the header lacks global_id, additional_cc")
    ]
    columns = ("job_global_id", "status", "n_recommended", "n_recorded", "error")
    assert stage(spark, output, "outcomes", *columns) == [
        ("J1", "ok", 3, 3, None),
        ("J2", "ok", 1, 1, None),
        ("J3", "failed", 3, 1, "no reply from the webhook: connection error"),
        ("J4", "failed", None, 0, "the recommender answered 500"),
        ("J404", "unknown_job", None, 0, None),
        ("J5", "ok", 0, 0, None),
    ]


def test_next_day_rerun_recovers_from_crash_between_send_and_history_write(
    spark, example, output, tmp_path, monkeypatch
):
    webhook_log = CallLog(tmp_path / "sent")

    def fail_history_write(*_):
        raise OSError("the history is unreachable")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(History, "top_up", fail_history_write)
        run_worklist(
            spark, example, output, SETTINGS, make_logging_webhook(webhook_log)
        )
    assert get_appended_pairs(spark, output) == []

    next_day_settings = replace(SETTINGS, run_date=RUN_DATE + timedelta(1))
    run_worklist(
        spark, example, output, next_day_settings, make_logging_webhook(webhook_log)
    )
    assert get_appended_pairs(spark, output) == EXPECTED_HISTORY_PAIRS
    assert len(webhook_log.calls()) == 6


def test_crash_in_later_batch_preserves_earlier_batches(
    spark, example, output, tmp_path
):
    webhook_log = CallLog(tmp_path / "sent")
    batches = []
    settings = replace(SETTINGS, wave_size=2)

    def failing_webhook(outbox_df):
        batches.append(outbox_df)
        if len(batches) == 3:
            raise OSError("the cluster is gone")
        return make_logging_webhook(webhook_log)(outbox_df)

    with pytest.raises(OSError, match="gone"):
        run_worklist(spark, example, output, settings, failing_webhook)
    assert get_appended_pairs(spark, output) == EXPECTED_HISTORY_PAIRS[:4]

    run_worklist(spark, example, output, settings, make_logging_webhook(webhook_log))
    assert get_appended_pairs(spark, output) == EXPECTED_HISTORY_PAIRS
    assert len(webhook_log.calls()) == 6


def test_identical_same_day_row_from_another_run_does_not_block_append(
    spark, make_tables, output
):
    before = [("J2", RUN_DATE, "U9")]
    run_worklist(
        spark, make_tables(**EXAMPLE_TABLES | {"rec_history": before}), output, SETTINGS
    )
    assert get_appended_pairs(spark, output, before) == EXPECTED_HISTORY_PAIRS


@pytest.mark.parametrize(
    ("switches", "expected"),
    [
        (
            {"dedupe": True, "accepted_only": True},
            [("J1", "U5"), ("J2", "U9"), ("J3", "U5")],
        ),
        ({"enforce_exclusions": True}, [("J1", "U5"), ("J1", "U6"), ("J3", "U5")]),
    ],
)
def test_stricter_settings(spark, example, output, switches, expected):
    run_worklist(spark, example, output, replace(SETTINGS, **switches))
    assert get_appended_pairs(spark, output) == expected
    statuses = dict(stage(spark, output, "outcomes", "job_global_id", "status"))
    assert (statuses["J2"], statuses["J4"]) == ("ok", "failed")


def test_strict_run_fails_until_invalid_sheet_is_fixed(
    spark, example, make_tables, output
):
    with pytest.raises(WorklistError, match="sheet broken: the header lacks global_id"):
        open_run(spark, example, output, SETTINGS).take_sheets(strict=True)

    fixed_dir = make_tables(
        **EXAMPLE_TABLES | {"sheet_exports": EXAMPLE_TABLES["sheet_exports"][:2]}
    )
    open_run(spark, fixed_dir, output, SETTINGS).take_sheets(strict=True)
    assert stage(spark, output, "rejected_sheets", "sheet_id") == []
    assert set(stage(spark, output, "worklist", "sheet_id")) == {("main",), ("broken",)}


def test_restarted_score_run_reuses_outbox(spark, example, output):
    for _ in range(2):
        result_df = outreach_run_from_scores(spark, example, output, limit=2)
        assert to_sorted_tuples(result_df.select("pos", "candidate_id")) == [
            (1, "U4"),
            (2, "U5"),
        ]
        assert get_appended_pairs(spark, output) == [("J1", "U4"), ("J1", "U5")]


def test_resume_sends_pending_and_records_all_sends_with_a_response(
    spark, make_tables, output
):
    attempts = [("J1", 1, "U5", 200)] * 2 + [
        ("J3", 1, "U5", 502),
        ("J3", 2, "U7", None),
    ]
    receipts = [
        ("run-20240701", *attempt, None, None, at("2024-07-01 09:00"))
        for attempt in attempts
    ]
    receipts.append(("other", "J2", 1, "U9", 200, None, None, at("2024-06-01")))
    input_dir = make_tables(**EXAMPLE_TABLES, receipts=receipts)

    for expected_pending in ([("J1", 2), ("J1", 3), ("J2", 1)], []):
        result_df = resume_stopped_run(spark, input_dir, output)
        assert (
            to_sorted_tuples(result_df.select("job_global_id", "pos"))
            == expected_pending
        )
        assert get_appended_pairs(spark, output) == EXPECTED_HISTORY_PAIRS
        assert len(stage(spark, output, "receipts", "pos")) == 6


def test_resume_does_not_duplicate_history_rows_of_stopped_run(
    spark, make_tables, output
):
    receipts = [
        ("run-20240701", "J2", 1, "U9", 200, None, None, at("2024-07-01 09:00"))
    ]
    history = [*EXAMPLE_TABLES["rec_history"], ("J2", RUN_DATE, "U9")]
    input_dir = make_tables(
        **EXAMPLE_TABLES | {"rec_history": history, "receipts": receipts}
    )
    resume_stopped_run(spark, input_dir, output)
    assert get_appended_pairs(spark, output) == [
        *EXPECTED_HISTORY_PAIRS,
        ("J3", "U7"),
        ("J3", "U8"),
    ]


def test_resume_appends_despite_identical_row_from_another_logged_run(
    spark, make_tables, output
):
    attempt = ("J2", 1, "U9", 200, None, None, at("2024-07-01 09:00"))
    history = [*EXAMPLE_TABLES["rec_history"], ("J2", RUN_DATE, "U9")]
    receipts = [("run-20240701", *attempt), ("other", *attempt)]
    input_dir = make_tables(
        **EXAMPLE_TABLES | {"rec_history": history, "receipts": receipts}
    )
    resume_stopped_run(spark, input_dir, output)
    assert get_appended_pairs(spark, output).count(("J2", "U9")) == 2


def test_new_run_excludes_candidates_added_to_input_history(
    spark, example, make_tables, output
):
    outreach_run_from_scores(spark, example, output, limit=1)
    updated_dir = make_tables(
        **EXAMPLE_TABLES
        | {"rec_history": [*EXAMPLE_TABLES["rec_history"], ("J1", RUN_DATE, "U5")]}
    )
    second_run_df = outreach_run_from_scores(
        spark, updated_dir, output, run_date=RUN_DATE + timedelta(1), limit=1
    )
    assert to_sorted_tuples(second_run_df.select("candidate_id")) == [("U6",)]
    assert spark.read.parquet(f"{output}/rec_history.parquet").count() == 6


def test_appends_current_date_to_external_history_with_string_dates(
    spark, example, output
):
    history_variant_ids(spark, example, output)
    path = StoredTable(spark, f"{output}/warehouse_history").last_full()
    history = History(spark, Location(path, columns={"recommend_at": "recommend_on"}))
    start_date = date.today()
    services = {"webhook": scripted_webhook(), "history": history}
    outreach_run_from_scores(spark, example, output, limit=1, **services)
    (new_row,) = set(to_sorted_tuples(history.read())) - set(
        EXAMPLE_TABLES["rec_history"]
    )
    assert new_row in [("J1", day, "U4") for day in (start_date, date.today())]
    assert dict(spark.read.parquet(path).dtypes)["recommend_on"] == "string"


@pytest.mark.parametrize(
    "job",
    [outreach_run, outreach_run_from_scores, resume_stopped_run, gated_outreach_run],
)
def test_dry_run_rejects_external_history(spark, example, output, job):
    history = History(spark, Location(f"{example}/rec_history.parquet"))
    with pytest.raises(ValueError, match="needs a webhook"):
        job(spark, example, output, history=history)
    assert not os.path.exists(output)


def test_journal_path_is_fully_qualified_for_workers(spark, example, output):
    output_dir = f"{output} 100%"
    run = open_run(spark, example, os.path.relpath(output_dir), SETTINGS)
    assert run.journal == f"file:{output_dir}/runs/run-20240701/journal"
    Journal(run.journal)
    assert os.path.isdir(f"{output_dir}/runs/run-20240701/journal")


def test_prevents_path_traversal_in_run_id(spark, example, output):
    with pytest.raises(ValueError, match="run id"):
        open_run(spark, example, output, RunSettings("../elsewhere"))
    run = open_run(spark, example, output, RunSettings("a/../.."))
    run.take_worklist()
    assert run.stage("worklist").folders()[0].startswith(f"{output}/runs/a%2F..%2F../")
