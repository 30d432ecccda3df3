"""Tests for the command-line interface."""

from datetime import date

import pytest

from canvass.cli import main
from canvass.plans.gate import QualityGateError
from canvass.sources.store import StoredTable
from tests.compare import to_sorted_tuples
from tests.samples import graph, sheet, write_rows


@pytest.fixture
def folders(spark, make_tables, output):
    input_dir = make_tables(
        **graph({"J": ["applicant"]}),
        worklist_rows=[(1, "J", "", "", "")],
        scores=[
            ("J", candidate, "", 0.5)
            for candidate in ("applicant", "contacted", "fresh", "spare")
        ],
    )
    return ["--input", input_dir, "--output", output]


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "exclusion_sets                  For every listed job"
        in capsys.readouterr().out
    )


def test_job_writes_result_table(spark, folders, output):
    main(["job", "exclusion_sets", *folders])
    result_df = StoredTable(spark, f"{output}/results/exclusion_sets").read()
    assert to_sorted_tuples(result_df) == [("J", ("applicant",), 1)]


def test_dry_run_reads_history_without_modifying_it(spark, folders, output, tmp_path):
    history_dir = tmp_path / "history"
    export_path = tmp_path / "sheets" / "main" / "today.json"
    write_rows(
        history_dir / "old.parquet",
        "rec_history",
        [("J", date(2024, 1, 1), "contacted")],
    )
    export_path.parent.mkdir(parents=True)
    export_path.write_text(sheet(["J"]))
    source_args = [
        "--history",
        str(history_dir),
        "--sheet-files",
        str(tmp_path / "sheets"),
    ]
    main(
        [
            "run",
            *folders,
            *source_args,
            "--run-id",
            "r",
            "--scores",
            "--limit",
            "1",
            "--rehearse",
        ]
    )

    receipts_df = StoredTable(spark, f"{output}/rehearsal/runs/r/receipts").read()
    assert to_sorted_tuples(receipts_df.select("run_id", "candidate_id")) == [
        ("r/main", "fresh")
    ]
    assert [path.name for path in history_dir.iterdir()] == ["old.parquet"]


def test_unreachable_webhook_fails_job_and_writes_no_history(spark, folders, output):
    webhook_args = ["--webhook-url", "nowhere://hook", "--gap-seconds", "0"]
    main(["run", *folders, "--run-id", "r", "--scores", *webhook_args])
    outcome = StoredTable(spark, f"{output}/runs/r/outcomes").read().first()
    assert (outcome.status, outcome.n_recommended, outcome.n_recorded) == (
        "failed",
        3,
        0,
    )
    assert "unknown url type" in outcome.error
    assert spark.read.parquet(f"{output}/rec_history.parquet").isEmpty()


def test_gated_run_with_bucketed_history_enforces_max_sends(spark, folders, output):
    main(["job", "bucketed_exclusions", *folders])
    history_args = ["--history", f"{output}/history_buckets", "--bucketed"]
    webhook_args = ["--webhook-url", "nowhere://hook", "--max-sends", "2"]
    with pytest.raises(QualityGateError, match="3 notifications are over 2"):
        main(
            ["run", *folders, *history_args, "--run-id", "r", "--scores", *webhook_args]
        )
    assert not StoredTable(spark, f"{output}/runs/r/receipts").exists()


def test_run_requires_explicit_delivery_option(folders):
    with pytest.raises(SystemExit):
        main(["run", *folders, "--scores"])
