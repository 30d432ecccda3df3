"""Tests for streaming queries under restarts, mid-batch failures and late-arriving data."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from canvass.sources.schemas import SCHEMAS
from canvass.sources.store import KeyedTable, StoredTable
from canvass.sources.tables import Tables
from canvass.streaming import inputs, outcomes
from canvass.streaming.queries import read_parquet_stream, await_queries
from tests.compare import to_sorted_tuples
from tests.samples import at, graph, listing, sheet, write_rows

# Tables written by a second-stage query, which may read all first-stage output in one micro-batch.
TWO_STAGE_JOBS = ("applicants", "shortlists", "outcomes")


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with few state partitions, since each writes a file per micro-batch."""
    streaming_session = spark.newSession()
    streaming_session.conf.set("spark.sql.shuffle.partitions", "2")
    return streaming_session


@pytest.fixture
def land(tmp_path, session):
    """Return a helper that adds a file to a table's landing directory and streams the directory."""
    file_counter = count()

    def land_rows(table, *rows):
        write_rows(
            tmp_path / table / f"{next(file_counter)}.parquet", table, list(rows)
        )
        return read_parquet_stream(
            session, SCHEMAS[table], str(tmp_path / table), files_per_batch=1
        )

    return land_rows


def test_batch_with_thousands_of_keys_does_not_read_target_tables(
    session, make_tables, output, monkeypatch
):
    ids_df = session.range(200_000, numPartitions=2)
    global_ids_df = ids_df.selectExpr("id", "string(id) AS global_id")
    tables = Tables.in_folder(session, make_tables()).replacing(
        jobs=global_ids_df, users=global_ids_df
    )
    tables_with_worklist = tables.replacing(
        worklist_rows=global_ids_df.filter("id < 2000")
    )

    def process_batch(df, day, score):
        timestamp_expr = f"TIMESTAMP '{day} 00:00:00Z'"
        exprs_by_table = {
            "job_applications": ["id % 2000", "id", timestamp_expr, timestamp_expr],
            "scores": ["string(id % 2000)", "string(id)", "''", f"{score}D"],
            "sheet_exports": ["id", "string(id)", timestamp_expr, f"'{sheet([day])}'"],
        }
        streams = {}
        for table, exprs in exprs_by_table.items():
            streams[table] = read_parquet_stream(
                session, SCHEMAS[table], f"{output}/{table}*"
            )
            df.selectExpr(*exprs).toDF(*streams[table].columns).write.save(
                f"{output}/{table}{day}"
            )
        await_queries(
            *inputs.start_worklist_updates(streams["sheet_exports"], output),
            *inputs.start_applicant_upserts(
                streams["job_applications"], tables, output
            ),
            *inputs.start_shortlist_updates(
                streams["scores"], tables_with_worklist, output
            ),
        )

    process_batch(ids_df, "2024-05-01", 0.5)
    original_load = StoredTable.load
    loaded_paths = set()
    with monkeypatch.context() as patch:
        patch.setattr(
            StoredTable,
            "load",
            lambda *args: loaded_paths.add(args[0].path) or original_load(*args),
        )
        process_batch(ids_df.filter("id < 5000"), "2024-04-01", 0.9)
    assert loaded_paths == {f"{output}/listed_jobs", f"{output}/barred"}

    applicants_df = StoredTable(session, f"{output}/applicants").read()
    assert applicants_df.count() == 205_000
    first_applied_counts_df = (
        inputs.open_applicants_table(session, output)
        .read()
        .groupBy("first_applied_at")
        .count()
    )
    assert to_sorted_tuples(first_applied_counts_df) == [
        (at("2024-04-01"), 5_000),
        (at("2024-05-01"), 195_000),
    ]
    grouped_by_score = (
        inputs.open_shortlists_table(session, output).read().groupBy("score")
    )
    assert to_sorted_tuples(grouped_by_score.agg(F.count("*"), F.max("pos"))) == [
        (0.5, 195_000, 100),
        (0.9, 5_000, 3),
    ]
    worklist_counts_df = (
        inputs.open_worklists_table(session, output)
        .read()
        .groupBy("job_global_id")
        .count()
    )
    assert to_sorted_tuples(worklist_counts_df) == [("2024-05-01", 200_000)]


def test_shortlist_retains_exclusions_and_max_scores_across_restarts(
    session, make_tables, land, output
):
    input_dir = make_tables(
        **graph({"J": ["applicant"]}), worklist_rows=[(1, "J", "", "", "")]
    )

    def process_scores(**scores):
        stream = land(
            "scores",
            *(("J", candidate_id, "", score) for candidate_id, score in scores.items()),
        )
        await_queries(
            *inputs.start_shortlist_updates(
                stream, Tables.in_folder(session, input_dir), output, limit=2
            )
        )
        return [
            row[2:]
            for row in to_sorted_tuples(
                inputs.open_shortlists_table(session, output).read()
            )
        ]

    assert process_scores(a=0.5, b=0.4, c=0.3) == [("a", 0.5), ("b", 0.4)]
    assert process_scores(applicant=1.0, a=0.1, c=0.6) == [("c", 0.6), ("a", 0.5)]


def make_receipt(pos, sent_at, status=200, job="J"):
    return "run", job, pos, "U", status, None, None, at(sent_at)


def test_inactive_job_is_marked_stalled_until_late_receipts_complete_it(
    session, land, output
):
    planned_df = session.sql(
        "SELECT 'run' AS run_id, 'J' AS job_global_id, 4 AS n_listed"
    )

    def process_receipts(*receipts):
        await_queries(
            *outcomes.start_outcome_updates(
                land("receipts", *receipts), planned_df, output
            )
        )
        return {
            row[1]: row[2:6]
            for row in to_sorted_tuples(
                outcomes.open_outcomes_table(session, output).read()
            )
        }

    first = make_receipt(1, "2024-03-08 00:00")
    third = make_receipt(3, "2024-03-08 00:01:30")
    at_timeout_boundary = make_receipt(1, "2024-03-08 00:02:30", job="K")
    assert process_receipts(first, third, at_timeout_boundary) == {
        "J": ("sending", 2, 2, 1),
        "K": ("ok", 1, 0, 0),
    }
    expected_after_timeout = {"J": ("stalled", 2, 2, 1), "K": ("failed", 2, 0, 1)}
    assert (
        process_receipts(make_receipt(2, "2024-04-01", None, job="K"))
        == expected_after_timeout
    )
    assert process_receipts(first, third) == expected_after_timeout
    assert process_receipts(make_receipt(2, "2024-03-08 00:01"))["J"] == (
        "stalled",
        3,
        1,
        0,
    )
    assert process_receipts(make_receipt(4, "2024-03-08 00:02"))["J"] == ("ok", 4, 0, 0)


def test_outcome_tracking_uses_only_native_state_operators(session, land, output):
    planned_df = session.sql(
        "SELECT 'run' AS run_id, 'J' AS job_global_id, 1 AS n_listed"
    )
    queries = outcomes.start_outcome_updates(
        land("receipts", make_receipt(1, "2024-03-08")), planned_df, output
    )
    state_operators = [
        op for progress in queries[1].recentProgress for op in progress.stateOperators
    ]
    assert {op.operatorName for op in state_operators} == {"stateStoreSave"}


@pytest.mark.parametrize("table", ["outcomes", "recent_jobs"])
def test_stalled_job_is_reported_after_crash_recovery(
    session, land, output, monkeypatch, table
):
    planned_df = session.sql(
        "SELECT 'run' AS run_id, 'J' AS job_global_id, 2 AS n_listed"
    )
    original_write = StoredTable._write

    def write_and_crash(self, *args):
        written_dir = original_write(self, *args)
        if self.path.endswith(table):
            raise OSError("lost the cluster")
        return written_dir

    await_queries(
        *outcomes.start_outcome_updates(
            land("receipts", make_receipt(1, "2024-03-08")), planned_df, output
        )
    )
    stream = land("receipts", make_receipt(1, "2024-03-08 00:01:01", job="K"))
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_and_crash)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            await_queries(*outcomes.start_outcome_updates(stream, planned_df, output))
    await_queries(*outcomes.start_outcome_updates(stream, planned_df, output))
    outcomes_df = outcomes.open_outcomes_table(session, output).read()
    assert to_sorted_tuples(outcomes_df.select("job_global_id", "status")) == [
        ("J", "stalled"),
        ("K", "ok"),
    ]


def test_outcomes_handle_duplicates_tied_timestamps_and_missing_ids(
    session, land, output
):
    planned_df = session.sql(
        "SELECT 'run' AS run_id, '' AS job_global_id, 3 AS n_listed"
    )
    tied_receipts = [
        make_receipt(pos, "2024-03-08", job=job)
        for job in ("", None)
        for pos in (1, 1, 2)
    ]
    land(
        "receipts",
        *tied_receipts,
        make_receipt(1, "1969-12-31 23:59:30"),
        make_receipt(3, "1970-01-01 00:00:31"),
    )
    stream = land(
        "receipts",
        make_receipt(2, "1969-12-31 23:59:31"),
        make_receipt(1, "2024-03-08", job=""),
    )
    await_queries(*outcomes.start_outcome_updates(stream, planned_df, output))
    assert [
        row[1:]
        for row in to_sorted_tuples(
            outcomes.open_outcomes_table(session, output).read()
        )
    ] == [
        (None, "ok", 2, 0, 0, at("2024-03-08")),
        ("", "sending", 2, 1, 0, at("2024-03-08")),
        ("J", "ok", 3, 0, 0, at("1970-01-01 00:00:31")),
    ]


def test_stale_and_invalid_exports_are_ignored_and_header_only_export_clears_worklist(
    session, land, output
):
    initial_exports = [
        (export_id, sheet_id, at("2024-02-01"), sheet(["J1"]))
        for export_id, sheet_id in enumerate("abc")
    ]
    land("sheet_exports", *initial_exports)
    stream = land(
        "sheet_exports",
        (3, "a", at("2024-01-01"), sheet(["stale"])),
        (4, "b", at("2024-03-01"), "{}"),
        (5, "c", at("2024-02-01"), sheet()),
    )
    await_queries(*inputs.start_worklist_updates(stream, output))
    worklists_df = inputs.open_worklists_table(session, output).read()
    assert to_sorted_tuples(worklists_df.select("sheet_id", "job_global_id")) == [
        ("a", "J1"),
        ("b", "J1"),
    ]
    rejected_df = KeyedTable(
        session, f"{output}/rejected_exports", ["export_id"]
    ).read()
    assert to_sorted_tuples(rejected_df.select("export_id", "status")) == [
        (4, "no_values")
    ]


def test_outbox_stream_resumes_after_restart(session, make_tables, land, output):
    jobs = list(enumerate(["J1", "J2", "J3"]))
    input_dir = make_tables(
        jobs=[(*job, "") for job in jobs],
        worklist_rows=[(*job, "a", "b", None) for job in jobs],
    )
    for job, status in (("J1", 200), ("J2", 503), ("J3", 200)):
        stream = land("responses", (job, status, listing("U"), None))
        await_queries(
            *inputs.start_outbox_appends(
                stream, Tables.in_folder(session, input_dir), output
            )
        )

    assert to_sorted_tuples(
        session.read.parquet(f"{output}/outbox").select("body")
    ) == [
        (
            f'{{"candidate_ids":"U","job_global_id":"{job}","sent_by":"a","name":"b","cc":""}}',
        )
        for job in ("J1", "J3")
    ]
    rejected_df = session.read.parquet(f"{output}/rejected_responses")
    assert to_sorted_tuples(rejected_df.select("job_global_id", "status")) == [
        ("J2", "http_error")
    ]


def test_shortlist_state_rows_are_bounded_by_bucket_count(
    session, make_tables, land, output, monkeypatch
):
    monkeypatch.setattr(inputs, "_SHELVES", 4)
    jobs = [(job_id, f"J{job_id:02d}") for job_id in range(60)]
    input_dir = make_tables(
        jobs=[(*job, "") for job in jobs],
        worklist_rows=[(*job, "", "", "") for job in jobs],
    )
    for candidate_id, score, scored_jobs in (
        ("b", 0.1, jobs),
        ("a", 0.1, jobs[:30]),
        ("c", 0.7, jobs[:9]),
    ):
        stream = land(
            "scores", *((job, candidate_id, "", score) for _, job in scored_jobs)
        )
        queries = inputs.start_shortlist_updates(
            stream, Tables.in_folder(session, input_dir), output, limit=2
        )
        state_operators = [
            op
            for progress in queries[1].recentProgress
            for op in progress.stateOperators
        ]
        assert 0 < max(op.numRowsUpdated for op in state_operators) <= 4
    assert [
        row[:3]
        for row in to_sorted_tuples(
            inputs.open_shortlists_table(session, output).read()
        )
    ] == [
        (job, pos, candidate_id)
        for job_id, job in jobs
        for pos, candidate_id in enumerate(
            "ca" if job_id < 9 else "ab" if job_id < 30 else "b", 1
        )
    ]
