"""Tests that the delivery journal stays compact and lets retried tasks skip completed sends."""

from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from canvass.operators.calls import ServiceResponse
from canvass.operators.delivery import deliver
from canvass.operators.journal import JobJournal
from tests.cluster import CallLog
from tests.compare import to_sorted_tuples


def test_writes_one_file_per_job_and_resends_only_truncated_entry(spark, tmp_path):
    outbox_df = spark.range(150).selectExpr(
        "'run' AS run_id",
        "string(id % 3) AS job_global_id",
        "id % 3 AS job_pos",
        "int(id DIV 3 + 1) AS pos",
        "string(id) AS candidate_id",
        "'{}' AS body",
    )
    call_log = CallLog(tmp_path / "calls")
    journal_dir = tmp_path / "journal"

    def fake_sender(request):
        call_log.note(request.pos)
        return ServiceResponse(200, "two\nlines")

    def run_delivery(parallelism):
        return to_sorted_tuples(
            deliver(outbox_df, fake_sender, parallelism, journal=str(journal_dir))
        )

    first_receipts = run_delivery(parallelism=2)
    journal_files = [path for path in journal_dir.rglob("*") if path.is_file()]
    assert len(journal_files) == 3
    assert (
        run_delivery(parallelism=3) == first_receipts and len(call_log.calls()) == 150
    )

    # Simulate a crash partway through writing the last entry.
    journal_files[0].write_bytes(journal_files[0].read_bytes()[:-4])
    assert run_delivery(parallelism=1) == run_delivery(parallelism=2)
    assert len(call_log.calls()) == 151 and call_log.calls().count((50,)) == 4


def test_entries_accumulate_on_filesystem_without_append_support(tmp_path):
    fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    for pos in (1, 2):
        JobJournal(fs, "job").note(pos, ServiceResponse(200), pos / 2)
    assert JobJournal(fs, "job").earlier == {
        1: (ServiceResponse(200), 0.5),
        2: (ServiceResponse(200), 1.0),
    }
