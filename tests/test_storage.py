"""Tests for reading input tables from different sources and for tables persisted by jobs."""

import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from canvass.operators.worklist import WorklistError
from canvass.plans.dispatch import notification_outbox
from canvass.plans.exclusions import (
    exclusion_sets,
    exclusion_store_refresh,
    single_job_exclusions,
)
from canvass.plans.history import replay_run
from canvass.plans.warehouse import (
    open_snapshot,
    purge_deleted_users,
    warehouse_snapshot_load,
)
from canvass.plans.worklists import worklist_latest, worklist_upsert
from canvass.sources import files
from canvass.sources.exports import read_export_files
from canvass.sources.history import History
from canvass.sources.schemas import SCHEMAS, SchemaError
from canvass.sources.store import KeyedTable, StoredTable
from canvass.sources.tables import Location, Tables
from canvass.statements import load_statement
from tests.compare import to_sorted_tuples, assert_matches_sql
from tests.samples import at, awkward, graph, listing, sheet, write_rows

RUN_DATE = date(2024, 7, 1)


def test_schema_error_reports_missing_and_mistyped_columns(spark):
    tables = Tables(
        spark, jobs=spark.sql("SELECT '1' AS id, 'J' AS global_id, 0 AS extra")
    )
    with pytest.raises(
        SchemaError, match="jobs: column id is string, not bigint; column title is"
    ):
        tables.read("jobs")
    assert to_sorted_tuples(tables.read("jobs", "global_id")) == [("J",)]
    with pytest.raises(LookupError, match="users"):
        tables.read("users")


def test_reads_orc_with_column_mapping_and_numeric_cast(spark, output):
    spark.sql("SELECT 7BD AS id, 'U' AS uuid, 'not this' AS global_id").write.orc(
        output
    )
    tables = Tables(
        spark, users=Location(output, format="orc", columns={"global_id": "uuid"})
    )
    assert to_sorted_tuples(tables.read("users")) == [(7, "U")]


def test_reads_timestamp_ntz_as_utc(spark):
    ntz_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS sent_at")
    result_df = Tables(spark, receipts=ntz_df).read("receipts", "sent_at")
    assert to_sorted_tuples(result_df) == [(at("2024-03-10 02:30:00.000001"),)]


def test_appends_history_to_catalog_table_with_variant_ids(spark):
    schema = "person variant, RECOMMEND_AT date, JOB_ID string"
    spark.sql(f"CREATE TABLE contacts ({schema}) USING parquet")
    history = History(
        spark, Location(table="contacts", columns={"candidate_id": "person"})
    )
    rows = [("J", RUN_DATE, "7"), ("J", RUN_DATE, 'a"b'), ("J", RUN_DATE, 'a"b')]
    for expected in (rows[:2], rows, rows):
        history.top_up(spark.createDataFrame(expected, SCHEMAS["rec_history"]))
        assert to_sorted_tuples(history.read()) == expected
    variant_types_df = spark.sql(
        "SELECT DISTINCT schema_of_variant(person) FROM contacts"
    )
    assert to_sorted_tuples(variant_types_df) == [("STRING",)]


def test_resumes_interrupted_history_copy(spark, make_tables, output):
    rows = [("J", RUN_DATE, None), ("J", RUN_DATE, "U"), ("J", RUN_DATE, "U")]
    write_rows(Path(output, "part-0.parquet"), "rec_history", rows[:2])
    history = History.copy_of(
        Tables.in_folder(spark, make_tables(rec_history=rows)), output
    )
    assert to_sorted_tuples(history.read()) == rows


def test_reads_export_files_into_dataframe(spark, tmp_path):
    path = tmp_path / "sales team" / "monday.json"
    path.parent.mkdir()
    path.write_text(f"{sheet(['J1'])}\n", encoding="utf-8")
    os.utime(path, (0, at("2024-05-06").timestamp()))
    exports_df = read_export_files(spark, str(tmp_path)).drop("export_id")
    assert to_sorted_tuples(exports_df) == [
        ("sales team", at("2024-05-06"), path.read_text())
    ]


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    original_dir = files.get_shared_folder(spark)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    saved_dfs = files.checkpoint_dataframe(session.range(3)), files.materialize(
        session.range(3)
    )
    assert [df.count() for df in saved_dfs] == [3, 3]
    (app_dir,) = tmp_path.iterdir()
    assert sorted(path.name.split("-")[0] for path in app_dir.iterdir()) == [
        "canvass",
        "rdd",
    ]
    spark.sparkContext.setCheckpointDir(original_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(session)


def test_failed_write_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, output)
    original_df = table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
        )
    table.append(spark.range(2, 3))
    assert to_sorted_tuples(StoredTable(spark, output).read()) == [(0,), (1,), (2,)]
    assert to_sorted_tuples(table.replace(table.read().filter("id > 0"))) == [
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(original_df) == [(0,), (1,)]


def test_compaction_preserves_upserts_and_deletes(spark, output):
    table = KeyedTable(spark, output, ["part"], compact_after=4)

    def make_df(*rows):
        return spark.createDataFrame(
            rows, "part string, item int, value string"
        ).coalesce(1)

    table.upsert(make_df(("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old")))
    table.upsert(
        make_df(("b", 1, None), ("c", 1, "old")).select("value", "item", "part")
    )
    table.upsert(
        make_df(("a", 2, "new")),
        cleared=spark.sql("SELECT explode(array('a', 'c')) part"),
    )
    assert to_sorted_tuples(table.read()) == [("a", 2, "new"), ("b", 1, None)]
    table.upsert(make_df(("c", 1, "back")))
    assert to_sorted_tuples(table.read()) == [
        ("a", 2, "new"),
        ("b", 1, None),
        ("c", 1, "back"),
    ]
    assert len(StoredTable(spark, output).folders()) == 1
    table.upsert(make_df(("b", 2, "later")))
    assert to_sorted_tuples(table.read()) == [
        ("a", 2, "new"),
        ("b", 2, "later"),
        ("c", 1, "back"),
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    table = KeyedTable(spark, output, ["id"])
    table.replace(spark.range(50_000).selectExpr("id", "0 AS value"))
    changelog = StoredTable(spark, output)
    snapshot_path = changelog.last_full()
    table.upsert(table.read().limit(0), cleared=spark.range(1))
    for value in range(1, 6):
        table.upsert(
            spark.range(1, 7 - value).coalesce(1).selectExpr("id", f"{value} AS value")
        )
    assert to_sorted_tuples(table.read(near=spark.range(7))) == [
        (id_, 6 - id_) for id_ in range(1, 7)
    ]
    assert (
        changelog.last_full() == snapshot_path
        and changelog.load(changelog.folders()[1:]).count() == 16
    )


@pytest.mark.parametrize("job", [worklist_upsert, exclusion_store_refresh])
def test_merge_is_idempotent(spark, make_tables, output, job):
    input_dir = make_tables(**awkward(5))
    first, second = (to_sorted_tuples(job(spark, input_dir, output)) for _ in range(2))
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    assert {"inserted", "updated"} & {row[-1] for row in first}
    assert {row[-1] for row in second} <= {"unchanged", "kept"}


def test_replay_replaces_only_rows_of_replayed_run(spark, output):
    table = KeyedTable(spark, output, ["run_id"])
    existing_rows = [
        (run_id, "J", 1, RUN_DATE, "old") for run_id in ("other", "replayed")
    ]
    schema = (
        "run_id string, job_id string, pos int, recommend_at date, candidate_id string"
    )
    table.replace(spark.createDataFrame(existing_rows, schema))
    receipts = [
        (row[0], "J", 2, "new", 200, None, None, at("2024-07-01"))
        for row in existing_rows
    ]
    replay_run(table, spark.createDataFrame(receipts, SCHEMAS["receipts"]), "replayed")
    assert to_sorted_tuples(table.read()) == [
        existing_rows[0],
        ("replayed", "J", 2, RUN_DATE, "new"),
    ]


def test_snapshot_overwrites_previous_and_matches_source_exclusions(
    spark, make_tables, output
):
    warehouse_snapshot_load(spark, make_tables(**graph({"J": ["U"]})), output)
    input_dir = make_tables(**awkward(6))
    warehouse_snapshot_load(spark, input_dir, output)
    exclusions_df = exclusion_sets(spark, open_snapshot(spark, output, input_dir))
    assert_matches_sql(exclusions_df, load_statement(exclusion_sets), input_dir)


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_purge_preserves_all_other_rows(request, make_tables, output, session):
    table_rows = awkward(7)
    table_rows["scores"].append(("J", "gone and rare", "", 1.0))
    spark = request.getfixturevalue(session)
    input_dir = make_tables(**table_rows)
    removed_counts = to_sorted_tuples(
        purge_deleted_users(spark, input_dir, output).groupBy().sum()
    )[0]
    tables = Tables.in_folder(spark, input_dir)
    table_names = ("rec_history", "receipts", "scores")
    purged_dfs = {
        name: StoredTable(spark, f"{output}/{name}").read() for name in table_names
    }
    for name, n_removed in zip(table_names, removed_counts):
        assert tables.read(name).exceptAll(purged_dfs[name]).count() == n_removed > 0
        assert purged_dfs[name].exceptAll(tables.read(name)).isEmpty()
    assert purge_deleted_users(spark, tables.replacing(**purged_dfs), output).isEmpty()


def test_purge_preserves_undeclared_columns(spark, make_tables, output):
    rows = [("J", candidate_id, "", 0.5, "v9") for candidate_id in ("U", "gone")]
    tables = Tables.in_folder(
        spark, make_tables(users=[(1, "U")], versioned_scores=rows)
    )
    purge_deleted_users(
        spark, tables.replacing(scores=tables.read("versioned_scores")), output
    )
    assert to_sorted_tuples(StoredTable(spark, f"{output}/scores").read()) == rows[:1]


def test_delete_materialized_removes_only_temporary_tables(spark, make_tables):
    input_df = spark.read.parquet(f"{make_tables()}/jobs.parquet")
    temp_df = files.materialize(spark.range(3))
    paths = [df.inputFiles()[0] for df in (temp_df, input_df)]
    files.delete_materialized(temp_df, input_df)
    assert [files.exists(spark, path) for path in paths] == [False, True]


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    existing_df = files.materialize(spark.range(3))
    paths = []

    def build():
        intermediate_df = files.materialize(existing_df.filter("id > 0"))
        paths.extend(df.inputFiles()[0] for df in (existing_df, intermediate_df))
        return intermediate_df

    assert to_sorted_tuples(files.materialize_with_cleanup(build)) == [(1,), (2,)]
    assert [files.exists(spark, path) for path in paths] == [True, False]


def test_rows_without_job_id_are_quarantined_or_raise_in_strict_mode(
    spark, make_tables, output
):
    input_dir = make_tables(
        worklist_rows=[(1, "J", None, None, None), (4, None, "a", None, None)]
    )
    assert to_sorted_tuples(worklist_latest(spark, input_dir, output)) == [
        ("J", 1, 1, "", "", "", False)
    ]
    assert StoredTable(spark, f"{output}/rejected_rows").read().first().row_no == 4
    with pytest.raises(WorklistError, match="row 4"):
        worklist_latest(spark, input_dir, output, strict=True)


def test_outbox_applies_schedule_and_quarantines_invalid_responses(
    spark, make_tables, output
):
    input_dir = make_tables(
        jobs=[(1, "J1", ""), (2, "J2", "")],
        worklist_rows=[(1, "J1", "", "", ""), (2, "J2", "", "", "")],
        responses=[("J1", 200, "<html>", None), ("J2", 200, listing("a", "b"), None)],
    )
    outbox_df = notification_outbox(
        spark, input_dir, output, "r1", at("2024-03-10 06:59:59"), 1.5
    )
    assert to_sorted_tuples(outbox_df.select("not_before")) == [
        (at("2024-03-10 06:59:59"),),
        (at("2024-03-10 07:00:00.5"),),
    ]
    rejected_df = StoredTable(spark, f"{output}/runs/r1/rejected_responses").read()
    assert to_sorted_tuples(rejected_df.select("body", "reason")) == [
        ("<html>", "the response is not JSON")
    ]


def test_job_id_is_safe_from_sql_injection(spark, make_tables):
    input_dir = make_tables(**graph({"J1": ["U1"], "O'Neil": ["U2"]}), staff=[("S",)])
    assert single_job_exclusions(spark, input_dir, "J1' or '1'='1").isEmpty()
    exclusions_df = single_job_exclusions(spark, input_dir, "O'Neil")
    assert to_sorted_tuples(exclusions_df) == [("O'Neil", "S"), ("O'Neil", "U2")]
