"""Test that a bucketed history table matches the unbucketed results and joins without being shuffled."""

from datetime import date, timedelta
from itertools import takewhile

import pytest

from canvass.plans.candidates import enforce_response_rules
from canvass.plans.exclusions import exclusion_sets
from canvass.plans.gate import gated_outreach_run
from canvass.plans.outreach import outreach_run_from_scores
from canvass.reports.scoring import score_version_comparison
from canvass.session import configured
from canvass.sources.buckets import BucketedHistory
from canvass.sources.history import History
from canvass.sources.rehearsal import scripted_webhook
from canvass.sources.schemas import SCHEMAS
from canvass.sources.tables import Tables
from canvass.statements import load_statement
from tests.cluster import count_rows_per_task, get_operators_above_scan
from tests.compare import to_sorted_tuples, assert_matches_sql
from tests.samples import awkward

RUN_DATE = date(2024, 7, 1)


def make_history_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["rec_history"])


def make_bucketed_tables(spark, folder, path):
    tables = Tables.in_folder(spark, folder)
    return tables.replacing(
        rec_history=BucketedHistory.create(tables.read("rec_history"), path, 4)
    )


@pytest.fixture(scope="module")
def hot_history(cluster, tmp_path_factory):
    """Create a skewed history of 30,000 pairs in eight buckets, with a third of them on one job."""
    df = cluster.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'hot', 'J' || id % 500) AS job_id",
        f"DATE '{RUN_DATE}' AS recommend_at",
        "'U' || id AS candidate_id",
    )
    return BucketedHistory.create(
        df, str(tmp_path_factory.mktemp("hot") / "o'history"), 8
    )


@pytest.mark.parametrize(
    "job", [exclusion_sets, enforce_response_rules, score_version_comparison]
)
def test_bucketed_history_is_joined_before_any_shuffle(
    cluster, make_tables, output, job
):
    folder = make_tables(**awkward(3))
    result = job(cluster, make_bucketed_tables(cluster, folder, output))
    assert_matches_sql(result, load_statement(job), folder)
    operators = get_operators_above_scan(result, "canvass_history")[::-1]
    assert "SortMergeJoin" in takewhile(
        lambda op: "Exchange" not in op, operators
    ), operators


def test_gated_run_matches_reference_sql_with_bucketed_history(
    spark, make_tables, output
):
    folder = make_tables(**awkward(3))
    tables = make_bucketed_tables(spark, folder, f"{output}/history")
    history = History(spark, tables.source("rec_history"))
    result = gated_outreach_run(
        spark, tables, output, RUN_DATE, webhook=scripted_webhook(), history=history
    )
    assert_matches_sql(result, load_statement(gated_outreach_run), folder)


def test_tidy_compacts_files_and_doubles_buckets_only_above_thresholds(cluster, output):
    rows = [("J", RUN_DATE, f"U{i:02}") for i in range(60)]
    bucketed_history = BucketedHistory.create(make_history_df(cluster), output, 2)
    assert not bucketed_history.tidy(cluster, rows_per_bucket=1)
    for start in range(0, 60, 20):
        bucketed_history.append(make_history_df(cluster, *rows[start : start + 20]))

    def compact_and_count_files(*thresholds):
        return bucketed_history.tidy(cluster, *thresholds) and len(
            bucketed_history.load(cluster).inputFiles()
        )

    assert not compact_and_count_files(30, 4)
    assert compact_and_count_files(30, 2) == 2
    assert compact_and_count_files(10, 2) == 8
    assert not compact_and_count_files(10, 2)
    assert to_sorted_tuples(bucketed_history.load(cluster)) == rows
    assert to_sorted_tuples(bucketed_history.lookup(cluster, "J", "U07")) == [rows[7]]


def test_hot_key_is_distributed_across_all_buckets(cluster, hot_history):
    rows_per_task = count_rows_per_task(
        hot_history.pairs(cluster).filter("job_global_id = 'hot'")
    )
    assert (len(rows_per_task), sum(rows_per_task)) == (8, 10_000) and max(
        rows_per_task
    ) < 1_500


def test_pair_lookup_prunes_to_one_bucket(cluster, hot_history):
    pair_df = hot_history.lookup(cluster, "hot", "U9")
    assert to_sorted_tuples(pair_df) == [("hot", RUN_DATE, "U9")]
    job_df = hot_history.lookup(cluster, "hot")
    assert job_df.count() == 10_000
    with configured(cluster, {"spark.sql.files.openCostInBytes": "1g"}):
        assert (pair_df.rdd.getNumPartitions(), job_df.rdd.getNumPartitions()) == (1, 8)
    assert hot_history.lookup(cluster, "hot", "U10").isEmpty()


def test_top_up_appends_only_missing_rows_and_survives_compaction(spark, output):
    initial_rows = [("J", RUN_DATE, None), ("J", RUN_DATE, "U")]
    expected = [
        *initial_rows[:1],
        *initial_rows,
        ("J", RUN_DATE, "U"),
        ("J", RUN_DATE + timedelta(1), "U"),
    ]
    bucketed_history = BucketedHistory.create(
        make_history_df(spark, *initial_rows), output, 2
    )
    history = History(spark, bucketed_history)
    for _ in range(2):
        history.top_up(make_history_df(spark, *expected))
        assert to_sorted_tuples(history.read()) == expected
    bucketed_history.compact(spark, 3)
    assert to_sorted_tuples(history.read()) == expected
    assert to_sorted_tuples(bucketed_history.lookup(spark, "J", "U")) == expected[2:]


def test_loads_from_path_when_catalog_entry_is_missing(spark, output):
    BucketedHistory.create(make_history_df(spark, ("J", RUN_DATE, "U")), output, 2)
    for table in spark.catalog.listTables(pattern="canvass_history_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert to_sorted_tuples(BucketedHistory(output).load(spark)) == [
        ("J", RUN_DATE, "U")
    ]


def test_next_run_excludes_pairs_recorded_in_bucketed_history(
    spark, make_tables, output
):
    folder = make_tables(
        jobs=[(1, "J", "")],
        worklist_rows=[(1, "J", "", "", "")],
        scores=[("J", f"U{i}", "", 1 / i) for i in range(1, 5)],
    )
    bucketed_history = BucketedHistory.create(
        make_history_df(spark, ("J", RUN_DATE, "U1")), f"{output}/history", 2
    )
    services = {
        "webhook": scripted_webhook(),
        "history": History(spark, bucketed_history),
    }
    for run_id in ("morning", "evening"):
        outreach_run_from_scores(
            spark, folder, output, run_id, RUN_DATE, limit=1, **services
        )
    assert to_sorted_tuples(bucketed_history.load(spark)) == [
        ("J", RUN_DATE, f"U{i}") for i in (1, 2, 3)
    ]
