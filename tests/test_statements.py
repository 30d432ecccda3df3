"""Tests that each job with a reference SQL statement matches that statement's DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from canvass.catalog import find_jobs
from canvass.statements import has_statement, load_statement
from tests.compare import assert_matches_sql
from tests.samples import awkward, write_tables

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_statement(job)]


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def comparisons(request, spark, cluster, tmp_path_factory):
    """Run the selected jobs' comparisons on one dataset, concurrently to keep the cores busy."""
    if request.param == "given":
        session, input_dir = spark, request.getfixturevalue("given")
    elif request.param == "awkward":
        session, input_dir = cluster, write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward(1)
        )
    else:
        session, input_dir = spark, write_tables(tmp_path_factory.mktemp("empty"))

    def compare(name: str) -> None:
        assert_matches_sql(
            JOBS[name](session, input_dir), load_statement(JOBS[name]), input_dir
        )

    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_returns_no_rows_for_empty_input(spark, make_tables, name):
    assert JOBS[name](spark, make_tables()).collect() == []
