"""Test that corpus reports with a reference SQL statement match DuckDB's result for it."""

from pathlib import Path

import duckdb
import pytest

from canvass.llm import queries
from canvass.llm.corpus import TABLE_COLUMNS
from canvass.statements import load_statement
from tests.compare import assert_same_table


def run_over_corpus(statement: str, folder: str):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(folder, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_overlap,
        queries.deduplicated_lines,
        queries.deduplicated_substrings,
        queries.backoff_scores,
        queries.phrase_collocations,
        queries.spelling_variants,
    ],
)
def test_report_matches_reference_sql(spark, given, job):
    assert_same_table(
        job(spark, given).toArrow(), run_over_corpus(load_statement(job), given)
    )
