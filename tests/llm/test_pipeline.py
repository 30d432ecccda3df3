"""Test the corpus pipeline end to end, and each stage on edge-case and empty inputs."""

import pytest

import corpus_pipeline
from canvass.llm.corpus import TABLE_COLUMNS, read_table
from canvass.llm.decontamination import find_contamination
from canvass.sources.files import materialize
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    canonicalize_rows,
    add_conflicting_columns,
)


def test_each_stage_processes_output_of_previous_stage(spark, given):
    tables = [read_table(spark, given, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], given)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, line_deduped, doc_deduped, decontaminated = (
        dict(table.select("doc_id", "text").collect()) for table in tables[:-1]
    )

    labels = read_table(spark, given, "labels").collect()
    label_matches = [
        (row.doc_id in filtered) == (row.quality == 1 and row.toxic == 0)
        for row in labels
    ]
    assert filtered.items() < raw.items() and sum(label_matches) >= 0.98 * len(
        label_matches
    )
    assert line_deduped.keys() == filtered.keys() and line_deduped != filtered
    assert tables[2].filter("n_chars != length(text)").isEmpty()
    assert doc_deduped.items() < line_deduped.items() and len(
        set(doc_deduped.values())
    ) == len(doc_deduped)
    contamination = find_contamination(
        tables[3], read_table(spark, given, "benchmark")
    ).collect()
    assert (
        decontaminated.keys()
        == {row.doc_id for row in contamination if not row.n_hit}
        < doc_deduped.keys()
    )
    pieces = tables[-1].drop("ids").collect()
    assert {piece.doc_id for piece in pieces} == decontaminated.keys()
    assert canonicalize_rows(
        corpus_pipeline.run(spark, given).drop("ids").collect()
    ) == canonicalize_rows(pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_inputs(spark, given, name, stage):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "no id"),
        (None, None),
        *[(50, "twice", "en", "s")] * 2,
    ]
    result = materialize(
        stage(
            spark,
            add_conflicting_columns(documents(spark, rows), "keep", "dropped"),
            given,
        )
    )
    assert result.count() > 0
    assert name == "packing" or tuple(result.columns) == TABLE_COLUMNS["documents"]
    assert materialize(stage(spark, documents(spark, []), given)).collect() == []
