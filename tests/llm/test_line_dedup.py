"""Test line deduplication against an in-memory reference, including inserts and deletes."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from canvass.llm import cuckoo
from canvass.llm.line_dedup import LineIndex, dedup_lines, restore_lines
from tests.llm.samples import (
    documents,
    preserves_conflicting_columns,
    lower,
    make_edge_case_texts,
    canonicalize_rows,
    add_conflicting_columns,
)


def key_of(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            if len(key) >= 20 and doc_id is not None:
                doc_ids_by_key[key].add(doc_id)
    canonical_ids = {
        key: max(ids) for key, ids in doc_ids_by_key.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_ids.get(key_of(line), doc_id))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def outcome(result):
    return canonicalize_rows(
        result.select("doc_id", "text", "n_lines", F.size("dropped")).collect()
    )


def make_corpus(seed, doc_ids, n_lines=120):
    rng = Random(seed)
    lines = [f"this is boilerplate line {i}" for i in range(n_lines)]
    lines += ["é" * 19, "é" * 20, "É" * 20, "", "short"]
    formatters = [str, str.upper, " \t{}\r".format, "{} ".format]
    sampled_lines = (
        rng.choices(lines, k=rng.randint(1, n_lines // 15)) for _ in doc_ids
    )
    return [
        (doc_id, "\n".join(rng.choice(formatters)(line) for line in doc_lines))
        for doc_id, doc_lines in zip(doc_ids, sampled_lines)
    ]


def test_removes_and_restores_duplicate_lines_in_edge_case_rows(cluster):
    rows = make_corpus(1, [*range(90), None, None, 5, 6]) + list(
        enumerate(make_edge_case_texts() * 3, 100)
    )
    rows += rows[:10]
    result = dedup_lines(
        add_conflicting_columns(documents(cluster, rows), "n_lines", "key")
    )
    assert outcome(result) == canonicalize_rows(reference_line_dedup(rows))
    assert preserves_conflicting_columns(result)
    assert canonicalize_rows(
        restore_lines(result).select("doc_id", "text").collect()
    ) == canonicalize_rows(rows)


def test_index_matches_reference_after_upserts_and_deletes(spark, output):
    def assert_matches_reference(index, texts_by_id):
        rows = list(texts_by_id.items())
        assert outcome(index.drop_lines(documents(spark, rows))) == canonicalize_rows(
            reference_line_dedup(rows)
        )
        candidates = cuckoo.might_contain(index.counts, index.filters, index.shards)
        assert candidates.filter("n_docs < 3").count() <= 3

    texts_by_id = dict(make_corpus(2, range(60)))
    index = LineIndex.build(documents(spark, list(texts_by_id.items())))
    for batch in (
        make_corpus(3, range(50, 90)),
        make_corpus(4, range(100, 200), n_lines=2400),
    ):
        index, texts_by_id = index.insert(documents(spark, batch)), texts_by_id | dict(
            batch
        )
        assert_matches_reference(index, texts_by_id)
    assert index.shards > 1

    index.save(output)
    rows_to_delete = [(doc_id, None) for doc_id in [*range(70, 170), 999, None]]
    index = LineIndex.load(spark, output).delete(documents(spark, rows_to_delete))
    assert_matches_reference(
        index,
        {
            doc_id: text
            for doc_id, text in texts_by_id.items()
            if not 70 <= doc_id < 170
        },
    )


def test_incremental_update_writes_few_rows_and_matches_full_rebuild(spark, output):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in Path(output).rglob("*.parquet")
        )

    rows = [
        (
            doc_id,
            text
            + "".join(f"\nthe line {n} of group {doc_id // n}" for n in range(1, 6)),
        )
        for doc_id, text in make_corpus(5, range(1000))
    ]
    LineIndex.build(documents(spark, rows[:990])).save(output)
    for operation, docs in (
        (LineIndex.insert, rows[990:]),
        (LineIndex.delete, rows[:10]),
    ):
        count_before = count_stored_rows()
        operation(LineIndex.load(spark, output), documents(spark, docs)).save(output)
        assert count_stored_rows() - count_before < 0.05 * count_before

    index = LineIndex.load(spark, output)
    docs = documents(spark, rows[10:])
    rebuilt = LineIndex.build(docs)
    assert canonicalize_rows(index.counts.collect()) == canonicalize_rows(
        rebuilt.counts.collect()
    )
    assert canonicalize_rows(index.references.collect()) == canonicalize_rows(
        rebuilt.references.collect()
    )
    assert outcome(index.drop_lines(docs)) == canonicalize_rows(
        reference_line_dedup(rows[10:])
    )


def test_cuckoo_filters_have_no_false_negatives_and_support_deletes(spark):
    def make_keys(start, stop, present=True):
        return spark.range(start, stop).selectExpr("id AS key", f"{present} AS present")

    filters = cuckoo.apply_filter_changes(
        cuckoo.create_empty_filters(spark), make_keys(0, 2700), shards=3
    ).cache()
    assert filters.filter("overflowed").isEmpty()
    assert cuckoo.might_contain(make_keys(0, 2700), filters, 3).count() == 2700
    assert cuckoo.might_contain(make_keys(2700, 102_700), filters, 3).count() < 40
    after_delete = cuckoo.apply_filter_changes(
        filters, make_keys(0, 1350, present=False), 3
    ).cache()
    assert cuckoo.might_contain(make_keys(1350, 2700), after_delete, 3).count() == 1350
    assert cuckoo.might_contain(make_keys(0, 1350), after_delete, 3).count() < 3

    overflowed = cuckoo.apply_filter_changes(
        cuckoo.create_empty_filters(spark), make_keys(0, 1500), shards=1
    )
    assert cuckoo.might_contain(make_keys(0, 1500), overflowed, 1).count() == 1500


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
