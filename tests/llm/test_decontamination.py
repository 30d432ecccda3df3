"""Test decontamination against a brute-force n-gram search."""

from random import Random

import pytest
from pyspark.sql import functions as F

from canvass.llm import decontamination
from canvass.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    measure_contamination,
)
from tests.llm.samples import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_texts,
    tokenize_words,
    generate_text,
    canonicalize_rows,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if n
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("filter_bytes", [1 << 20, 16])
def test_contamination_matches_brute_force(spark, filter_bytes):
    rng = Random(1)
    passages = [generate_text(rng, 25) for _ in range(3)]
    items = [
        (2, passages[0]),
        (10, passages[0]),
        (10, passages[0]),
        (3, passages[1]),
        (None, passages[2]),
    ]
    items += [(4, "la LA la"), (5, "École"), (6, ""), (7, None), (8, "?!")]
    short_excerpts = " ".join(passages[1].split()[:9]), " ".join(
        passages[1].split()[9:18]
    )
    texts = [
        *make_edge_case_texts(),
        *short_excerpts,
        passages[0].upper().replace(" ", " -- "),
        passages[1] + passages[2],
    ]
    texts += [
        generate_text(rng, 30) + passages[i % 3][i * 9 :] + generate_text(rng, 5)
        for i in range(20)
    ]
    rows = [*enumerate(texts), (None, passages[0]), (None, passages[0])]
    docs = add_conflicting_columns(documents(spark, rows), "items", "n_hit")
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark, filter_bytes=filter_bytes)
    expected = canonicalize_rows(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )
    for actual in (
        result,
        measure_contamination(docs, benchmark, filter_bytes=filter_bytes),
    ):
        assert (
            canonicalize_rows(
                actual.select("doc_id", "n_words", "n_hit", "items").collect()
            )
            == expected
        )
    assert preserves_conflicting_columns(result)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "gram_hashes", lambda hashes, n: hashes[n - 1 :] * 0
    )
    docs = documents(spark, [(1, "a b c d")])
    items = spark.createDataFrame([(7, "b c")], ITEMS_SCHEMA)
    assert measure_contamination(docs, items).collect() == [
        (1, 4, 2, ["7"], [(1, 2, 2, 5)])
    ]


def test_scans_documents_once_with_20_mb_benchmark(spark):
    text_expr = "concat_ws(' ', transform(sequence(1, 40), n -> format_string('w%010d', id * 40 + n)))"
    items = spark.range(44_000).selectExpr("id AS item_id", f"{text_expr} AS text")
    assert items.selectExpr("sum(length(text))").first()[0] > 20 << 20
    rows_scanned = spark.sparkContext.accumulator(0)
    excerpts = items.filter("item_id % 440 = 0").selectExpr(
        "item_id AS doc_id",
        "'quoting ' || left(text, 12 * int(item_id DIV 440 % 20)) AS text",
    )
    docs = excerpts.filter(
        F.udf(lambda: rows_scanned.add(1) is None, "boolean").asNondeterministic()()
    )
    actual = (
        measure_contamination(docs, items).select("doc_id", "n_hit", "items").collect()
    )
    excerpt_lengths = ((440 * i, i % 20) for i in range(100))
    assert sorted(actual) == [
        (id_, n, [str(id_)]) if n >= 10 else (id_, 0, []) for id_, n in excerpt_lengths
    ]
    assert rows_scanned.value == 100


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(
        spark, [(1, "Ça: Two, three! Über two three"), (2, "two"), (3, None)]
    )
    annotated = find_contamination(
        docs, spark.createDataFrame([(1, "two three")], ITEMS_SCHEMA)
    )
    texts = {
        row.doc_id: row.text for row in remove_contaminated_spans(annotated).collect()
    }
    assert texts == {1: "Ça: ! Über ", 2: "two", 3: None}
    assert {row.doc_id for row in drop_contaminated(annotated).collect()} == {2, 3}
    assert drop_contaminated(annotated, tolerated_share=0.7).count() == 3


def test_handles_empty_inputs(spark):
    items = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), items).collect() == []
    assert (
        find_contamination(documents(spark, [(1, "a")]), items.limit(0)).first().n_hit
        == 0
    )
