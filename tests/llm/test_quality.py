"""Tests for the quality classifier on held-out labels and for host- and path-level shrinkage."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import quality
from canvass.llm.corpus import read_table
from canvass.llm.quality import classify_quality, fit_quality_model
from canvass.llm.queries import quality_scores
from canvass.llm.site_priors import (
    estimate_variance_components,
    parse_host_and_path,
    with_site_posteriors,
)
from tests.llm.samples import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic low-quality text is uppercase with exclamation marks; "grobble" is the toxic term.
    rng = Random(1)
    rows = []
    labels = [(None, 1, 0), (7, None, None), (5000, 0, 1)]
    for doc_id in range(600):
        text = generate_text(rng, 60)
        is_good = doc_id % 5 > 0
        is_toxic = doc_id % 7 == 0
        text = text + " grobble" * is_toxic
        rows.append((doc_id, text if is_good else text.upper().replace(" ", "!! ")))
        labels.append((doc_id, int(is_good), int(is_toxic)))
    docs = documents(spark, rows + rows[:9])
    return fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def judged(spark, rows):
    """Build an input DataFrame for `with_site_posteriors` from (URL, probability) rows."""
    log_odds = F.struct(F.expr("ln(chance / (1 - chance)) AS good")).alias("log_odds")
    df = spark.createDataFrame(rows, "address string, chance double")
    return df.withColumn(
        "judged", F.struct(log_odds, *parse_host_and_path(F.col("address")))
    )


def aggregate_path_stats(df):
    return (
        df.groupBy(F.lit("good").alias("label"), "judged.host", "judged.path")
        .agg(
            F.expr("double(count(*))"), F.sum("chance"), F.expr("sum(chance * chance)")
        )
        .toDF("label", "host", "path", "n", "total", "squares")
    )


def test_predicts_held_out_labels(spark, given):
    folder = given.replace("sf0.01", "sf0.1")
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored_df = classify_quality(
        docs, fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    )
    recall_df = scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id").selectExpr(
        "avg(int(keep)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "avg(int(NOT keep)) FILTER (WHERE quality = 0)",
        "avg(int(NOT keep)) FILTER (WHERE toxic = 1)",
    )
    assert min(recall_df.first()) >= 0.97


def test_parses_host_and_path_from_url(spark):
    expected = {
        "https://me@WWW.Example.org:8080/News/2024/a.html?x=/y/": (
            "example.org",
            "news",
        ),
        "example.org/page.html": ("example.org", ""),
        "src3": ("src3", ""),
        None: ("", ""),
    }
    rows = judged(spark, [(url, 0.5) for url in expected]).collect()
    assert {row.address: (row.judged.host, row.judged.path) for row in rows} == expected


def test_recovers_variance_components(spark):
    rng, rows = Random(2), []
    for host in range(300):
        host_rate = rng.gauss(0.5, 0.08)
        for path in range(rng.randint(1, 6)):
            path_rate, url = rng.gauss(host_rate, 0.05), f"h{host}/p{path}/"
            rows += [
                (url, rng.gauss(path_rate, 0.03)) for _ in range(rng.randint(1, 9))
            ]
    components = estimate_variance_components(
        aggregate_path_stats(judged(spark, rows))
    )["good"]
    actual = (
        components.mean,
        components.hosts**0.5,
        components.paths**0.5,
        components.documents**0.5,
    )
    assert actual == pytest.approx((0.5, 0.08, 0.05, 0.03), rel=0.12)


def test_priors_match_leave_one_out_gaussian_posterior(cluster):
    rng = Random(3)
    url_specs = {
        "a/x/": (30, 0.2),
        "a/y/": (2, 0.4),
        "b/x/": (9, 0.8),
        "b/": (5, 0.7),
        "c": (1, 0.9),
    }
    rows = [
        (url, rate + rng.uniform(-0.09, 0.09))
        for url, (n, rate) in url_specs.items()
        for _ in range(n)
    ]
    df = judged(cluster, rows)
    components = estimate_variance_components(aggregate_path_stats(df))["good"]
    actual = with_site_posteriors(df, "judged", {"good": 0.5}).collect()
    urls = [row.address for row in actual]
    probs = np.array([row.chance for row in actual])
    paths = np.array(urls)
    hosts = np.array([url[0] for url in urls])
    site_cov = components.hosts * (hosts == hosts[:, None]) + components.paths * (
        paths == paths[:, None]
    )
    for i, row in enumerate(actual):
        others = np.arange(len(actual)) != i
        others_cov = site_cov[others][:, others] + components.documents * np.eye(
            len(actual) - 1
        )
        mean_shift = site_cov[i, others] @ np.linalg.solve(
            others_cov, probs[others] - components.mean
        )
        assert row.good_prior == pytest.approx(components.mean + mean_shift)
        good_weight = row.chance * row.good_prior
        bad_weight = (1 - row.chance) * (1 - row.good_prior)
        assert row.good_score == pytest.approx(good_weight / (good_weight + bad_weight))
    assert [row.good_prior for row in actual if row.address == "c"] == [
        pytest.approx(components.mean)
    ]


def test_rejects_low_quality_and_toxic_documents(spark, model):
    text = generate_text(Random(4), 70)
    rows = [(1, text), (2, text.upper().replace(" ", "!! ")), (3, text + " Grobble.")]
    actual = classify_quality(documents(spark, rows), model).collect()
    assert {row.doc_id: row.keep for row in actual} == {1: True, 2: False, 3: False}


def test_learns_inflected_toxic_term_from_three_examples(spark):
    # The synthetic toxic terms are the frequent "grobble" and inflections of "snarf" that never repeat.
    rng = Random(5)

    def make_text(doc_id, n_forms):
        return generate_text(rng, 60) + "".join(
            f" snarf{form}x{doc_id}" for form in range(n_forms)
        )

    rows = [
        (n, make_text(n, 4 * (n < 3)) + " grobble" * (3 <= n < 15)) for n in range(90)
    ]
    labels = spark.createDataFrame(
        [(n, 1, int(n < 15)) for n in range(90)], LABELS_SCHEMA
    )
    fitted_model = fit_quality_model(documents(spark, rows), labels)
    held_out = [
        (n, make_text(n, n_forms))
        for n, n_forms in enumerate([4] * 5 + [1] * 5 + [0] * 30, 100)
    ]
    actual = (
        classify_quality(documents(spark, held_out), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    multi_term_rows = actual[:5]
    single_term_rows = actual[5:10]
    clean_rows = actual[10:]
    assert not any(row.keep for row in multi_term_rows) and all(
        row.keep for row in clean_rows
    )
    assert min(row.toxic_score for row in single_term_rows) > max(
        row.toxic_score for row in clean_rows
    )


def test_handles_edge_case_rows(cluster, model):
    rows = [*enumerate(make_edge_case_texts()), *[(None, "kalu mi", None, "host")] * 2]
    result = classify_quality(
        add_conflicting_columns(documents(cluster, rows), "keep", "host"), model
    )
    actual = result.collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(result)
    assert all(
        0 <= row.quality_score <= 1 and row.keep in (True, False) for row in actual
    )
    assert len({row for row in actual if row.doc_id is None}) == 1
    assert len({row.quality_evidence for row in actual if not row.text}) == 1


def test_empty_tables_and_single_class_labels_reject_nothing(spark, model):
    assert classify_quality(documents(spark, []), model).collect() == []
    docs = documents(spark, [(1, "kalu"), (2, "!!")])
    for labels in ([], [(1, 1, 0), (2, 1, None)]):
        untrained_model = fit_quality_model(
            docs, spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        actual = classify_quality(docs, untrained_model).collect()
        assert [(row.keep, row.quality_score) for row in actual] == [(True, None)] * 2


def test_logistic_fit_matches_gradient_descent():
    rng = np.random.default_rng(3)
    design = rng.normal(size=(200, 4))
    penalties = np.array([0.1, 1, 10, 1e-4])
    targets = (design @ [2, -1, 1, 0] + rng.logistic(size=200) > 0).astype(float)
    weights = np.zeros(4)
    for _ in range(5000):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights += 0.01 * (design.T @ (targets - probs) - penalties * weights)
    assert quality._fit_logistic(design, targets, penalties) == pytest.approx(
        weights, abs=1e-5
    )


def test_report_classifies_every_document(spark, given):
    keep_by_doc_id = dict(
        quality_scores(spark, given).select("doc_id", "keep").collect()
    )
    labels = read_table(spark, given, "labels").collect()
    assert len(keep_by_doc_id) == read_table(spark, given, "documents").count()
    n_correct = sum(
        keep_by_doc_id[row.doc_id] == (row.quality == 1 and row.toxic == 0)
        for row in labels
    )
    assert n_correct >= 0.98 * len(labels)
