"""Hierarchical empirical Bayes over hosts and their paths.

A document's label probability varies around its path's rate, which varies around its host's rate,
which varies around the corpus mean. The three variances are estimated from all documents by the
method of moments. Each site's posterior shrinks its own mean towards the parent level: weakly if
the site has many documents, and strongly if it has few or if there is little between-site variance.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.corpus import get_unused_column_name
from canvass.operators.skew import skew_join
from canvass.sources.files import checkpoint_dataframe, delete_materialized, materialize

# Clip priors away from 0 and 1 so that a document's text can always outweigh its site.
_MIN_PROBABILITY = 0.001

# Captures the host (after any scheme, user info and "www.") and the first path directory, if any.
_URL_PATTERN = (
    r"^(?:\w+://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::\d*)?(?:/([^/?#]*)/)?"
)


@dataclass(frozen=True)
class VarianceComponents:
    """Corpus mean probability and its between-host, between-path and within-path variances."""

    mean: float
    hosts: float
    paths: float
    documents: float


def parse_host_and_path(url: Column) -> list[Column]:
    """Extract the `host` and top-level `path` of a URL or bare host name; missing parts are ''."""
    url_string = F.coalesce(url.cast("string"), F.lit(""))
    lowercase_url = F.translate(url_string, ascii_uppercase, ascii_lowercase)
    return [
        F.regexp_extract(lowercase_url, _URL_PATTERN, group).alias(name)
        for group, name in enumerate(("host", "path"), start=1)
    ]


def estimate_variance_components(
    path_stats: DataFrame,
) -> dict[str, VarianceComponents]:
    """Run a nested ANOVA per `label`, using each path's `n`, `total` and `squares`."""
    host_stats = path_stats.groupBy("label", "host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.expr("count(*) AS paths"),
        F.expr("sum(n * n) AS path_n2"),
        F.expr("sum(total * total / n) AS by_path"),
    )
    corpus_stats = host_stats.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[2:]),
        F.expr("count(*) AS hosts"),
        F.expr("sum(n * n) AS host_n2"),
        F.expr("sum(path_n2 / n) AS path_size"),
        F.expr("sum(total * total / n) AS by_host"),
    )

    def estimate_variance(sum_of_squares: float, denominator: float) -> float:
        return max(sum_of_squares / denominator, 0.0) if denominator > 1e-6 else 0.0

    components_by_label = {}
    for stats in corpus_stats.collect():
        mean = stats.total / stats.n
        doc_variance = estimate_variance(
            stats.squares - stats.by_path, stats.n - stats.paths
        )
        doc_variance = max(
            doc_variance if stats.n > stats.paths else mean * (1 - mean), 1e-6
        )
        path_variance = estimate_variance(
            stats.by_path - stats.by_host - (stats.paths - stats.hosts) * doc_variance,
            stats.n - stats.path_size,
        )
        explained = (stats.hosts - 1) * doc_variance
        explained += (stats.path_size - stats.path_n2 / stats.n) * path_variance
        host_variance = estimate_variance(
            stats.by_host - stats.total * mean - explained,
            stats.n - stats.host_n2 / stats.n,
        )
        components_by_label[stats.label] = VarianceComponents(
            mean, host_variance, path_variance, doc_variance
        )
    return components_by_label


def _compute_path_priors(
    path_stats: DataFrame, label: str, components: VarianceComponents
) -> DataFrame:
    """Compute each path's prior mean and variance from the corpus and its host's other paths."""
    precision = 1 / (components.paths + components.documents / F.col("n"))
    weighted_paths = path_stats.filter(F.col("label") == label).withColumns(
        {
            "weight": precision,
            "pull": precision * (F.col("total") / F.col("n") - components.mean),
        }
    )
    host_stats = weighted_paths.groupBy("host").agg(
        F.sum("weight").alias("host_weight"), F.sum("pull").alias("host_pull")
    )
    host_posterior_variance = components.hosts / (
        1 + components.hosts * (F.col("host_weight") - F.col("weight"))
    )
    prior = F.struct(
        "n",
        "total",
        (
            components.mean
            + host_posterior_variance * (F.col("host_pull") - F.col("pull"))
        ).alias("mean"),
        (host_posterior_variance + components.paths).alias("variance"),
    )
    return skew_join(weighted_paths, host_stats, "host").select(
        "host", "path", "label", prior.alias("prior")
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def with_site_posteriors(
    df: DataFrame, prediction_col: str, base_rates: Mapping[str, float]
) -> DataFrame:
    """Add `<label>_evidence`, `<label>_prior` and `<label>_score` for each label.

    `prediction_col` names a struct of `host`, `path` and the classifier's `log_odds` per label. The
    prior is the leave-one-out posterior rate of the document's path, so no text is counted twice.
    It replaces the base rate that the classifier was trained with.

    Site statistics are pre-aggregated before the shuffle and attached with a regular join, which
    Spark broadcasts if there are few sites; otherwise it splits partitions skewed by a large site.
    """
    df = checkpoint_dataframe(df)
    prediction = F.col(prediction_col)
    probabilities = [
        F.struct(
            F.lit(label).alias("label"),
            _sigmoid(prediction["log_odds"][label]).alias("chance"),
        )
        for label in base_rates
    ]
    path_stats = materialize(
        df.select(
            f"{prediction_col}.host",
            f"{prediction_col}.path",
            F.inline(F.array(probabilities)),
        )
        .groupBy("label", "host", "path")
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr("sum(chance) AS total"),
            F.expr("sum(chance * chance) AS squares"),
        )
    )
    components_by_label = {
        label: VarianceComponents(base_rate, 0.0, 0.0, 1.0)
        for label, base_rate in base_rates.items()
    }
    components_by_label |= estimate_variance_components(path_stats)
    all_priors, *other_priors = (
        _compute_path_priors(path_stats, label, components)
        for label, components in components_by_label.items()
    )
    for priors in other_priors:
        all_priors = all_priors.union(priors)
    sites = materialize(
        all_priors.groupBy("host", "path")
        .pivot("label", [*components_by_label])
        .agg(F.first("prior"))
    )
    delete_materialized(path_stats)

    site_col = get_unused_column_name(df, "site")
    site, output_cols = F.col(site_col), {}
    for label, components in components_by_label.items():
        log_odds, path, base_rate = (
            prediction["log_odds"][label],
            site[label],
            base_rates[label],
        )
        residual_sum = (
            path["total"] - _sigmoid(log_odds) - (path["n"] - 1) * path["mean"]
        )
        residual_weight = path["variance"] / (
            components.documents + (path["n"] - 1) * path["variance"]
        )
        prior = F.greatest(
            path["mean"] + residual_weight * residual_sum, F.lit(_MIN_PROBABILITY)
        )
        prior = F.least(prior, F.lit(1 - _MIN_PROBABILITY))
        log_odds_shift = F.log(prior / (1 - prior)) - math.log(
            base_rate / (1 - base_rate)
        )
        output_cols[f"{label}_evidence"] = _sigmoid(log_odds)
        output_cols[f"{label}_prior"] = prior
        output_cols[f"{label}_score"] = _sigmoid(log_odds + log_odds_shift)
    join_condition = (prediction["host"] == site["host"]) & (
        prediction["path"] == site["path"]
    )
    joined = df.join(
        sites.select(F.struct("*").alias(site_col)), join_condition, "left"
    )
    return joined.withColumns(output_cols).drop(site_col)
