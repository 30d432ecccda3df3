"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of passes grows with the logarithm of a component's size rather than with its diameter.
Each step is a per-node minimum plus a join, so a giant component does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.skew import skew_join
from canvass.sources.files import delete_materialized, materialize


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _contract_edges(edges: DataFrame) -> DataFrame:
    large_star = skew_join(
        edges, _find_min_neighbours(edges, "low"), "low", "left"
    ).selectExpr("high", "nvl(lowest, low) AS low")
    small_star = skew_join(
        large_star, _find_min_neighbours(large_star, "high"), "high"
    ).selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
    return small_star.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count(*) AS n"), F.expr("max(is_leaf) AS is_leaf")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").isEmpty()


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the lowest id in its connected component.

    `links` is an edge list with two id columns. Roots and isolated nodes are omitted.
    """
    ordered = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered.filter("high != low").distinct())
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_contract_edges(edges))
        delete_materialized(previous)
    return edges.toDF("node", "root")
