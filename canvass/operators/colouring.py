"""Parallel edge colouring of a bipartite multigraph: edges sharing a node get different colours.

An edge's higher-degree endpoint is its `owner` and the other is its `guest`. In each pass, every
owner assigns its lowest free colours to its uncoloured edges by ranking both and joining on rank.
A hot node's edges therefore never conflict with each other and are never collected in one task. An
edge keeps its colour unless the guest already uses it or assigns it to another edge. Rejected edges
retry with more colours from a wider range each time, so few passes are needed.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.ordered import add_row_numbers
from canvass.operators.skew import (
    bloom_semi_join,
    replicate_rows,
    skew_join,
    sparse_join,
)
from canvass.sources.files import (
    materialize_with_metrics,
    delete_materialized,
    materialize,
)


def _orient_edges(
    edges: DataFrame, key_cols: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Return each `edge` with its `owner` and `guest` nodes and their degrees."""
    endpoints = edges.select(
        F.struct(*key_cols).alias("edge"),
        F.col(left_col).alias("a"),
        F.col(right_col).alias("b"),
    )
    with_degrees = endpoints
    for side in "ab":
        degrees = endpoints.groupBy(side).agg(F.count("*").alias(f"n_{side}"))
        with_degrees = skew_join(with_degrees, degrees, side)
    nodes_sql = ", ".join(
        f"struct(n_{side} AS degree, '{side}' || {side} AS node)" for side in "ab"
    )
    return with_degrees.selectExpr(
        "edge",
        f"greatest({nodes_sql}).node AS owner",
        f"greatest({nodes_sql}).degree AS owner_degree",
        f"least({nodes_sql}).node AS guest",
        f"least({nodes_sql}).degree AS guest_degree",
    )


def _explode_endpoints(coloured: DataFrame) -> DataFrame:
    return coloured.selectExpr("stack(2, owner, guest) AS node", "colour", "edge")


def _assign_initial_colours(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Return the materialized edges with a `colour` (null if rejected) and the rejected count `n`.

    No colour is in use yet, so each edge tries its rank within its owner. Conflicts are rare, and
    hashes identify the edges that may have one.
    """
    ranked = materialize(
        add_row_numbers(
            edges, ["owner"], [F.expr("xxhash64(edge, 0)"), "edge"], "colour"
        )
    )
    endpoints = _explode_endpoints(ranked).withColumn(
        "spot", F.xxhash64("node", "colour")
    )
    duplicate_hashes = endpoints.groupBy("spot").count().filter("count > 1")
    rejected = materialize(
        bloom_semi_join(endpoints, duplicate_hashes, "spot")
        .selectExpr(
            "edge", "edge != min(edge) OVER (PARTITION BY node, colour) AS lost"
        )
        .filter("lost")
        .distinct()
    )
    flagged = sparse_join(ranked, rejected, "edge")
    resolved = flagged.selectExpr(*edges.columns, "IF(lost, NULL, colour) AS colour")
    result = materialize_with_metrics(resolved, n="count_if(colour IS NULL)")
    delete_materialized(ranked, rejected)
    return result


def _propose_colours(
    uncoloured: DataFrame, used_colours: DataFrame, attempt: int
) -> DataFrame:
    """Propose for each uncoloured edge a `colour` unused at both endpoints, if one is found."""
    owner_colours, guest_colours = (
        bloom_semi_join(used_colours.toDF(endpoint, "colour"), uncoloured, endpoint)
        for endpoint in ("owner", "guest")
    )
    uncoloured = uncoloured.selectExpr(
        "*",
        f"least(guest_degree - 1, {min(8**attempt - 1, 2**62)}) AS extra",
        f"xxhash64(edge, {attempt}) AS draw",
    )
    owners = uncoloured.groupBy("owner").agg(
        F.expr("count(*) AS n_waiting"), F.expr("max(owner_degree + extra) AS highest")
    )
    palettes = replicate_rows(owners, "highest", "colour").select("owner", "colour")
    free_colours = palettes.join(owner_colours, ["owner", "colour"], "left_anti")
    combined = uncoloured.unionByName(
        free_colours.selectExpr("*", "colour AS draw"), allowMissingColumns=True
    )
    combined = combined.withColumn("is_edge", F.col("colour").isNull())
    ranked = add_row_numbers(combined, ["owner", "is_edge"], ["draw", "edge"], "rank")

    # Each edge tries the free colour at its own rank, then some at offsets in strides of `n_waiting`.
    num_strides_sql = "ceil(extra / n_waiting)"
    candidate_colours = (
        skew_join(ranked.filter("is_edge").drop("colour"), owners, "owner")
        .selectExpr(
            "*",
            f"explode(sequence(0, least({num_strides_sql}, {2 << min(attempt, 20)}))) AS try_no",
        )
        .withColumn(
            "lap",
            F.expr(
                f"IF(try_no = 0, 0, (pmod(draw, {num_strides_sql}) + try_no) % {num_strides_sql} + 1)"
            ),
        )
        .withColumn("rank", F.expr("rank + lap * n_waiting"))
        .join(
            ranked.filter("NOT is_edge").select("owner", "rank", "colour"),
            ["owner", "rank"],
        )
        .filter("colour < owner_degree + guest_degree")
        .join(guest_colours, ["guest", "colour"], "left_anti")
    )
    return candidate_colours.groupBy("edge", "owner", "guest").agg(
        F.expr("min_by(colour, try_no) AS colour")
    )


def _resolve_colour_conflicts(proposals: DataFrame) -> DataFrame:
    """Keep the proposals that have the lowest edge key for their colour at both endpoints."""
    min_edges = (
        _explode_endpoints(proposals)
        .groupBy("node", "colour")
        .agg(F.min("edge").alias("edge"))
    )
    return min_edges.groupBy("edge", "colour").count().filter("count = 2").drop("count")


def colour_edges(
    edges: DataFrame,
    key_cols: Sequence[str],
    left_col: str,
    right_col: str,
    output_col: str,
) -> DataFrame:
    """Add a colour in `output_col` that differs between rows sharing `left_col` or `right_col`.

    Colours are consecutive integers from 1. An edge's colour is less than the sum of its endpoints'
    degrees, so the number of colours is under twice the maximum degree, and close to the maximum
    degree when that node's degree far exceeds its neighbours'. `key_cols` must uniquely identify
    each row, and the key and endpoint columns must not be null. The result is deterministic.
    """
    oriented = materialize(_orient_edges(edges, key_cols, left_col, right_col))
    pass_result, metrics = _assign_initial_colours(oriented)
    delete_materialized(oriented)
    pass_results = [pass_result]
    for attempt in count(1):
        coloured = reduce(DataFrame.unionByName, pass_results).filter(
            "colour IS NOT NULL"
        )
        if not metrics["n"]:
            break
        uncoloured = pass_result.filter("colour IS NULL").drop("colour")
        accepted = _resolve_colour_conflicts(
            _propose_colours(
                uncoloured, _explode_endpoints(coloured).drop("edge"), attempt
            )
        )
        pass_result, metrics = materialize_with_metrics(
            uncoloured.join(accepted, "edge", "left"), n="count_if(colour IS NULL)"
        )
        pass_results.append(pass_result)

    dense_ranks = add_row_numbers(
        coloured.select("colour").distinct(), [], ["colour"], "rank"
    )
    renumbered = materialize(dense_ranks.filter("rank != colour"))
    colours = materialize(
        sparse_join(coloured, renumbered, "colour").selectExpr(
            "edge.*",
            "substr(least(owner, guest), 2) AS _one",
            "substr(greatest(owner, guest), 2) AS _other",
            f"nvl(rank, colour) AS {output_col}",
        )
    )
    delete_materialized(renumbered, *pass_results)
    non_key_dtypes = {
        column: dtype for column, dtype in edges.dtypes if column not in key_cols
    }
    if non_key_dtypes == {left_col: "string", right_col: "string"}:
        # Both non-key columns can be recovered from the node ids, which avoids a join.
        return colours.withColumnsRenamed(
            {"_one": left_col, "_other": right_col}
        ).select(*key_cols, *non_key_dtypes, output_col)
    return edges.join(colours.drop("_one", "_other"), list(key_cols))
