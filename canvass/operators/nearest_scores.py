"""Nearest-neighbour matching of rows, by score, to the controls still available on each row's day.

Each control is available until a given day. To avoid comparing a row with every control in its
group, the range "on or after that day" is split into aligned spans of 1, 2, 4, ... days, as in a
Fenwick tree. A row shares exactly one span with each control available to it. Within a span, the
nearest control is the previous or next one in score order.

A normal-sized group is shuffled once, then expanded to spans and scanned within its partition. Only
skewed groups are split into slices, which requires several shuffles of all their spans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.ordered import add_running_aggregates
from canvass.operators.skew import bloom_semi_join, skew_join
from canvass.sources.files import materialize_with_metrics, materialize

# Groups with more rows and controls than this are treated as skewed. Does not affect results.
CROWDED_ABOVE = 200_000

_CONTROL_STRUCT_SQL = "IF(day IS NULL, struct(score, control), NULL)"


def _expand_to_spans(
    points: DataFrame, group_cols: Sequence[str], levels: int
) -> DataFrame:
    """Emit each control once per 1 bit in `days`, and each query row once per 0 bit.

    `span` holds the bits above that `level`. One number exceeds another if and only if it has a 1
    where the other has a 0 and all higher bits match. Among controls with the same span and score,
    only the smallest is kept.
    """
    return (
        points.selectExpr("*", f"explode(sequence(0, {levels})) AS level")
        .filter("getbit(days, level) = int(day IS NULL)")
        .groupBy(
            *group_cols,
            "level",
            F.expr("shiftright(days, level + 1) AS span"),
            "score",
            "day",
        )
        .agg(F.min("control").alias("control"))
    )


def _scan_neighbours(df: DataFrame, span_cols: Sequence[str]) -> DataFrame:
    """Find each row's nearest control (`next`) and second-nearest score (`further`) on each side."""
    is_query = F.col("day").isNotNull()
    for side, score_order in (("below", F.asc("score")), ("above", F.desc("score"))):
        window = Window.partitionBy(*span_cols).orderBy(score_order, "day")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        df = df.withColumn(
            side, F.last(F.expr(_CONTROL_STRUCT_SQL), True).over(preceding_window)
        )
        second_score = F.last(F.when(~is_query, F.col(f"{side}.score")), True).over(
            preceding_window
        )
        df = df.withColumn(f"far_{side}", second_score)
    unpivot_sql = "stack(2, below, far_below, above, far_above) AS (next, further)"
    return df.filter(is_query).selectExpr("*", unpivot_sql).filter("next IS NOT NULL")


def _scan_neighbours_sliced(df: DataFrame, span_cols: Sequence[str]) -> DataFrame:
    """Like `_scan_neighbours`, for spans that are too large for one task."""
    is_query = F.col("day").isNotNull()
    df = add_running_aggregates(
        df, span_cols, ["score", is_query], lasts={"below": _CONTROL_STRUCT_SQL}
    )
    df = materialize(
        add_running_aggregates(
            df,
            span_cols,
            [F.desc("score"), is_query],
            lasts={"above": _CONTROL_STRUCT_SQL},
        )
    )
    neighbours = df.selectExpr(
        *span_cols, "score", "day", "stack(2, -1, below, 1, above) AS (side, next)"
    )
    control_neighbours = neighbours.filter(~is_query).selectExpr(
        *span_cols, "side", "score AS at", "next.score AS further"
    )
    query_neighbours = neighbours.filter(
        is_query & F.col("next").isNotNull()
    ).selectExpr("*", "next.score AS at")
    return skew_join(query_neighbours, control_neighbours, [*span_cols, "side", "at"])


def match_nearest_controls(
    df: DataFrame, controls: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the available `control` with the nearest score in each row's group, and the score `gap`.

    The gap is the absolute difference in double precision. Ties resolve to the smallest `control`.
    Both columns are null if no control is available.

    Args:
        df: Query rows with `group_cols`, a finite `score` and a `day`, all non-null.
        controls: Rows with `group_cols`, a finite `score`, the last available day as `until`
            (null if always available), and an arbitrary `control` value to return.
        group_cols: The columns that identify a group.
    """
    query_cols = [*group_cols, "score", "day"]
    min_day, max_day = df.selectExpr(
        "nvl(min(unix_date(day)), 0)", "nvl(max(unix_date(day)), 0)"
    ).first()
    levels = (max_day - min_day).bit_length()
    expiry_sql = f"IF(unix_date(until) < {max_day}, unix_date(until) - ({min_day}) + 1, {1 << levels})"
    eligible_controls = controls.filter(
        f"until IS NULL OR unix_date(until) >= {min_day}"
    )
    eligible_controls = bloom_semi_join(eligible_controls, df, group_cols[0])
    query_points = df.selectExpr(
        *query_cols, f"bigint(unix_date(day) - ({min_day})) AS days"
    )
    control_points = eligible_controls.selectExpr(
        *group_cols, "score", "control", f"bigint({expiry_sql}) AS days"
    )
    points = query_points.unionByName(control_points, allowMissingColumns=True)
    span_cols = [*group_cols, "level", "span"]
    group_sizes = points.groupBy(*group_cols).count()
    skewed_groups, skew_metrics = materialize_with_metrics(
        group_sizes.filter(f"count > {CROWDED_ABOVE}"), n="count(*)"
    )

    unskewed_points = points.join(
        F.broadcast(skewed_groups), list(group_cols), "left_anti"
    ).repartition(*group_cols)
    neighbours = _scan_neighbours(
        _expand_to_spans(unskewed_points, group_cols, levels), span_cols
    ).select(*query_cols, "next", "further")
    if skew_metrics["n"]:
        skewed_points = points.join(
            F.broadcast(skewed_groups), list(group_cols), "left_semi"
        )
        skewed_neighbours = _scan_neighbours_sliced(
            _expand_to_spans(skewed_points, group_cols, levels), span_cols
        )
        neighbours = neighbours.union(skewed_neighbours.select(*neighbours.columns))
    gap_exprs = (
        "abs(score - next.score) AS gap",
        "abs(score - further) = gap AS blurred",
    )
    neighbour_gaps, tie_metrics = materialize_with_metrics(
        neighbours.selectExpr(*query_cols, "next.control", *gap_exprs),
        n="count_if(blurred)",
    )

    matches = neighbour_gaps.select(*query_cols, "gap", "control")
    # Rounding can give several scores on one side the same gap. Compare all controls only for those rows.
    if tie_metrics["n"]:
        tied_queries = (
            neighbour_gaps.filter("blurred").select(*query_cols, "gap").distinct()
        )
        group_controls = bloom_semi_join(
            eligible_controls, tied_queries, group_cols[0]
        ).withColumnRenamed("score", "at")
        tied_matches = tied_queries.join(group_controls, list(group_cols)).filter(
            "abs(score - at) = gap AND (until < day) IS NOT TRUE"
        )
        matches = matches.union(tied_matches.select(*matches.columns))
    best_matches = matches.groupBy(*query_cols).agg(
        F.expr("min(struct(gap, control)) AS best")
    )
    return skew_join(df, best_matches, query_cols, "left").select(*df.columns, "best.*")
