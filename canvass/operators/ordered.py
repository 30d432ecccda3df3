"""Skew-resistant ranks, running totals, previous values and queue start times.

A window partitioned by job or by run sorts all of that group's rows on one core, and a single
group may hold a third of a table. These operators compute the same results in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.sources.files import checkpoint_dataframe

SortOrder = Sequence[Column | str]

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _split_into_slices(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, exprs: Mapping[str, str]
) -> DataFrame:
    """Range-partition into `_slice`s, adding an increasing `_place` and `exprs` as `_own_<name>`."""
    return checkpoint_dataframe(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .selectExpr(
            "*",
            *([] if group_cols else ["true AS _all"]),
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
            *(f"{expr} AS _own_{name}" for name, expr in exprs.items()),
        )
    )


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, str] | None = None,
    lasts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add columns that aggregate over the preceding rows in each row's group.

    `sums` and `lasts` map new column names to SQL expressions. `sums` gives the total over the
    preceding rows, or 0 for the first row. `lasts` gives the last non-null value among them. Empty
    `group_cols` treats the whole table as one group. `order` should not leave large sets of ties.

    The table is range-partitioned by (group, order), so a large group spans many slices. Each slice
    is scanned independently and then adjusted by its group's carry-over from preceding slices. Only
    a slice's first group can start in an earlier slice, so there is at most one carry-over row per
    slice, and these rows are safe to broadcast.
    """
    sums, lasts = sums or {}, lasts or {}
    keys = list(group_cols) or ["_all"]
    keys_sql = ", ".join(keys)
    sliced_df = _split_into_slices(df, group_cols, order, {**sums, **lasts})

    slice_window = (
        f"OVER (PARTITION BY {keys_sql} ORDER BY _slice {_PRECEDING_ROWS_FRAME})"
    )
    carry_df = (
        sliced_df.groupBy("_slice", *keys)
        .agg(
            *(F.expr(f"sum(_own_{name}) AS _own_{name}") for name in sums),
            *(
                F.expr(
                    f"max_by(_own_{name}, nvl2(_own_{name}, _place, NULL)) AS _own_{name}"
                )
                for name in lasts
            ),
        )
        .selectExpr(
            *(f"{key} AS _for_{key}" for key in ["_slice", *keys]),
            f"count(*) {slice_window} AS _n_earlier",
            *(f"sum(_own_{name}) {slice_window} AS _brought_{name}" for name in sums),
            *(
                f"last(_own_{name}, true) {slice_window} AS _brought_{name}"
                for name in lasts
            ),
        )
        .filter("_n_earlier > 0")
    )

    row_window = f"OVER (PARTITION BY _slice, {keys_sql} ORDER BY _place {_PRECEDING_ROWS_FRAME})"
    scanned_df = sliced_df.selectExpr(
        "*",
        *(f"sum(_own_{name}) {row_window} AS {name}" for name in sums),
        *(f"last(_own_{name}, true) {row_window} AS {name}" for name in lasts),
    )
    join_condition = " AND ".join(f"{key} <=> _for_{key}" for key in ["_slice", *keys])
    return scanned_df.join(
        F.broadcast(carry_df), F.expr(join_condition), "left"
    ).selectExpr(
        *df.columns,
        *(f"nvl({name}, 0) + nvl(_brought_{name}, 0) AS {name}" for name in sums),
        *(f"nvl({name}, _brought_{name}) AS {name}" for name in lasts),
    )


def add_queue_start_times(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    ready_time: str,
    duration: str,
    output_col: str,
) -> DataFrame:
    """Add each row's start time, treating each group as a single-server queue processed in order.

    A row starts once its `ready_time` is reached and the previous row has run for its `duration`.
    Both are SQL expressions that must evaluate to non-null integers.

    This is a prefix scan in the max-plus algebra. If the server is free at time t, a contiguous
    block of rows finishes at max(t, lead) + work, where `work` is its total duration and `lead` is
    the maximum of each row's ready time minus the work preceding it. Each slice is scanned
    independently, and the same scan over the slices' (lead, work) pairs gives the time at which the
    server becomes free for each slice.
    """
    keys = list(group_cols) or ["_all"]

    def prefix_scan(
        input_df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} {_PRECEDING_ROWS_FRAME})"
        cumulative_df = input_df.selectExpr(
            "*", f"nvl(sum(_own_busy) {window}, 0) AS _work"
        )
        return cumulative_df.selectExpr(
            "*", f"_work + max(_own_ready - _work) {window} AS _free"
        )

    slice_keys = ["_slice", *keys]
    scanned_df = prefix_scan(
        _split_into_slices(
            df, group_cols, order, {"ready": ready_time, "busy": duration}
        ),
        slice_keys,
        "_place",
    )
    slice_summaries = scanned_df.groupBy(*slice_keys).agg(
        F.expr("max(_own_ready - _work) AS _own_ready"),
        F.expr("sum(_own_busy) AS _own_busy"),
    )
    carry_df = (
        prefix_scan(slice_summaries, keys, "_slice")
        .filter("_free IS NOT NULL")
        .selectExpr(
            *(f"{key} AS _for_{key}" for key in slice_keys), "_free AS _brought"
        )
    )
    join_condition = " AND ".join(f"{key} <=> _for_{key}" for key in slice_keys)
    return scanned_df.join(
        F.broadcast(carry_df), F.expr(join_condition), "left"
    ).selectExpr(
        *df.columns, f"greatest(_own_ready, _free, _brought + _work) AS {output_col}"
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, as a bigint column."""
    return add_running_aggregates(
        df, group_cols, order, sums={output_col: "1"}
    ).withColumn(output_col, F.expr(f"{output_col} + 1"))


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    output_col: str = "pos",
) -> DataFrame:
    """Keep each group's first `k` rows, numbered from 1 in an int column.

    For `k` up to the window group limit threshold, Spark limits each group to `k` rows per task
    before the shuffle, which keeps hot groups small. Above it, Spark would shuffle the whole group
    to one task, so `add_row_numbers` is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn(output_col, row_number).filter(f"{output_col} <= {k:d}")
    top_df = add_row_numbers(df, group_cols, order, output_col).filter(
        f"{output_col} <= {k:d}"
    )
    return top_df.withColumn(output_col, F.col(output_col).cast("int"))
