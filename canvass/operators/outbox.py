"""Build the outbox: one routed notification per candidate, with a sequence number and earliest send time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, ROUTING_COLS
from canvass.functions.jsontext import encode_payload
from canvass.functions.times import SECOND_US
from canvass.operators.ordered import add_running_aggregates
from canvass.operators.responses import explode_lists
from canvass.operators.skew import skew_join
from canvass.settings import GAP_SECONDS


def attach_routing(candidate_lists: DataFrame, worklist: DataFrame) -> DataFrame:
    """Join known worklist entries to their `candidate_ids`, dropping entries without a list."""
    valid_lists = candidate_lists.filter("candidate_ids IS NOT NULL").select(
        JOB_ID_COL, "candidate_ids"
    )
    if not valid_lists.isStreaming:
        # Spark estimates arrays at one element, so it could broadcast 100x its size threshold.
        valid_lists = valid_lists.hint("merge")
    return skew_join(
        worklist.filter("known").drop("known", "n_rows"), valid_lists, JOB_ID_COL
    )


def notifications(routed_df: DataFrame) -> DataFrame:
    """Explode each routed list into one row per candidate, with the webhook JSON payload as `body`.

    The webhook calls the field `candidate_ids` although it takes a single id.
    """
    body = encode_payload(
        F.col(CANDIDATE_ID_COL).alias("candidate_ids"), JOB_ID_COL, *ROUTING_COLS
    )
    if not routed_df.isStreaming:
        # Exploding multiplies the data volume, so the input has too few partitions for the output.
        routed_df = routed_df.repartition(
            routed_df.sparkSession.sparkContext.defaultParallelism
        )
    return explode_lists(routed_df).withColumn("body", body)


def build_outbox(
    routed_df: DataFrame, start_time: datetime, gap_seconds: float = GAP_SECONDS
) -> DataFrame:
    """Build notifications with a zero-based `seq`, scheduled `gap_seconds` apart from `start_time`.

    Rows are ordered by run, worklist position and list position. Only one row per job is ranked:
    `first_seq` is the total length of all preceding lists, and the job's `seq` values start there.
    """
    offsets_df = add_running_aggregates(
        routed_df, [], ["run_id", "job_pos"], sums={"first_seq": "size(candidate_ids)"}
    )
    delay_us = F.col("seq") * round(gap_seconds * SECOND_US)
    return (
        notifications(offsets_df)
        .selectExpr("*", "first_seq + pos - 1 AS seq")
        .withColumn(
            "not_before",
            F.timestamp_micros(F.unix_micros(F.lit(start_time)) + delay_us),
        )
    )


def assign_waves(outbox: DataFrame, wave_size: int, lanes: int) -> DataFrame:
    """Assign each notification a `lane` and a zero-based `wave` of about `wave_size` sends.

    Lanes get equal contiguous ranges of the outbox, split on job boundaries. Each wave takes the
    same number of sends from every lane, so no lane's time slots go unused. All lanes may start
    at the same time.
    """
    min_seq, max_seq, start_us = outbox.selectExpr(
        "nvl(min(first_seq), 0)",
        "nvl(max(seq), 0)",
        "nvl(min(unix_micros(not_before)), 0)",
    ).first()
    lane = F.expr(f"(first_seq - {min_seq}) * {lanes:d} DIV {max_seq - min_seq + 1}")
    numbered_df = add_running_aggregates(
        outbox.withColumn("lane", lane), ["lane"], ["seq"], sums={"turn": "1"}
    )
    wave = F.expr(f"turn * {lanes:d} DIV {max(wave_size, lanes):d}")
    start_time = F.timestamp_micros(F.lit(start_us))
    return numbered_df.withColumns({"wave": wave, "not_before": start_time}).drop(
        "turn"
    )
