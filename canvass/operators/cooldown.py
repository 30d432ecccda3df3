"""Rate-limit sends per candidate: allow the first, then the next one after each cooldown ends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL
from canvass.operators.ordered import add_running_aggregates
from canvass.operators.skew import skew_join
from canvass.sources.files import (
    materialize_with_metrics,
    delete_materialized,
    materialize,
)

COOLDOWN_DAYS = 7


def _find_next_allowed_times(times: DataFrame, cooldown_us: int) -> DataFrame:
    """Pair each time `at` with `next`, the candidate's first time at least `cooldown_us` later."""
    events_sql = (
        f"stack(2, at, false, at + {cooldown_us:d}, true) AS (moment, wait_ends)"
    )
    events = times.selectExpr("*", events_sql)
    latest_first = [F.desc("moment"), "wait_ends"]
    send_time_sql = "IF(wait_ends, NULL, at)"
    with_next = add_running_aggregates(
        events, [CANDIDATE_ID_COL], latest_first, lasts={"next": send_time_sql}
    )
    return with_next.filter("wait_ends AND next IS NOT NULL").select(
        CANDIDATE_ID_COL, "at", "next"
    )


def compute_allowed_times(times: DataFrame, cooldown_us: int) -> DataFrame:
    """Return each candidate's sorted `allowed` times, given send times `at` in microseconds.

    The allowed times are the chain of successors from the candidate's first time. The chain is
    traversed by pointer doubling, so years of weekly sends take eight passes and a candidate's
    input times are never collected in one task.
    """
    times = times.select(CANDIDATE_ID_COL, "at").distinct()
    reached = times.groupBy(CANDIDATE_ID_COL).agg(F.min("at").alias("at"))
    jumps, metrics = materialize_with_metrics(
        _find_next_allowed_times(times, cooldown_us), n="count(*)"
    )
    temp_dfs = [jumps]
    while metrics["n"]:
        reached = reached.join(jumps, [CANDIDATE_ID_COL, "at"], "left").selectExpr(
            CANDIDATE_ID_COL, "explode(array_compact(array(at, next))) AS at"
        )
        doubled_jumps = skew_join(
            jumps,
            jumps.toDF(CANDIDATE_ID_COL, "next", "further"),
            [CANDIDATE_ID_COL, "next"],
        )
        jumps, metrics = materialize_with_metrics(
            doubled_jumps.selectExpr(CANDIDATE_ID_COL, "at", "further AS next"),
            n="count(*)",
        )
        temp_dfs.append(jumps)
    sorted_times = F.expr("sort_array(collect_list(at)) AS allowed")
    allowed = materialize(reached.groupBy(CANDIDATE_ID_COL).agg(sorted_times))
    delete_materialized(*temp_dfs)
    return allowed
