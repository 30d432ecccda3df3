"""Allocate candidates to jobs while capping the number of notifications per candidate.

The stable matching is unique, so deferred acceptance (Gale and Shapley, 1962) finds it: candidates
propose to their top-scoring jobs, and an oversubscribed job raises its cutoff. Only rejected
candidates propose again, so few pairs change after the first round.

If the number of rejections stops falling, a greedy fallback takes over. It range-partitions the
pairs by priority into slices of bounded size and scans them in parallel. Each scan accepts the
pairs that fit even if every pending pair in the earlier slices were accepted. The first pending
slice is always fully resolved, so even one long dependency chain takes at most one pass per slice.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.ordered import top_k
from canvass.operators.selection import select_top_per_job, get_contactable_pairs
from canvass.operators.skew import broadcast_if_small, bloom_semi_join, skew_join
from canvass.operators.worklist import listed_jobs
from canvass.settings import LIMIT
from canvass.sources.files import (
    materialize_with_metrics,
    delete_materialized,
    materialize,
    materialize_with_cleanup,
)
from canvass.sources.tables import Inputs, open_tables

DEFAULT_SLICE_SIZE = 1_000_000

# Deferred acceptance continues while rejections fall, on average, to this fraction in each round.
_PROGRESS_THRESHOLD = 0.8

_CUTOFF_COLS = (JOB_ID_COL, "bar_score", "bar_id")
_MEETS_CUTOFF_SQL = f"(score < bar_score OR score = bar_score AND {CANDIDATE_ID_COL} > bar_id) IS NOT TRUE"


def _priority_order() -> list[Column | str]:
    return [F.desc("score"), JOB_ID_COL, CANDIDATE_ID_COL]


def _select_frontier(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose job or candidate has capacity beyond its pending pairs in earlier slices."""
    with_spare = pairs
    for key, side in ((JOB_ID_COL, "job"), (CANDIDATE_ID_COL, "person")):
        prior_count_sql = f"sum(count) OVER (PARTITION BY {key} ORDER BY slice) - count"
        spare_capacity = (
            pairs.groupBy(key, "slice", f"{side}_room")
            .count()
            .selectExpr(
                key, "slice", f"{side}_room - ({prior_count_sql}) AS {side}_spare"
            )
        )
        with_spare = skew_join(
            with_spare,
            spare_capacity.filter(f"{side}_spare > 0"),
            [key, "slice"],
            "left",
        )
    return with_spare.fillna(0, ["job_spare", "person_spare"]).filter(
        "job_spare + person_spare > 0"
    )


def _walk_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that are guaranteed to fit. Undecided pairs still reserve capacity."""
    job_accepted, person_accepted, job_reserved, person_reserved = (
        Counter() for _ in range(4)
    )
    for batch in batches:
        rows = batch.select(
            [*PAIR_KEY_COLS, "job_room", "person_room", "job_spare", "person_spare"]
        )
        accepted_mask = []
        for job, person, job_capacity, person_capacity, job_spare, person_spare in zip(
            *rows.to_pydict().values()
        ):
            is_feasible = (
                job_accepted[job] < job_capacity
                and person_accepted[person] < person_capacity
            )
            is_guaranteed = (
                job_reserved[job] < job_spare and person_reserved[person] < person_spare
            )
            job_reserved[job] += is_feasible
            person_reserved[person] += is_feasible
            job_accepted[job] += is_guaranteed
            person_accepted[person] += is_guaranteed
            accepted_mask.append(is_guaranteed)
        yield batch.select([*PAIR_KEY_COLS, "score"]).filter(
            pa.array(accepted_mask, pa.bool_())
        )


def _get_remaining_pairs(pairs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Update capacities, then drop accepted pairs and those whose job or candidate is now full."""
    for key, capacity_col in (
        (JOB_ID_COL, "job_room"),
        (CANDIDATE_ID_COL, "person_room"),
    ):
        pairs = skew_join(pairs, accepted.groupBy(key).count(), key, "left")
        pairs = pairs.withColumn(
            capacity_col, F.expr(f"int({capacity_col} - nvl(count, 0))")
        ).drop("count")
        pairs = pairs.filter(f"{capacity_col} > 0")
    return pairs.join(accepted.select(*PAIR_KEY_COLS), PAIR_KEY_COLS, "left_anti")


def _allocate_greedily_in_slices(
    scored: DataFrame, per_job: int, per_person: int, n_slices: int
) -> DataFrame:
    capacity_exprs = (f"{per_job:d} AS job_room", f"{per_person:d} AS person_room")
    partitioned = scored.repartitionByRange(n_slices, *_priority_order())
    pairs = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS slice", *capacity_exprs)
    )
    results = []
    while True:
        frontier = _select_frontier(pairs).repartitionById(n_slices, "slice")
        accepted = frontier.sortWithinPartitions(*_priority_order()).mapInArrow(
            _walk_slice, scored.schema
        )
        results.append(materialize(accepted))
        previous_pairs, (pairs, metrics) = pairs, materialize_with_metrics(
            _get_remaining_pairs(pairs, results[-1]), n="count(*)"
        )
        delete_materialized(previous_pairs)
        if not metrics["n"]:
            return reduce(DataFrame.unionByName, results)


def _filter_by_cutoff(pairs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep pairs that meet their job's cutoff, or whose job has none."""
    return (
        skew_join(pairs, cutoffs, JOB_ID_COL, "left")
        .filter(_MEETS_CUTOFF_SQL)
        .select(*pairs.columns)
    )


def _run_deferred_acceptance(
    scored: DataFrame, per_job: int, per_person: int
) -> tuple[DataFrame, bool]:
    """Return (allocation, True) on convergence, or (still eligible pairs, False) on a stall."""
    tentative = proposals = materialize(
        top_k(scored, [CANDIDATE_ID_COL], _priority_order(), per_person).drop("pos")
    )
    cutoffs = (
        scored.select(JOB_ID_COL, "score", CANDIDATE_ID_COL)
        .toDF(*_CUTOFF_COLS)
        .limit(0)
    )
    for round_no in count():
        oversubscribed_jobs, excess = materialize_with_metrics(
            tentative.groupBy(JOB_ID_COL).count().filter(f"count > {per_job:d}"),
            n=f"sum(count - {per_job:d})",
        )
        if not excess["n"]:
            return tentative, True
        if not round_no:
            initial_excess = excess["n"]
        if excess["n"] > initial_excess * _PROGRESS_THRESHOLD**round_no:
            return _filter_by_cutoff(scored, cutoffs), False

        competing_pairs = bloom_semi_join(tentative, oversubscribed_jobs, JOB_ID_COL)
        last_accepted = select_top_per_job(competing_pairs, per_job).filter(
            f"pos = {per_job:d}"
        )
        all_cutoffs = cutoffs.union(
            last_accepted.select(JOB_ID_COL, "score", CANDIDATE_ID_COL)
        )
        highest_cutoffs = top_k(
            all_cutoffs, [JOB_ID_COL], [F.desc("bar_score"), "bar_id"], 1
        )
        cutoffs = broadcast_if_small(materialize(highest_cutoffs), *_CUTOFF_COLS)
        rejected = skew_join(competing_pairs, cutoffs, JOB_ID_COL).filter(
            f"NOT ({_MEETS_CUTOFF_SQL})"
        )

        eligible = _filter_by_cutoff(
            bloom_semi_join(scored, rejected, CANDIDATE_ID_COL), cutoffs
        )
        top_choices = top_k(
            eligible, [CANDIDATE_ID_COL], _priority_order(), per_person
        ).drop("pos")
        new_proposals = top_choices.join(
            bloom_semi_join(proposals, rejected, CANDIDATE_ID_COL),
            PAIR_KEY_COLS,
            "left_anti",
        )
        proposals = proposals.unionByName(materialize(new_proposals))
        tentative = _filter_by_cutoff(proposals, cutoffs)


def allocate(
    scores: DataFrame,
    per_job: int,
    per_person: int,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Accept distinct pairs in descending score order while their job and candidate have capacity.

    The result equals that of a sequential greedy scan. Each task scans at most about `slice_size`
    pairs, regardless of how they are connected, and there is at least one slice per core.
    """
    if min(per_job, per_person) < 1:
        return scores.select(*PAIR_KEY_COLS, "score").limit(0)

    def compute_allocation() -> DataFrame:
        scored, metrics = materialize_with_metrics(
            scores.select(*PAIR_KEY_COLS, "score"), n="count(*)"
        )
        pairs, converged = _run_deferred_acceptance(scored, per_job, per_person)
        n_cores = scores.sparkSession.sparkContext.defaultParallelism
        n_slices = max(metrics["n"] // slice_size + 1, n_cores)
        return (
            pairs
            if converged
            else _allocate_greedily_in_slices(pairs, per_job, per_person, n_slices)
        )

    return materialize_with_cleanup(compute_allocation)


def stable_allocation(
    spark: SparkSession, inputs: Inputs, limit: int = LIMIT, per_person: int = 3
) -> DataFrame:
    """Build each listed job's shortlist, with at most `per_person` notifications per candidate.

    Candidates are assigned to the jobs that score them highest. Other jobs fall back to their
    next-best candidates.
    """
    tables = open_tables(spark, inputs)
    allocation = allocate(
        get_contactable_pairs(tables, listed_jobs(tables)), limit, per_person
    )
    return select_top_per_job(allocation, limit).select(*PAIR_KEY_COLS, "pos", "score")
