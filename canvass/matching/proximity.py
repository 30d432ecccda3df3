"""Rank applicants by graph proximity to the jobs on the open worklist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL
from canvass.operators.exclusions import applicants
from canvass.operators.skew import skew_join
from canvass.operators.worklist import listed_jobs, filter_by_jobs
from canvass.sources.files import checkpoint_dataframe, delete_materialized, materialize
from canvass.sources.tables import Inputs, open_tables

# Iterations within one query plan reuse the shuffled edges. Weights are materialized between plans.
_CHECKPOINT_INTERVAL = 5


def _index_nodes(pairs: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Return each distinct id with its degree and a compact surrogate key for use in shuffles."""
    degrees = pairs.groupBy(id_col).agg(F.expr(f"count(*) AS {index_col}_edges"))
    return checkpoint_dataframe(
        degrees.withColumn(index_col, F.monotonically_increasing_id())
    )


def _distribute_weights(
    weights: DataFrame, edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Split each source node's weight equally across its edges."""
    return skew_join(edges, weights, src_col).selectExpr(
        dst_col, f"weight / {src_col}_edges AS weight"
    )


def worklist_proximity_rank(
    spark: SparkSession, inputs: Inputs, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Weight every applicant using a random walk that restarts at the listed jobs.

    This is personalised PageRank on the job-applicant graph. Each listed job with applicants is
    seeded with a weight of 1, and the applicants' weights sum to the total seed weight.
    """
    tables = open_tables(spark, inputs)
    pairs = materialize(applicants(tables))
    jobs = _index_nodes(pairs, JOB_ID_COL, "job")
    candidates = _index_nodes(pairs, CANDIDATE_ID_COL, "person")
    edges = checkpoint_dataframe(
        skew_join(
            skew_join(pairs, jobs, JOB_ID_COL), candidates, CANDIDATE_ID_COL
        ).drop(JOB_ID_COL, CANDIDATE_ID_COL)
    )
    seeds = checkpoint_dataframe(
        filter_by_jobs(jobs, listed_jobs(tables)).selectExpr("job", "1D AS weight")
    )
    restart_weights = seeds.selectExpr("job", f"1 - {damping}D AS weight")
    weight_sum = F.expr("sum(weight) AS weight")

    candidate_weights = (
        _distribute_weights(seeds, edges, "job", "person")
        .groupBy("person")
        .agg(weight_sum)
    )
    checkpoints = []
    for step in range(1, steps):
        if step % _CHECKPOINT_INTERVAL == 0:
            checkpoints.append(candidate_weights := materialize(candidate_weights))
            delete_materialized(*checkpoints[:-1])
        contributions = _distribute_weights(candidate_weights, edges, "person", "job")
        damped = contributions.selectExpr("job", f"{damping}D * weight AS weight")
        job_weights = damped.unionByName(restart_weights).groupBy("job").agg(weight_sum)
        candidate_weights = (
            _distribute_weights(job_weights, edges, "job", "person")
            .groupBy("person")
            .agg(weight_sum)
        )
    return (
        candidates.join(candidate_weights, "person", "left")
        .select(CANDIDATE_ID_COL, "weight")
        .fillna(0)
    )
