"""Tests for joining routing information to candidate lists."""

from canvass.operators.outbox import attach_routing
from tests.cluster import get_operators_above_scan


def test_candidate_lists_are_not_broadcast(spark, output):
    jobs_df = spark.range(50_000).selectExpr(
        "string(id) AS job_global_id", "true AS known"
    )
    ids_expr = "transform(sequence(1, 100), n -> string(n)) AS candidate_ids"
    spark.range(200).selectExpr("string(id) AS job_global_id", ids_expr).write.parquet(
        output
    )
    routed_df = attach_routing(spark.read.parquet(output), jobs_df)
    assert len(routed_df.collect()) == 200
    operators = get_operators_above_scan(routed_df, "candidate_ids")
    assert operators and "BroadcastExchange" not in operators
