"""Tests for the shuffle overhead of skew joins."""

from canvass.operators.skew import skew_join


def test_skew_join_shuffle_bytes_stay_close_to_plain_join(cluster, shuffled):
    df = cluster.range(100_000).selectExpr("hex(hash(id)) AS key")
    lookup_df = cluster.range(100).selectExpr("hex(hash(id)) AS key")
    with shuffled("Bytes") as plain_join_bytes:
        expected = df.join(lookup_df, "key").count()
    with shuffled("Bytes") as skew_join_bytes:
        assert skew_join(df, lookup_df, "key").count() == expected
    assert skew_join_bytes.total() < 1.15 * plain_join_bytes.total()
