"""Test that small edge tables use few partitions, regardless of the shuffle partition setting."""

from chainsift.plans.joins import Adjacency
from tests.support import settings

MANY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
}


def test_cached_partition_count_scales_with_edge_count(spark):
    edges_df = spark.range(120_000).selectExpr("id AS node", "id + 1 AS dst")
    with settings(spark, MANY_PARTITIONS_CONF), Adjacency(
        edges_df, "node"
    ) as adjacency:
        joined_df = adjacency.join(spark.range(3).toDF("node"))
        assert sorted(joined_df.collect()) == [(0, 1), (1, 2), (2, 3)]
        assert joined_df.rdd.getNumPartitions() == 3
