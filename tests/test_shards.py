"""Tests for the row counts and memory usage of message exchanges between shards."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from chainsift.graph.shards import (
    ShardedGraph,
    build_messages,
    build_direct_messages,
    decode_messages,
)
from chainsift.plans.lineage import materialise, row_count


def test_exchange_sends_at_most_one_row_per_shard_pair(spark):
    edges_df = spark.range(2000).selectExpr(
        "id AS src", "(id * 7 + 1) % 2000 AS dst", "1 AS weight"
    )

    def send_messages(_, rows, __):
        targets = rows.filter(rows["readers"].is_valid())
        return build_messages(
            0, targets, "readers", targets["node"].to_numpy()[:, None] * 0.5
        )

    def receive_messages(_, rows, inbox):
        nodes, payloads = decode_messages(inbox, 0, np.float64)
        return pa.table({"used": rows["node"], "heard": nodes, "half": payloads[:, 0]})

    with ShardedGraph(spark.range(2000).toDF("node"), edges_df) as shards:
        messages_df = materialise(shards.compute(send_messages, ["readers"]))
        received_rows = shards.compute(
            receive_messages, [], messages_df, "used long, heard long, half double"
        ).collect()
    assert len(received_rows) == 4000
    assert all(row.used == row.heard == 2 * row.half for row in received_rows)
    assert row_count(messages_df) <= shards.count**2


def test_rejects_edge_to_unknown_node(spark):
    edges_df = spark.range(8).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    with ShardedGraph(spark.range(8).toDF("node"), edges_df) as shards:
        nodes_df = shards.compute(
            lambda _, rows, __: rows.select(["node"]), [], schema="node long"
        )
        with pytest.raises(PythonException, match="both ends of every edge"):
            nodes_df.collect()


def test_decode_messages_avoids_copying_entire_inbox():
    rng = np.random.default_rng(0)
    nodes = rng.permutation(40_000)
    payloads = rng.normal(size=(40_000, 64))
    inbox = pa.concat_tables(
        [build_direct_messages(kind, nodes * 0, nodes, payloads) for kind in (1, 0)]
    )
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        payloads_match = np.array_equal(
            decode_messages(inbox, 0, np.float64)[1], payloads[nodes.argsort()]
        )
    finally:
        pa.set_memory_pool(default_pool)
    assert payloads_match
    assert tracking_pool.max_memory() < payloads.nbytes / 2


def test_first_exchange_keeps_each_shard_in_its_own_partition(spark):
    edges_df = spark.range(8).selectExpr(
        "id AS src", "(id + 1) % 8 AS dst", "1 AS weight"
    )
    with ShardedGraph(spark.range(8).toDF("node"), edges_df) as shards:
        messages_df = spark.range(8).select(shards.home("id").alias("shard"), "id")
        received_df = shards.compute(
            lambda _, __, inbox: inbox.select(["id"]), [], messages_df, "id long"
        )
        node_partitions = sorted(
            received_df.selectExpr("id", "spark_partition_id()").collect()
        )
    assert node_partitions == [(node, node % shards.count) for node in range(8)]
