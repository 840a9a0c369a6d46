"""Tests that minimum propagation excludes converged nodes from later iterations."""

from unittest.mock import patch

from pyspark.sql.functions import col

from chainsift.graph import propagation
from chainsift.plans.lineage import pin_measured, row_count
from chainsift.sources.tables import create_small_table
from tests.support import collect_column_by_key, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_long_chain_does_not_keep_converged_nodes_active(spark):
    star = [(0, node, 1) for node in range(100, 400)]
    chain = [(node, node + 1, 1) for node in range(9)]
    rows = [*star, *chain, (0, 9, 50), (8, 100, 1)]
    edges_df = create_small_table(spark, rows, "node long, dst long, w long")
    initial_df = create_small_table(spark, [(0, 0)], "node long, cost long")
    state_sizes = []

    def pin_measured_spy(df, **aggregations):
        state_df, metrics = pin_measured(df, **aggregations)
        state_sizes.append(row_count(state_df))
        return state_df, metrics

    with settings(spark, NO_BROADCAST_CONF), patch.object(
        propagation, "pin_measured", pin_measured_spy
    ):
        costs_df = propagation.propagate_minimum(
            edges_df, initial_df, cost=col("cost") + col("w")
        )
    expected = {node: node for node in range(10)} | dict.fromkeys(range(100, 400), 1)
    assert collect_column_by_key(costs_df, "cost", "node") == expected
    assert max(state_sizes[1:]) < 10
