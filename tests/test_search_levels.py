"""Tests that the backward pass shuffles each stored BFS level only for the step that reads it."""

from unittest.mock import patch

import pytest

from chainsift.graph.centrality import path_centralities
from chainsift.graph.shards import ShardedGraph
from chainsift.plans.lineage import materialise
from tests.support import make_graph, collect_ordered_column


def test_each_backward_step_receives_one_bfs_level(spark):
    original_compute = ShardedGraph.compute
    levels = []

    def compute_spy(shards, kernel, columns, messages_df, *args):
        if columns == ["writers"]:
            messages_df = materialise(messages_df)
            levels.append(
                set(messages_df.filter("kind > 0").toArrow()["kind"].to_pylist())
            )
        return original_compute(shards, kernel, columns, messages_df, *args)

    with patch.object(ShardedGraph, "compute", compute_spy):
        centralities_df = path_centralities(
            make_graph(spark, [("a", "b"), ("b", "c"), ("c", "d")])
        )
    assert collect_ordered_column(
        centralities_df, "betweenness_centrality"
    ) == pytest.approx([0, 2 / 3, 2 / 3, 0])
    assert levels == [{3}, {2}, {1}]
