"""Tests for the invariants of train/validation splits, non-edge sampling and neighbour sampling."""

import itertools
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql.functions import format_string

from chainsift.graph.model import WalletGraph
from chainsift.learning.sampling import (
    NeighbourSampler,
    sample_non_edges,
    split_wallets,
)
from tests import brute_force
from tests.support import collect_column_by_key, make_graph

EDGES = [
    *brute_force.generate_random_edges(wallets=30, count=150, seed=2),
    ("w001", "sink", 0),
]
NAMES, COUNTS = brute_force.to_adjacency_matrix(edge[:2] for edge in EDGES)


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(spark, EDGES)


def test_split_is_exact_uniform_and_deterministic(spark):
    wallets_df = spark.range(1003).select(
        format_string("0x%04d", "id").alias("address")
    )
    split_by_address = collect_column_by_key(split_wallets(wallets_df), "split")
    assert Counter(split_by_address.values()) == {"train": 802, "val": 201}
    assert (
        360
        < [split for _, split in sorted(split_by_address.items())][:500].count("train")
        < 440
    )
    assert (
        collect_column_by_key(split_wallets(wallets_df.repartition(7)), "split")
        == split_by_address
    )


@pytest.mark.usefixtures("any_size")
def test_edge_addresses_are_resolved_once_across_batches(graph):
    edges_df = graph.parallel_edges()
    sampler = NeighbourSampler(graph.index, edges_df, batch_seeds=2, fan_outs=(5, 5))
    expected = Counter(graph.name_nodes(sampler.draw([0]), "src", "dst").collect())
    original_name_nodes = WalletGraph.name_nodes
    with patch.object(
        WalletGraph, "name_nodes", autospec=True, side_effect=original_name_nodes
    ) as name_nodes_spy:
        assert Counter(sampler.draw_named([0], graph).collect()) == expected
    resolved_row_count = sum(
        call.args[1].count() for call in name_nodes_spy.call_args_list
    )
    assert resolved_row_count == edges_df.count() + graph.size < expected.total()


def test_sampling_dense_graph_returns_all_non_edges(spark):
    assert sorted(
        sample_non_edges(make_graph(spark, ["ab", "ab", "ba", "ac", "cb"])).collect()
    ) == [
        (1, 2),
        (2, 0),
    ]
    assert sample_non_edges(make_graph(spark, ["ab", "ba"])).isEmpty()


@pytest.mark.usefixtures("any_size")
def test_batches_expand_each_frontier_node_once(graph):
    fan_outs = (4, 3, 2)
    sampler = NeighbourSampler(graph.index, graph.parallel_edges(), 4, fan_outs)
    rows = sampler.draw([1, 2]).collect()
    assert len(set(rows)) == len(rows)
    batches = defaultdict(list)
    seeds = defaultdict(list)
    for row in rows:
        batches[row.epoch, row.batch_no].append(row)
    for (epoch, batch_no), batch in sorted(batches.items()):
        frontier = visited = {row.dst for row in batch if row.hop == 0}
        assert len(frontier) == min(4, len(NAMES) - 4 * batch_no)
        seeds[epoch] += sorted(frontier)
        for hop, fan_out in enumerate(fan_outs, 1):
            edges = [row for row in batch if row.hop == hop]
            assert all(row.copy < COUNTS[row.src, row.dst] for row in edges)
            expected_counts = Counter(
                {node: min(fan_out, COUNTS[:, node].sum()) for node in frontier}
            )
            assert Counter(row.dst for row in edges) == expected_counts
            frontier = {row.src for row in edges} - visited
            visited = visited | frontier
    assert sorted(seeds[1]) == sorted(seeds[2]) == list(range(len(NAMES)))
    assert seeds[1] != seeds[2]
