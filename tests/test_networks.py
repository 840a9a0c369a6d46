"""Test the sharded networks against dense matrices and their gradients against finite differences."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from chainsift.graph.blocks import Block
from chainsift.graph.shards import ShardedGraph
from chainsift.learning.losses import sample_negative_edges
from chainsift.learning.sampling import sample_non_edges_by_epoch
from chainsift.sources.tables import read_table
from tests import brute_force
from tests.support import make_graph, make_embeddings_df

EDGES = brute_force.generate_random_edges(wallets=40, count=160, seed=3)
EDGES += [(f"w{i:03}", "w000", 1) for i in range(1, 60)]
NAMES, COUNTS = brute_force.to_adjacency_matrix(edge[:2] for edge in EDGES)
INPUTS = np.random.default_rng(0).normal(size=(len(NAMES), 64)).astype(np.float32)

# Small enough to split the hub's 59 senders across several shards.
TINY_SHARD_SIZE = 20
PARAMETRIZE_SHARD_SIZE = pytest.mark.parametrize("shard_size", [TINY_SHARD_SIZE, 1000])


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(spark, EDGES)


@pytest.fixture(scope="module")
def vectors(spark):
    return make_embeddings_df(spark, NAMES, INPUTS)


@pytest.fixture(scope="module")
def checkpoints(spark, small_tables):
    return read_table(spark, small_tables, "model_weights")


def make_full_graph_batch(is_seed):
    senders = [[*np.flatnonzero(COUNTS[:, node]), node] for node in range(len(NAMES))]
    return pa.table(
        {
            "node": range(len(NAMES)),
            "in_degree": COUNTS.sum(axis=0),
            "senders": senders,
            "weights": [
                COUNTS[sender_ids, node] for node, sender_ids in enumerate(senders)
            ],
            "embedding": list(INPUTS),
            "is_seed": is_seed,
        }
    )


def assert_gradient_matches_finite_difference(
    network, compute_gradient_and_losses, link_weight
):
    # Add noise because zero-initialised biases put some attention scores at a non-differentiable point.
    weights = network.fresh_weights(1) + 0.01 * np.random.default_rng(3).normal(
        size=network.size
    )
    delta = 1e-7 * np.random.default_rng(2).normal(size=network.size)
    loss_plus, loss_minus = (
        compute_gradient_and_losses(weights + sign * delta)[-2:] @ [1, link_weight]
        for sign in (1, -1)
    )
    assert compute_gradient_and_losses(weights)[:-2] @ delta == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-5, abs=0
    )


def test_hub_edges_are_split_across_shards(spark):
    star_edges_df = spark.range(1, 3000).selectExpr(
        "id AS src", "0L AS dst", "1 AS weight"
    )

    def count_edges(_, rows, __):
        return pa.table({"edges": [Block.from_rows(rows).weight.sum()]})

    with ShardedGraph(
        spark.range(3000).toDF("node"), star_edges_df, 300
    ) as sharded_graph:
        shard_sizes = [
            row.edges
            for row in sharded_graph.compute(
                count_edges, [], schema="edges double"
            ).collect()
        ]
    assert sum(shard_sizes) == 2999
    assert max(shard_sizes) < 400


def test_each_epoch_resamples_one_non_edge_per_edge(graph):
    samples = sample_non_edges_by_epoch(graph, range(1, 41)).toPandas()
    assert not samples.duplicated().any()
    assert samples.epoch.value_counts().tolist() == [COUNTS.sum()] * 40
    assert not (COUNTS + np.eye(len(NAMES)))[samples.src, samples.dst].any()
    non_edge_count = (COUNTS == 0).sum() - len(NAMES)
    coverage = len(samples[["src", "dst"]].drop_duplicates()) / non_edge_count
    assert coverage == pytest.approx(
        1 - (1 - COUNTS.sum() / non_edge_count) ** 40, abs=0.02
    )


def test_exhaustive_negative_sampling_returns_exactly_the_non_edges():
    block = Block.from_rows(make_full_graph_batch([True] * len(NAMES)))
    candidate_nodes = np.arange(0, 20, 2)
    samples = sample_negative_edges(
        block, candidate_nodes, 1000, np.random.default_rng(0)
    )
    non_edges = [
        (src, dst)
        for src in candidate_nodes
        for dst in candidate_nodes
        if src != dst and not COUNTS[src, dst]
    ]
    assert sorted(zip(*samples, strict=True)) == non_edges
