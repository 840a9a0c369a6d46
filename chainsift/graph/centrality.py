"""Closeness and betweenness on the undirected graph, from one set of breadth-first searches (BFS).

Exact values require a BFS from every wallet, which is quadratic. By default a fixed number of
sources is sampled per component, so small components are exact and large ones are estimated at
linear cost. Two techniques reduce the estimation error: sources are sampled evenly across hub
neighbourhoods, and a path's contribution to a wallet scales linearly with the wallet's distance
from the source (Geisberger, Sanders and Schultes, 2008), which avoids overestimating wallets
adjacent to a source.
"""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from chainsift.functions.draws import SEED, random_sort_key
from chainsift.functions.numeric import floor_div, safe_divide
from chainsift.graph.connectivity import connected_components
from chainsift.graph.model import WalletGraph
from chainsift.graph.searches import (
    MAX_SEARCHES,
    SUM_COLUMNS,
    merge_sums,
    run_multi_source_bfs,
)
from chainsift.graph.shards import ShardedGraph
from chainsift.plans.joins import with_group_totals
from chainsift.plans.lineage import materialise, pin_measured, pinned_result
from chainsift.plans.parallel import run_concurrently
from chainsift.plans.ranking import number_rows


def required_sample_size(margin: float, confidence: float = 0.95) -> int:
    """Return the number of sources needed to estimate a proportion to within ``margin``.

    This applies to proportions such as betweenness and is independent of graph size.
    """
    return math.ceil((NormalDist().inv_cdf((1 + confidence) / 2) / (2 * margin)) ** 2)


SOURCES_PER_COMPONENT = required_sample_size(0.05)

# A task holds only 64 searches at a time, so shards can be larger than for the neural networks.
_EDGES_PER_SHARD = 500_000


def _rank_within_components(adjacency: DataFrame, seed: int) -> DataFrame:
    """Rank nodes per component, keeping those with the same highest-degree neighbour together."""
    anchors = (
        with_group_totals(adjacency, "node", count(lit(1)).alias("degree"))
        .groupBy(col("dst").alias("node"))
        .agg(
            F.max(struct("degree", "node")).alias("anchor"),
            count(lit(1)).alias("degree"),
        )
    )
    components, anchors = run_concurrently(
        adjacency.sparkSession,
        lambda: connected_components(adjacency.filter("node < dst").toDF("src", "dst")),
        lambda: materialise(anchors),
    )
    sort_keys = ["anchor", "degree", random_sort_key(seed, "node"), "node"]
    nodes = components.join(anchors, "node")
    ranked = number_rows(
        nodes, sort_keys, "place", ["component"], size="component_size"
    )
    return ranked.select("node", "place", "component_size")


@pinned_result
def _compute_centralities(
    graph: WalletGraph,
    sources: int | None,
    seed: int,
    edges_per_shard: int,
    with_credit: bool,
) -> DataFrame:
    adjacency = materialise(graph.contacts())
    edges = adjacency.select(col("node").alias("src"), "dst", lit(1).alias("weight"))
    size = col("component_size")
    rank = col("place")
    sample_size = size if sources is None else least(size, lit(sources))
    # Systematic sampling: select a source each time rank * sample_size / size crosses an integer.
    scaled_rank = rank * sample_size + floor_div(size, 2)
    source_index = floor_div(scaled_rank, size)
    is_source = floor_div(scaled_rank + sample_size, size) > source_index
    source_columns = {
        "pass_no": when(is_source, floor_div(source_index, MAX_SEARCHES)),
        "search": source_index % MAX_SEARCHES,
    }
    num_passes = coalesce(F.max("pass_no") + 1, lit(0))
    (nodes, metrics), shards = run_concurrently(
        graph.spark,
        lambda: pin_measured(
            _rank_within_components(adjacency, seed).withColumns(source_columns),
            passes=num_passes,
        ),
        lambda: ShardedGraph(graph.index.select("node"), edges, edges_per_shard),
    )
    sums = nodes.select("node", *[lit(0).alias(name) for name in SUM_COLUMNS])
    with shards:
        for pass_no in range(metrics["passes"]):
            pass_sums = run_multi_source_bfs(
                shards, nodes.filter(col("pass_no") == pass_no), with_credit
            )
            sums = merge_sums(sums, pass_sums) if pass_no else pass_sums

    num_other_nodes = float(graph.size - 1)
    closeness = safe_divide(col("searches"), col("distance")) * safe_divide(
        size - 1, lit(num_other_nodes)
    )
    betweenness = safe_divide(
        col("credit") * size / sample_size, lit(num_other_nodes * (num_other_nodes - 1))
    )
    return graph.by_address(nodes.join(sums, "node", "left")).select(
        "address",
        "component_size",
        closeness.alias("closeness_centrality"),
        betweenness.alias("betweenness_centrality"),
    )


def path_centralities(
    graph: WalletGraph,
    sources: int | None = SOURCES_PER_COMPONENT,
    seed: int = SEED,
    edges_per_shard: int = _EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each wallet's component size, closeness and betweenness.

    Pass ``sources=None`` for exact values.
    """
    return _compute_centralities(
        graph, sources, seed, edges_per_shard, with_credit=True
    )


def closeness(
    graph: WalletGraph, sources: int | None = SOURCES_PER_COMPONENT, seed: int = SEED
) -> DataFrame:
    """Compute :func:`path_centralities` without betweenness, at half the cost."""
    centralities = _compute_centralities(
        graph, sources, seed, _EDGES_PER_SHARD, with_credit=False
    )
    return centralities.drop("betweenness_centrality")
