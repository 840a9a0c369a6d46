"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from chainsift.functions.draws import random_sort_key
from chainsift.plans.joins import HotKeys, lookup, with_group_totals
from chainsift.plans.lineage import (
    release_materialised,
    materialise,
    pinned_result,
    row_count,
)


def _leaders(links: DataFrame, step: int) -> DataFrame:
    """Return each node's ``leader`` (the minimum of itself and its neighbours) and ``degree``.

    The first step orders by node ID, which resolves stars and cliques immediately. Each later step
    uses a new random order, so no ID assignment can make a chain contract slowly.
    """

    def sort_key(column: str) -> Column:
        return struct(
            random_sort_key(step, column).alias("draw"), col(column).alias("node")
        )

    if step:
        leader = least(sort_key("node"), F.min(sort_key("other")))["node"]
    else:
        leader = least("node", F.min("other"))
    adjacency = links.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
    return adjacency.groupBy("node").agg(
        leader.alias("leader"), count(lit(1)).alias("degree")
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    hubs = HotKeys(leaders.select("node", "degree"))
    for _ in range(2):
        with_leaders = lookup(links.toDF("node", "other"), leaders, "node", hot=hubs)
        links = with_leaders.select("other", "leader")
    endpoints = least(*links.columns).alias("src"), greatest(*links.columns).alias(
        "dst"
    )
    return links.filter("other != leader").select(*endpoints).distinct()


@pinned_result
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node ID.

    ``links`` holds undirected ``src``, ``dst`` pairs. Every step merges each node into a neighbour,
    which removes a constant fraction of the nodes in expectation. The number of steps is therefore
    logarithmic regardless of graph diameter, and each step processes less data than the last.
    """
    links = materialise(links.select("src", "dst"))
    leader_maps = [materialise(_leaders(links, 0))]
    while row_count(contracted := materialise(_contract_edges(links, leader_maps[-1]))):
        release_materialised(links)
        links = contracted
        leader_maps.append(materialise(_leaders(links, len(leader_maps))))
    roots = leader_maps.pop().select("node", col("leader").alias("root"))
    if not leader_maps:
        return roots.toDF("node", "component")
    for leaders in reversed(leader_maps):
        with_roots = lookup(leaders, roots.toDF("leader", "root"), "leader", "left")
        roots = with_roots.select("node", coalesce("root", "leader").alias("root"))
    return with_group_totals(
        materialise(roots), "root", F.min("node").alias("component")
    ).drop("root")
