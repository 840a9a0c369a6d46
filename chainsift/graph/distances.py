"""Single-source shortest path distances on the directed wallet graph.

A wallet with a single sender is reachable only through that sender. Such wallets, which make up
peel chains and distributor fan-outs, are mapped by pointer jumping to their nearest upstream
*junction*: the start node, or a wallet with multiple senders. Only junctions take part in the
search, so the number of iterations for a chain is logarithmic in its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from chainsift.graph.model import WalletGraph
from chainsift.graph.propagation import propagate_minimum
from chainsift.plans.joins import lookup
from chainsift.plans.lineage import release_materialised, pin_measured, pinned_result

_NO_NODE = -1


def _climb(ties: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, dropping unresolved nodes whose ancestor has no senders."""
    ancestors = ties.toDF("top", "further", "more_hops", "more_cost", "arrives")
    advanced = lookup(
        ties.filter(~col("arrived")), ancestors, "top", salt_by=["node"]
    ).selectExpr("node", "further", "hops + more_hops", "cost + more_cost", "arrives")
    return ties.filter("arrived").union(advanced)


def _resolve_junctions(links: DataFrame, start: int) -> DataFrame:
    """Map each ``node`` to its junction (``top``), with the ``hops`` and ``cost`` from there.

    A junction maps to itself. Wallets with no upstream junction are unreachable and are omitted.
    """
    is_junction = (count(lit(1)) > 1) | (col("dst") == start)

    def when_junction(
        junction_value: Column | int, default: Column, name: str
    ) -> Column:
        return when(is_junction, junction_value).otherwise(default).alias(name)

    start_loop = links.sparkSession.range(start, start + 1, numPartitions=1).select(
        "id", "id", "id"
    )
    links_by_dst = links.union(start_loop).groupBy("dst")
    pointers = links_by_dst.agg(
        when_junction(col("dst"), F.min("src"), "top"),
        when_junction(0, count(lit(1)), "hops"),
        when_junction(0, F.min("cost"), "cost"),
        is_junction.alias("arrived"),
    ).withColumnRenamed("dst", "node")
    count_exprs = {"arrived": count_if("arrived"), "open": count_if(~col("arrived"))}
    to_release, resolved_count = [], 0
    while True:
        pointers, metrics = pin_measured(pointers, **count_exprs)
        release_materialised(*to_release)
        # If a step resolves no new nodes, the rest descend from a cycle or a node with no senders.
        if not metrics["open"] or metrics["arrived"] == resolved_count:
            return pointers.filter("arrived").drop("arrived")
        to_release = [pointers]
        resolved_count = metrics["arrived"]
        pointers = _climb(pointers)


def _build_junction_edges(links: DataFrame, ties: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and ``cost`` between adjacent junctions ``node`` and ``dst``."""
    junctions = ties.filter("hops = 0").select(col("node").alias("dst"))
    incoming_links = lookup(links, junctions, "dst", "semi", salt_by=["src"])
    last_hops = incoming_links.select(
        col("src").alias("node"), "dst", col("cost").alias("last_cost")
    )
    return (
        lookup(last_hops, ties, "node", salt_by=["dst"])
        .filter("top != dst")
        .groupBy(col("top").alias("node"), "dst")
        .agg(expr("min(hops + 1) AS hops"), expr("min(cost + last_cost) AS cost"))
    )


@pinned_result
def distances_from(
    graph: WalletGraph, address: str | None, cost: str = "tx_count"
) -> DataFrame:
    """Compute the minimum hop count and minimum total link ``cost`` from ``address`` per wallet.

    The two may come from different paths. Both are null for unreachable wallets, and therefore
    for every wallet if ``address`` is not in the graph.
    """
    source_node = graph.index.filter(col("address") == lit(address)).select("node")
    links = graph.links.select("src", "dst", col(cost).alias("cost"))
    pointers = _resolve_junctions(links, (source_node.first() or [_NO_NODE])[0])
    distance_updates = {
        "hop_distance": col("hop_distance") + col("hops"),
        "weighted_distance": col("weighted_distance") + col("cost"),
    }
    initial_distances = source_node.withColumns(
        dict.fromkeys(distance_updates, lit(0).cast("bigint"))
    )
    junction_distances = propagate_minimum(
        _build_junction_edges(links, pointers), initial_distances, **distance_updates
    )
    reachable = lookup(
        pointers,
        junction_distances.withColumnRenamed("node", "top"),
        "top",
        salt_by=["node"],
    )
    return graph.by_address(
        reachable.withColumns(distance_updates).select("node", *distance_updates)
    )
