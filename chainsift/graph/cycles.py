"""Count directed cycles of two to four wallets, a sign of wash trading, without enumerating them.

Wallets are ranked by degree and each cycle is counted from its highest-ranked wallet, using two-hop
paths (wedges) through lower-ranked wallets (Chiba and Nishizeki, 1985). A hub is the centre of a
wedge only for the few neighbours that outrank it, which avoids generating all its neighbour pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from chainsift.graph.model import WalletGraph, find_relay_nodes
from chainsift.plans.joins import lookup, sift
from chainsift.plans.lineage import materialise, pinned_result

_CYCLE_COUNT_COLUMNS = ("cycles_2", "cycles_3", "cycles_4")
# A rank packs the node ID into its low bits and the degree into its high bits.
# The cycle counts are the same for any node ordering.
_NODE_SPAN, _DEGREES = 1 << 38, 1 << 24


def _rank_candidate_edges(graph: WalletGraph) -> DataFrame:
    """Return candidate cycle edges as rank pairs in both orientations, with 0/1 direction flags."""

    def oriented_edge(node_col: str, neighbour_col: str, is_outgoing: int) -> Column:
        return struct(
            col(node_col).alias("a"),
            col(neighbour_col).alias("b"),
            lit(is_outgoing).alias("pays"),
        )

    links = graph.links.select("src", "dst")
    degrees, hubs = find_relay_nodes(links)
    rank = least("degree", lit(_DEGREES)) * _NODE_SPAN + col("node")
    ranks = materialise(degrees.select("node", rank.alias("rank")))
    for endpoint in ("src", "dst"):
        ranked = lookup(
            links.withColumnRenamed(endpoint, "node"), ranks, "node", hot=hubs
        )
        links = ranked.withColumnRenamed("rank", endpoint).select("src", "dst")
    return materialise(
        links.select(
            inline(
                array(oriented_edge("src", "dst", 1), oriented_edge("dst", "src", 0))
            )
        )
        .groupBy("a", "b")
        .agg(F.max("pays").alias("pays"), (1 - F.min("pays")).alias("is_paid"))
    )


def _assign_cycle_counts(
    df: DataFrame, rank_columns: list[str], **counts: Column
) -> DataFrame:
    nodes = explode(array(*[col(name) % _NODE_SPAN for name in rank_columns])).alias(
        "node"
    )
    return df.select(
        nodes, *[counts.get(name, lit(0)).alias(name) for name in _CYCLE_COUNT_COLUMNS]
    )


@pinned_result
def short_cycles(graph: WalletGraph) -> DataFrame:
    """Count the directed cycles of length 2, 3 and 4 through each wallet, and their total."""
    adjacency = _rank_candidate_edges(graph)
    descending_edges = adjacency.toDF("top", "mid", "top_pays", "top_is_paid").filter(
        "top > mid"
    )
    # "away" flags a forward wedge (top -> mid -> far), "home" a reverse one (far -> mid -> top).
    wedges = materialise(
        lookup(
            adjacency.toDF("mid", "far", "pays", "is_paid"),
            descending_edges,
            "mid",
            salt_by=["far"],
        )
        .filter("top > far")
        .select(
            "top",
            "mid",
            "far",
            (col("top_pays") * col("pays")).alias("away"),
            (col("is_paid") * col("top_is_paid")).alias("home"),
        )
        .filter("away + home > 0")
    )
    is_forward = col("away")
    is_reverse = col("home")
    forward_count = col("aways")
    reverse_count = col("homes")
    direct_edges = descending_edges.withColumnRenamed("mid", "far")
    pair_counts = materialise(
        wedges.groupBy("top", "far")
        .agg(
            F.sum(is_forward).alias("aways"),
            F.sum(is_reverse).alias("homes"),
            F.sum(is_forward * is_reverse).alias("both"),
        )
        .filter(forward_count > 0)
        .join(direct_edges.filter("top_is_paid > 0"), ["top", "far"], "left")
        .fillna(0)
        .withColumn("triangles", forward_count * col("top_is_paid"))
        .withColumn("squares", forward_count * reverse_count - col("both"))
        .filter("triangles + squares > 0")
    )
    pair_hash = xxhash64("top", "far").alias("span")
    candidate_wedges = materialise(
        sift(wedges.select("*", pair_hash), pair_counts.select(pair_hash), "span").drop(
            "span"
        )
    )
    closed_wedges = lookup(
        candidate_wedges, pair_counts, ["top", "far"], salt_by=["mid"]
    )
    contributions = [
        _assign_cycle_counts(
            direct_edges, ["top", "far"], cycles_2=col("top_pays") * col("top_is_paid")
        ),
        _assign_cycle_counts(
            pair_counts,
            ["top", "far"],
            cycles_3=col("triangles"),
            cycles_4=col("squares"),
        ),
        _assign_cycle_counts(
            closed_wedges,
            ["mid"],
            cycles_3=is_forward * col("top_is_paid"),
            cycles_4=is_forward * (reverse_count - is_reverse)
            + is_reverse * (forward_count - is_forward),
        ),
    ]
    cycle_counts = (
        reduce(DataFrame.union, contributions)
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in _CYCLE_COUNT_COLUMNS])
    )
    return (
        graph.by_address(cycle_counts)
        .fillna(0)
        .withColumn("cycle_count", sum(map(col, _CYCLE_COUNT_COLUMNS)))
    )
