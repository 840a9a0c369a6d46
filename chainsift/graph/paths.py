"""Trace tokens along netted edges to exchange deposit wallets, where the owner is known.

``netted`` is the output of :func:`~chainsift.operators.edges.build_netted_edges` and ``deposits``
is the output of :func:`~chainsift.operators.labels.find_deposit_wallets`. Paths never pass through
an exchange wallet, since funds are pooled there. Edges that cannot reach a deposit wallet in the
remaining hops are pruned before any path is extended, so the cost scales with the output size.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    col,
    collect_set,
    count,
    least,
    lit,
    size,
    sort_array,
    when,
)

from chainsift.graph.model import find_hubs
from chainsift.operators.edges import with_reverse_edges
from chainsift.operators.identity import (
    get_owner_ids,
    get_addresses_with_label,
    with_tags,
)
from chainsift.operators.scoring import order_by_error_desc
from chainsift.plans.joins import HotKeys, grid_join, left_join_all, lookup
from chainsift.plans.lineage import materialise, pinned_result

_ROUTE_KEYS = ["exchange_wallet", "deposit_wallet"]
_WATCH_LIST_HOPS = 3


@dataclass(frozen=True)
class ExchangeRoutes:
    """Three-hop routes from exchange wallets to deposit wallets, stored as one edge table per hop.

    Totals are aggregated hop by hop, so only :meth:`paths` enumerates every route.
    """

    first: DataFrame
    middle: DataFrame
    last: DataFrame
    hubs: HotKeys

    @classmethod
    def of(
        cls,
        netted: DataFrame,
        deposits: DataFrame,
        start: str | None = None,
        end: str | None = None,
    ) -> Self:
        """Build routes, optionally for one exchange (``start``) or deposit (``end``) wallet."""
        edges = materialise(netted.select("src", "dst", "net_value"))
        deposits = materialise(deposits)
        hubs = find_hubs(edges)

        def filter_by_endpoint(
            df: DataFrame, join_key: str, addresses: DataFrame, how: str = "semi"
        ) -> DataFrame:
            filtered = lookup(
                df, addresses.toDF(join_key).distinct(), join_key, how, hot=hubs
            )
            return filtered.select(*edges.columns)

        exchanges = deposits.select("exchange_address")
        first = filter_by_endpoint(edges, "src", exchanges)
        inner = filter_by_endpoint(edges, "src", exchanges, "anti")
        last = filter_by_endpoint(inner, "dst", deposits.select("address"))
        if start is not None:
            first = first.filter(col("src") == start.strip().lower())
        if end is not None:
            last = last.filter(col("dst") == end.strip().lower())
        last = materialise(last.toDF("via_2", "deposit_wallet", "value_3"))
        middle = filter_by_endpoint(inner, "dst", last.select("via_2")).toDF(
            "via_1", "via_2", "value_2"
        )
        return cls(
            materialise(first.toDF("exchange_wallet", "via_1", "value_1")),
            materialise(middle),
            last,
            hubs,
        )

    def paths(self) -> DataFrame:
        """Return every route with its four wallets and three amounts."""
        return grid_join(
            grid_join(self.first, self.middle, "via_1"), self.last, "via_2"
        ).select(
            "exchange_wallet",
            "via_1",
            "via_2",
            "deposit_wallet",
            "value_1",
            "value_2",
            "value_3",
        )

    def tails(self) -> DataFrame:
        """Count the paths (``ways``) from each route's ``via_1`` to each ``deposit_wallet``."""
        funded_wallets = self.first.select("via_1").distinct()
        reachable_edges = lookup(
            self.middle, funded_wallets, "via_1", "semi", hot=self.hubs
        )
        grouped = grid_join(reachable_edges, self.last, "via_2").groupBy(
            "via_1", "deposit_wallet"
        )
        return grouped.agg(count(lit(1)).alias("ways"))

    def totals(self, tags: DataFrame, owners: DataFrame) -> DataFrame:
        """Aggregate sent and delivered amounts and owner IDs per exchange and deposit wallet.

        An edge shared by several paths is counted once.
        """
        prefixes = grid_join(self.first, self.middle, "via_1").select(
            "exchange_wallet", "via_2"
        )
        via_1_rows = grid_join(self.first, self.tails(), "via_1").withColumnRenamed(
            "via_1", "address"
        )
        via_2_rows = grid_join(
            prefixes.distinct(), self.last, "via_2"
        ).withColumnRenamed("via_2", "address")
        intermediaries = (
            via_1_rows.unionByName(via_2_rows, allowMissingColumns=True)
            .groupBy(*_ROUTE_KEYS, "address")
            .agg(*[F.max(name).alias(name) for name in ("ways", "value_1", "value_3")])
        )
        owner_ids = materialise(get_owner_ids(owners))
        swaps = get_addresses_with_label(tags, "swap").withColumn("is_swap", lit(True))
        sender_owner = when(col("ways") > 0, col("owner_id"))
        routes = (
            lookup(
                materialise(intermediaries),
                swaps.join(owner_ids, "address", "full"),
                "address",
                "left",
            )
            .groupBy(*_ROUTE_KEYS)
            .agg(
                F.sum("ways").alias("path_count"),
                count(lit(1)).alias("inner_wallets"),
                count("is_swap").alias("swap_wallets"),
                F.sum("value_1").alias("sent_amount"),
                F.sum("value_3").alias("delivered_amount"),
                sort_array(collect_set(sender_owner)).alias("sender_owner_ids"),
            )
        )
        receivers = owner_ids.toDF("deposit_wallet", "receiver_owner_id")
        return lookup(
            routes, receivers, "deposit_wallet", "left", hot=self.hubs
        ).select(*routes.columns, "receiver_owner_id")

    def wallets(
        self, labels: DataFrame, tags: DataFrame, owners: DataFrame
    ) -> DataFrame:
        """Count routes per wallet and position (``place``), and add labels, tags and owner."""
        middle = self.middle
        for join_key, hop, count_col in (
            ("via_1", self.first, "before"),
            ("via_2", self.last, "after"),
        ):
            middle = lookup(
                middle,
                hop.groupBy(join_key).count().toDF(join_key, count_col),
                join_key,
                hot=self.hubs,
            )
        path_count = F.sum(col("before") * col("after")).alias("paths")
        parts = []
        for join_key, hop, endpoint_col, opposite_count_col in (
            ("via_1", self.first, "exchange_wallet", "after"),
            ("via_2", self.last, "deposit_wallet", "before"),
        ):
            via_counts = materialise(
                middle.groupBy(join_key).agg(
                    path_count, F.sum(opposite_count_col).alias("ways")
                )
            )
            endpoint_counts = (
                lookup(hop, via_counts, join_key, hot=self.hubs)
                .groupBy(endpoint_col)
                .agg(F.sum("ways"))
            )
            parts += [
                via_counts.select(join_key, "paths", lit(join_key)),
                endpoint_counts.select("*", lit(endpoint_col)),
            ]
        wallet_counts = reduce(DataFrame.union, parts).toDF(
            "address", "path_count", "place"
        )
        enriched = left_join_all(
            with_tags(wallet_counts, tags), labels, get_owner_ids(owners)
        )
        return enriched.select(
            "address", "place", "path_count", "labels", "tag_labels", "owner_id"
        )


def find_exchange_paths(
    netted: DataFrame,
    deposits: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return all three-hop routes from an exchange wallet to a deposit wallet."""
    return ExchangeRoutes.of(netted, deposits, start, end).paths()


def _hops_to_deposit(
    edges: DataFrame, hubs: HotKeys, deposits: DataFrame, max_hops: int
) -> DataFrame:
    """Return the distance to the nearest deposit wallet for each ``dst`` within ``max_hops``."""
    distances = materialise(
        deposits.select(col("address").alias("dst"), lit(0).alias("hops_left"))
    )
    for _ in range(max_hops):
        predecessors = lookup(edges, distances, "dst", hot=hubs).select(
            "src", col("hops_left") + 1
        )
        distances = materialise(
            distances.union(predecessors)
            .groupBy("dst")
            .agg(F.min("hops_left").alias("hops_left"))
        )
    return distances


def _find_edges_to_deposits(
    netted: DataFrame, deposits: DataFrame, max_hops: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges leading to a deposit wallet, with ``hops_left``, and exchange wallets."""
    edges = materialise(netted.select("src", "dst", "net_value"))
    deposits = materialise(deposits)
    exchanges = materialise(
        deposits.select(col("exchange_address").alias("src")).distinct()
    )
    hubs = find_hubs(edges)
    non_exchange_edges = lookup(edges, exchanges, "src", "anti", hot=hubs)
    distances = _hops_to_deposit(non_exchange_edges, hubs, deposits, max_hops - 1)
    return materialise(lookup(edges, distances, "dst", hot=hubs)), exchanges


def find_risky_deposit_paths(
    netted: DataFrame,
    deposits: DataFrame,
    risky: DataFrame,
    max_hops: int = _WATCH_LIST_HOPS,
) -> DataFrame:
    """Return all cycle-free paths of up to ``max_hops`` from a risky wallet to a deposit wallet."""
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    candidate_edges, exchanges = _find_edges_to_deposits(netted, deposits, max_hops)
    frontier = risky.select(
        col("address").alias("src"),
        array("address").alias("wallets"),
        lit(None).cast("double").alias("min_value"),
    )
    completed_paths = []
    for hops in range(1, max_hops + 1):
        extended = materialise(
            grid_join(
                frontier,
                candidate_edges.filter(col("hops_left") <= max_hops - hops),
                "src",
            )
            .filter(~array_contains("wallets", col("dst")))
            .select(
                col("dst").alias("src"),
                array_append("wallets", col("dst")).alias("wallets"),
                least("min_value", "net_value").alias("min_value"),
                (col("hops_left") == 0).alias("at_deposit"),
            )
        )
        completed_paths.append(extended.filter("at_deposit"))
        if hops < max_hops:
            frontier = lookup(extended, exchanges, "src", "anti").drop("at_deposit")
    return reduce(DataFrame.unionByName, completed_paths).select(
        array_join("wallets", ">").alias("path"),
        col("wallets")[0].alias("risky_wallet"),
        col("src").alias("deposit_wallet"),
        (size("wallets") - 1).alias("hops"),
        "min_value",
    )


@pinned_result
def risky_path_counts(
    netted: DataFrame, deposits: DataFrame, risky: DataFrame
) -> DataFrame:
    """Return the path count and minimum hops for each pair of risky wallet and deposit wallet.

    This counts the paths of :func:`find_risky_deposit_paths` without enumerating them: paths from
    a risky wallet that reach the same wallet are aggregated into one count. Netted edges are never
    bidirectional, so a three-hop path can only repeat a wallet by returning to its source.
    """
    candidate_edges, exchanges = _find_edges_to_deposits(
        netted, deposits, _WATCH_LIST_HOPS
    )
    frontier = risky.selectExpr(
        "address AS risky_wallet", "address AS src", "1L AS ways"
    )
    completed_counts = []
    for hops in range(1, _WATCH_LIST_HOPS + 1):
        next_edges = candidate_edges.filter(
            col("hops_left") <= _WATCH_LIST_HOPS - hops
        ).drop("net_value")
        extended = materialise(
            grid_join(frontier, next_edges, "src")
            .filter("dst != risky_wallet")
            .groupBy("risky_wallet", col("dst").alias("src"), "hops_left")
            .agg(F.sum("ways").alias("ways"))
        )
        completed_counts.append(
            extended.filter("hops_left = 0").withColumn("hops", lit(hops))
        )
        if hops < _WATCH_LIST_HOPS:
            frontier = lookup(extended, exchanges, "src", "anti").drop("hops_left")
    return (
        reduce(DataFrame.unionByName, completed_counts)
        .groupBy("risky_wallet", col("src").alias("deposit_wallet"))
        .agg(F.sum("ways").alias("path_count"), F.min("hops").alias("min_hops"))
    )


def build_watch_list(
    path_counts: DataFrame, risky: DataFrame, owners: DataFrame
) -> DataFrame:
    """Add the risky wallet's error and the deposit wallet's owner to :func:`risky_path_counts`."""
    scored = lookup(
        path_counts, risky.withColumnRenamed("address", "risky_wallet"), "risky_wallet"
    )
    owner_ids = get_owner_ids(owners).withColumnRenamed("address", "deposit_wallet")
    return lookup(scored, owner_ids, "deposit_wallet", "left").select(
        *path_counts.columns, "recon_mse", "owner_id"
    )


def extract_ego_networks(
    edges: DataFrame, targets: DataFrame, num_centres: int = 5, radius: int = 1
) -> DataFrame:
    """Return all directed edges among wallets within ``radius`` of each highest-error target."""
    edges = materialise(edges)
    undirected_edges = with_reverse_edges(edges.select("src", "dst"))
    top_targets = targets.orderBy(*order_by_error_desc()).limit(num_centres)
    members = materialise(
        top_targets.select(col("address").alias("centre"), col("address").alias("src"))
    )
    for _ in range(radius):
        neighbours = lookup(undirected_edges, members, "src", salt_by=["dst"]).select(
            "centre", "dst"
        )
        members = materialise(members.union(neighbours).distinct())
    outgoing_edges = lookup(edges, members, "src")
    touches_centre = (col("src") == col("centre")) | (col("dst") == col("centre"))
    return lookup(
        outgoing_edges, members.toDF("centre", "dst"), ["centre", "dst"], "semi"
    ).select(
        "centre",
        "src",
        "dst",
        "total_amount",
        "tx_count",
        touches_centre.alias("touches_centre"),
    )
