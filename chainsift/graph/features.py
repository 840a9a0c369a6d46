"""Build the wallet summary, feature and attribute tables used by models and investigators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from chainsift.graph.centrality import SOURCES_PER_COMPONENT, path_centralities
from chainsift.graph.components import strong_components
from chainsift.graph.cycles import short_cycles
from chainsift.graph.distances import distances_from
from chainsift.graph.model import WalletGraph
from chainsift.graph.pagerank import FEATURE_TOLERANCE, pagerank
from chainsift.operators import wallets
from chainsift.operators.days import (
    count_outlier_days,
    find_sender_day_outliers,
    aggregate_sender_days,
)
from chainsift.operators.labels import (
    get_first_and_last_addresses,
    assign_pattern_labels,
)
from chainsift.plans.joins import left_join_all
from chainsift.plans.lineage import materialise
from chainsift.plans.parallel import run_concurrently

# The four attributes of a node in the summary graph.
SUMMARY_ATTRIBUTES = ("pagerank", "in_edges", "scc_size", "day_value_outlier")

# The 29 behavioural features used by the anomaly models, with their Spark SQL types.
FEATURES = {
    "unique_sender_nodes_count": "bigint",
    "unique_receiver_nodes_count": "bigint",
    "unique_sender_total_amount": "double",
    "unique_receiver_total_amount": "double",
    "cycle_tx_count": "bigint",
    "bidirectional_counterparties": "bigint",
    "closeness_centrality": "double",
    "betweenness_centrality": "double",
    "pagerank": "double",
    "degree_centrality": "double",
    "in_neighbor_count": "bigint",
    "out_neighbor_count": "bigint",
    "total_in_tx_count": "bigint",
    "total_out_tx_count": "bigint",
    "total_in_amount": "double",
    "total_out_amount": "double",
    "avg_in_amount": "double",
    "avg_out_amount": "double",
    "total_in_gas_used": "bigint",
    "total_out_gas_used": "bigint",
    "avg_in_gas_used": "double",
    "avg_out_gas_used": "double",
    "active_days": "bigint",
    "tx_per_day": "double",
    "amount_per_day": "double",
    "recv_gas_efficiency": "double",
    "send_gas_efficiency": "double",
    "first_tx_time": "bigint",
    "last_tx_time": "bigint",
}
FEATURE_SCHEMA = ", ".join(["address string", *map(" ".join, FEATURES.items())])

# The 37 attributes of a wallet in the property graph.
ATTRIBUTES = (
    "unique_sender_nodes_count",
    "unique_receiver_nodes_count",
    "unique_sender_total_amount",
    "unique_receiver_total_amount",
    "weighted_distance",
    "hop_distance",
    "cycle_count",
    "bidirectional_counterparties",
    "count_outlier_days",
    "amount_outlier_days",
    "gas_outlier_days",
    "volatility",
    "closeness_centrality",
    "betweenness_centrality",
    "pagerank",
    "degree_centrality",
    "in_neighbor_count",
    "out_neighbor_count",
    "total_in_tx_count",
    "total_out_tx_count",
    "total_in_amount",
    "total_out_amount",
    "avg_in_amount",
    "avg_out_amount",
    "total_in_gas_limit",
    "total_out_gas_limit",
    "avg_in_gas_limit",
    "avg_out_gas_limit",
    "active_days",
    "period_days",
    "lifetime_days",
    "out_tx_per_day",
    "out_amount_per_day",
    "in_amount_per_gas",
    "out_amount_per_gas",
    "first_tx_time",
    "last_tx_time",
)
CENTRALITIES = (
    "closeness_centrality",
    "betweenness_centrality",
    "pagerank",
    "degree_centrality",
)
TIME_COLUMNS = ("first_tx_time", "last_tx_time")


def build_summary_nodes(transfers: DataFrame, graph: WalletGraph) -> DataFrame:
    """Return PageRank, in-degree, strongly connected component size and outlier flag per node."""
    ranks, components = run_concurrently(
        graph.spark,
        lambda: pagerank(graph, all_wallets=True),
        lambda: strong_components(graph, "tx_count"),
    )
    in_degrees = graph.links.groupBy(col("dst").alias("node")).agg(
        count("src").alias("in_edges")
    )
    outliers = find_sender_day_outliers(
        aggregate_sender_days(transfers.filter(col("src").isNotNull()))
    )
    return (
        left_join_all(ranks, graph.by_address(in_degrees), components, outliers)
        .select("address", *SUMMARY_ATTRIBUTES)
        .fillna({"in_edges": 0, "day_value_outlier": False})
    )


def compute_wallet_features(
    transfers: DataFrame,
    pairs: DataFrame,
    graph: WalletGraph,
    sources: int | None = SOURCES_PER_COMPONENT,
) -> DataFrame:
    """Compute ``FEATURES`` for every wallet; pass ``sources=None`` for exact path centralities."""
    feature_dfs = run_concurrently(
        graph.spark,
        lambda: path_centralities(graph, sources),
        lambda: pagerank(graph, FEATURE_TOLERANCE),
        lambda: strong_components(graph),
        lambda: materialise(
            left_join_all(
                wallets.wallet_flows(transfers),
                wallets.wallet_activity(transfers),
                wallets.wallet_neighbours(transfers, stored=True),
                wallets.sole_counterparties(wallets.build_counterparty_profiles(pairs)),
            )
        ),
    )
    return left_join_all(*feature_dfs).select("address", *FEATURES)


def compute_wallet_attributes(
    transfers: DataFrame,
    pairs: DataFrame,
    graph: WalletGraph,
    sources: int | None = SOURCES_PER_COMPONENT,
) -> DataFrame:
    """Compute ``ATTRIBUTES`` and pattern ``labels`` for every wallet."""
    profiles = materialise(wallets.build_counterparty_profiles(pairs))
    gas_renames = {
        "recv_gas_efficiency": "in_amount_per_gas",
        "send_gas_efficiency": "out_amount_per_gas",
    }
    attribute_dfs = run_concurrently(
        graph.spark,
        lambda: path_centralities(graph, sources),
        lambda: pagerank(graph, FEATURE_TOLERANCE),
        lambda: distances_from(graph, get_first_and_last_addresses(pairs)[0]),
        lambda: short_cycles(graph),
        lambda: materialise(assign_pattern_labels(pairs, profiles)),
        lambda: materialise(
            left_join_all(
                wallets.wallet_flows(transfers, "gas_limit").withColumnsRenamed(
                    gas_renames
                ),
                wallets.wallet_activity(transfers),
                wallets.wallet_neighbours(transfers, stored=True),
                wallets.sole_counterparties(profiles),
                count_outlier_days(transfers),
            )
        ),
    )
    return left_join_all(*attribute_dfs).select("address", *ATTRIBUTES, "labels")
