"""Jobs that build graphs and wallet tables from raw transfers, and readers for their output."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainsift.graph import features
from chainsift.graph.centrality import SOURCES_PER_COMPONENT
from chainsift.graph.communities import communities
from chainsift.graph.model import WalletGraph, index_addresses, index_edges
from chainsift.operators import edges
from chainsift.operators.cleaning import (
    CALL_COLUMNS,
    clean_transfers,
    parse_transfers_lenient,
)
from chainsift.plans.lineage import release_materialised, materialise, temporary_pins
from chainsift.plans.parallel import run_concurrently
from chainsift.sources.schemas import STANDARD_FIELDS, find_missing_columns
from chainsift.sources.tables import read_csv, read_parquet, write_csv, write_parquet

log = logging.getLogger(__name__)


@temporary_pins()
def build_summary_graph(raw: DataFrame, output: str) -> DataFrame:
    """Write an exploratory directed graph as ``nodes`` and ``edges``, and return the nodes.

    Addresses are not normalised. Missing standard columns are logged but do not fail the job.
    """
    missing_columns = find_missing_columns(raw, STANDARD_FIELDS.values())
    if missing_columns:
        log.warning(
            "raw transfers lack the standard columns %s", ", ".join(missing_columns)
        )
    parsed = parse_transfers_lenient(raw, stored=True)
    transfers = materialise(parsed.select("src", "dst", "amount", "ts", "tx_day"))
    directed_edges = edges.directed_edges(transfers.dropna(subset=["src", "dst"]))
    links = write_parquet(directed_edges, output, "edges").withColumnRenamed(
        "total_amount", "amount"
    )
    graph = WalletGraph.from_links(links, edges.wallets(transfers))
    write_parquet(features.build_summary_nodes(transfers, graph), output, "nodes")
    saved_nodes, saved_edges = load_summary_graph(raw.sparkSession, output)
    log.info(
        "summary graph: %d nodes, %d edges", saved_nodes.count(), saved_edges.count()
    )
    return saved_nodes


def load_summary_graph(
    spark: SparkSession, base_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the nodes and edges written by :func:`build_summary_graph`."""
    return read_parquet(spark, f"{base_path}/nodes"), read_parquet(
        spark, f"{base_path}/edges"
    )


@dataclass(frozen=True)
class FeatureGraph:
    """Input to the anomaly models: the multigraph and the 29 wallet ``features``."""

    graph: WalletGraph
    features: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> Self:
        """Load the graph and features written by :func:`build_wallet_features`."""
        return cls(
            load_multigraph(spark, base_path), read_feature_file(spark, base_path)
        )


def load_multigraph(spark: SparkSession, base_path: str) -> WalletGraph:
    """Load the multigraph from the ``keyed_edges`` table under ``base_path``."""
    keyed_edges = read_parquet(spark, f"{base_path}/keyed_edges")
    return WalletGraph.from_keyed_edges(keyed_edges, ["multiplicity"])


def read_feature_file(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the ``wallet_features`` CSV with its schema, dropping rows with a null address."""
    df = read_csv(spark, f"{base_path}/wallet_features", features.FEATURE_SCHEMA)
    return df.filter(col("address").isNotNull())


def build_wallet_features(
    raw: DataFrame, output: str, sources: int | None = SOURCES_PER_COMPONENT
) -> FeatureGraph:
    """Write ``wallet_features`` (CSV, sorted by address), ``keyed_edges`` and ``pair_edges``."""
    spark = raw.sparkSession
    transfers = materialise(clean_transfers(raw, stored=True).drop(*CALL_COLUMNS))

    def save_multigraph() -> WalletGraph:
        keyed_edges = write_parquet(
            edges.keyed_edges(transfers, stored=True), output, "keyed_edges"
        )
        return WalletGraph.from_keyed_edges(keyed_edges)

    def save_pair_edges() -> DataFrame:
        flows = materialise(edges.aggregate_pair_flows(transfers))
        write_parquet(edges.build_undirected_edges(flows), output, "pair_edges")
        return flows

    graph, pairs = run_concurrently(spark, save_multigraph, save_pair_edges)
    with temporary_pins():
        wallet_features = materialise(
            features.compute_wallet_features(transfers, pairs, graph, sources)
        )
        write_csv(wallet_features, output, "wallet_features", ["address"])
    release_materialised(transfers, pairs)
    return FeatureGraph(graph, read_feature_file(spark, output))


@dataclass(frozen=True)
class PropertyGraph:
    """A graph for investigations: labelled ``wallets``, ``transfers`` and ``netted`` edges."""

    wallets: DataFrame
    transfers: DataFrame
    netted: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> Self:
        """Load the tables written by :func:`build_property_graph`."""
        table_names = ("wallets", "transfer_edges", "netted_edges")
        return cls(
            *[read_parquet(spark, f"{base_path}/{name}") for name in table_names]
        )


@temporary_pins()
def build_property_graph(
    raw: DataFrame, output: str, sources: int | None = SOURCES_PER_COMPONENT
) -> PropertyGraph:
    """Write ``wallets`` (37 attributes and labels), ``transfer_edges`` and ``netted_edges``."""
    spark = raw.sparkSession
    cleaned = clean_transfers(raw, stored=True).drop(*CALL_COLUMNS)
    transfers = write_parquet(cleaned, output, "transfer_edges")
    graph, pairs = run_concurrently(
        spark,
        lambda: WalletGraph.from_keyed_edges(edges.keyed_edges(transfers, stored=True)),
        lambda: materialise(edges.aggregate_pair_flows(transfers)),
    )
    netted_edges = write_parquet(
        edges.build_netted_edges(pairs), output, "netted_edges"
    )
    attributes = features.compute_wallet_attributes(transfers, pairs, graph, sources)
    return PropertyGraph(
        write_parquet(attributes, output, "wallets"), transfers, netted_edges
    )


def save_address_order(address_index: DataFrame, output: str) -> DataFrame:
    """Write ``address_order``, which maps each address to its ``node_index``."""
    return write_parquet(
        address_index.withColumnRenamed("node", "node_index"), output, "address_order"
    )


@temporary_pins()
def save_indexed_edges(
    keyed: DataFrame, addresses: DataFrame, output: str, add_reverse: bool = False
) -> DataFrame:
    """Index a multigraph by ``addresses`` and write ``indexed_edges`` and ``address_order``.

    Parallel edges are kept as duplicate rows. Edges with an endpoint outside the list are dropped.
    """
    address_index = index_addresses(addresses)
    save_address_order(address_index, output)
    indexed_edges = index_edges(keyed.select("src", "dst"), address_index)
    output_edges = (
        edges.with_reverse_edges(indexed_edges) if add_reverse else indexed_edges
    )
    return write_parquet(
        output_edges.toDF("src_index", "dst_index"), output, "indexed_edges"
    )


@temporary_pins()
def save_communities(graph: WalletGraph, output: str) -> DataFrame:
    """Write each wallet's membership as ``communities``, for the community reports."""
    return write_parquet(communities(graph), output, "communities")
