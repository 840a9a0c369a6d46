"""Queries for edge tables and the integer-indexed graph."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.graph.model import index_addresses
from chainsift.jobs.graphs import save_address_order, save_indexed_edges
from chainsift.operators import edges
from chainsift.queries import inputs
from chainsift.sources.tables import read_table


def directed_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate transfers into one directed edge per sender and receiver."""
    return edges.directed_edges(inputs.transfers(spark, sf_dir))


def keyed_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one multigraph edge per sender, receiver and transaction."""
    return edges.keyed_edges(inputs.transfers(spark, sf_dir))


def pair_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one undirected edge per wallet pair, with a signed net amount."""
    return edges.build_undirected_edges(
        edges.aggregate_pair_flows(inputs.transfers(spark, sf_dir))
    )


def netted_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one edge per wallet pair, in the direction of the net token flow."""
    return edges.build_netted_edges(
        edges.aggregate_pair_flows(inputs.transfers(spark, sf_dir))
    )


def wallet_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each wallet a dense integer ID, ordered by address."""
    index = index_addresses(edges.wallets(inputs.transfers(spark, sf_dir)))
    return save_address_order(index, inputs.new_output_path(spark))


def indexed_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode multigraph edges as integer ID pairs, indexed by the saved embeddings' addresses."""
    addresses = read_table(spark, sf_dir, "wallet_vectors")
    return save_indexed_edges(
        keyed_edges(spark, sf_dir), addresses, inputs.new_output_path(spark)
    )
