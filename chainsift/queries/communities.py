"""Queries for detecting and profiling wallet communities."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.graph import community_profiles as profiles
from chainsift.graph.communities import communities
from chainsift.graph.model import WalletGraph
from chainsift.jobs.graphs import save_communities
from chainsift.operators.scoring import find_risky_wallets
from chainsift.operators.wallets import wallet_neighbours
from chainsift.plans.lineage import materialise
from chainsift.plans.parallel import run_concurrently
from chainsift.queries import inputs
from chainsift.sources.tables import read_table


def _load_transfers(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return materialise(
        inputs.transfers(spark, folder).select("src", "dst", "tx_hash", *more)
    )


def _members(transfers: DataFrame) -> DataFrame:
    membership, neighbour_counts = run_concurrently(
        transfers.sparkSession,
        lambda: communities(
            WalletGraph.from_links(transfers.select("src", "dst").distinct())
        ),
        lambda: wallet_neighbours(transfers),
    )
    return profiles.weighted_members(membership, neighbour_counts)


def wallet_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each wallet to a densely connected community."""
    return save_communities(
        inputs.load_unweighted_graph(spark, sf_dir), inputs.new_output_path(spark)
    )


def community_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise communities: central wallet, size, density, internal transfers and anomalies."""
    risky_wallets = find_risky_wallets(read_table(spark, sf_dir, "model_errors"))
    transfers = _load_transfers(spark, sf_dir, "load_seq", "amount")
    return profiles.community_statistics(_members(transfers), transfers, risky_wallets)


def community_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each community's centroid and its mean cosine similarity to the other centroids."""
    members = _members(_load_transfers(spark, sf_dir))
    centroids = profiles.centre_vectors(members, inputs.vectors(spark, sf_dir, members))
    return profiles.community_similarity(centroids)


def centre_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the similarity between each wallet's embedding and its community's centroid."""
    members = _members(_load_transfers(spark, sf_dir))
    vectors = inputs.vectors(spark, sf_dir, members)
    return profiles.centre_similarity(
        members, vectors, profiles.centre_vectors(members, vectors)
    )
