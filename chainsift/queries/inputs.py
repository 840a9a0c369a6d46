"""Load shared query inputs from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.graph.model import WalletGraph
from chainsift.jobs.graphs import FeatureGraph, build_wallet_features
from chainsift.learning.vectors import align_vectors
from chainsift.operators.cleaning import clean_transfers
from chainsift.operators.edges import aggregate_pair_flows
from chainsift.operators.scoring import clean_errors
from chainsift.operators.wallets import build_counterparty_profiles
from chainsift.plans.lineage import materialise, new_scratch_path
from chainsift.sources.tables import read_table, repartition_text_scan


def new_output_path(spark: SparkSession) -> str:
    """Return a new scratch path for the output of a query's underlying job."""
    return new_scratch_path(spark, "output")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw block explorer API responses."""
    return repartition_text_scan(read_table(spark, data_dir, "api_pages"), "page_id")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports, one row per file."""
    return repartition_text_scan(
        read_table(spark, data_dir, "transfer_exports"), "file_id"
    )


def read_raw_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw token transfers."""
    return read_table(spark, data_dir, "token_transfers")


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned transfers as a lazy plan, so column pruning still applies."""
    return clean_transfers(read_raw_transfers(spark, data_dir))


def load_pairs_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised pair flows and counterparty profiles."""
    pair_flows = materialise(aggregate_pair_flows(transfers(spark, data_dir)))
    return pair_flows, materialise(build_counterparty_profiles(pair_flows))


def graph(
    spark: SparkSession, data_dir: str, weight: str = "multiplicity"
) -> WalletGraph:
    """Build the wallet graph with the given edge weight."""
    return WalletGraph.from_transfers(transfers(spark, data_dir), [weight])


def load_unweighted_graph(spark: SparkSession, data_dir: str) -> WalletGraph:
    """Build the unweighted wallet graph for algorithms that only need its topology."""
    return WalletGraph.from_links(
        transfers(spark, data_dir).select("src", "dst").distinct()
    )


def errors(spark: SparkSession, data_dir: str, *model_names: str) -> DataFrame:
    """Load the valid stored reconstruction errors for the given models (all by default)."""
    return clean_errors(read_table(spark, data_dir, "model_errors"), *model_names)


def read_saved_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved wallet embeddings without validating or aligning them."""
    return read_table(spark, data_dir, "wallet_vectors")


def vectors(spark: SparkSession, data_dir: str, wallets: DataFrame) -> DataFrame:
    """Return each given wallet's saved embedding, or a zero vector if it is missing or invalid."""
    return align_vectors(wallets, read_saved_vectors(spark, data_dir)).vectors


def load_feature_graph(spark: SparkSession, data_dir: str) -> FeatureGraph:
    """Build the multigraph and the 29 wallet features from the raw transfers."""
    return build_wallet_features(
        read_raw_transfers(spark, data_dir), new_output_path(spark)
    )
