"""Queries for rule-based trading-pattern labels."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.operators import labels
from chainsift.operators.edges import aggregate_pair_flows
from chainsift.operators.identity import summarise_tags
from chainsift.operators.wallets import build_counterparty_profiles
from chainsift.plans.lineage import materialise
from chainsift.queries import inputs
from chainsift.sources.tables import read_table


def large_flow_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the senders and receivers of the top 1% of netted flows."""
    return labels.find_large_flow_wallets(
        aggregate_pair_flows(inputs.transfers(spark, sf_dir))
    )


def flow_shape_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label receive-only wallets, bottlenecks, wallets behind a bottleneck and fan-out wallets."""
    return labels.classify_flow_patterns(*inputs.load_pairs_and_profiles(spark, sf_dir))


def supernode_leaves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find retail distributors: wallets that fund many small wallets with no other counterparty."""
    return labels.count_supernode_leaves(*inputs.load_pairs_and_profiles(spark, sf_dir))


def genesis_and_horizon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the sender of the token's first transfer and the receiver of its last."""
    return labels.find_first_sender_and_last_receiver(inputs.transfers(spark, sf_dir))


def deposit_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exchange deposit wallets, with their sweep destinations and inflows."""
    profiles = build_counterparty_profiles(
        aggregate_pair_flows(inputs.transfers(spark, sf_dir))
    )
    return labels.find_deposit_wallets(materialise(profiles))


def pattern_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each wallet its matching subset of the ten pattern labels."""
    return labels.assign_pattern_labels(*inputs.load_pairs_and_profiles(spark, sf_dir))


def label_combinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count wallets per label combination and cross-check against external exchange tags."""
    tags = summarise_tags(read_table(spark, sf_dir, "wallet_tags"))
    return labels.count_label_combinations(pattern_labels(spark, sf_dir), tags)
