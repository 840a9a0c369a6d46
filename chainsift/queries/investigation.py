"""Queries for investigating the wallets that the stored models score as most anomalous."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.graph import paths
from chainsift.operators import investigation
from chainsift.operators.cleaning import CALL_COLUMNS
from chainsift.operators.days import find_burst_distributors
from chainsift.operators.edges import directed_edges, aggregate_pair_flows
from chainsift.operators.labels import find_deposit_wallets, assign_pattern_labels
from chainsift.operators.scoring import (
    ATTENTION_MODEL,
    MEAN_MODEL,
    compute_z_scores,
    find_risky_wallets,
)
from chainsift.operators.wallets import build_counterparty_profiles
from chainsift.plans.lineage import materialise
from chainsift.queries import inputs
from chainsift.sources.tables import read_table


def _load_targets(spark: SparkSession, folder: str) -> DataFrame:
    return investigation.select_targets(
        compute_z_scores(inputs.errors(spark, folder, MEAN_MODEL))
    )


def _load_target_history(spark: SparkSession, folder: str) -> DataFrame:
    return investigation.get_target_history(
        inputs.transfers(spark, folder), _load_targets(spark, folder)
    )


def investigate_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the most anomalous wallets: totals, active period and counterparty concentration."""
    targets = _load_targets(spark, sf_dir)
    history = investigation.get_target_history(inputs.transfers(spark, sf_dir), targets)
    return investigation.profile_targets(targets, history)


def report_multisends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the transactions with the most transfers for each anomalous wallet."""
    return investigation.find_multisends(_load_target_history(spark, sf_dir))


def top_counterparties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each anomalous wallet's top ten counterparties by transfer count and by amount."""
    return investigation.get_top_counterparties(_load_target_history(spark, sf_dir))


def spike_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each anomalous wallet's ten highest-volume days."""
    return investigation.get_top_volume_days(_load_target_history(spark, sf_dir))


def call_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each anomalous wallet's most frequent methods, function names and call data."""
    return investigation.profile_calls(_load_target_history(spark, sf_dir))


def latest_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each anomalous wallet's ten most recent transfers."""
    return investigation.get_latest_transfers(_load_target_history(spark, sf_dir))


def ego_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the ego networks of the five most anomalous wallets."""
    edges = directed_edges(inputs.transfers(spark, sf_dir))
    return paths.extract_ego_networks(edges, _load_targets(spark, sf_dir))


def anomaly_case_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify high-error wallets as batch senders, deposit wallets or exchange-funded wallets."""
    transfers = materialise(
        inputs.transfers(spark, sf_dir).drop("tx_hash", *CALL_COLUMNS)
    )
    pair_flows = materialise(aggregate_pair_flows(transfers))
    return investigation.classify_risky_wallets(
        find_risky_wallets(read_table(spark, sf_dir, "model_errors")),
        pair_flows,
        find_deposit_wallets(materialise(build_counterparty_profiles(pair_flows))),
        find_burst_distributors(transfers),
    )


def risk_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all wallets by stored attention-model error, enriched with flows, labels and owners."""
    pair_flows, profiles = inputs.load_pairs_and_profiles(spark, sf_dir)
    return investigation.rank_wallets_by_risk(
        profiles,
        assign_pattern_labels(pair_flows, profiles),
        compute_z_scores(inputs.errors(spark, sf_dir, ATTENTION_MODEL)),
        read_table(spark, sf_dir, "wallet_owners"),
    )
