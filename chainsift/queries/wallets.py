"""Wallet-level queries: flows, activity, counterparties and daily outliers."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.operators import days, wallets
from chainsift.operators.edges import aggregate_pair_flows
from chainsift.queries import inputs


def wallet_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return inbound and outbound transfer counts, amounts and gas metrics per wallet."""
    transfer_metrics = ("total_{}_tx_count", "total_{}_amount", "avg_{}_amount")
    gas_metrics = ("total_{}_gas_used", "avg_{}_gas_used")
    columns = [
        name.format(side)
        for name in transfer_metrics + gas_metrics
        for side in ("in", "out")
    ]
    flows = wallets.wallet_flows(inputs.transfers(spark, sf_dir))
    return flows.select(
        "address", *columns, "recv_gas_efficiency", "send_gas_efficiency"
    )


def wallet_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active days, lifetime, daily rates, trading period and volatility per wallet."""
    return wallets.wallet_activity(inputs.transfers(spark, sf_dir))


def sole_counterparties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count counterparties that send only to or receive only from each wallet, with amounts."""
    pair_flows = aggregate_pair_flows(inputs.transfers(spark, sf_dir))
    return wallets.sole_counterparties(wallets.build_counterparty_profiles(pair_flows))


def wallet_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distinct sender, receiver and two-way counterparty counts, and degree centrality."""
    return wallets.wallet_neighbours(inputs.transfers(spark, sf_dir))


def approx_neighbour_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct sender and receiver counts using compact, mergeable sketches."""
    return wallets.estimate_neighbour_counts(
        wallets.build_neighbour_sketches(inputs.transfers(spark, sf_dir))
    )


def sender_day_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find senders with a day more than three standard deviations from their own daily mean."""
    return days.find_sender_day_outliers(
        days.aggregate_sender_days(inputs.transfers(spark, sf_dir))
    )


def outlier_day_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each wallet's days with a count, amount or gas limit far above the global norm."""
    return days.count_outlier_days(inputs.transfers(spark, sf_dir))


def equal_amount_payouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find senders that paid the same amount to several wallets in one day."""
    return days.find_equal_amount_payouts(inputs.transfers(spark, sf_dir))


def burst_distributors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days on which a wallet received a few large transfers and sent many small ones."""
    return days.find_burst_distributors(inputs.transfers(spark, sf_dir))
