"""The ten trading-pattern labels, derived from the graph structure alone.

``pairs`` is the output of :func:`~chainsift.operators.edges.aggregate_pair_flows` and ``profiles``
is the output of :func:`~chainsift.operators.wallets.build_counterparty_profiles`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from chainsift.functions import exact
from chainsift.functions.numeric import floor_div
from chainsift.operators.cleaning import CHAIN_ORDER
from chainsift.operators.edges import build_exact_netted_edges, explode_pair_sides
from chainsift.operators.wallets import explode_transfer_legs
from chainsift.plans.joins import lookup
from chainsift.plans.lineage import materialise, row_count
from chainsift.plans.parallel import run_concurrently
from chainsift.plans.ranking import get_nth_smallest

# The pattern labels, in the order they appear in a wallet's label array.
LABELS = (
    "A_silkroad",
    "B_pocket",
    "C_bottleneck",
    "D_receiver",
    "E_passthrough",
    "F_supernode",
    "G_genesis",
    "H_horizon",
    "I_identifier",
    "X_exchange",
)

# Flow pattern thresholds: high and low counterparty counts, and the sender-to-receiver ratio.
_MANY, _FEW, _NARROWING = 10, 5, 4


def find_large_flow_wallets(pairs: DataFrame, top_percent: int = 1) -> DataFrame:
    """Return the wallets at either end of the largest net flows, including ties at the threshold."""
    netted_edges = materialise(
        build_exact_netted_edges(pairs).select("src", "dst", "net_value")
    )
    position = (
        row_count(netted_edges) - 1 - row_count(netted_edges) * top_percent // 100
    )
    threshold_value = get_nth_smallest(
        netted_edges, "net_value", position, exact.to_double
    )
    threshold = exact.literal(threshold_value) if threshold_value else exact.of(lit(0))
    return (
        explode_transfer_legs(netted_edges.filter(col("net_value") >= threshold))
        .groupBy("address")
        .agg(
            count_if("is_out").alias("large_out_edges"),
            count_if(~col("is_out")).alias("large_in_edges"),
        )
        .withColumn("cut_value", exact.to_double(threshold))
    )


def classify_flow_patterns(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flag receive-only wallets, bottlenecks, receivers of bottlenecks and fan-out wallets."""
    senders = col("senders")
    receivers = col("receivers")
    has_few_receivers = (receivers < _FEW) | (
        receivers < floor_div(senders, _NARROWING)
    )
    is_bottleneck = (senders > _MANY) & (receivers > 0) & has_few_receivers
    payments = (
        explode_pair_sides(pairs)
        .filter(col("sent_count") > 0)
        .select("address", "counterparty")
    )
    bottleneck_receivers = (
        lookup(
            payments,
            profiles.filter(is_bottleneck).select("address"),
            "address",
            "semi",
        )
        .select(col("counterparty").alias("address"), lit(True).alias("is_receiver"))
        .distinct()
    )
    return profiles.join(bottleneck_receivers, "address", "left").select(
        "address",
        "senders",
        "receivers",
        ((senders > 0) & (receivers == 0)).alias("is_pocket"),
        is_bottleneck.alias("is_bottleneck"),
        col("is_receiver").isNotNull().alias("is_receiver"),
        ((senders > 0) & (receivers > _MANY)).alias("is_passthrough"),
    )


def find_first_sender_and_last_receiver(transfers: DataFrame) -> DataFrame:
    """Return the token's first sender and last receiver, with the details of those transfers."""

    def build_endpoint(label: str, address_col: str) -> Column:
        label_fields = (lit(label).alias("label"), col(address_col).alias("address"))
        return struct(*CHAIN_ORDER, *label_fields, "tx_hash", "amount")

    endpoints = array(
        F.min(build_endpoint("G_genesis", "src")),
        F.max(build_endpoint("H_horizon", "dst")),
    )
    return (
        transfers.agg(endpoints.alias("ends"))
        .select(inline("ends"))
        .filter(col("label").isNotNull())
        .select("label", "address", "ts", "tx_hash", "amount")
    )


def get_first_and_last_addresses(pairs: DataFrame) -> tuple[str | None, str | None]:
    """Return the addresses of :func:`find_first_sender_and_last_receiver`, using ``pairs``."""

    def select_wallet(is_wallet_a: Column) -> Column:
        return when(is_wallet_a, col("wallet_a")).otherwise(col("wallet_b"))

    first_sender = min_by(select_wallet(col("first.forward")), "first")
    last_receiver = max_by(select_wallet(~col("last.forward")), "last")
    return tuple(pairs.agg(first_sender, last_receiver).first())


def count_supernode_leaves(
    pairs: DataFrame,
    profiles: DataFrame,
    min_receivers: int = 20,
    leaf_threshold: int = 100,
    received_percentile: int = 90,
) -> DataFrame:
    """Count each high fan-out sender's leaves: small receivers with no other counterparty."""
    profiles = materialise(profiles)
    # No wallet lies strictly between the two values that a percentile interpolates, so the lower
    # value is an equivalent threshold.
    position = (row_count(profiles) - 1) * received_percentile // 100
    threshold_value = get_nth_smallest(profiles, "received", position, exact.to_double)
    threshold = exact.literal(threshold_value) if threshold_value else exact.of(lit(0))
    _, last_receiver = get_first_and_last_addresses(pairs)
    leaf_counts = (
        profiles.filter((col("counterparties") == 1) & (col("net_senders") == 1))
        .filter((col("received") <= threshold) & (col("address") != lit(last_receiver)))
        .groupBy(col("some_sender").alias("address"))
        .agg(count(lit(1)).alias("leaf_count"))
    )
    return (
        profiles.filter(col("receivers") >= min_receivers)
        .select("address", "receivers")
        .join(leaf_counts, "address", "left")
        .fillna(0, ["leaf_count"])
        .withColumn("is_supernode", col("leaf_count") > leaf_threshold)
    )


def find_deposit_wallets(
    profiles: DataFrame, min_net_senders: int = 5, min_exchange_senders: int = 10
) -> DataFrame:
    """Return wallets that receive from several senders and sweep into one high fan-in exchange."""
    candidates = profiles.filter(
        (col("receivers") == 1) & (col("net_senders") >= min_net_senders)
    ).select(
        "address",
        col("some_net_receiver").alias("exchange_address"),
        "net_senders",
        "received_count",
        exact.to_double(col("received")).alias("received_amount"),
    )
    exchanges = profiles.filter(col("senders") >= min_exchange_senders).select(
        col("address").alias("exchange_address")
    )
    return lookup(candidates, exchanges, "exchange_address", "semi").select(
        *candidates.columns
    )


def assign_pattern_labels(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every wallet with a sorted array of the ``LABELS`` that apply to it."""
    pairs, profiles = materialise(pairs), materialise(profiles)
    large_flows, flow_patterns, supernodes, deposits, (first_sender, last_receiver) = (
        run_concurrently(
            pairs.sparkSession,
            lambda: find_large_flow_wallets(pairs),
            lambda: classify_flow_patterns(pairs, profiles),
            lambda: count_supernode_leaves(pairs, profiles),
            lambda: find_deposit_wallets(profiles),
            lambda: get_first_and_last_addresses(pairs),
        )
    )

    def apply_label_rules(
        df: DataFrame, address_col: str = "address", **rules: Column
    ) -> DataFrame:
        labels = array(*[when(condition, label) for label, condition in rules.items()])
        return df.select(
            col(address_col).alias("address"), explode(labels).alias("label")
        )

    label_dfs = [
        apply_label_rules(large_flows, A_silkroad=lit(True)),
        apply_label_rules(
            flow_patterns,
            B_pocket=col("is_pocket"),
            C_bottleneck=col("is_bottleneck"),
            D_receiver=col("is_receiver"),
            E_passthrough=col("is_passthrough"),
            G_genesis=col("address") == lit(first_sender),
            H_horizon=col("address") == lit(last_receiver),
        ),
        apply_label_rules(supernodes, F_supernode=col("is_supernode")),
        apply_label_rules(deposits, I_identifier=lit(True)),
        apply_label_rules(deposits, "exchange_address", X_exchange=lit(True)),
    ]
    return (
        reduce(DataFrame.unionByName, label_dfs)
        .groupBy("address")
        .agg(sort_array(collect_set("label")).alias("labels"))
        .withColumn("label_count", size("labels"))
    )


def count_label_combinations(labels: DataFrame, tags: DataFrame) -> DataFrame:
    """Count wallets per label combination, and how many external sources tag as exchanges.

    ``tags`` is the output of :func:`~chainsift.operators.identity.summarise_tags`.
    """
    return (
        labels.join(tags, "address", "left")
        .groupBy(array_join("labels", "+").alias("combination"))
        .agg(
            count(lit(1)).alias("wallet_count"),
            count("is_exchange").alias("tagged_count"),
            count_if("is_exchange").alias("exchange_count"),
        )
        .withColumn("exchange_share", try_divide("exchange_count", "tagged_count"))
    )
