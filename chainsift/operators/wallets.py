"""Per-wallet behaviour: flows, activity and counterparties.

All operators use partial aggregation before the shuffle, so hub wallets need no skew handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    least,
    lit,
    rint,
    stddev_pop,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from chainsift.functions import exact
from chainsift.functions.numeric import safe_divide
from chainsift.operators.edges import explode_pair_sides
from chainsift.plans.joins import split_duplicate_candidates
from chainsift.plans.lineage import materialise, row_count

# 2^13 hashes per sketch: exact up to that many neighbours, about 1.1% standard error beyond.
_SKETCH_SIZE_LOG2 = 13


def explode_transfer_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into two legs with ``address``, ``counterparty`` and ``is_out``."""

    def build_leg(address_col: str, counterparty_col: str, is_out: bool) -> Column:
        return struct(
            col(address_col).alias("address"),
            col(counterparty_col).alias("counterparty"),
            lit(is_out).alias("is_out"),
        )

    legs = array(build_leg("src", "dst", True), build_leg("dst", "src", False))
    return transfers.select(inline(legs), "*").drop("src", "dst")


def leg_direction() -> Column:
    """Return a leg's direction as 'out' or 'in'."""
    return when(col("is_out"), "out").otherwise("in").alias("direction")


def when_sent(col_name: str) -> Column:
    """Return the column's value for outgoing legs, otherwise null."""
    return when(col("is_out"), col(col_name))


def when_received(col_name: str) -> Column:
    """Return the column's value for incoming legs, otherwise null."""
    return when(~col("is_out"), col(col_name))


def wallet_totals(transfers: DataFrame, gas_col: str = "gas_used") -> DataFrame:
    """Aggregate in/out counts, amounts and gas, and first/last timestamps; supports streaming."""
    zero = lit(0)
    return (
        explode_transfer_legs(transfers)
        .groupBy("address")
        .agg(
            count_if(~col("is_out")).alias("total_in_tx_count"),
            count_if("is_out").alias("total_out_tx_count"),
            exact.sum_as_double(when_received("amount")).alias("total_in_amount"),
            exact.sum_as_double(when_sent("amount")).alias("total_out_amount"),
            coalesce(F.sum(when_received(gas_col)), zero).alias(f"total_in_{gas_col}"),
            coalesce(F.sum(when_sent(gas_col)), zero).alias(f"total_out_{gas_col}"),
            F.min("ts").alias("first_tx_time"),
            F.max("ts").alias("last_tx_time"),
        )
    )


def wallet_flows(transfers: DataFrame, gas_col: str = "gas_used") -> DataFrame:
    """Compute totals, means and amount per unit of gas by direction, or zeros if it is unused.

    ``gas_col`` is ``gas_used`` for the gas spent or ``gas_limit`` for the gas allowed.
    """
    means = {
        f"avg_{direction}_{metric}": safe_divide(
            col(f"total_{direction}_{metric}"), col(f"total_{direction}_tx_count")
        )
        for metric in ("amount", gas_col)
        for direction in ("in", "out")
    }
    efficiencies = {
        "recv_gas_efficiency": safe_divide(
            col("total_in_amount"), col(f"total_in_{gas_col}")
        ),
        "send_gas_efficiency": safe_divide(
            col("total_out_amount"), col(f"total_out_{gas_col}")
        ),
    }
    totals = wallet_totals(transfers, gas_col).drop("first_tx_time", "last_tx_time")
    return totals.withColumns(means | efficiencies)


def wallet_activity(transfers: DataFrame) -> DataFrame:
    """Compute active days, lifetime, daily rates, days per transfer and amount volatility."""
    totals = (
        explode_transfer_legs(transfers)
        .groupBy("address")
        .agg(
            count_distinct("tx_day").alias("active_days"),
            F.min("ts").alias("first_tx_time"),
            F.max("ts").alias("last_tx_time"),
            (datediff(F.max("tx_day"), F.min("tx_day")) + 1).alias("lifetime_days"),
            count(lit(1)).alias("transfers"),
            count_if("is_out").alias("out_transfers"),
            exact.sum_as_double(col("amount")).alias("moved"),
            exact.sum_as_double(when_sent("amount")).alias("moved_out"),
            stddev_pop("amount").alias("deviation"),
        )
    )
    active_days = col("active_days")
    return totals.select(
        "address",
        "active_days",
        "first_tx_time",
        "last_tx_time",
        col("lifetime_days").cast("bigint"),
        (col("transfers") / active_days).alias("tx_per_day"),
        (col("moved") / active_days).alias("amount_per_day"),
        (col("out_transfers") / active_days).alias("out_tx_per_day"),
        (col("moved_out") / active_days).alias("out_amount_per_day"),
        (active_days / col("transfers")).alias("period_days"),
        safe_divide(col("deviation"), col("moved") / col("transfers")).alias(
            "volatility"
        ),
    )


def wallet_neighbours(transfers: DataFrame, stored: bool = False) -> DataFrame:
    """Count distinct senders, receivers and two-way counterparties, and add degree centrality.

    Degree counts each (counterparty, transaction) combination, so centrality may exceed 1. Set
    ``stored`` when transfers are cheap to rescan, so deduplication shuffles only candidate rows.
    """
    is_forward = col("src") < col("dst")
    pair_cols = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    edges = transfers.select(
        *pair_cols, "tx_hash", is_forward.alias("forward"), (~is_forward).alias("back")
    )
    dedup_keys = ("src", "dst", "tx_hash")
    candidates, unique_edges = (
        split_duplicate_candidates(edges, *dedup_keys)
        if stored
        else (edges, edges.limit(0))
    )
    pairs = (
        candidates.groupBy(*dedup_keys)
        .agg(bool_or("forward").alias("forward"), bool_or("back").alias("back"))
        .unionByName(unique_edges)
        .groupBy("src", "dst")
        .agg(
            bool_or("forward").alias("forward"),
            bool_or("back").alias("back"),
            count(lit(1)).alias("degree"),
        )
    )
    has_sent = when(col("is_out"), col("forward")).otherwise(col("back"))
    has_received = when(col("is_out"), col("back")).otherwise(col("forward"))
    neighbours = materialise(
        explode_transfer_legs(pairs)
        .groupBy("address")
        .agg(
            count_if(has_received).alias("in_neighbor_count"),
            count_if(has_sent).alias("out_neighbor_count"),
            count_if(has_sent & has_received).alias("bidirectional_counterparties"),
            count(lit(1)).alias("counterparty_count"),
            F.sum("degree").alias("degree"),
        )
    )
    centrality = safe_divide(col("degree"), lit(row_count(neighbours) - 1))
    return neighbours.withColumn("degree_centrality", centrality).drop("degree")


def build_neighbour_sketches(transfers: DataFrame) -> DataFrame:
    """Build bounded, mergeable theta sketches of each wallet's senders and receivers."""
    return (
        explode_transfer_legs(transfers)
        .groupBy("address")
        .agg(
            count(lit(1)).alias("transfer_count"),
            theta_sketch_agg(when_received("counterparty"), _SKETCH_SIZE_LOG2).alias(
                "senders"
            ),
            theta_sketch_agg(when_sent("counterparty"), _SKETCH_SIZE_LOG2).alias(
                "receivers"
            ),
        )
    )


def merge_neighbour_sketches(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_neighbour_sketches` output across periods into one row per wallet."""
    return sketches.groupBy("address").agg(
        F.sum("transfer_count").alias("transfer_count"),
        theta_union_agg("senders", _SKETCH_SIZE_LOG2).alias("senders"),
        theta_union_agg("receivers", _SKETCH_SIZE_LOG2).alias("receivers"),
    )


def estimate_neighbour_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sender and receiver counts from the sketches."""

    def estimate(sketch_col: str) -> Column:
        return rint(theta_sketch_estimate(sketch_col)).cast("bigint")

    return sketches.select(
        "address",
        "transfer_count",
        estimate("senders").alias("in_neighbor_estimate"),
        estimate("receivers").alias("out_neighbor_estimate"),
    )


def build_counterparty_profiles(pairs: DataFrame) -> DataFrame:
    """Compute each wallet's counterparty counts and exact totals in each direction.

    Each ``some_`` column holds one matching counterparty, which is the only one if the count is 1.
    """
    has_sent = col("sent_count") > 0
    has_received = col("received_count") > 0
    counterparty = col("counterparty")
    return (
        explode_pair_sides(pairs)
        .groupBy("address")
        .agg(
            count_if(has_received).alias("senders"),
            count_if(has_sent).alias("receivers"),
            count(lit(1)).alias("counterparties"),
            count_if(~col("nets_out")).alias("net_senders"),
            F.sum("received_count").alias("received_count"),
            exact.sum_amounts(col("received")).alias("received"),
            exact.sum_amounts(col("sent")).alias("sent"),
            F.max(when(has_received, counterparty)).alias("some_sender"),
            F.max(when(has_sent, counterparty)).alias("some_receiver"),
            F.max(when(col("nets_out"), counterparty)).alias("some_net_receiver"),
        )
    )


def sole_counterparties(profiles: DataFrame) -> DataFrame:
    """Count the wallets that send only to or receive only from each wallet, and sum the amounts."""

    def build_entry(role: str, address: Column, amount_col: str) -> Column:
        return struct(
            lit(role).alias("role"),
            address.alias("address"),
            col(amount_col).alias("amount"),
        )

    entries = array(
        build_entry("itself", col("address"), "sent"),
        build_entry(
            "sender", when(col("receivers") == 1, col("some_receiver")), "sent"
        ),
        build_entry(
            "receiver", when(col("senders") == 1, col("some_sender")), "received"
        ),
    )
    role_filters = {role: col("role") == role for role in ("sender", "receiver")}
    counts = [
        count_if(has_role).alias(f"unique_{role}_nodes_count")
        for role, has_role in role_filters.items()
    ]
    amounts = [
        exact.to_double(exact.sum_amounts(when(has_role, col("amount")))).alias(
            f"unique_{role}_total_amount"
        )
        for role, has_role in role_filters.items()
    ]
    return (
        profiles.select(inline(entries))
        .filter(col("address").isNotNull())
        .groupBy("address")
        .agg(*counts, *amounts)
    )
