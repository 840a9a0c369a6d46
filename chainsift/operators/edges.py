"""Build the wallet graph's edge tables: directed, keyed by transaction, undirected and netted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from chainsift.functions import exact
from chainsift.operators.cleaning import CHAIN_ORDER
from chainsift.plans.joins import split_duplicate_candidates


def wallets(edges: DataFrame) -> DataFrame:
    """Return the distinct source and destination addresses of transfers or edges."""
    endpoints = edges.select(explode(array("src", "dst")).alias("address"))
    return endpoints.filter(col("address").isNotNull()).distinct()


def directed_edges(transfers: DataFrame) -> DataFrame:
    """Build one edge per sender and receiver, with total amount, count and earliest timestamp."""
    return transfers.groupBy("src", "dst").agg(
        exact.sum_as_double(col("amount")).alias("total_amount"),
        count(lit(1)).alias("tx_count"),
        F.min("ts").alias("first_tx_time"),
    )


def keyed_edges(transfers: DataFrame, stored: bool = False) -> DataFrame:
    """Build the models' input multigraph, with one edge per sender, receiver and transaction.

    If a transaction has several transfers for the same pair, the edge takes its timestamp, amount
    and gas from the last one. Set ``stored`` when the input is cheap to rescan, so only duplicate
    candidates are shuffled.
    """
    if stored:
        candidates, unique_rows = split_duplicate_candidates(
            transfers, "src", "dst", "tx_hash"
        )
        merged = keyed_edges(candidates)
        return (
            unique_rows.withColumn("merged_count", lit(1))
            .select(*merged.columns)
            .union(merged)
        )
    return (
        transfers.groupBy("src", "dst", "tx_hash")
        .agg(
            F.max(struct(*CHAIN_ORDER, "amount", "gas_used")).alias("last"),
            count(lit(1)).alias("merged_count"),
        )
        .select(
            "src",
            "dst",
            "tx_hash",
            "last.ts",
            "last.amount",
            "last.gas_used",
            "merged_count",
        )
    )


def with_reverse_edges(
    edges: DataFrame, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Emit each edge in both directions in a single pass."""
    both_directions = array(
        struct(src, dst), struct(col(dst).alias(src), col(src).alias(dst))
    )
    return edges.select(
        inline(both_directions),
        *[name for name in edges.columns if name not in (src, dst)],
    )


def aggregate_pair_flows(transfers: DataFrame) -> DataFrame:
    """Aggregate transfers into one row per unordered wallet pair. Supports streaming.

    ``wallet_a`` is the smaller address, and "forward" means from it to ``wallet_b``. Amounts are
    exact. ``first`` and ``last`` hold the chain position and direction of the pair's earliest and
    latest transfers. Netted edges, labels and paths all derive from this table without rescanning
    the transfers.
    """
    is_forward = col("src") < col("dst")
    chain_position = struct(*CHAIN_ORDER, is_forward.alias("forward"))
    return transfers.groupBy(
        least("src", "dst").alias("wallet_a"), greatest("src", "dst").alias("wallet_b")
    ).agg(
        count_if(is_forward).alias("forward_count"),
        count_if(~is_forward).alias("back_count"),
        exact.total(when(is_forward, col("amount"))).alias("forward_amount"),
        exact.total(when(~is_forward, col("amount"))).alias("back_amount"),
        F.min(chain_position).alias("first"),
        F.max(chain_position).alias("last"),
    )


def _is_net_flow_forward() -> Column:
    """Return whether the net flow is forward, breaking ties by the first transfer's direction."""
    forward_amount = col("forward_amount")
    back_amount = col("back_amount")
    return when(forward_amount == back_amount, col("first.forward")).otherwise(
        forward_amount > back_amount
    )


def explode_pair_sides(pairs: DataFrame) -> DataFrame:
    """Explode each row of :func:`aggregate_pair_flows` into one row per wallet.

    ``nets_out`` is true for the source wallet of the pair's netted edge.
    """

    def build_side(
        address_col: str,
        counterparty_col: str,
        out_prefix: str,
        in_prefix: str,
        nets_out: Column,
    ) -> Column:
        return struct(
            col(address_col).alias("address"),
            col(counterparty_col).alias("counterparty"),
            col(f"{out_prefix}_count").alias("sent_count"),
            col(f"{in_prefix}_count").alias("received_count"),
            col(f"{out_prefix}_amount").alias("sent"),
            col(f"{in_prefix}_amount").alias("received"),
            nets_out.alias("nets_out"),
        )

    sides = array(
        build_side("wallet_a", "wallet_b", "forward", "back", _is_net_flow_forward()),
        build_side("wallet_b", "wallet_a", "back", "forward", ~_is_net_flow_forward()),
    )
    return pairs.select(inline(sides), col("first.ts").alias("first_tx_time"))


def build_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Build one undirected edge per pair, with the signed net amount from the smaller address."""
    net_amount = exact.subtract(col("forward_amount"), col("back_amount"))
    return pairs.select(
        "wallet_a",
        "wallet_b",
        exact.to_double(net_amount).alias("net_value"),
        (col("forward_count") + col("back_count")).alias("tx_count"),
        col("first.ts").alias("first_tx_time"),
    )


def build_exact_netted_edges(pairs: DataFrame) -> DataFrame:
    """Like :func:`build_netted_edges`, but keep ``net_value`` exact for comparison and ranking."""
    return (
        explode_pair_sides(pairs)
        .filter("nets_out")
        .select(
            col("address").alias("src"),
            col("counterparty").alias("dst"),
            exact.subtract(col("sent"), col("received")).alias("net_value"),
            (col("sent_count") - col("received_count")).alias("net_count"),
            "first_tx_time",
        )
    )


def build_netted_edges(pairs: DataFrame) -> DataFrame:
    """Build one edge per pair in the direction of the net token flow."""
    return build_exact_netted_edges(pairs).withColumn(
        "net_value", exact.to_double(col("net_value"))
    )
