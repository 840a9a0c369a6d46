"""Detect peel chains, in which each wallet forwards most of its funds and splits off the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from chainsift.functions import exact
from chainsift.plans.joins import lookup, with_group_totals
from chainsift.plans.lineage import (
    release_materialised,
    materialise,
    pin_measured,
    pinned_result,
)
from chainsift.plans.ranking import first_per_group


def _find_peel_wallets(edges: DataFrame) -> DataFrame:
    """Find wallets with one ``payer`` that forward most, but not all, of it to one recipient."""
    incoming_edge = F.max(
        struct(col("src").alias("payer"), col("amount").alias("received"))
    )
    inflows = (
        edges.groupBy(col("dst").alias("address"))
        .agg(when(count(lit(1)) == 1, incoming_edge).alias("edge"))
        .select("address", "edge.*")
    )
    largest_outflows = first_per_group(edges, [desc("amount"), "dst"], ["src"])
    forwarded = col("passed")
    received = col("received")
    is_peel = (forwarded < received) & (forwarded > exact.subtract(received, forwarded))
    return inflows.join(
        largest_outflows.toDF("address", "onward", "passed"), "address"
    ).filter(is_peel)


def _compute_chain_positions(peel_wallets: DataFrame) -> DataFrame:
    """Compute each peel wallet's ``chain_start`` and its ``hops`` from it by pointer jumping."""
    predecessors = peel_wallets.select(
        col("onward").alias("address"), col("address").alias("before")
    )
    is_chain_start = col("before").isNull()
    positions = peel_wallets.join(predecessors, "address", "left").select(
        "address",
        coalesce("before", "address").alias("chain_start"),
        (~is_chain_start).cast("bigint").alias("hops"),
        is_chain_start.alias("arrived"),
    )
    previous_states = []
    while True:
        positions, metrics = pin_measured(positions, open=count_if(~col("arrived")))
        release_materialised(*previous_states)
        if not metrics["open"]:
            return positions.drop("arrived")
        # Unresolved wallets all point to distinct ancestors, so this join has no hot key.
        ancestors = positions.toDF("chain_start", "further", "more_hops", "arrives")
        updated = positions.filter(~col("arrived")).join(ancestors, "chain_start")
        updated = updated.select(
            "address", "further", col("hops") + col("more_hops"), "arrives"
        )
        previous_states = [positions]
        positions = positions.filter("arrived").union(updated)


@pinned_result
def peel_chains(transfers: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return one row per wallet in a chain of two or more peel wallets, with no length limit.

    Amounts are summed per wallet pair and compared exactly. ``cashed_amount`` is the amount sent to
    ``deposits``, excluding the forwarded payment. ``funder`` is the payer of the first wallet.
    """
    totals = transfers.groupBy("src", "dst").agg(
        exact.total(col("amount")).alias("amount")
    )
    edges = materialise(totals.filter(col("amount") > exact.of(lit(0))))
    peel_wallets = materialise(_find_peel_wallets(edges))
    cash_outs = (
        lookup(edges, deposits.select(col("address").alias("dst")), "dst", "semi")
        .withColumnRenamed("src", "address")
        .transform(lookup, peel_wallets, "address")
        .filter(col("dst") != col("onward"))
        .groupBy("address")
        .agg(exact.to_double(exact.sum_amounts(col("amount"))).alias("cashed_amount"))
    )
    members = with_group_totals(
        materialise(
            _compute_chain_positions(peel_wallets)
            .join(peel_wallets, "address")
            .join(cash_outs, "address", "left")
        ),
        "chain_start",
        min_by("payer", "hops").alias("funder"),
        count(lit(1)).alias("chain_length"),
    )
    return members.filter(col("chain_length") > 1).select(
        "address",
        "chain_start",
        "funder",
        (col("hops") + 1).alias("chain_position"),
        "chain_length",
        exact.to_double(col("received")).alias("received_amount"),
        exact.to_double(col("passed")).alias("passed_amount"),
        coalesce("cashed_amount", lit(0.0)).alias("cashed_amount"),
    )
