"""Enrich wallets with off-chain data: tags, owners and declared deposits."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from chainsift.functions import exact
from chainsift.functions.parsing import normalise
from chainsift.plans.joins import left_join_all, lookup
from chainsift.plans.lineage import materialise
from chainsift.plans.ranking import first_per_group


def _normalise_addresses(records: DataFrame) -> DataFrame:
    return records.withColumn("address", normalise("address")).filter(
        col("address").isNotNull()
    )


def summarise_tags(tags: DataFrame) -> DataFrame:
    """Return each tagged address's distinct labels and whether any tag marks it as an exchange."""
    return (
        _normalise_addresses(tags)
        .groupBy("address")
        .agg(
            sort_array(collect_set(normalise("tag_label"))).alias("tag_labels"),
            (count_if("is_exchange") > 0).alias("is_exchange"),
        )
    )


def get_addresses_with_label(tags: DataFrame, label: str) -> DataFrame:
    """Return the distinct addresses tagged with ``label``."""
    return (
        _normalise_addresses(tags)
        .filter(normalise("tag_label") == label)
        .select("address")
        .distinct()
    )


def with_tags(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tag_labels`` and ``is_exchange`` to a DataFrame with few rows per ``address``."""
    return df.join(summarise_tags(tags), "address", "left").select(
        *df.columns,
        coalesce("tag_labels", array()).alias("tag_labels"),
        coalesce("is_exchange", lit(False)).alias("is_exchange"),
    )


def get_latest_owners(owners: DataFrame) -> DataFrame:
    """Return the latest reported owner and the count of distinct reported owners per address."""
    record = struct("reported_at", "record_id", "owner_id", "owner_name", "source_kind")
    return (
        _normalise_addresses(owners)
        .filter(col("owner_id").isNotNull())
        .groupBy("address")
        .agg(
            F.max(record).alias("last"), count_distinct("owner_id").alias("owner_count")
        )
        .select(
            "address",
            "last.owner_id",
            "last.owner_name",
            "last.source_kind",
            "owner_count",
        )
    )


def get_owner_ids(owners: DataFrame) -> DataFrame:
    """Return each address's ``owner_id`` from :func:`get_latest_owners`."""
    return get_latest_owners(owners).select("address", "owner_id")


def enrich_wallets(wallets: DataFrame, tags: DataFrame, owners: DataFrame) -> DataFrame:
    """Attach tags and the latest identified owner to every wallet."""
    return left_join_all(with_tags(wallets, tags), get_latest_owners(owners)).fillna(
        0, ["owner_count"]
    )


def aggregate_declared_deposits(statements: DataFrame) -> DataFrame:
    """Return the count and exact sum of declared deposits per address.

    Statement lines are deduplicated by ``statement_id``.
    """
    deposit_lines = _normalise_addresses(statements).filter(
        normalise("trade_type") == "transfer_in"
    )
    return (
        first_per_group(deposit_lines, ["address"], ["statement_id"])
        .groupBy("address")
        .agg(
            exact.total(col("quantity")).alias("declared"),
            F.count(lit(1)).alias("statement_count"),
        )
    )


def reconcile_deposits(
    profiles: DataFrame, deposits: DataFrame, statements: DataFrame, owners: DataFrame
) -> DataFrame:
    """Reconcile on-chain inflows with declared amounts per detected or declared deposit wallet."""
    detected = deposits.select("address", lit(True).alias("is_deposit_wallet"))
    joined = left_join_all(
        detected.join(aggregate_declared_deposits(statements), "address", "full"),
        profiles.filter(col("received_count") > 0).select("address", "received"),
        get_owner_ids(owners),
    )
    zero = exact.of(lit(0))
    on_chain = coalesce("received", zero)
    declared = coalesce("declared", zero)
    status = (
        when(col("declared").isNull(), "undeclared")
        .when(col("received").isNull(), "not_on_chain")
        .when(on_chain > declared, "under_declared")
        .when(on_chain < declared, "over_declared")
        .otherwise("match")
    )
    return joined.select(
        "address",
        col("is_deposit_wallet").isNotNull().alias("is_deposit_wallet"),
        exact.to_double(on_chain).alias("onchain_amount"),
        exact.to_double(declared).alias("declared_amount"),
        coalesce("statement_count", lit(0)).alias("statement_count"),
        exact.to_double(exact.subtract(on_chain, declared)).alias("difference"),
        status.alias("status"),
        "owner_id",
    )


def build_case_files(
    wallet_owners: DataFrame,
    risky_wallets: DataFrame,
    risky_paths: DataFrame,
    routes: DataFrame,
    reconciled: DataFrame,
) -> DataFrame:
    """Aggregate the wallet count and risk indicators per identified owner, defaulting to 0.

    ``wallet_owners`` maps wallets to owners, as in :func:`get_owner_ids`. ``risky_paths`` links a
    ``risky_wallet`` to a downstream ``deposit_wallet``; ``routes`` does the same for ``via_1``, the
    first wallet after an exchange. Over-declaring at one address does not offset under-declaring at
    another.
    """
    deposit_owners = materialise(wallet_owners.toDF("deposit_wallet", "owner_id"))
    owner_routes = lookup(materialise(routes), deposit_owners, "deposit_wallet")
    payers = lookup(owner_routes, wallet_owners.toDF("via_1", "payer"), "via_1").filter(
        "payer != owner_id"
    )
    risky_sources = lookup(risky_paths, deposit_owners, "deposit_wallet")
    count = F.count(lit(1))
    undeclared = F.sum(greatest("difference", lit(0.0)))
    metrics = {
        "wallet_count": (wallet_owners, count),
        "anomalous_wallets": (
            wallet_owners.join(risky_wallets, "address", "semi"),
            count,
        ),
        "risky_sources": (risky_sources, count_distinct("risky_wallet")),
        "undeclared_amount": (reconciled.filter("owner_id IS NOT NULL"), undeclared),
        "paying_owners": (payers, count_distinct("payer")),
    }
    aggregates = [
        df.groupBy("owner_id").agg(agg_expr.alias(name))
        for name, (df, agg_expr) in metrics.items()
    ]
    return reduce(
        lambda left, right: left.join(right, "owner_id", "full"), aggregates
    ).fillna(0)
