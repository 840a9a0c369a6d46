"""Queries for tracing token flows to exchanges and attributing wallets to their owners."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.graph import paths, peeling
from chainsift.jobs.monitor import RiskMonitor
from chainsift.jobs.review import reconcile, write_case_files
from chainsift.operators.edges import build_netted_edges, wallets
from chainsift.operators.identity import enrich_wallets
from chainsift.operators.labels import find_deposit_wallets, assign_pattern_labels
from chainsift.operators.scoring import find_risky_wallets
from chainsift.plans.parallel import run_concurrently
from chainsift.queries import inputs
from chainsift.sources.tables import read_table
from chainsift.streaming.backfill import split_into_batches


def _load_netted_edges_and_deposits(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    pair_flows, profiles = inputs.load_pairs_and_profiles(spark, folder)
    return build_netted_edges(pair_flows), find_deposit_wallets(profiles)


def _read_tags_and_owners(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "wallet_tags"), read_table(
        spark, folder, "wallet_owners"
    )


def exchange_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find three-hop paths from exchange wallets to exchange deposit wallets."""
    return paths.find_exchange_paths(*_load_netted_edges_and_deposits(spark, sf_dir))


def exchange_route_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amount received via each exchange-to-deposit route, with endpoint identities."""
    routes = paths.ExchangeRoutes.of(*_load_netted_edges_and_deposits(spark, sf_dir))
    return routes.totals(*_read_tags_and_owners(spark, sf_dir))


def exchange_path_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wallets on exchange-to-deposit routes, with position, labels, tags and owner."""
    pair_flows, profiles = inputs.load_pairs_and_profiles(spark, sf_dir)
    routes, labels = run_concurrently(
        spark,
        lambda: paths.ExchangeRoutes.of(
            build_netted_edges(pair_flows), find_deposit_wallets(profiles)
        ),
        lambda: assign_pattern_labels(pair_flows, profiles),
    )
    return routes.wallets(labels, *_read_tags_and_owners(spark, sf_dir))


def risky_deposit_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find paths of up to three hops from high-error wallets to deposit wallets."""
    risky_wallets = find_risky_wallets(read_table(spark, sf_dir, "model_errors"))
    return paths.find_risky_deposit_paths(
        *_load_netted_edges_and_deposits(spark, sf_dir), risky_wallets
    )


def peel_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find peel chains, where each wallet forwards most of an amount, and their cash-outs."""
    _, deposit_wallets = _load_netted_edges_and_deposits(spark, sf_dir)
    return peeling.peel_chains(inputs.transfers(spark, sf_dir), deposit_wallets)


def monitor_risky_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the risk monitor over all transfers in two batches and return the final watchlist."""
    monitor = RiskMonitor(spark, inputs.new_output_path(spark))
    errors = read_table(spark, sf_dir, "model_errors")
    owners = read_table(spark, sf_dir, "wallet_owners")
    *earlier_batches, last_batch = split_into_batches(
        inputs.read_raw_transfers(spark, sf_dir), 2
    )
    for batch in earlier_batches:
        monitor.run(batch, errors, owners)
    return monitor.run(last_batch, errors, owners)


def reconcile_deposits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each deposit wallet's on-chain inflows against its declared amounts."""
    return reconcile(
        inputs.transfers(spark, sf_dir),
        read_table(spark, sf_dir, "trade_statements"),
        read_table(spark, sf_dir, "wallet_owners"),
        inputs.new_output_path(spark),
    )


def identified_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each wallet with its external tags and latest identified owner."""
    return enrich_wallets(
        wallets(inputs.transfers(spark, sf_dir)), *_read_tags_and_owners(spark, sf_dir)
    )


def owner_case_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each identified owner's risky wallet links, undeclared deposits and funding owners."""
    table_names = ("model_errors", "wallet_owners", "trade_statements")
    tables = [read_table(spark, sf_dir, name) for name in table_names]
    return write_case_files(
        inputs.transfers(spark, sf_dir), *tables, inputs.new_output_path(spark)
    )
