"""Queries that read the streaming tables after backfilling all transfers in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainsift.operators.cleaning import CALL_COLUMNS
from chainsift.operators.identity import get_addresses_with_label
from chainsift.operators.scoring import find_risky_wallets
from chainsift.queries import inputs
from chainsift.sources.tables import read_table
from chainsift.streaming import views
from chainsift.streaming.backfill import backfill
from chainsift.streaming.intake import TransferIntake


def _create_intake(spark: SparkSession) -> TransferIntake:
    output_path = inputs.new_output_path(spark)
    return TransferIntake(spark, f"{output_path}/inbox", output_path)


def _backfill_and_read_view(
    spark: SparkSession,
    folder: str,
    make_view: Callable[[TransferIntake], views.IncrementalView],
) -> DataFrame:
    intake = _create_intake(spark)
    view = make_view(intake)
    backfill(inputs.read_raw_transfers(spark, folder), intake, view)
    return view.read()


def stream_transfer_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned transfers, ingested incrementally with exactly-once semantics."""
    intake = _create_intake(spark)
    backfill(inputs.read_raw_transfers(spark, sf_dir), intake)
    return intake.ledger.transfers.read().drop("tx_day", "gas_limit", *CALL_COLUMNS)


def stream_daily_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate each sender's daily transfer count and amount."""
    return _backfill_and_read_view(spark, sf_dir, views.DailyAmounts)


def stream_wallet_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate each wallet's counts, amounts, gas and first and last timestamps."""
    return _backfill_and_read_view(spark, sf_dir, views.WalletTotals)


def stream_netted_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the incrementally maintained netted edges."""
    return _backfill_and_read_view(spark, sf_dir, views.NettedEdges)


def stream_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days on which a wallet's outgoing volume far exceeds its historical baseline."""
    return _backfill_and_read_view(spark, sf_dir, views.SpikeAlerts)


def stream_watchlist_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streamed transfers that involve a known anomalous or suspect wallet."""
    watchlist = views.build_watchlist(
        find_risky_wallets(read_table(spark, sf_dir, "model_errors")),
        get_addresses_with_label(read_table(spark, sf_dir, "wallet_tags"), "suspect"),
    )
    return _backfill_and_read_view(
        spark, sf_dir, lambda intake: views.WatchlistHits(intake, watchlist)
    )
