"""Incrementally maintained views over the stream of clean transfers.

Views reuse batch operators as update-mode streaming aggregations, keeping both results consistent.
There is no watermark: a transfer counts towards its event date no matter how late it arrives.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, sort_array

from chainsift.functions import exact
from chainsift.operators.days import compare_with_history, aggregate_sender_days
from chainsift.operators.edges import build_netted_edges, aggregate_pair_flows
from chainsift.operators.wallets import (
    leg_direction,
    explode_transfer_legs,
    wallet_totals,
)
from chainsift.plans.joins import lookup
from chainsift.plans.lineage import materialise
from chainsift.sources.batches import AppendTable, UpsertTable
from chainsift.streaming.intake import TransferIntake, run_available_now


class IncrementalView(ABC):
    """A table stored under ``name`` in the intake's folder and updated on each micro-batch."""

    name: str

    def __init__(self, intake: TransferIntake) -> None:
        self._intake = intake
        self._path = f"{intake.folder}/{self.name}"

    def catch_up(self) -> None:
        """Apply the clean transfers ingested since the last call."""
        changes = self._changes(self._intake.clean_stream())
        run_available_now(
            changes,
            self._apply,
            f"{self._intake.folder}/checkpoints/{self.name}",
            "update",
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last complete batch."""

    @abstractmethod
    def _changes(self, transfers: DataFrame) -> DataFrame:
        """Return the stream of changes to apply to the table."""

    @abstractmethod
    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch of changes. Must be idempotent per batch ID."""


class _AggregateView(IncrementalView):
    """Upserts the groups that each batch changed."""

    keys: tuple[str, ...]

    def __init__(self, intake: TransferIntake) -> None:
        super().__init__(intake)
        self._table = UpsertTable(intake.spark, self._path, self.keys)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        # Materialise even on a replay: Spark only commits state if the batch is consumed.
        self._table.write(materialise(changes), batch_id)


class DailyAmounts(_AggregateView):
    """Transfer count, total amount and maximum amount per sender and UTC day."""

    name = "daily_amounts"
    keys = ("src", "tx_day")

    def read(self) -> DataFrame:
        total = exact.to_double(col("total")).alias("total_amount")
        return self._table.read().select(
            *self.keys, "transfer_count", total, "max_amount"
        )

    def _changes(self, transfers: DataFrame) -> DataFrame:
        return aggregate_sender_days(transfers)


class WalletTotals(_AggregateView):
    """Running counts, amounts, gas usage and first and last timestamps per wallet."""

    name = "wallet_totals"
    keys = ("address",)

    def read(self) -> DataFrame:
        return self._table.read()

    def _changes(self, transfers: DataFrame) -> DataFrame:
        return wallet_totals(transfers)


class NettedEdges(_AggregateView):
    """Netted graph edges, keyed by unordered pair so a change of direction updates the same row."""

    name = "netted_edges"
    keys = ("pair",)

    def read(self) -> DataFrame:
        return self._table.read().drop("pair")

    def _changes(self, transfers: DataFrame) -> DataFrame:
        pair_key = sort_array(array("src", "dst"))
        return build_netted_edges(aggregate_pair_flows(transfers)).withColumn(
            "pair", pair_key
        )


class SpikeAlerts(_AggregateView):
    """Alerts for days on which a sender's volume far exceeds its historical baseline.

    A late transfer changes the baseline for all later days, so every day of an affected sender is
    re-evaluated. This may add, update or retract alerts.
    """

    name = "spike_days"
    keys = ("src", "tx_day")

    def __init__(self, intake: TransferIntake) -> None:
        super().__init__(intake)
        self._verdicts = UpsertTable(
            intake.spark, f"{intake.folder}/spike_alerts", self.keys
        )

    def read(self) -> DataFrame:
        return self._verdicts.read().filter("is_spike").drop("is_spike")

    def _changes(self, transfers: DataFrame) -> DataFrame:
        return aggregate_sender_days(transfers)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        changes = materialise(changes)
        super()._apply(changes, batch_id)
        senders = materialise(changes.select("src").distinct())
        scored_days = compare_with_history(self._table.fetch(senders))
        upserts = scored_days.filter("is_spike")
        if self._verdicts.batches(batch_id):
            active_alerts = self._verdicts.fetch(senders, before=batch_id).filter(
                "is_spike"
            )
            retracted = scored_days.filter(~col("is_spike")).join(
                active_alerts, list(self.keys), "semi"
            )
            upserts = upserts.unionByName(retracted)
        self._verdicts.write(upserts, batch_id)


def build_watchlist(anomalous: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return one row per address with a flag for each input; each must have unique addresses."""
    return (
        anomalous.select("address", lit(True).alias("is_anomalous"))
        .join(
            suspects.select("address", lit(True).alias("is_suspect")), "address", "full"
        )
        .fillna(False)
    )


class WatchlistHits(IncrementalView):
    """One row per transfer leg whose address is on the watchlist from :func:`build_watchlist`."""

    name = "watchlist_hits"

    def __init__(self, intake: TransferIntake, watchlist: DataFrame) -> None:
        super().__init__(intake)
        self._watched = materialise(watchlist)
        self._table = AppendTable(intake.spark, self._path)

    def read(self) -> DataFrame:
        return self._table.read()

    def _changes(self, transfers: DataFrame) -> DataFrame:
        legs = explode_transfer_legs(transfers)
        return legs.select(
            "load_seq", leg_direction(), "address", "counterparty", "ts", "amount"
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        hits = lookup(changes, self._watched, "address")
        self._table.write(
            hits.select(*changes.columns, "is_anomalous", "is_suspect"), batch_id
        )
