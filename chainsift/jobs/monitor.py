"""Incremental monitoring: ingest new transfers, refresh the graph and labels, trace risky paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chainsift.functions import exact
from chainsift.graph.paths import risky_path_counts, build_watch_list
from chainsift.operators.edges import build_netted_edges, aggregate_pair_flows
from chainsift.operators.labels import find_deposit_wallets, assign_pattern_labels
from chainsift.operators.scoring import find_risky_wallets
from chainsift.operators.wallets import build_counterparty_profiles
from chainsift.plans.lineage import materialise, temporary_pins
from chainsift.plans.parallel import run_concurrently
from chainsift.sources.batches import AppendTable, UpsertTable
from chainsift.sources.tables import create_small_table, write_parquet
from chainsift.streaming.ledger import TransferLedger

_PAIR_KEYS = ["wallet_a", "wallet_b"]


def _merge_flows(flows: DataFrame) -> DataFrame:
    return flows.groupBy(*_PAIR_KEYS).agg(
        F.sum("forward_count").alias("forward_count"),
        F.sum("back_count").alias("back_count"),
        exact.sum_amounts(col("forward_amount")).alias("forward_amount"),
        exact.sum_amounts(col("back_amount")).alias("back_amount"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


class RiskMonitor:
    """Incrementally maintains the ledger, ``pairs`` and ``labels`` tables in one directory.

    Each run records its ``load_seq`` range first, then writes each table under its run ID. If a run
    is interrupted, the next one completes that same range before starting a new one.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._folder = base_path
        self._runs = AppendTable(spark, f"{base_path}/runs")
        self.ledger = TransferLedger(spark, base_path)
        self.pairs = UpsertTable(spark, f"{base_path}/pairs", _PAIR_KEYS)
        self.labels = UpsertTable(spark, f"{base_path}/labels", ["address"])

    @temporary_pins()
    def run(self, raw: DataFrame, errors: DataFrame, owners: DataFrame) -> DataFrame:
        """Process rows added to ``raw`` since the last run; write and return ``watch_list``."""
        for pending_run_id in range(self.pairs.next_batch(), self._runs.next_batch()):
            self._take(raw, pending_run_id)
        if self._open_run(raw):
            self._take(raw, self._runs.next_batch() - 1)

        pairs = materialise(self.pairs.read())
        profiles, risky_wallets = run_concurrently(
            self._spark,
            lambda: materialise(build_counterparty_profiles(pairs)),
            lambda: materialise(find_risky_wallets(errors)),
        )

        def write_watch_list() -> DataFrame:
            path_counts = risky_path_counts(
                build_netted_edges(pairs), find_deposit_wallets(profiles), risky_wallets
            )
            return write_parquet(
                build_watch_list(path_counts, risky_wallets, owners),
                self._folder,
                "watch_list",
            )

        watch_list, _ = run_concurrently(
            self._spark, write_watch_list, lambda: self._refresh_labels(pairs, profiles)
        )
        return watch_list

    def _open_run(self, raw: DataFrame) -> bool:
        """Record the ``load_seq`` range of unprocessed rows; only the first run may be empty."""
        run_id = self._runs.next_batch()
        high_watermark = (
            self._runs.read().agg(F.max("last_seq")).first()[0] if run_id else None
        )
        new_rows = (
            raw
            if high_watermark is None
            else raw.filter(col("load_seq") > high_watermark)
        )
        seq_range = new_rows.agg(F.min("load_seq"), F.max("load_seq")).first()
        if run_id and seq_range[0] is None:
            return False
        self._runs.write(
            create_small_table(
                self._spark, [seq_range], "first_seq bigint, last_seq bigint"
            ),
            run_id,
        )
        return True

    def _take(self, raw: DataFrame, run_id: int) -> None:
        first_seq, last_seq = map(lit, self._runs.read_batch(run_id).first())
        self.ledger.take(
            raw.filter(col("load_seq").between(first_seq, last_seq)), run_id
        )
        flows = aggregate_pair_flows(self.ledger.transfers.read_batch(run_id))
        if run_id:
            flows = materialise(flows)
            flows = _merge_flows(
                flows.unionByName(self.pairs.fetch(flows.select(*_PAIR_KEYS)))
            )
        self.pairs.write(flows, run_id)

    def _refresh_labels(self, pairs: DataFrame, profiles: DataFrame) -> None:
        """Recompute all labels, as they depend on graph-wide percentiles; upsert the changes."""
        labels = assign_pattern_labels(pairs, profiles)
        if self.labels.batches():
            labels = labels.join(self.labels.read(), ["address", "labels"], "anti")
        self.labels.write(labels, self.labels.next_batch())
