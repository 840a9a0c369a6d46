"""Persistent ledger that deduplicates across batches to ingest each transfer exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainsift.operators import cleaning
from chainsift.plans.lineage import materialise, temporary_pins
from chainsift.plans.parallel import run_concurrently
from chainsift.sources.batches import AppendTable, UpsertTable
from chainsift.sources.schemas import conform_to_raw_schema


class TransferLedger:
    """Stores clean ``transfers``, rejected rows in ``quarantine``, and all dedup keys seen so far.

    Duplicates can arrive years late and the earliest occurrence in a batch must be kept, so neither
    a watermark nor ``dropDuplicates`` is suitable. Dedup keys are stored in a table with no expiry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.transfers = AppendTable(spark, f"{folder}/transfers")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self._identities = UpsertTable(spark, f"{folder}/identities", ["identity"])

    @temporary_pins()
    def take(self, raw_df: DataFrame, batch_id: int) -> None:
        """Validate, deduplicate and store one batch of raw rows. Idempotent per batch ID."""
        seen_keys = None
        if self._identities.batches(batch_id):
            incoming_keys = (
                conform_to_raw_schema(raw_df).select(cleaning.dedup_key()).distinct()
            )
            seen_keys = self._identities.fetch(incoming_keys, before=batch_id)
        validated = materialise(cleaning.validate_transfers(raw_df, seen_keys))
        deduplicated = validated.filter(col("first_load_seq").isNull())
        run_concurrently(
            raw_df.sparkSession,
            lambda: self.transfers.write(
                cleaning.select_valid_transfers(validated), batch_id
            ),
            lambda: self.quarantine.write(
                cleaning.select_rejected_records(validated), batch_id
            ),
            lambda: self._identities.write(
                deduplicated.select("identity", "load_seq"), batch_id
            ),
        )
