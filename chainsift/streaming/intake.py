"""Ingest raw transfer files as they arrive and expose the cleaned transfers as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainsift.operators.cleaning import TRANSFER_COLUMNS
from chainsift.plans.lineage import temporary_pins
from chainsift.sources.schemas import RAW_SCHEMA
from chainsift.streaming.ledger import TransferLedger

# Approximate micro-batch size when processing a backlog.
_TRIGGER_LIMITS = {"maxBytesPerTrigger": str(64 << 30)}


def run_available_now(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
) -> None:
    """Pass all data that has arrived since the last checkpoint to ``sink``, then stop.

    After a failure, Spark replays the uncommitted batch with the same ID, so a sink that is
    idempotent by batch ID gets exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_pins():
            sink(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


class TransferIntake:
    """Ingests raw Parquet files from ``inbox`` into a ledger stored in ``folder``."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.ledger = TransferLedger(spark, folder)

    def catch_up(self) -> None:
        """Ingest the files that have arrived since the last call from any process."""
        raw_stream = (
            self.spark.readStream.options(**_TRIGGER_LIMITS)
            .schema(RAW_SCHEMA)
            .parquet(self.inbox)
        )
        run_available_now(
            raw_stream, self.ledger.take, f"{self.folder}/checkpoints/intake"
        )

    def clean_stream(self) -> DataFrame:
        """Return the ledger's clean transfers as a stream; read it after :meth:`catch_up` returns."""
        schema = ", ".join(map(" ".join, TRANSFER_COLUMNS.items()))
        reader = self.spark.readStream.schema(schema).options(
            **_TRIGGER_LIMITS, recursiveFileLookup=True
        )
        return reader.parquet(self.ledger.transfers.path)
