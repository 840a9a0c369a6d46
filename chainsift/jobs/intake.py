"""Jobs that ingest transfers from block explorer pages, CSV exports and raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from chainsift.operators import cleaning, collection
from chainsift.plans.joins import sift
from chainsift.plans.lineage import materialise, pin_measured, temporary_pins
from chainsift.plans.parallel import run_concurrently
from chainsift.plans.ranking import number_rows
from chainsift.sources import exports, pages
from chainsift.sources.batches import UpsertTable
from chainsift.sources.schemas import (
    FIELDS,
    DEDUP_KEY_COLUMNS,
    RAW_SCHEMA,
    conform_to_raw_schema,
)
from chainsift.sources.tables import write_csv, write_parquet

log = logging.getLogger(__name__)


def collect(responses: DataFrame, period: pages.Period, output: str) -> DataFrame:
    """Parse landed API responses into one transfer file for a period, and return its entries.

    Writes ``transfers`` (CSV with the explorer's field names, plus ``amount``). Failed and
    malformed pages are written to ``unusable_pages`` and never fail the job.
    """
    parsed, metrics = pin_measured(
        pages.parse_pages(responses), bad=count_if(pages.needs_refetch())
    )
    if metrics["bad"]:
        log.warning(
            "%d pages are failed or malformed, see %s/unusable_pages",
            metrics["bad"],
            output,
        )
    write_parquet(
        parsed.filter(pages.needs_refetch()).drop("entries"), output, "unusable_pages"
    )
    entries = materialise(pages.extract_unique_entries(parsed, period))
    fields = [col(column).alias(field) for field, column in FIELDS.items()]
    write_csv(
        entries.orderBy("page_id", "position").select(*fields, "amount"),
        output,
        "transfers",
    )
    return entries


@temporary_pins()
def audit_collection(responses: DataFrame, period: pages.Period, output: str) -> None:
    """Write each run's per-chunk fetch log (``chunk_log``) and missing block ranges (``gaps``)."""
    write_parquet(collection.build_chunk_log(responses, period), output, "chunk_log")
    write_parquet(collection.find_coverage_gaps(responses), output, "gaps")


@temporary_pins()
def load_exports(files: DataFrame, output: str) -> DataFrame:
    """Load CSV files with differing headers into one typed table, and return it.

    Writes ``transfers``, ``schema_report`` (missing columns per file) and ``malformed_records``.
    """
    parsed = materialise(exports.parse_exports(files))
    transfers, _, _ = run_concurrently(
        files.sparkSession,
        lambda: write_parquet(exports.get_typed_records(parsed), output, "transfers"),
        lambda: write_parquet(
            exports.build_schema_report(parsed), output, "schema_report"
        ),
        lambda: write_parquet(
            exports.get_malformed_records(parsed), output, "malformed_records"
        ),
    )
    return transfers


def load_export_folder(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Run :func:`load_exports` on a directory's ``.csv`` files and write their IDs to ``files``."""
    files = exports.read_export_folder(spark, input_path)
    write_parquet(files.drop("csv_text"), output, "files")
    return load_exports(files, output)


@temporary_pins()
def clean(raw: DataFrame, output: str) -> DataFrame:
    """Write and return the valid ``transfers``; write rejected rows to ``quarantine``."""
    validated = cleaning.validate_transfers(raw)
    transfers, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_parquet(
            cleaning.select_valid_transfers(validated), output, "transfers"
        ),
        lambda: write_parquet(
            cleaning.select_rejected_records(validated), output, "quarantine"
        ),
    )
    return transfers


class RawTransferStore:
    """A store of raw transfers, one row per deduplication key, that merges in collected entries.

    ``origin`` is 'stored' for rows from the initial load, 'new' for rows inserted by a merge, and
    'both' for initial rows later matched by a merge. The result is itself a raw transfer table.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._table = UpsertTable(
            spark,
            f"{base_path}/raw_transfers",
            DEDUP_KEY_COLUMNS,
            distinct_batches=True,
        )

    def create(self, raw: DataFrame) -> None:
        """Load the first occurrence of each raw transfer, unless the store already exists."""
        if not self._table.batches():
            deduplicated = cleaning.deduplicate_transfers(
                conform_to_raw_schema(raw)
            ).withColumn("origin", lit("stored"))
            self._table.write(deduplicated, 0)

    @temporary_pins()
    def merge(self, entries: DataFrame) -> None:
        """Insert new entries, keeping the existing values on a key conflict.

        The merge is atomic and idempotent. New rows are assigned the next ``load_seq`` values in
        page order.
        """
        existing = self.read().select("*", cleaning.dedup_key())
        entries = materialise(entries.select("*", cleaning.dedup_key()))
        # Materialise to stop the optimiser from pushing the semi join below the prefilter.
        candidates = materialise(sift(existing, entries, "identity"))
        matched = materialise(candidates.join(entries, "identity", "semi"))
        updates = matched.filter(col("origin") == "stored").withColumn(
            "origin", lit("both")
        )
        last_seq = existing.agg(F.max("load_seq")).first()[0] or 0
        unmatched = entries.join(matched, "identity", "anti").withColumn(
            "origin", lit("new")
        )
        inserts = number_rows(
            unmatched, ["page_id", "position"], "load_seq", start=last_seq + 1
        )
        inserts = cleaning.deduplicate_transfers(inserts)
        columns = [*RAW_SCHEMA.names, "origin"]
        changes = updates.select(*columns).union(inserts.select(*columns))
        self._table.write(changes, self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the current snapshot of the store."""
        return self._table.read()


def upsert_collected(
    raw: DataFrame, responses: DataFrame, period: pages.Period, output: str
) -> DataFrame:
    """Merge landed pages into the store at ``output``, seeded from ``raw``, and return its rows."""
    store = RawTransferStore(raw.sparkSession, output)
    store.create(raw)
    store.merge(pages.extract_unique_entries(pages.parse_pages(responses), period))
    return store.read()
