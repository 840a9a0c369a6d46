"""Queries for ingesting and cleaning transfers."""

from pyspark.sql import DataFrame, SparkSession

from chainsift.jobs import intake
from chainsift.operators import cleaning, collection
from chainsift.queries import inputs
from chainsift.sources.exports import parse_exports, build_schema_report
from chainsift.sources.pages import STUDY_PERIOD
from chainsift.sources.schemas import DEDUP_KEY_COLUMNS
from chainsift.sources.tables import read_table


def collect_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract deduplicated transfers for the study period from the raw explorer API responses."""
    transfers = intake.collect(
        inputs.read_pages(spark, sf_dir), STUDY_PERIOD, inputs.new_output_path(spark)
    )
    return transfers.select(
        *DEDUP_KEY_COLUMNS, "page_id", "ts", "from_address", "to_address", "amount"
    )


def load_transfer_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all CSV exports into one typed table, mapping their headers to a common schema."""
    return intake.load_exports(
        inputs.read_exports(spark, sf_dir), inputs.new_output_path(spark)
    )


def clean_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed, deduplicated transfers."""
    return intake.clean(
        inputs.read_raw_transfers(spark, sf_dir), inputs.new_output_path(spark)
    )


def rejected_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows dropped during cleaning, with their rejection reasons."""
    return cleaning.select_rejected_records(
        cleaning.validate_transfers(inputs.read_raw_transfers(spark, sf_dir))
    )


def amount_scaling_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the range of scaled amounts, grouped by declared token decimals."""
    return cleaning.check_amount_scaling(inputs.read_raw_transfers(spark, sf_dir))


def merge_collected_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert transfers from the API pages into the stored transfers and tag each row's origin."""
    raw_transfers = inputs.read_raw_transfers(spark, sf_dir)
    pages = inputs.read_pages(spark, sf_dir)
    return intake.upsert_collected(
        raw_transfers, pages, STUDY_PERIOD, inputs.new_output_path(spark)
    ).select(
        *DEDUP_KEY_COLUMNS,
        "from_address",
        "to_address",
        "raw_value",
        "time_stamp",
        "origin"
    )


def chunk_collection_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the fetched data per collection run and block chunk."""
    return collection.build_chunk_log(inputs.read_pages(spark, sf_dir), STUDY_PERIOD)


def collection_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the block ranges that each collection run skipped."""
    return collection.find_coverage_gaps(read_table(spark, sf_dir, "api_pages"))


def block_range_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the token's history into block ranges of at most 10,000 transfers."""
    return collection.split_block_ranges(
        collection.count_transfers_per_block(inputs.read_raw_transfers(spark, sf_dir))
    )


def export_schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each CSV export's missing and extra columns and valid and malformed record counts."""
    return build_schema_report(parse_exports(inputs.read_exports(spark, sf_dir)))
