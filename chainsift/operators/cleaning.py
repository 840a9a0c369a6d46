"""Parse raw string records into typed transfers, with a rejection reason for each excluded row."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from chainsift.functions import parsing
from chainsift.plans.joins import (
    HotKeys,
    fits_broadcast,
    lookup,
    split_by_bloom_filter,
    split_duplicate_candidates,
)
from chainsift.plans.lineage import materialise
from chainsift.plans.ranking import first_per_group
from chainsift.sources.schemas import (
    DEDUP_KEY_COLUMNS,
    conform_to_raw_schema,
    add_missing_raw_columns,
)

TRANSFER_COLUMNS = {
    "load_seq": "bigint",
    "block_number": "bigint",
    "log_index": "bigint",
    "tx_hash": "string",
    "ts": "bigint",
    "tx_day": "date",
    "src": "string",
    "dst": "string",
    "amount": parsing.AMOUNT_TYPE,
    "gas_limit": "bigint",
    "gas_used": "bigint",
    "method_id": "string",
    "function_name": "string",
    "input_data": "string",
}
CALL_COLUMNS = ("method_id", "function_name", "input_data")

# Chronological sort order for transfers, nulls first; ingestion order is only a tiebreaker.
CHAIN_ORDER = ("ts", "block_number", "log_index", "load_seq")


def dedup_key() -> Column:
    """Return the deduplication columns as a struct for use as a null-safe join key."""
    return struct(*DEDUP_KEY_COLUMNS).alias("identity")


def deduplicate_transfers(raw: DataFrame, stored: bool = False) -> DataFrame:
    """Deduplicate transfers, keeping the earliest ingested record for each.

    Set ``stored`` when the input is cheap to rescan, so only duplicate candidates are shuffled.
    """
    if not stored:
        return first_per_group(raw, ["load_seq"], DEDUP_KEY_COLUMNS)
    candidates, unique_rows = split_duplicate_candidates(raw, *DEDUP_KEY_COLUMNS)
    return unique_rows.unionByName(deduplicate_transfers(candidates))


def _amount_overflows() -> Column:
    return parsing.amount_overflows(col("raw_value"), col("token_decimal"))


@cache
def _typed_columns() -> dict[str, Column]:
    ts = parsing.parse_number(col("time_stamp"))
    return {
        "block_number": parsing.parse_number(col("block_number")),
        "log_index": parsing.parse_number(col("log_index")),
        "ts": ts,
        "tx_day": parsing.utc_day(ts),
        "src": parsing.normalise("from_address"),
        "dst": parsing.normalise("to_address"),
        "amount": parsing.parse_amount(col("raw_value"), col("token_decimal")),
        "gas_limit": parsing.parse_number_or_zero(col("gas")),
        "gas_used": parsing.gas_spent(col("gas_used"), col("gas")),
    }


@cache
def _rejection_reason() -> Column:
    return (
        when(col("ts").isNull(), "bad_time")
        .when(col("src") != col("dst"), when(_amount_overflows(), "amount_overflow"))
        .when(col("src") == col("dst"), "self_transfer")
        .otherwise("blank_address")
    )


def _parse_and_validate(raw: DataFrame) -> DataFrame:
    """Add the typed columns and a rejection ``reason`` (null for valid rows).

    The expressions are cached because they take hundreds of JVM calls to build and streaming jobs
    need them for every micro-batch.
    """
    return raw.withColumns(_typed_columns()).withColumn("reason", _rejection_reason())


def select_valid_transfers(validated: DataFrame) -> DataFrame:
    """Return the transfers that passed validation."""
    return validated.filter(col("reason").isNull()).select(*TRANSFER_COLUMNS)


def select_rejected_records(validated: DataFrame) -> DataFrame:
    """Return quarantine records for the rows that failed validation."""
    return validated.filter(col("reason").isNotNull()).select(
        "load_seq", "reason", "first_load_seq", "tx_hash", "raw_value"
    )


def validate_transfers(raw: DataFrame, seen_keys: DataFrame | None = None) -> DataFrame:
    """Parse every raw row, adding its dedup key (``identity``) and rejection ``reason``, if any.

    ``seen_keys`` holds the ``identity`` and ``load_seq`` of first occurrences in earlier batches.
    Duplicates reference their first occurrence through ``first_load_seq``. Only keys are shuffled
    to find duplicates, and only duplicate keys are joined back. If those are too large to
    broadcast, a Bloom filter lets most unique rows skip the join.
    """
    rows = conform_to_raw_schema(raw).select("*", dedup_key())
    keys = rows.select("identity", "load_seq")
    duplicate_keys = materialise(
        (keys if seen_keys is None else keys.unionByName(seen_keys))
        .groupBy("identity")
        .agg(count(lit(1)).alias("copies"), F.min("load_seq").alias("first_load_seq"))
        .filter(col("copies") > 1)
    )
    hot_keys = HotKeys(duplicate_keys.drop("first_load_seq"))
    unique_rows = None
    if not fits_broadcast(duplicate_keys):
        rows, unique_rows = split_by_bloom_filter(rows, duplicate_keys, "identity")
    annotated = lookup(
        rows, duplicate_keys, "identity", "left", ["load_seq"], hot_keys
    ).drop("copies")
    if unique_rows is not None:
        annotated = annotated.unionByName(unique_rows, allowMissingColumns=True)
    is_duplicate = col("load_seq") > col("first_load_seq")
    return _parse_and_validate(annotated).withColumns(
        {
            "reason": when(is_duplicate, "repeat").otherwise(col("reason")),
            "first_load_seq": when(is_duplicate, col("first_load_seq")),
        }
    )


def clean_transfers(raw: DataFrame, stored: bool = False) -> DataFrame:
    """Return the typed, deduplicated transfers used by all graph jobs.

    Only the first occurrence of a transfer is validated. It is dropped if its timestamp cannot be
    parsed, an address is blank, it is a self-transfer, or its amount is 10^20 or more. For
    ``stored``, see :func:`deduplicate_transfers`.
    """
    return select_valid_transfers(
        _parse_and_validate(deduplicate_transfers(conform_to_raw_schema(raw), stored))
    )


def parse_transfers_lenient(raw: DataFrame, stored: bool = False) -> DataFrame:
    """Parse transfers with minimal validation, for exploring unfamiliar data.

    Addresses are not normalised (empty ones become null), self-transfers are kept, unparseable
    timestamps default to 0, and missing columns are null. Only duplicates and amounts of 10^20 or
    more are dropped. For ``stored``, see :func:`deduplicate_transfers`.
    """
    ts = coalesce("ts", lit(0))
    rows = _parse_and_validate(
        deduplicate_transfers(add_missing_raw_columns(raw), stored)
    ).filter(~_amount_overflows())
    return rows.withColumns(
        {
            "ts": ts,
            "tx_day": parsing.utc_day(ts),
            "src": nullif(col("from_address"), lit("")),
            "dst": nullif(col("to_address"), lit("")),
        }
    ).select(*TRANSFER_COLUMNS)


def check_amount_scaling(raw: DataFrame) -> DataFrame:
    """Summarise transfer counts and the range of scaled amounts per reported ``decimals`` value.

    A source that misreports decimals shows up as a group with unusually large or small amounts.
    """
    decimals = parsing.parse_number_or_zero(col("token_decimal")).alias("decimals")
    return (
        _parse_and_validate(deduplicate_transfers(conform_to_raw_schema(raw)))
        .groupBy(decimals)
        .agg(
            count(lit(1)).alias("transfer_count"),
            count_if(col("amount") == 0).alias("zero_count"),
            count_if(col("amount").isNull()).alias("overflow_count"),
            F.min(nullif(col("amount"), lit(0))).alias("min_positive_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
