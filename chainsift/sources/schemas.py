"""Raw transfer schema and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Maps the block explorer's token transfer fields to raw table column names.
STANDARD_FIELDS = {
    "blockNumber": "block_number",
    "timeStamp": "time_stamp",
    "hash": "tx_hash",
    "nonce": "nonce",
    "blockHash": "block_hash",
    "from": "from_address",
    "contractAddress": "contract_address",
    "to": "to_address",
    "value": "raw_value",
    "tokenName": "token_name",
    "tokenSymbol": "token_symbol",
    "tokenDecimal": "token_decimal",
    "transactionIndex": "transaction_index",
    "gas": "gas",
    "gasPrice": "gas_price",
    "gasUsed": "gas_used",
    "cumulativeGasUsed": "cumulative_gas_used",
    "input": "input_data",
    "confirmations": "confirmations",
}
OPTIONAL_FIELDS = {
    "logIndex": "log_index",
    "methodId": "method_id",
    "functionName": "function_name",
}
FIELDS = STANDARD_FIELDS | OPTIONAL_FIELDS

# Raw rows that match on these columns (using null-safe equality) are duplicates.
DEDUP_KEY_COLUMNS = ("tx_hash", "log_index", "transaction_index")


def string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


RAW_SCHEMA = StructType(
    [StructField("load_seq", LongType()), *string_schema(FIELDS.values())]
)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    return [name for name in columns if name not in present]


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnsError` listing any missing columns."""
    missing = find_missing_columns(df, columns)
    if missing:
        raise MissingColumnsError(f"{table_name}: missing columns {', '.join(missing)}")


def add_missing_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Conform raw transfers to ``RAW_SCHEMA``, filling missing fields with nulls."""
    missing = find_missing_columns(raw_df, FIELDS.values())
    padded_df = raw_df.withColumns({name: lit(None).cast("string") for name in missing})
    return padded_df.select(*RAW_SCHEMA.names)


def conform_to_raw_schema(raw_df: DataFrame) -> DataFrame:
    """Conform raw transfers to ``RAW_SCHEMA``; only optional fields may be missing."""
    require_columns(raw_df, ["load_seq", *STANDARD_FIELDS.values()], "raw transfers")
    return add_missing_raw_columns(raw_df)
