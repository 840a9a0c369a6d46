"""Read transfer CSV files whose headers differ from file to file.

Spark's CSV reader maps columns by position, so it would need one scan per header layout. This
module loads each file as one row and maps its records to its header in one pass with no shuffle.
Each file must fit in a task's memory; ``tables.read_transfer_csv`` streams files of any size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from chainsift.functions.parsing import gas_spent, normalise, parse_amount, parse_number
from chainsift.sources.filesystem import require_paths
from chainsift.sources.schemas import FIELDS, STANDARD_FIELDS, require_columns

# An RFC 4180 field: an optional quoted part (possibly unclosed if truncated), then unquoted text.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?+(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.csv`` files recursively, one row per file; ``file_id`` is a hash of the path."""
    require_paths(spark, folder)
    files = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("csv_text"),
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each file's ``csv_text`` into a ``header`` and ``records``, as arrays of fields."""
    require_columns(exports, ["file_id", "file_name", "csv_text"], "exports")
    text = regexp_replace(coalesce("csv_text", lit("")), r"\A\x{FEFF}", "")
    lines = transform(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), _split_fields)
    # Use a generator so the optimizer does not repeat the split for every reference to it.
    files = exports.select("file_id", "file_name", explode(array(lines)).alias("lines"))
    return files.select(
        "file_id",
        "file_name",
        coalesce(get("lines", 0), array()).alias("header"),
        F.slice("lines", 2, size("lines")).alias("records"),
    )


def _matches_header_length(fields: Column) -> Column:
    return size(fields) == size("header")


def _explode_records(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.select(
        "file_id", "file_name", "header", posexplode("records").alias("at", "fields")
    )


def build_schema_report(parsed_files: DataFrame) -> DataFrame:
    """Report missing and extra columns, and well-formed and malformed record counts, per file."""
    expected = lit(list(STANDARD_FIELDS))
    missing = F.filter(expected, lambda name: ~array_contains("header", name))
    valid_count = size(F.filter("records", _matches_header_length)).cast("bigint")
    return parsed_files.select(
        "file_id",
        missing.alias("missing_columns"),
        F.filter("header", lambda name: ~array_contains(expected, name)).alias(
            "extra_columns"
        ),
        valid_count.alias("record_count"),
        (size("records") - valid_count).alias("malformed_count"),
        (size(missing) == 0).alias("is_complete"),
    )


def get_malformed_records(parsed_files: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's, with file and record number."""
    return (
        _explode_records(parsed_files)
        .filter(~_matches_header_length(col("fields")))
        .select("file_id", "file_name", (col("at") + 1).alias("record_no"), "fields")
    )


def get_typed_records(parsed_files: DataFrame) -> DataFrame:
    """Return one typed row per well-formed record; unparseable values become null."""

    def get_field(name: str) -> Column:
        position = array_position("header", name).cast("int") - 1
        return nullif(get("fields", position), lit(""))

    raw_df = (
        _explode_records(parsed_files)
        .filter(_matches_header_length(col("fields")))
        .select(
            "file_id",
            *[get_field(name).alias(column) for name, column in FIELDS.items()],
        )
    )
    return raw_df.select(
        "file_id",
        parse_number(col("block_number")).alias("block_number"),
        parse_number(col("log_index")).alias("log_index"),
        "tx_hash",
        parse_number(col("time_stamp")).alias("ts"),
        normalise("from_address").alias("src"),
        normalise("to_address").alias("dst"),
        parse_amount(col("raw_value"), col("token_decimal")).alias("amount"),
        gas_spent(col("gas_used"), col("gas")).alias("gas_used"),
        "method_id",
    )
