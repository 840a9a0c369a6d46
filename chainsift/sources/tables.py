"""Read and write Parquet and CSV tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainsift.plans.ranking import number_rows
from chainsift.sources.filesystem import require_paths
from chainsift.sources.schemas import FIELDS

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; raise ``FileNotFoundError`` if the path does not exist."""
    require_paths(spark, path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return read_parquet(spark, f"{folder}/{name}.parquet")


def repartition_text_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of long texts across all cores if its files are too small to split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table at ``<folder>/<name>`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _has_quoted_line_breaks(spark: SparkSession, paths: list[str]) -> bool:
    """Detect multiline quoted values by checking for lines with an odd number of quotes."""
    quote_count = regexp_count("value", lit('"'))
    return not spark.read.text(paths).where(quote_count % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files that share a header; columns are strings unless a schema is given.

    A header that does not match the schema is an error. Large files are split across tasks unless
    values contain line breaks. ``multi_line`` specifies whether they do; by default, this is
    detected with a parallel scan.
    """
    paths = [path] if isinstance(path, str) else path
    require_paths(spark, *paths)
    if multi_line is None:
        multi_line = _has_quoted_line_breaks(spark, paths)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    return reader.csv(paths, schema=schema)


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``<folder>/<name>`` with CSV part files, each with a header.

    Output is partitioned by ``partition_by``. Rows follow ``order_by`` when read in filename order.
    """
    sorted_df = df.orderBy(*partition_by, *order_by) if order_by else df
    writer = (
        sorted_df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .partitionBy(*partition_by)
    )
    writer.option("partitionOverwriteMode", "static").csv(f"{folder}/{name}")


def read_transfer_csv(
    spark: SparkSession,
    path: str | list[str],
    multi_line: bool | None = None,
    first_seq: int = 0,
) -> DataFrame:
    """Read CSV files with the explorer's field names as a raw transfer table.

    ``load_seq`` is assigned by file path, then by record order within each file. For files whose
    headers differ, see :mod:`chainsift.sources.exports`.
    """
    records = read_csv(spark, path, multi_line=multi_line)
    fields = [
        col(name).alias(FIELDS[name]) for name in records.columns if name in FIELDS
    ]
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    with_sort_key = records.select(*fields, sort_key.alias("place"))
    return number_rows(with_sort_key, ["place"], "load_seq", start=first_seq).drop(
        "place"
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a training log, via Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
