"""Ingest CSV files incrementally, continuing ``load_seq`` from the previous load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from chainsift.sources.batches import AppendTable
from chainsift.sources.filesystem import list_data_files, require_paths
from chainsift.sources.schemas import RAW_SCHEMA, conform_to_raw_schema
from chainsift.sources.tables import read_transfer_csv, create_small_table

_FILE_SCHEMA = "path string, size bigint, changed_at bigint"


def ingest_new_csv_files(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Append new files from ``path`` to the table at ``table_path`` and return all its transfers.

    Files are identified by path, size and modification time, so a rewritten file is ingested again
    and its old records appear as duplicates. The records and one manifest row per file are written
    in the same batch, so a failure at any point neither skips a file nor ingests it twice.
    """
    require_paths(spark, path)
    table = AppendTable(spark, table_path)
    first_seq = 0
    files = create_small_table(spark, list_data_files(spark, path), _FILE_SCHEMA)
    manifest = files.select(struct("*").alias("file"))
    if table.batches():
        manifest = manifest.join(
            table.read().filter("file IS NOT NULL"), "file", "anti"
        )
        first_seq = table.read().agg(F.max("load_seq") + 1).first()[0] or 0
    new_paths = sorted(row.file.path for row in manifest.collect())
    if new_paths:
        records = conform_to_raw_schema(
            read_transfer_csv(spark, new_paths, first_seq=first_seq)
        )
        table.write(
            records.unionByName(manifest, allowMissingColumns=True), table.next_batch()
        )
    if not table.batches():
        return create_small_table(spark, [], RAW_SCHEMA.toDDL())
    return table.read().filter("load_seq IS NOT NULL").drop("file")
