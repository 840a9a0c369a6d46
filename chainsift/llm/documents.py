"""Helpers for computing narrow per-document results and joining them back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    split,
    struct,
    xxhash64,
)

from chainsift.plans.joins import fits_broadcast
from chainsift.plans.lineage import materialise

# Words are separated by ASCII whitespace.
WHITESPACE = r"\x20\x09-\x0D"


def split_words(text: Column) -> Column:
    """Split text into words, preserving their order."""
    return array_remove(split(text, f"[{WHITESPACE}]+"), "")


def row_key() -> Column:
    """Build a non-null join ``key`` for each document, shared only by its duplicate rows."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_on_row_key(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have at most one row per :func:`row_key`, to the documents.

    Small results are broadcast; otherwise the documents are shuffled once. Different documents with
    the same text have different keys, so duplicate text does not skew the join.
    """
    results = materialise(results)
    join_key = unique_column_name(documents, "key")
    keyed = documents.withColumn(join_key, row_key()).drop(
        *set(results.columns) - {"key"}
    )
    build_side = (
        broadcast(results) if fits_broadcast(results) else results.hint("shuffle_hash")
    )
    joined = keyed.join(build_side.withColumnRenamed("key", join_key), join_key, how)
    return joined.drop(join_key)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if present."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return updated.withColumn("n_chars", coalesce(length, "n_chars"))
