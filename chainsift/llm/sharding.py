"""Deterministic shuffling into equal-sized shards, with directly computable row positions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from chainsift.functions.binding import bind_once
from chainsift.functions.draws import SEED, random_int
from chainsift.functions.numeric import floor_div
from chainsift.llm.documents import unique_column_name
from chainsift.plans.joins import fits_broadcast, lookup
from chainsift.plans.lineage import materialise, pin_measured, pinned_result, row_count
from chainsift.plans.ranking import number_rows

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)``, built from column expressions.

    A Feistel network permutes a near-square grid just large enough to cover ``size``. Out-of-range
    results are re-encrypted until they are in range (cycle walking; Black and Rogaway, 2002).
    """

    size: int
    seed: int = SEED

    @property
    def _sides(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _encrypt(self, index: Column) -> Column:
        height, width = self._sides

        def encrypt_round(value: Column, round_index: Column) -> Column:
            left = floor_div(value, width)
            right = value % width
            return (
                right * height
                + (left + random_int(height, self.seed, round_index, right)) % height
            )

        return aggregate(lit(list(range(_FEISTEL_ROUNDS))), index, encrypt_round)

    def _decrypt(self, index: Column) -> Column:
        height, width = self._sides

        def decrypt_round(value: Column, round_index: Column) -> Column:
            right = floor_div(value, height)
            left = pmod(
                value % height - random_int(height, self.seed, round_index, right),
                height,
            )
            return left * width + right

        return aggregate(
            lit(list(reversed(range(_FEISTEL_ROUNDS)))), index, decrypt_round
        )

    def apply(self, index: Column, inverse: bool = False) -> Column:
        """Return the permuted index, or the original index if ``inverse`` is set."""
        permute = self._decrypt if inverse else self._encrypt
        # Cycle walking visits each padding cell at most once, which bounds the number of steps.
        # Most rows need none.
        padding = math.prod(self._sides) - self.size

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        def cycle_walk(initial: Column) -> Column:
            result = aggregate(
                array_repeat(initial, padding), initial, permute_if_out_of_range
            )
            return when(initial < self.size, initial).otherwise(result)

        return bind_once(permute(index.cast("bigint")), cycle_walk)


@pinned_result
def _add_row_numbers(ids: DataFrame) -> DataFrame:
    return number_rows(ids, ["doc_id"], "row_no")


def number_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based ``row_no`` in ``doc_id`` order and also return the row count.

    Only the ids are sorted. Rows with a null or duplicate id come last, with ties broken by content
    hash.
    """
    documents = documents.drop("row_no")
    id_counts, metrics = pin_measured(
        documents.groupBy("doc_id").count(), rows=F.sum("count")
    )
    row_numbers = _add_row_numbers(
        id_counts.filter("doc_id IS NOT NULL AND count = 1").select("doc_id")
    )
    num_rows = metrics["rows"] or 0
    if row_count(row_numbers) == num_rows:
        build_side = (
            broadcast(row_numbers)
            if fits_broadcast(row_numbers)
            else row_numbers.hint("shuffle_hash")
        )
        return documents.join(build_side, "doc_id"), num_rows
    row_struct = struct("*")
    tiebreakers = (
        xxhash64(to_json(row_struct)).alias("content"),
        monotonically_increasing_id(),
    )
    rows = materialise(
        documents.select(
            "doc_id", row_struct.alias("row"), struct(*tiebreakers).alias("mark")
        )
    )
    matched_rows = lookup(rows, row_numbers, "doc_id", salt_by=["mark"])
    unmatched_rows = lookup(rows, row_numbers, "doc_id", "anti", salt_by=["mark"])
    trailing_rows = number_rows(
        unmatched_rows, ["doc_id", "mark"], "row_no", start=row_count(row_numbers)
    )
    return matched_rows.unionByName(trailing_rows).select("row.*", "row_no"), num_rows


def assign_shards(documents: DataFrame, num_shards: int, seed: int = SEED) -> DataFrame:
    """Add ``row_no``, ``shard`` and a consecutive ``slot`` within the shard, all zero-based.

    Shard sizes differ by at most one row. The order depends only on the rows and ``seed``, not on
    file layout or partitioning. Identical texts are distributed like any others, and duplicate
    rows each get their own slot. Texts are only used to break ties, so null, empty and long texts
    need no special handling.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_documents, num_rows = number_documents(documents.drop("shard", "slot"))
    position_col = unique_column_name(numbered_documents, "position")
    shard_columns = {
        "shard": (col(position_col) % num_shards).cast("int"),
        "slot": floor_div(col(position_col), num_shards),
    }
    shuffled_documents = numbered_documents.withColumn(
        position_col, FeistelPermutation(num_rows, seed).apply(col("row_no"))
    )
    return shuffled_documents.withColumns(shard_columns).drop(position_col)


def row_at_slot(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = SEED
) -> Column:
    """Compute the ``row_no`` in a slot without a lookup, so that a reader can resume anywhere."""
    return FeistelPermutation(num_rows, seed).apply(
        slot * num_shards + shard, inverse=True
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory partitioned by shard, with file names sorting in slot order.

    Multiple tasks can write one shard in parallel.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
