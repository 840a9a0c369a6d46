"""Parquet tables partitioned by batch ID for idempotent writes.

Each batch is a ``batch=<n>`` directory that becomes visible once Spark marks it complete. A retried
job reuses the same batch ID: a complete batch is skipped and an incomplete one is overwritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit, xxhash64

from chainsift.plans.joins import fits_broadcast, sift, split_by_bloom_filter
from chainsift.plans.lineage import materialise, row_count
from chainsift.plans.ranking import first_per_group
from chainsift.sources.filesystem import list_complete_tables, is_complete

_BATCH_PREFIX = "batch="
_KEY_HASH_COLUMN = "_key_hash"
# Above this many keys, a pushed-down filter reads so many pages that a full scan is cheaper.
_MAX_PUSHDOWN_KEYS = 256


class AppendTable:
    """An append-only table that is read as the union of its batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of complete batches in ascending order."""
        names = list_complete_tables(self.spark, self.path)
        batch_ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID following the last complete batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as one batch, unless that batch is already complete."""
        if not is_complete(self.spark, self._folder(batch_id)):
            df.write.mode("overwrite").parquet(self._folder(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before``."""
        return self._scan(self.batches(before)).drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(f"no complete batch in {self.path}")
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, batch_ids)
        )


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Build a balanced OR expression; Parquet skips pages for OR terms but not for an IN list."""
    mid = len(conditions) // 2
    if not mid:
        return "".join(conditions) or "false"
    return f"({_build_or_predicate(conditions[:mid])} OR {_build_or_predicate(conditions[mid:])})"


def _first_compacted_batch(batch_id: int) -> int:
    """Return the first batch compacted into ``batch_id``; its lowest set bit is the range size."""
    return batch_id - max(batch_id & -batch_id, 1) + 1


class UpsertTable(AppendTable):
    """A table with one row per key, where a later batch replaces earlier rows.

    Compaction follows a binary counter: every second batch merges the previous one, every fourth
    the previous three, and so on. This keeps both write and read amplification logarithmic in the
    number of batches. Files are sorted by a hash of the first key column, so point lookups read
    only the pages that may contain the requested keys.

    With ``distinct_batches``, the caller guarantees that keys are unique within each batch. Reads
    then avoid shuffling most of the oldest batch's rows that later batches do not replace.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        distinct_batches: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self._distinct_batches = distinct_batches

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` as one batch, unless that batch is already complete."""
        df = df.withColumn(_KEY_HASH_COLUMN, xxhash64(self.keys[0]))
        if to_compact := [
            live_id
            for live_id in self._live(batch_id)
            if live_id >= _first_compacted_batch(batch_id)
        ]:
            versions = self._scan(to_compact).unionByName(
                df.withColumn("batch", lit(batch_id))
            )
            df = self._latest(versions).repartitionByRange(_KEY_HASH_COLUMN)
        super().write(df.sortWithinPartitions(_KEY_HASH_COLUMN), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to batch IDs below ``before``."""
        live_ids = self._live(before)
        if not self._distinct_batches:
            return self._latest(self._scan(live_ids)).drop(_KEY_HASH_COLUMN)
        base = self._scan(live_ids[-1:])
        if len(live_ids) == 1:
            return base.drop("batch", _KEY_HASH_COLUMN)
        updates = self._scan(live_ids[:-1])
        maybe_updated, unchanged = split_by_bloom_filter(
            base, updates, _KEY_HASH_COLUMN
        )
        latest = self._latest(updates.unionByName(maybe_updated))
        return latest.unionByName(unchanged.drop("batch")).drop(_KEY_HASH_COLUMN)

    def fetch(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` matching ``keys_df``, which must include the first key."""
        keys_df, versions = materialise(keys_df), self._scan(self._live(before))
        if row_count(keys_df) <= _MAX_PUSHDOWN_KEYS:
            hashes = {
                row[0] for row in keys_df.select(xxhash64(self.keys[0])).collect()
            }
            versions = versions.filter(
                _build_or_predicate(
                    [f"{_KEY_HASH_COLUMN} = {value}L" for value in sorted(hashes)]
                )
            )
        elif not fits_broadcast(keys_df):
            versions = sift(versions, keys_df, self.keys[0])
        hinted_keys = (
            broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.hint("merge")
        )
        return self._latest(versions.join(hinted_keys, keys_df.columns, "semi")).drop(
            _KEY_HASH_COLUMN
        )

    def superseded(self) -> list[str]:
        """Return the paths of batches that are no longer read, for use by retention policies."""
        live_ids = {*self._live(None), *self._live(self.next_batch() - 1)}
        return [
            self._folder(batch_id)
            for batch_id in self.batches()
            if batch_id not in live_ids
        ]

    def _live(self, before: int | None) -> list[int]:
        live_ids = []
        for batch_id in reversed(self.batches(before)):
            if not live_ids or batch_id < _first_compacted_batch(live_ids[-1]):
                live_ids.append(batch_id)
        return live_ids

    def _latest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, [desc("batch")], self.keys).drop("batch")
