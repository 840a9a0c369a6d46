"""Joins for skewed data, where one key, such as an exchange wallet, may hold a third of the rows."""

import math
import re
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from chainsift.plans.lineage import (
    is_materialised,
    memory_bytes,
    materialise,
    row_count,
)
from chainsift.plans.parallel import repartition_for_fan_out, get_shuffle_partitions

HOT_KEY_SETTING = "spark.chainsift.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 1_000_000
_MAX_HOT_KEYS = 100_000
_BLOOM_FILTER_WORDS = 1 << 21
_MIN_EDGES_PER_TASK = 50_000
_SALT_COLUMN = "_salt"
_ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(materialised_df: DataFrame) -> bool:
    """Check whether a materialised table's in-memory size is within the broadcast threshold."""
    return memory_bytes(materialised_df) <= _get_broadcast_threshold(
        materialised_df.sparkSession
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def _key_struct(keys: Sequence[str]) -> Column:
    # Joining on a struct lets null keys, which are often the most skewed, be salted too.
    return struct(*[col(key).alias(f"_{i}") for i, key in enumerate(keys)])


class HotKeys:
    """Keys with too many rows for one task, detected lazily and reusable across joins on them.

    ``key_counts`` has the key columns followed by each key's row count, or a bound on it. At most
    ``_MAX_HOT_KEYS`` are kept, so they are always safe to broadcast. Any key beyond that limit
    holds less than ``1 / _MAX_HOT_KEYS`` of the rows, and all its rows are joined with salt 0.
    """

    def __init__(self, key_counts: DataFrame, per_salt: int | None = None) -> None:
        self._sizes = key_counts
        self._per_salt = per_salt or _get_hot_key_threshold(key_counts.sparkSession)

    @classmethod
    def of(cls, rows: DataFrame, *keys: str, per_salt: int | None = None) -> Self:
        """Detect the hot keys in ``rows`` with a count that reads only the key columns."""
        return cls(rows.groupBy(*keys).agg(count(lit(1)).alias("_rows")), per_salt)

    @cached_property
    def _salts(self) -> DataFrame | None:
        *keys, count_col = self._sizes.columns
        num_salts = ceil(col(count_col) / self._per_salt).alias("_salts")
        hot_keys = self._sizes.filter(col(count_col) > self._per_salt)
        salt_counts = hot_keys.select(
            _key_struct(keys).alias("_key"), num_salts
        ).orderBy(desc("_salts"))
        collected = salt_counts.limit(_MAX_HOT_KEYS).toArrow()
        return (
            hot_keys.sparkSession.createDataFrame(collected, salt_counts.schema)
            if len(collected)
            else None
        )

    def exist(self) -> bool:
        """Check whether there are any hot keys."""
        return self._salts is not None

    def _with_salts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not self.exist():
            return df.withColumn("_salts", lit(1).cast("bigint"))
        keyed = df.withColumn("_key", _key_struct(keys))
        with_salt_counts = keyed.join(broadcast(self._salts), "_key", "left")
        return with_salt_counts.fillna(1, ["_salts"]).drop("_key")

    def deal(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_by: Sequence[str],
        salt_col: str = _SALT_COLUMN,
    ) -> DataFrame:
        """Assign each row one of its key's salts, deterministically across retries."""
        hashed = self._with_salts(rows.withColumn(salt_col, xxhash64(*salt_by)), keys)
        return hashed.withColumn(salt_col, pmod(salt_col, "_salts")).drop("_salts")

    def copy(
        self, table: DataFrame, keys: Sequence[str], salt_col: str = _SALT_COLUMN
    ) -> DataFrame:
        """Replicate each row on the other side of the join once per salt of its key."""
        salts = explode(sequence(lit(0).cast("bigint"), col("_salts") - 1))
        return self._with_salts(table, keys).withColumn(salt_col, salts).drop("_salts")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    ``how`` is inner, left, semi or anti. The table is materialised first and broadcast if it is
    small enough. Otherwise the hot keys of ``rows`` are salted, and only the table's rows for those
    keys are replicated. If ``hot`` is provided, ``rows`` are computed once and never materialised;
    otherwise their keys are counted first. ``salt_by`` names columns that distinguish rows with the
    same key. It defaults to the file name and row index for materialised input, and to all columns
    otherwise. ``rows`` are materialised for salting only when hot keys are detected and neither
    ``hot`` nor ``salt_by`` was provided.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = materialise(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    hot_keys_provided = hot is not None
    hot = hot or HotKeys.of(rows, *keys)
    # Without the hint, the planner would estimate the table's size from its compressed files.
    if not hot.exist():
        return rows.join(table.hint("merge"), keys, how)
    rows = rows if salt_by or hot_keys_provided else materialise(rows)
    salted = hot.deal(
        rows,
        keys,
        salt_by or (_ROW_POSITION_COLUMNS if is_materialised(rows) else rows.columns),
    )
    return salted.join(
        hot.copy(table, keys).hint("merge"), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def sift(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Pre-filter ``rows`` with a Bloom filter of ``filter_keys``, without shuffling the rows.

    This drops most of the wide rows that a later join would discard, with no false negatives. The
    bitmap has a fixed size, so the broadcast is bounded; more keys only add false positives.
    """
    return split_by_bloom_filter(rows, filter_keys, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the possible matches that :func:`sift` keeps and definite non-matches."""
    word_index = pmod(shiftright(xxhash64(key), 6), _BLOOM_FILTER_WORDS).alias("_word")
    bit_index = pmod(xxhash64(key), 64).cast("int")
    bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    ).alias("_marks")
    indexed = rows.select("*", word_index)
    bloom_filter = broadcast(filter_keys.groupBy(word_index).agg(bitmask))
    candidates = indexed.join(bloom_filter, "_word").filter(
        bit_get("_marks", bit_index) == 1
    )
    unmatched = indexed.join(bloom_filter, "_word", "left").filter(
        ~bit_get("_marks", bit_index).eqNullSafe(1)
    )
    return candidates.drop("_word", "_marks"), unmatched.drop("_word", "_marks")


def split_duplicate_candidates(
    rows: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose keys are definitely unique.

    Nulls compare as equal. Only one hash per row is shuffled, but the input is scanned three times,
    so it should be a stored table.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialise(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates, unique_rows = split_by_bloom_filter(hashed, duplicate_hashes, "_hash")
    return candidates.drop("_hash"), unique_rows.drop("_hash")


def grid_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join tables of distinct rows that may both be skewed, such as paths through a hub.

    Each side of a hot key is salted into buckets, and each pair of buckets is joined separately.
    This bounds a task's output as well as its input.
    """
    small, large = sorted((materialise(left), materialise(right)), key=row_count)
    if fits_broadcast(small):
        return repartition_for_fan_out(large, *large.columns).join(broadcast(small), on)
    bucket_size = math.isqrt(_get_hot_key_threshold(left.sparkSession))
    small_hot = HotKeys.of(small, on, per_salt=bucket_size)
    large_hot = HotKeys.of(large, on, per_salt=bucket_size)
    small_salted = large_hot.copy(
        small_hot.deal(small, [on], small.columns, "_down"), [on], "_across"
    )
    large_salted = small_hot.copy(
        large_hot.deal(large, [on], large.columns, "_across"), [on], "_down"
    )
    return small_salted.join(large_salted, [on, "_down", "_across"]).drop(
        "_down", "_across"
    )


def with_group_totals(
    materialised_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Add fixed-size group aggregates to each row, avoiding a window's single task per group."""
    if fits_broadcast(materialised_df):
        return materialised_df.join(
            broadcast(materialised_df.groupBy(key).agg(*aggregates)), key
        )
    group_totals = materialise(
        materialised_df.groupBy(key).agg(*aggregates, count(lit(1)).alias("_members"))
    )
    hot_keys = HotKeys(group_totals.select(key, "_members"))
    return lookup(materialised_df, group_totals, key, hot=hot_keys).drop("_members")


class Adjacency:
    """Context manager that prepares an edge table once for repeated joins in a loop.

    Large edge tables are salted, partitioned, sorted and cached, so each iteration shuffles only
    the loop state. Lost cache blocks are recomputed from the materialised edges. Adaptive query
    execution cannot coalesce cached partitions, so the partition count scales with the edge count.
    """

    def __init__(self, edges: DataFrame, key: str) -> None:
        self._key = key
        self._edges = materialise(edges)
        self._hot = None
        if not fits_broadcast(self._edges):
            self._hot = HotKeys.of(self._edges, key)
            salted = self._hot.deal(self._edges, [key], _ROW_POSITION_COLUMNS)
            max_partitions = row_count(self._edges) // _MIN_EDGES_PER_TASK + 1
            partitioned = salted.repartition(
                min(max_partitions, get_shuffle_partitions(edges.sparkSession)),
                key,
                _SALT_COLUMN,
            )
            self._edges = partitioned.sortWithinPartitions(key, _SALT_COLUMN).persist()
            # The planner only knows a cache's partitioning once the cache is populated.
            self._edges.count()

    @property
    def has_hubs(self) -> bool:
        """Whether any key has too many edges for one task."""
        return self._hot is not None and self._hot.exist()

    def join(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row of ``state`` to every edge with the same key."""
        if self._hot is None:
            return state.join(broadcast(self._edges), self._key, how)
        replicated_state = self._hot.copy(state, [self._key])
        return replicated_state.join(self._edges, [self._key, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._hot is not None:
            self._edges.unpersist()


def left_join_all(df: DataFrame, *others: DataFrame, on: str = "address") -> DataFrame:
    """Left-join tables with one row per key, keeping the first occurrence of duplicate columns."""
    for other in others:
        new_columns = [name for name in other.columns if name not in df.columns]
        df = df.join(other.select(on, *new_columns), on, "left")
    return df
