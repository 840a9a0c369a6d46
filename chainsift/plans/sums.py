"""Tree aggregation of fixed-size arrays computed by tasks, such as gradients or covariances."""

from collections.abc import Iterable
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from chainsift.plans.shipping import ship_package

PARTIAL_SCHEMA = "part int, numbers binary"

_FAN_IN = 64


def make_partial_row(partition_id: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialise one task's partial sum as a row of ``PARTIAL_SCHEMA``."""
    data = np.asarray(values, np.float64).tobytes()
    return pa.record_batch(
        {"part": pa.array([partition_id], pa.int32()), "numbers": [data]}
    )


def _sum_partials(partials: pa.Table) -> np.ndarray:
    sorted_buffers = partials.sort_by("part")["numbers"].to_pylist()
    return sum(np.frombuffer(buffer) for buffer in sorted_buffers)


def _sum_group(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
    return pa.table(make_partial_row(key[0].as_py(), _sum_partials(partials)))


def tree_sum(partials: DataFrame, num_partitions: int) -> np.ndarray:
    """Sum non-empty ``partials`` whose ``part`` IDs are unique and less than ``num_partitions``.

    Each task and the driver receive at most ``_FAN_IN`` arrays and add them in a fixed order, so
    the result is deterministic. Shuffle files are cleaned up immediately; otherwise they would
    accumulate over a training run until garbage collection triggers Spark's cleanup.
    """
    ship_package(partials.sparkSession)
    while num_partitions > _FAN_IN:
        grouped = partials.withColumn("group", floor(col("part") / _FAN_IN)).groupBy(
            "group"
        )
        partials = grouped.applyInArrow(_sum_group, PARTIAL_SCHEMA)
        num_partitions = -(-num_partitions // _FAN_IN)
    total = _sum_partials(partials.toArrow())
    partials.rdd.cleanShuffleDependencies()
    return total


def _sum_in_index_order(arrays: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(array for _, array in sorted(arrays, key=itemgetter(0)))


def ordered_sum(arrays: RDD) -> np.ndarray:
    """Sum an RDD with at most one array per partition in a deterministic order.

    This is the RDD equivalent of :func:`tree_sum`. It avoids query planning overhead in short jobs.
    """
    ship_package(SparkSession.active())
    num_partitions = arrays.getNumPartitions()
    indexed_rdd = arrays.mapPartitionsWithIndex(
        lambda index, partition: ((index, array) for array in partition)
    )
    while num_partitions > _FAN_IN:
        num_partitions = -(-num_partitions // _FAN_IN)
        indexed_rdd = indexed_rdd.groupBy(
            lambda pair: pair[0] // _FAN_IN, num_partitions
        ).mapValues(_sum_in_index_order)
    return _sum_in_index_order(indexed_rdd.collect())
