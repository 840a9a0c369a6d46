"""Parallelism helpers: run independent jobs concurrently and repartition before expensive work."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run functions that submit Spark jobs in a thread pool and return results in input order.

    The final iterations of a graph algorithm process few rows, so running several algorithms
    concurrently uses executors that would otherwise be idle.
    """
    targets = [inheritable_thread_target(spark)(func) for func in funcs]
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, fixing the partition count so AQE cannot coalesce the input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def deal(pair_rdd: RDD, num_partitions: int) -> RDD:
    """Partition a pair RDD, using each key as the target partition ID.

    The resulting RDDs are co-partitioned, so their union co-locates matching keys without another
    shuffle.
    """
    return pair_rdd.partitionBy(num_partitions, int)
