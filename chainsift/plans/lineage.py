"""Truncate lineage by writing tables to the cluster's shared checkpoint folder.

A materialised DataFrame survives the loss of any executor. Unlike ``checkpoint()``, which preserves
the planner's size estimate and lets it grow without bound in a loop, a written table has a measured
size, so downstream broadcast decisions are based on actual statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chainsift.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Addresses and hashes are hexadecimal, which the default codec cannot compress.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_WORD_BYTES = 8

_Arguments = ParamSpec("_Arguments")


@dataclass(frozen=True)
class _MaterialisedInfo:
    path: str
    rows: int
    size: int


_stored: WeakKeyDictionary[DataFrame, _MaterialisedInfo] = WeakKeyDictionary()
_temporary_frames: ContextVar[list[DataFrame]] = ContextVar("temporary_pins")
_app_scratch_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors; it must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    root = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _app_scratch_folders:
            folder = f"{root.rstrip('/')}/chainsift-{uuid.uuid4().hex}"
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _app_scratch_folders[key] = file_system.makeQualified(
                hadoop_path
            ).toString()
    return f"{_app_scratch_folders[key]}/{name}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a shared checkpoint folder is set, which MLlib needs to truncate its own lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


def _size(value: str, kind: DataType) -> tuple[int, list[str]]:
    """Return a value's in-memory size as fixed bytes and SQL terms for the variable-length part."""
    if isinstance(kind, StringType | BinaryType):
        return 2 * _WORD_BYTES, [f"ifnull(octet_length({value}), 0)"]
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _size(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        fixed_bytes, size_exprs = _size("item", kind.elementType)
        element_size = " + ".join([f"{fixed_bytes}L", *size_exprs])
        total_size = f"aggregate({value}, 0L, (total, item) -> total + {element_size})"
        return 2 * _WORD_BYTES, [
            f"ifnull({total_size if size_exprs else f'{element_size} * array_size({value})'}, 0)"
        ]
    if isinstance(kind, StructType):
        prefix = f"{value}." if value else ""
        field_sizes = [
            _size(f"{prefix}`{f.name.replace('`', '``')}`", f.dataType) for f in kind
        ]
        return _WORD_BYTES + sum(size[0] for size in field_sizes), [
            expr for size in field_sizes for expr in size[1]
        ]
    return _WORD_BYTES, []


def pin_measured(
    df: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a DataFrame and compute table-level metrics in the same pass."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "pinned")
    observation = Observation()
    fixed_bytes, size_exprs = _size("", df.schema)
    size_metrics = F.expr("count(1) AS _rows"), F.expr(
        f"sum({' + '.join(['0L', *size_exprs])}) AS _varying"
    )
    user_metrics = [metric.alias(name) for name, metric in metrics.items()]
    writer = df.observe(observation, *size_metrics, *user_metrics).write.options(
        **_COMPRESSION_OPTIONS
    )
    writer.option(_SUCCESS_MARKER_SETTING, False).partitionBy(*partition_by).parquet(
        path
    )
    metric_values = dict(observation.get)
    materialised_df = spark.read.schema(df.schema).parquet(path)
    num_rows = metric_values.pop("_rows")
    variable_bytes = metric_values.pop("_varying") or 0
    _stored[materialised_df] = _MaterialisedInfo(
        path, num_rows, num_rows * fixed_bytes + variable_bytes
    )
    _temporary_frames.get([]).append(materialised_df)
    return materialised_df, metric_values


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and return it as a stored table; a no-op if already materialised."""
    return df if df in _stored else pin_measured(df)[0]


def is_materialised(df: DataFrame) -> bool:
    """Check whether a DataFrame is a stored table returned by :func:`materialise`."""
    return df in _stored


def row_count(pinned: DataFrame) -> int:
    """Return a materialised DataFrame's row count without running a job."""
    return _stored[pinned].rows


def memory_bytes(pinned: DataFrame) -> int:
    """Return a materialised DataFrame's uncompressed in-memory size without running a job."""
    return _stored[pinned].size


def release_materialised(*pinned: DataFrame) -> None:
    """Delete the files that :func:`materialise` wrote for DataFrames that are no longer in use."""
    for df in pinned:
        file_system, hadoop_path = resolve_hadoop_path(
            df.sparkSession, _stored.pop(df).path
        )
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_pins() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all DataFrames materialised in a block or decorated function when it exits.

    Yields a function that retains a materialised DataFrame beyond the block.
    """
    outer_dfs = _temporary_frames.get([])
    scoped_dfs = []

    def retain(pinned: DataFrame) -> DataFrame:
        if pinned in scoped_dfs:
            scoped_dfs.remove(pinned)
            outer_dfs.append(pinned)
        return pinned

    token = _temporary_frames.set(scoped_dfs)
    try:
        yield retain
    finally:
        _temporary_frames.reset(token)
        release_materialised(*[df for df in scoped_dfs if df in _stored])


def pinned_result(
    build: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialise its result and release its intermediate tables."""

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with temporary_pins() as retain:
            return retain(materialise(build(*args, **kwargs)))

    return wrapper
