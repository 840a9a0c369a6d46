"""Serialise numeric arrays and tables into binary values to avoid per-row shuffle overhead."""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The element count and the byte width of the largest value (0 for raw 64-bit words).
_HEADER = struct.Struct("<IB")
_CODEC = "zstd"


def pack(numbers: np.ndarray) -> bytes:
    """Pack non-negative integers, splitting them into byte planes to improve compression."""
    width = max(-(-int(numbers.max(initial=0)).bit_length() // 8), 1)
    byte_planes = np.empty((width, len(numbers)), np.uint8)
    byte_planes[:] = (
        np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
    )
    return _HEADER.pack(len(numbers), width) + pa.compress(
        byte_planes.ravel(), _CODEC, asbytes=True
    )


def unpack(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into an int64 array."""
    count, width = _HEADER.unpack_from(data)
    payload = pa.decompress(memoryview(data)[_HEADER.size :], count * width, _CODEC)
    numbers = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(payload, np.uint8).reshape(width, count)
    ):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def pack_deltas(numbers: np.ndarray) -> bytes:
    """Delta-encode sorted integers and :func:`pack` the result."""
    return pack(np.diff(numbers, prepend=0))


def unpack_rising(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_deltas` into the original sorted integers."""
    return unpack(data).cumsum()


def pack_words(words: np.ndarray) -> bytes:
    """Compress 64-bit words, such as bitsets, without re-encoding them."""
    payload = np.ascontiguousarray(words).ravel().view(np.uint8)
    return _HEADER.pack(words.size, 0) + pa.compress(payload, _CODEC, asbytes=True)


def unpack_words(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_words` into a flat uint64 array."""
    count, _ = _HEADER.unpack_from(data)
    payload = pa.decompress(memoryview(data)[_HEADER.size :], count * 8, _CODEC)
    return np.frombuffer(payload, np.uint64)


def pack_doubles(numbers: np.ndarray) -> bytes:
    """Pack non-negative doubles losslessly, using less space if all values are integers."""
    if (
        numbers.max(initial=0) < 2**53
        and ((integers := numbers.astype(np.int64)) == numbers).all()
    ):
        return pack(integers)
    return pack_words(numbers)


def unpack_doubles(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_doubles` into a float64 array."""
    _, width = _HEADER.unpack_from(data)
    return (
        unpack(data).astype(np.float64)
        if width
        else unpack_words(data).view(np.float64)
    )


def unpack_column(column: pa.ChunkedArray, delta_encoded: bool = False) -> np.ndarray:
    """Decode and concatenate all packed values in a non-empty column."""
    decode = unpack_rising if delta_encoded else unpack
    return np.concatenate([decode(value.as_py()) for value in column])


def pack_table(table: pa.Table) -> pa.Array:
    """Serialise a non-empty table into a single binary value, omitting the schema."""
    (batch,) = table.combine_chunks().to_batches()
    payload = batch.serialize()
    offsets = pa.array([0, payload.size], pa.int32())
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets.buffers()[1], payload])


def unpack_tables(column: pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Read a column of :func:`pack_table` values as one table (zero-copy), skipping nulls."""
    buffers = [value.as_buffer() for value in column if value.is_valid]
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(buffer, schema) for buffer in buffers], schema
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the key and slice for each run of equal keys."""
    for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
        yield int(keys[start]), slice(start, end)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    return ((key, order[run]) for key, run in iter_runs(keys[order]))
