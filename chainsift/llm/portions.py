"""Apply vectorised functions to texts inside Spark tasks, in batches of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from chainsift.plans.shipping import settle_worker, ship_package

_BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, so that batches of short texts are bounded too.
_ROW_BYTES = 512


def batch_slices(texts: pa.Array, batch_bytes: int = _BATCH_BYTES) -> Iterator[slice]:
    """Slice non-null texts into batches of about ``batch_bytes``, without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // batch_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: str
) -> Column:
    """Apply ``func`` to Arrow batches of ``text`` and ``extra_cols``, treating null texts as empty."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        settle_worker()
        filled = [pc.fill_null(columns[0], "").cast(pa.string()), *columns[1:]]
        batches = [
            [column[rows] for column in filled] for rows in batch_slices(filled[0])
        ]
        result = pa.concat_arrays([func(*batch) for batch in batches])
        pa.default_memory_pool().release_unused()
        return result

    ship_package(spark)
    # Marked nondeterministic only to stop the optimiser from duplicating the UDF call in filters.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        "text", *extra_cols
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of Python ``bytes``."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, from 0 to the total length."""
    _, offset_buffer, data = strings.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array of the slices between consecutive ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a batch, so each distinct word is processed only once.

    ``codes`` are indices into ``vocabulary``. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Dictionary-encode lists of words, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = np.flatnonzero(
            (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        )
        return cls(
            encoded.dictionary,
            codes[non_empty],
            np.searchsorted(non_empty, lists.offsets),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def cut(cls, texts: pa.Array, mark_starts: Callable[..., np.ndarray]) -> Self:
        """Split texts losslessly into binary words, at each text start and each marked byte.

        ``mark_starts`` takes the output of :func:`to_byte_buffer` and returns a mask of word starts.
        """
        data, offsets = to_byte_buffer(texts)
        is_start = np.append(mark_starts(data, offsets), True)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        encoded = from_byte_buffer(data, starts).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def translate(self, entries: pa.Array) -> pa.Array:
        """Map each word to its binary value in ``entries`` and concatenate the values per text."""
        data, offsets = to_byte_buffer(entries.take(self.codes))
        return from_byte_buffer(data, offsets[self.bounds])
