"""Vector operations on array columns, and Arrow/NumPy conversions for use inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    zip_with,
)

from chainsift.functions.numeric import safe_divide

VECTOR_WIDTH = 64


def zero_vector(dim: int = VECTOR_WIDTH) -> Column:
    """Return an ``array<float>`` of zeros."""
    return array_repeat(lit(0.0).cast("float"), dim)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    return array_sum(
        zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    )


def dot_unrolled(left: str, right: str, dim: int = VECTOR_WIDTH) -> Column:
    """Compute :func:`dot` for fixed-length vectors, unrolled to enable Spark code generation."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim)))


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def clamp_cosine(value: Column) -> Column:
    """Clamp a cosine to ``[-1, 1]`` to correct for floating-point error."""
    return greatest(lit(-1.0), least(lit(1.0), value))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity, or 0 if either vector is all zeros."""
    return clamp_cosine(safe_divide(dot(left, right), norm(left) * norm(right)))


def vector_sum(vector: Column, weight: Column, dim: int = VECTOR_WIDTH) -> Column:
    """Compute a group's weighted vector sum, using built-in sums for map-side aggregation."""
    return array(*[F.sum(vector[i].cast("double") * weight) for i in range(dim)])


def flatten_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a one-dimensional NumPy array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = (
            list_array.chunk(0)
            if list_array.num_chunks == 1
            else list_array.combine_chunks()
        )
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return flatten_values(list_array).reshape(len(list_array), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )
